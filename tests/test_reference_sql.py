"""The Spark reports agree with independent DuckDB statements of them,
on the generated tables and on the small table copy with nulls, repeated
rows and repeated keys."""

import glob
import os

import duckdb
import pytest

from promolens.plans import audience_jobs, ingest_jobs, measure_jobs, ops_jobs, reference_sql, report_jobs

from compare import rows_of

JOBS = {}
for module in (measure_jobs, ops_jobs, ingest_jobs, report_jobs, audience_jobs):
    for name in reference_sql.names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def _duck(root):
    con = duckdb.connect()
    for f in glob.glob(f"{root}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    got = JOBS[name](spark, root).toPandas()
    want = _duck(root).execute(reference_sql.load(name)).df()
    assert list(got.columns) == list(want.columns)
    assert rows_of(got) == rows_of(want)
