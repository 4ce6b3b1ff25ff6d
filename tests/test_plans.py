"""End-to-end invariants on the generated tables: idempotent ingest,
partition replacement, appends by name, CSV round trip, one multi-campaign
job equal to separate runs, and a restarted batch equal to one run."""

import os

import pytest
from pyspark.sql import functions as F

from promolens.plans import ingest, ingest_jobs, measure_jobs, report_jobs
from promolens.session import scratch_path
from promolens.sources import sinks
from promolens.sources.tables import Warehouse
from promolens.sources.templates import load_settings

from compare import rows_of


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def audience(spark, root):
    wh = Warehouse(spark, root)
    return ingest.build_audience(wh.campaign_files, wh.user_accounts).toPandas()


def test_ingest_rerun_and_replace(spark, root, audience):
    wh = Warehouse(spark, root)
    store = scratch_path(spark, "test-audience")
    first = ingest.ingest_campaigns(spark, wh.campaign_files, wh.user_accounts, store).toPandas()
    again = ingest.ingest_campaigns(spark, wh.campaign_files, wh.user_accounts, store).toPandas()
    assert rows_of(first) == rows_of(again) == rows_of(audience)
    one = ingest.ingest_campaigns(spark, wh.campaign_files, wh.user_accounts, store, ["new_cust_welcome"]).toPandas()
    assert rows_of(one) == rows_of(audience)


def test_append_twice_by_name(spark, root, audience):
    got = ingest_jobs.append_audience_batch(spark, root).toPandas()
    part = audience[audience["campaign"] == "spring_react_email"]
    assert rows_of(got) == sorted(rows_of(part) * 2, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_csv_round_trip(spark, root):
    wh = Warehouse(spark, root)
    aud = ingest.build_audience(wh.campaign_files, wh.user_accounts)
    want = aud.select(*[F.col(c).cast("string").alias(c) for c in aud.columns]).toPandas()
    got = ingest_jobs.export_audience_csv(spark, root).toPandas()
    assert rows_of(got) == rows_of(want)


def test_every_list_row_resolved_or_listed(spark, root):
    ident = ingest_jobs.resolve_identity(spark, root)
    unresolved = ingest_jobs.unresolved_recipients(spark, root)
    assert ident.where(F.col("user_id").isNull()).count() == unresolved.count()


def test_multi_campaign_equals_single_runs(spark, root):
    multi = measure_jobs.multi_campaign_metrics(spark, root).toPandas()
    for c in ("new_cust_welcome", "unskip_2410"):
        single = measure_jobs.campaign_metrics(spark, root, campaign=c).toPandas()
        part = multi[multi["campaign"] == c].drop(columns=["campaign"])
        assert rows_of(part) == rows_of(single)


def test_emptied_campaign_loses_its_stored_rows(spark, root, audience):
    wh = Warehouse(spark, root)
    store = scratch_path(spark, "test-audience")
    chosen = ["new_cust_welcome", "unskip_2410"]
    ingest.ingest_campaigns(spark, wh.campaign_files, wh.user_accounts, store, chosen)
    folder = load_settings(wh.campaign_files)["unskip_2410"].folder
    headers_only = wh.campaign_files.where(~F.col("file_path").startswith(folder) | F.col("file_path").contains("template") | (F.col("line_no") == 1))
    left = ingest.ingest_campaigns(spark, headers_only, wh.user_accounts, store, ["unskip_2410"]).toPandas()
    assert rows_of(left) == rows_of(audience[audience["campaign"] == "new_cust_welcome"])


def test_batch_goes_on_after_a_failure_and_restarts_there(spark, root, monkeypatch):
    state = scratch_path(spark, "test-batch")
    write = sinks.write_single_csv

    def fail_once(df, folder):
        if folder.endswith("/unskip_2410"):
            raise OSError("made up for the test")
        return write(df, folder)

    def reports():
        return {c: [(f, open(os.path.join(state, "reports", c, f)).read()) for f in os.listdir(os.path.join(state, "reports", c))
                    if f.endswith(".csv")] for c in os.listdir(os.path.join(state, "reports"))}
    monkeypatch.setattr(sinks, "write_single_csv", fail_once)
    first = {r["campaign"]: r for r in report_jobs.run_batch(spark, root, state).collect()}
    assert len(first) == 12 and [c for c, r in first.items() if r["status"] == "failed"] == ["unskip_2410"]
    written = reports()
    monkeypatch.undo()
    second = {r["campaign"]: r for r in report_jobs.run_batch(spark, root, state).collect()}
    assert {r["status"] for r in second.values()} <= {"ok", "no_identifier"} and second["unskip_2410"]["report_rows"] > 0
    assert all(second[c] == r for c, r in first.items() if c != "unskip_2410")
    # file names are new for each write, so equal names mean untouched files
    again = reports()
    assert again.pop("unskip_2410") and again == written
