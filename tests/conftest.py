import os

import pytest


from promolens.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    # the folder holding sf0.001, sf0.01, sf0.1 and odd
    return os.environ["TEST_DATA_DIR"]


def make_tables(spark, folder, tables: dict):
    """Write small made-up tables (pandas frames or (rows, schema)) as
    Parquet under ``folder`` and return it."""
    for name, spec in tables.items():
        rows, schema = spec
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
