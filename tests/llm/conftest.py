import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import functions as F
import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def odd_documents(spark, data_dir):
    """Documents with nulls, and rows made up for the tests: empty, tiny, very
    long, periodic and repeated texts, and clashing column names."""
    given = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).where("doc_id < 260")
    made = [(9000, "", "en", None), (9001, None, None, "src1"), (9002, "a", "en", "src1"), (9003, "One two", "en", "src2"),
            (9004, "a" * 700, "en", "src2"), (9005, "xy" * 300 + " " + "a" * 260, None, "src2"), (9006, "word " * 30_000, "en", "src3"),
            (9007, "...!? 123 456", "en", "src3"), (9008, "One two", "en", "src2"), (9009, "ONE TWO", "fr", "src2")]
    rows = given.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(made, DOCUMENTS))
    extra = {c: F.lit(1) for c in ("words", "size", "start", "n_lines", "anchor", "slot", "score", "component_id", "block", "mark")}
    return rows.withColumns(extra).repartition(7).cache()


@pytest.fixture(scope="session")
def odd_rows(odd_documents):
    return {r["doc_id"]: r for r in odd_documents.collect()}
