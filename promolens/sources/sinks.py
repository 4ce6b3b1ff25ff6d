"""Dataset sinks: the stored audience, CSV datasets and the wide report."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolens import storage


def replace_partitions(df: DataFrame, path: str, partition_col: str = "campaign", values: Sequence[object] = ()) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df`` and those of ``values``.

    Dynamic partition overwrite stages the new files and swaps them in at
    commit, so a failed write leaves the earlier rows readable and a rerun
    leaves the table unchanged.  A stored partition of ``values`` without new
    rows is then overwritten with none.
    """
    written = Observation()
    (df.observe(written, F.collect_set(F.col(partition_col).cast("string")).alias("values"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .parquet(path))
    emptied = {str(v) for v in values} - set(written.get["values"]) if values else set()
    for folder in storage.names(df.sparkSession, path) if emptied else ():
        column, _, value = unquote(folder).partition("=")
        if column == partition_col and value in emptied:
            df.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by :func:`replace_partitions`, columns in the order of
    ``schema``; a table without partitions has no rows."""
    wanted = StructType.fromDDL(schema)
    return spark.read.schema(wanted).parquet(path).select(*wanted.names)


def append_dataset(df: DataFrame, path: str) -> None:
    """Append by column name; the first append creates the dataset.  Columns
    are bound by name (``mergeSchema`` on read), never by position."""
    df.write.mode("append").parquet(path)


def read_appended(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns])


CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "emptyValue": "", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv_dataset(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Headed CSV without an index column; one folder per value of
    ``partition_col`` when given.  Quotes, commas and brackets survive."""
    w = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_col:
        w = w.partitionBy(partition_col)
    w.csv(path)


def read_csv_dataset(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a headed CSV dataset back, every column as text."""
    return spark.read.options(**{**CSV_OPTIONS, **options}).csv(path)


def write_single_csv(df: DataFrame, folder: str) -> str:
    """Write a small, already ordered result as one CSV file in ``folder``
    and return the file's path.  The frame is a report (a few rows per test
    cell), so one task writes it."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
    parts = [n for n in storage.names(df.sparkSession, folder) if n.startswith("part-")]
    return f"{folder}/{parts[0]}" if parts else folder


def write_files(lines: DataFrame, folder: str, key: str = "campaign") -> dict[str, str]:
    """Write ``lines (key, at, line)`` as one text file per key, in the order of
    ``at``, all in one job, and return each key's file.  A key's lines are a
    report, so one task can hold them."""
    spark = lines.sparkSession
    (lines.repartition(F.col(key)).sortWithinPartitions(key, "at").select(key, F.col("line").alias("value"))
     .write.mode("overwrite").partitionBy(key).text(folder))
    files = {}
    for part in storage.names(spark, folder):
        column, _, value = unquote(part).partition("=")
        if column == key:
            files[value] = next(f"{folder}/{part}/{n}" for n in storage.names(spark, f"{folder}/{part}") if n.startswith("part-"))
    return files
