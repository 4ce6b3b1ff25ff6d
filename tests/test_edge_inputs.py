"""Inputs that are rare but real: long fields, huge numbers, odd names,
events exactly one gap apart, filtered tables.  All values are made up."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from promolens.functions.text import csv_fields
from promolens.operators.features import plan_sizes
from promolens.operators.responders import parse_action
from promolens.operators.tracking import sessions
from promolens.sources.tables import Warehouse
from promolens.sources.templates import load_settings

from builders import SCHEMAS, ts


def test_long_quoted_csv_fields(spark):
    fields = ["x" * 100_000, 'say "hi" ' * 10_000, "", "a,b", "plain"]
    line = ",".join('"' + f.replace('"', '""') + '"' for f in fields)
    got = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")).alias("f")).first()["f"]
    assert got == [f or None for f in fields]


def test_huge_plan_numbers(spark):
    plan = {f"{age}_plan_{part}": 99_999 for age in ("old", "new") for part in ("dinners", "servings")}
    row = plan_sizes(spark.createDataFrame([(json.dumps(plan),)], "properties string")).first()
    assert (row["new"], row["old"]) == (99_999 ** 2, 99_999 ** 2)


def test_misspelt_ordinal_names_the_feature_that_is_built():
    assert parse_action("ordered_2th_box").feature == "ordered_2nd_box"
    assert parse_action("ordered_11th_box").feature == "ordered_11th_box"


def test_session_ends_just_after_the_gap(spark):
    start = ts("2024-01-01 10:01:00")
    times = [start, start + dt.timedelta(minutes=30), start + dt.timedelta(minutes=60, microseconds=1)]
    rows = [(i, 7, "e", t, t, None) for i, t in enumerate(times)]
    got = sessions(spark.createDataFrame(rows, SCHEMAS["web_track_events"])).collect()
    assert sorted(r["events"] for r in got) == [1, 2]


def test_settings_follow_the_rows_given(spark, data_dir):
    files = Warehouse(spark, os.path.join(data_dir, "sf0.01")).campaign_files
    folder = files.where(F.col("file_path").endswith("_template.csv")).select(F.min("file_path")).first()[0].rpartition("/")[0]
    assert len(load_settings(files.where(F.col("file_path").startswith(folder + "/")))) == 1
    assert len(load_settings(files)) > 1
