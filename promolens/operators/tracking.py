"""Tracking-table operators: redelivery dedupe, plan-event validation,
sessions, lateness and heavy users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.operators.features import PLAN_EVENT, PLAN_FIELDS, json_int

WEB_COLUMNS = ["event_id", "user_id", "event", "client_timestamp", "received_at", "properties"]


def first_received(events: DataFrame, key: str = "event_id", received: str = "received_at") -> DataFrame:
    """One row per ``key``: the copy received first.  An aggregation (with
    map-side partial aggregation), not a window, so no partition is sorted
    and a redelivery storm collapses before the shuffle."""
    cols = [c for c in events.columns if c != key]
    return (events.groupBy(key)
            .agg(F.min_by(F.struct(*cols), F.col(received)).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def plan_event_reason(props: Column, event: Column) -> Column:
    """Why a plan-change event is unusable (null when valid): ``bad_name``,
    ``broken_json``, ``missing_field`` or ``bad_value``, first that applies."""
    values = {f: F.get_json_object(props, f"$.{f}") for f in PLAN_FIELDS}
    missing = None
    bad = None
    for f, v in values.items():
        m = v.isNull()
        b = json_int(v).isNull()
        missing = m if missing is None else (missing | m)
        bad = b if bad is None else (bad | b)
    return (F.when(event != PLAN_EVENT, F.lit("bad_name"))
            .when(props.isNull() | F.json_object_keys(props).isNull(), F.lit("broken_json"))
            .when(missing, F.lit("missing_field"))
            .when(bad, F.lit("bad_value")))


def plan_event_candidates(web: DataFrame) -> DataFrame:
    """Events named like a plan change (trimmed, any case), first copy of
    each event id."""
    c = web.where(F.lower(F.trim(F.col("event"))) == PLAN_EVENT.lower())
    return first_received(c.select(*WEB_COLUMNS))


def valid_plan_events(web: DataFrame) -> DataFrame:
    """Exactly named plan changes with four integer plan fields, one per
    event id, with ``old_dinners, old_servings, new_dinners, new_servings``."""
    ev = first_received(web.where(F.col("event") == PLAN_EVENT).select(*WEB_COLUMNS))
    t = ev.select("*", F.json_tuple("properties", *PLAN_FIELDS).alias(*[f"_{f}" for f in PLAN_FIELDS]))
    out = t.select(*WEB_COLUMNS,
                   json_int(F.col("_old_plan_dinners")).alias("old_dinners"),
                   json_int(F.col("_old_plan_servings")).alias("old_servings"),
                   json_int(F.col("_new_plan_dinners")).alias("new_dinners"),
                   json_int(F.col("_new_plan_servings")).alias("new_servings"))
    return out.where(F.col("old_dinners").isNotNull() & F.col("old_servings").isNotNull()
                     & F.col("new_dinners").isNotNull() & F.col("new_servings").isNotNull())


def sessions(web: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of signed-in users: a new session starts when an event comes
    more than ``gap_minutes`` after the previous one.

    Two phases, so that no user's whole history meets in one task (one test
    account holds a tenth of all events):

    1. sessions within each (user, hour) bucket, by session windows (an event
       exactly ``gap_minutes`` later stays in the session);
    2. the partial sessions (at most a few per user and hour) are merged
       across bucket edges: ordered by start, a partial session continues the
       previous one unless it starts more than the gap after its end.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    ev = first_received(web.where(F.col("user_id").isNotNull()).select(*WEB_COLUMNS))
    partial = (ev.groupBy("user_id", F.date_trunc("hour", "client_timestamp").alias("hour"),
                          F.session_window("client_timestamp", f"{gap_minutes} minutes").alias("s"))
               .agg(F.min("client_timestamp").alias("start"), F.max("client_timestamp").alias("end"),
                    F.count(F.lit(1)).alias("events"),
                    F.count_if(F.col("event") == PLAN_EVENT).alias("plan_changes"))
               .drop("hour", "s"))
    w = Window.partitionBy("user_id").orderBy("start", "end")
    prev_end = F.lag("end").over(w)
    starts = F.when(prev_end.isNull() | (F.col("start") > prev_end + gap), 1).otherwise(0)
    numbered = partial.withColumn("_new", starts).withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("user_id", "_session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("events").cast("bigint").alias("events"),
                 F.sum("plan_changes").cast("bigint").alias("plan_changes"))
            .select("user_id", "session_start", "session_end", "events", "plan_changes"))


LAG_BUCKETS = (("under_1m", 60), ("under_1h", 3600), ("under_1d", 86400), ("under_10d", 864000))


def lateness(events: DataFrame, source: str) -> DataFrame:
    lag = F.expr("timestampdiff(MICROSECOND, client_timestamp, received_at)")
    bucket = F.when(lag < 0, F.lit("negative"))
    for name, secs in LAG_BUCKETS:
        bucket = bucket.when(lag < secs * 1_000_000, F.lit(name))
    bucket = bucket.otherwise(F.lit("later"))
    return events.select(F.lit(source).alias("source"), bucket.alias("bucket"), lag.alias("lag"))


def late_arrival_profile(web: DataFrame, app: DataFrame) -> DataFrame:
    """Rows per source and lateness bucket, with the largest lag in whole
    seconds (truncated toward zero)."""
    both = lateness(web, "web").unionByName(lateness(app, "app"))
    return (both.groupBy("source", "bucket")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("lag").alias("lag"))
            .select("source", "bucket", "rows", (F.col("lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds")))
