"""Operational reports over the warehouse tables, each a function of
``(spark, root)``: data quality, subscription history, box volume,
retention, activity profiles, sessions, conversions and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolens.functions.dates import local_date, week_start_monday
from promolens.operators import features as feat
from promolens.operators import tracking as trk
from promolens.operators.periods import Period, PeriodSet
from promolens.session import scratch_path
from promolens.sources.tables import Warehouse


def _write_back(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def dedupe_web_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Web events with redeliveries removed (first received copy of each
    event id), written as a table and read back."""
    ev = trk.first_received(Warehouse(spark, root).web_track_events.select(*trk.WEB_COLUMNS))
    path = out or scratch_path(spark, "web-events-clean")
    ev.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*trk.WEB_COLUMNS)


def quarantine_plan_change_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Plan-change candidates with the reason they are unusable (null when
    valid); valid ones go to ``<out>/clean``, the rest to
    ``<out>/quarantine``."""
    c = trk.plan_event_candidates(Warehouse(spark, root).web_track_events)
    tagged = c.withColumn("reason", trk.plan_event_reason(F.col("properties"), F.col("event")))
    path = out or scratch_path(spark, "plan-events")
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{path}/clean")
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{path}/quarantine")
    clean = spark.read.parquet(f"{path}/clean").select("event_id", "user_id", "client_timestamp",
                                                      F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{path}/quarantine").select("event_id", "user_id", "client_timestamp", "reason")
    return clean.unionByName(bad)


KNOWN_STATUSES = ("shipped", "canceled", "skipped", "pending")


def validate_order_boxes(spark: SparkSession, root: str) -> DataFrame:
    """One row per box and data-quality problem."""
    b = Warehouse(spark, root).order_boxes
    d = F.col("delivery_date")
    yyww = F.concat(F.lpad((F.extract(F.lit("YEAROFWEEK"), d) % 100).cast("string"), 2, "0"),
                    F.lpad(F.weekofyear(d).cast("string"), 2, "0"))
    checks = {
        "null_status": F.col("status").isNull(),
        "unknown_status": F.col("status").isNotNull() & ~F.col("status").isin(*KNOWN_STATUSES),
        "null_gov": F.col("gov").isNull(),
        "null_dessert_plates": F.col("dessert_plates").isNull(),
        "missing_nth": (F.col("delivery_schedule_type") == "normal") & F.col("nth_delivery").isNull(),
        "off_schedule": yyww != F.col("delivery_schedule_name"),
    }
    per_box = b.groupBy("box_id").agg(
        (F.count(F.lit(1)) > 1).alias("duplicate"),
        *[F.bool_or(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    names = ["duplicate", *checks]
    found = F.filter(F.array(*[F.when(F.col(n), F.lit(n)) for n in names]), lambda x: x.isNotNull())
    return per_box.select("box_id", F.explode(found).alias("check"))


def _latest_per_instant(changes: DataFrame) -> DataFrame:
    return (changes.where(F.col("change_type").isNotNull())
            .groupBy("user_id", "created_at").agg(F.max("change_type").alias("change_type")))


def membership_status_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals per user: each kept change until the next one.

    The next change is found within (user, month) buckets; the last change
    of a bucket takes the first change of the user's next non-empty bucket.
    So no task holds a user's whole history, and the per-user step sees one
    row per month with changes.
    """
    kept = _latest_per_instant(Warehouse(spark, root).membership_changes).withColumn(
        "bucket", F.date_trunc("month", "created_at"))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("created_at")
    firsts = kept.groupBy("user_id", "bucket").agg(F.min("created_at").alias("first_at"))
    nxt = firsts.select("user_id", "bucket", F.lead("first_at").over(
        Window.partitionBy("user_id").orderBy("bucket")).alias("next_bucket_first"))
    return (kept.withColumn("lead_in_bucket", F.lead("created_at").over(in_bucket))
            .join(nxt, ["user_id", "bucket"])
            .select("user_id", F.col("created_at").alias("valid_from"),
                    F.coalesce("lead_in_bucket", "next_bucket_first").alias("valid_to"), "change_type",
                    feat.is_active(F.col("change_type")).alias("active")))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, mth = [], first.year, first.month
    while (y, mth) <= (last.year, last.month):
        nxt = dt.date(y + (mth == 12), mth % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, mth = nxt.year, nxt.month
    return out


def subscriber_status_snapshot(spark: SparkSession, root: str, first: dt.date = dt.date(2023, 7, 1),
                               last: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Active and inactive subscribers at each month end."""
    days = month_ends(first, last)
    periods = PeriodSet(Period(None, d.isoformat(), i, days[0], d) for i, d in enumerate(days))
    act = feat.active_at_end(Warehouse(spark, root).membership_changes, feat.Scope(periods))
    # each period is named after its snapshot day
    return (act.groupBy(F.col("promo_period").cast("date").alias("snapshot_date"))
            .agg(F.count_if("active_at_end").alias("active"), F.count_if(~F.col("active_at_end")).alias("inactive")))


def _valid_unique_boxes(boxes: DataFrame) -> DataFrame:
    return (boxes.where(feat.counts_as_ordered(F.col("status"), F.col("delivery_schedule_type")))
            .groupBy("box_id").agg(F.first("internal_user_id").alias("user_id"),
                                   F.first("delivery_date").alias("delivery_date"),
                                   F.first("gov").alias("gov")))


def delivery_cohort_retention(spark: SparkSession, root: str, weeks: int = 12) -> DataFrame:
    """Users of each first-delivery week still getting boxes k weeks later."""
    vb = _valid_unique_boxes(Warehouse(spark, root).order_boxes)
    user_weeks = vb.select("user_id", week_start_monday(F.col("delivery_date")).alias("week")).distinct()
    cohort = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    k = (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int")
    ret = (user_weeks.join(cohort, "user_id").withColumn("week_offset", k)
           .where(F.col("week_offset").between(0, weeks))
           .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users")))
    return ret.join(sizes, "cohort_week").select("cohort_week", "week_offset", "users", "cohort_size")


def weekly_box_volume(spark: SparkSession, root: str) -> DataFrame:
    """Boxes, status counts, users and shipped revenue per schedule and type."""
    b = (Warehouse(spark, root).order_boxes.groupBy("box_id")
         .agg(*[F.first(c).alias(c) for c in ("internal_user_id", "delivery_schedule_name",
                                               "delivery_schedule_type", "status", "gov")]))
    st = F.col("status")
    return (b.groupBy("delivery_schedule_name", "delivery_schedule_type")
            .agg(F.count(F.lit(1)).alias("boxes"),
                 F.count_if(st == "shipped").alias("shipped"),
                 F.count_if(st == "canceled").alias("canceled"),
                 F.count_if(st == "skipped").alias("skipped"),
                 F.count_if(st.isNull()).alias("null_status"),
                 F.count_distinct("internal_user_id").alias("users"),
                 F.coalesce(F.sum(F.when(st == "shipped", F.col("gov"))), F.lit(0)).cast("decimal(28,2)").alias("shipped_gov")))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """A whole-history activity profile per account."""
    wh = Warehouse(spark, root)
    boxes = (wh.order_boxes.where(F.col("status") == "shipped")
             .groupBy("box_id").agg(F.first("internal_user_id").alias("user_id"),
                                    F.first("delivery_schedule_type").alias("t"),
                                    F.first("delivery_date").alias("d"), F.first("gov").alias("gov"))
             .groupBy("user_id")
             .agg(F.count_if(F.col("t") == "normal").alias("boxes"),
                  F.sum("gov").alias("gov"),
                  F.min(F.when(F.col("t") == "normal", F.col("d"))).alias("first_delivery"),
                  F.max(F.when(F.col("t") == "normal", F.col("d"))).alias("last_delivery")))
    web = (wh.web_track_events.where(F.col("user_id").isNotNull())
           .groupBy("user_id").agg(F.count_distinct("event_id").alias("web_events")))
    app = (wh.app_events.where(F.col("external_user_id").isNotNull())
           .groupBy("external_user_id").agg(F.count_distinct("app_event_id").alias("app_events")))
    inv = (wh.referral_invites.groupBy(F.col("referrer_internal_user_id").alias("user_id"))
           .agg(F.count(F.lit(1)).alias("invites")))
    gift = (wh.gift_card_orders.groupBy(F.col("sender_internal_user_id").alias("user_id"))
            .agg(F.count_distinct("gift_card_order_id").alias("gift_cards")))
    last = (wh.membership_changes.groupBy("user_id")
            .agg(F.max(feat.change_rank(F.col("change_type"), F.col("created_at"))).alias("last"))
            .select("user_id", feat.rank_is_active(F.col("last")).alias("active")))
    acc = wh.user_accounts.select(F.col("internal_user_id").alias("user_id"), "external_id")
    j = (acc.join(boxes, "user_id", "left").join(web, "user_id", "left")
         .join(app, acc["external_id"] == app["external_user_id"], "left")
         .join(inv, "user_id", "left").join(gift, "user_id", "left").join(last, "user_id", "left"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return j.select("user_id", z("boxes"), F.coalesce(F.col("gov"), F.lit(0)).cast("decimal(28,2)").alias("gov"),
                    "first_delivery", "last_delivery", z("web_events"), z("app_events"), z("invites"),
                    z("gift_cards"), "active")


def web_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of signed-in users (30-minute inactivity gap)."""
    return trk.sessions(Warehouse(spark, root).web_track_events)


def referral_email_conversion(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Invites per sending month and how many became an account within 30
    days (e-mails compared trimmed and lower-cased)."""
    wh = Warehouse(spark, root)
    inv = (wh.referral_invites.where(F.col("sent_to_email").isNotNull())
           .select("invite_id", "sent_at", F.lower(F.trim(F.col("sent_to_email"))).alias("k")))
    acc = (wh.user_accounts.where(F.col("email").isNotNull())
           .select(F.lower(F.trim(F.col("email"))).alias("k"), "created_at"))
    window = (F.col("created_at") > F.col("sent_at")) & (
        F.col("created_at") <= F.col("sent_at") + F.expr(f"INTERVAL {days * 24} HOURS"))
    converted = inv.join(acc, "k").where(window).select("invite_id").distinct().withColumn("conv", F.lit(True))
    return (inv.join(converted, "invite_id", "left")
            .groupBy(F.trunc(F.col("sent_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("invites"), F.count_if(F.col("conv").isNotNull()).alias("converted"))
            .withColumn("conversion_rate", F.col("converted") / F.col("invites")))


def offer_redemption_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Offer uptake per offer campaign and discount."""
    o = Warehouse(spark, root).marketing_offers
    red = F.col("offer_redeemed_at").isNotNull()
    days = F.expr("timestampdiff(MICROSECOND, offer_created_at, offer_redeemed_at)") / F.lit(86_400_000_000.0)
    return (o.groupBy("offer_campaign_name", "discount_name")
            .agg(F.count(F.lit(1)).alias("offers"), F.count_distinct("internal_user_id").alias("users"),
                 F.count_if(red).alias("redeemed"), F.avg(F.when(red, days)).alias("avg_days_to_redeem"))
            .withColumn("redemption_rate", F.col("redeemed") / F.col("offers"))
            .select("offer_campaign_name", "discount_name", "offers", "users", "redeemed", "redemption_rate",
                    "avg_days_to_redeem"))


def discount_grant_redemption(spark: SparkSession, root: str) -> DataFrame:
    """Grants per discount name and how many the granted user redeemed."""
    wh = Warehouse(spark, root)
    g = wh.user_discounts.join(
        wh.discounts.select(F.col("id").alias("discount_id"), F.col("name").alias("discount_name")), "discount_id")
    r = wh.discount_redemptions.select(F.col("discount_or_promo_id").alias("id"),
                                       F.col("internal_user_id").alias("user_id")).distinct()
    redeemed = g.join(r, ["id", "user_id"], "left_semi").select("id").withColumn("r", F.lit(True))
    return (g.join(redeemed, "id", "left").groupBy("discount_name")
            .agg(F.count(F.lit(1)).alias("grants"), F.count_distinct("user_id").alias("granted_users"),
                 F.count_if(F.col("r").isNotNull()).alias("redeemed_grants"))
            .withColumn("redemption_rate", F.col("redeemed_grants") / F.col("grants")))


def app_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct app users and events per day and platform, and for both."""
    return daily_app_usage(Warehouse(spark, root).app_events)


def daily_app_usage(app: DataFrame) -> DataFrame:
    ev = app.where(F.col("external_user_id").isNotNull()).select(
        F.to_date("client_timestamp").alias("day"), "platform", "external_user_id", "app_event_id")
    r = (ev.rollup("day", "platform")
         .agg(F.count_distinct("external_user_id").alias("users"), F.count_distinct("app_event_id").alias("events"),
              F.grouping("day").alias("g_day"), F.grouping("platform").alias("g_platform")))
    return (r.where(F.col("g_day") == 0)
            .select("day", F.when(F.col("g_platform") == 1, F.lit("all")).otherwise(F.col("platform")).alias("platform"),
                    "users", "events"))


def plan_change_flows(spark: SparkSession, root: str) -> DataFrame:
    """Plan changes from each old plan to each new plan."""
    ev = trk.valid_plan_events(Warehouse(spark, root).web_track_events)
    return (ev.groupBy("old_dinners", "old_servings", "new_dinners", "new_servings")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def gift_card_buyers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Gift card buyers, orders and amount per local month."""
    g = (Warehouse(spark, root).gift_card_orders.groupBy("gift_card_order_id")
         .agg(F.first("sender_internal_user_id").alias("sender"), F.first("gift_card_order_placed_at").alias("ts"),
              F.first("amount").alias("amount")))
    return (g.groupBy(F.trunc(local_date(F.col("ts")), "month").alias("month"))
            .agg(F.count_distinct("sender").alias("buyers"), F.count(F.lit(1)).alias("orders"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount")))


def top_event_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` signed-in users with the most web events (a top-k report)."""
    ev = (Warehouse(spark, root).web_track_events.where(F.col("user_id").isNotNull())
          .select("event_id", "user_id").distinct())
    per_user = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = per_user.agg(F.sum("events")).collect()[0][0] or 0
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "events",
                      (F.col("events") / F.lit(total)).alias("share") if total else F.lit(None).cast("double").alias("share"))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late tracking rows arrive, per source and bucket."""
    wh = Warehouse(spark, root)
    return trk.late_arrival_profile(wh.web_track_events, wh.app_events)


# -- approximate and graph reports ------------------------------------------------------

def approx_app_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct app users per day (HLL sketch)."""
    from promolens.operators import approx
    return approx.daily_distinct_app_users(Warehouse(spark, root).app_events)


def approx_gov_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate box value percentiles per schedule type."""
    from promolens.operators import approx
    return approx.gov_quantiles(Warehouse(spark, root).order_boxes)


def approx_heavy_users(spark: SparkSession, root: str) -> DataFrame:
    """Signed-in users with an outsized share of web events."""
    from promolens.operators import approx
    return approx.heavy_users(Warehouse(spark, root).web_track_events)


def approx_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct audience per campaign and over all campaigns."""
    from promolens.operators import approx
    from promolens.plans.ingest import build_audience
    wh = Warehouse(spark, root)
    return approx.campaign_reach(build_audience(wh.campaign_files, wh.user_accounts))


def referral_chains(spark: SparkSession, root: str) -> DataFrame:
    """Referrer, chain root and depth of every referred account."""
    from promolens.operators import graph
    wh = Warehouse(spark, root)
    return graph.referral_chains(wh.referral_invites, wh.user_accounts)


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that are likely one person, grouped transitively."""
    from promolens.operators import graph
    return graph.identity_clusters(Warehouse(spark, root).user_accounts)
