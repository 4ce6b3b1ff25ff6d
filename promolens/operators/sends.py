"""What recipients do after a campaign's first message to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.operators.features import counts_as_ordered

CELL = ["campaign", "target_name"]
DAYS = 28
CHECKOUT = "Checkout Started"


def recipients(message_sends: DataFrame) -> DataFrame:
    """``campaign, target_name, user_id, first_sent_at`` of every user that a
    message was delivered to; repeated rows change nothing."""
    delivered = message_sends.where((F.col("status") == "delivered") & F.col("user_id").isNotNull())
    return delivered.groupBy(*CELL, "user_id").agg(F.min("sent_at").alias("first_sent_at"))


def _in_time(at: Column) -> Column:
    return at.between(F.col("first_sent_at"), F.col("first_sent_at") + F.expr(f"INTERVAL {DAYS * 24} HOURS"))


def with_orders(sent: DataFrame, box_order_times: DataFrame, order_boxes: DataFrame) -> DataFrame:
    """``sent`` with ``first_order`` and ``last_order``: when the recipient first
    and last placed an order within ``DAYS`` days of the first message."""
    boxes = order_boxes.where(counts_as_ordered(F.col("status"), F.col("delivery_schedule_type"))).select(
        "box_id", F.col("internal_user_id").alias("user_id"))
    orders = box_order_times.join(boxes, "box_id").groupBy("user_id", F.to_date("ordered_at").alias("day")).agg(
        F.collect_set("ordered_at").alias("orders"))
    placed = sent.join(orders, "user_id").withColumn("orders", F.filter("orders", _in_time))
    ends = placed.groupBy(*CELL, "user_id").agg(F.min(F.array_min("orders")).alias("first_order"), F.max(F.array_max("orders")).alias("last_order"))
    return sent.join(ends, [*CELL, "user_id"], "left")


def order_delay(ordered: DataFrame) -> DataFrame:
    """Per target: recipients, how many ordered within 1, 7 and 28 days of the
    first message, and the median delay in hours of those who did."""
    micros = F.timestamp_diff("MICROSECOND", F.col("first_sent_at"), F.col("first_order"))
    hours = ordered.withColumn("hours", micros / F.lit(3_600_000_000))
    within = lambda days: F.count_if(micros <= days * 86_400_000_000)
    return hours.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("recipients"), within(1).alias("ordered_1_day"), within(7).alias("ordered_7_days"),
        within(DAYS).alias("ordered_28_days"), F.median("hours").alias("median_hours"))


def funnel(ordered: DataFrame, web_track_events: DataFrame) -> DataFrame:
    """Per target: recipients, and how many of them visited the website, then
    started a checkout, then ordered, within ``DAYS`` days of the first message.

    Events are first reduced to one row per user and hour.  A stretch of weeks
    never begins and ends in the same hour, so an hour's first and last event
    tell whether any of its events lies within the stretch.
    """
    at = F.col("client_timestamp")
    hours = web_track_events.where(F.col("user_id").isNotNull()).groupBy("user_id", F.date_trunc("hour", at).alias("hour")).agg(
        F.min(at).alias("first_event"), F.max(at).alias("last_event"),
        F.collect_set(F.when(F.col("event") == CHECKOUT, at)).alias("checkouts"))
    end = F.col("first_sent_at") + F.expr(f"INTERVAL {DAYS * 24} HOURS")
    seen = ordered.join(hours, "user_id").where((F.col("last_event") >= F.col("first_sent_at")) & (F.col("first_event") <= end))
    visits = seen.groupBy(*CELL, "user_id").agg(F.min(F.array_min(F.filter("checkouts", _in_time))).alias("first_checkout"),
                                               F.lit(True).alias("visited"))
    return ordered.join(visits, [*CELL, "user_id"], "left").groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("recipients"), F.count_if("visited").alias("visited"),
        F.count("first_checkout").alias("checked_out"), F.count_if(F.col("last_order") >= F.col("first_checkout")).alias("ordered"))


def audit(members: DataFrame, sent: DataFrame) -> DataFrame:
    """Members for whom the messages sent differ from the design: ``campaign,
    target_name, user_id, problem, first_sent_at``.

    ``members (campaign, target_name, user_id, to_write)`` are distinct, and
    ``to_write`` tells whether their target was to get a message.  Problems are
    ``holdout_messaged`` (written to by any target of the campaign, but in one
    without a message), ``not_messaged`` and ``not_in_audience``.
    """
    by_campaign = sent.groupBy("campaign", "user_id").agg(F.min("first_sent_at").alias("first_sent_at"))
    holdouts = members.where("NOT to_write").join(by_campaign, ["campaign", "user_id"]).withColumn("problem", F.lit("holdout_messaged"))
    both = members.join(sent, [*CELL, "user_id"], "full")
    problem = (F.when(F.col("to_write").isNull(), "not_in_audience")
               .when(F.col("to_write") & F.col("first_sent_at").isNull(), "not_messaged"))
    others = both.withColumn("problem", problem).where("problem IS NOT NULL")
    columns = [*CELL, "user_id", "problem", "first_sent_at"]
    return holdouts.select(*columns).unionByName(others.select(*columns))
