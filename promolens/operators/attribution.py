"""Crediting boxes to campaigns, so that revenue adds up although campaigns
overlap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNCLAIMED = "(none)"


def credit_boxes(boxes: DataFrame, recipients: DataFrame, windows: dict[str, tuple[dt.date, dt.date] | None]) -> DataFrame:
    """One row per campaign of ``windows`` and one for boxes that none claims:
    ``campaign, claimed_boxes, credited_boxes, credited_users, credited_gov``.

    A campaign claims the boxes that its ``recipients (campaign, user_id)``
    got within its window, both days included; one without a window claims
    nothing.  Of several, the campaign that started last is credited, and of
    those the first by name.  ``boxes (box_id, user_id, delivery_date, gov)``
    may repeat.  A user's claims are one short array, at most as long as the
    list of campaigns, so each box stays a single row.
    """
    spark = boxes.sparkSession
    order = sorted((c for c, w in windows.items() if w), key=lambda c: (-windows[c][0].toordinal(), c))
    ranked = spark.createDataFrame([(c, i, *windows[c]) for i, c in enumerate(order)],
                                   "campaign string, rank int, first date, last date")
    claims = (recipients.select("campaign", "user_id").join(ranked, "campaign")
              .groupBy("user_id").agg(F.sort_array(F.collect_set(F.struct("rank", "campaign", "first", "last"))).alias("claims")))
    day = F.col("delivery_date")
    own = F.filter("claims", lambda c: (c["first"] <= day) & (day <= c["last"]))
    named = F.transform(own, lambda c, i: F.struct(c["campaign"].alias("campaign"), F.lit(1).alias("claimed"), (i == 0).alias("credited")))
    nobody = F.array(F.struct(F.lit(UNCLAIMED).alias("campaign"), F.lit(0).alias("claimed"), F.lit(True).alias("credited")))
    credited = F.col("credited")
    totals = (boxes.select("box_id", "user_id", "delivery_date", "gov").distinct().join(claims, "user_id", "left")
              .select("user_id", "gov", F.inline(F.when(F.size(own) > 0, named).otherwise(nobody)))
              .groupBy("campaign").agg(
                  F.sum("claimed").alias("claimed_boxes"), F.count_if(credited).alias("credited_boxes"),
                  F.count_distinct(F.when(credited, F.col("user_id"))).alias("credited_users"),
                  F.sum(F.when(credited, F.col("gov"))).alias("credited_gov")))
    every = spark.createDataFrame([(c,) for c in [*windows, UNCLAIMED]], "campaign string")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return every.join(totals, "campaign", "left").select(
        "campaign", count("claimed_boxes"), count("credited_boxes"), count("credited_users"),
        F.coalesce("credited_gov", F.lit(0)).cast("decimal(28,2)").alias("credited_gov"))
