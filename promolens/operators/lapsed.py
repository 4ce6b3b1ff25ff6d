"""Members who had left before a campaign, and drawing lists of such users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.dates import local_date
from promolens.operators import features as feat
from promolens.operators.periods import PeriodSet

# Days inactive up to which a member falls into each class.
INACTIVE_DAYS = {"1-30": 30, "31-90": 90, "91-180": 180, "181+": None}


def lapsed_members(changes: DataFrame, members: DataFrame, starts: DataFrame) -> DataFrame:
    """``campaign, user_id, start_date, since, back``: the ``members (campaign,
    user_id)`` whose subscription was inactive on the day before their
    campaign's start (``starts: campaign, start_date``).

    ``since`` is the date on which that inactive stretch began, ``back`` that of
    their first reactivation from the start on.  The stretch begins with the
    first change after the last one that left the user active, so two
    aggregations find it, whatever the length of the history.
    """
    key = ["campaign", "user_id"]
    # Changes at the same instant count as one, which the highest code decides.
    instants = (changes.join(members.select("user_id").distinct(), "user_id", "left_semi").groupBy("user_id", "created_at")
                .agg(F.max(feat.change_rank(F.col("change_type"), F.col("created_at"))).alias("rank"),
                     F.coalesce(F.bool_or(F.col("change_type") == 1), F.lit(False)).alias("reactivated")))
    history = (members.select(*key).distinct().join(starts, "campaign").join(instants, "user_id")
               .withColumn("day", local_date(F.col("created_at"))).repartition(*key))
    before = F.col("day") < F.col("start_date")
    ended = history.groupBy(*key, "start_date").agg(
        F.max(F.when(before, F.col("rank"))).alias("last"),
        F.max(F.when(before & feat.rank_is_active(F.col("rank")), F.col("created_at"))).alias("active_at"),
        F.min(F.when(~before & F.col("reactivated"), F.col("day"))).alias("back"))
    lapsed = ended.where(F.col("last").isNotNull() & ~feat.rank_is_active(F.col("last"))).select(*key, "active_at", "back")
    return (history.where(before).join(lapsed, key)
            .where(F.col("active_at").isNull() | (F.col("created_at") > F.col("active_at")))
            .groupBy(*key, "start_date", "back").agg(F.min("day").alias("since")))


def reactivation_by_inactivity(lapsed: DataFrame, periods: PeriodSet) -> DataFrame:
    """How many of the ``lapsed_members`` reactivated by the end of each period,
    by how long they had been inactive."""
    days = F.datediff("start_date", "since")
    label = F.lit(None).cast("string")
    for name, most in reversed(INACTIVE_DAYS.items()):
        label = F.lit(name) if most is None else F.when(days <= most, name).otherwise(label)
    p = F.col("_p")
    return (periods.attach(lapsed.withColumn("inactive_days", label)).withColumn("_p", F.explode("_periods"))
            .groupBy("campaign", p["promo_period"].alias("promo_period"), "inactive_days")
            .agg(F.count(F.lit(1)).alias("lapsed_members"), F.count_if(F.col("back") <= p["end_date"]).alias("reactivated_members"))
            .withColumn("reactivation_rate", F.col("reactivated_members") / F.col("lapsed_members")))


def draw_groups(users: DataFrame, control_share: float, seed: int) -> DataFrame:
    """``user_id, test_group``: each user is drawn into ``Control`` with the given
    chance, else into ``Test``.  A user's draw depends on nothing but the id
    and the seed, so neither the order nor the number of rows changes it."""
    draw = F.pmod(F.xxhash64(F.lit(seed).cast("long"), F.col("user_id")), F.lit(1 << 32)) / float(1 << 32)
    return users.select("user_id").distinct().withColumn("test_group", F.when(draw < control_share, "Control").otherwise("Test"))
