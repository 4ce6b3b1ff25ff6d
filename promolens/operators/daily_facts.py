"""A daily table of user behaviour, and what campaigns measure from it.

The raw records are read once, into one row per user and day.  Its columns can
be merged over any days: flags by *or*, numbers by sum, lists by union, and the
subscription status by taking the latest.  So a campaign of any dates gets its
features from this table alone, and a late record changes a single day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens import spec
from promolens.functions.dates import local_date, ts_literal, utc_bounds, week_gap
from promolens.operators import features as feat
from promolens.operators import measure as m
from promolens.operators.periods import PeriodSet

FLAGS = ("activated", "reactivated", "canceled", "upgraded", "downgraded", "sent_referral", "used_the_app", "app_at_midnight")
LISTS = ("schedules", "nth_deliveries", "invited")
SCHEMA = ("user_id bigint, day date, activated boolean, reactivated boolean, canceled boolean, active_after boolean, "
          "schedules array<string>, nth_deliveries array<int>, gov decimal(28,2), dessert_boxes bigint, upgraded boolean, "
          "downgraded boolean, gift_cards bigint, sent_referral boolean, invited array<string>, used_the_app boolean, "
          "app_at_midnight boolean")
COLUMNS = [column.split()[0] for column in SCHEMA.split(", ")]


def daily_facts(wh, first: dt.date | None = None, last: dt.date | None = None, users: DataFrame | None = None) -> DataFrame:
    """``SCHEMA``: a row per user and day with a membership change, a box that
    counts, a plan change, a gift card order, an invite or app use.

    ``first`` and ``last`` limit the days, ``users (user_id)`` the users; both are
    applied before anything is aggregated.  Days are those of the business zone,
    but the stored date for app events.  Flags that don't apply are false,
    numbers 0 and lists empty; ``active_after`` (the status that the day's
    changes leave) is null on days without changes.
    """
    def dated(table: DataFrame, day: Column, raw: str) -> DataFrame:
        """Rows of the wanted days; the range of the raw column reaches the scan."""
        as_date = table.schema[raw].dataType.simpleString() == "date"
        literal = lambda t: F.lit(t.date()) if as_date else ts_literal(t)
        if first:
            table = table.where((F.col(raw) >= literal(utc_bounds(first, first)[0])) & (day >= F.lit(first)))
        if last:
            table = table.where((F.col(raw) < literal(utc_bounds(last, last)[1])) & (day <= F.lit(last)))
        return table

    def rows(table: DataFrame, user: str, day: Column, raw: str, *columns: Column | str) -> DataFrame:
        found = dated(table.where(F.col(user).isNotNull()), day, raw).select(F.col(user).alias("user_id"), day.alias("day"), *columns)
        return found if users is None else found.join(users.select("user_id"), "user_id", "left_semi")

    key = ["user_id", "day"]
    kind = F.col("change_type")
    changes = rows(wh.membership_changes, "user_id", local_date(F.col("created_at")), "created_at", "created_at", "change_type")
    membership = changes.groupBy(*key).agg(
        F.bool_or(kind == 0).alias("activated"), F.bool_or(kind == 1).alias("reactivated"), F.bool_or(kind == 2).alias("canceled"),
        feat.rank_is_active(F.max(feat.change_rank(kind, F.col("created_at")))).alias("active_after"))

    regular = F.when(F.col("delivery_schedule_type") == "normal", F.col("delivery_schedule_name"))
    counted = rows(wh.order_boxes.where(feat.counts_as_ordered(F.col("status"))), "internal_user_id", F.col("delivery_date"),
                   "delivery_date", "box_id", regular.alias("schedule"), "nth_delivery", "gov", F.col("dessert_plates").alias("plates"))
    boxes = counted.distinct().groupBy(*key).agg(
        F.collect_set("schedule").alias("schedules"), F.collect_set("nth_delivery").alias("nth_deliveries"),
        F.sum("gov").alias("gov"), F.count_if(F.col("plates") > 0).alias("dessert_boxes"))

    web = wh.web_track_events.where(F.col("event") == feat.PLAN_EVENT)
    sizes = feat.plan_sizes(rows(web, "user_id", local_date(F.col("client_timestamp")), "client_timestamp", "properties"))
    plans = sizes.where(F.col("new") != F.col("old")).groupBy(*key).agg(
        F.bool_or(F.col("new") > F.col("old")).alias("upgraded"), F.bool_or(F.col("new") < F.col("old")).alias("downgraded"))

    sent = F.col("gift_card_order_placed_at")
    gifts = rows(wh.gift_card_orders, "sender_internal_user_id", local_date(sent), "gift_card_order_placed_at", "gift_card_order_id").groupBy(*key).agg(
        F.count_distinct("gift_card_order_id").alias("gift_cards"))
    invites = rows(wh.referral_invites, "referrer_internal_user_id", local_date(F.col("sent_at")), "sent_at", "sent_to_email").groupBy(*key).agg(
        F.lit(True).alias("sent_referral"), F.collect_set("sent_to_email").alias("invited"))

    accounts = wh.user_accounts.where(F.col("external_id").isNotNull()).select(
        F.col("internal_user_id").alias("user_id"), F.col("external_id").alias("external_user_id"))
    if users is not None:
        accounts = accounts.join(users.select("user_id"), "user_id", "left_semi")
    at = F.col("client_timestamp")
    used = dated(wh.app_events.where(F.col("external_user_id").isNotNull()), F.to_date(at), "client_timestamp")
    app = (used.groupBy("external_user_id", F.to_date(at).alias("day"))
           .agg(F.bool_or(at == F.to_date(at).cast("timestamp_ntz")).alias("app_at_midnight"))
           .join(accounts, "external_user_id")
           .groupBy(*key).agg(F.lit(True).alias("used_the_app"), F.bool_or("app_at_midnight").alias("app_at_midnight")))

    parts = [membership, boxes, plans, gifts, invites, app]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*key).agg(
        *[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in FLAGS], F.bool_or("active_after").alias("active_after"),
        *[F.array_sort(F.flatten(F.collect_list(c))).alias(c) for c in LISTS],
        F.coalesce(F.sum("gov"), F.lit(0)).cast("decimal(28,2)").alias("gov"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("dessert_boxes", "gift_cards")])
    return merged.select(*COLUMNS)


def member_days(facts: DataFrame, members: DataFrame, periods: PeriodSet) -> DataFrame:
    """The facts of ``members (campaign, user_id)`` up to their campaign's last
    day.

    ``inside``: from the campaign's start on.  Earlier days are there for the
    status only.  ``box``: the first date of some delivery schedule within the
    campaign.  ``cohort``: the user's first such date.  ``new_invited``: addresses
    invited for the first time within the campaign.  As all periods begin at
    the campaign's start, what comes first in the campaign comes first in each
    period that reaches so far.
    """
    windows = facts.sparkSession.createDataFrame(
        [(c, p.first_day, p.last_day) for c in periods.campaigns for p in [periods.for_campaign(c)]],
        "campaign string, first date, last date")
    days = (facts.join(members.select("campaign", "user_id").join(windows, "campaign"), "user_id")
            .withColumn("inside", F.col("day") >= F.col("first"))
            .where((F.col("day") <= F.col("last")) & (F.col("inside") | F.col("active_after").isNotNull())))
    user = ["campaign", "user_id"]
    named = lambda kind, column: F.transform(column, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))
    firsts = (days.where("inside").select(*user, "day", F.inline(F.concat(named("schedule", "schedules"), named("address", "invited"))))
              .groupBy(*user, "kind", "value").agg(F.min("day").alias("day"))
              .groupBy(*user, "day").agg(F.bool_or(F.col("kind") == "schedule").alias("box"),
                                         F.count_if(F.col("kind") == "address").alias("new_invited")))
    cohort = F.min(F.when(F.col("box"), F.col("day"))).over(Window.partitionBy(*user))
    return days.join(firsts, [*user, "day"], "left").withColumns({
        "box": F.coalesce("box", F.lit(False)), "new_invited": F.coalesce("new_invited", F.lit(0))}).withColumn("cohort", cohort)


def conditions(plan: m.FeaturePlan) -> dict[str, Column]:
    """Which days of ``member_days`` set each flag that one day decides."""
    inside, box = F.col("inside"), F.col("box")
    found = {c: inside & F.col(c) for c in ("activated", "reactivated", "canceled", "upgraded", "downgraded", "sent_referral")}
    found["gift_card_purchase"] = inside & (F.col("gift_cards") > 0)
    found |= {feat.nth_box_column(n): box & F.array_contains("nth_deliveries", n) for n in plan.ns}
    return found | {feat.ds_column(s): inside & F.array_contains("schedules", s) for s in plan.schedules}


def amounts() -> dict[str, Column]:
    """What each day of ``member_days`` adds to the numbers of a period."""
    on_box_date = lambda c: F.when(F.col("box"), F.col(c)).otherwise(0)
    return {"total_boxes_ordered": F.col("box").cast("int"), "gov": on_box_date("gov"), "desserts_ordered": on_box_date("dessert_boxes"),
            "num_referrals_sent": F.col("new_invited")}


def period_features(facts: DataFrame, spine: DataFrame, periods: PeriodSet, plan: m.FeaturePlan) -> DataFrame:
    """The spine with every planned feature, as ``measure.user_features`` gives
    them, from ``daily_facts`` alone."""
    days = member_days(facts, spine.select("campaign", "user_id").distinct(), periods)
    gap = week_gap(F.col("cohort"), F.col("day"))
    four = days.where("box").groupBy("campaign", "user_id").agg(
        F.count_if(gap < 4).alias("num_boxes_first_4_weeks"), F.bool_or(gap == 3).alias("ordered_week_4"))
    status = F.datediff("day", F.lit(dt.date(1970, 1, 1))) * 2 + F.col("active_after").cast("int")
    app = F.col("inside") & F.col("used_the_app") & ((F.col("day") < F.col("end_date")) | F.col("app_at_midnight"))
    merged = (periods.expand(days, "day", keyed=True, lower_bound=False).groupBy(*m.FEATURE_KEYS)
              .agg((F.pmod(F.max(status), F.lit(2)) == 1).alias("active_at_end"), F.bool_or(app).alias("used_the_app"),
                   *[F.bool_or(c).alias(name) for name, c in conditions(plan).items()],
                   *[F.sum(c).alias(name) for name, c in amounts().items()]))
    return m.fill_features(spine.join(merged, m.FEATURE_KEYS, "left").join(four, ["campaign", "user_id"], "left"), plan)


def daily_changes(days: DataFrame, plan: m.FeaturePlan) -> DataFrame:
    """``campaign, user_id, day`` and, for each feature, by how much the user changes
    its total on that day: a flag counts from the first day that sets it, and the
    status falls by one when it ends."""
    user = Window.partitionBy("campaign", "user_id")
    begins = lambda test: (test & (F.min(F.when(test, F.col("day"))).over(user) == F.col("day"))).cast("int")
    before = F.last(F.col("active_after").cast("int"), ignorenulls=True).over(user.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    moved = F.when(F.col("active_after").isNotNull(), F.col("active_after").cast("int") - F.coalesce(before, F.lit(0)))
    gap = week_gap(F.col("cohort"), F.col("day"))
    own = days.select(
        "campaign", "user_id", F.greatest("day", "first").alias("day"), moved.alias("active_at_end"),
        *[begins(c).alias(name) for name, c in conditions(plan).items()], *[c.alias(name) for name, c in amounts().items()],
        (F.col("box") & (gap < 4)).cast("int").alias("num_boxes_first_4_weeks"), begins(F.col("box") & (gap == 3)).alias("ordered_week_4"))
    # The end of a period is the midnight that begins its last day, so other use counts a day later.
    counts_from = F.when(F.col("app_at_midnight"), F.col("day")).otherwise(F.date_add("day", 1))
    app = (days.where("inside AND used_the_app").groupBy("campaign", "user_id", "last").agg(F.min(counts_from).alias("day"))
           .where(F.col("day") <= F.col("last")).select("campaign", "user_id", "day", F.lit(1).alias("used_the_app")))
    return own.unionByName(app, allowMissingColumns=True)


def cumulative_rollup(days: DataFrame, labelled: DataFrame, periods: PeriodSet, plan: m.FeaturePlan) -> DataFrame:
    """For every day of each campaign, what ``measure.segment_rollup`` gives of a
    period that ends on it: ``campaign, target_name, responder, day``, the segment's
    size and a total per planned feature.

    ``labelled`` holds the members with ``responder`` and ``redeemed_at``.  Nothing is
    measured day by day: the changes of all members are added up per segment and
    day, then summed along the days.  A redemption counts from its own date on.
    """
    segment = ["campaign", "target_name", "responder"]
    members = labelled.select(*segment, "user_id", "start_date", "redeemed_at").distinct()
    redeemed = members.where(F.col("redeemed_at").isNotNull()).select(
        *segment, F.greatest("start_date", local_date(F.col("redeemed_at"))).alias("day"), F.lit(1).alias("offer_redeemed"))
    changes = members.select(*segment, "user_id").join(daily_changes(days, plan), ["campaign", "user_id"]).drop("user_id")
    names = [name for name, _ in m.feature_columns(plan)]
    both = changes.unionByName(redeemed, allowMissingColumns=True)
    moved = both.groupBy(*segment, "day").agg(*[F.sum(name).alias(name) for name in names])
    calendar = days.sparkSession.createDataFrame(
        [(c, p.first_day, p.last_day) for c in periods.campaigns for p in [periods.for_campaign(c)]], "campaign string, first date, last date")
    every = (members.groupBy(*segment).agg(F.count(F.lit(1)).alias("total_segment_size")).join(calendar, "campaign")
             .select(*segment, "total_segment_size", F.explode(F.sequence("first", "last")).alias("day")))
    along = Window.partitionBy(*segment).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return every.join(moved, [*segment, "day"], "left").select(
        *segment, "day", "total_segment_size", *[F.coalesce(F.sum(name).over(along), F.lit(0)).alias(name) for name in names])
