"""Per-user features over cumulative periods.

Every family follows the same plan:

1. prune and filter the fact table (a raw UTC range one day wider than the
   periods lets Parquet skip row groups; the exact local-date test follows)
   and keep only rows of members when there is a member list,
2. pre-aggregate per user and day, so a user holding a large share of the
   rows collapses to one row per day during partial aggregation,
3. join to the members' campaigns (shuffle on ``user_id``; skewed keys are
   split by adaptive execution),
4. expand each day into the periods holding it (a literal array, no join),
5. aggregate per ``(campaign, user_id, promo_period)``.

Without a member list the features cover every user, for one set of
periods (the standalone reports).
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.dates import local_date, ts_literal, utc_bounds, week_gap
from promolens.functions.text import ordinal
from promolens.operators.periods import PeriodSet

PLAN_EVENT = "Subscription Plan Changed"
ACTIVE_CODES = (0, 1, 4)
PLAN_FIELDS = ("new_plan_dinners", "new_plan_servings", "old_plan_dinners", "old_plan_servings")


@dataclasses.dataclass(frozen=True)
class Scope:
    """What to measure over: periods, and optionally the members
    (``campaign, user_id``, distinct) whose features are wanted."""
    periods: PeriodSet
    members: DataFrame | None = None

    @property
    def keyed(self) -> bool:
        return self.members is not None

    @property
    def keys(self) -> list[str]:
        return ["campaign"] if self.keyed else []

    def of_members(self, rows: DataFrame) -> DataFrame:
        """The rows of members (all rows without a member list), so that
        nothing is aggregated for anyone else."""
        if self.members is None:
            return rows
        return rows.join(self.members.select("user_id"), "user_id", "left_semi")

    def attach(self, daily: DataFrame, day: str = "day", **kw) -> DataFrame:
        if self.members is not None:
            daily = daily.join(self.members.select("campaign", "user_id"), "user_id")
        return self.periods.expand(daily, day, self.keyed, **kw)

    def local_window(self, ts: str) -> Column:
        lo, hi = utc_bounds(self.periods.first_day, self.periods.last_day)
        return (F.col(ts) >= ts_literal(lo)) & (F.col(ts) < ts_literal(hi))

    def upto_window(self, ts: str) -> Column:
        _, hi = utc_bounds(self.periods.first_day, self.periods.last_day)
        return F.col(ts) < ts_literal(hi)


def _in_days(day: Column, scope: Scope) -> Column:
    return day.between(F.lit(scope.periods.first_day), F.lit(scope.periods.last_day))


# -- membership -------------------------------------------------------------

def subscription_changes(changes: DataFrame, scope: Scope) -> DataFrame:
    """``activated`` / ``reactivated`` / ``canceled``: some change with code
    0 / 1 / 2 whose local date is in the period.  A row per user and period
    with any change; a null code sets no flag."""
    ct = F.col("change_type")
    daily = (scope.of_members(changes.where(scope.local_window("created_at")))
             .select("user_id", local_date(F.col("created_at")).alias("day"), "change_type")
             .where(_in_days(F.col("day"), scope))
             .groupBy("user_id", "day")
             .agg(F.coalesce(F.bool_or(ct == 0), F.lit(False)).alias("activated"),
                  F.coalesce(F.bool_or(ct == 1), F.lit(False)).alias("reactivated"),
                  F.coalesce(F.bool_or(ct == 2), F.lit(False)).alias("canceled")))
    return (scope.attach(daily)
            .groupBy(*scope.keys, "user_id", "promo_period")
            .agg(*[F.bool_or(c).alias(c) for c in ("activated", "reactivated", "canceled")]))


def latest_change(change_type: Column, created_at: Column) -> Column:
    """Aggregate picking the deciding change: latest ``created_at``, ties to
    the highest code, a null code lowest (struct ordering puts nulls first)."""
    return F.max(F.struct(created_at.alias("created_at"), change_type.alias("change_type")))


def is_active(change_type: Column) -> Column:
    return F.coalesce(change_type.isin(*ACTIVE_CODES), F.lit(False))


def change_rank(change_type: Column, created_at: Column) -> Column:
    """One number that orders changes as :func:`latest_change` does, so that
    the greatest can be found without sorting: microseconds times 16, plus the
    code (codes above 13 count as 14) and one; a null code adds nothing."""
    code = F.when(change_type >= 0, F.least(change_type, F.lit(14)) + 1).otherwise(0)
    return F.unix_micros(created_at.cast("timestamp")) * 16 + code


def rank_is_active(rank: Column) -> Column:
    return F.coalesce((F.pmod(rank, F.lit(16)) - 1).isin(*ACTIVE_CODES), F.lit(False))


def active_at_end(changes: DataFrame, scope: Scope) -> DataFrame:
    """Active at the period end: the deciding change among those with local
    date on or before the end (no lower bound) has code 0, 1 or 4."""
    daily = (scope.of_members(changes.where(scope.upto_window("created_at")))
             .select("user_id", change_rank(F.col("change_type"), F.col("created_at")).alias("rank"),
                     local_date(F.col("created_at")).alias("day"))
             .groupBy("user_id", "day").agg(F.max("rank").alias("last")))
    return (scope.attach(daily, lower_bound=False)
            .groupBy(*scope.keys, "user_id", "promo_period")
            .agg(F.max("last").alias("last"))
            .select(*scope.keys, "user_id", "promo_period",
                    rank_is_active(F.col("last")).alias("active_at_end")))


# -- boxes ------------------------------------------------------------------

def counts_as_ordered(status: Column, schedule_type: Column | None = None) -> Column:
    """A box counts when its status is known and not canceled (and, for
    delivery dates, its schedule type is the regular ``normal``)."""
    ok = status.isNotNull() & (status != "canceled")
    return ok if schedule_type is None else ok & (schedule_type == "normal")


def valid_boxes(boxes: DataFrame, start, end) -> DataFrame:
    """Boxes dated ``start``..``end`` that count as ordered; rows as stored."""
    return boxes.where(F.col("delivery_date").between(F.lit(start), F.lit(end))
                       & counts_as_ordered(F.col("status"), F.col("delivery_schedule_type")))


def schedule_deliveries(boxes: DataFrame, scope: Scope) -> DataFrame:
    """Each user's first valid delivery date per schedule and period."""
    valid = (valid_boxes(boxes, scope.periods.first_day, scope.periods.last_day)
             .select(F.col("internal_user_id").alias("user_id"), "delivery_schedule_name",
                     F.col("delivery_date").alias("day")))
    daily = scope.of_members(valid).distinct()
    return (scope.attach(daily)
            .groupBy(*scope.keys, "user_id", "promo_period", "delivery_schedule_name")
            .agg(F.min("day").alias("delivery_date")))


def nth_box_column(n: int) -> str:
    return f"ordered_{ordinal(n)}_box"


def ds_column(ds: str) -> str:
    return f"ordered_ds_{ds}"


def boxes_ordered(boxes: DataFrame, scope: Scope, ns: Sequence[int] = (),
                  schedules: Sequence[str] = (), deliveries: DataFrame | None = None) -> DataFrame:
    """Boxes per user and period: one box per schedule's first delivery date.

    ``total_boxes_ordered`` counts those dates; ``gov`` and
    ``desserts_ordered`` cover every counted box (any schedule type) on a
    box date, each box once even when two schedules share the date.  Also
    one flag per requested box number ``n`` (the stored ``nth_delivery``)
    and per named schedule.
    """
    sd = deliveries if deliveries is not None else schedule_deliveries(boxes, scope)
    keys = [*scope.keys, "user_id", "promo_period"]
    ds_flags = (sd.groupBy(*keys)
                .agg(*[F.bool_or(F.col("delivery_schedule_name") == F.lit(s)).alias(ds_column(s)) for s in schedules])
                if schedules else None)
    box_dates = sd.select(*keys, F.col("delivery_date").alias("day")).distinct()
    nth = F.col("nth_delivery")
    counted = (boxes.where(F.col("delivery_date").between(F.lit(scope.periods.first_day), F.lit(scope.periods.last_day))
                           & counts_as_ordered(F.col("status")))
               .select(F.col("internal_user_id").alias("user_id"), F.col("delivery_date").alias("day"), "box_id",
                       "gov", "dessert_plates", "nth_delivery"))
    per_day = (scope.of_members(counted).groupBy("user_id", "day", "box_id")
               .agg(F.first("gov").alias("gov"), F.first("dessert_plates").alias("dessert_plates"),
                    F.first("nth_delivery").alias("nth_delivery"))
               .groupBy("user_id", "day")
               .agg(F.sum("gov").alias("gov"),
                    F.count_if(F.col("dessert_plates") > 0).alias("desserts"),
                    *[F.bool_or(nth == n).alias(nth_box_column(n)) for n in ns]))
    out = (box_dates.join(per_day, ["user_id", "day"], "left")
           .groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("total_boxes_ordered"),
                F.coalesce(F.sum("gov"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("gov"),
                F.coalesce(F.sum("desserts"), F.lit(0)).cast("bigint").alias("desserts_ordered"),
                *[F.coalesce(F.bool_or(nth_box_column(n)), F.lit(False)).alias(nth_box_column(n)) for n in ns]))
    if ds_flags is not None:
        out = out.join(ds_flags, keys, "left")
    return out


def first_delivery_cohort(deliveries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each user's earliest first-delivery date over all periods."""
    return deliveries.groupBy(*keys, "user_id").agg(F.min("delivery_date").alias("first_delivery_date"))


def first_four_weeks(deliveries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Boxes in the first four weeks from the cohort date, and whether one
    falls in week four (week gaps count Sunday boundaries crossed)."""
    dates = deliveries.select(*keys, "user_id", "delivery_date").distinct()
    cohort = first_delivery_cohort(deliveries, keys)
    w = week_gap(F.col("first_delivery_date"), F.col("delivery_date"))
    return (dates.join(cohort, [*keys, "user_id"])
            .groupBy(*keys, "user_id")
            .agg(F.count_if(w < 4).cast("bigint").alias("num_boxes_first_4_weeks"),
                 F.coalesce(F.bool_or(w == 3), F.lit(False)).alias("ordered_week_4")))


# -- web, gift cards, app, referrals -----------------------------------------

def json_int(text: Column) -> Column:
    """A JSON field read as an integer when it is a whole number or a string
    of digits; null for null, words or broken JSON."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def plan_sizes(web: DataFrame) -> DataFrame:
    """Plan-change events with their four plan numbers parsed (one JSON
    parse per row) and ``new``/``old`` plan sizes (dinners x servings)."""
    parsed = web.select("*", F.json_tuple(F.col("properties"), *PLAN_FIELDS).alias(*[f"_{f}" for f in PLAN_FIELDS]))
    ints = {f: json_int(F.col(f"_{f}")) for f in PLAN_FIELDS}
    return (parsed.select(*web.columns,
                          *[ints[f].alias(f) for f in PLAN_FIELDS])
            .withColumn("new", F.col("new_plan_dinners").cast("bigint") * F.col("new_plan_servings"))
            .withColumn("old", F.col("old_plan_dinners").cast("bigint") * F.col("old_plan_servings")))


def plan_changes(web: DataFrame, scope: Scope) -> DataFrame:
    """``upgraded`` / ``downgraded``: some plan change in the period whose new
    plan size is larger / smaller than the old one."""
    ev = (web.where((F.col("event") == PLAN_EVENT) & F.col("user_id").isNotNull() & scope.local_window("client_timestamp"))
          .select("user_id", "client_timestamp", "properties"))
    daily = (plan_sizes(scope.of_members(ev))
             .where(F.col("new").isNotNull() & F.col("old").isNotNull() & (F.col("new") != F.col("old")))
             .select("user_id", local_date(F.col("client_timestamp")).alias("day"), "new", "old")
             .where(_in_days(F.col("day"), scope))
             .groupBy("user_id", "day")
             .agg(F.bool_or(F.col("new") > F.col("old")).alias("upgraded"),
                  F.bool_or(F.col("new") < F.col("old")).alias("downgraded")))
    return (scope.attach(daily)
            .groupBy(*scope.keys, "user_id", "promo_period")
            .agg(F.bool_or("upgraded").alias("upgraded"), F.bool_or("downgraded").alias("downgraded")))


def gift_card_purchase(gift_orders: DataFrame, scope: Scope) -> DataFrame:
    """Senders of a gift card in the period, with their distinct orders."""
    sent = (gift_orders.where(scope.local_window("gift_card_order_placed_at"))
            .select(F.col("sender_internal_user_id").alias("user_id"),
                    local_date(F.col("gift_card_order_placed_at")).alias("day"), "gift_card_order_id"))
    daily = (scope.of_members(sent).where(_in_days(F.col("day"), scope))
             .groupBy("user_id", "day")
             .agg(F.count_distinct("gift_card_order_id").alias("orders")))
    return (scope.attach(daily)
            .groupBy(*scope.keys, "user_id", "promo_period")
            .agg(F.lit(True).alias("gift_card_purchase"), F.sum("orders").cast("bigint").alias("orders")))


def used_the_app(app_events: DataFrame, user_accounts: DataFrame, scope: Scope) -> DataFrame:
    """Users with an app event in the period, reached through the account's
    external id (exact text).  Times are taken as stored: an event counts
    when its date is on or after the start and it is at or before midnight
    that begins the end date."""
    first, last = scope.periods.first_day, scope.periods.last_day
    ts = F.col("client_timestamp")
    day = F.to_date(ts)
    accounts = scope.of_members(user_accounts.where(F.col("external_id").isNotNull()).select(
        F.col("external_id").alias("external_user_id"), F.col("internal_user_id").alias("user_id")))
    events = app_events.where(F.col("external_user_id").isNotNull()
                              & (ts >= F.lit(first).cast("timestamp_ntz"))
                              & (ts <= F.lit(last).cast("timestamp_ntz")))
    if scope.keyed:
        events = events.join(accounts.select("external_user_id"), "external_user_id", "left_semi")
    daily = (events.select("external_user_id", "client_timestamp", day.alias("day"))
             .groupBy("external_user_id", "day")
             .agg(F.bool_or(ts == F.col("day").cast("timestamp_ntz")).alias("midnight")))
    users_daily = daily.join(accounts, "external_user_id").select("user_id", "day", "midnight")
    d = F.col("day")
    holds = lambda p: (p["start_date"] <= d) & ((d < p["end_date"]) | ((d == p["end_date"]) & F.col("midnight")))
    return (scope.attach(users_daily, holds=holds)
            .groupBy(*scope.keys, "user_id", "promo_period")
            .agg(F.lit(True).alias("used_the_app")))


def referrals_sent(invites: DataFrame, scope: Scope) -> DataFrame:
    """Distinct friend addresses invited (exact text, nulls not counted) and
    whether any invite was sent, per user and period."""
    sent = (invites.where(scope.local_window("sent_at"))
            .select(F.col("referrer_internal_user_id").alias("user_id"),
                    local_date(F.col("sent_at")).alias("day"), "sent_to_email"))
    daily = scope.of_members(sent).where(_in_days(F.col("day"), scope)).distinct()
    return (scope.attach(daily)
            .groupBy(*scope.keys, "user_id", "promo_period")
            .agg(F.count_distinct("sent_to_email").cast("bigint").alias("num_referrals_sent"),
                 F.lit(True).alias("sent_referral")))


# -- offers and discounts -----------------------------------------------------

def offer_redemption(offers: DataFrame) -> DataFrame:
    """Users who redeemed an offer campaign's discount at any time, with the
    first redemption and the number of offer rows of that group."""
    return (offers.groupBy(F.col("internal_user_id").alias("user_id"), "offer_campaign_name", "discount_name")
            .agg(F.min("offer_redeemed_at").alias("first_redeemed_at"), F.count(F.lit(1)).alias("grants"))
            .where(F.col("first_redeemed_at").isNotNull()))


def discount_redemption(discounts: DataFrame, grants: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Users who redeemed a discount granted to them, by discount name, and when
    first: the redemption must name the grant's id and come from the granted user."""
    g = grants.join(discounts.select(F.col("id").alias("discount_id"), F.col("name").alias("discount_name")),
                    "discount_id").select(F.col("id").alias("grant_id"), "user_id", "discount_name")
    r = redemptions.select("redemption_id", F.col("internal_user_id").alias("user_id"),
                           F.col("discount_or_promo_id").alias("grant_id"), "redeemed_at")
    return (g.join(r, ["grant_id", "user_id"])
            .groupBy("user_id", "discount_name")
            .agg(F.count_distinct("redemption_id").cast("bigint").alias("redemptions"), F.min("redeemed_at").alias("first_redeemed_at")))
