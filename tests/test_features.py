"""Feature families on small made-up facts, one case per rule."""

import datetime as dt

from promolens.operators import features as feat
from promolens.operators.periods import PeriodSet

from builders import SCHEMAS, d, money, ts

PERIODS = PeriodSet.fixed(dt.date(2024, 1, 8), {"promo_period": dt.date(2024, 1, 14),
                                                "post_promo_period": dt.date(2024, 1, 28)})
SCOPE = feat.Scope(PERIODS)


def df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_tied_latest_change_highest_code_wins(spark):
    c = df(spark, "membership_changes", [(1, 1, ts("2024-01-10 12:00:00"), 0), (2, 1, ts("2024-01-10 12:00:00"), 2),
                                         (3, 2, ts("2024-01-10 12:00:00"), None), (4, 2, ts("2024-01-10 12:00:00"), 1)])
    got = {(r["user_id"], r["promo_period"]): r["active_at_end"] for r in feat.active_at_end(c, SCOPE).collect()}
    assert got[(1, "promo_period")] is False
    assert got[(2, "promo_period")] is True


def test_plan_changes_products(spark):
    # made-up plan-change events: 2x3 -> 3x2 is no change; 2x2 -> 3x2 up then back down; broken JSON ignored
    ev = df(spark, "web_track_events", [
        (1, 1, "Subscription Plan Changed", ts("2024-01-09 12:00:00"), ts("2024-01-09 12:00:00"),
         '{"old_plan_dinners":2,"old_plan_servings":3,"new_plan_dinners":3,"new_plan_servings":2}'),
        (2, 2, "Subscription Plan Changed", ts("2024-01-09 12:00:00"), ts("2024-01-09 12:00:00"),
         '{"old_plan_dinners":2,"old_plan_servings":2,"new_plan_dinners":"3","new_plan_servings":2}'),
        (3, 2, "Subscription Plan Changed", ts("2024-01-10 12:00:00"), ts("2024-01-10 12:00:00"),
         '{"old_plan_dinners":3,"old_plan_servings":2,"new_plan_dinners":2,"new_plan_servings":2}'),
        (4, 3, "Subscription Plan Changed", ts("2024-01-10 12:00:00"), ts("2024-01-10 12:00:00"), '{"old_plan_din'),
        (5, 3, "subscription plan changed", ts("2024-01-10 12:00:00"), ts("2024-01-10 12:00:00"),
         '{"old_plan_dinners":2,"old_plan_servings":2,"new_plan_dinners":4,"new_plan_servings":2}'),
    ])
    got = {(r["user_id"], r["promo_period"]): (r["upgraded"], r["downgraded"]) for r in feat.plan_changes(ev, SCOPE).collect()}
    assert got == {(2, "promo_period"): (True, True), (2, "post_promo_period"): (True, True)}


def test_app_events_on_end_date_only_at_midnight(spark):
    acc = df(spark, "user_accounts", [(10, None, "abc", None, ts("2023-01-01 00:00:00"))])
    ev = df(spark, "app_events", [(1, "ios", "abc", "open", ts("2024-01-14 00:00:00"), ts("2024-01-14 00:00:00")),
                                  (2, "ios", "ABC", "open", ts("2024-01-10 09:00:00"), ts("2024-01-10 09:00:00"))])
    one = feat.Scope(PeriodSet.fixed(dt.date(2024, 1, 8), {"promo_period": dt.date(2024, 1, 14)}))
    assert [(r["user_id"], r["promo_period"]) for r in feat.used_the_app(ev, acc, one).collect()] == [(10, "promo_period")]
    ev2 = df(spark, "app_events", [(3, "ios", "abc", "open", ts("2024-01-14 09:00:00"), ts("2024-01-14 09:00:00"))])
    assert feat.used_the_app(ev2, acc, one).count() == 0


def test_referrals_distinct_and_null_address(spark):
    inv = df(spark, "referral_invites", [(1, 1, "f@x", ts("2024-01-09 12:00:00")), (2, 1, "f@x", ts("2024-01-10 12:00:00")),
                                         (3, 2, None, ts("2024-01-10 12:00:00"))])
    got = {(r["user_id"], r["promo_period"]): (r["num_referrals_sent"], r["sent_referral"])
           for r in feat.referrals_sent(inv, SCOPE).collect()}
    assert got[(1, "promo_period")] == (1, True)
    assert got[(2, "promo_period")] == (0, True)


def test_gift_cards_loaded_twice_count_once(spark):
    g = df(spark, "gift_card_orders", [(7, 1, ts("2024-01-09 12:00:00"), money(25), None)] * 2
           + [(8, 1, ts("2024-01-20 12:00:00"), money(25), None)])
    got = {(r["user_id"], r["promo_period"]): r["orders"] for r in feat.gift_card_purchase(g, SCOPE).collect()}
    assert got == {(1, "promo_period"): 1, (1, "post_promo_period"): 2}


def test_boxes_two_schedules_share_a_date_and_copies(spark):
    b = df(spark, "order_boxes", [
        (1, 1, d("2024-01-10"), "2402", "normal", "shipped", 1, money(50), 1),
        (1, 1, d("2024-01-10"), "2402", "normal", "shipped", 1, money(50), 1),
        (2, 1, d("2024-01-10"), "2403", "normal", "shipped", 2, money(30), 0),
        (3, 1, d("2024-01-12"), "2402", "normal", "shipped", 3, money(20), 0),
        (4, 1, d("2024-01-12"), "2402", "gift", None, None, money(99), 1),
    ])
    got = {r["promo_period"]: (r["total_boxes_ordered"], float(r["gov"]), r["desserts_ordered"])
           for r in feat.boxes_ordered(b, SCOPE).collect()}
    assert got["promo_period"] == (1, 80.0, 1)


def test_week_gap_counts_sunday_boundaries(spark):
    from pyspark.sql import functions as F
    from promolens.functions.dates import week_gap
    r = spark.createDataFrame([(d("2024-01-13"), d("2024-01-14")), (d("2024-01-14"), d("2024-01-20"))], "a date, b date")
    assert [x[0] for x in r.select(week_gap(F.col("a"), F.col("b"))).collect()] == [1, 0]
