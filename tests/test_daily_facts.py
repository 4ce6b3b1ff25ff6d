"""Features and daily KPIs from the daily table equal those from raw records."""

import dataclasses
import datetime as dt
import os

import pytest

from promolens.operators import daily_facts as facts
from promolens.operators import measure as m
from promolens.operators.periods import PeriodSet
from promolens.plans import audience_jobs
from promolens.plans.measure import measure
from promolens.session import materialize
from promolens.sources.tables import Warehouse

from builders import d, money, ts, write_tables
from compare import rows_of

CAMPAIGN = "new_cust_welcome"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run(request, spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, request.param))
    run = measure(spark, wh, [CAMPAIGN], everything=True, features=False)
    members = run.spine.select("campaign", "user_id").distinct()
    daily = materialize(facts.daily_facts(wh, last=run.periods.last_day, users=members), "facts")
    return wh, run, members, daily


def test_any_campaign_gets_its_features_from_the_table(run):
    wh, run, _, daily = run
    want = m.user_features(run.spine, wh, run.periods, run.plan)
    got = facts.period_features(daily, run.spine, run.periods, run.plan)
    assert rows_of(got.toPandas(), want.columns) == rows_of(want.toPandas())


def test_each_day_of_the_trend_equals_a_period_that_ends_on_it(run):
    wh, run, members, daily = run
    redeemed = run.spine.select("campaign", "target_name", "user_id", "redeemed_at").distinct()
    labelled = m.label_responders(m.user_features(run.spine, wh, run.periods, run.plan), run.settings)
    labelled = materialize(labelled.where("promo_period = 'promo_period'").join(redeemed, ["campaign", "target_name", "user_id"]), "labelled")
    trend = materialize(facts.cumulative_rollup(facts.member_days(daily, members, run.periods), labelled, run.periods, run.plan), "trend")
    start, last = run.periods.first_day, run.periods.last_day
    names = [c for c, _ in m.feature_columns(run.plan) if c not in ("offer_redeemed", "sent_referral")]
    segment = ["target_name", "responder", "total_segment_size"]
    for day in (start, start + dt.timedelta(30), last):
        periods = PeriodSet([dataclasses.replace(run.periods.periods[0], end_date=day)])
        spine = run.spine.where("promo_period = 'promo_period'")
        one = m.user_features(spine, wh, periods, run.plan).join(labelled.select("target_name", "user_id", "responder"), ["target_name", "user_id"])
        want = m.segment_rollup(one, run.matrix, run.plan).select(*segment, *names)
        got = trend.where(trend["day"] == day).select(*segment, *names)
        assert rows_of(got.toPandas()) == rows_of(want.toPandas()), day


def test_a_rerun_of_one_day_replaces_only_that_day(spark, tmp_path):
    box = lambda n, day, gov: (n, 1, d(day), "2401", "normal", "shipped", n, money(gov), 0)
    boxes = [box(1, "2024-01-01", 10), box(2, "2024-01-02", 20), box(3, "2024-01-03", 30)]
    root, store = str(tmp_path / "tables"), str(tmp_path / "store")
    totals = lambda df: {str(r["day"]): int(r["gov"]) for r in df.collect()}
    write_tables(spark, root, {"order_boxes": boxes})
    assert totals(audience_jobs.user_daily_facts(spark, root, store)) == {"2024-01-01": 10, "2024-01-02": 20, "2024-01-03": 30}
    write_tables(spark, root, {"order_boxes": [box(1, "2024-01-01", 11), box(2, "2024-01-02", 22)]})
    again = lambda day: totals(audience_jobs.user_daily_facts(spark, root, store, days=[d(day)]))
    assert again("2024-01-02") == {"2024-01-01": 10, "2024-01-02": 22, "2024-01-03": 30}
    assert again("2024-01-03") == {"2024-01-01": 10, "2024-01-02": 22}
    assert again("2024-01-03") == {"2024-01-01": 10, "2024-01-02": 22}


def test_days_at_midnight_and_without_values(spark, tmp_path):
    """Records made up for the edges: the business zone's midnight, ties and nulls."""
    root = write_tables(spark, str(tmp_path), {
        "user_accounts": [(1, None, "x1", None, ts("2023-01-01"))],
        "membership_changes": [(1, 1, ts("2024-01-02 04:59:59"), 0), (2, 1, ts("2024-01-02 05:00:00"), 2), (3, 1, ts("2024-01-02 05:00:00"), 4),
                               (4, 2, ts("2024-01-05 12:00:00"), None)],
        "order_boxes": [(9, 1, d("2024-01-09"), "2402", "gift", "pending", None, None, 2), (9, 1, d("2024-01-09"), "2402", "gift", "pending", None, None, 2),
                        (10, 3, d("2024-01-09"), "2402", "normal", None, 1, money(5), 1)],
        "referral_invites": [(1, 3, None, ts("2024-01-03 12:00:00"))],
        "app_events": [(1, "ios", "x1", "open", ts("2024-01-04"), ts("2024-01-04"))]})
    got = {(r["user_id"], str(r["day"])): r.asDict() for r in facts.daily_facts(Warehouse(spark, root)).collect()}
    assert got.keys() == {(1, "2024-01-01"), (1, "2024-01-02"), (2, "2024-01-05"), (1, "2024-01-09"), (3, "2024-01-03"), (1, "2024-01-04")}
    assert got[1, "2024-01-01"]["activated"] and got[1, "2024-01-01"]["active_after"]
    assert got[1, "2024-01-02"]["canceled"] and got[1, "2024-01-02"]["active_after"]
    assert got[2, "2024-01-05"]["active_after"] is False
    assert (got[1, "2024-01-09"]["schedules"], got[1, "2024-01-09"]["dessert_boxes"], got[1, "2024-01-09"]["gov"]) == ([], 1, 0)
    assert got[3, "2024-01-03"]["sent_referral"] and got[3, "2024-01-03"]["invited"] == []
    assert got[1, "2024-01-04"]["used_the_app"] and got[1, "2024-01-04"]["app_at_midnight"]
