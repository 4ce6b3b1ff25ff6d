"""Lapsed members, contacts and drawn lists, on histories made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from promolens.operators import contacts, lapsed
from promolens.operators.periods import PeriodSet
from promolens.plans import audience_jobs
from promolens.sources import sinks

from builders import SCHEMAS

START = {"a": dt.date(2024, 3, 1), "b": dt.date(2024, 5, 10)}


def local(t):
    return (t - dt.timedelta(hours=5 if t < dt.datetime(2024, 3, 10, 7) else 4)).date()


def walk(history, start):
    """A member's inactive stretch and first reactivation, by reading the history
    instant by instant; None if the member hadn't lapsed."""
    since, active, seen = None, True, False
    for t in sorted({t for t, _ in history if local(t) < start}):
        code = max((c for u, c in history if u == t and c is not None), default=-1)
        if code in (0, 1, 4):
            active = True
        elif active or not seen:
            since, active = local(t), False
        seen = True
    back = min((local(t) for t, c in history if c == 1 and local(t) >= start), default=None)
    return (since, back) if seen and not active else None


def test_lapsed_members_equal_a_walk_through_their_histories(spark):
    draw = random.Random(7)
    day = lambda: dt.datetime(2023, 11, 8) + dt.timedelta(days=draw.randrange(260), hours=draw.choice([0, 4, 5, 12]))
    histories = {u: [(day(), draw.choice([0, 1, 2, 2, 2, 3, 3, 4, None])) for _ in range(draw.randrange(7))] for u in range(300)}
    for own in histories.values():  # some changes at the same instant
        own += [(own[0][0], 3)] if len(own) > 3 else []
    rows = [(i, u, t, c) for u, own in histories.items() for i, (t, c) in enumerate(own)]
    changes = spark.createDataFrame(rows, SCHEMAS["membership_changes"])
    members = spark.createDataFrame([(c, u) for c in START for u in histories] * 2, "campaign string, user_id long")
    starts = spark.createDataFrame(list(START.items()), "campaign string, start_date date")
    found = lapsed.lapsed_members(changes, members, starts)
    got = {(r["campaign"], r["user_id"]): (r["since"], r["back"]) for r in found.collect()}
    want = {(c, u): walk(own, s) for c, s in START.items() for u, own in histories.items()}
    assert got == {k: v for k, v in want.items() if v} and len(got) > 150

    periods = PeriodSet([*PeriodSet.fixed(START["a"], {"promo_period": dt.date(2024, 3, 20), "long_term": dt.date(2024, 6, 1)}, "a").periods])
    rolled = {(r["promo_period"], r["inactive_days"]): r for r in lapsed.reactivation_by_inactivity(found, periods).collect()}
    label = lambda n: "1-30" if n <= 30 else "31-90" if n <= 90 else "91-180" if n <= 180 else "181+"
    own = [(label((START["a"] - v[0]).days), v[1]) for (c, _), v in got.items() if c == "a"]
    for period, end in (("promo_period", dt.date(2024, 3, 20)), ("long_term", dt.date(2024, 6, 1))):
        sizes, back = Counter(n for n, _ in own), Counter(n for n, b in own if b and b <= end)
        assert {n: (r["lapsed_members"], r["reactivated_members"]) for (p, n), r in rolled.items() if p == period} == {
            n: (size, back[n]) for n, size in sizes.items()}


def test_draw_depends_on_ids_and_seed_alone(spark):
    users = spark.range(20_000).select(F.col("id").alias("user_id"))
    groups = lambda df, seed: {r["user_id"] for r in lapsed.draw_groups(df, 0.2, seed).where("test_group = 'Control'").collect()}
    first = groups(users, 1)
    assert groups(users.union(users).orderBy(F.rand()).repartition(3), 1) == first
    assert groups(users.where("user_id % 3 = 0"), 1) == {u for u in first if u % 3 == 0}
    other = groups(users, 2)
    for drawn in (first, other):
        assert abs(len(drawn) - 4000) < 4 * (0.16 * 20_000) ** 0.5
    # Two draws have no more in common than chance gives them.
    assert abs(len(first & other) - 800) < 150


def test_written_lists_hold_the_returned_users(spark, data_dir, tmp_path):
    drawn = audience_jobs.draw_campaign_lists(spark, os.path.join(data_dir, "sf0.01"), folder=str(tmp_path))
    for group in ("Test", "Control"):
        stored = sorted(int(r["user_id"]) for r in sinks.read_csv_dataset(spark, f"{tmp_path}/{group}").collect())
        assert stored == sorted(r["user_id"] for r in drawn.where(F.col("test_group") == group).collect()) and stored


def test_contacts_before_a_campaign(spark):
    starts = {"old": dt.date(2024, 1, 1), "near": dt.date(2024, 3, 1), "same": dt.date(2024, 3, 31), "now": dt.date(2024, 3, 31), "far": dt.date(2024, 4, 1)}
    written = [("old", 1), ("near", 1), ("near", 1), ("same", 1), ("now", 1), ("far", 1), ("near", 2)]
    cases = [("now", 1, True, True), ("now", 2, True, False), ("now", 3, False, False), ("far", 1, True, False)]
    got = contacts.response_by_contacts(spark.createDataFrame(cases, "campaign string, user_id long, contacted boolean, responder boolean"),
                                        spark.createDataFrame(written, "campaign string, user_id long"), starts)
    # "old" began exactly 90 days before "now", and 91 before "far".
    assert sorted(tuple(r) for r in got.collect()) == [(False, 0, 1, 0, 0.0), (True, 1, 1, 0, 0.0), (True, 2, 1, 1, 1.0), (True, 3, 1, 0, 0.0)]
