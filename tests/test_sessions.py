"""Sessions against a brute-force sessionizer, plus boundary cases."""

import os

import pandas as pd
from pyspark.sql import functions as F

from promolens.operators.tracking import WEB_COLUMNS, first_received, sessions
from promolens.sources.tables import Warehouse

from builders import SCHEMAS, ts


def brute(ev: pd.DataFrame):
    out = []
    for u, g in ev.sort_values(["user_id", "client_timestamp"]).groupby("user_id"):
        cur = None
        for t, e in zip(g["client_timestamp"], g["event"]):
            if cur is None or t - cur[2] > pd.Timedelta(minutes=30):
                if cur:
                    out.append(tuple(cur))
                cur = [u, t, t, 0, 0]
            cur[2] = t
            cur[3] += 1
            cur[4] += int(e == "Subscription Plan Changed")
        out.append(tuple(cur))
    return sorted(out)


def _got(df):
    return sorted((r.user_id, r.session_start, r.session_end, r.events, r.plan_changes)
                  for r in df.toPandas().itertuples())


def test_boundaries(spark):
    # made-up events: exactly 30 minutes apart stays one session; 30 min 1 s splits;
    # sessions crossing an hour edge and midnight stay whole; a redelivered copy counts once
    rows = [(1, 7, "a", ts("2024-01-01 23:50:00"), ts("2024-01-01 23:50:00"), None),
            (2, 7, "a", ts("2024-01-02 00:20:00"), ts("2024-01-02 00:20:00"), None),
            (2, 7, "a", ts("2024-01-02 00:20:00"), ts("2024-01-03 00:00:00"), None),
            (3, 7, "Subscription Plan Changed", ts("2024-01-02 00:50:01"), ts("2024-01-02 00:50:01"), None),
            (4, 7, "a", ts("2024-01-02 01:10:00"), ts("2024-01-02 01:10:00"), None),
            (5, None, "a", ts("2024-01-02 01:10:00"), ts("2024-01-02 01:10:00"), None)]
    got = _got(sessions(spark.createDataFrame(rows, SCHEMAS["web_track_events"])))
    assert got == [(7, pd.Timestamp("2024-01-01 23:50:00"), pd.Timestamp("2024-01-02 00:20:00"), 2, 0),
                   (7, pd.Timestamp("2024-01-02 00:50:01"), pd.Timestamp("2024-01-02 01:10:00"), 2, 1)]


def test_matches_brute_force(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        web = Warehouse(spark, os.path.join(data_dir, folder)).web_track_events
        ev = first_received(web.where(F.col("user_id").isNotNull()).select(*WEB_COLUMNS)).toPandas()
        assert _got(sessions(web)) == brute(ev)
