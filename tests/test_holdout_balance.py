"""Pre-period balance of test and control cells against pandas."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pandas as pd

from promolens.plans import measure_jobs, report_jobs


def test_holdout_balance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    members = measure_jobs.filter_audience(spark, root).toPandas()[["target_name", "user_id"]].drop_duplicates()
    start = dt.date(2024, 1, 8)
    lo, hi = start - dt.timedelta(days=28), start - dt.timedelta(days=1)
    b = pq.read_table(os.path.join(root, "order_boxes.parquet")).to_pandas().drop_duplicates("box_id")
    b = b[b.status.notna() & (b.status != "canceled") & (b.delivery_schedule_type == "normal")
          & (b.delivery_date >= lo) & (b.delivery_date <= hi)]
    pre = b.groupby("internal_user_id")["gov"].apply(lambda s: sum((x for x in s if x is not None), 0))
    c = pq.read_table(os.path.join(root, "membership_changes.parquet")).to_pandas()
    c["local"] = (c.created_at.dt.tz_localize("UTC").dt.tz_convert("America/New_York").dt.date)
    c = c[c.local <= hi].sort_values(["user_id", "created_at", "change_type"], na_position="first")
    last = c.groupby("user_id").tail(1).set_index("user_id")["change_type"]
    got = {r["target_name"]: r for r in report_jobs.campaign_holdout_balance(spark, root).collect()}
    for t, g in members.groupby("target_name"):
        n = len(g)
        r = got[t]
        assert r["members"] == n
        assert abs(r["pre_ordering_share"] - g.user_id.isin(pre.index).sum() / n) < 1e-12
        assert abs(r["pre_gov_per_member"] - float(sum(pre.get(u, 0) for u in g.user_id)) / n) < 1e-9
        act = sum(1 for u in g.user_id if u in last.index and last[u] in (0, 1, 4))
        assert abs(r["active_share"] - act / n) < 1e-12
