"""Day-by-day KPIs equal the period rollup on each period's last day, and
never fall."""

import os

from promolens.plans import measure_jobs, report_jobs


def test_daily_matches_rollup_on_period_ends(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    daily = report_jobs.daily_cumulative_kpis(spark, root).toPandas()
    roll = measure_jobs.segment_rollup(spark, root).toPandas()
    for r in roll.itertuples():
        d = daily[(daily.target_name == r.target_name) & (daily.responder == r.responder) & (daily.day == r.end_date)]
        assert len(d) == 1
        d = d.iloc[0]
        assert d.members == r.total_segment_size
        assert d.boxes == r.total_boxes_ordered
        assert float(d.gov) == float(r.gov)
    for _, g in daily.sort_values("day").groupby(["target_name", "responder"]):
        for col in ("ordering_users", "boxes", "gov"):
            assert g[col].is_monotonic_increasing
