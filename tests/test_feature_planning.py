"""Only the feature families that the enabled KPIs and the responder
action need are planned: their tables are never scanned otherwise."""

import os

from promolens.plans import measure_jobs


def _scanned(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {name for name in ("app_events", "gift_card_orders", "web_track_events", "referral_invites",
                              "membership_changes", "order_boxes") if f"{name}.parquet" in plan}


def test_unneeded_tables_are_not_read(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    # no app or gift-card KPI enabled; the responder action is a schedule flag (boxes)
    scanned = _scanned(measure_jobs.campaign_metrics(spark, root, campaign="unskip_2410"))
    assert "app_events" not in scanned and "gift_card_orders" not in scanned
    assert {"order_boxes", "membership_changes", "web_track_events", "referral_invites"} <= scanned
