"""Status intervals across month edges and empty months (made-up changes)."""

from promolens.plans import ops_jobs

from builders import ts, write_tables


def test_intervals_cross_month_buckets(spark, tmp_path):
    changes = [(1, 1, ts("2024-01-31 23:00:00"), 0), (2, 1, ts("2024-02-01 01:00:00"), 2),
               (3, 1, ts("2024-04-15 00:00:00"), 1), (4, 1, ts("2024-04-15 00:00:00"), 3),
               (5, 1, ts("2024-04-20 00:00:00"), None), (5, 1, ts("2024-04-20 00:00:00"), None)]
    root = write_tables(spark, str(tmp_path), {"membership_changes": changes})
    got = sorted((r["valid_from"], r["valid_to"], r["change_type"], r["active"])
                 for r in ops_jobs.membership_status_intervals(spark, root).collect())
    assert got == [(ts("2024-01-31 23:00:00"), ts("2024-02-01 01:00:00"), 0, True),
                   (ts("2024-02-01 01:00:00"), ts("2024-04-15 00:00:00"), 2, False),
                   (ts("2024-04-15 00:00:00"), None, 3, False)]
