from pyspark.sql import Observation
from pyspark.sql import functions as F

from promolens.operators import modeling as md
from promolens.plans import model_jobs
from promolens.spec import KPI_SWITCHES

from builders import d, file_rows, money, template_lines, ts, write_tables


def observe(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()


def test_scores_in_a_session_that_has_counted_rows_on_the_way(spark):
    observe(spark)
    users = spark.range(40).select("id", (F.col("id") % 2).cast("double").alias("label"),
                                   *[(F.col("id") % (i + 2)).cast("double").alias(c) for i, c in enumerate(md.FEATURES)])
    scored, auc = md.fit_and_score(users, users, users)
    scores = {r["id"]: r["score"] for r in scored.collect()}
    assert len(scores) == 40 and auc == 1.0
    assert all((score > 0.5) == (i % 2 == 1) for i, score in scores.items())


def test_churn_is_scored_in_a_session_that_has_counted_rows_on_the_way(spark, tmp_path):
    observe(spark)
    # of 40 active users, one third cancels in the window learned from and comes back, another in the scored one
    joined = [(u, u, ts("2023-06-01 12:00:00"), 0) for u in range(40)]
    left = ([(100 + u, u, ts("2024-02-10 12:00:00"), 2) for u in range(0, 40, 3)]
            + [(200 + u, u, ts("2024-03-01 12:00:00"), 1) for u in range(0, 40, 3)]
            + [(300 + u, u, ts("2024-04-20 12:00:00"), 2) for u in range(1, 40, 3)])
    boxes = [(u, u, d("2024-01-05"), "2401", "normal", "shipped", 1, money(50), 0) for u in range(0, 40, 3)]
    root = write_tables(spark, str(tmp_path), {"membership_changes": joined + left, "order_boxes": boxes})
    scored = {r["user_id"]: r for r in model_jobs.churn_propensity(spark, root).collect()}
    assert set(scored) == set(range(40)) and all(r["churned"] == (u % 3 == 1) for u, r in scored.items())
    assert all(0 < r["score"] < 1 for r in scored.values())


def test_uplift_is_scored_in_a_session_that_has_counted_rows_on_the_way(spark, tmp_path):
    observe(spark)
    settings = (["Uplift", "uplift", "total_boxes_ordered >= 1", "2024-01-08", "2024-01-14", "2024-02-11", ""]
                + ["TRUE"] * len(KPI_SWITCHES) + ["", ""])
    template = template_lines(settings, [["Test", "", "offer", "Offer", "", "", "", "", ""],
                                         ["Control", "", "no offer", "Other", "", "", "", "", ""]])
    files = (file_rows("campaigns/Uplift/Uplift_template.csv", template)
             + file_rows("campaigns/Uplift/Offer.csv", ["user_id", *map(str, range(1, 21))])
             + file_rows("campaigns/Uplift/Other.csv", ["user_id", *map(str, range(21, 41))]))
    # who ordered in December: in the test cell they respond, in the control cell the others do
    box = lambda n, u, day: (n, u, d(day), "2401", "normal", "shipped", 1, money(50), 0)
    boxes = ([box(u, u, "2023-12-20") for u in range(2, 41, 2)]
             + [box(100 + u, u, "2024-01-10") for u in [*range(2, 21, 2), *range(21, 41, 2)]])
    root = write_tables(spark, str(tmp_path), {"campaign_files": files, "order_boxes": boxes})
    rows = model_jobs.uplift_by_user(spark, root, campaign="uplift").collect()
    assert sorted(r["user_id"] for r in rows) == list(range(1, 41))
    assert all((r["uplift"] > 0.5) if r["user_id"] % 2 == 0 else (r["uplift"] < -0.5) for r in rows)
