from builders import d, money
from promolens.operators.attribution import credit_boxes


def test_overlapping_campaigns_share_no_box(spark):
    boxes = [(1, 1, d("2024-01-10"), money(10)), (1, 1, d("2024-01-10"), money(10)), (2, 1, d("2024-02-01"), money(5)),
             (3, 2, d("2024-01-10"), None), (4, 3, d("2024-01-10"), money(7)), (5, 1, d("2024-03-01"), money(1))]
    recipients = [("old", 1), ("old", 1), ("new", 1), ("same", 1), ("old", 2), ("undated", 3)]
    windows = {"old": (d("2024-01-01"), d("2024-02-01")), "new": (d("2024-01-05"), d("2024-01-10")),
               "same": (d("2024-01-05"), d("2024-01-31")), "undated": None}
    got = credit_boxes(spark.createDataFrame(boxes, "box_id long, user_id long, delivery_date date, gov decimal(18,2)"),
                       spark.createDataFrame(recipients, "campaign string, user_id long"), windows)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        "old": (3, 2, 2, money(5)), "new": (1, 1, 1, money(10)), "same": (1, 0, 0, money(0)),
        "undated": (0, 0, 0, money(0)), "(none)": (0, 2, 2, money(8))}
