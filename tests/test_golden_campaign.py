"""A five-user campaign whose every aggregate is worked out by hand.

Start 2024-01-08, promo end 2024-01-14, post-promo end 2024-02-11;
responders ordered at least one box in the promotion.  Target ``Offer``
holds users 1-3, ``Offer Control`` users 4-5.  All rows are made up.
"""

import csv

import pytest

from promolens.plans import measure_jobs, report_jobs
from promolens.plans.measure import measure
from promolens.sources.tables import Warehouse
from promolens.spec import KPI_SWITCHES

from builders import d, file_rows, money, template_lines, ts, write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    settings = (["Golden Test", "golden", "total_boxes_ordered >= 1", "2024-01-08", "2024-01-14", "2/11/2024", ""]
                + ["TRUE"] * len(KPI_SWITCHES) + ["2", "2402"])
    tpl = template_lines(settings, [
        ["Test", "", "offer", "Offer", "", "", "", "", ""],
        ["Control", "", "no offer", "Offer Control", "", "", "", "", ""]])
    files = (file_rows("campaigns/Golden/Golden_template.csv", tpl)
             + file_rows("campaigns/Golden/Offer.csv", ["user_id,first_name", "1,Ann", "2,Bo", "3,Cy"])
             + file_rows("campaigns/Golden/Offer Control.csv", ["User ID", "4", "5"]))
    boxes = [
        (1, 1, d("2024-01-13"), "2402", "normal", "shipped", 1, money(60), 2),
        (2, 1, d("2024-01-13"), "2402", "special", "shipped", None, money(10), 0),
        (3, 1, d("2024-01-14"), "2402", "normal", "shipped", 2, money(50), 0),
        (4, 1, d("2024-01-28"), "2404", "normal", "shipped", 3, money(70), 1),
        (5, 2, d("2024-01-10"), "2402", "normal", "canceled", 1, money(60), 0),
        (6, 2, d("2024-01-20"), "2403", "normal", "shipped", 2, money(40), 0),
        (7, 4, d("2024-01-08"), "2402", "normal", "shipped", 2, money(80), 0),
        (8, 5, d("2024-01-07"), "2401", "normal", "shipped", 1, money(80), 0),
    ]
    changes = [
        (1, 1, ts("2024-01-09 15:00:00"), 1),
        (2, 2, ts("2024-01-15 04:59:59"), 0),
        (3, 3, ts("2023-12-01 12:00:00"), 4),
        (4, 3, ts("2024-01-15 05:00:00"), 2),
        (5, 4, ts("2024-01-08 04:59:59"), 0),
    ]
    return write_tables(spark, folder, {"campaign_files": files, "order_boxes": boxes, "membership_changes": changes})


# target, responder, period -> N, boxes, gov, desserts, 2nd box, ds 2402,
# first-4-week boxes, week 4, activated, reactivated, canceled, active
EXPECTED = {
    ("Offer", False, "promo_period"): (2, 0, 0, 0, 0, 0, 1, 0, 1, 0, 0, 2),
    ("Offer", False, "post_promo_period"): (2, 1, 40, 0, 1, 0, 1, 0, 1, 0, 1, 1),
    ("Offer", True, "promo_period"): (1, 1, 70, 1, 0, 1, 2, 1, 0, 1, 0, 1),
    ("Offer", True, "post_promo_period"): (1, 2, 140, 2, 0, 1, 2, 1, 0, 1, 0, 1),
    ("Offer Control", False, "promo_period"): (1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ("Offer Control", False, "post_promo_period"): (1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ("Offer Control", True, "promo_period"): (1, 1, 80, 0, 1, 1, 1, 0, 0, 0, 0, 1),
    ("Offer Control", True, "post_promo_period"): (1, 1, 80, 0, 1, 1, 1, 0, 0, 0, 0, 1),
}
COLUMNS = ["total_segment_size", "total_boxes_ordered", "gov", "desserts_ordered", "ordered_2nd_box",
           "ordered_ds_2402", "num_boxes_first_4_weeks", "ordered_week_4", "activated", "reactivated",
           "canceled", "active_at_end"]


def test_segment_rollup(spark, golden):
    rows = measure_jobs.segment_rollup(spark, golden, campaign="golden").collect()
    got = {(r["target_name"], r["responder"], r["promo_period"]): tuple(
        float(r[c]) if c == "gov" else r[c] for c in COLUMNS) for r in rows}
    assert got == {k: tuple(float(x) if i == 2 else x for i, x in enumerate(v)) for k, v in EXPECTED.items()}


def test_response_rates_and_report_text(spark, golden):
    rr = {r["target_name"]: r["response_rate"] for r in measure_jobs.response_rate(spark, golden, campaign="golden").collect()}
    assert rr == pytest.approx({"Offer": 1 / 3, "Offer Control": 0.5})
    cells = {(r["target_name"], r["responder_label"], r["header"]): r["text"]
             for r in report_jobs.campaign_report(spark, golden, campaign="golden").collect()}
    assert cells[("Offer", "responder", "response rate\npromo period")] == "33.33%"
    assert cells[("Offer Control", "non-responder", "response rate\npromo period")] == "50.00%"
    assert cells[("Offer", "non-responder", "aov\npromo period")] == ""
    assert cells[("Offer", "responder", "gov\npost promo period")] == "$140.00"
    assert cells[("Offer", "responder", "date range\npromo period")] == "01/08 - 01/14"
    assert cells[("Offer", "responder", "avg num boxes first 4 weeks\npromo period")] == "2.0"
    assert cells[("Offer", "non-responder", "avg num boxes first 4 weeks\npromo period")] == "0.5"


def test_wide_report_cell_by_cell(spark, golden, tmp_path):
    written = report_jobs.write_report_csv(spark, golden, folder=str(tmp_path)).collect()
    assert [(r["campaign"], r["rows"]) for r in written] == [("golden", 4)]
    with open(written[0]["path"], newline="") as file:
        header, *rows = csv.reader(file)
    cells = [[r[header.index(f"{k}\n{p}")] for k in ("date range", "segment responder size", "response rate", "total boxes ordered", "gov", "aov",
                                                     "avg boxes ordered", "dessert take rate", "ordered 2nd box", "ordered ds 2402")]
             for p in ("promo period", "post promo period") for r in rows]
    assert header[:3] == ["target name", "responder (total_boxes_ordered >= 1)", "date range\npromo period"]
    # period by period, KPIs in template order
    assert len(header) == 2 + 2 * (3 + len(KPI_SWITCHES) + 2) and header[3 + len(KPI_SWITCHES) + 2 + 2] == "date range\npost promo period"
    assert [r[:2] for r in rows] == [["Offer", "non-responder"], ["Offer", "responder"], ["Offer Control", "non-responder"], ["Offer Control", "responder"]]
    assert cells == [
        ["01/08 - 01/14", "2", "33.33%", "0", "$0.00", "", "0.0", "", "0", "0"],
        ["01/08 - 01/14", "1", "33.33%", "1", "$70.00", "$70.00", "1.0", "100.00%", "0", "1"],
        ["01/08 - 01/14", "1", "50.00%", "0", "$0.00", "", "0.0", "", "0", "0"],
        ["01/08 - 01/14", "1", "50.00%", "1", "$80.00", "$80.00", "1.0", "0.00%", "1", "1"],
        ["01/08 - 02/11", "2", "33.33%", "1", "$40.00", "$40.00", "0.5", "0.00%", "1", "0"],
        ["01/08 - 02/11", "1", "33.33%", "2", "$140.00", "$70.00", "2.0", "100.00%", "0", "1"],
        ["01/08 - 02/11", "1", "50.00%", "0", "$0.00", "", "0.0", "", "0", "0"],
        ["01/08 - 02/11", "1", "50.00%", "1", "$80.00", "$80.00", "1.0", "0.00%", "1", "1"]]


def test_metrics_only_enabled_kpis_and_invariants(spark, golden):
    m = measure_jobs.campaign_metrics(spark, golden, campaign="golden").toPandas()
    assert set(m["kpi"]) == set(KPI_SWITCHES) | {"ordered_2nd_box", "ordered_ds_2402"}
    # a segment's size is the same in every period
    sizes = measure_jobs.segment_rollup(spark, golden, campaign="golden").toPandas()
    per = sizes.groupby(["target_name", "responder"])["total_segment_size"].nunique()
    assert (per == 1).all()


def test_report_cells_read_no_facts_again(spark, golden):
    run = measure(spark, Warehouse(spark, golden), ["golden"])
    read = lambda df: {part for file in df.inputFiles() for part in file.split("/") if part.endswith(".parquet") and not part.startswith("part-")}
    assert "order_boxes.parquet" in read(run.labelled)
    assert not read(report_jobs.report_long(spark, run))
