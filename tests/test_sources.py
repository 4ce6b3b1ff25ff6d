"""Campaign-folder parsing on small made-up folders: encodings, byte-order
marks, CRLF, quoting, header aliases, longest-prefix assignment, template
cells, lenient ids and identifier choice."""

import datetime as dt

import pytest

from promolens.sources import campaign_files as cf
from promolens.sources import send_lists as sl
from promolens.sources import templates as tp
from promolens.spec import KPI_SWITCHES

from builders import SCHEMAS, file_rows, template_lines


def _settings(action="total_boxes_ordered >= 1", start="1/8/2024", ends=("2024-01-21", "current_date", ""),
              kpis=None, nth="5,10", ds="FALSE", short=" WELCOME_Q1"):
    kpis = kpis or ["TRUE"] * len(KPI_SWITCHES)
    return ["Welcome Q1", short, action, start, *ends] + kpis + [nth, ds]


@pytest.fixture(scope="module")
def folder(spark):
    kpis = ["TRUE"] * len(KPI_SWITCHES)
    kpis[1] = ""          # a blank switch is off
    kpis[2] = "True"      # any case
    kpis[3] = "FALSE"
    tpl = template_lines(_settings(kpis=kpis), [
        ["Test", "", "offer", "Welcome", "", "", "", "", ""],
        ["Control", "", "no offer", "Welcome Control", "", "", "", "", ""]])
    rows = (file_rows("campaigns/W/W_template.csv", [l + "\r" for l in tpl])
            + file_rows("campaigns/W/Welcome.csv",
                        [b"\xef\xbb\xbfUser ID,Name,City", b"1,Bj\xc3\xb6rn,\"Oak, WV\"", b"2,Ann,", b",,", b"1,Ann,x"])
            + file_rows("campaigns/W/Welcome Control 14+ weeks.csv",
                        [b"city,Internal User ID\r", b"\"A, B\",3\r", b" x ,4\r"])
            # made-up Latin-1 list: the accented name is one byte
            + file_rows("campaigns/W/Welcome Control [part 2].csv", [b"email_address,name", b"Bj\xf6rn@x.org,Bj\xf6rn"])
            + file_rows("campaigns/W/notes.txt", [b"hello"]))
    return spark.createDataFrame(rows, SCHEMAS["campaign_files"])


def test_encoding_profile(folder):
    p = {r["file_path"]: r for r in cf.detect_list_encoding(folder).collect()}
    assert p["campaigns/W/Welcome.csv"]["encoding"] == "UTF-8"
    assert p["campaigns/W/Welcome.csv"]["has_bom"] is True
    assert p["campaigns/W/Welcome Control [part 2].csv"]["encoding"] == "ISO-8859-1"
    assert p["campaigns/W/Welcome Control 14+ weeks.csv"]["crlf"] is True
    assert p["campaigns/W/Welcome.csv"]["non_ascii_lines"] == 2  # the byte-order mark line and the accented name


def test_assignment_longest_prefix(folder):
    a = {r["file_name"]: r["target_name"] for r in sl.assign_list_files(folder).collect()}
    assert a == {"Welcome.csv": "Welcome", "Welcome Control 14+ weeks.csv": "Welcome Control",
                 "Welcome Control [part 2].csv": "Welcome Control", "notes.txt": None}


def test_scan_aligns_headers_and_keeps_text(folder):
    rows = sorted((r["file_name"] if "file_name" in r else r["file_path"], r["line_no"], r["user_id"], r["email"])
                  for r in sl.scan_send_lists(folder).collect())
    assert rows == [
        ("campaigns/W/Welcome Control 14+ weeks.csv", 2, "3", None),
        ("campaigns/W/Welcome Control 14+ weeks.csv", 3, "4", None),
        ("campaigns/W/Welcome Control [part 2].csv", 2, None, "Björn@x.org"),
        ("campaigns/W/Welcome.csv", 2, "1", None),
        ("campaigns/W/Welcome.csv", 3, "2", None),
        ("campaigns/W/Welcome.csv", 5, "1", None),
    ]


def test_template_settings(folder):
    r = tp.read_campaign_templates(folder, as_of=dt.date(2024, 6, 30)).collect()[0]
    assert r["campaign"] == "welcome_q1"
    assert r["start_date"] == dt.date(2024, 1, 8)
    assert r["post_promo_period_end_date"] == dt.date(2024, 6, 30)
    assert r["long_term_end_date"] is None
    assert r["ordered_nth_box"] == [5, 10]
    assert r["ordered_ds"] is None
    assert "cancelation_rate" not in r["kpis"] and "new_activations" in r["kpis"]
    assert "activation_rate" not in r["kpis"]
    assert r["kpis"] == [k for k in KPI_SWITCHES if k not in ("cancelation_rate", "activation_rate")]


def test_matrix_and_identifier(folder):
    m = {r["target_name"]: r["test_group"] for r in tp.read_test_matrix(folder).collect()}
    assert m == {"Welcome": "Test", "Welcome Control": "Control"}
    ids = {r["campaign"]: r["identifier"] for r in sl.choose_list_identifier(folder).collect()}
    assert ids == {"welcome_q1": "user_id"}


def test_lenient_ids(spark):
    rows = spark.createDataFrame(
        [("f", 2, "c", "t", "1.0E+10", None, None, None), ("f", 3, "c", "t", " 42 ", "x1", None, None),
         ("f", 4, "c", "t", None, None, "ab", "a@b")],
        "file_path string, line_no int, campaign string, target_name string, user_id string, "
        "prospect_id string, external_id string, email string")
    got = {r["line_no"]: (r["user_id"], r["prospect_id"], r["bad_id"]) for r in sl.load_audience_csv_lenient(rows).collect()}
    assert got == {2: (None, None, True), 3: (42, None, True), 4: (None, None, False)}
