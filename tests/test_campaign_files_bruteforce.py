"""The campaign-folder jobs against a plain-Python reading of the same
lines (decode per file, ``csv`` module, dictionaries), on the generated
tables and the odd copy."""

import csv
import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from promolens.plans import ingest_jobs
from promolens.spec import IDENTIFIERS, KPI_SWITCHES

from compare import rows_of
import pandas as pd


def _files(root):
    t = pq.read_table(os.path.join(root, "campaign_files.parquet")).to_pydict()
    files = defaultdict(list)
    for p, n, line in zip(t["file_path"], t["line_no"], t["line"]):
        files[p].append((n, line))
    return {p: sorted(v) for p, v in files.items()}


def _decode(lines):
    utf8 = True
    for _, b in lines:
        try:
            b.decode("utf-8")
        except UnicodeDecodeError:
            utf8 = False
    out = []
    for n, b in lines:
        if n == 1 and b.startswith(b"\xef\xbb\xbf"):
            b = b[3:]
        text = b.decode("utf-8" if utf8 else "iso-8859-1")
        if text.endswith("\r"):
            text = text[:-1]
        out.append((n, text))
    return out


def _cells(text):
    return next(csv.reader([text], quotechar='"')) if text != "" else [""]


def _model(root):
    files = _files(root)
    templates, matrix = {}, []
    for p, lines in files.items():
        if not p.endswith("_template.csv"):
            continue
        dec = _decode(lines)
        header = [h.strip().lower() for h in _cells(dec[0][1])]
        rows = [(n, dict(zip(header, _cells(t)))) for n, t in dec[1:]]
        first = rows[0][1]
        camp = (first.get("campaign_short_name") or "").strip().lower() or None
        folder = p.rsplit("/", 1)[0]
        templates[folder] = (camp, p, first, header)
        for n, r in rows:
            tn = (r.get("target_name") or "").strip()
            if tn:
                matrix.append((camp, folder, tn, (r.get("test_group") or "").strip() or None))
    assign = {}
    for p in files:
        folder, name = p.rsplit("/", 1)
        if folder not in templates or p == templates[folder][1]:
            continue
        cands = [tn for c, f, tn, _ in matrix if f == folder and name.startswith(tn) and name.lower().endswith(".csv")]
        assign[p] = (templates[folder][0], name, max(cands, key=len) if cands else None)
    scan = []
    for p, (camp, name, target) in assign.items():
        if target is None:
            continue
        dec = _decode(files[p])
        alias = {"internal_user_id": "user_id", "email_address": "email"}
        header = [alias.get(h.strip().lower().replace(" ", "_"), h.strip().lower().replace(" ", "_")) for h in _cells(dec[0][1])]
        for n, t in dec[1:]:
            cells = _cells(t)
            rec = {}
            for k in IDENTIFIERS:
                v = cells[header.index(k)] if k in header and header.index(k) < len(cells) else ""
                rec[k] = v if v != "" else None
            if any(rec.values()):
                scan.append((p, n, camp, target, *[rec[k] for k in IDENTIFIERS]))
    return templates, matrix, assign, scan


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, _model(root)


def test_assign_list_files(spark, case):
    root, (_, _, assign, _) = case
    got = ingest_jobs.assign_list_files(spark, root).toPandas()
    want = pd.DataFrame([(p, *v) for p, v in assign.items()], columns=["file_path", "campaign", "file_name", "target_name"])
    assert rows_of(got) == rows_of(want)


def test_scan_send_lists(spark, case):
    root, (_, _, _, scan) = case
    got = ingest_jobs.scan_send_lists(spark, root).toPandas()
    want = pd.DataFrame(scan, columns=["file_path", "line_no", "campaign", "target_name", *IDENTIFIERS])
    assert rows_of(got) == rows_of(want)


def test_matrix(spark, case):
    root, (_, matrix, _, _) = case
    got = ingest_jobs.read_test_matrix(spark, root).select("campaign", "target_name", "test_group").toPandas()
    want = pd.DataFrame([(c, t, g) for c, _, t, g in matrix], columns=["campaign", "target_name", "test_group"])
    assert rows_of(got) == rows_of(want)


def _date(cell, as_of=dt.date(2024, 6, 30)):
    c = (cell or "").strip()
    if c.lower() == "current_date":
        return as_of
    for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
        try:
            return dt.datetime.strptime(c, fmt).date()
        except ValueError:
            pass
    return None


def test_templates(spark, case):
    root, (templates, _, _, _) = case
    got = {r["campaign"]: r for r in ingest_jobs.read_campaign_templates(spark, root).collect()}
    for camp, _, first, header in templates.values():
        r = got[camp]
        assert r["start_date"] == _date(first.get("start_date"))
        assert r["promo_period_end_date"] == _date(first.get("promo_period_end_date"))
        assert r["long_term_end_date"] == _date(first.get("long_term_end_date"))
        assert r["kpis"] == [h for h in header if h in KPI_SWITCHES and (first.get(h) or "").strip().upper() == "TRUE"]
        nth = (first.get("ordered_nth_box") or "").strip()
        want = None if nth.upper() in ("", "FALSE") else [int(x) for x in nth.replace(" ", "").split(",")]
        assert r["ordered_nth_box"] == want


def test_identifier_choice_and_counts(spark, case):
    root, (templates, _, _, scan) = case
    choice = {}
    for camp, *_ in templates.values():
        rows = [s for s in scan if s[2] == camp]
        choice[camp] = next((k for i, k in enumerate(IDENTIFIERS) if any(s[4 + i] is not None for s in rows)), None)
    got = {r["campaign"]: r["identifier"] for r in ingest_jobs.choose_list_identifier(spark, root).collect()}
    assert got == choice
    counts = {r["campaign"]: r["list_rows"] for r in ingest_jobs.ingest_counts(spark, root).collect()}
    assert counts == {c: sum(1 for s in scan if s[2] == c) for c in choice}


def test_resolution_by_chosen_identifier(spark, case, data_dir):
    root, (templates, matrix, _, scan) = case
    acc = pq.read_table(os.path.join(root, "user_accounts.parquet")).to_pydict()
    index = defaultdict(list)
    for uid, p, x, e in zip(acc["internal_user_id"], acc["internal_marketing_prospect_id"], acc["external_id"], acc["email"]):
        if p is not None:
            index[("prospect_id", str(p))].append(uid)
        if x is not None:
            index[("external_id", x)].append(uid)
        if e is not None:
            index[("email", e)].append(uid)
    groups = {(c, t): g for c, _, t, g in matrix}
    choice = {}
    for camp, *_ in templates.values():
        rows = [s for s in scan if s[2] == camp]
        choice[camp] = next((k for i, k in enumerate(IDENTIFIERS) if any(s[4 + i] is not None for s in rows)), None)
    want = []
    for p, n, camp, target, *cells in scan:
        kind = choice[camp]
        if kind is None:
            continue
        cell = cells[IDENTIFIERS.index(kind)]
        t = (cell or "").strip()
        if kind == "user_id":
            users = [int(t)] if t.isdigit() else [None]
        elif kind == "prospect_id":
            users = index.get((kind, str(int(t))), [None]) if t.isdigit() else [None]
        else:
            users = index.get((kind, cell), [None]) if cell is not None else [None]
        want += [(camp, target, groups.get((camp, target)), p, n, cell, u) for u in users]
    got = ingest_jobs.resolve_identity(spark, root).toPandas()
    cols = ["campaign", "target_name", "test_group", "file_path", "line_no", "identifier", "user_id"]
    assert rows_of(got) == rows_of(pd.DataFrame(want, columns=cols).astype(object))
