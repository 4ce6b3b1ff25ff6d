"""Graph jobs against brute force, sketches against exact counts, and the
workbook reader on a workbook built here."""

import io
import os
import zipfile

import pytest

from promolens.operators import graph
from promolens.plans import ops_jobs
from promolens.sources import excel
from promolens.sources.tables import Warehouse

from builders import SCHEMAS, ts


def test_referral_chain_depths(spark):
    # made-up accounts: 1 refers 2, 2 refers 3, 3 refers 4; 5 is invited after creation (no parent)
    acc = spark.createDataFrame([(i, None, None, f"u{i}@x", ts(f"2024-01-0{i} 00:00:00")) for i in range(1, 6)],
                                SCHEMAS["user_accounts"])
    inv = spark.createDataFrame([(10, 1, " U2@x", ts("2024-01-01 12:00:00")), (11, 2, "u3@x", ts("2024-01-02 12:00:00")),
                                 (12, 3, "u4@x", ts("2024-01-03 12:00:00")), (13, 1, "u4@x", ts("2024-01-03 13:00:00")),
                                 (14, 4, "u5@x", ts("2024-01-06 00:00:00"))], SCHEMAS["referral_invites"])
    got = {r["user_id"]: (r["parent_user_id"], r["root_user_id"], r["depth"])
           for r in graph.referral_chains(inv, acc).collect()}
    assert got == {2: (1, 1, 1), 3: (2, 1, 2), 4: (3, 1, 3)}


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() if len(g) > 1 for n in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_dir, folder):
    acc = Warehouse(spark, os.path.join(data_dir, folder)).user_accounts
    rows = acc.collect()
    keys = {}
    for r in rows:
        for k in (("e", (r["email"] or "").strip().lower() or None), ("x", r["external_id"]),
                  ("p", r["internal_marketing_prospect_id"])):
            if k[1] is not None:
                keys.setdefault(k, []).append(r["internal_user_id"])
    pairs = [(v[0], w) for v in keys.values() for w in v[1:]]
    want = _components(pairs, {r["internal_user_id"] for r in rows})
    got = {r["user_id"]: (r["cluster_id"], r["size"]) for r in graph.identity_clusters(acc).collect()}
    assert got == want


def test_long_chains_and_hubs_stay_whole(spark):
    # made-up links: a chain of 300, a hub of 200, a pair and a self-link
    chain = [(i, i + 1) for i in range(1, 300)]
    hub = [(1000, 1000 + i) for i in range(1, 201)]
    links = spark.createDataFrame(chain[::-1] + hub + [(5001, 5000), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in graph.connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 301)}, **{1000 + i: 1000 for i in range(201)}, 5000: 5000, 5001: 5000}


def _xlsx(rows):
    """A minimal workbook (made up for the test) with shared and inline strings."""
    shared = sorted({c for r in rows for c in r if isinstance(c, str)})
    cells = []
    for i, r in enumerate(rows, start=1):
        cs = []
        for j, v in enumerate(r):
            ref = f"{chr(65 + j)}{i}"
            if v is None:
                continue
            if isinstance(v, str):
                cs.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            else:
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells.append(f'<row r="{i}">{"".join(cs)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_lists(spark, tmp_path):
    data = _xlsx([["Name", "User ID", "Email Address"], ["Ann", 11, None], ["Bo", None, "bo@x"], [None, None, None]])
    lines = data.split(b"\n")
    rows = [("campaigns/W/Welcome.xlsx", i + 1, bytearray(l)) for i, l in enumerate(lines)]
    got = excel.scan_excel_lists(spark.createDataFrame(rows, SCHEMAS["campaign_files"])).collect()
    assert sorted((r["line_no"], r["user_id"], r["email"]) for r in got) == [(2, "11", None), (3, None, "bo@x")]
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "a.xlsx").write_bytes(data)
    assert excel.scan_excel_folder(spark, str(tmp_path / "lists")).count() == 2
