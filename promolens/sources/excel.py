"""Send lists delivered as ``.xlsx`` workbooks: first sheet, identifier
columns only.

A workbook is a zip archive and must be read whole, so each file is one
group of an ``applyInPandas`` (files are send lists, small next to the
facts); the archive is opened with the standard library's ``zipfile`` and
its sheet XML walked with ``xml.etree``.  Workbooks come either from the
``campaign_files`` table (their lines rejoined) or from a folder through
the ``binaryFile`` source.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.spec import IDENTIFIERS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

OUTPUT_SCHEMA = "file_path string, line_no int, " + ", ".join(f"{c} string" for c in IDENTIFIERS)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def workbook_rows(data: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet, row by row (missing cells None)."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        for si in sst.findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            else:
                text = v.text
            cells[_col_index(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _normalise(name: str | None) -> str | None:
    if name is None:
        return None
    n = name.strip().lower().replace(" ", "_")
    return {"internal_user_id": "user_id", "email_address": "email"}.get(n, n)


def identifier_rows(path: str, data: bytes) -> pd.DataFrame:
    rows = workbook_rows(data)
    if not rows:
        return pd.DataFrame(columns=["file_path", "line_no", *IDENTIFIERS])
    header = [_normalise(h) for h in rows[0]]
    out = []
    for i, r in enumerate(rows[1:], start=2):
        rec = {"file_path": path, "line_no": i}
        for name in IDENTIFIERS:
            idx = header.index(name) if name in header else None
            val = r[idx] if idx is not None and idx < len(r) else None
            rec[name] = None if val in (None, "") else str(val)
        if any(rec[n] is not None for n in IDENTIFIERS):
            out.append(rec)
    return pd.DataFrame(out, columns=["file_path", "line_no", *IDENTIFIERS])


def _from_lines(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("line_no")
    data = b"\n".join(bytes(x) for x in pdf["line"])
    try:
        return identifier_rows(pdf["file_path"].iloc[0], data)
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError):
        return pd.DataFrame(columns=["file_path", "line_no", *IDENTIFIERS])


def scan_excel_lists(campaign_files: DataFrame) -> DataFrame:
    """Identifier rows of every ``.xlsx`` file in the campaign folders."""
    x = campaign_files.where(F.lower(F.col("file_path")).endswith(".xlsx"))
    return x.groupBy("file_path").applyInPandas(_from_lines, OUTPUT_SCHEMA)


def scan_excel_folder(spark, folder: str) -> DataFrame:
    """Identifier rows of every ``.xlsx`` workbook under ``folder``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content"))

    def per_batch(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    yield identifier_rows(path, bytes(content))
                except (zipfile.BadZipFile, KeyError, ElementTree.ParseError):
                    continue
    return files.mapInPandas(per_batch, OUTPUT_SCHEMA)
