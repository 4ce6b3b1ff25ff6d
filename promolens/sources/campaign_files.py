"""Campaign folders stored as text lines.

The ``campaign_files`` table holds every file of every campaign folder as
one row per line: ``file_path`` (``campaigns/<campaign>/<file>``),
``line_no`` (1-based) and ``line`` (raw bytes, end of line removed except a
trailing carriage return).  Files come from many hands: UTF-8 or
ISO-8859-1, some with a byte-order mark, CRLF or LF, headers that differ
in names, case and order.

Everything here is a DataFrame transformation.  Per-file facts are one
aggregation over the lines (partial aggregation keeps a huge file from
landing in one task); they are joined back to the lines, a small table
that adaptive execution turns into a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.text import blank_to_null, csv_fields, field_named, header_name

from promolens.spec import IDENTIFIERS

TEMPLATE_SUFFIX = "_template.csv"
_BOM_HEX = "EFBBBF"


def folder_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_name_of(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _has_bom(line_no: Column, line: Column) -> Column:
    return (line_no == 1) & (F.hex(F.substring(line, 1, 3)) == _BOM_HEX)


def file_profiles(campaign_files: DataFrame) -> DataFrame:
    """One row per file: encoding, line count, BOM, CRLF, non-ASCII lines and
    the raw header line.

    A file is UTF-8 when every line is valid UTF-8 (a byte-order mark is
    valid UTF-8 itself), otherwise ISO-8859-1.
    """
    line_no, line = F.col("line_no"), F.col("line")
    as_latin1 = F.decode(line, "ISO-8859-1")
    return (campaign_files
            .groupBy("file_path")
            .agg(F.bool_and(F.is_valid_utf8(line)).alias("utf8"),
                 F.count(F.lit(1)).alias("lines"),
                 F.bool_or(_has_bom(line_no, line)).alias("has_bom"),
                 F.bool_or(F.hex(F.substring(line, -1, 1)) == "0D").alias("crlf"),
                 F.count_if(as_latin1.rlike("[^\\x00-\\x7F]")).alias("non_ascii_lines"),
                 F.max(F.when(line_no == 1, line)).alias("header_bytes")))


def detect_list_encoding(campaign_files: DataFrame) -> DataFrame:
    """Per file: ``encoding`` (UTF-8 or ISO-8859-1), ``lines``, ``has_bom``,
    ``crlf`` and ``non_ascii_lines``."""
    p = file_profiles(campaign_files)
    return p.select(
        "file_path",
        F.when(F.col("utf8"), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"),
        F.col("lines").cast("bigint"), "has_bom", "crlf",
        F.col("non_ascii_lines").cast("bigint"))


def decode_text(line_no: Column, line: Column, utf8: Column) -> Column:
    """Text of one line: byte-order mark dropped from line 1, decoded with
    the file's encoding, trailing carriage return removed."""
    body = F.when(_has_bom(line_no, line), F.expr("substring(line, 4)")).otherwise(line)
    text = F.when(utf8, F.decode(body, "UTF-8")).otherwise(F.decode(body, "ISO-8859-1"))
    return F.regexp_replace(text, "\r$", "")


def _decode_header(profiles: DataFrame) -> DataFrame:
    line = F.col("header_bytes")
    body = F.when(F.hex(F.substring(line, 1, 3)) == _BOM_HEX, F.expr("substring(header_bytes, 4)")).otherwise(line)
    text = F.when(F.col("utf8"), F.decode(body, "UTF-8")).otherwise(F.decode(body, "ISO-8859-1"))
    return profiles.withColumn("header_text", F.regexp_replace(text, "\r$", ""))


def template_lines(campaign_files: DataFrame) -> DataFrame:
    """Decoded, split lines of every ``*_template.csv`` file, with the
    file's header: ``file_path, folder, line_no, header, fields``."""
    tf = campaign_files.where(F.col("file_path").endswith(TEMPLATE_SUFFIX))
    prof = _decode_header(file_profiles(tf)).select(
        "file_path", "utf8",
        F.transform(csv_fields(F.col("header_text")), lambda h: F.lower(F.trim(h))).alias("header"))
    lines = tf.where(F.col("line_no") > 1).join(prof, "file_path")
    return lines.select(
        "file_path", folder_of(F.col("file_path")).alias("folder"), "line_no", "header",
        csv_fields(decode_text(F.col("line_no"), F.col("line"), F.col("utf8"))).alias("fields"))


def cell(name: str) -> Column:
    """A template cell by header name, on a row of :func:`template_lines`."""
    return field_named(F.col("fields"), F.col("header"), name)


def first_template_rows(campaign_files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """The first data row of each template (where its settings live);
    ``lines`` may pass already split :func:`template_lines`."""
    lines = lines if lines is not None else template_lines(campaign_files)
    return (lines
            .groupBy("file_path", "folder")
            .agg(F.min_by(F.struct("header", "fields"), F.col("line_no")).alias("r"))
            .select("file_path", "folder", "r.header", "r.fields"))


def campaign_folders(campaign_files: DataFrame) -> DataFrame:
    """``folder, template_path, campaign`` for every folder with a template;
    ``campaign`` is the short name trimmed and lower-cased."""
    first = first_template_rows(campaign_files)
    return first.select("folder", F.col("file_path").alias("template_path"),
                        F.lower(blank_to_null(cell("campaign_short_name"))).alias("campaign"))


def list_header_table(campaign_files: DataFrame) -> DataFrame:
    """Per file: encoding flag and normalised header names."""
    prof = _decode_header(file_profiles(campaign_files))
    return prof.select(
        "file_path", "utf8",
        F.transform(csv_fields(F.col("header_text")), header_name).alias("header"))


def identifier_cells(fields: Column, header: Column) -> list[Column]:
    return [field_named(fields, header, name).alias(name) for name in IDENTIFIERS]
