"""Send lists: which file belongs to which test cell, and their rows.

The campaign folders' templates are read once and collected (one settings
object per campaign); the folder and target tables built from them are
small literal tables joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.text import digits_to_long
from promolens.sources.campaign_files import (
    csv_fields, decode_text, file_name_of, folder_of, identifier_cells, list_header_table, template_lines)
from promolens.sources.templates import (
    CampaignSettings, folders_frame, load_settings, read_campaign_templates, read_test_matrix, targets_frame)
from promolens.spec import IDENTIFIERS


def _settings(campaign_files: DataFrame, settings: dict[str, CampaignSettings] | None) -> dict[str, CampaignSettings]:
    return settings if settings is not None else load_settings(campaign_files)


def assign_list_files(campaign_files: DataFrame, settings: dict[str, CampaignSettings] | None = None,
                      files: DataFrame | None = None) -> DataFrame:
    """Every non-template file of a campaign folder with its test cell.

    The target is the longest ``target_name`` of the folder's matrix that is
    a literal, case-sensitive prefix of the file name, for ``.csv`` files
    only; other files get null.  So ``Welcome Control 14+ weeks.csv`` goes to
    ``Welcome Control`` rather than ``Welcome``.  Without ``settings``, every folder
    with a template counts, also those whose short name is blank or taken.
    """
    spark = campaign_files.sparkSession
    if settings is None:
        lines = template_lines(campaign_files)
        folders = read_campaign_templates(campaign_files, lines=lines).select("folder", "template_path", "campaign")
        matrix = read_test_matrix(campaign_files, lines)
    else:
        folders, matrix = folders_frame(spark, settings), targets_frame(spark, settings)
    files = files if files is not None else campaign_files.select("file_path").distinct()
    files = (files.select("file_path")
             .withColumn("folder", folder_of(F.col("file_path")))
             .join(folders, "folder")
             .where(F.col("file_path") != F.col("template_path"))
             .withColumn("file_name", file_name_of(F.col("file_path"))))
    targets = matrix.select(
        F.col("folder").alias("t_folder"), F.col("target_name").alias("t_name"))
    matched = files.join(
        targets,
        (F.col("folder") == F.col("t_folder"))
        & F.lower(F.col("file_name")).endswith(".csv")
        & F.col("file_name").startswith(F.col("t_name")),
        "left")
    return (matched.groupBy("file_path", "campaign", "file_name")
            .agg(F.max_by("t_name", F.length("t_name")).alias("target_name")))


def scan_send_lists(campaign_files: DataFrame, settings: dict[str, CampaignSettings] | None = None) -> DataFrame:
    """All rows of all assigned send lists, identifier columns aligned by
    name: ``file_path, line_no, campaign, target_name, user_id, prospect_id,
    external_id, email`` (text as written; empty cells null).  Rows without
    any identifier are dropped."""
    settings = _settings(campaign_files, settings)
    # one pass over the lines gives every file's encoding and header; a
    # second pass splits the data lines
    headers = list_header_table(campaign_files)
    assigned = assign_list_files(campaign_files, settings, files=headers).where(F.col("target_name").isNotNull())
    per_file = assigned.join(headers, "file_path").select(
        "file_path", "campaign", "target_name", "utf8", "header")
    lines = campaign_files.where(F.col("line_no") > 1).join(per_file, "file_path")
    rows = (lines.withColumn("fields", csv_fields(decode_text(F.col("line_no"), F.col("line"), F.col("utf8"))))
            .select("file_path", "line_no", "campaign", "target_name",
                    *identifier_cells(F.col("fields"), F.col("header"))))
    any_id = None
    for name in IDENTIFIERS:
        c = F.col(name).isNotNull()
        any_id = c if any_id is None else (any_id | c)
    return rows.where(any_id)


def load_audience_csv_lenient(send_rows: DataFrame) -> DataFrame:
    """Type identifier cells without failing the load: ids become 64-bit
    integers when digits only (``1.0E+10`` does not parse), blanks null, and
    ``bad_id`` flags a non-empty id cell that is not an integer."""
    def bad(c):
        t = F.trim(F.col(c))
        return F.coalesce((t != "") & ~t.rlike(r"^[0-9]+$"), F.lit(False))
    return send_rows.select(
        "file_path", "line_no",
        digits_to_long(F.col("user_id")).alias("user_id"),
        digits_to_long(F.col("prospect_id")).alias("prospect_id"),
        "external_id", "email",
        (bad("user_id") | bad("prospect_id")).alias("bad_id"))


def choose_list_identifier(campaign_files: DataFrame, send_rows: DataFrame | None = None,
                           settings: dict[str, CampaignSettings] | None = None) -> DataFrame:
    """Per campaign with a template, the one identifier used to match its
    recipients: the first of user_id, prospect_id, external_id, email that
    is filled in at least one of its rows (null when none is)."""
    settings = _settings(campaign_files, settings)
    if send_rows is None:
        send_rows = scan_send_lists(campaign_files, settings)
    present = send_rows.groupBy("campaign").agg(
        *[F.bool_or(F.col(c).isNotNull()).alias(c) for c in IDENTIFIERS])
    choice = F.lit(None).cast("string")
    for c in reversed(IDENTIFIERS):
        choice = F.when(F.col(c), F.lit(c)).otherwise(choice)
    campaigns = folders_frame(campaign_files.sparkSession, settings).select("campaign").distinct()
    return campaigns.join(present, "campaign", "left").select("campaign", choice.alias("identifier"))
