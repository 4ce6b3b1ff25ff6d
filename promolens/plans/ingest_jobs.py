"""Reports of campaign ingest, each a function of ``(spark, root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens import spec
from promolens.operators import identity as ident
from promolens.operators.responders import is_known_action
from promolens.plans import ingest
from promolens.session import scratch_path
from promolens.sources import campaign_files as cf
from promolens.sources import send_lists as sl
from promolens.sources import sinks
from promolens.sources import templates as tp
from promolens.sources.tables import Warehouse

DEFAULT_CAMPAIGN = "new_cust_welcome"
APPEND_CAMPAIGN = "spring_react_email"


def read_campaign_templates(spark: SparkSession, root: str, as_of: dt.date = tp.DEFAULT_AS_OF) -> DataFrame:
    """One settings row per campaign template."""
    return tp.read_campaign_templates(Warehouse(spark, root).campaign_files, as_of).drop("folder", "template_path")


def read_test_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One row per test cell of every template."""
    return tp.read_test_matrix(Warehouse(spark, root).campaign_files).drop("folder", "line_no")


def assign_list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every campaign-folder file with the test cell it belongs to."""
    return sl.assign_list_files(Warehouse(spark, root).campaign_files).select(
        "file_path", "campaign", "file_name", "target_name")


def detect_list_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Encoding, line count, BOM, CRLF and non-ASCII lines per file."""
    return cf.detect_list_encoding(Warehouse(spark, root).campaign_files)


def scan_send_lists(spark: SparkSession, root: str) -> DataFrame:
    """All send-list rows with identifier columns aligned by name."""
    return sl.scan_send_lists(Warehouse(spark, root).campaign_files)


def load_audience_csv_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Send-list identifiers typed leniently, bad ids flagged."""
    return sl.load_audience_csv_lenient(sl.scan_send_lists(Warehouse(spark, root).campaign_files))


def choose_list_identifier(spark: SparkSession, root: str) -> DataFrame:
    """The identifier each campaign matches on."""
    return sl.choose_list_identifier(Warehouse(spark, root).campaign_files)


def _rows(wh: Warehouse) -> DataFrame:
    return sl.scan_send_lists(wh.campaign_files)


def resolve_by_prospect(spark: SparkSession, root: str) -> DataFrame:
    """List rows with a prospect id, matched to accounts."""
    wh = Warehouse(spark, root)
    return ident.resolve_by_prospect(_rows(wh), wh.user_accounts)


def resolve_by_external_id(spark: SparkSession, root: str) -> DataFrame:
    """List rows with an external id, matched to accounts."""
    wh = Warehouse(spark, root)
    return ident.resolve_by_external_id(_rows(wh), wh.user_accounts)


def resolve_by_email(spark: SparkSession, root: str) -> DataFrame:
    """List rows with an e-mail, matched to accounts by exact address."""
    wh = Warehouse(spark, root)
    return ident.resolve_by_email(_rows(wh), wh.user_accounts)


def resolve_identity(spark: SparkSession, root: str) -> DataFrame:
    """Every list row resolved by its campaign's identifier."""
    wh = Warehouse(spark, root)
    return ingest.build_audience(wh.campaign_files, wh.user_accounts)


def unresolved_recipients(spark: SparkSession, root: str) -> DataFrame:
    """List rows left without a user, with the reason."""
    wh = Warehouse(spark, root)
    settings = tp.load_settings(wh.campaign_files)
    rows = sl.scan_send_lists(wh.campaign_files, settings)
    choices = sl.choose_list_identifier(wh.campaign_files, rows, settings)
    resolved = ident.resolve_identity(rows, choices, tp.targets_frame(spark, settings), wh.user_accounts)
    return ident.unresolved_recipients(resolved, choices)


def ingest_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every campaign folder into a stored audience table
    (partitioned by campaign) and return the stored rows."""
    wh = Warehouse(spark, root)
    store = scratch_path(spark, "audience")
    return ingest.ingest_campaigns(spark, wh.campaign_files, wh.user_accounts, store)


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and resolved rows per campaign."""
    wh = Warehouse(spark, root)
    settings = tp.load_settings(wh.campaign_files)
    lists = ingest.resolve_lists(wh.campaign_files, wh.user_accounts, settings)
    return ingest.ingest_counts(wh.campaign_files, lists, settings)


def replace_campaign_audience(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN) -> DataFrame:
    """Store every campaign's audience, then ingest one campaign again into
    the same table: only its partition is replaced."""
    wh = Warehouse(spark, root)
    store = scratch_path(spark, "audience")
    ingest.ingest_campaigns(spark, wh.campaign_files, wh.user_accounts, store)
    return ingest.ingest_campaigns(spark, wh.campaign_files, wh.user_accounts, store, [campaign])


def append_audience_batch(spark: SparkSession, root: str, campaign: str = APPEND_CAMPAIGN) -> DataFrame:
    """Append a campaign's audience twice (the second time with columns in
    reverse order) to a new dataset; columns bind by name."""
    wh = Warehouse(spark, root)
    batch = ingest.build_audience(wh.campaign_files, wh.user_accounts, campaigns=[campaign])
    path = scratch_path(spark, "audience-batches")
    sinks.append_dataset(batch, path)
    sinks.append_dataset(batch.select(*reversed(batch.columns)), path)
    return sinks.read_appended(spark, path, ingest.AUDIENCE_COLUMNS)


def export_audience_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write each campaign's audience as headed CSV in its own folder and
    read all folders back as text."""
    wh = Warehouse(spark, root)
    aud = ingest.build_audience(wh.campaign_files, wh.user_accounts)
    path = scratch_path(spark, "audience-csv")
    sinks.write_csv_dataset(aud.withColumn("folder", F.col("campaign")), path, partition_col="folder")
    back = sinks.read_csv_dataset(spark, path, recursiveFileLookup="true")
    return back.select(*ingest.AUDIENCE_COLUMNS)


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of test cells (within or across campaigns) sharing users."""
    wh = Warehouse(spark, root)
    cells = (ingest.build_audience(wh.campaign_files, wh.user_accounts)
             .where(F.col("user_id").isNotNull())
             .select("campaign", "target_name", "user_id").distinct())
    a = cells.select(F.col("campaign").alias("campaign_a"), F.col("target_name").alias("target_a"), "user_id")
    b = cells.select(F.col("campaign").alias("campaign_b"), F.col("target_name").alias("target_b"), "user_id")
    before = (F.col("campaign_a") < F.col("campaign_b")) | (
        (F.col("campaign_a") == F.col("campaign_b")) & (F.col("target_a") < F.col("target_b")))
    return (a.join(b, "user_id").where(before)
            .groupBy("campaign_a", "target_a", "campaign_b", "target_b")
            .agg(F.count(F.lit(1)).alias("shared_users"))
            .withColumn("same_campaign", F.col("campaign_a") == F.col("campaign_b")))


def email_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses shared by several accounts, ignoring case and spaces."""
    return ident.email_identity_conflicts(Warehouse(spark, root).user_accounts)


# -- template checklist -------------------------------------------------------------

_DATE_COLUMNS = ("start_date", "promo_period_end_date", "post_promo_period_end_date", "long_term_end_date")


def _action_pattern() -> str:
    bools = "|".join(spec.BOOLEAN_FEATURES)
    nums = "|".join(spec.NUMERIC_FEATURES)
    return (rf"^(1|(?i:true)|{bools}|ordered_[0-9]+(st|nd|rd|th)_box|ordered_ds_\S+"
            rf"|({nums})\s*(>=|<=|>|<|=)\s*-?[0-9]+)$")


def validate_campaign_templates(spark: SparkSession, root: str) -> DataFrame:
    """Every problem of every campaign folder against the template
    checklist: ``campaign, check, detail``."""
    files = Warehouse(spark, root).campaign_files
    first = cf.first_template_rows(files)
    cell = lambda c: F.trim(cf.cell(c))
    blank = lambda c: cell(c).isNull() | (cell(c) == "")
    campaign = F.lower(cell("campaign_short_name")).alias("campaign")
    problems = []

    def add(check: str, cond, detail):
        problems.append(F.when(cond, F.struct(F.lit(check).alias("check"), detail.alias("detail"))))

    add("short_name", blank("campaign_short_name") | ~F.coalesce(cell("campaign_short_name").rlike(r"^[a-z][a-z0-9_]*$"), F.lit(False)),
        F.lit("campaign_short_name"))
    for c in _DATE_COLUMNS:
        v = cell(c)
        ok = (blank(c) & F.lit(c != "start_date")) | (F.lower(v) == "current_date") | \
            F.try_to_date(v, "yyyy-MM-dd").isNotNull() | F.try_to_date(v, "M/d/yyyy").isNotNull()
        add("bad_date", ~F.coalesce(ok, F.lit(False)), F.lit(c))
    add("bad_action", ~F.coalesce(cell("responder_action").rlike(_action_pattern()), F.lit(False)),
        F.lit("responder_action"))
    off = lambda c: blank(c) | (F.upper(cell(c)) == "FALSE")
    add("bad_nth_box", ~(off("ordered_nth_box") | F.coalesce(
        cell("ordered_nth_box").rlike(r"^[0-9]+\s*(,\s*[0-9]+\s*)*$"), F.lit(False))), F.lit("ordered_nth_box"))
    add("bad_ds", ~(off("ordered_ds") | F.coalesce(cell("ordered_ds").rlike(r"^[0-9]+$"), F.lit(False))),
        F.lit("ordered_ds"))
    for k in spec.KPI_SWITCHES:
        add("blank_kpi", blank(k), F.lit(k))
    settings_problems = (first.select(campaign, "folder", F.explode(F.array(*problems)).alias("p"))
                         .where(F.col("p").isNotNull())
                         .select("campaign", "folder", "p.check", "p.detail"))

    matrix = tp.read_test_matrix(files)
    dup = (matrix.groupBy("campaign", "target_name").count().where(F.col("count") > 1)
           .select("campaign", F.lit("duplicate_target").alias("check"), F.col("target_name").alias("detail")))
    assigned = sl.assign_list_files(files)
    # by folder, as a short name can be blank or used twice
    with_files = assigned.where(F.col("target_name").isNotNull()).select(cf.folder_of(F.col("file_path")).alias("folder"), "target_name").distinct()
    no_files = (matrix.select("campaign", "folder", "target_name").distinct()
                .join(with_files, ["folder", "target_name"], "left_anti")
                .select("campaign", F.lit("target_without_files").alias("check"), F.col("target_name").alias("detail")))
    stray = (assigned.where(F.col("target_name").isNull() & F.lower(F.col("file_name")).endswith(".csv"))
             .select("campaign", F.lit("file_without_target").alias("check"), F.col("file_name").alias("detail")))
    return (settings_problems.drop("folder").unionByName(dup).unionByName(no_files).unionByName(stray)
            .distinct())


def scan_excel_lists(spark: SparkSession, root: str) -> DataFrame:
    """Identifier rows of send lists delivered as ``.xlsx`` workbooks, with
    their campaign and test cell."""
    from promolens.sources.excel import scan_excel_lists as scan
    wh = Warehouse(spark, root)
    settings = tp.load_settings(wh.campaign_files)
    rows = scan(wh.campaign_files)
    folders = tp.folders_frame(spark, settings).select("folder", "campaign")
    targets = tp.targets_frame(spark, settings).select(F.col("folder").alias("t_folder"), F.col("target_name").alias("t"))
    named = rows.withColumn("folder", cf.folder_of(F.col("file_path"))).withColumn(
        "file_name", cf.file_name_of(F.col("file_path"))).join(folders, "folder", "left")
    matched = named.join(targets, (F.col("folder") == F.col("t_folder")) & F.col("file_name").startswith(F.col("t")), "left")
    return (matched.groupBy("file_path", "line_no", "campaign", *spec.IDENTIFIERS)
            .agg(F.max_by("t", F.length("t")).alias("target_name"))
            .select("file_path", "line_no", "campaign", "target_name", *spec.IDENTIFIERS))
