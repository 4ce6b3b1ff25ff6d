"""Ingest: campaign folders to a stored audience resolved to user ids."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.operators.identity import resolve_identity
from promolens.sources.send_lists import assign_list_files, choose_list_identifier, scan_send_lists
from promolens.session import materialize
from promolens.sources.sinks import read_partitioned, replace_partitions
from promolens.sources.templates import CampaignSettings, load_settings, targets_frame

log = logging.getLogger(__name__)

AUDIENCE_SCHEMA = ("campaign string, target_name string, test_group string, file_path string, line_no int, "
                   "identifier string, user_id bigint")
AUDIENCE_COLUMNS = [column.split()[0] for column in AUDIENCE_SCHEMA.split(", ")]


class SendLists(NamedTuple):
    """Send lists read once: their ``rows``, the identifier that each campaign
    matches on (``choices``), and the ``audience`` resolved by it."""
    rows: DataFrame
    choices: DataFrame
    audience: DataFrame


def resolve_lists(campaign_files: DataFrame, user_accounts: DataFrame,
                  settings: dict[str, CampaignSettings] | None = None,
                  campaigns: list[str] | None = None) -> SendLists:
    """Read and resolve the send lists of the given campaigns (all when
    ``None``); other campaigns' folders are not read."""
    if settings is None:
        settings = load_settings(campaign_files)
    if campaigns is not None:
        # a prefix filter the Parquet scan applies
        settings = {c: settings[c] for c in campaigns if c in settings}
        prefix = F.lit(False)
        for s in settings.values():
            prefix = prefix | F.col("file_path").startswith(s.folder + "/")
        campaign_files = campaign_files.where(prefix)
    # written once: the identifier choice, the resolution and the counts read them
    rows = materialize(scan_send_lists(campaign_files, settings), "send-rows")
    choices = choose_list_identifier(campaign_files, rows, settings)
    matrix = targets_frame(campaign_files.sparkSession, settings)
    return SendLists(rows, choices, resolve_identity(rows, choices, matrix, user_accounts).select(*AUDIENCE_COLUMNS))


def build_audience(campaign_files: DataFrame, user_accounts: DataFrame,
                   settings: dict[str, CampaignSettings] | None = None,
                   campaigns: list[str] | None = None) -> DataFrame:
    """Every send-list row of every campaign folder with its test cell and
    the matched user id (one row per matching account; null when none).
    Rows without an identifier cell are dropped; repeated recipients stay.
    Campaigns with no usable identifier give no rows."""
    return resolve_lists(campaign_files, user_accounts, settings, campaigns).audience


def ingest_counts(campaign_files: DataFrame, lists: SendLists,
                  settings: dict[str, CampaignSettings]) -> DataFrame:
    """Per campaign: list files, list rows, rows resolved to at least one
    user, unresolved rows and distinct audience users."""
    files = (assign_list_files(campaign_files, settings).where(F.col("target_name").isNotNull())
             .groupBy("campaign").agg(F.count(F.lit(1)).alias("list_files")))
    scanned = lists.rows.groupBy("campaign").agg(F.count(F.lit(1)).alias("list_rows"))
    resolved = (lists.audience.where(F.col("user_id").isNotNull()).groupBy("campaign")
                .agg(F.count_distinct("file_path", "line_no").alias("resolved_rows"),
                     F.count_distinct("user_id").alias("audience_users")))
    out = (lists.choices.select("campaign").join(files, "campaign", "left")
           .join(scanned, "campaign", "left").join(resolved, "campaign", "left"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select("campaign", z("list_files").alias("list_files"), z("list_rows").alias("list_rows"),
                      z("resolved_rows").alias("resolved_rows"),
                      (z("list_rows") - z("resolved_rows")).alias("unresolved_rows"),
                      z("audience_users").alias("audience_users"))


def store_lists(spark: SparkSession, lists: SendLists, store: str, campaigns: list[str]) -> DataFrame:
    """Write the audience of ``campaigns`` into the table at ``store``, in
    place of what it held of them, and return the whole table.  Logs the files
    and rows read of each campaign, and those without a usable identifier."""
    replace_partitions(lists.audience, store, values=campaigns)
    read = lists.rows.groupBy("campaign").agg(F.count_distinct("file_path").alias("files"), F.count(F.lit(1)).alias("rows"))
    for r in lists.choices.join(read, "campaign", "left").orderBy("campaign").collect():
        if r["identifier"] is None:
            log.error("campaign %s has no usable identifier column; nothing ingested", r["campaign"])
        else:
            log.info("campaign %s: %d rows of %d files ingested", r["campaign"], r["rows"], r["files"])
    return read_partitioned(spark, store, AUDIENCE_SCHEMA)


def ingest_campaigns(spark: SparkSession, campaign_files: DataFrame, user_accounts: DataFrame,
                     store: str, campaigns: list[str] | None = None) -> DataFrame:
    """Resolve and store the audience of the given campaigns (all when
    ``None``), replacing only their partitions, and return the stored table.
    A campaign whose lists have become empty loses its stored rows."""
    settings = load_settings(campaign_files)
    campaigns = sorted(settings) if campaigns is None else campaigns
    return store_lists(spark, resolve_lists(campaign_files, user_accounts, settings, campaigns), store, campaigns)


def refresh_audience(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert a stored audience with a fresh resolution (same list rows,
    newer accounts), merged by list row ``(file_path, line_no)``: a list row
    whose stored rows all lack a user takes its fresh rows; every other
    stored row stays as stored.  Running it again with no new accounts
    changes nothing."""
    key = ["file_path", "line_no"]
    unresolved = (stored.groupBy(*key).agg(F.bool_and(F.col("user_id").isNull()).alias("open"))
                  .where(F.col("open")).select(*key))
    keep = stored.join(unresolved, key, "left_anti")
    gained = fresh.join(unresolved, key, "left_semi")
    return keep.select(*AUDIENCE_COLUMNS).unionByName(gained.select(*AUDIENCE_COLUMNS))


def refresh_stored_audience(spark: SparkSession, store: str, campaign_files: DataFrame,
                            user_accounts: DataFrame) -> DataFrame:
    """Refresh the audience table at ``store`` against the current accounts
    and write it back (the merged rows are staged first, since a table
    cannot be overwritten while it is being read)."""
    stored = read_partitioned(spark, store, AUDIENCE_SCHEMA)
    fresh = build_audience(campaign_files, user_accounts)
    merged = materialize(refresh_audience(stored, fresh), "audience-refresh")
    replace_partitions(merged, store)
    return read_partitioned(spark, store, AUDIENCE_SCHEMA)
