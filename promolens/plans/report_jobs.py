"""Report jobs: formatted KPI cells, the wide CSV per campaign, a
restartable batch over all campaigns, day-by-day KPIs and pre-period
balance checks."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolens import storage
from promolens.operators import features as feat
from promolens.operators import measure as m
from promolens.operators import report as rep
from promolens.operators.attribution import credit_boxes
from promolens.operators.periods import PeriodSet
from promolens.plans.ingest import build_audience, resolve_lists, store_lists
from promolens.plans.measure import measurable, measure, metrics_table
from promolens.session import materialize, scratch_path
from promolens.sources import sinks
from promolens.sources.tables import Warehouse
from promolens.sources.templates import DEFAULT_AS_OF, CampaignSettings, load_settings

log = logging.getLogger(__name__)
DEFAULT_CAMPAIGN = "new_cust_welcome"


def report_long(spark: SparkSession, run) -> DataFrame:
    """The report cells of a measurement run.  KPIs, segment sizes and response
    rates all need the labelled members, so those are stored: their features are
    computed once."""
    labelled = materialize(run.labelled, "labelled")
    run = dataclasses.replace(run, labelled=labelled, rollup=materialize(m.segment_rollup(labelled, run.matrix, run.plan), "rollup"))
    return rep.report_cells(metrics_table(spark, run), run.rollup, run.labelled)


def write_reports(cells: DataFrame, settings, folder: str) -> dict[str, str]:
    """Write one sorted wide CSV per campaign under ``folder/<campaign>``."""
    out = {}
    for s in settings:
        out[s.campaign] = sinks.write_single_csv(rep.wide_report(cells, s), f"{folder}/{s.campaign}")
    return out


def campaign_report(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                    as_of: dt.date = DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """The campaign's report cells (``target_name, responder_label, header,
    text``); also writes its wide CSV under ``folder``."""
    run = measure(spark, Warehouse(spark, root), [campaign], as_of)
    cells = materialize(report_long(spark, run), "report-cells")
    write_reports(cells, run.settings, folder or scratch_path(spark, "reports"))
    return cells.select("target_name", "responder_label", "header", "text")


def write_report_csv(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                     folder: str | None = None) -> DataFrame:
    """Write every campaign's wide report CSV, all in one job, and return, per
    campaign, the file written and its row count."""
    run = measure(spark, Warehouse(spark, root), None, as_of)
    cells = materialize(report_long(spark, run), "report-cells")
    paths = sinks.write_files(rep.report_lines(cells, run.settings), folder or scratch_path(spark, "reports"))
    counts = {r["campaign"]: r["n"] for r in
              cells.select("campaign", "target_name", "responder").distinct().groupBy("campaign")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(c, p, int(counts.get(c, 0))) for c, p in sorted(paths.items())]
    return spark.createDataFrame(rows, "campaign string, path string, rows bigint")


# -- restartable batch ----------------------------------------------------------------

def _marker(state: str, campaign: str) -> str:
    return f"{state}/done/{campaign}.json"


def run_batch(spark: SparkSession, root: str, state: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ingest, measure and report every campaign, restartably.

    ``state`` is a shared folder holding the stored audience (``audience/``,
    partitioned by campaign), the reports (``reports/``) and one marker per
    finished campaign, written as soon as its report is.  A rerun skips
    campaigns with a marker.  Pending campaigns are ingested in one write and
    measured in one plan; if that fails, each is tried alone, so that one
    failure does not stop the others.

    Returns a row for every campaign.  ``status`` is ``ok``,
    ``no_identifier``, or ``failed`` for those that the next run tries again.
    """
    wh = Warehouse(spark, root)
    settings = load_settings(wh.campaign_files, as_of)
    pending = lambda: [c for c in sorted(settings) if not storage.exists(spark, _marker(state, c))]
    todo = pending()
    if todo:
        try:
            _run_campaigns(spark, wh, settings, todo, state, as_of)
        except Exception:
            log.exception("a batch of %d campaigns failed; trying each alone", len(todo))
            for c in pending():
                try:
                    _run_campaigns(spark, wh, settings, [c], state, as_of)
                except Exception:
                    log.exception("campaign %s failed; the next run tries it again", c)
    rows = []
    for c in sorted(settings):
        info = json.loads(storage.read_text(spark, _marker(state, c)) or '{"status": "failed"}')
        rows.append((c, info.get("audience_rows", 0), info.get("report_rows", 0), info["status"]))
    return spark.createDataFrame(rows, "campaign string, audience_rows bigint, report_rows bigint, status string")


def _run_campaigns(spark: SparkSession, wh: Warehouse, settings: dict[str, CampaignSettings], campaigns: list[str],
                   state: str, as_of: dt.date) -> None:
    """Store, measure and report these campaigns and mark each when it is
    done.  A report that can't be written leaves only its campaign unmarked."""
    lists = resolve_lists(wh.campaign_files, wh.user_accounts, settings, campaigns)
    stored = store_lists(spark, lists, f"{state}/audience", campaigns).where(F.col("campaign").isin(campaigns))
    audience_rows = {r["campaign"]: r["count"] for r in stored.groupBy("campaign").count().collect()}
    unnamed = {r["campaign"] for r in lists.choices.where(F.col("identifier").isNull()).collect()}
    measured = {s.campaign: s for s in measurable(settings, [c for c in campaigns if c not in unnamed])}
    report_rows: dict[str, int] = {}
    if measured:
        run = measure(spark, wh, list(measured), as_of, audience=stored)
        cells = materialize(report_long(spark, run), "report-cells")
        report_rows = {r["campaign"]: r["count"] for r in
                       cells.select("campaign", "target_name", "responder").distinct().groupBy("campaign").count().collect()}
    for c in campaigns:
        try:
            if c in measured:
                write_reports(cells, [measured[c]], f"{state}/reports")
        except Exception:
            log.exception("the report of campaign %s could not be written; the next run tries again", c)
            continue
        storage.write_text(spark, _marker(state, c), json.dumps({
            "audience_rows": audience_rows.get(c, 0), "report_rows": report_rows.get(c, 0),
            "status": "no_identifier" if c in unnamed else "ok"}))


def campaign_batch_reports(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                           state: str | None = None) -> DataFrame:
    """The batch over all campaigns: per campaign its audience rows, report
    rows and status."""
    return run_batch(spark, root, state or scratch_path(spark, "batch"), as_of)


# -- day by day and pre-period -------------------------------------------------------

def daily_cumulative_kpis(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Box KPIs cumulative from the start to each day, per target and
    responder class.

    Since every window starts on the start date, a schedule's first date in
    ``[start, d]`` is its first date overall when that is on or before
    ``d``.  So each box date is computed once and the day-by-day values are
    running sums over a small day spine, not one pass per day.
    """
    wh = Warehouse(spark, root)
    run = measure(spark, wh, [campaign], as_of)
    s = run.settings[0]
    start, last = s.start_date, max(p[3] for p in s.periods)
    members = (run.labelled.where(F.col("promo_period") == "promo_period")
               .select("target_name", "user_id", "responder").distinct())
    scope = feat.Scope(PeriodSet.fixed(start, {"window": last}),
                       run.spine.select("campaign", "user_id").distinct())
    sd = feat.schedule_deliveries(wh.order_boxes, scope)
    dated = feat.boxes_ordered(wh.order_boxes, scope, deliveries=sd.withColumn("promo_period", F.col("delivery_date").cast("string")))
    per_date = dated.select("user_id", F.col("promo_period").cast("date").alias("day"),
                            "total_boxes_ordered", "gov")
    first = per_date.groupBy("user_id").agg(F.min("day").alias("first_day"))
    seg_day = (members.join(per_date, "user_id").join(first, "user_id")
               .groupBy("target_name", "responder", "day")
               .agg(F.sum("total_boxes_ordered").alias("boxes"), F.sum("gov").alias("gov"),
                    F.count_if(F.col("day") == F.col("first_day")).alias("new_users")))
    sizes = members.groupBy("target_name", "responder").agg(F.count(F.lit(1)).alias("members"))
    days = sizes.withColumn("day", F.explode(F.sequence(F.lit(start), F.lit(last))))
    w = Window.partitionBy("target_name", "responder").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    j = days.join(seg_day, ["target_name", "responder", "day"], "left")
    return j.select("target_name", "responder", "day", F.col("members").cast("bigint"),
                    F.coalesce(F.sum("new_users").over(w), F.lit(0)).cast("bigint").alias("ordering_users"),
                    F.coalesce(F.sum("boxes").over(w), F.lit(0)).cast("bigint").alias("boxes"),
                    F.coalesce(F.sum("gov").over(w), F.lit(0)).cast("decimal(38,2)").alias("gov"))


def campaign_holdout_balance(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                             as_of: dt.date = DEFAULT_AS_OF, days_before: int = 28) -> DataFrame:
    """Did test and control cells look alike before the start?  Per target:
    members, share with a valid box in the pre-window, pre-window revenue
    per member, and share active the day before the start."""
    wh = Warehouse(spark, root)
    settings = load_settings(wh.campaign_files, as_of)
    s = settings[campaign]
    matrix = m.matrix_frame(spark, [s])
    aud = build_audience(wh.campaign_files, wh.user_accounts, settings, [campaign])
    members = m.filter_audience(aud, matrix).select("campaign", "target_name", "user_id").distinct()
    lo, hi = s.start_date - dt.timedelta(days=days_before), s.start_date - dt.timedelta(days=1)
    boxes = (feat.valid_boxes(wh.order_boxes, lo, hi)
             .groupBy("box_id").agg(F.first("internal_user_id").alias("user_id"), F.first("gov").alias("gov"))
             .groupBy("user_id").agg(F.sum("gov").alias("pre_gov"), F.lit(True).alias("ordered")))
    scope = feat.Scope(PeriodSet.fixed(hi, {"before": hi}, campaign), members.select("campaign", "user_id").distinct())
    active = feat.active_at_end(wh.membership_changes, scope).select("user_id", "active_at_end")
    j = members.join(boxes, "user_id", "left").join(active, "user_id", "left")
    return (j.groupBy("target_name")
            .agg(F.count(F.lit(1)).alias("members"),
                 (F.count_if(F.col("ordered").isNotNull()) / F.count(F.lit(1))).alias("pre_ordering_share"),
                 (F.coalesce(F.sum("pre_gov"), F.lit(0)).cast("double") / F.count(F.lit(1))).alias("pre_gov_per_member"),
                 (F.count_if(F.coalesce(F.col("active_at_end"), F.lit(False))) / F.count(F.lit(1))).alias("active_share"))
            .withColumn("members", F.col("members").cast("bigint")))


def campaign_revenue_attribution(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Boxes and revenue credited to at most one campaign each, among those
    that sent their user a message."""
    wh = Warehouse(spark, root)
    settings = load_settings(wh.campaign_files, as_of)
    matrix = m.matrix_frame(spark, settings.values())
    audience = build_audience(wh.campaign_files, wh.user_accounts, settings)
    written_to = m.filter_audience(audience, matrix.where(F.col("creative_template_name").isNotNull()))
    boxes = wh.order_boxes.where(feat.counts_as_ordered(F.col("status"), F.col("delivery_schedule_type")))
    windows = {c: (s.start_date, max(p[3] for p in s.periods)) if s.periods else None for c, s in settings.items()}
    return credit_boxes(boxes.withColumnRenamed("internal_user_id", "user_id"), written_to, windows)
