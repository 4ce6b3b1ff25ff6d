"""Campaign report: KPI text per cell and the wide CSV layout."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.dates import date_range_label
from promolens.functions.formatting import format_kpi, header_text
from promolens.operators import measure as m
from promolens.sources.templates import CampaignSettings

SEGMENT_CELLS = ("date_range", "segment_responder_size", "response_rate")


def report_cells(metrics: DataFrame, rollup: DataFrame, labelled: DataFrame) -> DataFrame:
    """One text cell per campaign, target, responder class, KPI and period,
    plus per segment a date range, the segment size and the target's
    response rate: ``campaign, target_name, responder, responder_label,
    promo_period, period_order, kpi, kpi_order, header, text``."""
    rates = m.response_rate(labelled).select("campaign", "target_name", "response_rate")
    seg = rollup.select("campaign", "target_name", "responder", "promo_period", "period_order",
                        "start_date", "end_date", "total_segment_size").join(rates, ["campaign", "target_name"], "left")
    extra = seg.select(
        "campaign", "target_name", "responder", "promo_period", "period_order",
        F.explode(F.array(
            F.struct(F.lit("date_range").alias("kpi"), F.lit(-3).alias("kpi_order"), F.lit(None).cast("double").alias("value"),
                     date_range_label(F.col("start_date"), F.col("end_date")).alias("label")),
            F.struct(F.lit("segment_responder_size").alias("kpi"), F.lit(-2).alias("kpi_order"),
                     F.col("total_segment_size").cast("double").alias("value"), F.lit(None).cast("string").alias("label")),
            F.struct(F.lit("response_rate").alias("kpi"), F.lit(-1).alias("kpi_order"),
                     F.col("response_rate").cast("double").alias("value"), F.lit(None).cast("string").alias("label")),
        )).alias("c")).select("campaign", "target_name", "responder", "promo_period", "period_order", "c.*")
    kpis = metrics.select("campaign", "target_name", "responder", "promo_period", "period_order",
                          "kpi", "kpi_order", "value", F.lit(None).cast("string").alias("label"))
    cells = extra.unionByName(kpis)
    return cells.select(
        "campaign", "target_name", "responder",
        F.when(F.col("responder"), F.lit("responder")).otherwise(F.lit("non-responder")).alias("responder_label"),
        "promo_period", "period_order", "kpi", "kpi_order",
        header_text(F.col("kpi"), F.col("promo_period")).alias("header"),
        format_kpi(F.col("kpi"), F.col("value"), F.col("label")).alias("text"))


def wide_headers(s: CampaignSettings) -> list[str]:
    """Column headers of a campaign's wide report, period by period in
    template order."""
    kpis = list(SEGMENT_CELLS) + m.kpi_names(s)
    return [f"{k.replace('_', ' ')}\n{name.replace('_', ' ')}" for name, _, _, _ in s.periods for k in kpis]


def wide_report(cells: DataFrame, s: CampaignSettings) -> DataFrame:
    """One row per target and responder class of one campaign: ``target
    name``, ``responder (<action>)``, then the KPI cells, sorted by target
    with non-responders first."""
    headers = wide_headers(s)
    c = cells.where(F.col("campaign") == s.campaign)
    wide = (c.groupBy("target_name", "responder", "responder_label")
            .pivot("header", headers).agg(F.first("text")))
    action = f"responder ({s.responder_action})"
    return (wide.orderBy("target_name", "responder")
            .select(F.col("target_name").alias("target name"), F.col("responder_label").alias(action),
                    *[F.coalesce(F.col(f"`{h}`"), F.lit("")).alias(h) for h in headers]))


def report_lines(cells: DataFrame, settings: Iterable[CampaignSettings]) -> DataFrame:
    """``campaign, at, line``: the wide reports of any number of campaigns as lines
    of CSV, the header first (``at`` orders them within a campaign).

    Each campaign has columns of its own, so the layouts are a small table and
    every line picks its cells by header, in one plan for all campaigns.
    """
    layouts = cells.sparkSession.createDataFrame(
        [(s.campaign, f"responder ({s.responder_action})", wide_headers(s)) for s in settings],
        "campaign string, action string, headers array<string>")
    quoted = lambda c: F.when(c.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)
    line = lambda first, rest: F.array_join(F.transform(F.concat(F.array(*first), rest), quoted), ",")
    rows = (cells.groupBy("campaign", "target_name", "responder", "responder_label")
            .agg(F.map_from_entries(F.collect_list(F.struct("header", "text"))).alias("cells")).join(layouts, "campaign"))
    at = lambda header, target, responder: F.struct(header.alias("row"), target.alias("target"), responder.alias("responder")).alias("at")
    values = F.transform("headers", lambda h: F.coalesce(F.col("cells")[h], F.lit("")))
    return (layouts.select("campaign", at(F.lit(0), F.lit(""), F.lit(False)), line([F.lit("target name"), F.col("action")], F.col("headers")).alias("line"))
            .union(rows.select("campaign", at(F.lit(1), F.col("target_name"), F.col("responder")),
                               line([F.col("target_name"), F.col("responder_label")], values).alias("line"))))
