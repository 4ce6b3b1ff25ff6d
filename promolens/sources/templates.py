"""Campaign templates: settings (first data row) and the test matrix."""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.dates import parse_campaign_date
from promolens.functions.text import blank_to_null
from promolens.sources.campaign_files import cell, first_template_rows, folder_of, template_lines
from promolens.spec import KPI_SWITCHES, MATRIX_COLUMNS, PERIOD_COLUMNS

log = logging.getLogger(__name__)
DEFAULT_AS_OF = dt.date(2024, 6, 30)


def _is_off(c):
    t = F.upper(F.trim(c))
    return c.isNull() | (t == "") | (t == "FALSE")


def read_campaign_templates(campaign_files: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                            lines: DataFrame | None = None) -> DataFrame:
    """One settings row per template.

    ``kpis`` lists the KPI switches whose cell is ``TRUE`` (any case), in
    header order; blank means off.  Dates accept ``YYYY-MM-DD``,
    ``M/D/YYYY`` and ``current_date`` (the as-of date).  ``ordered_nth_box``
    is a list of integers (``5,10`` or ``2, 3``), ``ordered_ds`` a schedule
    name; ``FALSE`` or blank turn either off.
    """
    rows = first_template_rows(campaign_files, lines)
    switches = F.array(*[F.lit(k) for k in KPI_SWITCHES])
    pairs = F.zip_with("header", "fields", lambda h, f: F.named_struct(F.lit("h"), h, F.lit("f"), f))
    kpis = F.transform(
        F.filter(pairs, lambda x: F.array_contains(switches, x["h"]) & (F.upper(F.trim(x["f"])) == "TRUE")),
        lambda x: x["h"])
    nth = cell("ordered_nth_box")
    ds = cell("ordered_ds")
    nth_list = F.transform(F.split(F.regexp_replace(nth, r"\s", ""), ","), lambda x: x.try_cast("int"))
    return rows.select(
        F.lower(blank_to_null(cell("campaign_short_name"))).alias("campaign"),
        blank_to_null(cell("campaign_name")).alias("campaign_name"),
        blank_to_null(cell("responder_action")).alias("responder_action"),
        parse_campaign_date(cell("start_date"), as_of).alias("start_date"),
        *[parse_campaign_date(cell(c), as_of).alias(c) for c, _, _ in PERIOD_COLUMNS],
        kpis.alias("kpis"),
        F.when(_is_off(nth), F.lit(None)).otherwise(nth_list).alias("ordered_nth_box"),
        F.when(_is_off(ds), F.lit(None).cast("string")).otherwise(F.trim(ds)).alias("ordered_ds"),
        F.col("folder"), F.col("file_path").alias("template_path"),
    )


def read_test_matrix(campaign_files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """One row per template data row with a non-empty ``target_name``; the
    campaign is the short name of the template's first data row."""
    lines = lines if lines is not None else template_lines(campaign_files)
    names = first_template_rows(campaign_files, lines).select(
        "file_path", F.lower(blank_to_null(cell("campaign_short_name"))).alias("campaign"))
    rows = lines.select("file_path", "folder", "line_no",
                        *[blank_to_null(cell(c)).alias(c) for c in MATRIX_COLUMNS])
    return (rows.where(F.col("target_name").isNotNull())
            .join(names, "file_path")
            .select("campaign", "target_name",
                    *[c for c in MATRIX_COLUMNS if c != "target_name"], "folder", "line_no"))


@dataclasses.dataclass(frozen=True)
class Target:
    """One test cell of a campaign's matrix."""
    campaign: str
    target_name: str
    test_group: str | None
    segment_group: str | None
    offer_group: str | None
    creative_template_name: str | None
    population_name: str | None
    offer_campaign_name: str | None
    discount_name: str | None
    message_offer: str | None


@dataclasses.dataclass(frozen=True)
class CampaignSettings:
    """A campaign's settings, held on the driver to decide which features
    and KPIs to compute.  One small object per template."""
    campaign: str
    campaign_name: str | None
    responder_action: str | None
    start_date: dt.date | None
    promo_period_end_date: dt.date | None
    post_promo_period_end_date: dt.date | None
    long_term_end_date: dt.date | None
    kpis: tuple[str, ...]
    ordered_nth_box: tuple[int, ...]
    ordered_ds: str | None
    folder: str
    template_path: str = ""
    targets: tuple[Target, ...] = ()

    @property
    def periods(self) -> list[tuple[str, int, dt.date, dt.date]]:
        """``(promo_period, order, start, end)`` for each non-blank end date."""
        if self.start_date is None:
            return []
        out = []
        for column, name, order in PERIOD_COLUMNS:
            end = getattr(self, column)
            if end is not None:
                out.append((name, order, self.start_date, end))
        return out

    @property
    def offer_path(self) -> str:
        """How ``offer_redeemed`` is decided: ``offer`` when any target names
        an offer campaign, else ``discount`` when any names a discount, else
        ``none``."""
        if any(t.offer_campaign_name for t in self.targets):
            return "offer"
        if any(t.discount_name for t in self.targets):
            return "discount"
        return "none"


def load_settings(campaign_files: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, CampaignSettings]:
    """Collect every campaign's settings and matrix (one row per template and
    per target: metadata, not data) to the driver."""
    # Templates are a few lines per campaign: split them once, keep them as a
    # small local table and derive both settings and matrix from it.
    tl = template_lines(campaign_files)
    lines = campaign_files.sparkSession.createDataFrame(tl.collect(), tl.schema)
    matrix: dict[str, list[Target]] = {}  # by folder
    for r in read_test_matrix(campaign_files, lines).orderBy("folder", "line_no").collect():
        d = r.asDict()
        matrix.setdefault(d["folder"], []).append(
            Target(**{k: d[k] for k in ("campaign",) + MATRIX_COLUMNS}))
    out: dict[str, CampaignSettings] = {}
    for r in read_campaign_templates(campaign_files, as_of, lines).orderBy("template_path").collect():
        d = r.asDict()
        if d["campaign"] is None:
            log.error("the template %s has no short name; its folder is left out", d["template_path"])
            continue
        if d["campaign"] in out:
            log.error("%s and %s have the same short name; the second is left out", out[d["campaign"]].template_path, d["template_path"])
            continue
        out[d["campaign"]] = CampaignSettings(
            campaign=d["campaign"], campaign_name=d["campaign_name"],
            responder_action=d["responder_action"], start_date=d["start_date"],
            promo_period_end_date=d["promo_period_end_date"],
            post_promo_period_end_date=d["post_promo_period_end_date"],
            long_term_end_date=d["long_term_end_date"],
            kpis=tuple(d["kpis"] or ()),
            ordered_nth_box=tuple(n for n in (d["ordered_nth_box"] or ()) if n is not None),
            ordered_ds=d["ordered_ds"], folder=d["folder"], template_path=d["template_path"],
            targets=tuple(matrix.get(d["folder"], ())))
    return out


_FOLDER_SCHEMA = "folder string, template_path string, campaign string"
_TARGET_SCHEMA = "campaign string, folder string, " + ", ".join(f"{c} string" for c in MATRIX_COLUMNS)


def folders_frame(spark, settings: dict[str, CampaignSettings]) -> DataFrame:
    """``folder, template_path, campaign`` from collected settings (a small
    literal table, one row per campaign)."""
    rows = [(s.folder, s.template_path, s.campaign) for s in settings.values()]
    return spark.createDataFrame(rows, _FOLDER_SCHEMA)


def targets_frame(spark, settings: dict[str, CampaignSettings]) -> DataFrame:
    """Every campaign's test matrix from collected settings, with its folder."""
    rows = [(t.campaign, s.folder, *[getattr(t, c) for c in MATRIX_COLUMNS])
            for s in settings.values() for t in s.targets]
    return spark.createDataFrame(rows, _TARGET_SCHEMA)
