"""Campaign measurement jobs: from the stored (or freshly built) audience
to per-segment aggregates and the long KPI table, for one campaign or many
in one plan."""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens import spec
from promolens.operators import measure as m
from promolens.operators.periods import PeriodSet
from promolens.operators.responders import is_known_action
from promolens.plans.ingest import build_audience
from promolens.session import materialize
from promolens.sources.tables import Warehouse
from promolens.sources.templates import DEFAULT_AS_OF, CampaignSettings, load_settings

log = logging.getLogger(__name__)


@dataclasses.dataclass
class Measurement:
    """The lazily planned stages of one measurement run."""
    settings: list[CampaignSettings]
    periods: PeriodSet
    plan: m.FeaturePlan
    matrix: DataFrame
    spine: DataFrame
    features: DataFrame
    labelled: DataFrame
    rollup: DataFrame


def measurable(settings: dict[str, CampaignSettings], campaigns: list[str] | None = None) -> list[CampaignSettings]:
    """Campaigns that can be measured: known, with periods and a valid
    responder action (others are logged and skipped)."""
    names = campaigns if campaigns is not None else sorted(settings)
    out = []
    for c in names:
        s = settings.get(c)
        if s is None:
            raise KeyError(f"no template for campaign {c!r}")
        if not s.periods:
            log.warning("campaign %s has no start date or period end; skipped", c)
            continue
        if not is_known_action(s.responder_action):
            log.warning("campaign %s has an unknown responder action %r; skipped", c, s.responder_action)
            continue
        out.append(s)
    return out


def measure(spark: SparkSession, wh: Warehouse, campaigns: list[str] | None = None,
            as_of: dt.date = DEFAULT_AS_OF, audience: DataFrame | None = None,
            everything: bool = False, features: bool = True, kpis: bool = True) -> Measurement:
    """Plan the measurement of the given campaigns (all when ``None``).

    Only the feature families that the enabled KPIs, box parameters and
    responder actions need are planned, unless ``everything`` is set; without
    ``kpis`` only those of the actions.  The audience defaults to a fresh ingest of the campaign folders.
    """
    all_settings = load_settings(wh.campaign_files, as_of)
    chosen = measurable(all_settings, campaigns)
    periods = PeriodSet.from_settings(chosen)
    needed = m.FeaturePlan.everything if everything else m.FeaturePlan.for_kpis if kpis else m.FeaturePlan.for_actions
    plan = needed(chosen)
    matrix = m.matrix_frame(spark, chosen)
    if audience is None:
        audience = build_audience(wh.campaign_files, wh.user_accounts, all_settings,
                                  campaigns=[s.campaign for s in chosen])
    audience = materialize(audience.where(F.col("campaign").isin([s.campaign for s in chosen])), "audience")
    offer_inputs = {}
    if plan.needs(spec.OFFER):
        # only what the test cells name is read of all offers ever made
        named = lambda path, field: sorted({getattr(t, field) for s in chosen if s.offer_path == path
                                            for t in s.targets} - {None})
        paths = {s.offer_path for s in chosen}
        if "offer" in paths:
            offer_inputs["offers"] = wh.marketing_offers.where(
                F.col("offer_campaign_name").isin(named("offer", "offer_campaign_name")))
        if "discount" in paths:
            offer_inputs.update(discounts=wh.discounts.where(F.col("name").isin(named("discount", "discount_name"))),
                                grants=wh.user_discounts,
                                redemptions=wh.discount_redemptions)
    spine = materialize(m.campaign_spine(audience, matrix, periods, **offer_inputs), "spine")
    if not features:
        return Measurement(chosen, periods, plan, matrix, spine, None, None, None)
    feats = m.user_features(spine, wh, periods, plan)
    labelled = m.label_responders(feats, chosen)
    rollup = m.segment_rollup(labelled, matrix, plan)
    return Measurement(chosen, periods, plan, matrix, spine, feats, labelled, rollup)


def metrics_table(spark: SparkSession, run: Measurement) -> DataFrame:
    """The long KPI table of a measurement run."""
    return m.kpi_long(spark, run.rollup, run.settings)
