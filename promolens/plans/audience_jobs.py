"""Jobs on who campaigns reach: the daily table of user behaviour, KPIs along the
days, lapsed members, contacts by other campaigns and the lists of the next one."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.operators import daily_facts as facts
from promolens.operators import features as feat
from promolens.operators import measure as m
from promolens.operators import sends
from promolens.operators.contacts import response_by_contacts
from promolens.operators.lapsed import draw_groups, lapsed_members, reactivation_by_inactivity
from promolens.operators.periods import PeriodSet
from promolens.plans.ingest import build_audience
from promolens.plans.measure import measure
from promolens.plans.measure_jobs import DEFAULT_CAMPAIGN
from promolens.session import materialize, scratch_path
from promolens.sources import sinks
from promolens.sources.tables import Warehouse
from promolens.sources.templates import DEFAULT_AS_OF, load_settings


def user_daily_facts(spark: SparkSession, root: str, store: str | None = None,
                     days: Sequence[dt.date] | None = None) -> DataFrame:
    """Build the daily table of user behaviour at ``store``, partitioned by day,
    and return it.  With ``days`` only these are read and replaced, so late
    records cost a rerun of their days."""
    wh = Warehouse(spark, root)
    store = store or scratch_path(spark, "daily-facts")
    built = facts.daily_facts(wh) if days is None else facts.daily_facts(wh, min(days), max(days)).where(F.col("day").isin(list(days)))
    # Files of a good size, however unequal the days are.
    sinks.replace_partitions(built.hint("rebalance", "day"), store, "day", values=days or ())
    return sinks.read_partitioned(spark, store, facts.SCHEMA)


def campaign_kpi_trend(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each enabled KPI of the campaign for every day, cumulative from the start,
    per target and responder class."""
    wh = Warehouse(spark, root)
    run = measure(spark, wh, [campaign], as_of, features=False)
    members = materialize(run.spine.select("campaign", "user_id").distinct(), "members")
    # Earlier days matter for the status at the start only.
    daily = materialize(facts.daily_facts(wh, last=run.periods.last_day, users=members), "member-facts")
    features = facts.period_features(daily, run.spine, run.periods, run.plan)
    redeemed = run.spine.select("campaign", "target_name", "user_id", "redeemed_at").distinct()
    labelled = m.label_responders(features, run.settings).join(redeemed, ["campaign", "target_name", "user_id"])
    labelled = materialize(labelled.where("promo_period = 'promo_period'"), "labelled")
    rolled = facts.cumulative_rollup(facts.member_days(daily, members, run.periods), labelled, run.periods, run.plan)
    values = [F.struct(F.lit(k).alias("kpi"), m.kpi_value(k).alias("value")) for k in m.kpi_names(run.settings[0])]
    if not values:
        return rolled.select("target_name", "responder", "day", F.lit("").alias("kpi"), F.lit(0.0).alias("value")).limit(0)
    return rolled.select("target_name", "responder", "day", F.inline(F.array(*values)))


def _members(spark: SparkSession, wh: Warehouse, settings: dict, campaigns: Sequence[str]) -> DataFrame:
    """``campaign, target_name, user_id`` of everyone on the lists of these campaigns."""
    audience = build_audience(wh.campaign_files, wh.user_accounts, settings, list(campaigns))
    matrix = m.matrix_frame(spark, [settings[c] for c in campaigns])
    return m.filter_audience(audience, matrix).select("campaign", "target_name", "user_id").distinct()


def lapsed_reactivation_window(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per campaign, period and time of inactivity before the start: members who
    had left, and how many of them came back."""
    wh = Warehouse(spark, root)
    settings = load_settings(wh.campaign_files, as_of)
    dated = [s for s in settings.values() if s.periods]
    starts = spark.createDataFrame([(s.campaign, s.start_date) for s in dated], "campaign string, start_date date")
    members = materialize(_members(spark, wh, settings, [s.campaign for s in dated]), "members")
    found = reactivation_by_inactivity(lapsed_members(wh.membership_changes, members, starts), PeriodSet.from_settings(dated))
    return found.select("campaign", "promo_period", "inactive_days", "lapsed_members", "reactivated_members", "reactivation_rate")


def draw_campaign_lists(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, control_share: float = 0.2,
                        seed: int = 1, folder: str | None = None) -> DataFrame:
    """Draw the next reactivation campaign: accounts with a lapsed subscription
    that no running campaign has on its lists, split at random.  Writes each
    group's send list under ``folder/<group>``."""
    wh = Warehouse(spark, root)
    settings = load_settings(wh.campaign_files, as_of)
    running = [c for c, s in settings.items() if s.periods and s.start_date <= as_of <= max(p[3] for p in s.periods)]
    now = feat.Scope(PeriodSet.fixed(as_of, {"now": as_of}))
    users = (feat.active_at_end(wh.membership_changes, now).where("NOT active_at_end")
             .join(wh.user_accounts.select(F.col("internal_user_id").alias("user_id")), "user_id", "left_semi"))
    if running:
        users = users.join(_members(spark, wh, settings, running), "user_id", "left_anti")
    drawn = materialize(draw_groups(users, control_share, seed), "drawn-lists")
    folder = folder or scratch_path(spark, "send-lists")
    for group in ("Test", "Control"):
        sinks.write_csv_dataset(drawn.where(F.col("test_group") == group).select("user_id"), f"{folder}/{group}")
    return drawn


def campaign_contact_fatigue(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Response by how many other campaigns wrote to the member in the ninety days
    before, for targets that were written to and those that weren't."""
    wh = Warehouse(spark, root)
    run = measure(spark, wh, None, as_of, kpis=False)
    written = run.matrix.select("campaign", "target_name", F.col("creative_template_name").isNotNull().alias("contacted"))
    cases = run.labelled.where("promo_period = 'promo_period'").join(written, ["campaign", "target_name"])
    contacts = run.spine.select("campaign", "target_name", "user_id").join(written.where("contacted"), ["campaign", "target_name"])
    return response_by_contacts(cases, contacts, {s.campaign: s.start_date for s in run.settings})


def _recipients_with_orders(wh: Warehouse) -> DataFrame:
    return sends.with_orders(sends.recipients(wh.message_sends), wh.box_order_times, wh.order_boxes)


def campaign_order_delay(spark: SparkSession, root: str) -> DataFrame:
    """How soon recipients order after a campaign's first message to them, per target."""
    return sends.order_delay(_recipients_with_orders(Warehouse(spark, root)))


def message_to_order_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Recipients of each target from message to website visit, checkout and
    order, to see where they are lost."""
    wh = Warehouse(spark, root)
    return sends.funnel(_recipients_with_orders(wh), wh.web_track_events)


def audit_campaign_sends(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Members for whom the messages really sent differ from the test design;
    they blur the comparison of test and control."""
    wh = Warehouse(spark, root)
    settings = load_settings(wh.campaign_files, as_of)
    design = m.matrix_frame(spark, settings.values()).select(
        "campaign", "target_name", F.col("creative_template_name").isNotNull().alias("to_write")).distinct()
    members = materialize(_members(spark, wh, settings, list(settings)).join(design, ["campaign", "target_name"]), "designed-members")
    return sends.audit(members, sends.recipients(wh.message_sends))
