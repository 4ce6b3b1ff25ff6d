"""Campaign measurement: members, spine, features, labels, rollup, KPIs.

All functions are keyed by ``campaign`` so that one plan measures any number
of campaigns at once; a single campaign is the one-element case.  Driver
side, each campaign is a :class:`~promolens.sources.templates.CampaignSettings`
(metadata only: names, dates, switches, matrix).  The matrix and period
tables built from them are literal and small (their size is the number of
targets and periods).
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens import spec
from promolens.operators import features as feat
from promolens.operators.periods import PeriodSet
from promolens.operators.responders import parse_action
from promolens.session import materialize
from promolens.sources.templates import CampaignSettings

SPINE_KEYS = ["campaign", "target_name", "user_id", "promo_period"]
FEATURE_KEYS = ["campaign", "user_id", "promo_period"]


# -- driver-side plan ---------------------------------------------------------

@dataclasses.dataclass(frozen=True)
class FeaturePlan:
    """Which feature families to compute, and the box numbers and schedules
    to flag.  Families not needed are never planned, so their tables are
    never read."""
    families: frozenset[str]
    ns: tuple[int, ...] = ()
    schedules: tuple[str, ...] = ()

    @classmethod
    def everything(cls, settings: Iterable[CampaignSettings]) -> "FeaturePlan":
        settings = list(settings)
        fams = {spec.SUBSCRIPTION, spec.ACTIVE, spec.BOXES, spec.FOUR_WEEKS, spec.PLAN,
                spec.GIFT, spec.APP, spec.REFERRALS, spec.OFFER}
        return cls(frozenset(fams), *_box_params(settings, with_actions=True))

    @classmethod
    def for_kpis(cls, settings: Iterable[CampaignSettings]) -> "FeaturePlan":
        """Only what the enabled KPIs, box parameters and responder actions
        need (a four-week KPI needs the delivery dates of the box family)."""
        settings = list(settings)
        fams: set[str] = set()
        for s in settings:
            for k in s.kpis:
                fams.add(spec.KPI_DEFINITIONS[k][2])
            if s.ordered_nth_box or s.ordered_ds:
                fams.add(spec.BOXES)
            fam = parse_action(s.responder_action).family
            if fam:
                fams.add(fam)
        return cls(frozenset(fams), *_box_params(settings, with_actions=True))

    @classmethod
    def for_actions(cls, settings: Iterable[CampaignSettings]) -> "FeaturePlan":
        """Only what the responder actions need."""
        settings = [dataclasses.replace(s, kpis=(), ordered_nth_box=(), ordered_ds=None) for s in settings]
        return cls.for_kpis(settings)

    def needs(self, family: str) -> bool:
        return family in self.families

    @property
    def box_flags(self) -> list[str]:
        return [feat.nth_box_column(n) for n in self.ns] + [feat.ds_column(s) for s in self.schedules]


def _box_params(settings: Sequence[CampaignSettings], with_actions: bool) -> tuple[tuple[int, ...], tuple[str, ...]]:
    ns: list[int] = []
    ds: list[str] = []
    for s in settings:
        ns.extend(s.ordered_nth_box)
        if s.ordered_ds:
            ds.append(s.ordered_ds)
        if with_actions:
            a = parse_action(s.responder_action)
            if a.nth_box is not None:
                ns.append(a.nth_box)
            if a.schedule is not None:
                ds.append(a.schedule)
    return tuple(dict.fromkeys(ns)), tuple(dict.fromkeys(ds))


def kpi_names(s: CampaignSettings) -> list[str]:
    """Reported KPIs of a campaign: enabled switches in template order, then
    one per box number, then the named schedule."""
    return (list(s.kpis) + [feat.nth_box_column(n) for n in s.ordered_nth_box]
            + ([feat.ds_column(s.ordered_ds)] if s.ordered_ds else []))


# -- literal tables -------------------------------------------------------------

_MATRIX_SCHEMA = T.StructType(
    [T.StructField("campaign", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in spec.MATRIX_COLUMNS]
    + [T.StructField("offer_path", T.StringType())])


def matrix_frame(spark: SparkSession, settings: Iterable[CampaignSettings]) -> DataFrame:
    """The test matrices of the given campaigns, as a small table."""
    rows = [(t.campaign, *[getattr(t, c) for c in spec.MATRIX_COLUMNS], s.offer_path)
            for s in settings for t in s.targets]
    return spark.createDataFrame(rows, _MATRIX_SCHEMA)


# -- audience and spine -----------------------------------------------------------

def filter_audience(audience: DataFrame, matrix: DataFrame) -> DataFrame:
    """Audience rows resolved to a user and belonging to a target of the
    campaign's matrix; repeated rows stay."""
    return (audience.where(F.col("user_id").isNotNull())
            .join(matrix.select("campaign", "target_name"), ["campaign", "target_name"], "left_semi"))


def campaign_spine(audience: DataFrame, matrix: DataFrame, periods: PeriodSet,
                   offers: DataFrame | None = None, discounts: DataFrame | None = None,
                   grants: DataFrame | None = None, redemptions: DataFrame | None = None) -> DataFrame:
    """Each member once per target and period, with ``offer_redeemed`` and the
    time of the first redemption, ``redeemed_at``.

    A campaign whose matrix names an offer campaign checks offer redemptions
    on the target's offer campaign and discount; otherwise, if it names a
    discount, discount redemptions by name; otherwise the flag is false.
    Redemptions have no date bound.
    """
    members = (filter_audience(audience, matrix)
               .select("campaign", "target_name", "user_id").distinct()
               .join(matrix.select("campaign", "target_name", "offer_path", "offer_campaign_name", "discount_name"),
                     ["campaign", "target_name"]))
    redeemed = F.lit(None).cast("timestamp_ntz")
    if offers is not None:
        o = (feat.offer_redemption(offers)
             .select(F.col("user_id").alias("_o_user"), F.col("offer_campaign_name").alias("_o_oc"),
                     F.col("discount_name").alias("_o_dn"), F.col("first_redeemed_at").alias("_o_at")))
        members = members.join(o, (F.col("offer_path") == "offer") & (F.col("user_id") == F.col("_o_user"))
                               & (F.col("offer_campaign_name") == F.col("_o_oc"))
                               & (F.col("discount_name") == F.col("_o_dn")), "left")
        redeemed = F.coalesce(F.col("_o_at"), redeemed)
    if discounts is not None and grants is not None and redemptions is not None:
        d = (feat.discount_redemption(discounts, grants, redemptions)
             .select(F.col("user_id").alias("_d_user"), F.col("discount_name").alias("_d_dn"),
                     F.col("first_redeemed_at").alias("_d_at")))
        members = members.join(d, (F.col("offer_path") == "discount") & (F.col("user_id") == F.col("_d_user"))
                               & (F.col("discount_name") == F.col("_d_dn")), "left")
        redeemed = F.coalesce(F.col("_d_at"), redeemed)
    members = members.select("campaign", "target_name", "user_id", redeemed.alias("redeemed_at"))
    return (periods.attach(members).withColumn("_p", F.explode("_periods"))
            .select("campaign", "target_name", "user_id",
                    F.col("_p.promo_period").alias("promo_period"),
                    F.col("_p.period_order").alias("period_order"),
                    F.col("_p.start_date").alias("start_date"),
                    F.col("_p.end_date").alias("end_date"),
                    F.col("redeemed_at").isNotNull().alias("offer_redeemed"), "redeemed_at"))


# -- features -------------------------------------------------------------------

def feature_tables(wh, periods: PeriodSet, members: DataFrame, plan: FeaturePlan) -> tuple[list[DataFrame], DataFrame | None]:
    """The planned per-(campaign, user, period) feature tables, and the
    per-(campaign, user) four-week table if planned."""
    scope = feat.Scope(periods, members)
    tables: list[DataFrame] = []
    if plan.needs(spec.SUBSCRIPTION):
        tables.append(feat.subscription_changes(wh.membership_changes, scope))
    if plan.needs(spec.ACTIVE):
        tables.append(feat.active_at_end(wh.membership_changes, scope))
    four = None
    if plan.needs(spec.BOXES) or plan.needs(spec.FOUR_WEEKS):
        # read by up to four consumers: written once instead of re-derived
        sd = materialize(feat.schedule_deliveries(wh.order_boxes, scope), "schedule-deliveries")
        if plan.needs(spec.BOXES):
            tables.append(feat.boxes_ordered(wh.order_boxes, scope, plan.ns, plan.schedules, deliveries=sd))
        if plan.needs(spec.FOUR_WEEKS):
            four = feat.first_four_weeks(sd, ["campaign"])
    if plan.needs(spec.PLAN):
        tables.append(feat.plan_changes(wh.web_track_events, scope))
    if plan.needs(spec.GIFT):
        tables.append(feat.gift_card_purchase(wh.gift_card_orders, scope).drop("orders"))
    if plan.needs(spec.APP):
        tables.append(feat.used_the_app(wh.app_events, wh.user_accounts, scope))
    if plan.needs(spec.REFERRALS):
        tables.append(feat.referrals_sent(wh.referral_invites, scope))
    return tables, four


def feature_columns(plan: FeaturePlan) -> list[tuple[str, str]]:
    cols: list[tuple[str, str]] = [("offer_redeemed", "bool")]
    if plan.needs(spec.SUBSCRIPTION):
        cols += [("activated", "bool"), ("reactivated", "bool"), ("canceled", "bool")]
    if plan.needs(spec.ACTIVE):
        cols += [("active_at_end", "bool")]
    if plan.needs(spec.BOXES):
        cols += [("total_boxes_ordered", "long"), ("gov", "money"), ("desserts_ordered", "long")]
        cols += [(c, "bool") for c in plan.box_flags]
    if plan.needs(spec.PLAN):
        cols += [("upgraded", "bool"), ("downgraded", "bool")]
    if plan.needs(spec.GIFT):
        cols += [("gift_card_purchase", "bool")]
    if plan.needs(spec.APP):
        cols += [("used_the_app", "bool")]
    if plan.needs(spec.REFERRALS):
        cols += [("num_referrals_sent", "long"), ("sent_referral", "bool")]
    if plan.needs(spec.FOUR_WEEKS):
        cols += [("num_boxes_first_4_weeks", "long"), ("ordered_week_4", "bool")]
    return cols


def user_features(spine: DataFrame, wh, periods: PeriodSet, plan: FeaturePlan) -> DataFrame:
    """The spine with every planned feature left-joined on (campaign, user,
    period), the four-week features on (campaign, user); missing flags are
    false and missing numbers 0."""
    members = materialize(spine.select("campaign", "user_id").distinct(), "members")
    tables, four = feature_tables(wh, periods, members, plan)
    out = spine
    for t in tables:
        out = out.join(t, FEATURE_KEYS, "left")
    if four is not None:
        out = out.join(four, ["campaign", "user_id"], "left")
    return fill_features(out, plan)


def fill_features(joined: DataFrame, plan: FeaturePlan) -> DataFrame:
    """The spine's keys and every planned feature, missing ones filled."""
    fills = []
    for name, kind in feature_columns(plan):
        zero = {"bool": F.lit(False), "long": F.lit(0).cast("bigint"),
                "money": F.lit(0).cast("decimal(28,2)")}[kind]
        fills.append(F.coalesce(F.col(name), zero).alias(name))
    return joined.select(*SPINE_KEYS, "period_order", "start_date", "end_date", *fills)


# -- responders and rollup ----------------------------------------------------------

def label_responders(features: DataFrame, settings: Iterable[CampaignSettings]) -> DataFrame:
    """``responder``: the campaign's action evaluated on the member's
    promo-period row, copied to all of the member's periods in that target.
    Campaigns without a promo period give no rows."""
    by_action: dict[str | None, list[str]] = {}
    for s in settings:
        by_action.setdefault(s.responder_action, []).append(s.campaign)
    responds = F.lit(False)
    for action, campaigns in by_action.items():
        responds = responds | (F.col("campaign").isin(campaigns) & F.coalesce(parse_action(action).predicate(), F.lit(False)))
    promo = F.when(F.col("promo_period") == "promo_period", responds)
    w = Window.partitionBy("campaign", "target_name", "user_id")
    return (features.withColumn("responder", F.max(promo).over(w))
            .where(F.col("responder").isNotNull()))


def segment_rollup(labelled: DataFrame, matrix: DataFrame, plan: FeaturePlan) -> DataFrame:
    """One row per campaign, target, responder class and period: the segment
    size and, per feature, the members with the flag or the sum."""
    tm = matrix.select("campaign", *spec.MATRIX_COLUMNS)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("total_segment_size")]
    for name, kind in feature_columns(plan):
        if kind == "bool":
            aggs.append(F.count_if(F.col(name)).cast("bigint").alias(name))
        elif kind == "money":
            aggs.append(F.sum(name).cast("decimal(38,2)").alias(name))
        else:
            aggs.append(F.sum(name).cast("bigint").alias(name))
    rolled = (labelled.groupBy("campaign", "target_name", "responder", "promo_period", "period_order",
                               "start_date", "end_date")
              .agg(*aggs))
    return rolled.join(tm, ["campaign", "target_name"])


RATIO_KPIS = [k for k, (kind, _, _) in spec.KPI_DEFINITIONS.items() if kind == "ratio"]


def _ratio(num: str, den: str):
    n = F.col("total_segment_size" if num == "N" else num).cast("double")
    d = F.col("total_segment_size" if den == "N" else den).cast("double")
    return F.when(d != 0, n / d)


def kpi_value(kpi: str):
    """The value of one reported KPI on a rollup row (double; null when a
    ratio's denominator is 0)."""
    if kpi in spec.KPI_DEFINITIONS:
        kind, cols, _ = spec.KPI_DEFINITIONS[kpi]
        if kind == "ratio":
            return _ratio(*cols)
        return F.col(cols).cast("double")
    return F.col(kpi).cast("double")  # box-number and schedule flags


def derive_kpis(rollup: DataFrame) -> DataFrame:
    """The ten ratio KPIs of every segment (fractions, null on a zero
    denominator).  Missing inputs give null."""
    cols = []
    for k in RATIO_KPIS:
        _, (num, den), _ = spec.KPI_DEFINITIONS[k]
        have = all(c == "N" or c in rollup.columns for c in (num, den))
        cols.append((_ratio(num, den) if have else F.lit(None).cast("double")).alias(k))
    return rollup.select("campaign", "target_name", "responder", "promo_period", *cols)


def response_rate(labelled: DataFrame) -> DataFrame:
    """Per target: members, responders and their share (0 with no members)."""
    promo = labelled.where(F.col("promo_period") == "promo_period")
    return (promo.groupBy("campaign", "target_name")
            .agg(F.count_distinct("user_id").cast("bigint").alias("members"),
                 F.count_distinct(F.when(F.col("responder"), F.col("user_id"))).cast("bigint").alias("responders"))
            .withColumn("response_rate",
                        F.when(F.col("members") > 0, F.col("responders") / F.col("members")).otherwise(F.lit(0.0))))


_KPI_LIST_SCHEMA = T.StructType([T.StructField("campaign", T.StringType()),
                                 T.StructField("kpi", T.StringType()),
                                 T.StructField("kpi_order", T.IntegerType())])


def kpi_long(spark: SparkSession, rollup: DataFrame, settings: Iterable[CampaignSettings]) -> DataFrame:
    """The enabled KPIs of each campaign as one long table:
    ``campaign, target_name, test_group, responder, promo_period, end_date,
    kpi, value`` (plus ``kpi_order`` and ``period_order`` for layout)."""
    settings = list(settings)
    wanted = [(s.campaign, k, i) for s in settings for i, k in enumerate(kpi_names(s))]
    all_kpis = list(dict.fromkeys(k for _, k, _ in wanted))
    if not all_kpis:
        return rollup.select("campaign", "target_name", "test_group", "responder", "promo_period", "end_date",
                             F.lit(None).cast("string").alias("kpi"), F.lit(None).cast("double").alias("value"),
                             F.lit(None).cast("int").alias("kpi_order"), "period_order").limit(0)
    pairs = F.array(*[F.struct(F.lit(k).alias("kpi"), kpi_value(k).alias("value")) for k in all_kpis])
    long = rollup.select("campaign", "target_name", "test_group", "responder", "promo_period", "period_order",
                         "end_date", F.explode(pairs).alias("_kv")).select("*", "_kv.kpi", "_kv.value").drop("_kv")
    enabled = spark.createDataFrame(wanted, _KPI_LIST_SCHEMA)
    return (long.join(enabled, ["campaign", "kpi"])
            .select("campaign", "target_name", "test_group", "responder", "promo_period", "end_date",
                    "kpi", "value", "kpi_order", "period_order"))


PROPORTION_KPIS = ("cancelation_rate", "activation_rate", "reactivation_rate", "pct_redeemed",
                   "pct_active_at_end", "pct_ordered_week_4")


def incrementality(spark: SparkSession, rollup: DataFrame, settings: Iterable[CampaignSettings],
                   z: float = 1.959963984540054) -> DataFrame:
    """Test-minus-control difference of each enabled proportion KPI, with a
    normal-approximation confidence interval (95% by default).

    Cells are pooled by ``test_group`` over targets and responder classes,
    so each side is every member of its test or control cells.
    """
    wanted = [(s.campaign, k) for s in settings for k in s.kpis if k in PROPORTION_KPIS]
    if not wanted:
        return spark.createDataFrame([], "campaign string, promo_period string, kpi string, n_test bigint, "
                                         "n_control bigint, test_value double, control_value double, "
                                         "difference double, ci_low double, ci_high double")
    kpis = sorted({k for _, k in wanted})
    nums = {k: spec.KPI_DEFINITIONS[k][1][0] for k in kpis}
    g = (rollup.where(F.col("test_group").isin("Test", "Control"))
         .groupBy("campaign", "promo_period", "period_order", "test_group")
         .agg(F.sum("total_segment_size").alias("n"),
              *[F.sum(nums[k]).alias(k) for k in kpis]))
    long = g.select("campaign", "promo_period", "period_order", "test_group", "n",
                    F.explode(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("x"))
                                        for k in kpis])).alias("v")).select("*", "v.kpi", "v.x").drop("v")
    t = long.where(F.col("test_group") == "Test").select(
        "campaign", "promo_period", "period_order", "kpi", F.col("n").alias("n_test"), F.col("x").alias("x_t"))
    c = long.where(F.col("test_group") == "Control").select(
        "campaign", "promo_period", "kpi", F.col("n").alias("n_control"), F.col("x").alias("x_c"))
    enabled = spark.createDataFrame(wanted, "campaign string, kpi string")
    j = t.join(c, ["campaign", "promo_period", "kpi"]).join(enabled, ["campaign", "kpi"])
    pt = F.col("x_t") / F.col("n_test")
    pc = F.col("x_c") / F.col("n_control")
    se = F.sqrt(pt * (1 - pt) / F.col("n_test") + pc * (1 - pc) / F.col("n_control"))
    return (j.where((F.col("n_test") > 0) & (F.col("n_control") > 0))
            .select("campaign", "promo_period", "kpi", F.col("n_test").cast("bigint"),
                    F.col("n_control").cast("bigint"), pt.alias("test_value"), pc.alias("control_value"),
                    (pt - pc).alias("difference"), (pt - pc - F.lit(z) * se).alias("ci_low"),
                    (pt - pc + F.lit(z) * se).alias("ci_high")))
