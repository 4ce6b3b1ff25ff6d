"""Reports of campaign measurement, each a function of ``(spark, root)``.

``root`` holds the warehouse tables as Parquet datasets.  The per-user
feature reports use :data:`STANDARD_WINDOW` unless given periods; the
campaign reports take a campaign short name and an as-of date (for
``current_date`` end dates).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens import spec
from promolens.operators import features as feat
from promolens.operators import measure as m
from promolens.operators.periods import PeriodSet
from promolens.plans.measure import measure, metrics_table
from promolens.sources.tables import Warehouse
from promolens.sources.templates import DEFAULT_AS_OF

DEFAULT_CAMPAIGN = "new_cust_welcome"

# The standard measurement window of the standalone per-user reports.
STANDARD_START = dt.date(2024, 1, 8)
STANDARD_ENDS = {"promo_period": dt.date(2024, 1, 14),
                 "post_promo_period": dt.date(2024, 1, 28),
                 "long_term": dt.date(2024, 3, 31)}
STANDARD_WINDOW = PeriodSet.fixed(STANDARD_START, STANDARD_ENDS)


def _scope(periods: PeriodSet | None) -> feat.Scope:
    return feat.Scope(periods or STANDARD_WINDOW)


# -- per-user features over a fixed window ----------------------------------------

def subscription_changes(spark: SparkSession, root: str, periods: PeriodSet | None = None) -> DataFrame:
    """Per user and period: activated, reactivated, canceled."""
    return feat.subscription_changes(Warehouse(spark, root).membership_changes, _scope(periods))


def active_at_end(spark: SparkSession, root: str, periods: PeriodSet | None = None) -> DataFrame:
    """Per user and period: active at the period end."""
    return feat.active_at_end(Warehouse(spark, root).membership_changes, _scope(periods))


def valid_boxes(spark: SparkSession, root: str, start: dt.date = STANDARD_START,
                end: dt.date = STANDARD_ENDS["long_term"]) -> DataFrame:
    """Boxes that count as ordered in ``start``..``end``, rows as stored."""
    return feat.valid_boxes(Warehouse(spark, root).order_boxes, start, end)


def schedule_deliveries(spark: SparkSession, root: str, periods: PeriodSet | None = None) -> DataFrame:
    """Per user, period and schedule: the first valid delivery date."""
    return feat.schedule_deliveries(Warehouse(spark, root).order_boxes, _scope(periods)).select(
        "user_id", "promo_period", "delivery_schedule_name", "delivery_date")


def boxes_ordered(spark: SparkSession, root: str, periods: PeriodSet | None = None) -> DataFrame:
    """Per user and period: boxes, gross order value, dessert boxes."""
    return feat.boxes_ordered(Warehouse(spark, root).order_boxes, _scope(periods)).select(
        "user_id", "promo_period", "total_boxes_ordered", "gov", "desserts_ordered")


def ordered_nth_box(spark: SparkSession, root: str, ns: tuple[int, ...] = (2, 3),
                    periods: PeriodSet | None = None) -> DataFrame:
    """Per user, period and box number ``n``: received their n-th box."""
    b = feat.boxes_ordered(Warehouse(spark, root).order_boxes, _scope(periods), ns)
    pairs = F.array(*[F.struct(F.lit(n).alias("n"), F.col(feat.nth_box_column(n)).alias("ordered")) for n in ns])
    return b.select("user_id", "promo_period", F.explode(pairs).alias("x")).select(
        "user_id", "promo_period", "x.n", "x.ordered")


def ordered_in_schedule(spark: SparkSession, root: str, ds: str = "2403",
                        periods: PeriodSet | None = None) -> DataFrame:
    """Per user and period with deliveries: got a box in schedule ``ds``."""
    sd = feat.schedule_deliveries(Warehouse(spark, root).order_boxes, _scope(periods))
    return (sd.groupBy("user_id", "promo_period")
            .agg(F.bool_or(F.col("delivery_schedule_name") == F.lit(ds)).alias("ordered_ds")))


def first_delivery_cohort(spark: SparkSession, root: str, periods: PeriodSet | None = None) -> DataFrame:
    """Per user: first valid delivery date in the window."""
    sd = feat.schedule_deliveries(Warehouse(spark, root).order_boxes, _scope(periods))
    return feat.first_delivery_cohort(sd)


def first_four_weeks(spark: SparkSession, root: str, periods: PeriodSet | None = None) -> DataFrame:
    """Per user: boxes in the first four weeks and an order in week four."""
    sd = feat.schedule_deliveries(Warehouse(spark, root).order_boxes, _scope(periods))
    return feat.first_four_weeks(sd)


def plan_changes(spark: SparkSession, root: str, periods: PeriodSet | None = None) -> DataFrame:
    """Per user and period: upgraded, downgraded."""
    return feat.plan_changes(Warehouse(spark, root).web_track_events, _scope(periods))


def gift_card_purchase(spark: SparkSession, root: str, periods: PeriodSet | None = None) -> DataFrame:
    """Per sender and period: bought a gift card, distinct orders."""
    return feat.gift_card_purchase(Warehouse(spark, root).gift_card_orders, _scope(periods))


def used_the_app(spark: SparkSession, root: str, periods: PeriodSet | None = None) -> DataFrame:
    """Per user and period: used either app."""
    wh = Warehouse(spark, root)
    return feat.used_the_app(wh.app_events, wh.user_accounts, _scope(periods))


def referrals_sent(spark: SparkSession, root: str, periods: PeriodSet | None = None) -> DataFrame:
    """Per referrer and period: distinct invited addresses, any invite."""
    return feat.referrals_sent(Warehouse(spark, root).referral_invites, _scope(periods))


def offer_redemption(spark: SparkSession, root: str) -> DataFrame:
    """Who redeemed which offer campaign and discount, at any time."""
    return feat.offer_redemption(Warehouse(spark, root).marketing_offers)


def discount_redemption(spark: SparkSession, root: str) -> DataFrame:
    """Who redeemed a discount granted to them, by discount name."""
    wh = Warehouse(spark, root)
    return feat.discount_redemption(wh.discounts, wh.user_discounts, wh.discount_redemptions).drop("first_redeemed_at")


# -- one campaign -------------------------------------------------------------------

def filter_audience(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The campaign's resolved audience rows whose target is in its matrix."""
    from promolens.plans.ingest import build_audience
    from promolens.plans.measure import measurable
    from promolens.sources.templates import load_settings
    wh = Warehouse(spark, root)
    settings = load_settings(wh.campaign_files, as_of)
    chosen = [settings[campaign]]
    aud = build_audience(wh.campaign_files, wh.user_accounts, settings, [campaign])
    return m.filter_audience(aud, m.matrix_frame(spark, chosen)).select("target_name", "user_id", "file_path", "line_no")


def campaign_spine(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each member once per target and period, with offer_redeemed."""
    run = measure(spark, Warehouse(spark, root), [campaign], as_of, everything=True, features=False)
    return run.spine.select("target_name", "user_id", "promo_period", "end_date", "offer_redeemed")


USER_FEATURE_COLUMNS = [
    "target_name", "user_id", "promo_period", "offer_redeemed", "activated", "reactivated", "canceled",
    "active_at_end", "total_boxes_ordered", "gov", "desserts_ordered"]
USER_FEATURE_TAIL = ["upgraded", "downgraded", "gift_card_purchase", "used_the_app",
                     "num_referrals_sent", "sent_referral", "num_boxes_first_4_weeks", "ordered_week_4"]


def user_features(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every per-user feature on the campaign's spine, zero-filled."""
    run = measure(spark, Warehouse(spark, root), [campaign], as_of, everything=True)
    return run.features.select(*USER_FEATURE_COLUMNS, *run.plan.box_flags, *USER_FEATURE_TAIL)


def label_responders(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Responder label of each member, from the promo-period outcome."""
    run = measure(spark, Warehouse(spark, root), [campaign], as_of, everything=True)
    return run.labelled.select("target_name", "user_id", "promo_period", "responder")


ROLLUP_HEAD = ["target_name", "responder", "promo_period", "start_date", "end_date",
               "test_group", "segment_group", "offer_group", "creative_template_name", "population_name",
               "offer_campaign_name", "discount_name", "message_offer", "total_segment_size",
               "activated", "reactivated", "canceled", "active_at_end", "total_boxes_ordered", "gov",
               "desserts_ordered"]
ROLLUP_TAIL = ["upgraded", "downgraded", "gift_card_purchase", "used_the_app", "num_referrals_sent",
               "sent_referral", "num_boxes_first_4_weeks", "ordered_week_4", "offer_redeemed"]


def segment_rollup(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per target, responder class and period: size, flag counts, sums."""
    run = measure(spark, Warehouse(spark, root), [campaign], as_of, everything=True)
    return run.rollup.select(*ROLLUP_HEAD, *run.plan.box_flags, *ROLLUP_TAIL)


def response_rate(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per target: members, responders, response rate."""
    run = measure(spark, Warehouse(spark, root), [campaign], as_of)
    return m.response_rate(run.labelled).drop("campaign")


def derive_kpis(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ten ratio KPIs of every segment (fractions; null on 0 denominators)."""
    run = measure(spark, Warehouse(spark, root), [campaign], as_of, everything=True)
    return m.derive_kpis(run.rollup).drop("campaign")


def campaign_metrics(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The campaign's enabled KPIs per target, responder class and period."""
    run = measure(spark, Warehouse(spark, root), [campaign], as_of)
    return metrics_table(spark, run).select(
        "target_name", "test_group", "responder", "promo_period", "end_date", "kpi", "value")


def multi_campaign_metrics(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every campaign's enabled KPIs in one job and one long table."""
    run = measure(spark, Warehouse(spark, root), None, as_of)
    return metrics_table(spark, run).select(
        "campaign", "target_name", "test_group", "responder", "promo_period", "end_date", "kpi", "value")


def test_control_lift(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each test cell's response rate against the pooled control cells:
    lift, relative lift and a two-proportion z score."""
    run = measure(spark, Warehouse(spark, root), [campaign], as_of)
    rates = m.response_rate(run.labelled).join(
        run.matrix.select("campaign", "target_name", "test_group"), ["campaign", "target_name"])
    control = (rates.where(F.col("test_group") == "Control").groupBy("campaign")
               .agg(F.sum("members").alias("n_c"), F.sum("responders").alias("r_c")))
    test = rates.where(F.col("test_group") == "Test")
    j = test.join(control, "campaign", "left")
    c_rate = F.when(F.col("n_c") > 0, F.col("r_c") / F.col("n_c"))
    t_rate = F.col("response_rate")
    lift = t_rate - c_rate
    p = (F.col("responders") + F.col("r_c")) / (F.col("members") + F.col("n_c"))
    root_term = F.sqrt(p * (1 - p) * (1 / F.col("members") + 1 / F.col("n_c")))
    return j.select("target_name", t_rate.alias("test_rate"), c_rate.alias("control_rate"),
                    lift.alias("lift"),
                    F.when(c_rate != 0, lift / c_rate).alias("relative_lift"),
                    F.when((root_term > 0) & (F.col("members") > 0), lift / root_term).alias("z"))


def campaign_periods(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every campaign's cumulative periods with start, end and label."""
    from promolens.sources.templates import read_campaign_templates
    from promolens.functions.dates import date_range_label
    t = read_campaign_templates(Warehouse(spark, root).campaign_files, as_of)
    items = F.array(*[F.struct(F.lit(name).alias("promo_period"), F.lit(order).alias("period_order"),
                               F.col(col).alias("end_date"))
                      for col, name, order in spec.PERIOD_COLUMNS])
    return (t.select("campaign", "start_date", F.explode(items).alias("p"))
            .where(F.col("p.end_date").isNotNull() & F.col("campaign").isNotNull())
            .select("campaign", "p.promo_period", F.col("p.period_order").cast("int").alias("period_order"),
                    "start_date", "p.end_date",
                    date_range_label(F.col("start_date"), F.col("p.end_date")).alias("date_range")))


def offer_incrementality(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """For every campaign, period and enabled proportion KPI: the test cells'
    value, the control cells' value, their difference and a 95% interval."""
    run = measure(spark, Warehouse(spark, root), None, as_of)
    return m.incrementality(spark, run.rollup, run.settings)
