"""Propensity and uplift reports, each a function of ``(spark, root)``."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.dates import local_date
from promolens.operators import features as feat
from promolens.operators import modeling as md
from promolens.operators.periods import PeriodSet
from promolens.plans.measure import measure
from promolens.session import materialize
from promolens.sources.tables import Warehouse
from promolens.sources.templates import DEFAULT_AS_OF

log = logging.getLogger(__name__)
DEFAULT_CAMPAIGN = "new_cust_welcome"
SEED = 7


def _members(spark, root, campaign, as_of):
    wh = Warehouse(spark, root)
    run = measure(spark, wh, [campaign], as_of)
    s = run.settings[0]
    labels = (run.labelled.where(F.col("promo_period") == "promo_period")
              .select("target_name", "user_id", "responder").distinct())
    groups = run.matrix.select("target_name", "test_group")
    return wh, s, labels.join(groups, "target_name", "left")


def responder_propensity(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Score each member's likelihood to respond from behaviour before the
    campaign start, trained on the campaign's own labels; a fifth of the
    members is held out to measure the model (logged as AUC)."""
    wh, s, members = _members(spark, root, campaign, as_of)
    x = members.join(md.pre_period_features(wh, members, s.start_date), "user_id")
    x = materialize(x.withColumn("label", F.col("responder").cast("double")), "responder-features")
    train, hold = x.randomSplit([0.8, 0.2], seed=SEED)
    scored, auc = md.fit_and_score(train, x, hold)
    log.info("responder model for %s: held-out AUC %s", campaign, auc)
    return scored.select("target_name", "user_id", "responder", "score")


CHURN_CUT = dt.date(2024, 3, 31)


def churn_propensity(spark: SparkSession, root: str, cut: dt.date = CHURN_CUT, horizon_days: int = 60) -> DataFrame:
    """Risk of canceling within ``horizon_days`` after ``cut`` for users
    active at ``cut``.  The model is trained on the window that ends one
    horizon earlier (features before it, cancelations after it) and
    checked on the scored window's observed outcome (logged as AUC)."""
    wh = Warehouse(spark, root)

    def population(day: dt.date) -> DataFrame:
        act = feat.active_at_end(wh.membership_changes, feat.Scope(PeriodSet.fixed(day, {"cut": day})))
        return act.where(F.col("active_at_end")).select("user_id")

    def churned(day: dt.date) -> DataFrame:
        lo, hi = day + dt.timedelta(days=1), day + dt.timedelta(days=horizon_days)
        c = (wh.membership_changes.where(F.col("change_type") == 2)
             .where(local_date(F.col("created_at")).between(F.lit(lo), F.lit(hi)))
             .select("user_id").distinct().withColumn("churned", F.lit(True)))
        return c

    def labelled(day: dt.date) -> DataFrame:
        pop = population(day)
        feats = md.pre_period_features(wh, pop, day + dt.timedelta(days=1))
        return (pop.join(churned(day), "user_id", "left").join(feats, "user_id")
                .withColumn("churned", F.coalesce(F.col("churned"), F.lit(False)))
                .withColumn("label", F.col("churned").cast("double")))

    train_cut = cut - dt.timedelta(days=horizon_days + 1)  # its window ends the day before the cut
    train = materialize(labelled(train_cut), "churn-train")
    now = materialize(labelled(cut), "churn-now")
    scored, auc = md.fit_and_score(train, now, now)
    log.info("churn model: out-of-time AUC %s", auc)
    return scored.select("user_id", "churned", "score")


def uplift_by_user(spark: SparkSession, root: str, campaign: str = DEFAULT_CAMPAIGN,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Two-model uplift: the chance to respond if treated (a model fitted on
    test cells) minus the chance if not (fitted on control cells), for
    every member, from pre-start behaviour."""
    wh, s, members = _members(spark, root, campaign, as_of)
    x = materialize(members.join(md.pre_period_features(wh, members, s.start_date), "user_id").withColumn(
        "label", F.col("responder").cast("double")), "uplift-features")
    test = x.where(F.col("test_group") == "Test")
    ctrl = x.where(F.col("test_group") == "Control")
    p_t, _ = md.fit_and_score(test, x)
    p_c, _ = md.fit_and_score(ctrl, x)
    t = p_t.select("target_name", "user_id", F.col("score").alias("p_treated"))
    c = p_c.select("target_name", "user_id", F.col("score").alias("p_control"))
    return (x.join(t, ["target_name", "user_id"]).join(c, ["target_name", "user_id"])
            .select("target_name", "user_id", "test_group", "responder", "p_treated", "p_control",
                    (F.col("p_treated") - F.col("p_control")).alias("uplift")))
