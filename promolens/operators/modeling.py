"""Propensity and uplift models on Spark ML.

Features describe each user's behaviour before a cut-off date only (boxes,
revenue, recency, web and app use, referrals, gift cards, plan changes,
tenure, subscription status), computed by windowed aggregations that push
their date ranges to the scans.  Models are logistic regressions; quality
is measured on held-out members (or a later window) and logged.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.dates import local_date, ts_literal
from promolens.operators import features as feat
from promolens.operators.periods import PeriodSet
from promolens.session import scratch_path

log = logging.getLogger(__name__)

FEATURES = ["boxes_90d", "gov_90d", "days_since_box", "web_events_30d", "app_events_30d",
            "referrals_90d", "gift_cards_90d", "plan_changes_90d", "tenure_days", "active"]


def _since(ts_col: str, cut: dt.date, days: int):
    lo = dt.datetime.combine(cut - dt.timedelta(days=days), dt.time())
    hi = dt.datetime.combine(cut, dt.time())
    return (F.col(ts_col) >= ts_literal(lo)) & (F.col(ts_col) < ts_literal(hi))


def pre_period_features(wh, users: DataFrame, cut: dt.date) -> DataFrame:
    """Per user of ``users`` (a ``user_id`` column): behaviour strictly
    before ``cut`` (dates before it, times before its midnight UTC)."""
    u = users.select("user_id").distinct()
    b = (wh.order_boxes.where(F.col("delivery_date") < F.lit(cut))
         .where(feat.counts_as_ordered(F.col("status"), F.col("delivery_schedule_type")))
         .groupBy("box_id").agg(F.first("internal_user_id").alias("user_id"), F.first("delivery_date").alias("d"),
                                F.first("gov").alias("gov")))
    recent = F.col("d") >= F.lit(cut - dt.timedelta(days=90))
    boxes = b.groupBy("user_id").agg(F.count_if(recent).alias("boxes_90d"),
                                     F.sum(F.when(recent, F.col("gov"))).cast("double").alias("gov_90d"),
                                     F.datediff(F.lit(cut), F.max("d")).alias("days_since_box"))
    web = (wh.web_track_events.where(F.col("user_id").isNotNull() & _since("client_timestamp", cut, 30))
           .groupBy("user_id").agg(F.count_distinct("event_id").alias("web_events_30d")))
    plans = (wh.web_track_events.where((F.col("event") == feat.PLAN_EVENT) & F.col("user_id").isNotNull()
                                       & _since("client_timestamp", cut, 90))
             .groupBy("user_id").agg(F.count_distinct("event_id").alias("plan_changes_90d")))
    acc = wh.user_accounts.select(F.col("internal_user_id").alias("user_id"), "external_id", "created_at")
    app = (wh.app_events.where(F.col("external_user_id").isNotNull() & _since("client_timestamp", cut, 30))
           .groupBy("external_user_id").agg(F.count_distinct("app_event_id").alias("app_events_30d"))
           .join(acc.select(F.col("external_id").alias("external_user_id"), "user_id"), "external_user_id")
           .select("user_id", "app_events_30d"))
    refs = (wh.referral_invites.where(_since("sent_at", cut, 90))
            .groupBy(F.col("referrer_internal_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("referrals_90d")))
    gifts = (wh.gift_card_orders.where(_since("gift_card_order_placed_at", cut, 90))
             .groupBy(F.col("sender_internal_user_id").alias("user_id"))
             .agg(F.count_distinct("gift_card_order_id").alias("gift_cards_90d")))
    before = cut - dt.timedelta(days=1)
    active = feat.active_at_end(wh.membership_changes, feat.Scope(PeriodSet.fixed(before, {"cut": before})))
    tenure = acc.where(F.col("created_at") < ts_literal(dt.datetime.combine(cut, dt.time()))).select(
        "user_id", F.datediff(F.lit(cut), F.to_date("created_at")).alias("tenure_days"))
    out = u
    for t in (boxes, web, plans, app, refs, gifts, tenure):
        out = out.join(t, "user_id", "left")
    out = out.join(active.select("user_id", F.col("active_at_end").cast("double").alias("active")), "user_id", "left")
    fills = {c: 0.0 for c in FEATURES}
    fills["days_since_box"] = 9999.0
    return out.select("user_id", *[F.coalesce(F.col(c).cast("double"), F.lit(fills[c])).alias(c) for c in FEATURES])


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def _fit(train: DataFrame) -> PipelineModel:
    """The model fitted on ``train``, stored and read back.

    A model fresh from its fit holds a training summary, and that the whole
    session.  Scoring sends the model to the tasks, which fails once the
    session holds an ``Observation``.  A stored model has no summary.
    """
    path = scratch_path(train.sparkSession, "model")
    _pipeline().fit(train).save(path)
    return PipelineModel.load(path)


def fit_and_score(train: DataFrame, score: DataFrame, holdout: DataFrame | None = None,
                  label: str = "label") -> tuple[DataFrame, float | None]:
    """Fit on ``train`` (``label`` 0/1 plus features), score ``score``; the
    area under the ROC curve on ``holdout`` is returned (None if one
    class is missing)."""
    train = train.withColumn("label", F.col(label).cast("double"))
    classes = train.select("label").distinct().count()
    if classes < 2:
        const = train.agg(F.avg("label")).collect()[0][0] or 0.0
        return score.withColumn("score", F.lit(float(const))), None
    model = _fit(train)
    scored = model.transform(score).withColumn("score", vector_to_array("probability")[1])
    auc = None
    if holdout is not None:
        h = model.transform(holdout.withColumn("label", F.col(label).cast("double")))
        if h.select("label").distinct().count() == 2:
            auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(h)
    return scored, auc
