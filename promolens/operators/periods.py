"""Cumulative measurement periods.

A campaign has up to three periods (promo, post-promo, long term).  All of
them start on the campaign start date, so they overlap and an event counts
in every period that holds it.  Periods are metadata (at most three per
template), so they live on the driver and reach the executors as one short array
per campaign: a fact row is expanded into its periods with
``explode(filter(...))``.  The arrays of several campaigns are a small table,
so the plan is as deep for thousands of campaigns as for two.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens.functions.dates import date_range_label


@dataclasses.dataclass(frozen=True)
class Period:
    campaign: str | None
    promo_period: str
    period_order: int
    start_date: dt.date
    end_date: dt.date


class PeriodSet:
    """Periods of one or more campaigns."""

    def __init__(self, periods: Iterable[Period]):
        self.periods = tuple(periods)

    @classmethod
    def fixed(cls, start: dt.date, ends: dict[str, dt.date], campaign: str | None = None) -> "PeriodSet":
        order = {"promo_period": 1, "post_promo_period": 2, "long_term": 3}
        return cls(Period(campaign, name, order.get(name, i + 1), start, end)
                   for i, (name, end) in enumerate(ends.items()))

    @classmethod
    def from_settings(cls, settings: Iterable) -> "PeriodSet":
        return cls(Period(s.campaign, name, order, start, end)
                   for s in settings for name, order, start, end in s.periods)

    def __bool__(self) -> bool:
        return bool(self.periods)

    @property
    def campaigns(self) -> list[str | None]:
        return sorted({p.campaign for p in self.periods}, key=lambda c: (c is None, c or ""))

    @property
    def first_day(self) -> dt.date:
        return min(p.start_date for p in self.periods)

    @property
    def last_day(self) -> dt.date:
        return max(p.end_date for p in self.periods)

    def for_campaign(self, campaign: str | None) -> "PeriodSet":
        return PeriodSet(p for p in self.periods if p.campaign == campaign)

    @staticmethod
    def _struct(p: Period) -> Column:
        return F.struct(F.lit(p.promo_period).alias("promo_period"),
                        F.lit(p.period_order).alias("period_order"),
                        F.lit(p.start_date).alias("start_date"),
                        F.lit(p.end_date).alias("end_date"))

    def _array(self, periods: Iterable[Period]) -> Column:
        items = [self._struct(p) for p in periods]
        if not items:
            return F.array().cast(_PERIOD_ARRAY)
        return F.array(*items)

    def attach(self, df: DataFrame, keyed: bool = True) -> DataFrame:
        """``df`` with its campaign's periods as an array, ``_periods``; rows of
        campaigns without periods go.  Without a campaign column (``keyed``), or
        with periods that name no campaign, every row gets all periods."""
        if not keyed or all(p.campaign is None for p in self.periods):
            return df.withColumn("_periods", self._array(self.periods))
        rows = [(c, [(p.promo_period, p.period_order, p.start_date, p.end_date) for p in self.periods if p.campaign == c])
                for c in self.campaigns]
        return df.join(df.sparkSession.createDataFrame(rows, _CAMPAIGN_PERIODS), "campaign")

    def expand(self, df: DataFrame, day: str, keyed: bool, lower_bound: bool = True,
               holds: Column | None = None) -> DataFrame:
        """One row per input row and period holding ``day``.

        ``lower_bound=False`` drops the start-date test (for as-of
        questions such as "active at the period end").  ``holds`` replaces
        the test entirely with a predicate of the period struct ``p``.
        """
        d = F.col(day)
        if holds is not None:
            cond = holds
        elif lower_bound:
            cond = lambda p: (p["start_date"] <= d) & (d <= p["end_date"])
        else:
            cond = lambda p: d <= p["end_date"]
        return (self.attach(df, keyed).withColumn("_p", F.explode(F.filter("_periods", cond)))
                .withColumn("promo_period", F.col("_p.promo_period"))
                .withColumn("end_date", F.col("_p.end_date"))
                .drop("_p", "_periods"))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """``campaign, promo_period, period_order, start_date, end_date,
        date_range`` (a small literal table)."""
        rows = [(p.campaign, p.promo_period, p.period_order, p.start_date, p.end_date) for p in self.periods]
        df = spark.createDataFrame(rows, _PERIOD_SCHEMA)
        return df.withColumn("date_range", date_range_label(F.col("start_date"), F.col("end_date")))


_PERIOD_ARRAY = T.ArrayType(T.StructType([
    T.StructField("promo_period", T.StringType()),
    T.StructField("period_order", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
]))

_CAMPAIGN_PERIODS = T.StructType([T.StructField("campaign", T.StringType()), T.StructField("_periods", _PERIOD_ARRAY)])

_PERIOD_SCHEMA = T.StructType([
    T.StructField("campaign", T.StringType()),
    T.StructField("promo_period", T.StringType()),
    T.StructField("period_order", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])
