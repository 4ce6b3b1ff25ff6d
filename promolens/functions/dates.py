"""Date and time helpers.

Stored times are zone-less UTC (``timestamp_ntz``).  Campaign windows are
calendar dates in the business time zone, so events are bucketed by their
local date there, with daylight saving applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = "America/New_York"


def local_date(ts: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Calendar date in ``zone`` of a UTC ``timestamp_ntz`` column."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), ts))


def utc_bounds(first_day: dt.date, last_day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """A raw UTC range that surely holds every instant whose local date is in
    ``[first_day, last_day]``: one day wider on each side.  Filtering on it
    lets Parquet skip row groups, which a filter on ``local_date`` cannot."""
    lo = dt.datetime.combine(first_day - dt.timedelta(days=1), dt.time())
    hi = dt.datetime.combine(last_day + dt.timedelta(days=2), dt.time())
    return lo, hi


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, so comparisons never shift by a zone."""
    return F.lit(value).cast("timestamp_ntz")


def week_start_sunday(d: Column) -> Column:
    """The Sunday on or before ``d``."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_start_monday(d: Column) -> Column:
    """The Monday on or before ``d``."""
    return F.date_trunc("week", d).cast("date")


def week_gap(first: Column, d: Column) -> Column:
    """Week boundaries (Sunday starts) crossed from ``first`` to ``d``:
    Saturday to the next Sunday is 1."""
    return F.floor(F.datediff(week_start_sunday(d), week_start_sunday(first)) / 7).cast("int")


def parse_campaign_date(cell: Column, as_of: dt.date) -> Column:
    """A template date cell: ``YYYY-MM-DD``, ``M/D/YYYY``, the word
    ``current_date`` (the run's as-of date) or blank (null)."""
    text = F.trim(cell)
    return (F.when(F.lower(text) == "current_date", F.lit(as_of))
            .otherwise(F.coalesce(F.try_to_date(text, "yyyy-MM-dd"),
                                  F.try_to_date(text, "M/d/yyyy"))))


def date_range_label(start: Column, end: Column) -> Column:
    """``MM/DD - MM/DD``."""
    return F.concat_ws(" - ", F.date_format(start, "MM/dd"), F.date_format(end, "MM/dd"))
