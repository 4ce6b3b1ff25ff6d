"""Report text for KPI values.

Percentages (``*_rate``, ``pct_*``, the response rate) are shown times 100
with two decimals and ``%`` (``33.33%``); averages rounded to two places
without padding (``1.5``, ``2.0``); ``gov`` as ``$1,234.50`` and ``aov`` as
``$1234.50``; counts as integers; null as an empty cell.  Rounding is
half-up on the decimal value, done in decimal arithmetic so that binary
floating point never decides a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(value: Column) -> Column:
    return value.cast("decimal(38,12)")


def format_value(value: Column, kind: str) -> Column:
    """Text of a double (or decimal) value in the given format kind."""
    d = _dec(value)
    if kind == "pct":
        text = F.concat(F.call_function("format_number", F.round(d * 100, 2).cast("decimal(38,2)"), F.lit("0.00")), F.lit("%"))
    elif kind == "avg":
        text = F.round(d, 2).cast("double").cast("string")
    elif kind == "money_grouped":
        text = F.concat(F.lit("$"), F.format_number(F.round(d, 2).cast("decimal(38,2)"), 2))
    elif kind == "money":
        text = F.concat(F.lit("$"), F.call_function("format_number", F.round(d, 2).cast("decimal(38,2)"), F.lit("0.00")))
    elif kind == "count":
        text = F.round(d, 0).cast("decimal(38,0)").cast("string")
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def format_kpi(kpi: Column, value: Column, text_value: Column | None = None) -> Column:
    """Text of a long-table row, choosing the format by the KPI's name."""
    is_pct = (kpi == "response_rate") | kpi.endswith("_rate") | kpi.startswith("pct_")
    expr = (F.when(kpi == "date_range", F.coalesce(text_value, F.lit("")) if text_value is not None else F.lit(""))
            .when(is_pct, format_value(value, "pct"))
            .when(kpi.startswith("avg_"), format_value(value, "avg"))
            .when(kpi == "gov", format_value(value, "money_grouped"))
            .when(kpi == "aov", format_value(value, "money"))
            .otherwise(format_value(value, "count")))
    return expr


def header_text(kpi: Column, period: Column) -> Column:
    """``<kpi>`` newline ``<period>``, underscores shown as spaces."""
    return F.concat(F.regexp_replace(kpi, "_", " "), F.lit("\n"), F.regexp_replace(period, "_", " "))
