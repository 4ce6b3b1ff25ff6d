"""Order-free comparison of result frames."""

import datetime as dt
import decimal

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        return round(float(v), 9)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if pd.isna(v) if not isinstance(v, (str, bool)) else False:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns=None):
    """Rows as a sorted list of normalised tuples (order-free comparison)."""
    cols = columns or list(pdf.columns)
    out = [tuple(_norm_value(v) for v in r) for r in pdf[cols].astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
