"""Comparison helpers: multiset equality of result frames, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _cell(v, digits: int):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return bool(v)
    if isinstance(v, float) or type(v).__name__.startswith("float"):
        f = float(v)
        if f == 0.0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, cols=None, digits: int = 10) -> Counter:
    cols = list(cols or df.columns)
    return Counter(tuple(_cell(v, digits) for v in r) for r in df[cols].itertuples(index=False, name=None))


def diff(got: pd.DataFrame, want: pd.DataFrame, cols=None, digits: int = 10):
    """(rows only in got, rows only in want) as Counters."""
    g, w = rows(got, cols, digits), rows(want, cols, digits)
    return g - w, w - g


def near_tie(value: float, places: int, rel: float = 1e-9) -> bool:
    """True when ``value`` lies within ``rel`` (relative) of a rounding tie at ``places``."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return False
    scaled = abs(value) * 10**places
    frac = scaled - math.floor(scaled)
    return abs(frac - 0.5) <= rel * max(scaled, 1.0)
