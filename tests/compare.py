"""Order-insensitive comparison of result tables from Spark and DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (pd.Timestamp, datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    if isinstance(v, date):  # DuckDB hands dates over as their midnights
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> Counter:
    cols = list(pdf.columns)
    records = pdf.astype(object).where(pd.notna(pdf), None).to_dict("records") if len(pdf) else []
    return Counter(tuple(_norm(r[c]) for c in cols) for r in records)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, label: str = "") -> None:
    assert list(actual.columns) == list(expected.columns), f"{label}: columns {list(actual.columns)} != {list(expected.columns)}"
    a, e = rows_of(actual), rows_of(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; missing {missing}; extra {extra}")
