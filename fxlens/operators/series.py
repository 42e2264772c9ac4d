"""What a rate series is, and the order of rows inside one.

A series is identified by its key columns, ``("base", "currency")`` by default
or ``("currency",)`` to mix all bases into one series per code. Keys are
compared exactly as stored. Inside a series rows are ordered by date, then load
time (NULL first), then rate (NULL first, NaN last, which is Spark's ordering of
NaN). Rows equal in all three are interchangeable in every metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlens.functions.dates import normalize_date

SERIES_KEYS = ("base", "currency")
CURRENCY_KEYS = ("currency",)
#: Tells exact copies of a row apart where two computations must order them alike.
COPY = "_fx_copy"
ORDER_COLUMNS = ("date", "processed_at", "rate", COPY)


def order_columns(df: DataFrame) -> list[str]:
    """The ordering columns present in ``df`` (``processed_at`` and ``COPY`` are optional)."""
    return [c for c in ORDER_COLUMNS if c in df.columns]


def ascending(cols: Sequence[str]) -> list[Column]:
    """Series order: each column ascending with NULL first."""
    return [F.col(c).asc_nulls_first() for c in cols]


def descending(cols: Sequence[str]) -> list[Column]:
    """The exact reverse of ``ascending``."""
    return [F.col(c).desc_nulls_last() for c in cols]


def keyed_rows(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rows that belong to a series: key columns and date are all non-NULL.

    A history read from a database may carry its date as a timestamp or text;
    it is normalised to a DATE first (a no-op for a DATE column).
    """
    df = normalize_date(df)
    cond = F.col("date").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)
