"""From raw text observations to typed rates with an inverse rate.

A raw row is kept when no column is NULL, its rate (after trimming spaces) is a
plain or exponent-form decimal number and its date is a real day written
``yyyy-MM-dd``. Base and currency are kept exactly as stored. Zero and negative
rates stay; a zero rate has a NULL inverse. Every step is a narrow projection or
filter, so cleaning fuses into the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlens.functions.dates import read_day
from fxlens.functions.numbers import inverse_rate, is_number_text, read_number

_COLUMNS = ("date", "base", "currency", "rate")


def _missing() -> Column:
    cond = F.lit(False)
    for c in _COLUMNS:
        cond = cond | F.col(c).isNull()
    return cond


def drop_reason() -> Column:
    """The first reason a raw row is dropped, or NULL when it is kept."""
    return (
        F.when(_missing(), F.lit("missing"))
        .when(~is_number_text(F.col("rate")), F.lit("bad_rate"))
        .when(read_day(F.col("date")).isNull(), F.lit("bad_date"))
    )


def typed(rows: DataFrame) -> DataFrame:
    """Typed columns and the inverse rate, for rows already known to be readable."""
    rate = read_number(F.col("rate"))
    return rows.select(
        read_day(F.col("date")).alias("date"), "base", "currency", rate.alias("rate"),
        inverse_rate(rate).alias("inverse_rate"),
    )


def clean_rates(raw: DataFrame) -> DataFrame:
    """Kept rows, repeats included: ``date, base, currency, rate, inverse_rate``."""
    return typed(raw.filter(drop_reason().isNull()))


def raw_quarantine(raw: DataFrame) -> DataFrame:
    """Dropped rows as stored, each with its reason: missing, bad_rate or bad_date."""
    return raw.withColumn("reason", drop_reason()).filter(F.col("reason").isNotNull())


def clean_rates_strict(raw: DataFrame) -> DataFrame:
    """Cleaning that fails instead of dropping an unreadable row.

    Rows with a NULL column and rates that read as NaN are dropped silently; any
    other unreadable rate or date fails the query, so nothing is written.
    """
    silent = _missing() | (F.lower(F.trim(F.col("rate"))) == F.lit("nan"))
    reason = drop_reason()
    check = F.when(reason.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("unreadable raw row ("), reason, F.lit("): "),
                               F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in _COLUMNS])))
    )
    return typed(raw.filter(~silent).filter(check))


def usable_rate(rows: DataFrame) -> DataFrame:
    """Rows whose rate is neither NULL nor NaN."""
    return rows.filter(F.col("rate").isNotNull() & ~F.isnan("rate"))


def with_inverse(rows: DataFrame) -> DataFrame:
    """Adds ``inverse_rate`` from a double ``rate``."""
    return rows.withColumn("inverse_rate", inverse_rate(F.col("rate")))
