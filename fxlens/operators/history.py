"""Operators over the loaded history: repeated loads and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlens.functions.numbers import inverse_rate
from fxlens.operators.series import SERIES_KEYS

#: Currency that histories are restated in.
COMMON_BASE = "USD"


def keep_latest(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row per series and date: the latest load.

    The latest ``processed_at`` wins (NULL is oldest); ties go to the greatest
    rate (NULL lowest, NaN highest), then the greatest inverse rate. This is the
    maximum of a struct in that field order, so it runs as a grouped aggregate
    with a partial step before the shuffle; a hot series spreads over its dates.
    """
    latest = F.max(F.struct("processed_at", "rate", "inverse_rate")).alias("_l")
    return history.groupBy(*keys, "date").agg(latest).select(
        "date", *keys, "_l.rate", "_l.inverse_rate", "_l.processed_at"
    )


def duplicate_loads(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Series days held more than once, with row and load counts and the rate range.

    Two grouped aggregates, first by load then by day, instead of a distinct
    count, so both keep their partial step.
    """
    usable = F.when(~F.isnan("rate"), F.col("rate"))
    per_load = history.groupBy(*keys, "date", "processed_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(usable).alias("_lo"), F.max(usable).alias("_hi")
    )
    per_day = per_load.groupBy(*keys, "date").agg(
        F.sum("_rows").alias("n_rows"),
        F.count("processed_at").alias("n_loads"),
        F.min("_lo").alias("min_rate"),
        F.max("_hi").alias("max_rate"),
    )
    return per_day.filter(F.col("n_rows") > 1).select(
        *keys, "date", F.col("n_rows").cast("bigint"), F.col("n_loads").cast("bigint"), "min_rate", "max_rate"
    )


def late_rows(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rows a refresh after every load would never analyse.

    Loads arrive in ``processed_at`` order, NULL first. A row is late when an
    earlier load of its series already reached its date or a later one; its
    ``last_date`` is the latest date among those earlier loads. That running
    maximum is taken over the days of loading first, of which a series has few,
    and then over the loads of each day, so a series with very many loads is
    spread over its days. It is joined back on (series, load) with a null-safe
    match for legacy rows.
    """
    day = F.to_date("processed_at").alias("_day")
    loads = history.groupBy(*keys, "processed_at").agg(F.max("date").alias("_top")).select("*", day)
    past = (Window.unboundedPreceding, -1)
    by_day = Window.partitionBy(*keys).orderBy(F.col("_day").asc_nulls_first()).rowsBetween(*past)
    in_day = Window.partitionBy(*keys, "_day").orderBy(F.col("processed_at").asc_nulls_first()).rowsBetween(*past)
    days = loads.groupBy(*keys, "_day").agg(F.max("_top").alias("_day_top"))
    days = days.select(*keys, F.col("_day").alias("_on"), F.max("_day_top").over(by_day).alias("_before"))
    tops = loads.withColumn("_same_day", F.max("_top").over(in_day)).alias("l")
    same = [F.col(f"l.{k}") == F.col(f"d.{k}") for k in keys]
    marks = tops.join(days.alias("d"), [*same, F.col("l._day").eqNullSafe(F.col("d._on"))]).select(
        *[F.col(f"l.{k}").alias(k) for k in keys], F.col("processed_at").alias("_at"),
        F.greatest("_before", "_same_day").alias("last_date"),
    )
    h, m = history.alias("h"), marks.alias("m")
    cond = [F.col(f"h.{k}") == F.col(f"m.{k}") for k in keys]
    cond.append(F.col("h.processed_at").eqNullSafe(F.col("m._at")))
    joined = h.join(m, cond, "inner")
    late = F.col("m.last_date").isNotNull() & (F.col("h.date") <= F.col("m.last_date"))
    return joined.filter(late).select(
        *[F.col(f"h.{k}").alias(k) for k in keys],
        F.col("h.date").alias("date"), F.col("h.rate").alias("rate"),
        F.col("h.processed_at").alias("processed_at"), F.col("m.last_date").alias("last_date"),
    )


def rebase(latest: DataFrame, common: str = COMMON_BASE) -> DataFrame:
    """Rates restated as units of each currency for one ``common``, from the two quotes of the same base and day.

    ``latest`` has one row per series and day. ``common``'s own row of a base and
    day becomes the base's row. A day on which it has no usable rate gives no rows,
    and nor do bases that quote themselves. Rates of different bases stay apart, as
    ``source_base``.
    """
    usable = F.col("rate").isNotNull() & ~F.isnan("rate")
    of_common = F.when((F.col("currency") == common) & (F.col("rate") != 0), F.col("rate"))
    quotes = latest.filter(usable & (F.col("base") != common) & (F.col("base") != F.col("currency")))
    priced = quotes.withColumn("_common", F.max(of_common).over(Window.partitionBy("base", "date"))).filter("_common IS NOT NULL")
    itself = F.col("currency") == common
    return priced.select(
        "date", F.col("base").alias("source_base"), F.lit(common).alias("base"),
        F.when(itself, F.col("base")).otherwise(F.col("currency")).alias("currency"),
        (F.when(itself, F.lit(1.0)).otherwise(F.col("rate")) / F.col("_common")).alias("rate"),
    ).withColumn("inverse_rate", inverse_rate(F.col("rate")))


def rate_versions(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Each value that a series day has had, and the load times from which and until which it was current.

    The rows of one load time form a load, whose value is its greatest rate; rows
    without a load time are the first one. Consecutive loads of the same value are
    one version, which counts them as ``n_loads``.
    """
    day = [*keys, "date"]
    loads = history.groupBy(*day, "processed_at").agg(F.max("rate").alias("rate"))
    order = Window.partitionBy(*day).orderBy(F.col("processed_at").asc_nulls_first())
    changed = ~F.col("rate").eqNullSafe(F.lag("rate").over(order)) | (F.row_number().over(order) == 1)
    numbered = loads.withColumn("_new", changed.cast("int")).withColumn("version", F.sum("_new").over(order).cast("int"))
    # NULL is the earliest load time, also among those of one version.
    start = F.min(F.struct(F.col("processed_at").isNotNull(), "processed_at"))["processed_at"]
    versions = numbered.groupBy(*day, "version").agg(
        F.max("rate").alias("rate"), start.alias("valid_from"), F.count("*").alias("n_loads"))
    until = F.lead("valid_from").over(Window.partitionBy(*day).orderBy("version"))
    return versions.select(*day, "version", "rate", "valid_from", until.alias("valid_to"), "n_loads")
