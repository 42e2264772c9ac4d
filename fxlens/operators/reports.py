"""Report datasets over the metrics: anomalies, chart series and the detail table.

Each returns a lazy DataFrame. A single-currency report filters on a series key,
which Catalyst pushes below the window to the scan; sorting is left to the last
step and only where the report's order is part of its meaning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlens.functions.dates import date_label, midnight
from fxlens.functions.numbers import change_percent, is_anomaly
from fxlens.operators.series import SERIES_KEYS
from fxlens.session import written

#: Default anomaly threshold, in standard deviations.
THRESHOLD = 1.5

#: Default of the adjustable threshold.
CUSTOM_THRESHOLD = 2.0


def anomalies(metrics: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows whose z-score lies strictly beyond +/- threshold; NULL and NaN never do."""
    keys = [c for c in ("base", "currency") if c in metrics.columns]
    return metrics.filter(is_anomaly(F.col("z_score"), threshold)).select(
        *keys, "date", "rate", "moving_avg_7d", "volatility_7d", "z_score"
    )


def flag_anomalies(metrics: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every row, with a non-null ``is_anomaly`` flag."""
    return metrics.withColumn("is_anomaly", is_anomaly(F.col("z_score"), threshold))


def for_currency(df: DataFrame, currency: str) -> DataFrame:
    """Rows of one currency code, compared exactly."""
    return df.filter(F.col("currency") == F.lit(currency))


def by_date(df: DataFrame) -> DataFrame:
    """Ascending date order, NULL dates last."""
    return df.orderBy(F.col("date").asc_nulls_last())


def trend_series(metrics: DataFrame) -> DataFrame:
    """Rate and moving mean over time: the trend chart's dataset."""
    return by_date(metrics.select("base", "date", midnight(F.col("date")).alias("ts"), "rate", "moving_avg_7d"))


def zscore_series(metrics: DataFrame) -> DataFrame:
    """The z-score over time, NULL and NaN kept: the z-score chart's dataset."""
    return by_date(metrics.select("base", "date", "z_score"))


def detail_table(metrics: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Percent change and z-score per day, anomalies marked."""
    flagged = metrics.select(
        "base", "date", "rate", "prev_rate", "change_percent", "z_score",
        is_anomaly(F.col("z_score"), threshold).alias("is_anomaly"),
    )
    return by_date(flagged)


def date_labels(metrics: DataFrame, pattern: str = "MM/dd") -> DataFrame:
    """Metric points with month/day labels for chart annotation."""
    return metrics.select("base", "date", "rate", "z_score", date_label(F.col("date"), pattern).alias("label"))


def in_date_range(metrics: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows dated from ``start`` to ``end``, both inclusive."""
    return metrics.filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def list_currencies(rows: DataFrame) -> DataFrame:
    """Distinct currencies in order of first appearance, then code-point order.

    Codes are free text, so there may be many. They are sorted into ranges, each
    range is numbered by its own task, and the ranges before it add their sizes.
    """
    first = rows.groupBy("currency").agg(F.min("date").alias("first_date"))
    order = [F.col("first_date").asc(), F.col("currency").asc()]
    ranged = written(first.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "currencies")
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return ranged.join(before, "_range").select("currency", "first_date", place.cast("int").alias("position"))


def series_summary(scored: DataFrame, keys=("base", "currency"), threshold: float = THRESHOLD) -> DataFrame:
    """One overview row per series: size, date span, latest and extreme rates, anomaly count.

    ``scored`` is the keyed history with its metrics (``add_metrics``), so the
    latest row is taken in the series order (date, then ``processed_at``, then
    rate) and repeated loads of the last day cannot make it ambiguous. The
    aggregate groups by the keys the metrics window already partitions by, so
    it adds no exchange. NaN rates and scores are left out of the extremes.
    """
    keys = list(keys)
    order = [c for c in ("date", "processed_at", "rate") if c in scored.columns]
    number = F.when(~F.isnan("rate"), F.col("rate"))
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max(F.struct(*order))["rate"].alias("last_rate"),
        F.min(number).alias("min_rate"),
        F.max(number).alias("max_rate"),
        F.count_if(is_anomaly(F.col("z_score"), threshold)).alias("n_anomalies"),
        F.max(F.when(~F.isnan("z_score"), F.abs("z_score"))).alias("max_abs_z"),
    )


def monthly_summary(latest: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Opening, closing, extreme and mean rate of each series and calendar month, and the change of the closing rate.

    ``latest`` has one row per series and day; rows without a number are left
    out. The change is taken from the series' previous month that has rows.
    """
    rates = latest.filter(F.col("rate").isNotNull() & ~F.isnan("rate"))
    months = rates.groupBy(*keys, F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n_days"), F.min_by("rate", "date").alias("open_rate"), F.max_by("rate", "date").alias("close_rate"),
        F.min("rate").alias("low_rate"), F.max("rate").alias("high_rate"), F.avg("rate").alias("avg_rate"))
    before = F.lag("close_rate").over(Window.partitionBy(*keys).orderBy("month"))
    return months.withColumn("change_percent", change_percent(F.col("close_rate"), before))
