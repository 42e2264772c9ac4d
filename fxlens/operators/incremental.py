"""Incremental refresh of the metrics: marks, lookback and new rows.

A refresh analyses only rows dated after each series' high-water mark, the
latest date already in the metrics table. Two ways give the new rows their
context:

* ``lookback="days"`` keeps the rows dated after ``mark - 7 days``. This is the
  default rule: where days are missing before the mark, the first new
  rows see shorter frames than a full run would give them.
* ``lookback="rows"`` keeps the last ``n - 1`` rows at or before the mark (a
  per-series top-k, limited before the exchange). Frames then equal a full run.

Rows dated at or before the mark never get metrics: old output is not revised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlens.operators.metrics import FRAME_ROWS, ROWS_PER_TASK, add_metrics
from fxlens.operators.series import SERIES_KEYS, descending, order_columns

#: Calendar days of context the day-based lookback re-reads.
LOOKBACK_DAYS = 7

_CTX = "_fx_context"


def high_water_marks(metrics: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Latest analysed date per series, as ``last_date``."""
    return metrics.groupBy(*keys).agg(F.max("date").alias("last_date"))


def attach_last_date(rows: DataFrame, marks: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Left join of the marks; a series without a mark gets a NULL ``last_date``.

    No broadcast hint: adaptive execution broadcasts the marks when their
    runtime size is small and keeps a shuffle join otherwise.
    """
    return rows.join(marks.select(*keys, "last_date"), list(keys), "left")


def lookback_rows(df: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rows dated after ``last_date - days``, or every row without a mark."""
    return df.filter(F.col("last_date").isNull() | (F.col("date") > F.date_sub("last_date", days)))


def new_rows(df: DataFrame) -> DataFrame:
    """Rows dated after the mark, or every row without a mark."""
    return df.filter(F.col("last_date").isNull() | (F.col("date") > F.col("last_date")))


def with_row_context(
    df: DataFrame, cutoff: Column, keys: Sequence[str] = SERIES_KEYS, n: int = FRAME_ROWS
) -> DataFrame:
    """Rows dated after ``cutoff`` plus the last ``n - 1`` rows at or before it.

    ``cutoff`` may be a per-row column (a mark) or a literal date; a NULL cutoff
    keeps every row. Context rows carry ``_fx_context = true``. The top-k uses
    ``row_number`` under a filter, which Spark plans as a group limit on each
    map partition before the exchange, so only ``n - 1`` rows per series and
    partition are shuffled.
    """
    after = cutoff.isNull() | (F.col("date") > cutoff)
    last = Window.partitionBy(*keys).orderBy(*descending(order_columns(df)))
    context = (
        df.filter(~after)
        .withColumn("_k", F.row_number().over(last))
        .filter(F.col("_k") < F.lit(n))
        .drop("_k")
        .withColumn(_CTX, F.lit(True))
    )
    return df.filter(after).withColumn(_CTX, F.lit(False)).unionByName(context)


def drop_context(df: DataFrame) -> DataFrame:
    """Remove the context rows added by ``with_row_context``."""
    return df.filter(~F.col(_CTX)).drop(_CTX)


def incremental_metrics(
    rows: DataFrame,
    marks: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    n: int = FRAME_ROWS,
    lookback: str = "days",
    rows_per_task: int | None = ROWS_PER_TASK,
) -> DataFrame:
    """Metrics for the rows after each series' mark.

    ``rows`` are keyed history rows; ``marks`` has the keys and ``last_date``.
    The result has the columns of ``rows`` plus the metrics and ``last_date``.
    """
    marked = attach_last_date(rows, marks, keys)
    if lookback == "days":
        scored = add_metrics(lookback_rows(marked), keys, n, rows_per_task)
        return new_rows(scored)
    if lookback == "rows":
        scored = add_metrics(with_row_context(marked, F.col("last_date"), keys, n), keys, n, rows_per_task)
        return drop_context(scored)
    raise ValueError(f"lookback must be 'days' or 'rows', not {lookback!r}")
