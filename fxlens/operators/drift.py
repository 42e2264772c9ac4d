"""Where the day-based lookback of the refresh differs from a full run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlens.functions.numbers import z_score
from fxlens.operators.incremental import LOOKBACK_DAYS, attach_last_date, with_row_context
from fxlens.operators.metrics import FRAME_ROWS
from fxlens.operators.series import SERIES_KEYS, ascending, order_columns

#: Relative difference above which two metric values count as different.
TOLERANCE = 1e-9


def differs(a: Column, b: Column, tol: float = TOLERANCE) -> Column:
    """Exactly one NULL, exactly one NaN, or a relative gap above ``tol``."""
    both = a.isNotNull() & b.isNotNull()
    nan_a, nan_b = F.isnan(a), F.isnan(b)
    gap = ~nan_a & ~nan_b & (F.abs(a - b) > F.lit(tol) * F.greatest(F.abs(a), F.abs(b)))
    return (a.isNull() != b.isNull()) | (both & ((nan_a != nan_b) | gap))


def lookback_drift(
    rows: DataFrame,
    marks: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    n: int = FRAME_ROWS,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Rows after the mark whose day-lookback metrics differ from a full run.

    The lookback keeps a suffix of each series, so a row's lookback frame is its
    full frame restricted to rows dated after ``mark - days``. Frames differ only
    for the first ``n - 1`` rows of that suffix. Those and the ``n - 1`` rows
    before them are picked by limits that apply before the exchange, so a long
    series doesn't reach one task. Both metric sets come from one window over the
    few rows, the lookback version aggregating only the rates inside the suffix.
    """
    marked = attach_last_date(rows, marks, keys).filter(F.col("last_date").isNotNull())
    near = with_row_context(marked, F.date_sub("last_date", days), keys, n)
    first = Window.partitionBy(*keys, "_fx_context").orderBy(*ascending(order_columns(rows)))
    marked = near.withColumn("_k", F.row_number().over(first)).filter(F.col("_k") < F.lit(n)).drop("_k")
    inside = F.col("last_date").isNull() | (F.col("date") > F.date_sub("last_date", days))
    w = Window.partitionBy(*keys).orderBy(*ascending(order_columns(rows)))
    frame = w.rowsBetween(1 - n, Window.currentRow)
    kept = F.when(inside, F.col("rate"))
    scored = marked.select(
        *keys, "date", "rate", "last_date",
        F.avg("rate").over(frame).alias("full_avg"),
        F.avg(kept).over(frame).alias("incr_avg"),
        F.stddev_samp("rate").over(frame).alias("full_vol"),
        F.stddev_samp(kept).over(frame).alias("incr_vol"),
    ).withColumns({
        "full_z": z_score(F.col("rate"), F.col("full_avg"), F.col("full_vol")),
        "incr_z": z_score(F.col("rate"), F.col("incr_avg"), F.col("incr_vol")),
    })
    newer = F.col("last_date").isNull() | (F.col("date") > F.col("last_date"))
    changed = (
        differs(F.col("full_avg"), F.col("incr_avg"))
        | differs(F.col("full_vol"), F.col("incr_vol"))
        | differs(F.col("full_z"), F.col("incr_z"))
    )
    return scored.filter(newer & changed).select(
        *keys, "date", "rate", "full_avg", "incr_avg", "full_vol", "incr_vol", "full_z", "incr_z"
    )
