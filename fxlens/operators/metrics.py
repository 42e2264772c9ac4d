"""Rolling metrics of a rate series.

For every row: the previous row's rate, the percent change from it, and the
mean, sample standard deviation and z-score of the rate over a frame of the row
and up to ``n - 1`` rows before it. Frames count rows, not days, so a series
with missing days spans more than ``n`` days per frame.

The plan is one hash exchange on the series keys, one sort and one ``Window``
node that evaluates all three window functions together. When a single series
holds more rows than one task should sort (``rows_per_task``), the rows of such
series are range-partitioned over the full series order, with a random salt
that breaks ties between exact copies, so even one day holding most of a series
is spread over many tasks. Each range partition becomes a segment that receives,
as context, the ``n - 1`` rows that precede it; segments are then windowed
independently and every frame stays exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlens.functions.numbers import change_percent, z_score
from fxlens.operators.series import SERIES_KEYS, ascending, descending, order_columns
from fxlens.session import written

#: Frame length of the moving mean and volatility, in rows.
FRAME_ROWS = 7

#: Rows above which one series is split into date segments.
ROWS_PER_TASK = 2_000_000

METRIC_NAMES = ("prev_rate", "change_percent", "moving_avg_7d", "volatility_7d", "z_score")

_SEG = "_fx_seg"
_CTX = "_fx_ctx"
_SALT = "_fx_salt"
_SALT_SEED = 17


def _metric_columns(partition: Sequence[str], order: Sequence[str], n: int,
                    over_frame: Mapping[str, Column]) -> dict[str, Column]:
    w = Window.partitionBy(*partition).orderBy(*ascending(order))
    frame = w.rowsBetween(1 - n, Window.currentRow)
    return {
        "prev_rate": F.lag("rate").over(w),
        "moving_avg_7d": F.avg("rate").over(frame),
        "volatility_7d": F.stddev_samp("rate").over(frame),
        **{name: value.over(frame) for name, value in over_frame.items()},
    }


def _finish(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "change_percent": change_percent(F.col("rate"), F.col("prev_rate")),
        "z_score": z_score(F.col("rate"), F.col("moving_avg_7d"), F.col("volatility_7d")),
    })


def hot_series(df: DataFrame, keys: Sequence[str], rows_per_task: int) -> DataFrame:
    """Series holding more than ``rows_per_task`` rows, with their row count ``_n``.

    At most ``rows / rows_per_task`` series can qualify, which bounds the size
    of this table.
    """
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return stats.filter(F.col("_n") > F.lit(rows_per_task))


def _segmented(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, hot: DataFrame,
               segments: int, carry: Sequence[str] = ()) -> DataFrame:
    """Rows tagged with a segment and a salt, plus the context rows each segment needs.

    Rows of other series form segment 0 with salt 0. Rows of hot series are
    range-partitioned into ``segments`` partitions on the keys, the order
    columns and the salt; the partition index plus one is their segment. Range
    bounds come from a sample, so the tagged rows are written once, and segments
    and context are both read from there. Context rows bring the columns ``carry``.
    """
    marked = df.join(hot.select(*keys, F.lit(True).alias("_hot")), list(keys), "left")
    cold = marked.filter(F.col("_hot").isNull()).drop("_hot").withColumns(
        {_SEG: F.lit(0).cast("long"), _SALT: F.lit(0.0)}
    )
    ranged = [*keys, *order, _SALT]
    warm = written(
        marked.filter(F.col("_hot")).drop("_hot")
        .withColumn(_SALT, F.rand(_SALT_SEED))
        .repartitionByRange(segments, *ascending(ranged))
        .withColumn(_SEG, F.spark_partition_id().cast("long") + F.lit(1)),
        "segments",
    )
    # The last n-1 rows of every segment (a per-group limit, applied before the
    # exchange).
    last = Window.partitionBy(*keys, _SEG).orderBy(*descending([*order, _SALT]))
    tails = (
        warm.select(*keys, _SEG, *order, _SALT, *carry, F.row_number().over(last).alias("_k"))
        .filter(F.col("_k") < F.lit(n))
        .groupBy(*keys, _SEG)
        .agg(F.array_sort(F.collect_list(F.struct(*order, _SALT, *carry))).alias("_tail"))
    )
    # The n-1 rows before a segment lie in the n-1 non-empty segments before it.
    before = Window.partitionBy(*keys).orderBy(_SEG).rowsBetween(1 - n, -1)
    pooled = F.array_sort(F.flatten(F.collect_list("_tail").over(before)))
    context = (
        tails.select(*keys, _SEG, pooled.alias("_pool"))
        .select(
            *keys, _SEG,
            F.explode(F.slice("_pool", F.greatest(F.size("_pool") - F.lit(n - 2), F.lit(1)), n - 1)).alias("_r"),
        )
        .select(*keys, _SEG, *[F.col("_r")[c].alias(c) for c in [*order, _SALT, *carry]], F.lit(True).alias(_CTX))
    )
    body = cold.unionByName(warm).withColumn(_CTX, F.lit(False))
    return body.unionByName(context, allowMissingColumns=True)


def add_metrics(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    n: int = FRAME_ROWS,
    rows_per_task: int | None = ROWS_PER_TASK,
    over_frame: Mapping[str, Column] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Append ``prev_rate, change_percent, moving_avg_7d, volatility_7d, z_score``.

    ``df`` needs the key columns, ``date`` and ``rate``; ``processed_at`` joins
    the order when present. Rows with NULL keys or date should be removed first
    (``keyed_rows``). ``rows_per_task=None`` always uses the single-exchange
    plan; otherwise series longer than that are split into segments, which
    costs one small aggregation to find them and a range exchange of their rows.
    ``over_frame`` names further aggregates over each row's frame, which may read
    the columns ``carry`` beside those named above.
    """
    over_frame = over_frame or {}
    keys = list(keys)
    order = order_columns(df)
    if rows_per_task is not None:
        hot = hot_series(df, keys, rows_per_task)
        n_hot, hot_rows = hot.agg(F.count(F.lit(1)), F.sum("_n")).first()
        if n_hot:
            segments = -(-hot_rows // rows_per_task)
            parts = _segmented(df, keys, order, n, hot, segments, carry)
            out = parts.withColumns(_metric_columns([*keys, _SEG], [*order, _SALT], n, over_frame))
            return _finish(out.filter(~F.col(_CTX)).drop(_SEG, _CTX, _SALT))
    return _finish(df.withColumns(_metric_columns(keys, order, n, over_frame)))


def project_metrics(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The metrics table's columns, in its order."""
    return df.select(*keys, "date", "rate", *METRIC_NAMES)
