"""What late rows do to a metrics table that is refreshed after every day of loading.

A refresh analyses only rows dated after its series' latest analysed date. A row
that arrives later than that is skipped, and the rows after it keep metrics whose
frames lack it. These operators tell which rows that concerns, and what the table
holds for each row of the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlens.functions.numbers import change_percent, z_score
from fxlens.operators.drift import differs
from fxlens.operators.metrics import FRAME_ROWS, METRIC_NAMES, ROWS_PER_TASK, add_metrics, hot_series, project_metrics
from fxlens.operators.series import COPY, SERIES_KEYS, ascending, descending, keyed_rows, order_columns

_DAY = "_fx_load_day"
_SKIPPED = "_fx_skipped"
_KNOWN = "_fx_known"


def load_day() -> Column:
    """The day a row was loaded; rows without a load time were there first."""
    return F.coalesce(F.to_date("processed_at"), F.lit("0001-01-01").cast("date"))


def with_skipped(rows: DataFrame, days: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Adds whether a row of its series from an earlier load day is dated on or after it.

    ``days`` are the rows of the whole history with their load days. The running
    maximum is taken over the load days of a series, not over its rows.
    """
    earlier = Window.partitionBy(*keys).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    tops = days.groupBy(*keys, _DAY).agg(F.max("date").alias("_top")).select(*keys, _DAY, F.max("_top").over(earlier).alias("_reached"))
    return rows.join(tops, [*keys, _DAY]).withColumn(_SKIPPED, F.coalesce(F.col("date") <= F.col("_reached"), F.lit(False))).drop("_reached")


def _known_before(rows: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """For each load day of a series, the last ``n - 1`` rows among those of all earlier load days.

    Only the last ``n - 1`` rows of each load day can be among them, so one task holds
    a few rows for each day of a series, however many were loaded. Passed in order of
    loading, each place keeps the greatest row it was offered and offers the lesser
    one to the next place, a running maximum each.
    """
    day, order = [*keys, _DAY], order_columns(rows)
    last = Window.partitionBy(*day).orderBy(*descending(order))
    known = rows.select(*day, *order).withColumn("_k", F.row_number().over(last)).filter(F.col("_k") < F.lit(n)).drop("_k")
    passed = Window.partitionBy(*keys).orderBy(*ascending([_DAY, *order])).rowsBetween(Window.unboundedPreceding, -1)
    offered = F.struct(*order)
    for k in range(1, n):
        known = known.withColumn(f"_offer{k}", offered)
        known = known.withColumn(f"_place{k}", F.max(f"_offer{k}").over(passed))
        offer, place = F.col(f"_offer{k}"), F.col(f"_place{k}")
        offered = F.when(offer.isNotNull() & place.isNotNull(), F.least(offer, place))
    opening = F.row_number().over(Window.partitionBy(*day).orderBy(*ascending(order)))
    places = F.array_compact(F.array(*(f"_place{k}" for k in range(1, n))))
    return known.withColumn("_k", opening).filter("_k = 1").select(*day, F.inline(places))


def with_table_metrics(rows: DataFrame, history: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = FRAME_ROWS,
                       rows_per_task: int | None = ROWS_PER_TASK) -> DataFrame:
    """Adds ``table_prev``, ``table_avg`` and ``table_vol``, the metrics of each row as its load day's refresh gave them.

    ``rows`` are those of ``history``, perhaps with further columns. Skipped rows get
    NULL. All rows that an earlier load day brought lie before a row that isn't skipped,
    so each load day of a series is analysed by itself, after the last rows known before it.
    """
    loaded = history.withColumn(_DAY, load_day())
    known = _known_before(loaded, keys, n).withColumn(_KNOWN, F.lit(True))
    both = rows.withColumns({_DAY: load_day(), _KNOWN: F.lit(False)}).unionByName(known, allowMissingColumns=True)
    day = [*keys, _DAY]
    if rows_per_task is not None and hot_series(loaded, day, rows_per_task).isEmpty():
        rows_per_task = None
    framed = add_metrics(both, day, n, rows_per_task).filter(~F.col(_KNOWN)).drop(_KNOWN)
    analysed = lambda value: F.when(~F.col(_SKIPPED), F.col(value))
    return with_skipped(framed, loaded, keys).withColumns({
        "table_prev": analysed("prev_rate"), "table_avg": analysed("moving_avg_7d"), "table_vol": analysed("volatility_7d"),
    }).drop(*METRIC_NAMES)


def refreshed_table(history: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = FRAME_ROWS,
                    rows_per_task: int | None = ROWS_PER_TASK) -> DataFrame:
    """The metrics table that one refresh after each day of loading leaves, computed in one pass."""
    rows = keyed_rows(history, keys)
    rows = with_table_metrics(rows, rows, keys, n, rows_per_task).filter(~F.col(_SKIPPED))
    rate, prev, mean = F.col("rate"), F.col("table_prev"), F.col("table_avg")
    return project_metrics(rows.withColumns({
        "prev_rate": prev, "change_percent": change_percent(rate, prev), "moving_avg_7d": mean,
        "volatility_7d": F.col("table_vol"), "z_score": z_score(rate, mean, F.col("table_vol")),
    }), keys)


def late_effects(history: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = FRAME_ROWS,
                 rows_per_task: int | None = ROWS_PER_TASK) -> DataFrame:
    """Series days on which a rebuilt metrics table differs from one refreshed after each day of loading.

    ``n_skipped`` rows of the day are missing in the refreshed table, ``n_changed``
    others have another previous rate, mean or volatility there. ``full_avg`` and
    ``full_vol`` are those of the day's last row in the rebuilt table, ``table_avg``
    and ``table_vol`` those of its last row in the refreshed one.
    """
    rows = keyed_rows(history, keys).withColumn(COPY, F.monotonically_increasing_id())
    rebuilt = add_metrics(rows, keys, n, rows_per_task).select(
        *rows.columns, *(F.col(m).alias(f"_full_{m}") for m in ("prev_rate", "moving_avg_7d", "volatility_7d")))
    both = with_table_metrics(rebuilt, rows, keys, n, rows_per_task)
    changed = ~F.col(_SKIPPED) & (differs(F.col("_full_prev_rate"), F.col("table_prev")) | differs(F.col("_full_moving_avg_7d"), F.col("table_avg"))
                                  | differs(F.col("_full_volatility_7d"), F.col("table_vol")))
    place = F.struct("processed_at", "rate", COPY)
    last = lambda avg, vol: F.max(F.struct(place.alias("place"), F.col(avg).alias("avg"), F.col(vol).alias("vol")))
    kept = F.when(~F.col(_SKIPPED), F.struct(place.alias("place"), F.col("table_avg").alias("avg"), F.col("table_vol").alias("vol")))
    days = both.groupBy(*keys, "date").agg(
        F.count_if(_SKIPPED).alias("n_skipped"), F.count_if(changed).alias("n_changed"),
        last("_full_moving_avg_7d", "_full_volatility_7d").alias("full"), F.max(kept).alias("table"))
    return days.filter((F.col("n_skipped") > 0) | (F.col("n_changed") > 0)).select(
        *keys, "date", "n_skipped", "n_changed", F.col("full.avg").alias("full_avg"), F.col("table.avg").alias("table_avg"),
        F.col("full.vol").alias("full_vol"), F.col("table.vol").alias("table_vol"))
