"""Repair of a stored metrics table after rows arrived late, were filled in or were taken back.

The incremental refresh never analyses a row dated on or before its series' latest
analysed date, and never revises a row. The repair finds the history rows that
have no metrics, analyses them, and analyses again the up to six rows after each,
whose frames lacked it. Only the batches of the metrics table that hold rows of
those days are written anew, and they are replaced in one step.

What a repair has looked at is noted in the metrics table, so the next one reads
only the series found in newer history batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlens.operators.incremental import attach_last_date, drop_context, with_row_context
from fxlens.operators.late import load_day
from fxlens.operators.metrics import FRAME_ROWS, ROWS_PER_TASK, add_metrics
from fxlens.operators.series import COPY, SERIES_KEYS, keyed_rows
from fxlens.plans.refresh import table_marks
from fxlens.schemas import RATE_HISTORY, metrics_schema
from fxlens.session import written
from fxlens.sources.marks import batch_name, load_state, save_marks
from fxlens.sources.store import (
    BATCH,
    Version,
    add_notes,
    append_units,
    current_version,
    known_batches,
    list_batches,
    read_batch,
    read_batches,
    replace_batches,
)

#: Note of the history batches that earlier repairs have covered.
REPAIRED = "repaired"

_YEAR = "_fx_year"
_GAP = "_fx_gap"


def write_by_year(metrics: DataFrame, table: str) -> list[str]:
    """Append metrics as one batch for each year, so that a repair rewrites the years it touches alone."""
    return append_units(_by_year(metrics), table, _YEAR)


def _by_year(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn(_YEAR, F.year("date")).hint("rebalance", F.col(_YEAR))


def _with_present(rows: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of ``present`` on series, date and rate, where NULL equals NULL and NaN equals NaN."""
    same = [*keys, "date", "rate"]
    counts = counts.select(*(F.col(c).alias(f"_of_{c}") for c in same), "present")
    match = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in same]
    return rows.join(counts, match, "left").drop(*(f"_of_{c}" for c in same))


def gaps(history: DataFrame, metrics: DataFrame, marks: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Series, dates and rates with fewer metric rows (``present``) than history rows, up to each series' mark."""
    same = [*keys, "date", "rate"]
    due = attach_last_date(history, marks, keys).filter(F.col("date") <= F.col("last_date"))
    # Both are counted in one grouping, so that each row is exchanged once.
    both = due.select(*same, F.lit(1).alias("due")).unionByName(metrics.select(*same, F.lit(0).alias("due")))
    counts = both.groupBy(*same).agg(F.sum("due").alias("due"), F.sum(1 - F.col("due")).alias("present"))
    return counts.filter(F.col("due") > F.col("present")).drop("due")


def _with_gaps(rows: DataFrame, missing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds the load day of each row that has no metrics yet; of equal rates of a day, the latest loads lack them."""
    loads = Window.partitionBy(*keys, "date", "rate").orderBy(F.col("processed_at").asc_nulls_first())
    return _with_present(rows, missing, keys).withColumn(_GAP, F.when(F.row_number().over(loads) > F.col("present"), load_day())).drop("present")


def _near_gaps(history: DataFrame, missing: DataFrame, keys: Sequence[str], n: int, daily: bool, rows_per_task: int | None) -> DataFrame:
    """New metrics of all rows on days with a changed row, ``changed`` or not."""
    first = missing.groupBy(*keys).agg(F.date_sub(F.min("date"), 1).alias("_before"))
    rows = with_row_context(history.join(first, list(keys)), F.col("_before"), keys, n).drop("_before")
    scored = add_metrics(_with_gaps(rows, missing, keys), keys, n, rows_per_task, over_frame={"_latest_gap": F.max(_GAP)}, carry=[_GAP])
    lacked = F.col("_latest_gap") > load_day() if daily else F.col("_latest_gap").isNotNull()
    scored = drop_context(scored).withColumn("changed", F.col(_GAP).isNotNull() | F.coalesce(lacked, F.lit(False)))
    columns = [f.name for f in metrics_schema(keys).fields]
    whole_days = Window.partitionBy(*keys, "date")
    return scored.withColumn("_day", F.max("changed").over(whole_days)).filter("_day").select(*columns, "changed")


def _batches_of(rows: DataFrame, table: str) -> list[str]:
    """The table's batches that hold some of ``rows``, which name theirs in ``_batch``."""
    touched = {r[0] for r in rows.select("_batch").distinct().collect()}
    return [b for b in list_batches(rows.sparkSession, table) if batch_name(b) in touched]


def _own_batch() -> Column:
    """The batch that a row was read from."""
    return F.regexp_extract(F.input_file_name(), f"({BATCH}=[^/]*)/[^/]*$", 1).alias("_batch")


def replace_days(spark: SparkSession, fixed: DataFrame, days: DataFrame, metrics_table: str, keys: Sequence[str], before: Version,
                 notes: dict[str, list[str]] | None = None) -> None:
    """Put ``fixed`` in the place of all metric rows of the series days ``days``, rewriting only the batches that hold some."""
    schema = metrics_schema(keys)
    day = [*keys, "date"]
    first, last = days.agg(F.min("date"), F.max("date")).first()
    held = read_batches(spark, metrics_table, schema).select(*day, _own_batch()).filter(F.col("date").between(F.lit(first), F.lit(last)))
    gone = _batches_of(held.join(days, day, "left_semi"), metrics_table)
    rest = read_batch(spark, gone, schema).join(days, day, "left_anti")
    replace_batches(_by_year(rest.unionByName(fixed.select(*schema.names))), metrics_table, gone, unit=_YEAR, notes=notes, before=before)


def repair_metrics(
    spark: SparkSession,
    history_table: str,
    metrics_table: str,
    keys: Sequence[str] = SERIES_KEYS,
    n: int = FRAME_ROWS,
    daily: bool = True,
    rows_per_task: int | None = ROWS_PER_TASK,
) -> DataFrame:
    """Add the metrics that refreshes skipped and replace those that late rows affect; returns these rows.

    Afterwards the table holds what a full run gives for all rows up to each
    series' mark; rows after it are left to the next refresh. ``daily`` says that
    the table was refreshed once after each day of loading: a row then knew the
    rows loaded on its own day. Otherwise every row whose frame holds a formerly
    missing one counts as affected. A second repair finds nothing to do. If the
    job stops early, the old table stays and the next repair starts over.
    """
    keys = list(keys)
    schema = metrics_schema(keys)
    before = current_version(spark, metrics_table)
    batches = list_batches(spark, history_table)
    notes = {REPAIRED: [batch_name(b) for b in batches]}
    covered = known_batches(spark, history_table, before.notes[REPAIRED]) if REPAIRED in before.notes else set()
    fresh = [b for b in batches if batch_name(b) not in (covered or set())]
    if not fresh:
        return spark.createDataFrame([], schema)
    # Read back from files their size is known, so that few marks are broadcast and the history isn't exchanged for them.
    marks = written(table_marks(spark, metrics_table, keys), "marks")
    history = keyed_rows(read_batches(spark, history_table, RATE_HISTORY), keys)
    metrics = read_batches(spark, metrics_table, schema)
    recent, known = history, metrics
    if covered:
        # Whatever lacks metrics came with the new batches.
        new = keyed_rows(read_batch(spark, fresh, RATE_HISTORY), keys)
        since = new.agg(F.min("date")).first()[0]
        touched = new.select(*keys).distinct()
        history = history.join(touched, keys, "left_semi")
        recent, known = (df.filter(F.col("date") >= F.lit(since)).join(touched, keys, "left_semi") for df in (history, metrics))
    missing = written(gaps(recent, known, marks, keys), "gaps")
    if missing.isEmpty():
        add_notes(spark, metrics_table, notes)
        return spark.createDataFrame([], schema)
    fixed = written(_near_gaps(history, missing, keys, n, daily, rows_per_task), "repaired-days")
    seen = load_state(spark, metrics_table, keys)[2]
    replace_days(spark, fixed, fixed.select(*keys, "date").distinct(), metrics_table, keys, before, notes)
    save_marks(spark, metrics_table, keys, seen, marks=marks)
    return fixed.filter("changed").drop("changed")


def undo_loads(
    spark: SparkSession,
    history_table: str,
    metrics_table: str,
    first: dt.date,
    last: dt.date,
    keys: Sequence[str] = SERIES_KEYS,
    n: int = FRAME_ROWS,
    rows_per_task: int | None = ROWS_PER_TASK,
) -> DataFrame:
    """Take the loads of the days ``first`` to ``last`` back out of both tables; returns the metric rows that got new values.

    These are the remaining rows whose frame held a removed one. The metrics table
    must hold what a full run over the history gives. It is corrected first: a job
    that stops before the history is replaced can simply run again. Rows without a
    load time are never taken out, and a second run finds nothing to do.
    """
    keys = list(keys)
    day = [*keys, "date"]
    before, history_before = current_version(spark, metrics_table), current_version(spark, history_table)
    faulty = F.coalesce(F.to_date("processed_at").between(F.lit(first), F.lit(last)), F.lit(False))
    stored = read_batches(spark, history_table, RATE_HISTORY)
    removed = written(stored.select("*", _own_batch()).filter(faulty), "removed-rows")
    if removed.isEmpty():
        return spark.createDataFrame([], metrics_schema(keys))
    lost = keyed_rows(removed, keys)
    starts = lost.groupBy(*keys).agg(F.date_sub(F.min("date"), 1).alias("_before"))
    rows = with_row_context(keyed_rows(stored, keys).join(starts, keys), F.col("_before"), keys, n).drop("_before")
    # Exact copies keep their order when the frames are formed anew.
    rows = written(rows.withColumns({COPY: F.monotonically_increasing_id(), "_faulty": faulty}), "rows-near-removed")
    framed = add_metrics(rows, keys, n, rows_per_task, over_frame={"changed": F.max("_faulty")}, carry=["_faulty"])
    left = framed.filter("NOT _faulty").select(*rows.columns, "changed")
    scored = drop_context(add_metrics(left, keys, n, rows_per_task))
    whole_days = Window.partitionBy(*day)
    scored = scored.withColumn("_day", F.max("changed").over(whole_days)).join(lost.select(*day, F.lit(True).alias("_lost")).distinct(), day, "left")
    fixed = written(scored.filter(F.col("_day") | F.col("_lost")).select(*metrics_schema(keys).names, "changed"), "corrected-days")
    replace_days(spark, fixed, fixed.select(*day).union(lost.select(*day)).distinct(), metrics_table, keys, before)
    save_marks(spark, metrics_table, keys)
    gone = _batches_of(removed, history_table)
    replace_batches(read_batch(spark, gone, RATE_HISTORY).filter(~faulty), history_table, gone, before=history_before)
    return fixed.filter("changed").drop("changed")
