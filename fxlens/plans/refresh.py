"""Refresh, rebuild and replay of the metrics table.

The refresh takes its high-water marks from the metrics table it appends to,
so it materialises them before anything is written, and commits its output
per unit of series: a series' new rows become visible together, and a mark
can never pass an unwritten row. Restarting after a stop recomputes the marks
and writes exactly the rows still missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlens.operators.extract import DEFAULT_TARGETS
from fxlens.operators.incremental import LOOKBACK_DAYS, attach_last_date, incremental_metrics, lookback_rows
from fxlens.operators.metrics import FRAME_ROWS, ROWS_PER_TASK, add_metrics, project_metrics
from fxlens.operators.series import SERIES_KEYS, keyed_rows
from fxlens.plans.ingest import ingest_snapshots
from fxlens.schemas import RATE_HISTORY, metrics_schema
from fxlens.sources.marks import batch_name, load_marks, load_state, save_marks
from fxlens.sources.store import append_units, known_batches, list_batches, overwrite_table, read_batch, read_batches

_UNIT = "_fx_unit"


def full_metrics(history: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = FRAME_ROWS,
                 rows_per_task: int | None = ROWS_PER_TASK) -> DataFrame:
    """Metrics for every keyed row of the history."""
    return project_metrics(add_metrics(keyed_rows(history, keys), keys, n, rows_per_task), keys)


def table_marks(spark: SparkSession, metrics_table: str, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Each series' latest date in the metrics table; an absent table has no marks.

    Read from the marks the last refresh saved plus the batches committed
    since (see ``sources.marks``), not from every row of the table.
    """
    return load_marks(spark, metrics_table, keys)[0]


def take_marks(spark: SparkSession, metrics_table: str, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """High-water marks of the table, materialised before any write.

    The marks are checkpointed to the shared checkpoint folder, so rows
    appended later cannot move them.
    """
    return table_marks(spark, metrics_table, keys).checkpoint(eager=True)


def refresh_metrics(
    spark: SparkSession,
    history: DataFrame,
    metrics_table: str,
    keys: Sequence[str] = SERIES_KEYS,
    n: int = FRAME_ROWS,
    lookback: str = "days",
    units: int = 1,
    on_commit: Callable[[int, str], None] | None = None,
    rows_per_task: int | None = ROWS_PER_TASK,
    run_id: str | None = None,
    marks: DataFrame | None = None,
    history_seen: Sequence[str] | None = None,
) -> list[str]:
    """Append metrics for rows after each series' mark; returns the committed batches.

    ``units`` splits the series by a hash of their keys into that many commit
    units, all computed by one job and committed one by one; a series' rows
    always share a unit. ``on_commit(k, path)`` runs after the k-th commit
    (from 0); an exception it raises ends the refresh with the later units
    uncommitted, and a new refresh then writes exactly those. ``run_id``
    names the commits (see ``append_units``) so a caller can find them again.
    ``marks`` are the table's marks when the caller has already taken them;
    ``history_seen`` names the history batches ``history`` covers, saved with
    the new marks for the next ``refresh_table``.
    """
    keys = list(keys)
    if marks is None:
        marks = take_marks(spark, metrics_table, keys)
    new = project_metrics(
        incremental_metrics(keyed_rows(history, keys), marks, keys, n, lookback, rows_per_task), keys
    )
    unit = F.pmod(F.xxhash64(*keys), F.lit(max(1, units)))
    committed = append_units(new.withColumn(_UNIT, unit), metrics_table, _UNIT, on_commit=on_commit, run_id=run_id)
    if committed or history_seen is not None:
        save_marks(spark, metrics_table, keys, history_seen)
    return committed


def context_start(touched: DataFrame, marks: DataFrame, keys: Sequence[str],
                  days: int = LOOKBACK_DAYS) -> tuple[int, dt.date | None]:
    """How many series ``touched`` holds, and the day after which their context lies.

    One aggregate row: the touched series, how many of them lack a mark, and
    their earliest mark. The day is ``None`` when the whole history is needed.
    """
    keys = list(keys)
    row = touched.select(*keys).distinct().join(marks, keys, "left").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("last_date").isNull()).alias("unmarked"),
        F.min("last_date").alias("earliest"),
    ).first()
    if row["n"] == 0 or row["unmarked"] > 0:
        return row["n"], None
    return row["n"], row["earliest"] - dt.timedelta(days=days)


def refresh_table(
    spark: SparkSession,
    history_table: str,
    metrics_table: str,
    keys: Sequence[str] = SERIES_KEYS,
    n: int = FRAME_ROWS,
    units: int = 1,
    on_commit: Callable[[int, str], None] | None = None,
) -> list[str]:
    """``refresh_metrics`` (day lookback) over a history table, reading only what changed.

    When the last refresh saved the history batches it had covered, and they
    are all still there, only the series in newer history batches can have
    rows after their marks. Their context starts after the earliest of their
    marks minus the lookback, so the history is read from that day on, a filter
    the Parquet scan pushes down to skip older row groups. Without such a
    record (first run, overwritten history or metrics) the whole history is
    read. Either way the history batches now present are saved with the marks.
    """
    keys = list(keys)
    batches = list_batches(spark, history_table)
    names = [batch_name(b) for b in batches]
    _, _, seen = load_state(spark, metrics_table, keys)
    marks = take_marks(spark, metrics_table, keys)
    history = read_batches(spark, history_table, RATE_HISTORY)
    known = known_batches(spark, history_table, seen) if seen is not None else None
    if known is not None:
        fresh = [b for b in batches if batch_name(b) not in known]
        touched = keyed_rows(read_batch(spark, fresh, RATE_HISTORY), keys) if fresh else None
        count, since = context_start(touched, marks, keys) if touched is not None else (0, None)
        if count == 0:
            if fresh:
                save_marks(spark, metrics_table, keys, names)
            return []
        if since is not None:
            history = history.filter(F.col("date") > F.lit(since))
    return refresh_metrics(spark, history, metrics_table, keys, n, "days", units, on_commit,
                           marks=marks, history_seen=names)


def read_metrics(spark: SparkSession, paths: Iterable[str], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return read_batch(spark, list(paths), metrics_schema(keys))


def rebuild_analysis(
    spark: SparkSession,
    history: DataFrame,
    metrics_table: str,
    keys: Sequence[str] = SERIES_KEYS,
    n: int = FRAME_ROWS,
) -> DataFrame:
    """Empty the metrics table and recompute it from the whole history."""
    overwrite_table(full_metrics(history, keys, n), metrics_table)
    return read_batches(spark, metrics_table, metrics_schema(keys))


def replay_days(
    spark: SparkSession,
    history: DataFrame,
    metrics_table: str,
    first: dt.date,
    last: dt.date,
    keys: Sequence[str] = SERIES_KEYS,
    n: int = FRAME_ROWS,
) -> DataFrame:
    """Run one day-lookback refresh per day from ``first`` to ``last``.

    Before each refresh only history rows dated up to that day are visible, and
    each day's rows are committed before the next day runs. Returns every row
    the refreshes appended.

    Marks only move forward, so every row any of the refreshes can read lies in
    the first refresh's lookback set: rows dated after ``mark - 7 days`` (all
    rows of a series without a mark) and up to ``last``. That set is written
    once to the shared checkpoint folder; the daily refreshes then read it
    instead of scanning the whole history again.
    """
    keys = list(keys)
    history = keyed_rows(history, keys)
    marks = take_marks(spark, metrics_table, keys)
    working = (
        lookback_rows(attach_last_date(history, marks, keys))
        .filter(F.col("date") <= F.lit(last))
        .drop("last_date")
        .checkpoint(eager=True)
    )
    committed: list[str] = []
    day = first
    while day <= last:
        visible = working.filter(F.col("date") <= F.lit(day))
        committed += refresh_metrics(spark, visible, metrics_table, keys, n, lookback="days")
        day += dt.timedelta(days=1)
    return read_metrics(spark, committed, keys)


def run_daily(
    spark: SparkSession,
    snapshots: DataFrame,
    history_table: str,
    metrics_table: str,
    quarantine_table: str | None = None,
    targets: Iterable[str] | None = DEFAULT_TARGETS,
    day: dt.date | None = None,
    now: dt.datetime | None = None,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """One day end to end: ingest the snapshots, then append the new metrics.

    With ``day`` only snapshots dated that day are ingested. Stages run in
    order and the first failure stops the run before any later write. Returns
    the appended metric rows.
    """
    if day is not None:
        snapshots = snapshots.filter(F.col("date") == F.lit(day))
    ingest_snapshots(spark, snapshots, history_table, quarantine_table, targets=targets, now=now)
    return read_metrics(spark, refresh_table(spark, history_table, metrics_table, keys), keys)
