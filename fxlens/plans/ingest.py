"""Ingest: landed snapshots or CSV backups into the rate history.

Extract, clean and stamp are one narrow plan with no shuffle; the only actions
are the appends. Invalid input is written to a quarantine table instead of
stopping the load, unless the strict extract is asked for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlens.operators.clean import clean_rates, raw_quarantine, usable_rate, with_inverse
from fxlens.operators.extract import (
    DEFAULT_TARGETS,
    extract_all_quotes,
    extract_listed,
    extract_targets,
    label_missing,
    snapshot_quarantine,
)
from fxlens.schemas import RATE_HISTORY
from fxlens.sources.files import read_csv_backup
from fxlens.sources.store import append_batch, overwrite_table, read_batch, read_batches
from fxlens.sources.tables import MissingInput

HISTORY_COLUMNS = [f.name for f in RATE_HISTORY.fields]


def require_input(df: DataFrame | None, columns: Sequence[str]) -> DataFrame:
    """Fail unless ``df`` exists and has ``columns``; inspects the schema only."""
    if df is None:
        raise MissingInput("no input was handed over")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingInput(f"input lacks column(s): {', '.join(missing)}")
    return df


def run_clock(now: dt.datetime | None = None) -> dt.datetime:
    """The run's start on the wall clock, without zone."""
    return (now or dt.datetime.now()).replace(tzinfo=None)


def stamp_processed(df: DataFrame, now: dt.datetime) -> DataFrame:
    """Adds ``processed_at``: one zone-free timestamp for the whole run."""
    return df.withColumn("processed_at", F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz"))


def history_rows(extracted: DataFrame, now: dt.datetime) -> DataFrame:
    """Extracted observations ready to append: usable rates, inverse, stamp."""
    rows = with_inverse(usable_rate(extracted))
    return stamp_processed(rows.select("date", "base", "currency", "rate", "inverse_rate"), now)


def extract(
    snapshots: DataFrame,
    targets: Iterable[str] | None = DEFAULT_TARGETS,
    target_lists: DataFrame | None = None,
) -> DataFrame:
    """Observations for fixed targets, for per-base target lists, or (``targets=None``) all quotes."""
    if target_lists is not None:
        return extract_listed(snapshots, target_lists)
    if targets is None:
        return extract_all_quotes(snapshots)
    return extract_targets(snapshots, targets)


def ingest_snapshots(
    spark: SparkSession,
    snapshots: DataFrame,
    history_table: str,
    quarantine_table: str | None = None,
    targets: Iterable[str] | None = DEFAULT_TARGETS,
    target_lists: DataFrame | None = None,
    now: dt.datetime | None = None,
    batch_id: str | None = None,
    series: DataFrame | None = None,
    default_base: str | None = None,
) -> DataFrame:
    """Extract, clean, stamp and append snapshots; returns the appended rows.

    With ``series`` (``base``, ``currency``) only rows of these are appended.
    With ``default_base`` a snapshot without a base gets that one, and one without
    a date gets the run's day. Invalid snapshots go to ``quarantine_table`` when given. The history is
    never deduplicated: ingesting the same snapshots again appends them again
    with a new ``processed_at``.
    """
    require_input(snapshots, ["snapshot_id", "date", "base", "payload"])
    now = run_clock(now)
    if default_base is not None:
        snapshots = label_missing(snapshots, now.date(), default_base)
    if quarantine_table is not None:
        append_batch(snapshot_quarantine(snapshots), quarantine_table,
                     batch_id=f"{batch_id}-q" if batch_id else None)
    extracted = extract(snapshots, targets, target_lists)
    if series is not None:
        extracted = extracted.join(series.select("base", "currency").distinct(), ["base", "currency"], "left_semi")
    rows = history_rows(extracted, now)
    batch = append_batch(rows, history_table, batch_id=batch_id)
    return read_batch(spark, batch, RATE_HISTORY)


def load_raw(
    spark: SparkSession,
    raw: DataFrame,
    history_table: str,
    quarantine_table: str | None = None,
    now: dt.datetime | None = None,
    replace: bool = False,
) -> DataFrame:
    """Clean raw observations, stamp and append (or, with ``replace``, overwrite)."""
    require_input(raw, ["date", "base", "currency", "rate"])
    now = run_clock(now)
    if quarantine_table is not None:
        append_batch(raw_quarantine(raw), quarantine_table)
    rows = stamp_processed(clean_rates(raw), now)
    batch = overwrite_table(rows, history_table) if replace else append_batch(rows, history_table)
    return read_batch(spark, batch, RATE_HISTORY)


def load_csv_backup(
    spark: SparkSession,
    path: str,
    history_table: str,
    quarantine_table: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Read a CSV backup folder with its declared schema, clean, stamp and append."""
    return load_raw(spark, read_csv_backup(spark, path), history_table, quarantine_table, now)


def replace_rates(
    spark: SparkSession,
    raw: DataFrame,
    history_table: str,
    quarantine_table: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Drop the history's content and reload it from raw observations."""
    load_raw(spark, raw, history_table, quarantine_table, now, replace=True)
    return read_batches(spark, history_table, RATE_HISTORY)
