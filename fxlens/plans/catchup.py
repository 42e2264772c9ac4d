"""Filling days that the daily job missed, from snapshots that did land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlens.plans.ingest import ingest_snapshots
from fxlens.plans.repair import repair_metrics
from fxlens.schemas import RATE_HISTORY
from fxlens.sources.store import read_batches


def missed_snapshots(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Snapshots of days between a base's first and last day in the history on which it has no row at all."""
    days = history.select("base", "date").distinct()
    spans = days.groupBy("base").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    inside = (F.col("date") > F.col("_first")) & (F.col("date") < F.col("_last"))
    return snapshots.join(spans, "base").filter(inside).join(days, ["base", "date"], "left_anti").select(*snapshots.columns)


def catch_up(
    spark: SparkSession,
    snapshots: DataFrame,
    history_table: str,
    metrics_table: str,
    quarantine_table: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Append the rates of missed days to the history and bring the metrics up to date; returns the appended rows.

    Only series that the history already holds are filled. All valid snapshots of
    a missed day count, copies included; invalid ones go to the quarantine. A day
    without a valid snapshot stays missing. The metrics table must be refreshed up
    to the history's last day; it gains the filled days, and the rows after them
    get new frames. A second run finds nothing to append. A run that was stopped
    after its append leaves the metrics to the next repair or catch-up.
    """
    history = read_batches(spark, history_table, RATE_HISTORY)
    missed = missed_snapshots(snapshots, history)
    appended = ingest_snapshots(spark, missed, history_table, quarantine_table, targets=None, now=now, series=history)
    repair_metrics(spark, history_table, metrics_table, daily=False)
    return appended
