"""Runnable jobs over a data folder.

Each job takes a session and the folder holding the input tables
(``rate_history.parquet``, ``rate_snapshots.parquet``, ``raw_rates.parquet``,
``target_lists.parquet``), reads what it needs with declared schemas and
returns a DataFrame. Jobs that write tables write them to a fresh folder under
the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlens.operators import clean as clean_ops
from fxlens.operators import extract as extract_ops
from fxlens.operators import history as history_ops
from fxlens.operators import holdings
from fxlens.operators import late as late_ops
from fxlens.operators import reports
from fxlens.operators.incremental import drop_context, with_row_context
from fxlens.operators.metrics import add_metrics, project_metrics
from fxlens.operators.series import CURRENCY_KEYS, SERIES_KEYS, keyed_rows
from fxlens.plans import ingest as ingest_plan
from fxlens.plans import refresh as refresh_plan
from fxlens.schemas import CLEAN_RATES, RAW_RATES, metrics_schema
from fxlens.session import new_work_dir
from fxlens.sources import files
from fxlens.sources.store import append_batch, overwrite_table, read_batches
from fxlens.sources.tables import read_rate_history, read_raw_rates, read_snapshots, read_target_lists

#: Currency of the single-currency reports.
REPORT_CURRENCY = "USD"

#: Inclusive date range of the range report.
RANGE_START = dt.date(2026, 10, 1)
RANGE_END = dt.date(2026, 12, 31)


def _history(spark: SparkSession, data_dir: str, keys=SERIES_KEYS) -> DataFrame:
    return keyed_rows(read_rate_history(spark, data_dir), keys)


def _metrics(spark: SparkSession, data_dir: str, keys=SERIES_KEYS) -> DataFrame:
    return project_metrics(add_metrics(_history(spark, data_dir, keys), keys), keys)


def _currency_metrics(spark: SparkSession, data_dir: str, currency: str = REPORT_CURRENCY) -> DataFrame:
    # Currency is a series key, so filtering first equals filtering the metrics
    # and lets the scan skip every other series.
    rows = reports.for_currency(_history(spark, data_dir), currency)
    return project_metrics(add_metrics(rows))


def _write_metrics(spark: SparkSession, metrics: DataFrame, keys, name: str) -> DataFrame:
    table = new_work_dir(spark, name)
    overwrite_table(metrics, table)
    return read_batches(spark, table, metrics_schema(keys))


# -- metrics -----------------------------------------------------------------

def analyze_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics for every row of every (base, currency) series, written as the metrics table."""
    return _write_metrics(spark, _metrics(spark, data_dir), SERIES_KEYS, "metrics")


def analyze_full_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per currency code alone, mixing bases, written as the metrics table."""
    metrics = _metrics(spark, data_dir, CURRENCY_KEYS)
    return _write_metrics(spark, metrics, CURRENCY_KEYS, "metrics-by-currency")


def analyze_full_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics over the keep-latest history: one row per series and day."""
    latest = history_ops.keep_latest(_history(spark, data_dir))
    return project_metrics(add_metrics(latest))


def rebuild_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a metrics table with the full recomputation over the history."""
    table = new_work_dir(spark, "metrics")
    return refresh_plan.rebuild_analysis(spark, read_rate_history(spark, data_dir), table)


# -- history quality -----------------------------------------------------------

def dedupe_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series and day, the latest load."""
    return history_ops.keep_latest(_history(spark, data_dir))


def duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series days held more than once, with load counts and the rate range."""
    return history_ops.duplicate_loads(_history(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows that arrived after their series had moved past their date."""
    return history_ops.late_rows(_history(spark, data_dir))


def rate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value a series day has had, with the load times between which it was current."""
    return history_ops.rate_versions(_history(spark, data_dir))


def rebase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keep-latest history restated as units of each currency for one US dollar."""
    return history_ops.rebase(history_ops.keep_latest(_history(spark, data_dir)))


def rebuild_after_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series days whose metrics differ between a rebuild and a table refreshed after each day of loading."""
    return late_ops.late_effects(read_rate_history(spark, data_dir))


# -- reports -------------------------------------------------------------------

def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days more than 1.5 standard deviations from the 7-row mean."""
    return reports.anomalies(_metrics(spark, data_dir), reports.THRESHOLD)


def anomalies_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies at the adjustable threshold's default of 2.0."""
    return reports.anomalies(_metrics(spark, data_dir), reports.CUSTOM_THRESHOLD)


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric row with a non-null anomaly flag."""
    return reports.flag_anomalies(_metrics(spark, data_dir))


def detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD's detail table by date, anomalies marked."""
    return reports.detail_table(_currency_metrics(spark, data_dir))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD's rate and moving mean by date."""
    return reports.trend_series(_currency_metrics(spark, data_dir))


def zscore_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD's z-score by date."""
    return reports.zscore_series(_currency_metrics(spark, data_dir))


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD's metric points with month/day labels."""
    return reports.date_labels(_currency_metrics(spark, data_dir))


def in_date_range(spark: SparkSession, data_dir: str, start: dt.date = RANGE_START,
                  end: dt.date = RANGE_END) -> DataFrame:
    """Metrics dated within the range, computed over the whole history.

    Frames only look back, so rows after ``end`` are never read, and rows
    before ``start`` are needed only as each series' last six: they come from
    a per-series top-k instead of windowing the whole history.
    """
    rows = _history(spark, data_dir).filter(F.col("date") <= F.lit(end))
    cutoff = F.date_sub(F.lit(start), 1)
    scored = drop_context(add_metrics(with_row_context(rows, cutoff)))
    return reports.in_date_range(project_metrics(scored), start, end)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per series: rows, date span, latest and extreme rates, anomalies."""
    return reports.series_summary(add_metrics(_history(spark, data_dir)))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, closing, extreme and mean rate per series and month of the keep-latest history."""
    return reports.monthly_summary(history_ops.keep_latest(_history(spark, data_dir)))


def currency_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each two currencies of a base move together from day to day."""
    return holdings.correlations(history_ops.keep_latest(_history(spark, data_dir)))


def list_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currencies of the metrics in order of first appearance.

    The metrics hold one row per keyed history row, so the keyed rows give the
    same codes and dates without computing the windows.
    """
    return reports.list_currencies(_history(spark, data_dir))


# -- extract and clean -----------------------------------------------------------

def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot's status and map from code to rate."""
    return extract_ops.parse_payload(read_snapshots(spark, data_dir))


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots ingest rejects, with the reason."""
    return extract_ops.snapshot_quarantine(read_snapshots(spark, data_dir))


def _quarantined_extract(spark: SparkSession, snapshots: DataFrame, extracted: DataFrame) -> DataFrame:
    append_batch(extract_ops.snapshot_quarantine(snapshots), new_work_dir(spark, "snapshot-quarantine"))
    return extracted


def extract_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observations for USD, JPY, EUR and GBP; invalid snapshots quarantined."""
    snaps = read_snapshots(spark, data_dir)
    return _quarantined_extract(spark, snaps, extract_ops.extract_targets(snaps))


def extract_target_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observations for each base's listed targets; invalid snapshots quarantined."""
    snaps = read_snapshots(spark, data_dir)
    listed = extract_ops.extract_listed(snaps, read_target_lists(spark, data_dir))
    return _quarantined_extract(spark, snaps, listed)


def extract_all_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observations for every quoted code; invalid snapshots quarantined."""
    snaps = read_snapshots(spark, data_dir)
    return _quarantined_extract(spark, snaps, extract_ops.extract_all_quotes(snaps))


def extract_snapshots_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default extract that fails on the first invalid snapshot or unreadable rate."""
    return extract_ops.extract_targets(read_snapshots(spark, data_dir), strict=True)


def clean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rates with inverse; unreadable rows quarantined."""
    raw = read_raw_rates(spark, data_dir)
    append_batch(clean_ops.raw_quarantine(raw), new_work_dir(spark, "raw-quarantine"))
    return clean_ops.clean_rates(raw)


def raw_rates_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows cleaning drops, with the reason."""
    return clean_ops.raw_quarantine(read_raw_rates(spark, data_dir))


def clean_rates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning that fails on the first unreadable rate or date."""
    return clean_ops.clean_rates_strict(read_raw_rates(spark, data_dir))


# -- ingest ----------------------------------------------------------------------

def _ingest(spark: SparkSession, data_dir: str, targets=extract_ops.DEFAULT_TARGETS, listed: bool = False):
    snaps = read_snapshots(spark, data_dir)
    lists = read_target_lists(spark, data_dir) if listed else None
    return ingest_plan.ingest_snapshots(
        spark, snaps, new_work_dir(spark, "history"), new_work_dir(spark, "snapshot-quarantine"),
        targets=targets, target_lists=lists,
    )


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the default targets of all snapshots to a new history table."""
    return _ingest(spark, data_dir)


def ingest_target_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each base's listed targets to a new history table."""
    return _ingest(spark, data_dir, listed=True)


def ingest_all_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every quoted code to a new history table."""
    return _ingest(spark, data_dir, targets=None)


def replace_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a history table with the cleaned raw observations."""
    return ingest_plan.replace_rates(
        spark, read_raw_rates(spark, data_dir), new_work_dir(spark, "history"),
        new_work_dir(spark, "raw-quarantine"),
    )


# -- hand-offs -------------------------------------------------------------------

def csv_backup_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw observations as a CSV backup folder and read it back."""
    path = new_work_dir(spark, "csv-backup")
    files.write_csv_backup(read_raw_rates(spark, data_dir), path)
    return files.read_csv_backup(spark, path, RAW_RATES)


def json_handoff_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand cleaned observations over as JSON Lines and read them back."""
    path = new_work_dir(spark, "json-handoff")
    files.write_json_lines(clean_ops.clean_rates(read_raw_rates(spark, data_dir)), path)
    return files.read_json_lines(spark, path, CLEAN_RATES)
