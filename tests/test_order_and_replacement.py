"""Row order of the reports, and jobs that replace what a table or backup held.

All rates and snapshots are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fxlens import jobs
from fxlens.operators import reports
from fxlens.plans import ingest, refresh
from fxlens.schemas import METRICS, RATE_HISTORY, RATE_SNAPSHOTS, RAW_RATES, SNAPSHOT_QUARANTINE
from fxlens.session import new_work_dir
from fxlens.sources import files
from fxlens.sources.store import append_batch, read_batches
from tests.conftest import assert_same_rows, rows_of_spark

DAY = dt.date(2026, 7, 1)
NOW = dt.datetime(2026, 7, 20, 8)


def history(spark, rates, currency="USD", loaded=NOW):
    rows = [(DAY + dt.timedelta(days=k), "TWD", currency, float(rate), None, loaded) for k, rate in rates]
    return spark.createDataFrame(rows, RATE_HISTORY)


@pytest.mark.parametrize("report", [reports.trend_series, reports.zscore_series, reports.detail_table, reports.by_date])
def test_reports_come_by_date(spark, report):
    metrics = refresh.full_metrics(history(spark, [(k * 7 % 40, k) for k in range(40)])).repartition(6, "rate")
    shuffled = [r["date"] for r in metrics.collect()]
    dates = [r["date"] for r in report(metrics).collect()]
    assert shuffled != sorted(shuffled)
    assert dates == sorted(shuffled)


@pytest.mark.parametrize("job", [jobs.trend_series, jobs.zscore_series, jobs.detail_table])
def test_report_jobs_come_by_date(spark, medium_dir, job):
    dates = [r["date"] for r in job(spark, medium_dir).collect()]
    assert len(dates) > 1000 and dates == sorted(dates)


def test_a_backup_replaces_the_last_one(spark):
    path = new_work_dir(spark, "csv-backup")
    old, new = ([(f"2026-07-0{k}", "TWD", "USD", rate)] for k, rate in ((1, "1.5"), (2, " 2,5 ")))
    for rows in (old, new):
        files.write_csv_backup(spark.createDataFrame(rows, RAW_RATES), path)
    assert rows_of_spark(files.read_csv_backup(spark, path)) == new


def test_replaced_rates_leave_none_of_the_old(spark):
    table = new_work_dir(spark, "history")
    append_batch(history(spark, [(0, 9), (1, 9)]), table)
    raw = spark.createDataFrame([("2026-07-05", "TWD", "USD", "4")], RAW_RATES)
    expected = [(dt.date(2026, 7, 5), "TWD", "USD", 4.0, 0.25, NOW)]
    assert rows_of_spark(ingest.replace_rates(spark, raw, table, now=NOW)) == expected
    assert rows_of_spark(read_batches(spark, table, RATE_HISTORY)) == expected


def test_rebuilt_metrics_leave_none_of_the_old(spark):
    table = new_work_dir(spark, "metrics")
    append_batch(refresh.full_metrics(history(spark, [(k, 5) for k in range(9)], "JPY")), table)
    rows = history(spark, [(0, 1), (1, 2), (2, 4)])
    rebuilt = refresh.rebuild_analysis(spark, rows, table)
    assert_same_rows(rows_of_spark(rebuilt), rows_of_spark(refresh.full_metrics(rows)))


def test_daily_run_appends_the_days_metrics_and_rejects_once(spark):
    past = history(spark, [(k, rate) for k, rate in enumerate([1, 2, 3, 4, 5, 6, 7])], loaded=NOW - dt.timedelta(days=3))
    rates, metrics, rejected = (new_work_dir(spark, name) for name in ("history", "metrics", "quarantine"))
    append_batch(past, rates)
    refresh.refresh_table(spark, rates, metrics)
    today = DAY + dt.timedelta(days=7)
    landed = [(1, today, json.dumps({"result": "success", "rates": {"USD": 14}})), (2, today, json.dumps({"result": "error"})),
              (3, DAY, json.dumps({"result": "success", "rates": {"USD": 99}}))]
    snapshots = spark.createDataFrame([(i, d, "TWD", NOW, p) for i, d, p in landed], RATE_SNAPSHOTS)
    got = refresh.run_daily(spark, snapshots, rates, metrics, rejected, day=today, now=NOW)
    frame = [2, 3, 4, 5, 6, 7, 14]
    mean = sum(frame) / 7
    deviation = (sum((x - mean) ** 2 for x in frame) / 6) ** 0.5
    assert_same_rows(rows_of_spark(got), [("TWD", "USD", today, 14.0, 7.0, 100.0, mean, deviation, (14 - mean) / deviation)])
    assert [(r["snapshot_id"], r["reason"]) for r in read_batches(spark, rejected, SNAPSHOT_QUARANTINE).collect()] == [(2, "bad_status")]
    assert read_batches(spark, metrics, METRICS).count() == 8
