"""Table creation, SQL views and date normalising, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from fxlens.functions.dates import normalize_date
from fxlens.plans.ingest import load_raw
from fxlens.plans.refresh import refresh_metrics
from fxlens.schemas import METRICS, RATE_HISTORY, RAW_RATES
from fxlens.session import new_work_dir
from fxlens.sources.catalog import METRICS_VIEW, HISTORY_VIEW, create_tables, register_views
from fxlens.sources.store import read_batches


def _raw(spark):
    # Observations made up for the test; one has an unreadable rate.
    rows = [("2026-12-0%d" % d, "TWD", "USD", str(0.031 + d / 1000)) for d in range(1, 10)]
    rows.append(("2026-12-10", "TWD", "USD", "N/A"))
    return spark.createDataFrame([Row(date=a, base=b, currency=c, rate=r) for a, b, c, r in rows], RAW_RATES)


def test_tables_create_once_and_read_empty(spark):
    history, metrics = new_work_dir(spark, "history"), new_work_dir(spark, "metrics")
    create_tables(spark, history, metrics)
    create_tables(spark, history, metrics)
    register_views(spark, history, metrics)
    assert spark.sql(f"SELECT count(*) AS n FROM {HISTORY_VIEW}").first().n == 0
    assert spark.table(METRICS_VIEW).columns[:3] == ["base", "currency", "date"]
    assert read_batches(spark, history, RATE_HISTORY).count() == 0


def test_views_show_appended_rows_after_registering_again(spark):
    history, metrics = new_work_dir(spark, "history"), new_work_dir(spark, "metrics")
    create_tables(spark, history, metrics)
    load_raw(spark, _raw(spark), history)
    refresh_metrics(spark, read_batches(spark, history, RATE_HISTORY), metrics)
    register_views(spark, history, metrics)
    assert spark.sql(f"SELECT count(*) AS n FROM {HISTORY_VIEW}").first().n == 9
    assert spark.sql(f"SELECT count(*) AS n FROM {METRICS_VIEW} WHERE prev_rate IS NOT NULL").first().n == 8
    # A second refresh over the same history adds nothing.
    assert refresh_metrics(spark, read_batches(spark, history, RATE_HISTORY), metrics) == []


def test_normalize_date_accepts_dates_timestamps_and_day_text(spark):
    day = dt.date(2026, 12, 1)
    as_date = spark.createDataFrame([Row(date=day)])
    assert normalize_date(as_date) is as_date
    as_ts = spark.createDataFrame([Row(date=dt.datetime(2026, 12, 1, 23, 59))])
    assert normalize_date(as_ts).first().date == day
    as_text = spark.createDataFrame([Row(date="2026-12-01"), Row(date=None)], "date string")
    assert [r.date for r in normalize_date(as_text).collect()] == [day, None]


def test_normalize_date_fails_on_text_that_is_not_a_day(spark):
    bad = spark.createDataFrame([Row(date="2026-02-30")])
    with pytest.raises(Exception, match="not a yyyy-MM-dd day"):
        normalize_date(bad).collect()
    with pytest.raises(TypeError):
        normalize_date(spark.createDataFrame([Row(date=1)]))


def test_saved_marks_equal_marks_of_every_row(spark):
    from pyspark.sql import functions as F

    from fxlens.sources.marks import load_marks
    from fxlens.sources.store import overwrite_table

    history, metrics = new_work_dir(spark, "history"), new_work_dir(spark, "metrics")
    load_raw(spark, _raw(spark).filter(F.col("date") <= "2026-12-05"), history)
    refresh_metrics(spark, read_batches(spark, history, RATE_HISTORY), metrics)
    load_raw(spark, _raw(spark).filter(F.col("date") > "2026-12-05"), history)
    refresh_metrics(spark, read_batches(spark, history, RATE_HISTORY), metrics)
    marks, covered = load_marks(spark, metrics, ("base", "currency"))
    assert [(r.base, r.currency, r.last_date) for r in marks.collect()] == [("TWD", "USD", dt.date(2026, 12, 9))]
    assert len(covered) == 2
    kept = read_batches(spark, metrics, METRICS).filter(F.col("date") <= "2026-12-03").checkpoint(eager=True)
    overwrite_table(kept, metrics)
    marks, _ = load_marks(spark, metrics, ("base", "currency"))
    assert [r.last_date for r in marks.collect()] == [dt.date(2026, 12, 3)]


def test_table_refresh_reading_only_changes_equals_full_refresh(spark):
    from fxlens.plans.refresh import refresh_table

    # Day loads made up for the test: gaps, a late row, a series that starts
    # later, a row without a currency and a load holding only a late row.
    loads = [
        [("2026-12-0%d" % d, "USD", 0.031 + d / 1000) for d in range(1, 6)]
        + [("2026-12-0%d" % d, "JPY", 4.8 + d / 10) for d in range(1, 4)],
        [("2026-12-0%d" % d, "USD", 0.03 + d / 500) for d in range(6, 9)]
        + [("2026-12-02", "JPY", 5.5), ("2026-12-07", "EUR", 0.029), ("2026-12-07", None, 1.0)],
        [("2026-12-10", "JPY", 4.9), ("2026-12-12", "JPY", 5.9), ("2026-12-09", "USD", 0.05)],
        [("2026-12-01", "USD", 0.04)],
        [("2026-12-2%d" % d, "EUR", 0.028 + d / 1000) for d in range(0, 9)],
    ]
    history = new_work_dir(spark, "history")
    fast, full = new_work_dir(spark, "metrics"), new_work_dir(spark, "metrics")
    for load in loads:
        raw = spark.createDataFrame(
            [Row(date=d, base="TWD", currency=c, rate=str(r)) for d, c, r in load], RAW_RATES
        )
        load_raw(spark, raw, history)
        refresh_table(spark, history, fast)
        refresh_metrics(spark, read_batches(spark, history, RATE_HISTORY), full)
        got = read_batches(spark, fast, METRICS)
        want = read_batches(spark, full, METRICS)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert refresh_table(spark, history, fast) == []
