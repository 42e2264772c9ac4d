"""The segmented plan for series too long for one task gives the same metrics.

A small ``rows_per_task`` forces every series of the tables through the
segmented plan, where each date segment carries the rows before it as context.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import pytest
from pyspark.sql import functions as F

from fxlens import expected as sql
from fxlens.operators import metrics
from fxlens.operators.metrics import add_metrics, hot_series, project_metrics
from fxlens.operators.incremental import incremental_metrics
from fxlens.operators.series import CURRENCY_KEYS, SERIES_KEYS, keyed_rows
from fxlens.session import written
from fxlens.sources.tables import read_rate_history
from tests.conftest import assert_same_rows, duck_over, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("rows_per_task", [3, 40])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_segmented_metrics_match_sql(spark, request, which, rows_per_task):
    data_dir = request.getfixturevalue(which)
    rows = keyed_rows(read_rate_history(spark, data_dir))
    assert hot_series(rows, SERIES_KEYS, rows_per_task).count() > 0
    result = project_metrics(add_metrics(rows, SERIES_KEYS, rows_per_task=rows_per_task))
    expected = rows_of_duck(duck_over(data_dir), sql.FULL_METRICS, result.columns)
    assert_same_rows(rows_of_spark(result), expected)


def test_segmented_metrics_by_currency_match_sql(spark, medium_dir):
    rows = keyed_rows(read_rate_history(spark, medium_dir), CURRENCY_KEYS)
    result = project_metrics(add_metrics(rows, CURRENCY_KEYS, rows_per_task=25), CURRENCY_KEYS)
    expected = rows_of_duck(duck_over(medium_dir), sql.FULL_METRICS_BY_CURRENCY, result.columns)
    assert_same_rows(rows_of_spark(result), expected)


def test_hot_day_of_copies_is_spread_and_exact(spark, monkeypatch):
    """One day of one series holds most rows, as exact copies and as reloads.

    The rows are made up for the test: a short run of days, then 300 copies of
    one day's row (half from one load, half from later loads with another
    rate), then more days. Segmenting must split that day and still give the
    metrics of the plain plan.
    """
    import datetime as dt

    loaded = dt.datetime(2024, 1, 10, 8, 0)
    rows = []
    for d in range(1, 9):
        rows.append(("TWD", "USD", dt.date(2024, 1, d), 0.031 + d * 1e-4, loaded))
    for i in range(150):
        rows.append(("TWD", "USD", dt.date(2024, 1, 9), 0.0325, loaded))
    for i in range(150):
        rows.append(("TWD", "USD", dt.date(2024, 1, 9), 0.0327 + (i % 3) * 1e-4, loaded + dt.timedelta(hours=i)))
    for d in range(10, 16):
        rows.append(("TWD", "USD", dt.date(2024, 1, d), 0.030 + d * 1e-4, None))
    rows.append(("TWD", "JPY", dt.date(2024, 1, 9), 4.6, loaded))
    history = spark.createDataFrame(
        rows, "base string, currency string, date date, rate double, processed_at timestamp"
    )
    parts = []
    monkeypatch.setattr(metrics, "written", lambda df, name: parts.append(written(df, name)) or parts[-1])
    segmented = project_metrics(add_metrics(history, SERIES_KEYS, rows_per_task=10))
    assert parts[0].groupBy("_fx_seg").count().agg({"count": "max"}).first()[0] <= 30
    plain = project_metrics(add_metrics(history, SERIES_KEYS, rows_per_task=None))
    assert_same_rows(rows_of_spark(segmented), rows_of_spark(plain))


@pytest.mark.parametrize("lookback", ["days", "rows"])
def test_long_series_is_exact_in_incremental_runs(spark, lookback):
    """400,000 made-up rows of one series, far more than a range sample holds, cut into 20 segments."""
    n = 400_000
    history = spark.range(n).selectExpr(
        "'TWD' AS base", "'USD' AS currency", "date_add(date'2000-01-03', int(id / 50)) AS date",
        "0.03 + (id * 7919 % 1000) / 1e5 AS rate", "timestamp_seconds(946857600 + id) AS processed_at")
    marks = spark.sql("SELECT 'TWD' AS base, 'USD' AS currency, date'2001-01-01' AS last_date")
    short, whole = (
        incremental_metrics(history, marks, lookback=lookback, rows_per_task=k).select("processed_at", *metrics.METRIC_NAMES) for k in (n // 20, None)
    )
    assert short.count() == whole.count() > 300_000
    near = [F.abs(F.col(f"s.{c}") - F.col(f"w.{c}")) > 1e-9 for c in ("prev_rate", "moving_avg_7d", "volatility_7d")]
    other = [F.col(f"s.{c}").isNull() != F.col(f"w.{c}").isNull() for c in ("prev_rate", "moving_avg_7d", "volatility_7d")]
    assert short.alias("s").join(whole.alias("w"), "processed_at").filter(reduce(or_, near + other)).count() == 0
