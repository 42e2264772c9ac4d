"""Late rows in a metrics table: found, listed and repaired, against real daily refreshes.

All rates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fxlens.operators import late
from fxlens.operators.drift import differs
from fxlens.plans import repair
from fxlens.plans.refresh import full_metrics, refresh_metrics, refresh_table
from fxlens.schemas import METRICS, RATE_HISTORY
from fxlens.session import new_work_dir
from fxlens.sources.store import append_batch, compact_table, read_batches
from tests.conftest import assert_same_rows, rows_of_spark

FIRST = dt.date(2025, 12, 20)


@pytest.fixture(scope="module")
def rows():
    """Three series loaded on six days, with late days, reloads, exact copies, and rows that have no load time."""
    draw = random.Random(8)
    found = []
    for base, currency in (("TWD", "USD"), ("TWD", "usd"), ("EUR", "USD")):
        for k in range(24):
            arrives = min(5, k // 4 + (draw.randint(0, 3) if draw.random() < 0.3 else 0))
            rate = draw.choice([1.5, 1.5, 2.0, None, float("nan")]) if draw.random() < 0.3 else round(1 + draw.random(), 3)
            stamp = dt.datetime(2026, 1, 1 + arrives, 6 + draw.randint(0, 1)) if arrives else None
            row = (FIRST + dt.timedelta(days=k), base, currency, rate, None, stamp)
            found += [row] * draw.choice([1, 1, 1, 2])
            if draw.random() < 0.2:
                found.append((*row[:3], draw.choice([rate, 1.9]), None, dt.datetime(2026, 1, 6, 9)))
    return found


def by_load_day(rows):
    days = sorted({r[5].date() if r[5] else dt.date.min for r in rows})
    return [[r for r in rows if (r[5].date() if r[5] else dt.date.min) == day] for day in days]


@pytest.fixture(scope="module")
def refreshed(spark, rows):
    """History and metrics tables after one refresh for each day of loading."""
    history, metrics = new_work_dir(spark, "history"), new_work_dir(spark, "metrics")
    for load in by_load_day(rows):
        append_batch(spark.createDataFrame(load, RATE_HISTORY), history)
        refresh_metrics(spark, read_batches(spark, history, RATE_HISTORY), metrics, lookback="rows")
    return history, metrics


def affected_rows(spark, rows):
    """Places in series order of skipped rows, and of rows with a later loaded one in their frame."""
    day = lambda r: r[5].date() if r[5] else dt.date.min
    order = lambda r: (r[0], r[5] or dt.datetime.min, r[3] is not None, r[3] != r[3], r[3] or 0)
    found = []
    for series in sorted({r[1:3] for r in rows}):
        own = sorted((r for r in rows if r[1:3] == series), key=order)
        for k, r in enumerate(own):
            skipped = any(day(o) < day(r) and o[0] >= r[0] for o in own)
            if skipped or any(day(o) > day(r) for o in own[max(0, k - 6) : k]):
                found.append((*series, r[0], r[3]))
    return found


def test_one_pass_gives_the_table_that_daily_refreshes_leave(spark, rows, refreshed):
    computed = late.refreshed_table(spark.createDataFrame(rows, RATE_HISTORY).repartition(4))
    assert_same_rows(rows_of_spark(computed), rows_of_spark(read_batches(spark, refreshed[1], METRICS)))


@pytest.mark.parametrize("rows_per_task", [None, 5])
def test_repair_equals_a_full_run_and_returns_what_changed(spark, rows, refreshed, rows_per_task):
    history, metrics = refreshed[0], new_work_dir(spark, "metrics")
    repair.write_by_year(read_batches(spark, refreshed[1], METRICS), metrics)
    changed = repair.repair_metrics(spark, history, metrics, rows_per_task=rows_per_task)
    full = rows_of_spark(full_metrics(spark.createDataFrame(rows, RATE_HISTORY)))
    assert_same_rows(rows_of_spark(read_batches(spark, metrics, METRICS)), full)
    assert_same_rows(rows_of_spark(changed.select("base", "currency", "date", "rate")),
                     [tuple("nan" if v != v else v for v in r) for r in affected_rows(spark, rows)])
    assert repair.repair_metrics(spark, history, metrics).isEmpty()
    assert refresh_table(spark, history, metrics) == []


def test_next_repair_looks_at_new_batches_alone(spark, rows):
    history, metrics = new_work_dir(spark, "history"), new_work_dir(spark, "metrics")
    *early, last = by_load_day(rows)
    for load in early:
        append_batch(spark.createDataFrame(load, RATE_HISTORY), history)
        refresh_table(spark, history, metrics)
    repair.repair_metrics(spark, history, metrics)
    compact_table(spark, history, RATE_HISTORY)
    append_batch(spark.createDataFrame(last, RATE_HISTORY), history)
    # Rows after the marks are the refresh's, before or after the repair.
    repair.repair_metrics(spark, history, metrics)
    refresh_metrics(spark, read_batches(spark, history, RATE_HISTORY), metrics, lookback="rows")
    assert repair.repair_metrics(spark, history, metrics).isEmpty()
    assert_same_rows(rows_of_spark(read_batches(spark, metrics, METRICS)), rows_of_spark(full_metrics(spark.createDataFrame(rows, RATE_HISTORY))))


def test_failed_repair_keeps_the_table(spark, refreshed, monkeypatch):
    metrics = new_work_dir(spark, "metrics")
    append_batch(read_batches(spark, refreshed[1], METRICS), metrics)

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped before the replacement")

    monkeypatch.setattr(repair, "replace_batches", stop)
    with pytest.raises(RuntimeError, match="stopped before"):
        repair.repair_metrics(spark, refreshed[0], metrics)
    assert_same_rows(rows_of_spark(read_batches(spark, metrics, METRICS)), rows_of_spark(read_batches(spark, refreshed[1], METRICS)))


@pytest.mark.parametrize("rows_per_task", [None, 5])
def test_late_effects_count_what_the_tables_disagree_on(spark, rows, rows_per_task):
    history = spark.createDataFrame(rows, RATE_HISTORY)
    got = late.late_effects(history.repartition(3), rows_per_task=rows_per_task)
    full, table = full_metrics(history), late.refreshed_table(history)
    day = ["base", "currency", "date"]
    missing = full.groupBy(day).count().join(table.groupBy(day).agg(F.count("*").alias("n")), day, "left").fillna(0)
    skipped = missing.select(*day, (F.col("count") - F.col("n")).alias("n")).where("n > 0")
    assert_same_rows(rows_of_spark(got.where("n_skipped > 0").select(*day, "n_skipped")), rows_of_spark(skipped))
    # Where each table has one row for the day, the averages are theirs.
    single = missing.where("count = 1 AND n = 1").select(day).join(full, day).join(table.withColumnsRenamed({c: f"t_{c}" for c in table.columns[3:]}), day)
    other = single.where(differs(F.col("moving_avg_7d"), F.col("t_moving_avg_7d")) | differs(F.col("volatility_7d"), F.col("t_volatility_7d"))
                         | differs(F.col("prev_rate"), F.col("t_prev_rate")))
    expected = other.select(*day, F.lit(1), "moving_avg_7d", "t_moving_avg_7d", "volatility_7d", "t_volatility_7d")
    alone = got.join(missing.where("count = 1 AND n = 1").select(day), day).select(*day, "n_changed", "full_avg", "table_avg", "full_vol", "table_vol")
    assert other.count() > 0
    assert_same_rows(rows_of_spark(alone), rows_of_spark(expected))


@pytest.mark.parametrize("rows_per_task", [None, 5])
def test_undone_loads_leave_what_a_full_run_gives(spark, rows, rows_per_task):
    history, metrics = new_work_dir(spark, "history"), new_work_dir(spark, "metrics")
    rows = [*rows, (FIRST, "CHF", "USD", 1.0, None, dt.datetime(2026, 1, 3, 5)), (FIRST, "CHF", None, 1.0, None, dt.datetime(2026, 1, 3, 5))]
    for load in by_load_day(rows):
        append_batch(spark.createDataFrame(load, RATE_HISTORY), history)
    repair.write_by_year(full_metrics(spark.createDataFrame(rows, RATE_HISTORY)), metrics)
    days = dt.date(2026, 1, 3), dt.date(2026, 1, 4)
    faulty = lambda r: r[5] is not None and days[0] <= r[5].date() <= days[1]
    order = lambda r: (r[0], r[5] or dt.datetime.min, r[3] is not None, r[3] != r[3], r[3] or 0)
    expected = []
    for series in sorted({r[1:3] for r in rows if r[2]}):
        own = sorted((r for r in rows if r[1:3] == series), key=order)
        expected += [(*series, r[0], r[3]) for k, r in enumerate(own) if not faulty(r) and any(map(faulty, own[max(0, k - 6) : k]))]
    got = repair.undo_loads(spark, history, metrics, *days, rows_per_task=rows_per_task)
    assert_same_rows(rows_of_spark(got.select("base", "currency", "date", "rate")), [tuple("nan" if v != v else v for v in r) for r in expected])
    left = spark.createDataFrame([r for r in rows if not faulty(r)], RATE_HISTORY)
    assert_same_rows(rows_of_spark(read_batches(spark, history, RATE_HISTORY)), rows_of_spark(left))
    assert_same_rows(rows_of_spark(read_batches(spark, metrics, METRICS)), rows_of_spark(full_metrics(left)))
    assert repair.undo_loads(spark, history, metrics, *days).isEmpty()
    assert refresh_table(spark, history, metrics) == []


def test_few_rows_of_a_load_day_are_carried_to_later_ones(spark):
    loads = [(FIRST + dt.timedelta(days=k), "TWD", "USD", 1.0 + k, None, dt.datetime(2026, 1, 1 + k // 40)) for k in range(120)]
    history = spark.createDataFrame(loads, RATE_HISTORY).withColumn(late._DAY, late.load_day())
    known = late._known_before(history, ["base", "currency"], 7).groupBy(late._DAY).agg(F.sort_array(F.collect_list("rate"))).collect()
    assert {r[0].day: r[1] for r in known} == {2: [float(k) for k in range(35, 41)], 3: [float(k) for k in range(75, 81)]}
