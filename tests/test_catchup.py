"""Filling missed days and labelling bare snapshots.

All snapshots and rates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from fxlens.plans.catchup import catch_up
from fxlens.plans.ingest import ingest_snapshots
from fxlens.plans.refresh import full_metrics, refresh_table
from fxlens.schemas import METRICS, RATE_HISTORY, RATE_SNAPSHOTS, SNAPSHOT_QUARANTINE
from fxlens.session import new_work_dir
from fxlens.sources.store import append_batch, read_batches
from tests.conftest import assert_same_rows, rows_of_spark

DAY = dt.date(2026, 5, 1)
NOW = dt.datetime(2026, 6, 1, 7, 30)


def day(k: int) -> dt.date:
    return DAY + dt.timedelta(days=k)


def payload(**rates) -> str:
    return json.dumps({"result": "success", "rates": rates})


def test_missed_days_are_filled_once(spark):
    # TWD lacks days 3, 4, 9 and 10; EUR starts on day 5 and lacks day 7.
    loaded = [(day(k), "TWD", c, 1 + k / 10, None, dt.datetime(2026, 5, 1, 9) + dt.timedelta(days=k))
              for k in range(14) if k not in (3, 4, 9, 10) for c in ("USD", "JPY")]
    loaded += [(day(k), "EUR", "USD", 2.0, None, NOW.replace(hour=1)) for k in (5, 6, 8, 9)]
    snapshots = [(1, day(3), "TWD", payload(USD=3.5, JPY=4.5, ZAR=9, TWD=1)), (2, day(4), "TWD", "broken"),
                 (3, day(9), "TWD", payload(USD=3.9)), (3, day(9), "TWD", payload(USD=3.9)), (4, day(2), "TWD", payload(USD=8)),
                 (5, day(20), "TWD", payload(USD=8)), (6, day(7), "EUR", payload(USD=7, JPY=1)), (7, day(3), "EUR", payload(USD=7)),
                 (8, day(3), "GBP", payload(USD=7))]
    landed = spark.createDataFrame([(i, d, b, NOW, p) for i, d, b, p in snapshots], RATE_SNAPSHOTS)
    history, metrics, rejected = (new_work_dir(spark, name) for name in ("history", "metrics", "quarantine"))
    append_batch(spark.createDataFrame(loaded, RATE_HISTORY), history)
    refresh_table(spark, history, metrics)

    got = rows_of_spark(catch_up(spark, landed, history, metrics, rejected, NOW))
    rates = [(day(3), "TWD", "USD", 3.5), (day(3), "TWD", "JPY", 4.5), (day(9), "TWD", "USD", 3.9), (day(9), "TWD", "USD", 3.9),
             (day(7), "EUR", "USD", 7.0)]
    assert_same_rows(got, [(*r, round(1 / r[3], 6), NOW) for r in rates])
    assert [r["reason"] for r in read_batches(spark, rejected, SNAPSHOT_QUARANTINE).collect()] == ["not_json"]
    longer = read_batches(spark, history, RATE_HISTORY)
    assert longer.count() == len(loaded) + len(rates)
    assert_same_rows(rows_of_spark(read_batches(spark, metrics, METRICS)), rows_of_spark(full_metrics(longer)))
    assert catch_up(spark, landed, history, metrics, rejected, NOW).isEmpty()


def test_bare_snapshots_get_the_runs_day_and_the_default_base(spark):
    rows = [(1, None, None, NOW, payload(USD=2)), (2, None, "EUR", NOW, payload(USD=4)), (3, day(0), None, NOW, payload(USD=5))]
    got = ingest_snapshots(spark, spark.createDataFrame(rows, RATE_SNAPSHOTS), new_work_dir(spark, "history"), now=NOW, default_base="TWD")
    assert_same_rows(rows_of_spark(got), [(NOW.date(), "TWD", "USD", 2.0, 0.5, NOW), (NOW.date(), "EUR", "USD", 4.0, 0.25, NOW),
                                          (day(0), "TWD", "USD", 5.0, 0.2, NOW)])
