"""Replacing and merging the batches of a stored table.

All rates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fxlens.plans.refresh import refresh_table
from fxlens.schemas import METRICS, RATE_HISTORY
from fxlens.session import new_work_dir
from fxlens.sources import store
from tests.conftest import assert_same_rows, rows_of_spark

DAY = dt.date(2026, 3, 1)


def loads(spark, first: int, last: int, base: str = "TWD"):
    """One row a day, with odd values among them, all loaded at noon of their day."""
    odd = {3: None, 4: math.nan, 5: -0.0}
    rows = [(DAY + dt.timedelta(days=k), base, "usd " if k % 7 == 0 else "USD", odd.get(k, 1 + k / 10), None,
             dt.datetime(2026, 3, 1, 12, 0, 0, 1) + dt.timedelta(days=k)) for k in range(first, last)]
    return spark.createDataFrame(rows, RATE_HISTORY)


@pytest.fixture
def table(spark):
    path = new_work_dir(spark, "store-test")
    for k in range(0, 40, 8):
        store.append_batch(loads(spark, k, k + 8), path)
    return path


def content(spark, path, schema=RATE_HISTORY):
    return rows_of_spark(store.read_batches(spark, path, schema))


def files(spark, path):
    return len(store.read_batches(spark, path, RATE_HISTORY).inputFiles())


def test_compaction_keeps_rows_and_leaves_fewer_files(spark, table):
    before, count = content(spark, table), files(spark, table)
    reader = store.read_batches(spark, table, RATE_HISTORY)
    assert store.compact_table(spark, table, RATE_HISTORY)
    assert files(spark, table) < count
    assert_same_rows(content(spark, table), before)
    assert_same_rows(rows_of_spark(reader), before)
    assert store.compact_table(spark, table, RATE_HISTORY) == []
    store.append_batch(loads(spark, 40, 42), table)
    assert_same_rows(content(spark, table), before + rows_of_spark(loads(spark, 40, 42)))
    assert len(store.retired_batches(spark, table)) == 5


def test_refresh_after_compaction_reads_new_batches_alone(spark, table):
    plain, merged = new_work_dir(spark, "metrics"), new_work_dir(spark, "metrics")
    refresh_table(spark, table, plain)
    refresh_table(spark, table, merged)
    store.append_batch(loads(spark, 40, 50), table)
    refresh_table(spark, table, plain)
    store.compact_table(spark, table, RATE_HISTORY)
    assert store.known_batches(spark, table, []) == set()
    refresh_table(spark, table, merged)
    store.compact_table(spark, merged, METRICS)
    assert_same_rows(content(spark, merged, METRICS), content(spark, plain, METRICS))
    assert refresh_table(spark, table, merged) == []


def test_known_batches_follow_merges_but_not_overwrites(spark, table):
    seen = [b.rsplit("/", 1)[-1] for b in store.list_batches(spark, table)]
    store.compact_table(spark, table, RATE_HISTORY)
    store.append_batch(loads(spark, 40, 41), table)
    assert len(store.known_batches(spark, table, seen)) == 1
    store.compact_table(spark, table, RATE_HISTORY)
    assert store.known_batches(spark, table, seen) == set()
    store.overwrite_table(loads(spark, 0, 3), table)
    assert store.known_batches(spark, table, seen) is None


def test_failed_overwrite_keeps_the_old_content(spark, table):
    before = content(spark, table)
    broken = loads(spark, 0, 3).withColumn("base", F.raise_error(F.lit("broken on purpose")).cast("string"))
    with pytest.raises(Exception, match="broken on purpose"):
        store.overwrite_table(broken, table)
    assert_same_rows(content(spark, table), before)
    store.overwrite_table(loads(spark, 0, 3), table)
    assert_same_rows(content(spark, table), rows_of_spark(loads(spark, 0, 3)))


def test_the_second_of_two_replacements_fails(spark, table):
    before = store.current_version(spark, table)
    old = store.list_batches(spark, table)
    store.replace_batches(loads(spark, 0, 1), table, old, before=before)
    with pytest.raises(store.ConcurrentReplacement):
        store.replace_batches(loads(spark, 0, 2), table, old, before=before)
    assert_same_rows(content(spark, table), rows_of_spark(loads(spark, 0, 1)))
