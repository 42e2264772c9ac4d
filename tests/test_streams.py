"""How much of a micro-batch one task gets, and what repeated codes of a payload cost."""

from __future__ import annotations

import datetime as dt
import time

from fxlens.operators.extract import extract_all_quotes
from fxlens.schemas import RATE_SNAPSHOTS
from fxlens.streaming.snapshots import spread


def test_one_landed_file_is_parsed_by_several_tasks(spark, tmp_path):
    spark.range(0, 1000, 1, 1).write.parquet(f"{tmp_path}/landed")
    batch = spark.read.parquet(f"{tmp_path}/landed")
    assert batch.rdd.getNumPartitions() == 1
    parts = spread(batch)
    assert parts.rdd.getNumPartitions() == min(5, spark.sparkContext.defaultParallelism)
    assert sorted(r[0] for r in parts.collect()) == list(range(1000))
    assert spread(batch.limit(10)).rdd.getNumPartitions() == 1


def test_a_long_payload_with_repeated_codes_is_read_in_one_pass(spark):
    # A payload made up for the test: 4,000 codes, each quoted twice.
    codes = [f"C{k:04d}" for k in range(4000)]
    rates = ",".join(f'"{c}":{n}' for n in (1, 2) for c in codes)
    values = {"snapshot_id": 1, "date": dt.date(2026, 1, 1), "base": "TWD", "fetched_at": dt.datetime(2026, 1, 1),
              "payload": f'{{"result":"success","rates":{{{rates}}}}}'}
    snapshots = spark.createDataFrame([tuple(values.get(f.name) for f in RATE_SNAPSHOTS.fields)], RATE_SNAPSHOTS)
    started = time.monotonic()
    got = {r["currency"]: r["rate"] for r in extract_all_quotes(snapshots).collect()}
    assert got == dict.fromkeys(codes, 2.0)
    assert time.monotonic() - started < 30
