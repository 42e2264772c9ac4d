"""Ingest, replace, strict and payload jobs, which have no SQL of their own.

Ingest results are checked against the cleaning SQL applied to the extract SQL,
strict jobs against their lenient forms, and payload parsing on small rows made
up for the test, odd ones included.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from fxlens import expected as sql
from fxlens import jobs
from fxlens.operators.extract import parse_payload
from fxlens.schemas import RATE_SNAPSHOTS
from tests.conftest import assert_same_rows, duck_over, rows_of_duck, rows_of_spark

INGESTS = [
    (jobs.ingest_snapshots, sql.DEFAULT_TARGET_OBSERVATIONS),
    (jobs.ingest_target_lists, sql.LISTED_TARGET_OBSERVATIONS),
    (jobs.ingest_all_quotes, sql.ALL_QUOTE_OBSERVATIONS),
]


@pytest.mark.parametrize("job,extract_sql", INGESTS, ids=[c[0].__name__ for c in INGESTS])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_ingest_is_clean_extract_with_one_stamp(spark, request, which, job, extract_sql):
    data_dir = request.getfixturevalue(which)
    result = job(spark, data_dir)
    assert result.select("processed_at").distinct().count() <= 1
    con = duck_over(data_dir)
    con.execute(f"CREATE OR REPLACE VIEW raw_rates AS SELECT CAST(date AS VARCHAR) AS date, base, currency, CAST(rate AS VARCHAR) AS rate FROM ({extract_sql}) e")
    rows = result.drop("processed_at")
    assert_same_rows(rows_of_spark(rows), rows_of_duck(con, sql.CLEAN_OBSERVATIONS, rows.columns))


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_replace_rates_holds_only_clean_raw_rows(spark, request, which):
    data_dir = request.getfixturevalue(which)
    result = jobs.replace_rates(spark, data_dir)
    assert result.select("processed_at").distinct().count() == 1
    rows = result.drop("processed_at")
    expected = rows_of_duck(duck_over(data_dir), sql.CLEAN_OBSERVATIONS, rows.columns)
    assert_same_rows(rows_of_spark(rows), expected)


def _has_invalid(con, statement: str) -> bool:
    return con.sql(f"SELECT count(*) FROM ({statement}) q").fetchall()[0][0] > 0


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_strict_extract_fails_exactly_when_input_is_invalid(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck_over(data_dir)
    lenient = jobs.extract_snapshots(spark, data_dir)
    if _has_invalid(con, sql.SNAPSHOT_QUARANTINE):
        with pytest.raises(Exception, match="invalid snapshot|unreadable rate"):
            jobs.extract_snapshots_strict(spark, data_dir).collect()
    else:
        strict = jobs.extract_snapshots_strict(spark, data_dir)
        assert_same_rows(rows_of_spark(strict), rows_of_spark(lenient))


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_strict_clean_fails_exactly_when_a_row_is_unreadable(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck_over(data_dir)
    if _has_invalid(con, sql.RAW_QUARANTINE):
        with pytest.raises(Exception, match="unreadable"):
            jobs.clean_rates_strict(spark, data_dir).collect()
    else:
        strict = jobs.clean_rates_strict(spark, data_dir)
        assert_same_rows(rows_of_spark(strict), rows_of_spark(jobs.clean_rates(spark, data_dir)))


def test_parse_payload_on_made_up_snapshots(spark):
    # Payloads made up for the test: valid, repeated key, quoted number,
    # bad status, no rates, non-JSON and NULL.
    day = dt.date(2026, 12, 1)
    at = dt.datetime(2026, 12, 1, 8, 0, tzinfo=dt.timezone.utc)
    payloads = [
        '{"result":"success","base":"EUR","rates":{"USD":1.05,"JPY":160.5}}',
        '{"result":"success","rates":{"USD":1.0,"USD":1.1}}',
        '{"result":"success","rates":{"GBP":"0.85"}}',
        '{"result":"error","rates":{"USD":1.0}}',
        '{"result":"success"}',
        'not json',
        None,
    ]
    snaps = spark.createDataFrame(
        [Row(snapshot_id=i, date=day, base="EUR", fetched_at=at, payload=p) for i, p in enumerate(payloads)],
        RATE_SNAPSHOTS,
    )
    got = {r.snapshot_id: (r.result, r.rates) for r in parse_payload(snaps).collect()}
    assert got[0] == ("success", {"USD": 1.05, "JPY": 160.5})
    assert got[1] == ("success", {"USD": 1.1})
    assert got[2] == ("success", {"GBP": 0.85})
    assert got[3][0] == "error"
    assert got[4] == ("success", None)
    assert got[5] == (None, None)
    assert got[6] == (None, None)
