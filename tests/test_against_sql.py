"""Each job against its SQL statement, run by DuckDB over the same tables.

The SQL restates what a job returns without the plan choices the Spark job
makes, so agreement checks the plan, not just the arithmetic. Both the
medium tables and the small table copy with nulls and repeated keys are used.
"""

from __future__ import annotations

import pytest

from fxlens import expected as sql
from fxlens import jobs
from tests.conftest import assert_same_rows, duck_over, rows_of_duck, rows_of_spark

CASES = [
    (jobs.dedupe_keep_latest, sql.LATEST_LOADS),
    (jobs.analyze_full_deduped, sql.FULL_METRICS_OF_LATEST_LOADS),
    (jobs.late_rows, sql.LATE_ARRIVALS),
    (jobs.duplicate_loads, sql.REPEATED_DAYS),
    (jobs.extract_snapshots, sql.DEFAULT_TARGET_OBSERVATIONS),
    (jobs.extract_target_lists, sql.LISTED_TARGET_OBSERVATIONS),
    (jobs.extract_all_quotes, sql.ALL_QUOTE_OBSERVATIONS),
    (jobs.clean_rates, sql.CLEAN_OBSERVATIONS),
    (jobs.analyze_full, sql.FULL_METRICS),
    (jobs.analyze_full_by_currency, sql.FULL_METRICS_BY_CURRENCY),
    (jobs.rebuild_analysis, sql.FULL_METRICS),
    (jobs.rebase_history, sql.HISTORY_IN_USD),
    (jobs.monthly_summary, sql.MONTHS_OF_LATEST),
    (jobs.rate_versions, sql.VALUES_OF_DAYS),
    (jobs.currency_correlations, sql.CO_MOVEMENTS),
    (jobs.list_currencies, sql.CURRENCY_FIRST_SEEN),
    (jobs.series_summary, sql.SERIES_SUMMARY),
    (jobs.trend_series, sql.USD_TREND),
    (jobs.zscore_series, sql.USD_ZSCORES),
    (jobs.anomalies, sql.ANOMALIES_AT_1_5),
    (jobs.anomalies_custom, sql.ANOMALIES_AT_2_0),
    (jobs.detail_table, sql.USD_DETAIL),
    (jobs.flag_anomalies, sql.FLAGGED_METRICS),
    (jobs.in_date_range, sql.METRICS_OCT_TO_DEC_2026),
    (jobs.date_labels, sql.USD_LABELS),
    (jobs.snapshot_quarantine, sql.SNAPSHOT_QUARANTINE),
    (jobs.raw_rates_quarantine, sql.RAW_QUARANTINE),
    (jobs.csv_backup_roundtrip, sql.RAW_TEXT),
    (jobs.json_handoff_roundtrip, sql.CLEAN_OBSERVATIONS),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, statement):
    data_dir = request.getfixturevalue(which)
    result = job(spark, data_dir)
    columns = result.columns
    expected = rows_of_duck(duck_over(data_dir), statement, columns)
    assert_same_rows(rows_of_spark(result), expected)
