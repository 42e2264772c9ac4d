"""What the jobs return, stated as SQL for DuckDB over the input tables.

Each constant is one statement over views named like the input tables
(``rate_history``, ``rate_snapshots``, ``raw_rates``, ``target_lists``). They
restate each job's definition directly, without the Spark-side plan choices
(segments, top-k context, two-level aggregates), so the test suite can check
the jobs against an independent engine.
"""

#: A plain or exponent-form decimal number (whole-string match).
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

KEYED_HISTORY = """
SELECT * FROM rate_history
WHERE base IS NOT NULL AND currency IS NOT NULL AND date IS NOT NULL
"""


def metrics_over(source: str, keys: str = "base, currency") -> str:
    """Rolling metrics of ``source`` with series ``keys``."""
    return f"""
SELECT {keys}, date, rate, prev_rate,
       round((rate - prev_rate) / nullif(prev_rate, 0) * 100, 4) AS change_percent,
       moving_avg_7d, volatility_7d,
       (rate - moving_avg_7d) / nullif(volatility_7d, 0) AS z_score
FROM (
  SELECT {keys}, date, rate,
         lag(rate) OVER w AS prev_rate,
         avg(rate) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d,
         stddev_samp(rate) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS volatility_7d
  FROM ({source}) s
  WINDOW w AS (PARTITION BY {keys} ORDER BY date, processed_at NULLS FIRST, rate NULLS FIRST)
) m
"""


FULL_METRICS = metrics_over(KEYED_HISTORY)

FULL_METRICS_BY_CURRENCY = metrics_over(
    "SELECT * FROM rate_history WHERE currency IS NOT NULL AND date IS NOT NULL", "currency"
)

LATEST_LOADS = f"""
SELECT date, base, currency, rate, inverse_rate, processed_at FROM (
  SELECT *, row_number() OVER (
      PARTITION BY base, currency, date
      ORDER BY processed_at DESC NULLS LAST, rate DESC NULLS LAST, inverse_rate DESC NULLS LAST) AS k
  FROM ({KEYED_HISTORY}) h
) WHERE k = 1
"""

FULL_METRICS_OF_LATEST_LOADS = metrics_over(LATEST_LOADS)

REPEATED_DAYS = f"""
SELECT base, currency, date, count(*)::BIGINT AS n_rows, count(DISTINCT processed_at)::BIGINT AS n_loads,
       min(CASE WHEN NOT isnan(rate) THEN rate END) AS min_rate,
       max(CASE WHEN NOT isnan(rate) THEN rate END) AS max_rate
FROM ({KEYED_HISTORY}) h
GROUP BY base, currency, date
HAVING count(*) > 1
"""

LATE_ARRIVALS = f"""
WITH h AS ({KEYED_HISTORY})
SELECT base, currency, date, rate, processed_at, last_date FROM (
  SELECT h.*, (
    SELECT max(x.date) FROM h x
    WHERE x.base = h.base AND x.currency = h.currency
      AND ((x.processed_at IS NULL AND h.processed_at IS NOT NULL) OR x.processed_at < h.processed_at)
  ) AS last_date
  FROM h
) WHERE date <= last_date
"""

ANOMALIES_AT_1_5 = f"""
SELECT base, currency, date, rate, moving_avg_7d, volatility_7d, z_score
FROM ({FULL_METRICS}) m WHERE NOT isnan(z_score) AND abs(z_score) > 1.5
"""

ANOMALIES_AT_2_0 = f"""
SELECT base, currency, date, rate, moving_avg_7d, volatility_7d, z_score
FROM ({FULL_METRICS}) m WHERE NOT isnan(z_score) AND abs(z_score) > 2.0
"""

FLAGGED_METRICS = f"""
SELECT *, coalesce(NOT isnan(z_score) AND abs(z_score) > 1.5, false) AS is_anomaly
FROM ({FULL_METRICS}) m
"""

USD_METRICS = f"SELECT * FROM ({FULL_METRICS}) m WHERE currency = 'USD'"

USD_DETAIL = f"""
SELECT base, date, rate, prev_rate, change_percent, z_score,
       coalesce(NOT isnan(z_score) AND abs(z_score) > 1.5, false) AS is_anomaly
FROM ({USD_METRICS}) u ORDER BY date
"""

USD_TREND = f"""
SELECT base, date, CAST(date AS TIMESTAMP) AS ts, rate, moving_avg_7d FROM ({USD_METRICS}) u ORDER BY date
"""

USD_ZSCORES = f"SELECT base, date, z_score FROM ({USD_METRICS}) u ORDER BY date"

USD_LABELS = f"SELECT base, date, rate, z_score, strftime(date, '%m/%d') AS label FROM ({USD_METRICS}) u"

METRICS_OCT_TO_DEC_2026 = f"""
SELECT * FROM ({FULL_METRICS}) m WHERE date BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'
"""

CURRENCY_FIRST_SEEN = f"""
SELECT currency, min(date) AS first_date,
       CAST(row_number() OVER (ORDER BY min(date), currency) AS INTEGER) AS position
FROM ({KEYED_HISTORY}) h GROUP BY currency
"""

RAW_DROP_REASONS = f"""
SELECT date, base, currency, rate,
  CASE WHEN date IS NULL OR base IS NULL OR currency IS NULL OR rate IS NULL THEN 'missing'
       WHEN NOT regexp_full_match(trim(rate), '{NUMBER}') THEN 'bad_rate'
       WHEN NOT regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
  END AS reason
FROM raw_rates
"""

RAW_QUARANTINE = f"SELECT * FROM ({RAW_DROP_REASONS}) r WHERE reason IS NOT NULL"

CLEAN_OBSERVATIONS = f"""
SELECT CAST(date AS DATE) AS date, base, currency, CAST(trim(rate) AS DOUBLE) AS rate,
       round_even(1 / nullif(CAST(trim(rate) AS DOUBLE), 0) * 1000000, 0) / 1000000 AS inverse_rate
FROM ({RAW_DROP_REASONS}) r WHERE reason IS NULL
"""

#: Raw rows as a CSV backup returns them: a CSV file cannot tell an empty text
#: from NULL, so an empty text comes back as NULL.
RAW_TEXT = """
SELECT nullif(date, '') AS date, nullif(base, '') AS base, nullif(currency, '') AS currency,
       nullif(rate, '') AS rate
FROM raw_rates
"""

SNAPSHOT_REASONS = """
SELECT *,
  CASE WHEN payload IS NULL THEN 'null_payload'
       WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'not_json'
       WHEN json_type(payload, '$.result') IS DISTINCT FROM 'VARCHAR'
            OR json_extract_string(payload, '$.result') <> 'success' THEN 'bad_status'
       WHEN json_type(payload, '$.rates') IS DISTINCT FROM 'OBJECT' THEN 'no_rates'
  END AS reason
FROM rate_snapshots
"""

SNAPSHOT_QUARANTINE = f"""
SELECT snapshot_id, date, base, fetched_at, reason FROM ({SNAPSHOT_REASONS}) s WHERE reason IS NOT NULL
"""

#: Every distinct key of every valid snapshot row with its last value.
SNAPSHOT_ENTRIES = f"""
WITH v AS (
  SELECT row_number() OVER () AS rid, * FROM ({SNAPSHOT_REASONS}) s WHERE reason IS NULL
), e AS (
  SELECT v.rid, v.snapshot_id, v.date, v.base, j.key AS currency, j.type AS kind, j.value AS value,
         row_number() OVER (PARTITION BY v.rid, j.key ORDER BY j.id DESC) AS k
  FROM v, json_each(v.payload, '$.rates') j
)
SELECT snapshot_id, date, base, currency,
  CASE WHEN kind = 'VARCHAR' THEN
            CASE WHEN regexp_full_match(trim(json_extract_string(value, '$')), '{NUMBER}')
                 THEN CAST(trim(json_extract_string(value, '$')) AS DOUBLE) END
       WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(CAST(value AS VARCHAR) AS DOUBLE)
  END AS rate
FROM e WHERE k = 1
"""

DEFAULT_TARGET_OBSERVATIONS = f"""
SELECT * FROM ({SNAPSHOT_ENTRIES}) e WHERE currency IN ('USD', 'JPY', 'EUR', 'GBP')
"""

LISTED_TARGET_OBSERVATIONS = f"""
SELECT e.* FROM ({SNAPSHOT_ENTRIES}) e
JOIN (SELECT DISTINCT base, currency FROM target_lists WHERE base IS NOT NULL AND currency IS NOT NULL) t
  ON e.base = t.base AND e.currency = t.currency
"""

ALL_QUOTE_OBSERVATIONS = f"SELECT * FROM ({SNAPSHOT_ENTRIES}) e WHERE currency <> base"

SERIES_SUMMARY = f"""
WITH m AS (
  SELECT base, currency, date, rate, processed_at,
         (rate - avg(rate) OVER w) / nullif(stddev_samp(rate) OVER w, 0) AS z_score,
         row_number() OVER (PARTITION BY base, currency
                            ORDER BY date DESC, processed_at DESC NULLS LAST, rate DESC NULLS LAST) AS back
  FROM ({KEYED_HISTORY}) h
  WINDOW w AS (PARTITION BY base, currency ORDER BY date, processed_at NULLS FIRST, rate NULLS FIRST
               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT base, currency, count(*)::BIGINT AS n_rows, min(date) AS first_date, max(date) AS last_date,
       max(CASE WHEN back = 1 THEN rate END) AS last_rate,
       min(CASE WHEN NOT isnan(rate) THEN rate END) AS min_rate,
       max(CASE WHEN NOT isnan(rate) THEN rate END) AS max_rate,
       count(*) FILTER (WHERE NOT isnan(z_score) AND abs(z_score) > 1.5)::BIGINT AS n_anomalies,
       max(CASE WHEN NOT isnan(z_score) THEN abs(z_score) END) AS max_abs_z
FROM m GROUP BY base, currency
"""

USD_QUOTES_OF_LATEST = f"""
WITH q AS (SELECT * FROM ({LATEST_LOADS}) l WHERE base <> 'USD' AND base <> currency),
u AS (SELECT base, date, rate AS usd FROM q WHERE currency = 'USD' AND NOT isnan(rate) AND rate <> 0)
SELECT date, base AS source_base, currency, rate / usd AS rate FROM q JOIN u USING (base, date)
WHERE currency <> 'USD' AND NOT isnan(rate)
UNION ALL
SELECT date, base, base, 1 / usd FROM u
"""

HISTORY_IN_USD = f"""
SELECT date, source_base, 'USD' AS base, currency, rate, round_even(1 / nullif(rate, 0) * 1e6, 0) / 1e6 AS inverse_rate
FROM ({USD_QUOTES_OF_LATEST}) r
"""

MONTHS_OF_LATEST = f"""
SELECT *, round((close_rate - p) / nullif(p, 0) * 100, 4) AS change_percent FROM (
  SELECT *, lag(close_rate) OVER (PARTITION BY base, currency ORDER BY month) AS p FROM (
    SELECT base, currency, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_days,
           arg_min(rate, date) AS open_rate, arg_max(rate, date) AS close_rate,
           min(rate) AS low_rate, max(rate) AS high_rate, avg(rate) AS avg_rate
    FROM ({LATEST_LOADS}) l WHERE rate IS NOT NULL AND NOT isnan(rate)
    GROUP BY base, currency, month))
"""

VALUES_OF_DAYS = f"""
WITH loads AS (
  SELECT base, currency, date, processed_at, max(rate) AS rate, row_number() OVER d AS k
  FROM ({KEYED_HISTORY}) h GROUP BY base, currency, date, processed_at
  WINDOW d AS (PARTITION BY base, currency, date ORDER BY processed_at NULLS FIRST)
),
runs AS (
  SELECT a.*, (SELECT count(*) FROM loads b JOIN loads c
               ON b.base = c.base AND b.currency = c.currency AND b.date = c.date AND c.k = b.k - 1
               WHERE b.base = a.base AND b.currency = a.currency AND b.date = a.date AND b.k <= a.k
                 AND b.rate IS DISTINCT FROM c.rate) + 1 AS version
  FROM loads a
),
versions AS (
  SELECT base, currency, date, version, arg_min(struct_pack(r := rate, t := processed_at), k) AS first, count(*) AS n_loads
  FROM runs GROUP BY base, currency, date, version
)
SELECT v.base, v.currency, v.date, CAST(v.version AS INTEGER) AS version, v.first.r AS rate, v.first.t AS valid_from,
       n.first.t AS valid_to, v.n_loads
FROM versions v LEFT JOIN versions n
  ON v.base = n.base AND v.currency = n.currency AND v.date = n.date AND n.version = v.version + 1
"""

CO_MOVEMENTS = f"""
WITH usable AS (SELECT * FROM ({LATEST_LOADS}) l WHERE rate > 0 AND isfinite(rate)),
changes AS (
  SELECT n.base, n.currency, n.date, n.rate / o.rate - 1 AS change
  FROM usable n JOIN usable o ON n.base = o.base AND n.currency = o.currency AND o.date = n.date - 1
)
SELECT a.base, a.currency AS currency_a, b.currency AS currency_b, count(*) AS n_days,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.base = b.base AND a.date = b.date AND a.currency < b.currency
GROUP BY a.base, a.currency, b.currency HAVING count(*) > 1
"""
