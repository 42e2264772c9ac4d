"""Declared schemas of every table the library reads or writes.

Every file read goes through one of these, so that a dirty or partial input can
never change a column's type.
"""

from pyspark.sql import types as T

#: Landed payloads from the rate service, one row per fetch.
RATE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("base", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

#: Landed payloads as deliveries bring them, possibly late and more than once.
SNAPSHOT_DELIVERIES = T.StructType([
    *RATE_SNAPSHOTS.fields[:4],
    T.StructField("delivered_at", T.TimestampType()),
    RATE_SNAPSHOTS["payload"],
])

#: Raw observation rows as extracts write them to CSV backups: all text.
RAW_RATES = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("base", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.StringType()),
])

#: Cleaned observations, the hand-off between the clean and load stages.
CLEAN_RATES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("base", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("inverse_rate", T.DoubleType()),
])

#: The append-only rate history: clean observations plus the load time.
RATE_HISTORY = T.StructType(CLEAN_RATES.fields + [
    T.StructField("processed_at", T.TimestampNTZType()),
])

#: Currencies each base's extract should keep.
TARGET_LISTS = T.StructType([
    T.StructField("base", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("added_on", T.DateType()),
])

#: Extracted observations, one per kept map entry of a valid snapshot.
EXTRACTED = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("base", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

METRIC_FIELDS = [
    T.StructField("date", T.DateType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("prev_rate", T.DoubleType()),
    T.StructField("change_percent", T.DoubleType()),
    T.StructField("moving_avg_7d", T.DoubleType()),
    T.StructField("volatility_7d", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
]

#: Metrics table for series keyed by (base, currency).
METRICS = T.StructType([
    T.StructField("base", T.StringType()),
    T.StructField("currency", T.StringType()),
] + METRIC_FIELDS)

#: Metrics table for series keyed by currency alone, mixing bases.
METRICS_BY_CURRENCY = T.StructType([T.StructField("currency", T.StringType())] + METRIC_FIELDS)

#: Rejected snapshots with the first reason that applies.
SNAPSHOT_QUARANTINE = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("base", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

#: Raw rows that cleaning drops, with the first reason that applies.
RAW_QUARANTINE = T.StructType(RAW_RATES.fields + [T.StructField("reason", T.StringType())])

#: Appended rows that a refresh doesn't analyse, with the delivery that brought them and the series' mark then.
LATE_ROWS = T.StructType([
    SNAPSHOT_DELIVERIES["delivered_at"], *CLEAN_RATES.fields[:4], T.StructField("last_date", T.DateType()),
])

#: Rejected snapshots, each once, with the first delivery that brought it.
FIRST_REJECTIONS = T.StructType([*SNAPSHOT_QUARANTINE.fields, SNAPSHOT_DELIVERIES["delivered_at"]])

#: The newest quote of each day, base and currency.
LATEST_QUOTES = T.StructType([*CLEAN_RATES.fields, RATE_SNAPSHOTS["snapshot_id"], RATE_SNAPSHOTS["fetched_at"]])

TABLES = {
    "snapshot_deliveries": SNAPSHOT_DELIVERIES,
    "rate_snapshots": RATE_SNAPSHOTS,
    "raw_rates": RAW_RATES,
    "rate_history": RATE_HISTORY,
    "target_lists": TARGET_LISTS,
}

METRIC_COLUMNS = [f.name for f in METRIC_FIELDS]


def metrics_schema(keys):
    """Schema of a metrics table whose series are identified by ``keys``."""
    return T.StructType([T.StructField(k, T.StringType()) for k in keys] + METRIC_FIELDS)
