"""Creating the rate history and metrics tables, and SQL views over them.

Both tables are folders of committed batches (see ``store``). Creating them is
idempotent: an existing table, with whatever it holds, is left as it is, and
an empty table reads as empty rows of its declared schema, so the first
refresh needs nothing prepared beforehand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from fxlens.operators.series import SERIES_KEYS
from fxlens.schemas import RATE_HISTORY, metrics_schema
from fxlens.sources.store import _fs, read_batches

#: View names under which ``register_views`` exposes the two tables to SQL.
HISTORY_VIEW = "rate_history"
METRICS_VIEW = "rate_metrics"


def create_table(spark: SparkSession, table: str) -> bool:
    """Create the table folder when absent; returns whether it was created."""
    fs, path = _fs(spark, table)
    if fs.exists(path):
        return False
    return bool(fs.mkdirs(path))


def create_tables(spark: SparkSession, history_table: str, metrics_table: str) -> None:
    """Create the history and metrics tables when absent."""
    create_table(spark, history_table)
    create_table(spark, metrics_table)


def register_views(
    spark: SparkSession,
    history_table: str,
    metrics_table: str,
    keys: Sequence[str] = SERIES_KEYS,
) -> None:
    """Temporary views of both tables with their declared schemas.

    A view lists the table's files when it is registered; register again
    after an append to see the new batches.
    """
    read_batches(spark, history_table, RATE_HISTORY).createOrReplaceTempView(HISTORY_VIEW)
    read_batches(spark, metrics_table, metrics_schema(keys)).createOrReplaceTempView(METRICS_VIEW)
