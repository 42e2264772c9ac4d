"""The input tables, read with declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Declared schemas keep types fixed whatever the files hold, and let Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlens.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class MissingInput(ValueError):
    """A stage received no input, or an input without a required column."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table with its declared schema.

    A column that the files lack would read as NULL under a declared schema, so
    the files' own columns are looked at first.
    """
    path = table_path(data_dir, name)
    own = spark.read.parquet(path).columns
    missing = [f.name for f in TABLES[name].fields if f.name not in own]
    if missing:
        raise MissingInput(f"{name} lacks column(s): {', '.join(missing)}")
    return spark.read.schema(TABLES[name]).parquet(path)


def read_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_history")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_snapshots")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_deliveries")


def read_raw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_rates")


def read_target_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_lists")
