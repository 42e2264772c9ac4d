"""File hand-offs between stages: CSV backups and JSON Lines batches.

Both are folders of part files written by the executors in parallel. Reads
always declare the schema and fail on a malformed line rather than guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fxlens.schemas import CLEAN_RATES, RAW_RATES

#: CSV options that keep every text exactly: quotes around values with
#: separators or quotes, no trimming, and a NULL written as nothing.
_CSV = {
    "header": "true",
    "quoteAll": "false",
    "escapeQuotes": "true",
    "escape": "\"",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_csv_backup(df: DataFrame, path: str) -> None:
    """Write a CSV backup folder with a header, replacing the last backup."""
    df.write.mode("overwrite").options(**_CSV).csv(path)


def read_csv_backup(spark: SparkSession, path: str, schema: T.StructType = RAW_RATES) -> DataFrame:
    """Read a CSV backup folder with a declared schema; a malformed line fails."""
    opts = dict(_CSV, mode="FAILFAST", multiLine="true")
    return spark.read.schema(schema).options(**opts).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a JSON Lines folder; dates stay ISO days and doubles keep every bit."""
    df.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType = CLEAN_RATES) -> DataFrame:
    """Read a JSON Lines folder with a declared schema; a malformed line fails."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("allowNonNumericNumbers", "true")
        .json(path)
    )
