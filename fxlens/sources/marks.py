"""Saved high-water marks of a metrics table.

Taking the marks from the metrics table itself reads the key and date columns
of every row ever analysed. Instead each refresh saves the marks it leaves
behind as a version under ``<metrics>/_marks`` (hidden from readers of the
table by its leading underscore), with the names of the batches they cover.
The next refresh reads the latest version plus only the batches committed
since. If covered rows have gone, because the table was overwritten, the
version is ignored and the marks come from the whole table. Batches that were
merely merged (see ``store.compact_table``) stay covered.

A version may also name the history batches the refresh that saved it had
read whole. Every row of those batches is then analysed or late, so the next
refresh of a history table only needs the series in newer history batches.

A version is staged and renamed into place like a batch, so a refresh stopped
after its commits but before saving leaves the previous version, and the
batches it does not cover supply the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlens.operators.incremental import high_water_marks
from fxlens.operators.series import keyed_rows
from fxlens.schemas import metrics_schema
from fxlens.sources.store import _commit, _fs, known_batches, list_batches, new_batch_id, path_exists, read_batch

MARKS = "_marks"
_ROWS = "rows"
_COVERED = "covered"
_HISTORY = "history"
_VERSION = "v="


def marks_schema(keys: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType()) for k in keys] + [T.StructField("last_date", T.DateType())])


def _latest_version(spark: SparkSession, metrics_table: str) -> str | None:
    root = f"{metrics_table}/{MARKS}"
    if not path_exists(spark, root):
        return None
    fs, path = _fs(spark, root)
    names = sorted(
        str(s.getPath().getName()) for s in fs.listStatus(path)
        if s.isDirectory() and str(s.getPath().getName()).startswith(_VERSION)
    )
    return f"{root}/{names[-1]}" if names else None


def _name(batch_path: str) -> str:
    return batch_path.rstrip("/").rsplit("/", 1)[-1]


def load_state(
    spark: SparkSession, metrics_table: str, keys: Sequence[str]
) -> tuple[DataFrame, list[str], list[str] | None]:
    """The table's marks, the batch names they cover, and the history batches seen.

    Reads the latest saved version and the metrics batches committed after it.
    The history names are ``None`` unless the latest version is valid and
    recorded them. Both name lists are bounded by numbers of batches, not rows.
    """
    keys = list(keys)
    batches = list_batches(spark, metrics_table)
    names = [_name(b) for b in batches]
    saved = None
    seen = None
    todo = batches
    version = _latest_version(spark, metrics_table)
    if version is not None:
        covered = known_batches(spark, metrics_table, _names_in(spark, f"{version}/{_COVERED}"))
        if covered is not None:
            saved = spark.read.schema(marks_schema(keys)).parquet(f"{version}/{_ROWS}")
            todo = [b for b in batches if _name(b) not in covered]
            if path_exists(spark, f"{version}/{_HISTORY}"):
                seen = _names_in(spark, f"{version}/{_HISTORY}")
    parts = []
    if saved is not None:
        parts.append(saved)
    if todo:
        rows = keyed_rows(read_batch(spark, todo, metrics_schema(keys)), keys)
        parts.append(high_water_marks(rows, keys))
    if not parts:
        return spark.createDataFrame([], marks_schema(keys)), names, seen
    marks = parts[0]
    for p in parts[1:]:
        marks = marks.unionByName(p)
    if len(parts) > 1:
        marks = marks.groupBy(*keys).agg(F.max("last_date").alias("last_date"))
    return marks, names, seen


def load_marks(spark: SparkSession, metrics_table: str, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """The table's marks and the batch names they cover."""
    marks, names, _ = load_state(spark, metrics_table, keys)
    return marks, names


def _names_in(spark: SparkSession, path: str) -> list[str]:
    return [r[0] for r in spark.read.schema("batch string").parquet(path).collect()]


def _write_names(spark: SparkSession, names: Sequence[str], path: str) -> None:
    spark.createDataFrame([(n,) for n in names], "batch string").coalesce(1).write.mode("errorifexists").parquet(path)


def save_marks(
    spark: SparkSession, metrics_table: str, keys: Sequence[str], history_seen: Sequence[str] | None = None,
    marks: DataFrame | None = None,
) -> str:
    """Save the table's current marks as a new version; returns its folder.

    ``history_seen`` names the history batches the refresh read whole. ``marks``
    are given by a caller that knows them to be the table's.
    """
    if marks is None:
        marks, names, _ = load_state(spark, metrics_table, keys)
    else:
        names = [_name(b) for b in list_batches(spark, metrics_table)]
    staging = f"{metrics_table}/{MARKS}/_staging/{new_batch_id()}"
    marks.write.mode("errorifexists").parquet(f"{staging}/{_ROWS}")
    _write_names(spark, names, f"{staging}/{_COVERED}")
    if history_seen is not None:
        _write_names(spark, history_seen, f"{staging}/{_HISTORY}")
    final = f"{metrics_table}/{MARKS}/{_VERSION}{new_batch_id()}"
    _commit(spark, staging, final)
    return final


def batch_name(batch_path: str) -> str:
    """The folder name of a batch path, as versions record it."""
    return _name(batch_path)
