"""Append-only tables stored as folders of committed batches.

A table is a folder of ``batch=<id>`` sub-folders of Parquet files. An append
writes its rows to a staging folder inside the table (hidden from readers by
its leading underscore) and then renames it into place, so a batch becomes
visible whole or not at all: a job stopped mid-write leaves nothing a reader
or the next refresh can see.

Batches are replaced through numbered versions. A replacement is written below
``_held``, which no reader looks into by itself. A small version file then names
the batches that count no more and the held ones that count instead. It appears by
one rename, so readers see all old batches or all new ones, and a job that fails
before leaves the old content. Replaced batches stay on disk for readers that still
use them; ``retired_batches`` lists what a maintenance job may delete.

The same functions write and read JDBC tables for deployments that keep the
history in a database.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH = "batch"
_STAGING = "_staging"
_HELD = "_held"
_VERSIONS = "_versions"
#: Size that compaction aims at for a file.
FILE_BYTES = 256 * 1024 * 1024


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def new_batch_id() -> str:
    """A batch id that sorts by creation time and never repeats."""
    return "b" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _commit(spark: SparkSession, staged: str, final: str) -> None:
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not commit {staged} as {final}")


def append_batch(df: DataFrame, table: str, batch_id: str | None = None) -> str:
    """Append ``df`` as one atomically visible batch; returns the batch folder.

    The batch is written by the executors into ``<table>/_staging/<id>`` and
    renamed to ``<table>/batch=<id>`` once the write job has committed. The
    table folder is created when absent. With a caller-chosen ``batch_id`` the
    append is idempotent: a batch already committed under that id is kept and
    not written again, so a replayed stream batch lands once.
    """
    spark = df.sparkSession
    batch_id = batch_id or new_batch_id()
    final = f"{table}/{BATCH}={batch_id}"
    if path_exists(spark, final):
        return final
    staging = f"{table}/{_STAGING}/{new_batch_id()}"
    df.write.mode("errorifexists").parquet(staging)
    _commit(spark, staging, final)
    return final


def append_units(df: DataFrame, table: str, unit: str, on_commit=None, run_id: str | None = None) -> list[str]:
    """Append ``df`` as one batch per value of the integer column ``unit``.

    One write job stages every unit; each unit is then committed by its own
    rename to ``batch=<run>-<unit>``. A stop between renames leaves whole
    units committed and the rest invisible. ``on_commit(k, path)`` runs after
    each commit and may raise to stop the append. With a caller-chosen
    ``run_id`` a unit already committed under that run is kept, not written
    again. Returns the batch folders committed by this call.
    """
    spark = df.sparkSession
    run = run_id or new_batch_id()
    staging = f"{table}/{_STAGING}/{new_batch_id()}"
    df.write.mode("errorifexists").partitionBy(unit).parquet(staging)
    fs, root = _fs(spark, staging)
    staged = sorted(
        str(s.getPath().getName()) for s in fs.listStatus(root) if s.isDirectory() and "=" in s.getPath().getName()
    )
    done = []
    for k, name in enumerate(staged):
        final = f"{table}/{BATCH}={run}-{name.split('=', 1)[1]}"
        if path_exists(spark, final):
            continue
        _commit(spark, f"{staging}/{name}", final)
        done.append(final)
        if on_commit is not None:
            on_commit(k, final)
    return done


class ConcurrentReplacement(RuntimeError):
    """Another job replaced batches of the table in the meantime; nothing was changed."""


class Version(NamedTuple):
    """Which batches of a table count, beside those appended later."""

    number: int = 0
    #: Names of replaced batches.
    gone: tuple[str, ...] = ()
    #: Names of held batches that count.
    held: tuple[str, ...] = ()
    #: For each batch that holds just the rows of earlier ones, their names.
    merged: dict[str, list[str]] = {}
    #: What a job wants to find again, changed together with the batches.
    notes: dict[str, list[str]] = {}


def _name(batch: str) -> str:
    return batch.rstrip("/").rsplit("/", 1)[-1]


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sorted names in a folder that start with ``prefix``; none for an absent folder."""
    if not path_exists(spark, path):
        return []
    fs, root = _fs(spark, path)
    return sorted(n for n in (str(s.getPath().getName()) for s in fs.listStatus(root)) if n.startswith(prefix))


def current_version(spark: SparkSession, table: str) -> Version:
    """The latest version; a table whose batches were never replaced has number 0."""
    names = _children(spark, f"{table}/{_VERSIONS}", "v")
    if not names:
        return Version()
    fs, path = _fs(spark, f"{table}/{_VERSIONS}/{names[-1]}")
    stream = fs.open(path)
    try:
        return Version(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def _commit_version(spark: SparkSession, table: str, version: Version) -> None:
    """Write the version beside its place and rename it there, unless another job took the number."""
    fs, staged = _fs(spark, f"{table}/{_VERSIONS}/_{uuid.uuid4().hex}")
    stream = fs.create(staged)
    stream.write(bytearray(json.dumps(version._asdict()).encode()))
    stream.close()
    _, final = _fs(spark, f"{table}/{_VERSIONS}/v{version.number:012d}")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(staged, final, spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))
    except Py4JJavaError as err:
        if fs.exists(final):
            raise ConcurrentReplacement(f"{table} has a version {version.number} by another job") from err
        raise


def replace_batches(
    df: DataFrame,
    table: str,
    gone: Sequence[str],
    unit: str | None = None,
    same_rows: bool = False,
    notes: dict[str, list[str]] | None = None,
    before: Version | None = None,
) -> list[str]:
    """Put the rows of ``df`` in the place of the batches ``gone``, in one step; returns the new batch folders.

    ``df`` may read the table itself. With ``unit`` each value of that column
    becomes a batch of its own. ``same_rows`` says that only the layout changes,
    so that whoever knew the old batches knows the new ones. ``notes`` are kept in
    the version. ``before`` is the version that ``gone`` and ``df`` were taken
    from; if another job has replaced batches since, this fails and changes nothing.
    """
    spark = df.sparkSession
    before = before or current_version(spark, table)
    run = new_batch_id()
    root = f"{table}/{_HELD}"
    if unit is None:
        added = [f"{BATCH}={run}"]
        df.write.mode("errorifexists").parquet(f"{root}/{added[0]}")
    else:
        staging = f"{root}/{_STAGING}-{run}"
        df.write.mode("errorifexists").partitionBy(unit).parquet(staging)
        added = []
        for name in _children(spark, staging, f"{unit}="):
            added.append(f"{BATCH}={run}-{name.split('=', 1)[1]}")
            _commit(spark, f"{staging}/{name}", f"{root}/{added[-1]}")
    names = {_name(b) for b in gone}
    merged = {k: v for k, v in before.merged.items() if k not in names}
    if same_rows:
        known = sorted(names.union(*(before.merged.get(n, []) for n in names)))
        merged |= {name: known for name in added}
    _commit_version(spark, table, Version(
        before.number + 1,
        tuple(sorted({*before.gone, *names})),
        tuple(n for n in (*before.held, *added) if n not in names),
        merged, before.notes | (notes or {})))
    return [f"{root}/{name}" for name in added]


def add_notes(spark: SparkSession, table: str, notes: dict[str, list[str]]) -> None:
    """Keep ``notes`` with the table, whose batches stay as they are."""
    before = current_version(spark, table)
    _commit_version(spark, table, before._replace(number=before.number + 1, notes=before.notes | notes))


def overwrite_table(df: DataFrame, table: str) -> str:
    """Replace the table's whole content with ``df`` as a single batch; returns its folder.

    The old content counts until the new one is complete.
    """
    spark = df.sparkSession
    before = current_version(spark, table)
    old = list_batches(spark, table)
    return replace_batches(df, table, old, before=before)[0] if old else append_batch(df, table)


def list_batches(spark: SparkSession, table: str, run_id: str | None = None) -> list[str]:
    """The batch folders that count, oldest first; none for an absent table.

    With ``run_id``, only the batches committed under that run.
    """
    version = current_version(spark, table)
    prefix = f"{BATCH}={run_id}-" if run_id else f"{BATCH}="
    gone = set(version.gone)
    found = [(n, f"{table}/{n}") for n in _children(spark, table, prefix) if n not in gone]
    found += [(n, f"{table}/{_HELD}/{n}") for n in version.held if n.startswith(prefix)]
    return [path for _, path in sorted(found)]


def retired_batches(spark: SparkSession, table: str) -> list[str]:
    """Folders of replaced batches, which only readers that started before the replacement still use."""
    gone = current_version(spark, table).gone
    places = [f"{table}/{n}" for n in gone] + [f"{table}/{_HELD}/{n}" for n in gone]
    return [p for p in places if path_exists(spark, p)]


def known_batches(spark: SparkSession, table: str, seen: Sequence[str]) -> set[str] | None:
    """Names of the present batches whose rows all lie in the batches ``seen``.

    None if rows of ``seen`` are no longer in the table, because it was overwritten or corrected.
    """
    seen = set(seen)
    merged = current_version(spark, table).merged
    names = {_name(b) for b in list_batches(spark, table)}
    if not seen <= names.union(*merged.values()):
        return None
    return {n for n in names if n in seen or (n in merged and seen.issuperset(merged[n]))}


def compact_table(
    spark: SparkSession, table: str, schema: T.StructType, order: Sequence[str] = ("date",), file_bytes: int = FILE_BYTES
) -> list[str]:
    """Merge the batches whose files are small into one batch of files of about ``file_bytes``; returns its folder.

    Rows are dealt to files by ranges of ``order``, so that date filters can skip
    files. Batches of large files stay as they are. Nothing is done, and nothing
    returned, where that would not leave fewer files.
    """
    before = current_version(spark, table)
    small, count, total = [], 0, 0
    for batch in list_batches(spark, table):
        fs, path = _fs(spark, batch)
        sizes = [s.getLen() for s in fs.listStatus(path) if str(s.getPath().getName()).endswith(".parquet")]
        if sum(sizes) < len(sizes) * file_bytes / 2 or not sizes:
            small.append(batch)
            count += len(sizes)
            total += sum(sizes)
    files = total // file_bytes + 1
    if files >= count:
        return []
    rows = read_batch(spark, small, schema).repartitionByRange(files, *order)
    return replace_batches(rows, table, small, same_rows=True, before=before)


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of a table; an absent table reads as empty.

    Only absence is forgiven: any other read error surfaces.
    """
    if current_version(spark, table).number:
        return read_batch(spark, list_batches(spark, table), schema)
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(schema.fields + [T.StructField(BATCH, T.StringType())])
    return spark.read.schema(with_batch).parquet(table).drop(BATCH)


def read_batch(spark: SparkSession, batch_path: str | list[str], schema: T.StructType) -> DataFrame:
    """The rows of one or more committed batches."""
    paths = [batch_path] if isinstance(batch_path, str) else list(batch_path)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append to a JDBC table, creating it when absent.

    Each write partition commits on its own, so callers that derive progress
    from the table should keep one series per partition.
    """
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a JDBC table, in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()
