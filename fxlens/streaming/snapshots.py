"""Structured Streaming ingest and refresh of landed snapshot files.

Landed snapshots arrive as Parquet files in a landing folder. A file stream
source with the declared snapshot schema picks them up in arrival order, a
bounded number of files per micro-batch, and ``foreachBatch`` runs the batch
jobs on each micro-batch: ingest into the rate history, then optionally the
incremental refresh of the metrics, then optionally the anomaly alerts.

Exactly once: the stream's checkpoint records which files a micro-batch holds
before the batch runs, so a restarted query replays an unfinished micro-batch
with the same files and the same batch id. Every write of the micro-batch is
named after that id and a write already committed under it is kept, not made
again, and the refresh derives its work from the marks of the metrics table,
so a replayed micro-batch writes only what is still missing.

State stays in the tables, as in the batch refresh: the marks are per series,
which a global event-time watermark cannot express, and late rows (dated on
or before their series' mark) are kept in the history but never analysed.

After a micro-batch has refreshed, no history row lies after its series' mark.
The next micro-batch's new rows therefore belong to the series it touched, and
their context starts after the earliest of those series' marks minus the
lookback; the refresh reads the history only from that day on, a filter the
Parquet scan pushes down to skip older row groups. The first micro-batch of a
run, and any series without a mark, read the whole history, which restores the
rule whatever state the tables were left in.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlens.functions.numbers import is_anomaly
from fxlens.operators.extract import DEFAULT_TARGETS
from fxlens.operators.reports import THRESHOLD
from fxlens.operators.series import SERIES_KEYS, keyed_rows
from fxlens.plans.ingest import ingest_snapshots
from fxlens.plans.refresh import context_start, read_metrics, refresh_metrics, take_marks
from fxlens.schemas import RATE_HISTORY, RATE_SNAPSHOTS, metrics_schema
from fxlens.sources.store import append_batch, list_batches, read_batches

#: Files a micro-batch takes at most, so a backlog is split into bounded batches.
FILES_PER_BATCH = 64

#: Snapshots for which a further task is worth its start.
SNAPSHOTS_PER_TASK = 250


def snapshot_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH,
                    schema: T.StructType = RATE_SNAPSHOTS) -> DataFrame:
    """A stream of the Parquet snapshot files landed in ``landing``, oldest first.

    Files must appear whole: land them by renaming a finished file into the
    folder, never by writing in place. Names starting with ``_`` or ``.`` are
    not read, so a producer can stage files under such a name.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .option("latestFirst", "false")
        .parquet(landing)
    )


def batch_tag(epoch_id: int) -> str:
    """The name every write of one micro-batch carries; it sorts by epoch."""
    return f"e{epoch_id:012d}"


def spread(batch: DataFrame, per_task: int = SNAPSHOTS_PER_TASK) -> DataFrame:
    """The rows of a micro-batch over as many tasks as their parsing is worth.

    A landed file is often a single row group, which one task would read and parse alone.
    """
    tasks = min(batch.count() // per_task + 1, batch.sparkSession.sparkContext.defaultParallelism)
    return batch.repartition(tasks) if tasks > batch.rdd.getNumPartitions() else batch


class SnapshotBatches:
    """The ``foreachBatch`` function of the snapshot stream.

    Each micro-batch is ingested into ``history_table`` (invalid snapshots to
    ``quarantine_table``). With ``metrics_table`` the incremental refresh then
    appends the new metrics, and with ``alerts_table`` the appended metric rows
    beyond ``threshold`` in absolute z-score are appended as alerts.

    ``bounded`` lets the refresh read only the recent history (see the module
    notes); it assumes the stream is the only writer of ``history_table``.
    """

    #: Schema of the landed files.
    schema = RATE_SNAPSHOTS

    def __init__(
        self,
        history_table: str,
        quarantine_table: str | None = None,
        metrics_table: str | None = None,
        alerts_table: str | None = None,
        targets: Iterable[str] | None = DEFAULT_TARGETS,
        keys: Sequence[str] = SERIES_KEYS,
        threshold: float = THRESHOLD,
        bounded: bool = True,
    ) -> None:
        if alerts_table is not None and metrics_table is None:
            raise ValueError("alerts are taken from the appended metrics: give a metrics table")
        self.history_table = history_table
        self.quarantine_table = quarantine_table
        self.metrics_table = metrics_table
        self.alerts_table = alerts_table
        self.targets = targets
        self.keys = list(keys)
        self.threshold = threshold
        self.bounded = bounded
        self._settled = False
        self._appended: DataFrame | None = None

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        tag = batch_tag(epoch_id)
        try:
            self.ingest(spread(batch), tag)
            if self.metrics_table is None:
                return
            self.refresh(spark, tag)
            if self.alerts_table is not None:
                self.alert(spark, tag)
        except Exception:
            self._settled = False
            raise

    def ingest(self, batch: DataFrame, tag: str) -> None:
        self._appended = ingest_snapshots(batch.sparkSession, batch, self.history_table, self.quarantine_table,
                                          targets=self.targets, batch_id=tag)

    def refresh(self, spark: SparkSession, tag: str, marks: DataFrame | None = None) -> None:
        history = read_batches(spark, self.history_table, RATE_HISTORY)
        marks = marks or take_marks(spark, self.metrics_table, self.keys)
        if self.bounded and self._settled and self._appended is not None:
            touched, since = context_start(keyed_rows(self._appended, self.keys), marks, self.keys)
            if touched == 0:
                return
            if since is not None:
                history = history.filter(F.col("date") > F.lit(since))
        refresh_metrics(spark, history, self.metrics_table, self.keys, run_id=tag, marks=marks)
        self._settled = True

    def alert(self, spark: SparkSession, tag: str) -> None:
        appended = read_metrics(spark, list_batches(spark, self.metrics_table, run_id=tag), self.keys)
        alerts = appended.filter(is_anomaly(F.col("z_score"), self.threshold))
        append_batch(alerts, self.alerts_table, batch_id=tag)


class StreamFailed(RuntimeError):
    """A micro-batch failed and stopped the stream; its progress is kept."""


def run_available(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    batches: SnapshotBatches,
    files_per_batch: int = FILES_PER_BATCH,
    timeout_seconds: float | None = None,
) -> None:
    """Process every file landed so far, in micro-batches, then stop.

    ``checkpoint`` keeps the stream's progress: the next call with the same
    folder resumes after the last finished micro-batch. A failure in a batch
    stops the query and is raised here as ``StreamFailed``.
    """
    query = (
        snapshot_stream(spark, landing, files_per_batch, batches.schema)
        .writeStream.foreachBatch(batches)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    except StreamingQueryException as err:
        raise StreamFailed(f"stream over {landing} failed: {err}") from err
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream over {landing} did not finish within {timeout_seconds} s")


def read_history(spark: SparkSession, history_table: str) -> DataFrame:
    return read_batches(spark, history_table, RATE_HISTORY)


def read_alerts(spark: SparkSession, alerts_table: str, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return read_batches(spark, alerts_table, metrics_schema(keys))
