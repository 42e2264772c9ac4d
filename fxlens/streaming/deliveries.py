"""Streams of deliveries: snapshots that may land late, more than once and out of order.

The rows of one ``delivered_at`` are worked on as one batch, in order of time, also
where a micro-batch holds several deliveries. As in ``snapshots``, all state lies in
tables and every write is named after the micro-batch, so a stop and restart change
nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlens.operators.clean import usable_rate, with_inverse
from fxlens.operators.extract import DEFAULT_TARGETS, extract_all_quotes, snapshot_quarantine
from fxlens.operators.incremental import attach_last_date
from fxlens.plans.refresh import take_marks
from fxlens.schemas import FIRST_REJECTIONS, LATE_ROWS, LATEST_QUOTES, SNAPSHOT_DELIVERIES, SNAPSHOT_QUARANTINE
from fxlens.session import written
from fxlens.sources.store import append_batch, current_version, list_batches, read_batch, read_batches, replace_batches
from fxlens.streaming.snapshots import SnapshotBatches, batch_tag, spread

_MONTH = "_fx_month"


class DeliveryBatches(SnapshotBatches):
    """The ``foreachBatch`` function of a stream of deliveries; it keeps the tables that it is given.

    ``history_table`` with ``metrics_table`` are filled and refreshed as by
    ``SnapshotBatches``. ``late_table`` then gets the appended rows that the refresh
    skips. ``rejections_table`` gets each rejected snapshot once, and
    ``quotes_table`` holds the newest quote of each day, base and currency. Rows
    without ``delivered_at`` belong to no delivery and are left out.
    """

    schema = SNAPSHOT_DELIVERIES

    def __init__(
        self,
        history_table: str | None = None,
        metrics_table: str | None = None,
        late_table: str | None = None,
        rejections_table: str | None = None,
        quotes_table: str | None = None,
        targets: Iterable[str] | None = DEFAULT_TARGETS,
    ) -> None:
        if late_table is not None and metrics_table is None:
            raise ValueError("late rows are those that a refresh skips: give a metrics table")
        super().__init__(history_table, metrics_table=metrics_table, targets=targets)
        self.late_table = late_table
        self.rejections_table = rejections_table
        self.quotes_table = quotes_table

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        times = sorted(r[0] for r in batch.select("delivered_at").distinct().collect() if r[0] is not None)
        for k, time in enumerate(times):
            delivery = spread(batch.filter(F.col("delivered_at") == F.lit(time)))
            tag = f"{batch_tag(epoch_id)}-{k:04d}"
            if self.rejections_table is not None:
                add_first_rejections(delivery, time, self.rejections_table, tag)
            if self.quotes_table is not None:
                update_latest_quotes(delivery, self.quotes_table)
            if self.history_table is not None:
                self.append(delivery, time, tag)

    def append(self, delivery: DataFrame, time: dt.datetime, tag: str) -> None:
        """Ingest, note late rows, refresh: in this order, the marks of a repeated batch are still those before it."""
        try:
            self.ingest(delivery, tag)
            if self.metrics_table is None:
                return
            marks = take_marks(delivery.sparkSession, self.metrics_table, self.keys)
            if self.late_table is not None:
                late = attach_last_date(self._appended, marks, self.keys).filter(F.col("date") <= F.col("last_date"))
                append_batch(late.select(F.lit(time).alias("delivered_at"), *LATE_ROWS.names[1:]), self.late_table, batch_id=tag)
            self.refresh(delivery.sparkSession, tag, marks)
        except Exception:
            self._settled = False
            raise


def add_first_rejections(delivery: DataFrame, time: dt.datetime, table: str, tag: str) -> None:
    """Append the rejected snapshots of a delivery that no earlier one brought."""
    fresh = snapshot_quarantine(delivery).distinct().alias("n")
    known = read_batches(delivery.sparkSession, table, FIRST_REJECTIONS).alias("k")
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"k.{c}")) for c in SNAPSHOT_QUARANTINE.names]
    append_batch(fresh.join(known, same, "left_anti").withColumn("delivered_at", F.lit(time)), table, batch_id=tag)


def _newest(quotes: DataFrame) -> DataFrame:
    """The quote that counts for each day, base and currency."""
    newest = F.max(F.struct("fetched_at", "snapshot_id", "rate", "inverse_rate")).alias("q")
    return (quotes.groupBy("date", "base", "currency").agg(newest)
            .select("date", "base", "currency", "q.rate", "q.inverse_rate", "q.snapshot_id", "q.fetched_at"))


def update_latest_quotes(delivery: DataFrame, table: str) -> None:
    """Bring the table of newest quotes up to date with a delivery; one batch holds one month of days.

    A quote replaces one of an earlier fetch; of equal fetch times the greatest
    snapshot id counts, then the greatest rate. Only the months that the delivery
    quotes are written anew. Doing it twice changes nothing.
    """
    spark = delivery.sparkSession
    # Written once, as the payloads would be parsed again for each use.
    new = written(_newest(with_inverse(usable_rate(extract_all_quotes(delivery, carry=["fetched_at"])))), "delivered-quotes")
    month = F.year("date") * 100 + F.month("date")
    before = current_version(spark, table)
    months = {f"-{r[0]}" for r in new.select(month).distinct().collect()}
    old = [b for b in list_batches(spark, table) if b[b.rindex("-"):] in months]
    merged = _newest(read_batch(spark, old, LATEST_QUOTES).unionByName(new))
    if months:
        replace_batches(merged.withColumn(_MONTH, month).hint("rebalance", F.col(_MONTH)), table, old, unit=_MONTH, before=before)


def read_late_rows(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, LATE_ROWS)


def read_rejections(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, FIRST_REJECTIONS)


def read_latest_quotes(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, LATEST_QUOTES)
