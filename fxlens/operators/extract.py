"""From landed snapshots to raw observations.

A snapshot is valid when its payload is a JSON object whose ``result`` is the
string ``success`` and whose ``rates`` is an object (an empty one included).
Invalid snapshots give no rows and go to a quarantine with the first reason that
applies. A valid snapshot gives one row per kept currency key; the rate is the
JSON number, or a JSON string that reads as a number, else NULL.

Everything is narrow: parsing, filtering and exploding run in the scan's stage
with no shuffle. Target lists per base are small and joined by base.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlens.functions.payloads import (
    is_json_object,
    is_unreadable_text,
    json_rate,
    json_string,
    last_wins_entries,
    parse_payload_struct,
)

#: Currencies the extract keeps by default.
DEFAULT_TARGETS = ("USD", "JPY", "EUR", "GBP")

#: Base that a fetch asks for where none is named.
DEFAULT_BASE = "TWD"

_P = "_fx_payload"


def _parsed(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn(_P, parse_payload_struct(F.col("payload")))


def _reason() -> Column:
    status = json_string(F.col(f"{_P}.result"))
    return (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(~is_json_object(F.col("payload")), F.lit("not_json"))
        .when(F.coalesce(status != F.lit("success"), F.lit(True)), F.lit("bad_status"))
        .when(F.col(f"{_P}.rates").isNull(), F.lit("no_rates"))
    )


def label_missing(snapshots: DataFrame, day: dt.date, base: str = DEFAULT_BASE) -> DataFrame:
    """Snapshots whose NULL dates and bases are filled; what the payload says of them isn't looked at."""
    return snapshots.withColumns({"date": F.coalesce("date", F.lit(day)), "base": F.coalesce("base", F.lit(base))})


def parse_payload(snapshots: DataFrame) -> DataFrame:
    """Status and a map from code to rate for every snapshot, repeats kept.

    ``rates`` is NULL when the payload is NULL or not JSON, or when its rates is
    absent, null or not an object. A key given twice keeps its later value.
    """
    p = _parsed(snapshots)
    valid_json = F.col("payload").isNotNull() & is_json_object(F.col("payload"))
    entries = last_wins_entries(F.col(f"{_P}.rates"))
    rates = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["key"], json_rate(e["value"]))))
    return p.select(
        "snapshot_id", "date", "base",
        F.when(valid_json, json_string(F.col(f"{_P}.result"))).alias("result"),
        F.when(valid_json, rates).alias("rates"),
    )


def snapshot_quarantine(snapshots: DataFrame) -> DataFrame:
    """Invalid snapshots with the first reason: null_payload, not_json, bad_status, no_rates."""
    p = _parsed(snapshots).withColumn("reason", _reason())
    return p.filter(F.col("reason").isNotNull()).select("snapshot_id", "date", "base", "fetched_at", "reason")


def _entries(snapshots: DataFrame, strict: bool, keep=None, carry: Sequence[str] = ()) -> DataFrame:
    """One row per distinct key of each valid snapshot: key and variant value.

    ``keep(key)`` selects codes inside each snapshot's map, before the map is
    exploded, so a snapshot quoting hundreds of codes yields rows only for the
    codes asked for. Selecting first keeps the last value of a repeated code.
    """
    p = _parsed(snapshots).withColumn("_reason", _reason())
    if strict:
        check = F.when(F.col("_reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid snapshot ("), F.col("_reason"), F.lit("): "),
                                   F.col("snapshot_id").cast("string")))
        )
        p = p.filter(check)
    else:
        p = p.filter(F.col("_reason").isNull())
    rates = F.col(f"{_P}.rates")
    if keep is not None:
        rates = F.map_filter(rates, lambda k, _v: keep(k))
    return p.select(
        "snapshot_id", "date", "base", *carry, F.inline(last_wins_entries(rates))
    ).withColumnRenamed("key", "currency")


def _finish(entries: DataFrame, strict: bool, carry: Sequence[str] = ()) -> DataFrame:
    if strict:
        check = F.when(~is_unreadable_text(F.col("value")), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unreadable rate for "), F.col("currency"), F.lit(" in snapshot "),
                                   F.col("snapshot_id").cast("string")))
        )
        entries = entries.filter(check)
    return entries.select("snapshot_id", "date", "base", "currency", json_rate(F.col("value")).alias("rate"), *carry)


def extract_targets(snapshots: DataFrame, targets: Iterable[str] = DEFAULT_TARGETS, strict: bool = False) -> DataFrame:
    """Observations for a fixed set of target codes, matched exactly.

    ``strict=True`` is the all-or-nothing mode: the query fails on
    the first invalid snapshot or unreadable target value instead of skipping.
    """
    wanted = sorted(set(targets))
    rows = _entries(snapshots, strict, keep=lambda k: k.isin(wanted))
    return _finish(rows, strict)


def extract_all_quotes(snapshots: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Observations for every quoted code except the snapshot's own base, with the snapshot's columns ``carry``."""
    rows = _entries(snapshots, strict=False, carry=carry).filter(F.col("currency") != F.col("base"))
    return _finish(rows, strict=False, carry=carry)


def extract_listed(snapshots: DataFrame, target_lists: DataFrame) -> DataFrame:
    """Observations for the codes ``target_lists`` names for each snapshot's base.

    Targets are gathered into one small array per base and joined on base
    before the payloads are exploded, so a snapshot meets its list once and
    keeps only its listed codes inside its own row.
    """
    lists = (
        target_lists.filter(F.col("base").isNotNull() & F.col("currency").isNotNull())
        .groupBy("base")
        .agg(F.collect_set("currency").alias("_targets"))
    )
    listed = snapshots.join(lists, "base", "inner")
    rows = _entries(listed, strict=False, keep=lambda k: F.array_contains(F.col("_targets"), k))
    return _finish(rows, strict=False)
