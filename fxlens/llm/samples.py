"""Bounded samples of labelled texts, for fitting classifiers on the driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, values: tuple, rows: int, chars: int, text: str, label: str, key: str) -> dict:
    """For each label value, at most ``rows`` texts of 1 to ``chars`` characters.

    The labels with the smallest hashes of ``key`` are chosen, so the sample is the
    same on every run. Only the chosen texts leave the table of documents.
    """
    order = F.xxhash64(F.lit(11), F.col(key))
    chosen = [labels.where(F.col(label) == v).select(F.col(key), F.lit(k).alias("_label")).orderBy(order, key).limit(rows) for k, v in enumerate(values)]
    found = (docs.where(F.length(text).between(1, chars)).select(F.col(key), F.col(text).alias("_text"))
             .join(F.broadcast(reduce(DataFrame.unionByName, chosen)), key).select(order.alias("_order"), "_label", "_text").collect())
    return {v: [r["_text"] for r in sorted(found) if r["_label"] == k] for k, v in enumerate(values)}
