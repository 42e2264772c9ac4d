"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlens.llm.work import Scratch


def _mark(edges: DataFrame):
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str | Column, b: str | Column) -> DataFrame:
    """``(id, component)`` for every id in a link; the component is the smallest id reachable.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours to its smallest one, then every id hands its smaller neighbours
    to the smallest. Each round is a grouped minimum (combined before the
    shuffle) and a join that adaptive execution can split, so an id with very
    many links is not held by one task. Links with a null end and links of an id
    with itself are ignored. An empty table gives an empty result.
    """
    scratch = Scratch(links.sparkSession, "components")
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    edges = scratch.keep(links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"), (a != b).alias("w"))
                         .where("w").select("u", "v").distinct())
    mark = _mark(edges)
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = scratch.keep(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        after = scratch.keep(small)
        scratch.drop(edges, large)
        edges, before, mark = after, mark, _mark(after)
        if mark == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
