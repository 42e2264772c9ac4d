"""The trie of conversation prefixes: which beginnings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns. The trie is built by halving the
depth: every sequence is cut at half depth and the prefix above the cut gets a
name, which tells the forest below the cut whose continuation it holds. The
upper trie and all lower forests are then halved again, all in the same job, until
single turns are left. Totals take the way back: what a forest holds is grafted on
the turns above its cut. A table of turns up to depth d takes log2(d) steps, whose
tables halve in size, and no step gathers a conversation or a node in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fxlens.llm.work import Scratch

WORD = r"[^\x20\x09-\x0D]+"
#: Nodes with more children than this are few enough to be sent to every task.
FAN_OUT = 100_000

NODE = ["depth", "name", "name2"]


def numbered_turns(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """``conv_id``, ``depth`` (from 1, in order of ``turn``, null first), two codes of the content, and its words.

    Turns are dealt by ranges over their order and numbered within each range;
    the turns of a conversation in earlier ranges are added, so that a very long
    conversation spreads over many tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    coded = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("code"), F.xxhash64(F.lit(2), text, role).alias("code2"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = [F.col("turn").asc_nulls_first(), "code", "code2"]
    ranged = scratch.keep(coded.repartitionByRange("conv_id", *order).withColumn("range", F.spark_partition_id()))
    sizes = ranged.groupBy("conv_id", "range").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("conv_id").orderBy("range")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy(*order))
    return (ranged.withColumn("at", within).join(sizes.select("conv_id", "range", earlier.alias("before")), ["conv_id", "range"])
            .select("conv_id", (F.col("before") + F.col("at")).alias("depth"), "code", "code2", "words"))


def _halved(rows: DataFrame, height: int, values: list[str], gather, join, later: bool, scratch: Scratch) -> DataFrame:
    """For each row (``conv_id``, ``depth``), its ``values`` gathered over all earlier rows of the conversation, or all later ones.

    Two neighbouring blocks form one of the next step. What lies before (after)
    that one lies before (after) both, and the lower (upper) one has its
    neighbour in addition.
    """
    if height <= 1:
        return rows.select("conv_id", "depth", *(F.lit(0).cast("long").alias(v) for v in values))
    side = F.col("depth") % 2 == (1 if later else 0)
    pairs = scratch.keep(rows.groupBy("conv_id", F.expr("depth div 2").alias("depth")).agg(
        *(gather(v).alias(v) for v in values),
        *(F.coalesce(gather(F.when(side, F.col(v))), F.lit(0)).cast("long").alias(f"side_{v}") for v in values)))
    outer = _halved(pairs, (height + 1) // 2, values, gather, join, later, scratch)
    around = outer.join(pairs.select("conv_id", "depth", *(f"side_{v}" for v in values)), ["conv_id", "depth"])
    own = rows.select("conv_id", "depth", F.expr("depth div 2").alias("pair"), side.alias("side"))
    return own.join(around.withColumnRenamed("depth", "pair"), ["conv_id", "pair"]).select(
        "conv_id", "depth", *(F.when(F.col("side"), F.col(v)).otherwise(join(F.col(v), F.col(f"side_{v}"))).alias(v) for v in values))


def named_prefixes(turns: DataFrame, conversations: DataFrame | None, scratch: Scratch) -> tuple[DataFrame, int]:
    """One row for each conversation and depth: the node it passes (``name``, ``name2``) and that node's parent.

    A name combines 64-bit codes of the turns and their places, twice with other
    codes, so that equal names mean equal beginnings.
    """
    numbered = numbered_turns(turns, scratch)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    roots = ids.where("conv_id IS NOT NULL").distinct().select(
        "conv_id", *(F.lit(0).cast("long").alias(c) for c in ("depth", "code", "code2", "words")))
    placed = numbered.select("conv_id", "depth", *(F.xxhash64("depth", c).alias(c) for c in ("code", "code2")), "words")
    rows = scratch.keep(roots.unionByName(placed))
    height = (rows.agg(F.max("depth")).first()[0] or 0) + 1
    above = _halved(rows, height, ["code", "code2"], F.bit_xor, Column.bitwiseXOR, False, scratch)
    above = above.select("conv_id", "depth", F.col("code").alias("parent"), F.col("code2").alias("parent2"))
    named = rows.join(above, ["conv_id", "depth"]).select(
        "conv_id", "depth", "words", "parent", "parent2",
        F.col("code").bitwiseXOR(F.col("parent")).alias("name"), F.col("code2").bitwiseXOR(F.col("parent2")).alias("name2"))
    return scratch.keep(named), height


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, fed as they come, in order."""
    schema = pa.schema([("depth", pa.int64()), ("name", pa.int64()), ("name2", pa.int64()), ("ends_sha256", pa.string())])
    node, state = None, None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in NODE], axis=1)
        ids = batch.column("conv_id").to_pylist()
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
        done = []
        for first, last in zip(starts, starts[1:]):
            if first == last:
                continue
            key = tuple(keys[first].tolist())
            joined = ",".join(map(str, ids[first:last]))
            if key == node:
                state.update(f",{joined}".encode())
                continue
            if state is not None:
                done.append((*node, state.hexdigest()))
            node, state = key, hashlib.sha256(joined.encode())
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else ([],) * 4, schema)], schema=schema)
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*node, state.hexdigest()), schema)], schema=schema)


def _with_parents(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Each node with its parent's ``conv_id``. Parents of very many children are looked up apart, without moving the children."""
    key = ["parent_depth", "parent", "parent2"]
    parents = nodes.where("n_children > 0").select(
        *(F.col(c).alias(k) for c, k in zip(NODE, key)), "n_children", F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.withColumn("parent_depth", F.col("depth") - 1)
    wide = F.broadcast(parents.where(F.col("n_children") > fan_out).drop("n_children").withColumnRenamed("parent_conv_id", "wide"))
    looked = nodes.join(wide, key, "left")
    found = looked.where("wide IS NOT NULL").withColumn("parent_conv_id", F.col("wide"))
    rest = looked.where("wide IS NULL").join(parents.where(F.col("n_children") <= fan_out).drop("n_children"), key, "left")
    return found.unionByName(rest)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, fan_out: int = FAN_OUT) -> DataFrame:
    """One row for each node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest conversation that starts with the node's turns and
    ``parent_conv_id`` its parent's (null for the root, depth 0). ``n_convs`` counts
    these conversations, ``n_children`` the nodes one turn longer, ``n_leaves`` the
    childless nodes in the subtree. ``saved_tokens`` is how many words the subtree
    saves if each node's last text is kept once. ``ends_sha256`` identifies the
    conversations that end at the node: the SHA-256 of their ids in numerical
    order, joined by commas.

    A null role or text counts as empty; turns come in order of ``turn``, null
    first, equal ones in a fixed order. Repeated rows are turns of their own. Rows
    without ``conv_id`` are left out. ``conversations`` may name conversations that
    have no turns; they pass the root alone. No conversations give no rows.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    rows, height = named_prefixes(turns, conversations, scratch)
    shared = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.max("parent").alias("parent"), F.max("parent2").alias("parent2"))
    children = shared.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("name"), F.col("parent2").alias("name2"))
    nodes = scratch.keep(shared.join(children.agg(F.count("*").alias("n_children")), NODE, "left").fillna(0, ["n_children"]))

    # The path of its smallest conversation carries a node's own figures to all nodes above it.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
                       (F.col("n_children") == 0).cast("long").alias("leaves"))
    values = ["saved", "leaves", "turns"]
    paths = scratch.keep(rows.select("conv_id", *NODE).join(own, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaves"])
                         .withColumn("turns", F.lit(1).cast("long")))
    below = _halved(paths, height, values, F.sum, Column.__add__, True, scratch)
    grafted = paths.join(below.select("conv_id", "depth", *(F.col(v).alias(f"more_{v}") for v in values)), ["conv_id", "depth"])
    grafted = scratch.keep(grafted)
    totals = grafted.groupBy(*NODE).agg(F.sum(F.col("saved") + F.col("more_saved")).alias("saved_tokens"),
                                        F.sum(F.col("leaves") + F.col("more_leaves")).alias("n_leaves"))
    ends = (grafted.where("more_turns = 0").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(_digests, "depth long, name long, name2 long, ends_sha256 string"))
    full = _with_parents(nodes, fan_out).join(totals, NODE).join(ends, NODE, "left")
    return full.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                       F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
