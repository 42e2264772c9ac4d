"""Link all vectors whose cosine similarity reaches a threshold, by NN-descent.

Each vector keeps a short list of its nearest known neighbours. The lists start
from groups that random planes cut out of space, and improve round by round: all
vectors that one vector knows, or that know it, are compared with each other. Links
are the neighbours at or above the threshold, and connected components gather them.
A list that is full of links may have lost some. Such lists are enlarged by the whole
component and by the nearest vectors outside it, again and again until each holds one
below the threshold or nothing is left outside. A brute-force audit of a sample
measures the share of links found; further rounds follow while it is too low, and an
error if it stays so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlens.llm.components import connected_components
from fxlens.llm.work import Scratch

COSINE = 0.95
#: Neighbours that a vector keeps.
NEIGHBOURS = 8
#: Cuttings of space at the start, and again whenever the audit asks for more.
CUTTINGS = 8
#: Vectors compared with each other at once, at most.
BLOCK = 512
#: Rounds end when fewer than this share of the list entries are new.
SETTLED = 0.01
ROUNDS = 5
#: Vectors of the audit, and the share of their links that must be found.
AUDITED = 500
RECALL = 0.99
ATTEMPTS = 4


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    x = np.frombuffer(b"".join(v.as_buffer() for v in column), "<f8").reshape(len(column), -1)
    return x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` (smallest key), ``copies``, ``size`` and ``v`` (bytes of doubles) for each different usable vector.

    Vectors that are null, zero or hold null or non-finite components aren't usable.
    """
    x = F.col(vector).cast("array<double>")
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(x, lambda c: c != 0)
    same = vectors.where(sound).select(F.col(key).cast("long").alias("id"), x.alias("x")).groupBy("x").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column(2)
            at = lists.offsets.to_numpy()
            data = np.asarray(lists.values, dtype="<f8") + 0.0  # makes a negative zero positive
            v = [data[i:j].tobytes() for i, j in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(np.diff(at).astype(np.int64)), pa.array(v, pa.binary())], ["id", "copies", "size", "v"])

    return same.select("id", "copies", "x").mapInArrow(pack, "id bigint, copies bigint, size bigint, v binary")


def _compared(members: DataFrame, keys: list[str]) -> DataFrame:
    """The nearest neighbours of each vector outside its component among those that share ``keys``, in blocks of about ``BLOCK``."""
    sizes = members.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    block = F.pmod(F.xxhash64("id", *keys), F.ceil(F.col("_n") / BLOCK)).alias("_block")

    def nearest(table: pa.Table) -> pa.Table:
        ids, x = table.column("id").to_numpy(), _units(table.column("v"))
        k = min(NEIGHBOURS, len(ids) - 1)
        cosine = x @ x.T
        component = table.column("component").to_numpy()
        cosine[component[:, None] == component] = -2
        near = np.argpartition(-cosine, max(k - 1, 0), axis=1)[:, :k]
        found = np.take_along_axis(cosine, near, axis=1).ravel()
        outside = found > -2
        return pa.table({"id": np.repeat(ids, k)[outside], "other": ids[near.ravel()][outside], "cosine": found[outside]})

    return members.join(sizes, keys).select(*keys, block, "id", "component", "v").groupBy(*keys, "_block").applyInArrow(nearest, "id bigint, other bigint, cosine double")


def _cut(vectors: DataFrame, count: int, first: int) -> DataFrame:
    """Each vector once for each cutting, with the cell that random planes put it in."""
    planes = max(0, int(np.ceil(np.log2(max(1, count) / (BLOCK / 2)))))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = _units(part.column(2))
                for cutting in range(first, first + CUTTINGS):
                    normals = np.random.default_rng([cutting, int(size)]).normal(size=(int(size), planes))
                    cell = ((x @ normals > 0) * (1 << np.arange(planes))).sum(axis=1).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), cutting, np.int64)), part.column(1), pa.array(cell), part.column(0), part.column(2), part.column(3)],
                        ["cutting", "size", "cell", "id", "v", "component"])

    return vectors.select("id", "size", "v", "component").mapInArrow(cells, "cutting bigint, size bigint, cell bigint, id bigint, v binary, component bigint")


def _best(found: DataFrame) -> DataFrame:
    """The nearest ``NEIGHBOURS`` of each vector among all that were found."""
    once = found.groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
    lists = once.groupBy("id").agg(F.slice(F.sort_array(F.collect_list(F.struct("cosine", "other")), asc=False), 1, NEIGHBOURS).alias("near"))
    return lists.select("id", F.explode("near").alias("n")).select("id", "n.other", "n.cosine")


def _descend(graph: DataFrame, vectors: DataFrame, scratch: Scratch, inside: DataFrame | None = None) -> DataFrame:
    """Rounds of comparing the neighbours of neighbours, until the lists settle.

    ``inside`` holds neighbours within components, over which others may be found.
    """
    for _ in range(ROUNDS):
        ways = graph if inside is None else graph.unionByName(inside)
        known = ways.select(F.col("id").alias("centre"), F.col("other").alias("id"))
        back = ways.select(F.col("other").alias("centre"), "id")
        own = ways.select(F.col("id").alias("centre"), "id")
        members = known.unionByName(back).unionByName(own).distinct().join(vectors.select("id", "component", "v"), "id")
        after = scratch.keep(_best(graph.unionByName(_compared(members, ["centre"]))))
        new, total = after.join(graph.select("id", "other"), ["id", "other"], "left_anti").count(), after.count()
        scratch.drop(graph)
        graph = after
        if new <= SETTLED * total:
            break
    return graph


def _enlarged(graph: DataFrame, vectors: DataFrame, least: float, first: int, scratch: Scratch) -> tuple[DataFrame, int]:
    """The components of all links, with those that full lists had no room for, and the next unused cutting.

    A link is lost only if the lists of both its ends are full of links, so only such
    vectors are searched again. Each of them joins another component every time, so
    their components at least halve in number and the search ends.
    """
    links = graph.where(F.col("cosine") >= least).select("id", "other")
    groups, lists = scratch.keep(connected_components(links, "id", "other")), graph
    while True:
        full = lists.groupBy("id").agg(F.min("cosine").alias("least")).where(F.col("least") >= least).select("id")
        searched = scratch.keep(vectors.join(full, "id").join(groups, "id"))
        count = searched.count()
        if not count:
            return groups, first
        ids = searched.select("id", "component")
        inside = graph.join(ids, "id").join(ids.select(F.col("id").alias("other"), F.col("component").alias("c")), "other").where("component = c")
        lists = scratch.keep(_best(_compared(_cut(searched, count, first), ["cutting", "size", "cell"])))
        lists = _descend(lists, searched, scratch, inside.select("id", "other", "cosine"))
        first += CUTTINGS
        links = lists.where(F.col("cosine") >= least).select("id", "other")
        joined = groups.select("id", F.col("component").alias("other")).unionByName(links)
        groups = scratch.keep(connected_components(joined, "id", "other"))


def _counted(groups: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """For each vector in a component, how many others of it are linked with it; copies count each.

    A component of more than ``BLOCK`` vectors is compared part by part, and only counts leave a comparison.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("parts"))
    rows = (groups.join(sizes, "component").join(vectors, "id")
            .withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("every", F.sequence(F.lit(0), F.col("parts") - 1)))
    # Small components share a comparison, so that there isn't a task step for each.
    place = F.when(F.col("parts") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(1 << 12)))
    cells = [rows.select(place.alias("place"), F.explode("every").alias("against"), "part", F.lit(True).alias("asks"), "component", "id", "copies", "v"),
             rows.select(place.alias("place"), F.col("part").alias("against"), F.explode("every").alias("part"), F.lit(False).alias("asks"), "component", "id", "copies", "v")]

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("component")
        component, asks = table.column("component").to_numpy(), table.column("asks").to_numpy()
        ids, copies, links = [], table.column("copies").to_numpy(), []
        edges = np.flatnonzero(np.diff(component, prepend=component[0] - 1, append=component[-1] + 1))
        for i, j in zip(edges[:-1], edges[1:]):
            ask = asks[i:j]
            if ask.any() and not ask.all():
                x = _units(table.column("v").slice(i, j - i))
                linked = x[ask] @ x[~ask].T >= least
                ids.append(table.column("id").to_numpy()[i:j][ask])
                links.append(linked @ copies[i:j][~ask])
        joined = (np.concatenate(ids), np.concatenate(links)) if ids else (np.zeros(0, np.int64),) * 2
        return pa.table({"id": joined[0], "links": joined[1].astype(np.int64)})

    parts = cells[0].unionByName(cells[1]).groupBy("place", "part", "against").applyInArrow(count, "id bigint, links bigint")
    return parts.groupBy("id").agg(F.sum("links").alias("links"))


def audit(vectors: DataFrame, counts: DataFrame, least: float) -> float:
    """The share of links found, over ``AUDITED`` vectors that are compared with all others."""
    asked = vectors.select("id", "size", "v").orderBy(F.xxhash64(F.lit(3), "id")).limit(AUDITED).toArrow()
    if not asked.num_rows:
        return 1.0

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch.column(1).to_numpy()):
                part, mine = (t.filter(pa.array(t.column("size").to_numpy() == size)) for t in (batch, asked))
                if mine.num_rows:
                    n = (_units(mine.column("v")) @ _units(part.column("v")).T >= least) @ part.column("copies").to_numpy()
                    yield pa.RecordBatch.from_arrays([pa.array(mine.column("id").to_numpy()), pa.array(n.astype(np.int64))], ["id", "n"])

    true = vectors.select("id", "size", "copies", "v").mapInArrow(links, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    own = vectors.select("id", "copies")
    row = (true.join(own, "id").join(counts, "id", "left").select((F.col("n") - F.col("copies")).alias("true"), (F.coalesce("links", "copies") - F.col("copies")).alias("found"))
           .agg(F.sum("true"), F.sum("found"), F.sum((F.col("true") > 0).cast("int")), F.sum((F.col("found") >= F.col("true")).cast("int") * (F.col("true") > 0).cast("int"))).first())
    # Both by links and by vectors, so that one group with very many links doesn't hide the rest.
    return min(row[1] / row[0], row[3] / row[2]) if row[0] else 1.0


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every vector; keys must be unique integers.

    ``component_id`` is the smallest key reachable over links, ``kept`` marks the
    vector that has it. Unusable vectors and those of another length link with nothing.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    alone = scratch.keep(distinct_vectors(vectors, key, vector))
    graph, first = None, 0
    for _ in range(ATTEMPTS):
        own = alone.withColumn("component", F.col("id"))
        found = _compared(_cut(own, alone.count(), first), ["cutting", "size", "cell"])
        graph = scratch.keep(_best(found if graph is None else found.unionByName(graph)))
        graph = _descend(graph, own, scratch)
        first += CUTTINGS
        groups, first = _enlarged(graph, alone, cosine, first, scratch)
        counts = scratch.keep(_counted(groups, alone, cosine))
        recall = audit(alone, counts, cosine)
        if recall >= RECALL:
            break
    else:
        raise RuntimeError(f"only {recall:.4f} of the links between vectors were found, less than {RECALL}")
    classes = alone.join(groups, "id", "left").join(counts, "id", "left").select(
        "v", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", "copies") - 1).alias("n_links"))

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = [None if x is None or None in x else (np.array(x, "<f8") + 0.0).tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(v, pa.binary())], schema.names)

    every = vectors.select(F.col(key).cast("long"), F.col(vector).cast("array<double>")).mapInArrow(pack, schema)
    return every.join(classes, "v", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.col(key) == F.col("component_id"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings."""
    return linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
