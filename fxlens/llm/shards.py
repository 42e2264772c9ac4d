"""Shuffle a table of any size into shards, in two passes.

The first pass scatters the rows over buckets small enough for one task's memory,
by a seeded hash that gives every row, copies included, a place of its own. The
second pass shuffles each bucket (Fisher-Yates, seeded) and writes it. The buckets
in order are one random order of all rows, which is cut into shards whose numbers
of rows differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlens.llm.work import Scratch

SHARDS = 40
#: Text held by one bucket, about.
BUCKET_BYTES = 16_000_000
#: What a row counts for beside its text.
ROW_BYTES = 16


def row_size(text: str = "text"):
    """UTF-8 bytes of the text (a null has none) and ``ROW_BYTES``."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def shuffled_shards(df: DataFrame, shards: int = SHARDS, seed: int = 1, text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows and columns of ``df`` with ``shard`` (0 to shards - 1) and ``slot`` (its place there, from 0).

    Columns of ``df`` that have these names are replaced. Null and empty texts
    are rows like any other. An empty table gives no rows. The scattered rows
    are kept as a table in the shared checkpoint folder, so a lost executor
    can't change which bucket a row went to.
    """
    columns = [c for c in df.columns if c not in ("shard", "slot")]
    scratch = Scratch(df.sparkSession, "shards")
    row = F.struct(*(F.col(c) for c in columns))
    place = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = scratch.keep(df.select(place.alias("place"), row_size(text).alias("size"), row.alias("row")))

    total, rows = scattered.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    buckets = int(total // bucket_bytes) + 1
    bucket = F.pmod("place", F.lit(buckets)).cast("int").alias("bucket")
    counts = scattered.groupBy(bucket).agg(F.count("*").alias("n"))
    # One row for each bucket_bytes of input: small enough to be sent to every task.
    offsets = counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("offset"))

    # Sorted by place first, the shuffle's result depends on the seed alone.
    dealt = (scattered.select(bucket, F.struct("place", "row").alias("r"))
             .repartition(min(buckets, 100_000), "bucket")
             .groupBy("bucket").agg(F.sort_array(F.collect_list("r")).alias("r"))
             .select("bucket", F.posexplode(F.shuffle("r", seed)).alias("at", "r"))
             .join(F.broadcast(offsets), "bucket"))
    at = F.col("offset") + F.col("at")
    # The first `long` shards hold one row more than the others.
    short, long = divmod(rows, shards)
    cut = long * (short + 1)
    shard = F.when(at < cut, F.floor(at / (short + 1))).otherwise(long + F.floor((at - cut) / max(short, 1)))
    slot = F.when(at < cut, F.pmod(at, F.lit(short + 1))).otherwise(F.pmod(at - cut, F.lit(max(short, 1))))
    return dealt.select("r.row.*", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def write_shards(df: DataFrame, path: str, shards: int = SHARDS, seed: int = 1, text: str = "text") -> None:
    """Write the shuffled rows to ``path``, one folder ``shard=N`` each; a bucket goes to the shards that it reaches into."""
    shuffled_shards(df, shards, seed, text).write.partitionBy("shard").option("compression", "zstd").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as 40 shuffled shards of equal row counts and report where each one went."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scratch = Scratch(spark, "document-shards")
    path = f"{scratch.root}/shards"
    write_shards(docs, path)
    # An empty table leaves no files to take the columns from.
    written = spark.read.schema(T.StructType([*docs.schema, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])).parquet(path)
    return written.select(
        "doc_id", row_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))
