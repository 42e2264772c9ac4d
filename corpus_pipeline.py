"""Turn a table of documents into shuffled training shards, stage by stage.

Low-quality documents go first, then all but one of each group of similar
documents, then documents that hold benchmark passages. What is left is mixed to
the target shares of languages, by repeating scarce ones, and dealt into shards.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlens.llm.benchmarks import without_benchmark
from fxlens.llm.jaccard import one_of_each_group
from fxlens.llm.mixing import mixed_documents
from fxlens.llm.quality import keep_good
from fxlens.llm.shards import shuffled_shards
from fxlens.llm.work import Scratch


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a compression classifier, fitted on the quality labels, doesn't reject."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return one_of_each_group(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no twentieth of the words stands in the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def language_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of scarce languages repeated until the languages' shares of tokens are as wanted."""
    return mixed_documents(docs)


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows in random order, with the shard and the slot that each one belongs to."""
    return shuffled_shards(docs)


STAGES = [
    ("quality", good_quality),
    ("similar documents", one_of_similar),
    ("benchmark", clean_of_benchmark),
    ("language mix", language_mix),
    ("shards", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Each stage's result is written before the next one reads it."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
