"""Give documents rates so that the corpus holds each domain's target share of tokens.

A document can belong to several domains in part. A classifier fitted on labelled
texts gives its posterior for each domain. The expected tokens of a domain are the
sum over documents of rate x tokens x posterior. The rates that bring these sums to
their targets are fitted by projected gradient steps on the squared error. A step
needs one number for each domain, so documents are never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlens.llm.samples import labelled_sample
from fxlens.llm.text import pieces, words_of
from fxlens.llm.work import Scratch

#: Target share of tokens by language.
TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.18, "es": 0.12}
#: Labelled texts of each domain that the classifier is fitted on, at most, and the longest of them in characters.
FIT_ROWS = 500
FIT_CHARS = 50_000
_SLOTS = 1 << 16


@dataclass(frozen=True)
class DomainModel:
    """Log-odds of hashed words for each domain, the domains' priors, and how sharply evidence counts."""

    odds: np.ndarray
    prior: np.ndarray
    sharpness: float

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of words, and a row of posteriors for each text; a text without words gets the priors."""
        counts, evidence = _evidence(self.odds, texts)
        return counts, _posteriors(self.prior, self.sharpness, evidence)


def _evidence(odds: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words, and a row of summed log-odds for each text, relative to the root of that number."""
    words = words_of(texts)
    slots = (words.code >> np.uint64(48)).astype(np.int64)
    sums = np.column_stack([np.bincount(words.text, weights=odds[slots, k], minlength=len(texts)) for k in range(odds.shape[1])])
    return words.counts, sums / np.sqrt(np.maximum(words.counts, 1))[:, None]


def _posteriors(prior: np.ndarray, sharpness: float, evidence: np.ndarray) -> np.ndarray:
    z = np.log(prior) + sharpness * evidence
    p = np.exp(z - z.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def fit_domains(docs: DataFrame, labels: DataFrame, domains: tuple, text: str = "text", label: str = "lang", key: str = "doc_id") -> DomainModel:
    """Naive Bayes over hashed words on half of a bounded sample; the other half sets the sharpness by likelihood.

    Rows without a label or text are left out. A domain without any labelled text
    keeps its prior and no evidence.
    """
    sample = labelled_sample(docs, labels, domains, FIT_ROWS, FIT_CHARS, text, label, key)
    counts = np.full((_SLOTS, len(domains)), 0.1)
    for k, d in enumerate(domains):
        for _, texts in pieces(pa.array(sample[d][::2], pa.string())):
            counts[:, k] += np.bincount((words_of(texts).code >> np.uint64(48)).astype(np.int64), minlength=_SLOTS)
    share = np.log(counts / counts.sum(axis=0))
    odds = share - share.mean(axis=1, keepdims=True)
    odds[:, [not sample[d] for d in domains]] = 0
    prior = np.array([len(sample[d]) + 1.0 for d in domains])
    prior /= prior.sum()
    rest, truth = [t for d in domains for t in sample[d][1::2]], [k for k, d in enumerate(domains) for _ in sample[d][1::2]]
    if not rest:
        return DomainModel(odds, prior, 1.0)

    evidence = np.concatenate([_evidence(odds, texts)[1] for _, texts in pieces(pa.array(rest, pa.string()))])

    def loss(sharpness: float) -> float:
        p = _posteriors(prior, sharpness, evidence)
        return -np.log(np.maximum(p[np.arange(len(rest)), truth], 1e-12)).mean()

    return DomainModel(odds, prior, min((0.05 * 1.6**k for k in range(12)), key=loss))


def domain_posteriors(docs: DataFrame, model: DomainModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``tokens`` and ``posterior`` (an array in the order of the model's domains) for every row."""
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("tokens", T.LongType()),
                           T.StructField("posterior", T.ArrayType(T.DoubleType()))])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in pieces(batch.column(1)):
                tokens, p = model.posteriors(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.array(tokens.astype(np.int64)),
                                                  pa.array(list(p), pa.list_(pa.float64()))], schema.names)

    return docs.select(key, text).mapInArrow(classify, schema)


def rate_of(moves: list[list[float]], posterior: str, least: float = 0.0) -> Column:
    """The rate of a document after the ``moves`` that ``fit_rates`` found, from its posteriors."""
    rate = F.lit(1.0)
    for move in moves:
        rate = F.greatest(F.lit(float(least)), rate - sum(m * F.col(posterior)[k] for k, m in enumerate(move)))
    return rate


def fit_rates(members: DataFrame, shares: list[float], least: float = 0.0, grow: bool = False, steps: int = 25, close: float = 1e-5) -> list[list[float]]:
    """The steps, one number for each domain, that take all rates from 1 to their fitted values.

    ``members`` has ``tokens`` and ``posterior``; ``rate_of`` applies the steps.

    The targets are ``shares`` of all tokens or, with ``grow``, of the smallest
    total that needs no domain reduced. Rates start at 1 and never fall below
    ``least``. Each step moves against the gradient, scaled by the domains'
    products over the documents that can still move, and projects back. It ends
    when the domains' tokens are within ``close`` of their targets, as a share of
    the total, or no longer move. A target for a domain that no document belongs
    to can't be met; the others still are.
    """
    n = len(shares)
    share = np.array(shares, float) / sum(shares)
    moves, wanted, before = [], None, None
    for _ in range(steps):
        rate = rate_of(moves, "posterior", least)
        p = [F.col("posterior")[k] for k in range(n)]
        free = F.when(rate > least, F.col("tokens")).otherwise(F.lit(0)) if before is not None else F.col("tokens")
        sums = [F.sum(rate * F.col("tokens") * p[k]) for k in range(n)]
        products = [F.sum(free * p[i] * p[k]) for i in range(n) for k in range(n)]
        row = [float(x or 0) for x in members.agg(*(c.alias(f"c{i}") for i, c in enumerate(sums + products))).first()]
        now, scale = np.array(row[:n]), np.array(row[n:]).reshape(n, n)
        if wanted is None:
            total = max((now[k] / share[k] for k in range(n) if share[k] > 0), default=0.0) if grow else now.sum()
            wanted = share * total
        gap = now - wanted
        if total == 0 or np.abs(gap).max() <= close * total or before is not None and np.abs(gap - before).max() <= 1e-3 * close * total:
            break
        before = gap
        moves.append(np.linalg.lstsq(scale, gap, rcond=1e-9)[0].tolist())
    return moves


def copies(rate: Column, key: str, seed: int = 5) -> Column:
    """A whole number of copies whose expectation is ``rate``, drawn by a hash of the key."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + draw).cast("int")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens, posterior languages, rate and number of copies in a corpus of the target languages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_domains(docs, docs.select("doc_id", "lang"), tuple(TARGETS))
    members = Scratch(spark, "mixing").keep(domain_posteriors(docs, model))
    rate = rate_of(fit_rates(members, list(TARGETS.values())), "posterior")
    named = F.map_from_arrays(F.array(*map(F.lit, TARGETS)), "posterior")
    return members.select("doc_id", "tokens", named.alias("posterior"), rate.alias("rate")).withColumn("copies", copies(F.col("rate"), "doc_id"))


def mixed_documents(docs: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """The documents, repeated as the mix needs: every row stays at least once, and scarce domains come again.

    Repeated rows are whole copies. Columns are those of ``docs``.
    """
    model = fit_domains(docs, docs.select("doc_id", "lang"), tuple(targets))
    columns = docs.columns
    schema = T.StructType([*docs.schema, T.StructField("_posterior", T.ArrayType(T.DoubleType()))])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in pieces(batch.column(columns.index("text"))):
                _, p = model.posteriors(texts)
                yield pa.RecordBatch.from_arrays([*batch.slice(row, len(texts)).columns, pa.array(list(p), pa.list_(pa.float64()))], schema.names)

    members = Scratch(docs.sparkSession, "mixing").keep(domain_posteriors(docs, model))
    rate = rate_of(fit_rates(members, list(targets.values()), least=1.0, grow=True), "_posterior", least=1.0)
    return docs.mapInArrow(classify, schema).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies(rate, "doc_id")))).select(columns)
