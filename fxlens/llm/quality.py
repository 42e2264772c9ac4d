"""Quality scores from compression: text that a dictionary of good text shortens more is good.

Two Zstandard dictionaries are built, one from labelled good text and one from
labelled bad text. A text is compressed with each, and the difference of the two
sizes divided by their sum says which kind it resembles. The same is done for the
text's shape, in which every letter and digit is replaced by its kind, so that
capitals, symbols and word lengths count whatever the language. A logistic curve
fitted on other labelled texts turns the differences into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlens.llm.samples import labelled_sample

#: Texts are compressed in blocks of this many bytes, so that the dictionary counts throughout a long text.
BLOCK_BYTES = 4096
#: Labelled texts of each label that the model is fitted on, at most; half build the dictionary, half the curve.
FIT_ROWS = 2000
#: Labelled texts longer than this many characters aren't used for fitting; all texts are scored whole.
FIT_CHARS = 50_000
DICTIONARY_BYTES = 64_000
LEVEL = 1
NO_WEIGHTS = (0.0, 0.0, 0.0, 0.0)

#: A text's shape: lower-case letters and bytes beyond ASCII become a, capitals A and digits 0.
SHAPE = bytes(0x61 if 0x61 <= b < 0x7B or b >= 0x80 else 0x41 if 0x41 <= b < 0x5B else 0x30 if 0x30 <= b < 0x3A else b for b in range(256))


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries (good text, bad text, good shapes, bad shapes) and the curve's weights, intercept first."""

    dictionaries: tuple[bytes, ...]
    weights: tuple[float, ...]

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """Holds the compressors of one task."""

    def __init__(self, model: QualityModel):
        self.weights = np.array(model.weights)
        self.compressors = [
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), level=LEVEL, write_content_size=False, write_dict_id=False)
            for d in model.dictionaries
        ]

    def features(self, text: bytes) -> tuple[float, float, float]:
        """The normalised size differences of the text and of its shape, and the compressed share; 0 for an empty text."""
        if not text or not self.compressors:
            return 0.0, 0.0, 0.0
        good, bad, good_shape, bad_shape = (
            sum(len(c.compress(form[i : i + BLOCK_BYTES])) for i in range(0, len(form), BLOCK_BYTES))
            for c, form in zip(self.compressors, [text] * 2 + [text.translate(SHAPE)] * 2)
        )
        return (bad - good) / (bad + good), (bad_shape - good_shape) / (bad_shape + good_shape), min(good, bad) / len(text)

    def score(self, text: bytes) -> float:
        return float(_curve(np.array([self.features(text)]), self.weights)[0])


def _curve(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    z = np.clip(weights[0] + x @ weights[1:], -30, 30)
    return 1 / (1 + np.exp(-z))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, both labels weighted alike, with a slight ridge."""
    scale = x.std(axis=0) + 1e-9
    a = np.column_stack([np.ones(len(x)), x / scale])
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    w = np.zeros(a.shape[1])
    ridge = np.eye(len(w)) * 1e-2 * len(y) / 100
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + ridge, a.T @ (weight * (p - y)) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return np.concatenate([w[:1], w[1:] / scale])


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id") -> QualityModel:
    """Fit on a bounded sample of labelled texts (see ``FIT_ROWS`` and ``FIT_CHARS``).

    The sample is the labels with the smallest hashes of ``key``, so it is the
    same on every run, and only its texts leave the table of documents. Labels
    other than 0 and 1 and rows without text are left out. Without texts of both
    labels the model gives every text 0.5.
    """
    sample = labelled_sample(docs, labels, (0, 1), FIT_ROWS, FIT_CHARS, text, label, key)
    bad, good = ([t.encode() for t in sample[k]] for k in (0, 1))
    if min(len(bad), len(good)) < 2:
        return QualityModel((), NO_WEIGHTS)
    shapes = [[t.translate(SHAPE) for t in part[::2]] for part in (good, bad)]
    dictionaries = tuple(_dictionary(part) for part in (good[::2], bad[::2], *shapes))
    scorer = QualityModel(dictionaries, NO_WEIGHTS).scorer()
    x = np.array([scorer.features(t) for t in good[1::2] + bad[1::2]])
    y = np.array([1] * len(good[1::2]) + [0] * len(bad[1::2]))
    return QualityModel(dictionaries, tuple(_fit_curve(x, y).tolist()))


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the raw text itself where there is too little to train on."""
    blocks = [t[i : i + BLOCK_BYTES] for t in texts for i in range(0, len(t), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def quality_scores(docs: DataFrame, model: QualityModel, text: str, keep: list[Column], types: str) -> DataFrame:
    """The columns ``keep`` (with their SQL ``types``) and ``score``, the probability of good text, for every row."""
    names = [f"k{i}" for i in range(len(keep))]
    rows = docs.select(*(c.alias(n) for c, n in zip(keep, names)), F.col(text).cast("binary").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            scores = [scorer.score(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(scores, pa.float64())], [*names, "score"])

    kinds = [f"{n} {k}" for n, k in zip(names, types.split(","))]
    return rows.mapInArrow(score, ", ".join([*kinds, "score double"]))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labels.

    Documents whose id has the remainder 1 when the CRC-32 of its digits is
    divided by 3 are held out: their labels are never read.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    model = fit_quality(docs, labels)
    return quality_scores(docs, model, "text", [F.col("doc_id"), held_out], "bigint,boolean").select(
        F.col("k0").alias("doc_id"), F.col("k1").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the classifier, fitted on their labels, doesn't reject."""
    model = fit_quality(docs, labels)
    columns = docs.columns

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            texts = batch.column(columns.index("text")).cast(pa.binary())
            yield batch.filter(pa.array([scorer.score(t.as_py() or b"") >= least for t in texts], pa.bool_()))

    return docs.mapInArrow(good, docs.schema)
