"""Text quality from how well a text compresses with dictionaries of good and of bad text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import keyed_texts

LEVEL = 3
PIECE = 2_000


@dataclass
class QualityModel:
    """Two compression dictionaries and the calibration of their difference.

    ``weights`` belong to the terms of ``_terms``; with an empty dictionary (no
    labels of one kind) every text gets ``base``, the share of good labels.
    """

    good: bytes
    bad: bytes
    weights: np.ndarray
    base: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not (self.good and self.bad):
            return np.full(len(texts), self.base)
        return 1 / (1 + np.exp(-np.clip(_terms(self._sizes(texts)) @ self.weights, -500, 500)))

    def _sizes(self, texts: list[bytes]) -> np.ndarray:
        good, bad = (_compressor(d) for d in (self.good, self.bad))
        return np.array([(len(t), len(good.compress(t)), len(bad.compress(t))) for t in texts], float).reshape(-1, 3)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))


def _terms(sizes: np.ndarray) -> np.ndarray:
    """The normalised size difference, with what it depends on: how long the
    text is and how far it compresses at all; products let these bend the curve."""
    length, good, bad = sizes.T
    base = np.stack([
        10 * (bad - good) / np.maximum(good, bad), np.log((good + 20) / (length + 20)), np.log(length + 20) / 5,
        np.ones(len(length)),
    ], axis=1)
    left, right = np.triu_indices(base.shape[1])
    return base[:, left] * base[:, right]


def _dictionary(texts: list[bytes], size: int) -> bytes:
    pieces = [t[i : i + PIECE] for t in texts for i in range(0, len(t), PIECE)]
    try:
        return zstandard.train_dictionary(size, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"\n".join(pieces)[-size:]


def _logistic(terms: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(terms.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        slope = terms.T @ (labels - chance) - penalty * weights
        curve = (terms * (chance * (1 - chance))[:, None]).T @ terms + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 16_000, sample_bytes: int = 1 << 26, dictionary_bytes: int = 1 << 15
) -> QualityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks.

    The model is fitted on the driver, on about ``sample_rows`` labelled rows
    chosen by a hash of their id, or fewer if their texts would exceed about
    ``sample_bytes``; the share is the same wherever a row is stored.
    Half of them train the dictionaries, the other half the calibration.
    Labels that are null, or whose document is missing, are left out.
    """
    labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")
    ).where("doc_id is not null and quality in (0, 1)")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sizes = texts.select("doc_id", F.octet_length("text").cast("long").alias("size"))
    labelled_bytes = sizes.join(labels, "doc_id").agg(F.sum("size")).first()[0] or 0
    share = min(1.0, sample_rows / max(1, labels.count()), sample_bytes / max(1, labelled_bytes))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # the sample's size is bounded by the share
    rows = [(doc_id, quality, text.encode())
            for doc_id, text, quality in texts.join(F.broadcast(chosen), "doc_id").toLocalIterator()]
    rows.sort()
    base = float(np.mean([q for _, q, _ in rows])) if rows else 0.5
    good, bad = (_dictionary([t for _, q, t in rows[::2] if q == kind], dictionary_bytes) for kind in (1, 0))
    model = QualityModel(good, bad, np.zeros(0), base)
    if good and bad:
        held = rows[1::2] or rows
        model.weights = _logistic(_terms(model._sizes([t for _, _, t in held])), np.array([q for _, q, _ in held], float))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``score`` (0 to 1, higher is better) of every row.

    Only the whole text counts. A null text is scored as an empty one, and equal
    texts get equal scores.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sent.value.scores(texts), pa.float64())],
                ["doc_id", "text_key", "score"])

    return keyed_texts(docs).select("doc_id", "text_key", "text").mapInArrow(score, "doc_id long, text_key long, score double")
