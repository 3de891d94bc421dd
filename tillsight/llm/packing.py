"""Packs documents into training sequences, next to documents that resemble them.

The corpus is first put in order of each document's most telling tokens, so that
documents on one subject meet in one shard wherever they were stored. Each shard
gets a BM25 index over token ids. A seed document's tokens retrieve unused
neighbours, which fill its window in order of score. The statistics behind the
scores cover the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.repeated_passages import positions_within
from tillsight.llm.tokens import token_ids
from tillsight.session import ensure_checkpoint_dir

VOCABULARY = 1 << 16
SUBJECT_TOKENS = 4
K1, B = 1.2, 0.75
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def _distinct(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, token and frequency of the different tokens of each document."""
    pairs, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes) * VOCABULARY + ids, return_counts=True)
    return pairs // VOCABULARY, pairs % VOCABULARY, counts


def _bm25(count: np.ndarray, rarity: np.ndarray, size: np.ndarray, mean_size: float) -> np.ndarray:
    return rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * size / mean_size))


def _corpus_statistics(tokenized: DataFrame) -> tuple[np.ndarray, float, int]:
    """In how many documents each token occurs, as its inverse document frequency
    (0 if in one only, as it leads to no other), the mean number of tokens of a
    document and the number of all tokens. There are at most ``VOCABULARY``
    different ones, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total, held = 0, 0, np.zeros(VOCABULARY, np.int64)
        for batch in batches:
            texts = [np.frombuffer(t, np.uint16) for t in batch.column("ids").to_pylist()]
            sizes = np.array([len(t) for t in texts], np.int64)
            for part in range(0, len(texts), 1_000):
                own = slice(part, part + 1_000)
                held += np.bincount(_distinct(np.concatenate(texts[own]), sizes[own])[1], minlength=VOCABULARY)
            documents, total = documents + len(texts), total + int(sizes.sum())
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*used.tolist(), -1, -2], pa.int64()), pa.array([*held[used].tolist(), documents, total], pa.int64())],
            ["token", "n"])

    counts = dict(
        tokenized.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toLocalIterator())
    documents, total = counts.pop(-1, 0), counts.pop(-2, 0)
    held = np.zeros(VOCABULARY)
    held[list(counts)] = list(counts.values())
    rarity = np.where(held > 1, np.log1p((documents - held + 0.5) / (held + 0.5)), 0)
    return rarity, max(1.0, total / max(1, documents)), total


def _by_subject(tokenized: DataFrame, rarity: np.ndarray, mean_size: float, parts: int) -> DataFrame:
    """The documents in ``parts`` ranges of their ``SUBJECT_TOKENS`` tokens of most
    weight. ``place`` differs for each row, so that a subject of any size can be cut."""
    sent = tokenized.sparkSession.sparkContext.broadcast(rarity)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            if batch.num_rows == 0:
                continue
            texts = [np.frombuffer(t, np.uint16) for t in batch.column("ids").to_pylist()]
            sizes = np.array([len(t) for t in texts])
            document, token, count = _distinct(np.concatenate(texts), sizes)
            ranked = np.lexsort((-_bm25(count, sent.value[token], sizes[document], mean_size), document))
            turn = positions_within(np.bincount(document, minlength=len(texts)))
            subject = np.zeros((len(texts), SUBJECT_TOKENS), np.int64)
            best = turn < SUBJECT_TOKENS
            subject[document[best], turn[best]] = token[ranked[best]]
            keys = (subject << np.arange(16 * (SUBJECT_TOKENS - 1), -1, -16)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(keys), pa.array(place + np.arange(len(texts)))],
                ["doc_id", "ids", "subject", "place"])
            place += len(texts)

    named = tokenized.mapInArrow(name, "doc_id long, ids binary, subject long, place long").checkpoint()
    return named.repartitionByRange(parts, "subject", "place").sortWithinPartitions("subject", "place").select("doc_id", "ids")


class _Shard:
    """Documents with their inverted index: the documents and BM25 weights of
    token t are at ``lists[t]:lists[t + 1]``. Tokens that over an eighth of the
    documents hold would fill most of these lists; their weights are ``columns`` of
    a table with a row per document instead."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, mean_size: float):
        sizes = np.array([len(t) for t in texts])
        document, token, count = _distinct(np.concatenate(texts), sizes)
        weight = _bm25(count, rarity[token], sizes[document], mean_size)
        order = np.argsort(token, kind="stable")
        self.documents, self.weights = document[order], weight[order]
        self.lists = np.searchsorted(token[order], np.arange(VOCABULARY + 1))
        common = np.flatnonzero(np.diff(self.lists) * 8 > len(texts))
        self.column = np.full(VOCABULARY, -1)
        self.column[common] = np.arange(len(common))
        self.columns = np.zeros((len(texts), len(common)), np.float32)
        held = self.column[token] >= 0
        self.columns[document[held], self.column[token[held]]] = weight[held]
        # each document asks with all of its tokens that others have
        asks = (np.diff(self.lists)[token] > 1) & (weight > 0)
        self.queries = token[asks]
        self.first_query = np.searchsorted(document[asks], np.arange(len(texts) + 1))

    def neighbours(self, seed: int, free: np.ndarray) -> np.ndarray:
        """Documents that share tokens with ``seed`` and are free, best first."""
        tokens = self.queries[self.first_query[seed] : self.first_query[seed + 1]]
        asked = np.zeros(self.columns.shape[1], np.float32)
        column = self.column[tokens]
        asked[column[column >= 0]] = 1
        scores = (self.columns @ asked).astype(np.float64)
        spans = [slice(self.lists[t], self.lists[t + 1]) for t in tokens[column < 0].tolist()]
        if spans:
            scores += np.bincount(
                np.concatenate([self.documents[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), len(free))
        found = np.flatnonzero((scores > 0) & free)
        return found[np.argsort(-scores[found], kind="stable")]


def _fill(texts: list[np.ndarray], shard: _Shard, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of ``(document, start, length)`` that together hold every token once.

    All have ``window`` tokens, but for the rest at the end, which is cut into
    powers of two, so that nothing needs padding."""
    sizes = np.array([len(t) for t in texts])
    done = np.zeros(len(texts), np.int64)
    free = np.ones(len(texts), bool)
    sequence: list[tuple[int, int, int]] = []
    room, following = window, 0
    waiting: list[int] = []  # neighbours of the window's seed, the best one last
    current = -1
    while True:
        if current < 0:
            while waiting and not free[waiting[-1]]:
                waiting.pop()
            if waiting:
                current = waiting.pop()
            else:
                while following < len(texts) and not free[following]:
                    following += 1
                if following == len(texts):
                    break
                current = following
                free[current] = False
                waiting = shard.neighbours(current, free)[::-1].tolist()
            free[current] = False
        length = int(min(room, sizes[current] - done[current]))
        sequence.append((current, int(done[current]), length))
        done[current] += length
        room -= length
        if done[current] == sizes[current]:
            current = -1
        if room == 0:
            yield sequence
            sequence, room = [], window
            # what is left of the last document seeds the next window
            waiting = shard.neighbours(current, free)[::-1].tolist() if current >= 0 and sizes[current] - done[current] < window else []
    left = window - room
    while left:
        part, length = [], 1 << (left.bit_length() - 1)
        left -= length
        while length:
            document, start, size = sequence[0]
            taken = min(size, length)
            part.append((document, start, taken))
            length -= taken
            sequence[0] = (document, start + taken, size - taken)
            if taken == size:
                sequence.pop(0)
        yield part


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2, shard_tokens: int = 2_000_000
) -> DataFrame:
    """Cut and arrange all documents into sequences of ``window`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``doc_tokens`` (all tokens of the document, with the closing
    ``end_id``), ``sequence_id`` and ``offset`` (its place in the sequence).
    Every token lies in exactly one piece. A shard's last tokens form sequences
    whose lengths are powers of two; the others are full.

    Documents are packed with others of their shard: about ``shard_tokens`` that
    follow each other when the corpus is ordered by subject. A null text consists of its closing token. Repeated
    rows are packed once each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    tokenized = token_ids(docs, tokenizer_file, end_id).checkpoint()
    rarity, mean_size, total = _corpus_statistics(tokenized)
    ordered = _by_subject(tokenized, rarity, mean_size, max(1, round(total / shard_tokens)))
    sent = docs.sparkSession.sparkContext.broadcast(rarity)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for names, texts in _shards(batches, shard_tokens):
            rows = []
            for sequence in _fill(texts, _Shard(texts, sent.value, mean_size), window):
                offset = 0
                for document, start, length in sequence:
                    ids = texts[document][start : start + length].astype("<u4")
                    rows.append((names[document], start, length, zlib.crc32(ids), len(texts[document]), number, offset))
                    offset += length
                number += 1
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return ordered.mapInArrow(pack, PIECES)


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    names: list[int | None] = []
    texts: list[np.ndarray] = []
    held = 0
    for batch in batches:
        for name, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
            names.append(name)
            texts.append(np.frombuffer(ids, np.uint16))
            held += len(texts[-1])
            if held >= size:
                yield names, texts
                names, texts, held = [], [], 0
    if texts:
        yield names, texts
