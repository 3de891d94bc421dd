"""A positional inverted index of a corpus, and phrase search over it.

The index is split by documents: each row holds the postings of one block of
texts, so it is written without a shuffle, grows by rows only, and can be kept
as a table and searched again. A phrase is looked up from its rarest words: the
posting list of each further word, moved by the word's offset in the phrase,
keeps or drops the places found so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.documents import keyed_texts
from tillsight.llm.text_arrays import ALPHANUMERIC, merged_spans, text_blocks

INDEX_SCHEMA = (
    "doc_ids array<long>, text_keys array<long>, first_word array<long>, terms binary, lists binary, positions binary"
)
FOUND_SCHEMA = (
    "doc_id long, text_key long, n_words long, matches array<struct<item:string, start:long, stop:long, exact:boolean>>"
)
_MATCHES = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("exact", pa.bool_())]))


def positional_index(docs: DataFrame) -> DataFrame:
    """Postings of all words of ``docs``, one row per block of documents.

    Words are lower-cased runs of letters, digits and non-ASCII characters.
    ``terms`` are their sorted 64-bit hashes, ``positions[lists[i]:lists[i + 1]]``
    the places of term i, counted over the words of the whole block.
    """
    return keyed_texts(docs).select("doc_id", "text_key", "text").mapInArrow(_postings, INDEX_SCHEMA)


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the index for batches of ``doc_id``, ``text_key`` and ``text``."""
    for batch in batches:
        for block in text_blocks(batch.column("text"), lower=True):
            words = block.words(ALPHANUMERIC)
            hashes = words.hashes()
            order = np.argsort(hashes, kind="stable")
            terms, lists = np.unique(hashes[order], return_index=True)
            rows = slice(block.first_row, block.first_row + block.rows)
            yield pa.RecordBatch.from_pydict({
                "doc_ids": pa.array([batch.column("doc_id")[rows].to_pylist()], pa.list_(pa.int64())),
                "text_keys": pa.array([batch.column("text_key")[rows].to_pylist()], pa.list_(pa.int64())),
                "first_word": pa.array([words.first.tolist()], pa.list_(pa.int64())),
                "terms": [terms.tobytes()],
                "lists": [np.append(lists, len(order)).astype(np.int32).tobytes()],
                "positions": [order.astype(np.int32).tobytes()],
            })


@dataclass
class Phrases:
    """Some phrases of at most ``words.shape[1]`` words: row i of ``words``
    holds the ``lengths[i]`` words of a phrase of item ``owner[i]``, as numbers
    in ``vocabulary``."""

    items: list[str]
    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    owner: np.ndarray


def phrase_blocks(items: DataFrame, length: int, block_words: int = 1_000_000) -> Iterator[Phrases]:
    """All windows of ``length`` words of the texts of ``items`` (``item_id``,
    ``text``), in blocks of bounded size. A shorter text is one phrase; a text
    without words has none."""
    names: list[str] = []
    texts: list[str] = []
    size = 0
    for item, text in items.select(items["item_id"].cast("string"), items["text"].cast("string")).toLocalIterator():
        if text:
            names.append("" if item is None else item)
            texts.append(text)
            size += len(text)
        if size >= block_words:
            yield _phrases(names, texts, length)
            names, texts, size = [], [], 0
    if texts:
        yield _phrases(names, texts, length)


def _phrases(names: list[str], texts: list[str], length: int) -> Phrases:
    rows, lengths, owner = [], [], []
    for block in text_blocks(pa.array(texts), lower=True):
        words = block.words(ALPHANUMERIC)
        hashes = words.hashes()
        for row in range(block.rows):
            own = hashes[words.first[row] : words.first[row + 1]]
            if len(own):
                size = min(length, len(own))
                windows = np.lib.stride_tricks.sliding_window_view(own, size)
                rows.append(np.pad(windows, ((0, 0), (0, length - size)), constant_values=own[0]))
                lengths += [size] * len(windows)
                owner += [block.first_row + row] * len(windows)
    found = np.concatenate(rows) if rows else np.zeros((0, length), np.uint64)
    vocabulary, words = np.unique(found, return_inverse=True)
    return Phrases(names, vocabulary, words.reshape(found.shape), np.array(lengths, np.int64), np.array(owner, np.int64))


def _places(phrases: Phrases, first_word: np.ndarray, terms: np.ndarray, lists: np.ndarray,
            positions: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase, start and exactness of every match in one row of the index."""
    term = np.searchsorted(terms, phrases.vocabulary)
    known = terms[np.minimum(term, len(terms) - 1)] == phrases.vocabulary
    term = np.where(known, term, 0)
    frequency = np.where(known, lists[term + 1] - lists[term], 0)[phrases.words]
    used = np.arange(phrases.words.shape[1]) < phrases.lengths[:, None]
    phrase = np.flatnonzero(((frequency > 0) | ~used).all(axis=1))
    rarity = np.argsort(np.where(used, frequency, np.iinfo(np.int64).max)[phrase], axis=1, kind="stable")
    rarest = term[phrases.words[phrase, rarity[:, 0]]] if len(phrase) else phrase
    sizes = lists[rarest + 1] - lists[rarest]
    which = np.repeat(np.arange(len(phrase)), sizes)
    at = np.repeat(lists[rarest] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
    start = positions[at] - rarity[which, 0]
    exact = np.ones(len(start), bool)
    # postings ordered by (term, position), so one search tells whether a term is near a place
    room = int(first_word[-1]) + 2 * (slop + phrases.words.shape[1]) + 2
    postings = np.repeat(np.arange(len(terms)), np.diff(lists)) * room + positions
    document = np.searchsorted(first_word, start + rarity[which, 0], "right") - 1
    inside = (start >= first_word[document]) & (start + phrases.lengths[phrase[which]] <= first_word[document + 1])
    which, start, exact = which[inside], start[inside], exact[inside]
    for turn in range(1, phrases.words.shape[1]):
        offset = rarity[which, turn]
        relevant = turn < phrases.lengths[phrase[which]]
        base = term[phrases.words[phrase[which], offset]] * room
        wanted = base + start + offset
        low = np.maximum(wanted - slop, base)
        near = postings[np.minimum(np.searchsorted(postings, low), len(postings) - 1)]
        keep = ~relevant | ((near >= low) & (near <= wanted + slop))
        if slop:
            hit = postings[np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)] == wanted
            exact &= hit | ~relevant
        which, start, exact = which[keep], start[keep], exact[keep]
    return phrase[which], start, exact


def search_phrases(index: DataFrame, items: DataFrame, length: int, slop: int = 0) -> DataFrame:
    """Find the phrases of ``items`` in an index.

    Returns one row per indexed document: ``doc_id``, ``text_key``, ``n_words``
    and ``matches``, the spans of words (``start``, ``stop``) that phrases of
    each ``item`` cover. ``exact`` spans hold a phrase word for word. The others
    are proximity matches: all its words occur, each at most ``slop`` words from
    its place, within the document.

    The items are a query set: they go to the tasks in blocks of bounded size.
    """
    return index.mapInArrow(_search(index, items, length, slop), FOUND_SCHEMA)


def search_texts(docs: DataFrame, items: DataFrame, length: int, slop: int = 0) -> DataFrame:
    """As ``search_phrases``, over the index of ``docs``, which is not kept.

    Each block of texts is indexed and searched in the same Python worker: a step
    of its own for each would hold one more worker per running task."""
    search = _search(docs, items, length, slop)
    return keyed_texts(docs).select("doc_id", "text_key", "text").mapInArrow(lambda batches: search(_postings(batches)), FOUND_SCHEMA)


def _search(
    searched: DataFrame, items: DataFrame, length: int, slop: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that finds the phrases of ``items`` in rows of an index."""
    sent = [searched.sparkSession.sparkContext.broadcast(phrases) for phrases in phrase_blocks(items, length)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matches = [[] for _ in row["doc_ids"]]
                first = np.array(row["first_word"])
                postings = [np.frombuffer(row["terms"], np.uint64)]
                postings += [np.frombuffer(row[k], np.int32).astype(np.int64) for k in ("lists", "positions")]
                for phrases in sent if len(postings[0]) else ():
                    phrase, start, exact = _places(phrases.value, first, *postings, slop)
                    _add(matches, phrases.value, first, phrase, start, exact)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "text_key": pa.array(row["text_keys"], pa.int64()),
                    "n_words": pa.array(np.diff(first), pa.int64()), "matches": pa.array(matches, _MATCHES),
                })

    return search


def _add(matches: list[list[dict]], phrases: Phrases, first: np.ndarray, phrase: np.ndarray,
         start: np.ndarray, exact: np.ndarray) -> None:
    """Append the joined spans of each document, item and kind of match."""
    document = np.searchsorted(first, start, "right") - 1
    item = phrases.owner[phrase]
    order = np.lexsort((exact, item, document))
    group = np.stack([document, item, exact], axis=1)[order]
    cuts = np.flatnonzero(np.concatenate([[True], (np.diff(group, axis=0) != 0).any(axis=1)])) if len(order) else []
    for begin, end in zip(cuts, [*cuts[1:], len(order)]):
        row, owner, kind = group[begin].tolist()
        own = order[begin:end]
        begins = start[own] - first[row]
        for a, b in zip(*merged_spans(begins, begins + phrases.lengths[phrase[own]])):
            matches[row].append({"item": phrases.items[owner], "start": int(a), "stop": int(b), "exact": bool(kind)})
