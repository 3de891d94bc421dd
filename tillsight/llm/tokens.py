"""Token ids of whole text columns."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillsight.llm.documents import keyed_texts
from tillsight.llm.repeated_passages import positions_within
from tillsight.llm.text_arrays import BLANK_SEPARATED, TextBlock, binary_column, text_blocks

CACHED_WORDS = 250_000
#: Where a word may be cut without changing its tokens: between an ASCII letter and punctuation.
#: Apostrophes (as in "it's") and bars (in special tokens) bind letters and stay.
_BREAKS = np.zeros(256, np.uint8)
_BREAKS[0x61:0x7B] = 1
_BREAKS[[b for b in b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = 2
_in_use: dict[int, "WordTokenizer"] = {}


def _byte_letters() -> dict[int, int]:
    """How byte-level vocabularies spell bytes: printable ones as themselves, the
    others as the code points from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class WordTokenizer:
    """A lower-casing tokenizer that treats the words between white space on
    their own, applied to each different word once. Ids must fit in 16 bits."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[int, bytes] = {}
        self._letters = _byte_letters()

    @classmethod
    def of(cls, definition: str) -> "WordTokenizer":
        """One per process, so that the tasks of a worker share the known words."""
        key = hash(definition)
        if key not in _in_use:
            _in_use.clear()
            _in_use[key] = cls(definition)
        return _in_use[key]

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Words of lower-case letters go straight to the vocabulary; all else
        takes the tokenizer's full way."""
        model, found, rest = self._tokenizer.model, [b""] * len(texts), []
        for i, text in enumerate(texts):
            plain = text.isascii()
            if text.isalpha() and (text.islower() if plain else text == text.lower() and is_normalized("NFC", text)):
                if not plain:
                    text = text.encode().decode("latin-1").translate(self._letters)
                found[i] = array("H", [t.id for t in model.tokenize(text)]).tobytes()
            else:
                rest.append(i)
        for i, encoded in zip(rest, self._tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)):
            found[i] = array("H", encoded.ids).tobytes()
        return found

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, one after the other, and the number of ids per row."""
        words = block.words(BLANK_SEPARATED, _BREAKS)
        word, hashes = pd.factorize(words.hashes())
        first = np.flatnonzero(np.diff(np.maximum.accumulate(word), prepend=-1))  # numbered as they appear
        if not len(hashes):
            return np.zeros(0, np.uint16), np.zeros(block.rows, np.int64)
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        keys, data = hashes.tolist(), block.data.tobytes()
        missing = [i for i, key in enumerate(keys) if key not in self._known]
        texts = [data[a:b].decode() for a, b in zip(words.starts[first[missing]].tolist(), words.ends[first[missing]].tolist())]
        self._known.update(zip([keys[i] for i in missing], self._encode(texts)))
        tokens = [self._known[key] for key in keys]
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 2
        begins, counts = (np.cumsum(sizes) - sizes)[word], sizes[word]
        ids = np.frombuffer(b"".join(tokens), np.uint16)[np.repeat(begins, counts) + positions_within(counts)]
        return ids, np.diff(np.append(0, np.cumsum(counts))[words.first])


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: its tokens, as 16-bit little-endian
    numbers, closed by ``end_id``. The tokenizer's own special tokens are not
    added. A null text has the closing id only.

    ``tokenizer_file`` is read on the driver and sent to the tasks.
    """
    with open(os.path.expanduser(tokenizer_file), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of(definition.value)
        for batch in batches:
            for block in text_blocks(batch.column("text"), lower=True):
                ids, counts = tokenizer.encode(block)
                closed = np.insert(ids, np.cumsum(counts), end_id)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first_row, block.rows), binary_column(closed, (counts + 1) * 2),
                ], ["doc_id", "ids"])

    return keyed_texts(docs).select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")
