import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillsight.llm.packing import VOCABULARY, _Shard, pack_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _check(rows, texts, window):
    plain = Tokenizer.from_file(FILE)
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.array(want[r.doc_id][r.start : r.start + r.length], "<u4")
        assert zlib.crc32(ids) == r.ids_crc32 and r.doc_tokens == len(want[r.doc_id])
        pieces[r.doc_id].append((r.start, r.start + r.length))
        sequences[r.sequence_id].append((r.offset, r.offset + r.length))
    assert set(pieces) == set(texts)
    for doc_id, spans in pieces.items():
        spans.sort()
        assert [0, *(e for _, e in spans)] == [*(s for s, _ in spans), len(want[doc_id])]
    padding = 0
    for spans in sequences.values():
        spans.sort()
        assert [0, *(e for _, e in spans[:-1])] == [s for s, _ in spans]
        size = spans[-1][1]
        padding += 0 if size & (size - 1) == 0 else window - size
    return sequences, padding


def test_round_trip_of_documents(spark, root):
    docs = spark.read.parquet(os.path.join(root, "sf0.01", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    _, padding = _check(pack_documents(docs, FILE).collect(), texts, 4096)
    assert padding == 0


def test_odd_texts(spark):
    rng = random.Random(1)
    parts = ["It's", "é", "é", "́", " ", " ", "\x1c", "İ", "ΑΣ", "<|endoftext|>", "日本", "12", "...", " ", "\n", "\t", "𝒳"]
    texts = {i: "".join(rng.choices(parts, k=rng.randint(0, 30))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "word " * 500}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("start", F.lit(1))
    sequences, _ = _check(pack_documents(docs.repartition(2), FILE, window=64, shard_tokens=2000).collect(), texts, 64)
    assert max(spans[-1][1] for spans in sequences.values()) == 64
    assert pack_documents(docs.limit(0), FILE).count() == 0
    assert pack_documents(docs.limit(5).union(docs.limit(5)).select(F.lit(None).cast("long").alias("doc_id"), "text"), FILE).count() >= 10


def test_neighbours_share_a_window(spark):
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwx"
    topics = [["".join(rng.choices(letters[3 * t : 3 * t + 3], k=4)) for _ in range(30)] for t in range(8)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(topics[i % 8], k=20))) for i in range(160)], "doc_id long, text string")
    rows = pack_documents(docs.coalesce(1), FILE, window=1024).collect()
    together = defaultdict(set)
    for r in rows:
        together[r.sequence_id].add(r.doc_id % 8)
    assert sum(map(len, together.values())) / len(together) < 4


def test_neighbours_from_all_partitions_share_a_window(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwx"
    topics = [["".join(rng.choices(letters[3 * t : 3 * t + 3], k=4)) for _ in range(12)] for t in range(8)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(topics[i % 8], k=20))) for i in range(800)], "doc_id long, text string")
    rows = pack_documents(docs.repartition(40), FILE, window=512, shard_tokens=8_000).collect()
    together = defaultdict(set)
    for r in rows:
        together[r.sequence_id].add(r.doc_id % 8)
    assert len({r.doc_id for r in rows}) == 800 and sum(map(len, together.values())) / len(together) < 3


def test_every_token_finds_neighbours():
    texts = [np.arange(20, dtype=np.uint16), *(np.array([t, 100 + t], np.uint16) for t in range(20))]
    shard = _Shard(texts, np.ones(VOCABULARY), 5.0)
    assert sorted(shard.neighbours(0, np.arange(21) > 0)) == list(range(1, 21))
