"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

from tillsight.llm import collocations as module
from tillsight.llm.collocations import collocations
from tillsight.llm.queries import phrase_collocations


def plain_collocations(rows, longest, support, limit):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    found = []
    for lang, held in counts.items():
        phrases = {p: a for p, a in held.items() if len(p) > 1 and a >= support}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        ranked = []
        for p, a in phrases.items():
            if any(inside(p, q) and 100 * b >= 50 * a for q, b in phrases.items()):
                continue
            cuts = ((1_000_000 * a * a // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:limit], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def made_up_rows(seed: int, documents: int):
    """Texts made up for the test, of few words, so that phrases repeat."""
    rng = random.Random(seed)
    words = ["Red", "red", "fox", "ran", "östlich", "東京", "it's", "a", "-", "the"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", "\n", ". ", "!"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(documents)]
    return [(rng.choice(["en", "en", "de", None]), text) for text in texts] + [("en", None), ("en", ""), ("fr", None), (None, " . ")]


def test_equals_a_plain_count(spark):
    rows = made_up_rows(1, 120)
    rows += rows[:10]
    docs = spark.createDataFrame([(lang, text, "x") for lang, text in rows], "lang string, text string, phrase string").repartition(5)
    for longest, shards in ((3, 3), (4, 1), (2, 2)):
        got = collocations(docs, longest=longest, support=5, limit=40, shards=shards).collect()
        assert sorted(map(tuple, got)) == plain_collocations(rows, longest, 5, 40)
        assert len(got) > 40


def test_full_cells_and_long_texts_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(module, "PART_BYTES", 40)
    monkeypatch.setattr(module, "SLICE", 16)
    monkeypatch.setattr(module, "LEAST_LOG_CELLS", 4)
    monkeypatch.setattr(module, "MOST_LOG_CELLS", 6)
    text = " ".join(text for _, text in made_up_rows(2, 80) if text) + " " + "endless" * 30 + " red fox"
    rows = [("en", text), ("de", "a" * 200)]
    got = collocations(spark.createDataFrame(rows, "lang string, text string"), support=4).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 3, 4, 2000)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_query_on_the_corpus(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet").select("lang", "text").collect()
    got = phrase_collocations(spark, f"{root}/sf0.001").collect()
    counted = plain_collocations(docs, 3, 10, 2000)
    assert sorted(map(tuple, got)) == counted
