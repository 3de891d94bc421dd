"""SimHash groups against a plain count of bits and all pairs of fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from tillsight.llm import simhash
from tillsight.llm.queries import simhash_components
from tillsight.llm.simhash import VantageTree, fingerprint, linked_points, simhash_groups


def plain_fingerprint(text: str, words: int = 3) -> int:
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    shingles = [" ".join(found[i : i + words]) for i in range(max(len(found) - words + 1, 1 if found else 0))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(points: list[int], radius: int) -> list[int]:
    """The smallest position that each fingerprint is linked to."""
    group = list(range(len(points)))
    changed = True
    while changed:
        changed = False
        for i, one in enumerate(points):
            for j, two in enumerate(points):
                if (one ^ two).bit_count() <= radius and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def joined(points: list[int], a, b) -> list[int]:
    """The groups that links between fingerprints make."""
    at = {p: i for i, p in enumerate(points)}
    group = list(range(len(points)))
    for _ in points:
        for one, two in zip(a.tolist(), b.tolist()):
            least = min(group[at[one]], group[at[two]])
            group[at[one]] = group[at[two]] = least
    return group


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one TWO", "ÄRGER über Ö", "a b c d e f", "x " * 500 + "y", "Naïve 東京 text " * 40])
def test_fingerprint_counts_the_bits_of_all_shingles(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(random.Random(1).choices("abcdefghij", k=3_000))
    whole = fingerprint(text.encode())
    monkeypatch.setattr(simhash, "_PIECE", 50)
    assert fingerprint(text.encode()) == whole == plain_fingerprint(text)


def clouded(rng: random.Random, centres: int, around: int) -> list[int]:
    """Different fingerprints, many of them a few bits away from others."""
    points = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        points.add(centre)
        for _ in range(around):
            points.add(centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))))
    return sorted(points)


@pytest.mark.parametrize("centres, around", [(300, 0), (60, 4), (1, 300)])
def test_local_trees_connect_what_all_pairs_connect(monkeypatch, centres, around):
    monkeypatch.setattr(simhash, "LEAF", 16)
    points = clouded(random.Random(centres), centres, around)
    a, b = linked_points(np.array(points, np.uint64), 3)
    assert joined(points, a, b) == plain_groups(points, 3)


def test_near_fingerprints_meet_in_a_shard():
    points = np.array(clouded(random.Random(3), 200, 3), np.uint64)
    tree = VantageTree(points[::4], 8, 3)
    held = {}
    for shard, at in tree.shards(points):
        for position in at:
            held.setdefault(int(position), set()).add(shard)
    assert tree.leaves > 2
    near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 3)
    assert all(held[i] & held[j] for i, j in near.tolist())


def test_groups_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 20)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(60)]
    texts += [text + " more" for text in texts[:30]] + texts[:5] + [None, "", " ", "one", "ONE", "two words"]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, texts[0], "x"), (None, "alone here now", "x"), (3, texts[3], "x")]
    result = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()

    ids = [row[0] for row in rows]
    prints = [plain_fingerprint(row[1] or "") for row in rows]
    group = plain_groups(prints, 3)
    least = {}
    for i, g in zip(ids, group):
        least[g] = min((x for x in (least.get(g), i) if x is not None), default=None)
    wanted = [(i, f"{p:016x}", least[g]) for i, p, g in zip(ids, prints, group)]
    assert sorted(map(str, wanted)) == sorted(str(tuple(row)) for row in result)
    assert sum(least[g] != i for i, g in zip(ids, group)) > 10


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_query_returns_every_document(spark, root):
    assert simhash_components(spark, f"{root}/sf0.001").count() == spark.read.parquet(f"{root}/sf0.001/documents.parquet").count()
