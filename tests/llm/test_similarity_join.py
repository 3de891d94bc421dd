import random

from pyspark.sql import functions as F

from tillsight.llm import similarity_join
from tillsight.llm.components import components
from tillsight.llm.similarity_join import least_matches, similar_documents


def _plain(rows, threshold=0.8):
    """Classes and numbers of similar documents by comparing all pairs."""
    grams = {}
    for doc_id, text in rows:
        own = (text or "").split()
        size = min(5, len(own))
        grams[doc_id] = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
    ids = sorted(grams)
    label, links = {i: i for i in ids}, dict.fromkeys(ids, 0)
    for i in ids:
        for j in ids:
            both = grams[i] | grams[j]
            if i < j and both and len(grams[i] & grams[j]) >= threshold * len(both):
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label, links


def test_same_classes_as_all_pairs(spark):
    rng = random.Random(9)
    text = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    rows = [(i, " ".join(text(rng.randint(0, 80)))) for i in range(200)]
    original = text(300)
    for i in range(200, 290):  # a large group whose members differ from each other
        own = original[:]
        for _ in range(rng.randint(0, 7)):
            own[rng.randrange(len(own))] = "changed" + str(i)
        rows.append((i, " ".join(own)))
    for i in range(290, 340):
        own = rows[rng.randrange(200)][1].split() or ["x"]
        own[rng.randrange(len(own))] = "other"
        rows.append((i, " ".join(own)))
    rows += [(340, rows[7][1]), (341, rows[7][1]), (342, None), (343, ""), (344, "two words"), (345, "two  words"), (346, "words two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit(1)).repartition(3)
    got = {r.doc_id: r for r in similar_documents(docs).collect()}
    want, links = _plain(rows)
    assert {i: r.class_id for i, r in got.items()} == want
    alone = {i for i in want if list(want.values()).count(want[i]) == 1}
    assert {i for i, r in got.items() if r.n_links == 0} == alone
    assert {i: r.n_links for i, r in got.items()} == links


def test_links_across_slices(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "SLICE_SETS", 7)
    monkeypatch.setattr(similarity_join, "COLUMNS", 50)
    rng = random.Random(3)
    original = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(w if rng.random() > 0.015 else f"x{i}" for w in original)) for i in range(60)]
    rows += [(60 + i, rows[i % 3][1]) for i in range(20)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in got} == _plain(rows)[1]


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.class_id) for r in similar_documents(docs).collect()), key=repr)
    assert got == [(1, 1), (1, 1), (2, 1), (None, None), (None, None)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60, 100)] + [(3, 2), (2, 1), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 60 for i in range(60, 101)}, 1: 1, 2: 1, 3: 1}


def test_pruning_keeps_pairs_in_reach():
    least = least_matches(0.8, 1e-4)
    assert least[16] < 10 and 40 < least[80] < 60
