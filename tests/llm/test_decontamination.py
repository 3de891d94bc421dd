import random
import re

from tillsight.llm.decontamination import benchmark_overlap
from tillsight.llm.positional_index import positional_index, search_phrases


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, width):
    phrases = []
    for item, text in items:
        own = _words(text)
        size = min(width, len(own))
        phrases += [("" if item is None else str(item), own[i : i + size]) for i in range(len(own) - size + 1) if size]
    out = []
    for doc_id, text in docs:
        own, hit, found = _words(text), set(), set()
        for item, phrase in phrases:
            for at in range(len(own) - len(phrase) + 1):
                if own[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(item)
        out.append((doc_id, len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(out, key=repr)


def test_matches_the_rule(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["The", "a", "É", "of", "x1", "tree", "Sea", "9"])
    items = [(i, rng.choice([" ", ", ", "\n"]).join(word() for _ in range(rng.randint(1, 12)))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "--"), (None, "unheard of"), (5, items[5][1]), (23, "of"), (24, "a a a a a a")]
    docs = []
    for doc_id in range(120):
        text = [word() for _ in range(rng.randint(0, 60))]
        if doc_id % 2:
            text.insert(len(text) // 2, rng.choice(items)[1] or "")
        docs.append((doc_id, " ".join(text)))
    docs += [(None, docs[1][1]), (120, None), (121, "..."), docs[3], docs[3], (3, "unheard of " * 30)]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_words int").repartition(3)
    got = benchmark_overlap(table, spark.createDataFrame(items, "item_id long, text string"), window=5, slop=1)
    rows = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()]
    assert sorted(rows, key=repr) == _plain(docs, items, 5)


def test_proximity_matches_allow_moved_words(spark):
    docs = spark.createDataFrame(
        [(1, "one two three four"), (2, "one two big three four"), (3, "one x y z two three four"), (4, "four three")],
        "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    found = {r.doc_id: [m.exact for m in r.matches] for r in search_phrases(positional_index(docs), items, 4, 1).collect()}
    assert found == {1: [True], 2: [False], 3: [], 4: []}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in benchmark_overlap(docs, items).collect()] == [(2, 0, False)]
    assert benchmark_overlap(docs.limit(0), items).count() == 0


def test_texts_pass_through_python_once(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "b c")], "item_id long, text string")
    found = benchmark_overlap(docs, items)
    # every further step in Python holds one more worker per running task
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [(r.n_hit, r["items"]) for r in found.collect()] == [(2, ["7"])]
