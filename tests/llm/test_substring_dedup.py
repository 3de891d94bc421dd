import random
import re

from tillsight.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def _plain(rows, width):
    words = [re.findall(r"[^ \t-\r]+", text or "") for _, text in rows]
    order = [2**63 - 1 if i is None else i for i, _ in rows]
    first = {}
    for key, own in zip(order, words):
        for at in range(len(own) - width + 1):
            window = tuple(own[at : at + width])
            first[window] = min(key, first.get(window, key))
    out = []
    for (doc_id, _), key, own in zip(rows, order, words):
        gone = set()
        for at in range(len(own) - width + 1):
            if first[tuple(own[at : at + width])] < key:
                gone.update(range(at, at + width))
        out.append((doc_id, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(out, key=repr)


def _check(spark, rows, width=50):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in remove_repeated_passages(docs, width, log_width=18).collect()]
    assert sorted(got, key=repr) == _plain(rows, width)


def test_matches_the_rule_on_mixed_texts(spark):
    """Copies, near copies, a passage in many texts, short words and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4)))
    shared = [word() for _ in range(70)]
    rows = []
    for doc_id in range(700):
        text = [word() for _ in range(rng.randint(0, 150))]
        if doc_id % 3:
            text[len(text) // 2 : len(text) // 2] = shared[rng.randint(0, 15) :]
        rows.append((doc_id, rng.choice([" ", "\n", "  \t"]).join(text)))
    for doc_id in range(700, 760):
        own = rows[rng.randint(0, 60)][1].split()
        if own:
            own[rng.randrange(len(own))] = "changed"
        rows.append((doc_id, " ".join(own)))
    rows += [(760, None), (761, ""), (762, " \n "), (None, rows[3][1]), (None, rows[3][1]), (3, rows[9][1]), rows[6], rows[6]]
    _check(spark, rows)


def test_one_word_over_and_over(spark):
    _check(spark, [(1, "a " * 200), (2, "a " * 60), (0, "a " * 49), (3, "b " + "a " * 50)])


def test_empty_table(spark):
    _check(spark, [])
