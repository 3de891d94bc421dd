import random

from tillsight.llm.repeated_bytes import remove_repeated_bytes


def _plain(rows, least):
    texts = [(text or "").encode() for _, text in rows]
    count = {}
    for text in texts:
        for at in range(len(text) - least + 1):
            count[text[at : at + least]] = count.get(text[at : at + least], 0) + 1
    out = []
    for (doc_id, _), text in zip(rows, texts):
        gone = [False] * (len(text) + 1)
        for at in range(len(text) - least + 1):
            if count[text[at : at + least]] > 1:
                gone[at : at + least] = [True] * least
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(text)))
        out.append((doc_id, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=repr)


def _check(spark, rows, least):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, spans string")
    got = [(*r[:4], bytes(r[4])) for r in remove_repeated_bytes(docs.repartition(3), least, log_width=18).collect()]
    assert sorted(got, key=repr) == _plain(rows, least)


def test_matches_the_rule_on_mixed_texts(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("ab cdéf", k=n))
    shared = text(160)
    rows = [(i, text(rng.randint(0, 300))) for i in range(150)]
    for i in range(150, 260):
        begin = rng.randint(0, 60)
        rows.append((i, text(rng.randint(0, 90)) + shared[begin : begin + rng.randint(30, 100)] + text(rng.randint(0, 90))))
    for i in range(260, 300):
        own = rows[rng.randrange(150)][1]
        at = rng.randint(0, len(own))
        rows.append((i, own[:at] + "X" + own[at:]))
    own = text(80)
    rows += [(300, own + text(50) + own), (301, None), (302, ""), (None, rows[5][1]), (None, None), rows[7], (7, "other"), rows[7]]
    _check(spark, rows, 40)


def test_passage_in_very_many_documents(spark):
    rng = random.Random(4)
    shared = "".join(rng.choices("abcdefgh", k=100))
    rows = [(i, f"{rng.random()} {shared[i % 3:]} {rng.random()}") for i in range(600)]
    _check(spark, rows, 40)


def test_periodic_texts(spark):
    _check(spark, [(1, "a" * 300), (2, "b" * 39), (3, "ab" * 100), (4, "cd" * 20 + "c"), (5, "x" * 40 + "y" * 41)], 40)


def test_empty_table(spark):
    _check(spark, [], 40)
