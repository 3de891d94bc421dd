import random
import re

from pyspark.sql import functions as F

from tillsight.llm.secrets import RULES, find_secrets
from tillsight.llm.trigrams import trigram_query

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _plain(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_matches_plain_regular_expressions(spark):
    """The secrets are made up for the test."""
    rng = random.Random(6)
    parts = ["password", "PassWD", "secret", "token", "api_key", "ApiKey", ":", "=", " ", "'", '"', "abcdefabcdef", "0123456789abcdef", "AKIA",
             "ABCDEFGHIJKLMNOP", "X", "é", "𝒳", "\n", "_", "short", "tok", "en"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += [None, "", "a" * 9000, "token=secret: " * 500, "AKIA" * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("rules", F.lit("x"))
    rows = find_secrets(docs.union(docs.where("doc_id < 3"))).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        assert [(s.start, s.order, s.stop, s.kind) for s in row.found if s.order < 3] == _plain(texts[row.doc_id]), texts[row.doc_id]
    assert find_secrets(docs.limit(0)).count() == 0


def test_other_rules(spark):
    """Made-up keys."""
    texts = {"private_key": "-----BEGIN RSA PRIVATE KEY-----", "web_token": "eyJabcdefgh1.eyJabcdefgh2.abcdefgh_3",
             "hosting_token": "ghp_" + "Zz9" * 12, "chat_token": "xoxb-1234567890-zz"}
    docs = spark.createDataFrame([(i, f"é {t} .") for i, t in enumerate(texts.values())], "doc_id long, text string")
    rows = find_secrets(docs).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.stop) for s in r.found] for r in rows] == [[(k, 2, 2 + len(t))] for k, t in texts.items()]


def test_private_keys_with_their_body(spark):
    """Made-up keys."""
    begin, body, end = "-----BEGIN RSA PRIVATE KEY-----", "\nProc-Type: 4,ENCRYPTED\n\n" + "MadeUp+/Zz09\n" * 3000, "-----END RSA PRIVATE KEY-----"
    whole = begin + body + end
    texts = [f"é {whole} and {whole}\nafter", f"𝒳 {begin}{body}", f"{begin} {begin}\nabc{end} after"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_secrets(docs).orderBy("doc_id").collect()
    found = [[s.match for s in r.found if s.kind == "private_key"] for r in rows]
    assert found == [[whole, whole], [(begin + body).rstrip()], [f"{begin} {begin}\nabc{end}"]]


def test_a_key_header_in_prose_takes_no_prose(spark):
    header = "-----BEGIN PRIVATE KEY-----"
    texts = [f"A key file begins with {header} and then has its body.", f"{header}\nis its first line. More follows."]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[s.match for s in r.found] for r in rows] == [[header], [header]]


def test_queries_hold_for_every_match():
    queries = {rule.kind: trigram_query(rule.pattern) for rule in RULES}
    assert queries["hex"] == []
    assert queries["access"] == [[frozenset({"aki", "kia"})]]
    assert frozenset({"api", "pik", "ike", "key"}) in queries["assign"][0] and len(queries["assign"][0]) == 6
    assert trigram_query("ab(cd|x*)ef") == [] and trigram_query("(?:abc)+d?") == [[frozenset({"abc"})]]
    rng = random.Random(1)
    for pattern in ["abc(de|fg)?h", "(abc|abd)x+yz1", "[ab]cd[^x]efg", "a{2}bcd", "(ab){3}c", "x?abc|def"]:
        for _ in range(3000):
            text = "".join(rng.choices("abcdefghxyz1", k=9))
            if re.search(pattern, text):
                assert all(any(all(t in text for t in one) for one in clause) for clause in trigram_query(pattern)), (pattern, text)
