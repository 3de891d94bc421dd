import hashlib
import random
import re

from pyspark.sql import functions as F

from tillsight.llm.personal_data import find_personal_data, passes_mod_97
from tillsight.llm.queries import personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def _plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = {
        "email": (EMAIL, lambda m: True),
        "ip": (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (CARD, lambda m: 14 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (PHONE, lambda m: 10 <= len(digits(m)) <= 15),
    }
    return sorted((m.start(), order, m.end(), kind) for order, (kind, (pattern, check)) in enumerate(checks.items())
                  for m in re.finditer(pattern, text or "") if check(m))


def test_digest_of_spans(spark, scratch_dir):
    """The addresses are made up for the test."""
    base = f"{scratch_dir}/personal"
    text = "é mail made.up@host.example or 10.0.0.7, call +49 (30) 123-4567-89"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.mode("overwrite").parquet(f"{base}/documents.parquet")
    one, two = personal_data(spark, base).orderBy("doc_id").collect()
    spans = ",".join(f"{kind}:{text.index(s)}:{text.index(s) + len(s)}" for kind, s in (
        ("email", "made.up@host.example"), ("ip", "10.0.0.7"), ("phone", "+49 (30) 123-4567-89")))
    assert one.spans == spans and one.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone) == (1, 1, 0, 1)
    assert len(one.scores) == 3 and one.scores[0] > 0.9
    assert two.spans == "" and two.scores == [] and two.base_sha256 == hashlib.sha256(b"").hexdigest()


def test_domains_of_any_length(spark):
    address = "made.up@a" + ".b" * 20_000
    found = find_personal_data(spark.createDataFrame([(1, f"to {address}, now")], "doc_id long, text string")).first().found
    assert [(s.kind, s.start, s.stop) for s in found] == [("email", 3, 3 + len(address))]


def test_matches_plain_regular_expressions(spark):
    """The numbers and addresses are made up for the test."""
    rng = random.Random(2)
    parts = ["a@b.co", "x_y@", "@", ".", "..", "_", "-", " ", "+", "1", "22", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "256.1.1.1",
             "+49 (30) 1234-567", "é", "𝒳", "00000000000000", "mail: ", "\n", "%", "1.2.3.4.5.6.7.8", "0001.2.3.4", "99999999999999999999.1.1.1"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += [None, "", "9" * 5000, "a." * 3000 + "@", "1.1.1.1 " * 400, "a@b" + ".c" * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("found", F.lit(1))
    for row in find_personal_data(docs).collect():
        got = [(s.start, s.order, s.stop, s.kind) for s in row.found if s.kind != "iban"]
        assert got == _plain(texts[row.doc_id]), texts[row.doc_id]


def test_checksum_and_context(spark):
    docs = spark.createDataFrame(
        [(1, "my account: GB82 WEST 1234 5698 7654 32."), (2, "GB82 WEST 1234 5698 7654 32"), (3, "GB83 WEST 1234 5698 7654 32")],
        "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.score) for s in r.found] for r in find_personal_data(docs).collect()}
    assert found == {1: [("iban", 1.0)], 2: [("iban", 0.9)], 3: []}
    assert find_personal_data(docs.limit(0)).count() == 0
    assert spark.range(1).select(passes_mod_97(F.lit("DE89370400440532013000"))).first()[0]
