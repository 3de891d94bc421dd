"""Scans texts for secrets with a trigram index in front of the regular expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import keyed_texts
from tillsight.llm.text_spans import SPAN, match_spans
from tillsight.llm.trigrams import Query, trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A pattern for one ``kind`` of secret. With ``value_group``, that group
    must have ``least_value`` characters, or the whole match is dropped."""

    kind: str
    pattern: str
    value_group: int = 0
    least_value: int = 1


RULES = (
    SecretRule(
        "assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    # to the END line or, in a text cut off before it, over the lines that can belong to a key
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[\s\S]*?-----END [A-Z ]{0,40}PRIVATE KEY-----|(?:\s*\n[A-Za-z0-9-]+: [^\n]*){0,9}[A-Za-z0-9+/=\r\n\\]{15,}[A-Za-z0-9+/=])?"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("hosting_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row (``trigram``, ``doc_key``, ``text_key``) for
    each of ``trigrams`` that a text has, in lower case."""
    lowered = texts.select("doc_key", "text_key", F.lower("text").alias("lowered"))
    held = [F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]
    return lowered.select("doc_key", "text_key", F.explode(F.array_compact(F.array(*held))).alias("trigram"))


def _holds(query: Query, trigrams: Column) -> Column:
    """Whether a set of trigrams fulfils a query."""
    result = F.lit(True)
    for clause in query:
        fits = F.lit(False)
        for alternative in clause:
            wanted = F.array(*(F.lit(t) for t in sorted(alternative)))
            fits |= F.size(F.array_intersect(trigrams, wanted)) == len(alternative)
        result &= fits
    return result


def rule_candidates(texts: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Texts that can match a rule, as ``doc_key``, ``text_key`` and the kinds in
    ``rules``, from the intersected postings of each rule's trigrams."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for clause in query for alternative in clause for t in alternative})
    return (
        trigram_postings(texts, trigrams).groupBy("doc_key", "text_key").agg(F.collect_set("trigram").alias("trigrams"))
        .select("doc_key", "text_key", F.array_compact(F.array(
            *(F.when(_holds(query, F.col("trigrams")), F.lit(kind)) for kind, query in queries.items()))).alias("rules"))
        .where(F.size("rules") > 0)
    )


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``found`` of every row.

    ``found`` lists the matches: ``start`` and exclusive ``stop`` in code points,
    ``order`` (the place of the rule), ``kind`` and ``match``. Matches of a rule
    are leftmost and do not overlap. Rules with mandatory trigrams only run on
    texts that the index returns for them; the others run on all texts. A null
    text has no matches. Repeated rows are scanned each on their own.
    """
    texts = keyed_texts(docs)
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    if indexed:
        texts = texts.join(rule_candidates(texts, indexed), ["doc_key", "text_key"], "left")

    def spans(order: int, rule: SecretRule) -> Column:
        found = match_spans(F.col("text"), rule.pattern)
        if rule.value_group:
            found = F.filter(found, lambda s: F.length(
                F.regexp_extract(s["match"], rule.pattern, rule.value_group)) >= rule.least_value)
        if rule in indexed:
            found = F.when(F.array_contains("rules", rule.kind), found).otherwise(F.array().cast(SPAN))
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["stop"].alias("stop"),
            F.lit(rule.kind).alias("kind"), s["match"].alias("match")))

    return texts.select(
        "doc_id", "text_key", F.array_sort(F.concat(*(spans(i, rule) for i, rule in enumerate(rules)))).alias("found")
    )
