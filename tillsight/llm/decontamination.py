"""Finds benchmark texts inside training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.positional_index import search_texts


def _covered(spans) -> F.Column:
    """Words covered by sorted spans, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], done["reach"]))).alias("n"),
            F.greatest(done["reach"], span["stop"]).alias("reach"),
        ),
        lambda done: done["n"],
    )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 2, one_in: int = 20
) -> DataFrame:
    """How much of each document is benchmark text.

    Every ``window`` words of a benchmark item that occur in a document count
    (a shorter item counts as a whole); words are compared in lower case.
    Returns one row per document: ``doc_id``, ``text_key``, ``n_words``,
    ``n_hit`` (words inside an occurrence), ``items`` (ids of the items found, as
    sorted strings), ``contaminated`` (at least one word in ``one_in`` is hit, and not
    none) and ``n_near``, the words inside occurrences in which
    words may be up to ``slop`` places off.

    Null texts have no words, and an item without an id goes by an empty string.
    Repeated rows are judged each on their own.
    """
    found = search_texts(docs, benchmark, window, slop)
    spans = lambda kept: F.transform(kept, lambda m: F.struct(m["start"].alias("start"), m["stop"].alias("stop")))
    exact = F.filter("matches", lambda m: m["exact"])
    hit = _covered(spans(exact))
    return found.select(
        "doc_id", "text_key", "n_words", hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform(exact, lambda m: m["item"]))).alias("items"),
        _covered(spans(F.col("matches"))).alias("n_near"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
