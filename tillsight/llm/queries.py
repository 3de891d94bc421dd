"""The corpus operators applied to the tables below a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.collocations import collocations
from tillsight.llm.decontamination import benchmark_overlap
from tillsight.llm.documents import read_corpus
from tillsight.llm.html_text import extract_text
from tillsight.llm.nearest import nearest_vectors
from tillsight.llm.packing import pack_documents
from tillsight.llm.personal_data import find_personal_data
from tillsight.llm.quality import fit_quality, score_quality
from tillsight.llm.repeated_bytes import remove_repeated_bytes
from tillsight.llm.secrets import find_secrets
from tillsight.llm.simhash import simhash_groups
from tillsight.llm.similarity_join import similar_documents
from tillsight.llm.substring_dedup import remove_repeated_passages
from tillsight.llm.text_spans import span_list


def repeated_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the 50-word passages that earlier documents have, as a digest of what is left."""
    kept = remove_repeated_passages(read_corpus(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, base: str) -> DataFrame:
    """Documents without any 400-byte string that occurs twice, as a digest of what is left."""
    kept = remove_repeated_bytes(read_corpus(spark, base, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold benchmark texts, how many of their words and which items."""
    found = benchmark_overlap(read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near",
    )


def held_out() -> Column:
    """Documents whose labels are kept for judging the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    docs = read_corpus(spark, base, "documents")
    model = fit_quality(docs, read_corpus(spark, base, "labels").where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def _span_digest(found: DataFrame, kinds: tuple[str, ...], *more: Column) -> DataFrame:
    """Counts per kind, and the spans of all and (as a digest) of the given kinds."""
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind in kinds),
        F.sha2(span_list(F.filter("found", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"), *more,
    )


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers and bank accounts in every document,
    with the ``scores`` of ``spans``."""
    found = find_personal_data(read_corpus(spark, base, "documents"))
    scores = F.transform("found", lambda s: s["score"]).alias("scores")
    return _span_digest(found, ("email", "ip", "card", "phone"), scores)


def leaked_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return _span_digest(find_secrets(read_corpus(spark, base, "documents")), ("assign", "access", "hex"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = read_corpus(spark, base, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def training_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token sequences of 4096, similar ones side by side.

    The tokenizer is read from the folder in the environment variable TOKENIZER_DIR."""
    return pack_documents(read_corpus(spark, base, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(read_corpus(spark, base, "pages"))


def similar_document_classes(spark: SparkSession, base: str) -> DataFrame:
    """For every document its class of near copies: Jaccard similarity of 0.8 between sets of five words."""
    return similar_documents(read_corpus(spark, base, "documents"))


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose 64-bit SimHash fingerprints are at most three bits apart."""
    return simhash_groups(read_corpus(spark, base, "documents"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of two or three words that hold together best in each language."""
    return collocations(read_corpus(spark, base, "documents"))
