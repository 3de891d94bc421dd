"""Turns a folder of raw documents into packed training sequences.

Each stage reads what the one before it wrote, so a run that loses a stage
starts again from the last table. All stages but the last return the columns of
the documents they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.decontamination import benchmark_overlap
from tillsight.llm.documents import read_corpus
from tillsight.llm.packing import pack_documents
from tillsight.llm.quality import fit_quality, score_quality
from tillsight.llm.queries import default_tokenizer, held_out
from tillsight.llm.secrets import find_secrets
from tillsight.llm.similarity_join import similar_documents
from tillsight.session import checkpoint_dir

LEAST_QUALITY = 0.7
ROW_KEY = "__row_key"


def _matching(docs: DataFrame, found: DataFrame) -> F.Column:
    """Whether a row of ``docs`` is the one that ``found`` speaks of, by id and text."""
    text_key = F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & (text_key == found["text_key"])


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Without labels of both
    kinds there is nothing to judge by, and all stay."""
    model = fit_quality(docs, read_corpus(spark, base, "labels").where(~held_out()))
    if not len(model.weights):
        return docs
    rejected = score_quality(docs, model).where(F.col("score") < LEAST_QUALITY)
    return docs.join(rejected, _matching(docs, rejected), "left_anti")


def _row_key(docs: DataFrame) -> Column:
    """A hash of id and text, which tells different rows apart even if they share an id or have none."""
    return F.xxhash64(docs["doc_id"].cast("long"), F.coalesce(docs["text"].cast("string"), F.lit("")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of rows linked by similar n-grams, keep the one with the smallest id, one
    without an id only if none has any. Of rows with equal id and text, one stays."""
    keys = docs.select(_row_key(docs).alias("row_key"), F.col("doc_id").cast("long").alias("id"))
    linked = similar_documents(docs.select(_row_key(docs).alias("doc_id"), "text")).where("n_links > 0").select(
        F.col("doc_id").alias("row_key"), "class_id").distinct()
    linked = keys.join(linked, "row_key").distinct().checkpoint()
    first = linked.groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("first"))
    later = linked.select("row_key").join(first.select("first.row_key"), "row_key", "left_anti")
    kept = docs.join(later, _row_key(docs) == later["row_key"], "left_anti")
    repeated = keys.groupBy("row_key").count().where("count > 1").select("row_key").checkpoint()
    if repeated.isEmpty():
        return kept
    again = _row_key(kept) == repeated["row_key"]
    one_each = kept.join(repeated, again, "left_semi").withColumn(ROW_KEY, _row_key(kept)).dropDuplicates([ROW_KEY]).drop(ROW_KEY)
    return kept.join(repeated, again, "left_anti").unionByName(one_each)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    contaminated = benchmark_overlap(docs, read_corpus(spark, base, "benchmark")).where("contaminated")
    return docs.join(contaminated, _matching(docs, contaminated), "left_anti")


def _without_spans(text: Column, spans: Column) -> Column:
    """``text`` with the name of its kind in place of each span; spans that
    overlap are replaced as one, by the name of the first."""

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["stop"] + 1, span["start"] - done["stop"])
        return F.struct(
            F.when(span["start"] < done["stop"], done["text"]).otherwise(
                F.concat(done["text"], gap, F.lit("["), span["kind"], F.lit("]"))).alias("text"),
            F.greatest(done["stop"], span["stop"]).alias("stop"))

    return F.aggregate(
        spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("stop")), add,
        lambda done: F.concat(done["text"], F.substring(text, done["stop"] + 1, F.length(text))))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace every secret by the name of its kind; the documents stay."""
    found = find_secrets(docs).where(F.size("found") > 0).dropDuplicates(["doc_id", "text_key"])
    clean = _without_spans(docs["text"], found["found"])
    text = F.when(found["found"].isNotNull(), clean).otherwise(docs["text"])
    changed = {"text": text, "n_chars": F.when(found["found"].isNotNull(), F.length(clean)).otherwise(docs["n_chars"]).cast(docs.schema["n_chars"].dataType)}
    return docs.join(found, _matching(docs, found), "left").select(*(changed.get(c, docs[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Arrange the documents in training sequences, beside similar ones."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("secrets", blank_out_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below ``base``.

    The tables between the stages are written below the session's checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
