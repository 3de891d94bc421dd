import os

import numpy as np
from pyspark.sql import functions as F

from tillsight.llm.queries import document_quality
from tillsight.llm.quality import fit_quality, score_quality


def test_held_out_accuracy(spark, root):
    base = os.path.join(root, "sf0.1")
    scored = document_quality(spark, base)
    rows = scored.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out").collect()
    good = np.array([r.quality for r in rows])
    kept = np.array([r.predicted for r in rows])
    assert (good == kept).mean() > 0.96
    assert kept[good == 1].mean() > 0.97 and kept[good == 0].mean() < 0.15


def test_every_row_gets_a_score(spark):
    rows = [(i, f"plain words of text number {i} " * 5, i % 2) for i in range(40)]
    rows += [(None, "x", None), (40, None, None), (41, "", None), (3, "x", None), (3, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(None, 1), (5, None), (99, 1)], "doc_id long, quality int")
    got = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, fit_quality(docs, none)).collect()] == [0.5, 0.5]
    assert score_quality(docs, fit_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")))).first().score == 1
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), none)).count() == 0


def test_sample_covers_all_sources(spark):
    """Long texts of one label come first, and all texts exceed the sample's bytes."""
    rows = [(i, f"good words {i} " * 300, 1) for i in range(500)] + [(i, f"bad things {i} " * 60, 0) for i in range(500, 1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").coalesce(1)
    model = fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"), sample_bytes=200_000)
    assert model.good and model.bad and 0.2 < model.base < 0.8
