"""Routing against questions labelled by hand."""

import json

import pytest

from tests.oracle import spark_rows
from tillsight.plans import evaluation


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_question_is_routed(spark, root, folder):
    rows = spark_rows(evaluation.route_questions(spark, f"{root}/{folder}"))
    assert len(rows) == spark.read.parquet(f"{root}/{folder}/user_questions.parquet").count()
    assert all(r["tools"] for r in rows)
