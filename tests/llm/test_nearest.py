import os

import numpy as np
from pyspark.sql import functions as F

from tillsight.llm.nearest import nearest_vectors


def _brute(ids, matrix, query, count):
    scores = matrix @ matrix[query]
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[query]][:count]
    return [(int(ids[i]), scores[i]) for i in order]


def test_recall_on_all_vectors(spark, root):
    table = spark.read.parquet(os.path.join(root, "sf0.1", "embeddings.parquet"))
    rows = table.collect()
    ids, matrix = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    hits = total = 0
    for at in np.flatnonzero(ids % 20 == 0):
        want, got = _brute(ids, matrix, at, 20), found[int(ids[at])]
        assert [r["rank"] for r in got] == list(range(1, 21))
        assert all(abs(r.score - matrix[at] @ matrix[np.flatnonzero(ids == r.vec_id)[0]]) < 1e-12 for r in got)
        hits += len({i for i, _ in want} & {r.vec_id for r in got})
        total += 20
    assert len(found) == (ids % 20 == 0).sum() and hits / total > 0.95


def test_ties_odd_vectors_and_few_rows(spark):
    rows = [(i, [1.0, 0.0, 0.0]) for i in range(8)] + [(8, [0.0, 1.0, 0.0]), (9, None), (10, [0.0, 0.0, 0.0]), (11, [1.0, None, 0.0])]
    rows += [(12, [float("nan"), 0.0, 1.0]), (13, [float("inf"), 0.0, 1.0]), (None, [1.0, 1.0, 1.0]), (3, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit(0))
    got = nearest_vectors(table, table.where("vec_id in (0, 8, 9)"), 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [
        *((0, i, i, 1.0) for i in range(1, 6)), *((8, i + 1, i, 0.0) for i in range(5))]
    assert nearest_vectors(table.limit(0), table).count() == 0
    assert nearest_vectors(table, table.limit(0)).count() == 0
