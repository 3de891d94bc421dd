import pytest

from tests.oracle import assert_same, duck, duck_rows
from tillsight.plans import history as q

CASES = [
    (q.question_retention_prune, q.QUESTION_RETENTION_PRUNE_SQL, ["question_id"], {}),
    (q.user_history_feed, q.USER_HISTORY_FEED_SQL, ["username", "position"], {}),
    (q.late_arrival_report, q.LATE_ARRIVAL_REPORT_SQL, ["ingest_date"], {"max_lag_days": 1e-9}),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,key,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, folder, query, sql, key, tol):
    base = f"{root}/{folder}"
    assert_same(query(spark, base), duck(base), sql, key, tol)


def test_auto_join_matches_inner_join(spark, root):
    base = f"{root}/odd"
    df = q.auto_join_orders_shoppers(spark, base)
    assert "customer_id_l" in df.columns and "customer_id_r" in df.columns
    want = duck_rows(duck(base), "SELECT count(*) AS n FROM order_lines o JOIN shoppers s ON o.customer_id = s.customer_id")[0]["n"]
    assert df.count() == want
