import pytest

from tests.oracle import assert_same, duck
from tillsight.plans import customers as q

CASES = [
    (q.rfm_segments, q.RFM_SEGMENTS_SQL, ["customer"], {"monetary": 1e-6}),
    (q.rfm_segment_counts, q.RFM_SEGMENT_COUNTS_SQL, ["segment"], {}),
    (q.churn_scores, q.CHURN_SCORES_SQL, ["customer"], {"churn_prob": 1e-3}),
    (q.churn_tier_counts, q.CHURN_TIER_COUNTS_SQL, ["risk"], {}),
    (q.churn_histogram, q.CHURN_HISTOGRAM_SQL, ["bin"], {}),
    (q.cohort_retention, q.COHORT_RETENTION_SQL, ["cohort", "offset"], {"retention": 1e-3}),
    (q.customer_360, q.CUSTOMER_360_SQL, ["customer_id"], {"revenue": 1e-6}),
    (q.customer_value_by_city, q.CUSTOMER_VALUE_BY_CITY_SQL, ["city"], {"revenue": 1e-6}),
    (q.repeat_purchase_share, q.REPEAT_PURCHASE_SHARE_SQL, None, {}),
    (q.top_customers, q.TOP_CUSTOMERS_SQL, ["rank"], {"revenue": 1e-6}),
    (q.top_products, q.TOP_PRODUCTS_SQL, ["rank"], {"revenue": 1e-6}),
    (q.top_regions, q.TOP_REGIONS_SQL, ["rank"], {"revenue": 1e-6}),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,key,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, folder, query, sql, key, tol):
    base = f"{root}/{folder}"
    assert_same(query(spark, base), duck(base), sql, key, tol)


def test_scores_need_no_sort(spark, root):
    plan = q.rfm_segments(spark, f"{root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Window" not in plan and "Exchange" not in plan


def test_retention_grid_is_built_from_written_counts(spark, root):
    got = q.cohort_retention(spark, f"{root}/sf0.001")
    assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
