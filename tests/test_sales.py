import pytest

from tests.oracle import assert_same, duck
from tillsight.plans import sales

CASES = [
    (sales.revenue_trend, sales.REVENUE_TREND_SQL, ["period"], {"pct_change": 1e-3, "rolling_4": 0.01}),
    (sales.monthly_revenue, sales.MONTHLY_REVENUE_SQL, ["month"], {"revenue": 1e-6}),
    (sales.revenue_by_category_month, sales.REVENUE_BY_CATEGORY_MONTH_SQL, ["month", "category"], {"revenue": 1e-6}),
    (sales.mean_by_weekday, sales.MEAN_BY_WEEKDAY_SQL, ["grain", "bucket"], {"mean_amount": 1e-6}),
    (sales.seasonality, sales.SEASONALITY_SQL, None, {"weekly_strength": 1e-9, "monthly_strength": 1e-9}),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,key,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, folder, query, sql, key, tol):
    base = f"{root}/{folder}"
    assert_same(query(spark, base), duck(base), sql, key, tol)
