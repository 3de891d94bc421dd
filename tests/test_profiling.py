import pytest

from tests.oracle import assert_same, duck, duck_rows
from tillsight.plans import profiling as q

CASES = [
    (q.numeric_profile, q.NUMERIC_PROFILE_SQL, ["column"], {"mean": 1e-6, "std": 1e-6, "skew": 1e-6, "p25": 1e-9, "median": 1e-9, "p75": 1e-9}),
    (q.categorical_top_values, q.CATEGORICAL_TOP_VALUES_SQL, ["column", "rank"], {}),
    (q.date_range_profile, q.DATE_RANGE_PROFILE_SQL, ["column"], {"span_days": 1e-9}),
    (q.correlation_pairs, q.CORRELATION_PAIRS_SQL, ["col_a", "col_b"], {"pearson": 1e-9}),
    (q.outlier_counts, q.OUTLIER_COUNTS_SQL, ["column"], {}),
    (q.describe_columns, q.DESCRIBE_COLUMNS_SQL, ["column"], {"mean": 1e-6, "null_pct": 1e-3}),
    (q.kpi_tiles, q.KPI_TILES_SQL, None, {"revenue": 1e-6}),
    (q.issue_scan, q.ISSUE_SCAN_SQL, ["issue", "column"], {}),
    (q.signal_density_tips, q.SIGNAL_DENSITY_TIPS_SQL, ["tip"], {"value": 1e-12}),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,key,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, folder, query, sql, key, tol):
    base = f"{root}/{folder}"
    assert_same(query(spark, base), duck(base), sql, key, tol)


def test_approx_profile_within_stated_error(spark, root):
    base = f"{root}/sf0.01"
    got = {r["column"]: r for r in q.approx_column_profile(spark, base).collect()}
    con = duck(base)
    for col in ["line_id", "order_id", "customer_id", "product_id", "region", "channel", "quantity", "unit_price", "amount"]:
        exact = duck_rows(con, f"SELECT count({col}) AS n, count(DISTINCT {col}) AS d FROM (SELECT DISTINCT ON (line_id) * FROM order_lines)")[0]
        assert got[col]["non_null"] == exact["n"]
        assert abs(got[col]["approx_distinct"] - exact["d"]) <= 0.05 * exact["d"]
    for col in ["quantity", "unit_price", "amount"]:
        n = got[col]["non_null"]
        for p, name in [(0.25, "p25"), (0.5, "median"), (0.75, "p75")]:
            v = got[col][name]
            below = duck_rows(con, f"SELECT count(*) FILTER (WHERE {col} < {v}) AS lt, count(*) FILTER (WHERE {col} <= {v}) AS le FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) WHERE {col} IS NOT NULL")[0]
            target = p * n
            assert below["lt"] - 0.01 * n <= target <= below["le"] + 0.01 * n


def test_eda_report_has_every_section(spark, root):
    rows = q.eda_report(spark, f"{root}/sf0.001").collect()
    sections = {r["section"] for r in rows}
    assert {"headline", "numeric", "categorical", "dates", "correlation", "seasonality"} <= sections
    assert any(r["text"].startswith("This sales table holds") for r in rows if r["section"] == "headline")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_correlation_matrix(spark, root, folder):
    base = f"{root}/{folder}"
    assert_same(q.correlation_matrix(spark, base), duck(base), q.CORRELATION_MATRIX_SQL, ["row", "col"], {"pearson": 1e-9})
