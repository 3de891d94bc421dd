"""Recommendation queries: the seven generators, the ranked list and the
action calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import actions, customers, products, recommend, trend
from tillsight.plans.common import order_lines, raw_order_lines, shared_order_lines, table


def recs_from_rfm(spark: SparkSession, base: str) -> DataFrame:
    """Retention recommendations from RFM segment sizes."""
    return recommend.from_rfm(customers.rfm_segment_counts(customers.rfm(order_lines(spark, base))))


def recs_from_elasticity(spark: SparkSession, base: str) -> DataFrame:
    """Price cut / raise recommendations from elasticities."""
    return recommend.from_elasticity(products.price_elasticity(order_lines(spark, base)))


def recs_from_quadrants(spark: SparkSession, base: str) -> DataFrame:
    """Marketing and clearance recommendations from product quadrants."""
    return recommend.from_quadrants(products.product_quadrants(order_lines(spark, base)))


def recs_from_basket(spark: SparkSession, base: str) -> DataFrame:
    """Bundle recommendations from the strongest product pairs."""
    return recommend.from_basket(products.market_basket(order_lines(spark, base)))


def recs_from_churn(spark: SparkSession, base: str) -> DataFrame:
    """Re-engagement recommendations from churn tiers."""
    return recommend.from_churn(customers.churn_tier_counts(customers.churn_scores(order_lines(spark, base))))


def recs_from_stockout(spark: SparkSession, base: str) -> DataFrame:
    """Reorder recommendations for products close to running out."""
    return recommend.from_stockout(products.stockout_horizon(order_lines(spark, base), table(spark, base, "product_catalog")))


def recs_from_seasonality(spark: SparkSession, base: str) -> DataFrame:
    """Promotion timing recommendations from seasonality peaks."""
    return recommend.from_seasonality(trend.seasonality(order_lines(spark, base)))


# What the analyses behind the recommendations read of an order line.
_LINE_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", "amount"]


def _all_recs(spark: SparkSession, base: str) -> DataFrame:
    lines = shared_order_lines(spark, base, _LINE_COLUMNS)
    catalog = table(spark, base, "product_catalog")
    parts = [
        recommend.from_rfm(customers.rfm_segment_counts(customers.rfm(lines))),
        recommend.from_elasticity(products.price_elasticity(lines)),
        recommend.from_quadrants(products.product_quadrants(lines)),
        recommend.from_basket(products.market_basket(lines)),
        recommend.from_churn(customers.churn_tier_counts(customers.churn_scores(lines))),
        recommend.from_stockout(products.stockout_horizon(lines, catalog)),
        recommend.from_seasonality(trend.seasonality(lines)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranked_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """All recommendations, blended with bandit outcome rates, ranked."""
    counts = actions.arm_outcome_counts(actions.current_outcome(table(spark, base, "action_log")))
    return recommend.ranked(_all_recs(spark, base), counts)


def action_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Eight-week action calendar starting the Monday after the latest order."""
    latest = raw_order_lines(spark, base).select(F.max("order_date")).scalar()
    return recommend.calendar(ranked_recommendations(spark, base), latest, weeks=8)


def calendar_gantt(spark: SparkSession, base: str) -> DataFrame:
    """The action calendar as Monday-to-Sunday bars."""
    from tillsight.operators import charts

    return charts.calendar_gantt(action_calendar(spark, base))
