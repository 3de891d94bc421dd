"""Top-N reports: products, customers and regions with the most revenue.

The ranking is a distributed top-k (``orderBy(...).limit(n)`` plans as
TakeOrderedAndProject: every task keeps its own n best rows, the driver merges
n rows per task). Display names are looked up for just the n winners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _top_by_revenue(lines: DataFrame, key: str, out_key: str, n: int) -> DataFrame:
    totals = lines.groupBy(F.col(key).alias(out_key)).agg(F.sum("amount").alias("revenue"))
    order = [F.col("revenue").desc(), F.col(out_key).asc()]
    top = totals.orderBy(*order).limit(n)
    # At most n rows remain, so this window is tiny.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _with_name(top: DataFrame, out_key: str, names: DataFrame, names_key: str, name_col: str) -> DataFrame:
    # only the names of the winners take part in the join
    wanted = F.broadcast(top.select(out_key))
    lookup = names.select(F.col(names_key).alias(out_key), F.col(name_col).alias("_name")).join(wanted, out_key, "left_semi")
    return (
        top.join(lookup, out_key, "left")
        .select("rank", out_key, F.coalesce("_name", F.col(out_key)).alias("name"), "revenue")
        .orderBy("rank")
    )


def top_products(lines: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The n products with most revenue; name from the catalog, else the id."""
    usable = lines.where(F.col("product_id").isNotNull() & F.col("amount").isNotNull())
    return _with_name(_top_by_revenue(usable, "product_id", "product", n), "product", catalog,
                      "product_id", "product_name")


def top_customers(lines: DataFrame, shoppers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with most revenue (guest lines excluded); name from the
    customer master, else the id."""
    usable = lines.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
    return _with_name(_top_by_revenue(usable, "customer_id", "customer", n), "customer", shoppers,
                      "customer_id", "customer_name")


def top_regions(lines: DataFrame, n: int = 5) -> DataFrame:
    """The n regions with most revenue, regions compared exactly as stored."""
    usable = lines.where(F.col("region").isNotNull() & F.col("amount").isNotNull())
    return _top_by_revenue(usable, "region", "region", n).select("rank", "region", "revenue").orderBy("rank")
