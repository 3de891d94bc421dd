"""Product analytics: quadrants, price elasticity, market basket and stock
cover.

Every per-product measure is one grouped aggregation with conditional sums, so
recent and older revenue, or the log-log regression moments, come out of a
single shuffle of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import utc_day

QUADRANTS = ["Star", "Cash Cow", "Question Mark", "Dog"]


def quadrant(hi: Column, growing: Column) -> Column:
    return F.when(hi & growing, "Star").when(hi, "Cash Cow").when(growing, "Question Mark").otherwise("Dog")


def revenue_growth(recent: Column, older: Column) -> Column:
    """Relative growth (3 dp), 0 for what had no older revenue."""
    return F.when(older == 0, F.lit(0.0)).otherwise(F.round((recent - older) / older, 3))


def product_quadrants(lines: DataFrame, growth_at: float = 0.05) -> DataFrame:
    """Star / Cash Cow / Question Mark / Dog per product.

    cutoff = latest - (latest - earliest) / 2 of order dates; recent revenue is
    on or after it. hi = revenue at or above the median product revenue;
    growing = growth > ``growth_at`` where growth = (recent - older) / older
    (0 when older is 0, so a brand-new product does not count as growing).
    """
    usable = lines.where(
        F.col("product_id").isNotNull() & F.col("order_date").isNotNull() & F.col("amount").isNotNull()
    )
    micros = F.unix_micros("order_date")
    cutoff = usable.select(F.max(micros) - (F.max(micros) - F.min(micros)) / 2.0).scalar()
    recent = micros.cast("double") >= cutoff
    per_product = usable.groupBy(F.col("product_id").alias("product")).agg(
        F.sum("amount").alias("revenue"),
        F.coalesce(F.sum(F.when(recent, F.col("amount"))), F.lit(0.0)).alias("recent_revenue"),
        F.coalesce(F.sum(F.when(~recent, F.col("amount"))), F.lit(0.0)).alias("older_revenue"),
    )
    total = per_product.select(F.sum("revenue")).scalar()
    median = per_product.select(F.median("revenue")).scalar()
    hi = F.col("revenue") >= median
    growing = F.col("growth") > growth_at
    return per_product.select(
        "product", "revenue", "recent_revenue", "older_revenue",
        F.round(F.try_divide(F.col("revenue"), total), 4).alias("share"),
        revenue_growth(F.col("recent_revenue"), F.col("older_revenue")).alias("growth"),
    ).withColumn("quadrant", quadrant(hi, growing))


def quadrant_counts(quadrants: DataFrame) -> DataFrame:
    return quadrants.groupBy("quadrant").agg(
        F.count(F.lit(1)).alias("products"), F.sum("revenue").alias("revenue")
    )


def _log_points(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("unit_price") > 0) & (F.col("quantity") > 0)).select(
        F.col("product_id").alias("product"),
        F.col("unit_price"),
        F.col("quantity"),
        F.ln("unit_price").alias("x"),
        F.ln(F.col("quantity").cast("double")).alias("y"),
    )


def _log_log_fit(lines: DataFrame, min_points: int, min_prices: int) -> DataFrame:
    pts = _log_points(lines)
    fit = pts.groupBy("product").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("unit_price").alias("prices"),
        F.avg("unit_price").alias("mean_price"),
        F.avg("quantity").alias("mean_qty"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2_raw"),
        F.regr_syy("y", "x").alias("syy"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
    )
    return fit.where((F.col("n") >= min_points) & (F.col("prices") >= min_prices))


def price_elasticity(lines: DataFrame, min_points: int = 10, min_prices: int = 3) -> DataFrame:
    """Slope of ln(quantity) on ln(unit_price) per product, with R^2.

    R^2 is 0 when quantity never varies (Spark's ``regr_r2`` reports 1 there).
    """
    fit = _log_log_fit(lines, min_points, min_prices)
    r2 = F.when(F.col("syy") == 0, F.lit(0.0)).otherwise(F.col("r2_raw"))
    return fit.select(
        "product", "n",
        F.round("mean_price", 3).alias("mean_price"),
        F.round("mean_qty", 3).alias("mean_qty"),
        F.round("slope", 3).alias("elasticity"),
        F.round(r2, 3).alias("r2"),
    )


def elasticity_fit_line(lines: DataFrame, points: int = 50, min_points: int = 10, min_prices: int = 3) -> DataFrame:
    """Fitted demand curve per product at ``points`` log-spaced prices across
    the observed price range (chart data)."""
    fit = _log_log_fit(lines, min_points, min_prices)
    k = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    x_k = F.col("min_x") + F.col("point") * (F.col("max_x") - F.col("min_x")) / (points - 1)
    return fit.select("product", "slope", "intercept", "min_x", "max_x", k).select(
        "product",
        F.col("point").cast("int").alias("point"),
        F.exp(x_k).alias("price"),
        F.exp(F.col("intercept") + F.col("slope") * x_k).alias("fitted_qty"),
    )


def market_basket(lines: DataFrame, top_n: int = 20, min_baskets: int = 5) -> DataFrame:
    """Strongest product pairs bought in the same order: support, confidence
    (a -> b, a < b) and lift; top ``top_n`` by lift then support.

    Pairs come from an equi self-join on the basket with ``a < b``. Baskets are
    bounded by order size; a very large basket becomes a skewed join partition,
    which adaptive execution splits across tasks (skew-join handling), so pair
    generation is never held in one task. Pair counts are aggregated with a
    map-side partial step.
    """
    items = (
        lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select(F.xxhash64("order_id").alias("hash"), F.col("order_id").alias("basket"), F.col("product_id").alias("item"))
        .distinct()
    )
    total_baskets = lines.where(F.col("order_id").isNotNull()).select(F.countDistinct("order_id")).scalar()
    item_counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("n_item"))
    left = items.select("hash", "basket", F.col("item").alias("item_a"))
    right = items.select("hash", "basket", F.col("item").alias("item_b"))
    pairs = (
        left.join(right, ["hash", "basket"])
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
    )
    ca = item_counts.select(F.col("item").alias("item_a"), F.col("n_item").alias("count_a"))
    cb = item_counts.select(F.col("item").alias("item_b"), F.col("n_item").alias("count_b"))
    scored = (
        pairs.join(ca, "item_a").join(cb, "item_b").where(total_baskets >= min_baskets)
        .select(
            "item_a", "item_b",
            F.round(F.col("n_baskets") / total_baskets, 4).alias("support"),
            F.round(F.col("n_baskets") / F.col("count_a"), 4).alias("confidence"),
            F.round((F.col("n_baskets") / F.col("count_a")) / (F.col("count_b") / total_baskets), 3).alias("lift"),
            F.col("n_baskets").cast("long").alias("n_baskets"),
        )
    )
    return scored.orderBy(
        F.col("lift").desc(), F.col("support").desc(), F.col("item_a"), F.col("item_b")
    ).limit(top_n)


def stock_cover(stock: DataFrame) -> DataFrame:
    """Add ``days_to_stockout`` (1 dp) and a ``risk`` tier to ``on_hand`` and ``daily_demand``."""
    on_hand, dd = F.col("on_hand"), F.col("daily_demand")
    days = F.when(on_hand.isNull() | dd.isNull() | (dd == 0), F.lit(None).cast("double")).otherwise(
        F.round(on_hand / dd, 1)
    )
    risk = (
        F.when(on_hand.isNull() | dd.isNull(), "Unknown")
        .when((dd == 0) & (on_hand > 0), "OK")
        .when((dd == 0) & (on_hand < 0), "Critical")
        .when(dd == 0, "Unknown")
        .when(F.col("days_to_stockout") <= 7, "Critical")
        .when(F.col("days_to_stockout") <= 21, "Warning")
        .otherwise("OK")
    )
    return stock.withColumn("days_to_stockout", days).withColumn("risk", risk)


def revenue_change_drivers(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """What made each month's revenue differ from the month before, per category.

    A product sold in both months changed by ``volume_effect`` (more or fewer units at
    last month's price) and ``price_effect``; one sold in only one of them counts as
    ``range_effect``. The three add up to the change. Each month of a product is also
    written as the past of the next one, so both meet in one aggregation."""
    usable = lines.where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
    monthly = usable.groupBy("product_id", F.trunc(utc_day("order_date"), "month").alias("month")).agg(
        F.sum("amount").alias("r"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("q"))
    zero = F.lit(0.0)
    past = monthly.select("product_id", F.add_months("month", 1).alias("month"), zero.alias("r"), zero.alias("q"),
                          F.col("r").alias("r0"), F.col("q").alias("q0"))
    ends = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    both = monthly.withColumn("r0", zero).withColumn("q0", zero).unionByName(past).groupBy("product_id", "month").agg(
        *(F.sum(c).alias(c) for c in ("r", "q", "r0", "q0")))
    both = both.join(F.broadcast(ends), (F.col("month") > F.col("first")) & (F.col("month") <= F.col("last")))
    r, q, r0, q0 = map(F.col, ("r", "q", "r0", "q0"))
    lasting = (q > 0) & (q0 > 0)
    effects = both.select(
        "product_id", "month", "r", "r0",
        F.when(lasting, (q - q0) * r0 / q0).otherwise(zero).alias("volume"),
        F.when(lasting, (r / q - r0 / q0) * q).otherwise(zero).alias("price"),
        F.when(lasting, zero).otherwise(r - r0).alias("range"))
    return effects.join(catalog.select("product_id", "category"), "product_id", "left").groupBy("month", "category").agg(
        F.sum("r").alias("revenue"), F.sum("r0").alias("previous_revenue"), F.sum("volume").alias("volume_effect"),
        F.sum("price").alias("price_effect"), F.sum("range").alias("range_effect"))


def stockout_horizon(lines: DataFrame, catalog: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Days of stock left per product: catalog on-hand over recent daily demand.

    daily demand = mean over the dates with sales in the last ``lookback_days``
    of that date's summed quantity. Products in the catalog or with recent
    sales both appear (full outer join on product).
    """
    usable = lines.where(
        F.col("product_id").isNotNull() & F.col("order_date").isNotNull() & F.col("quantity").isNotNull()
    )
    latest = usable.select(F.max("order_date")).scalar()
    recent = usable.where(F.col("order_date") >= latest - F.expr(f"INTERVAL {lookback_days} DAYS"))
    daily = recent.groupBy("product_id", utc_day("order_date").alias("d")).agg(F.sum("quantity").alias("q"))
    demand = daily.groupBy("product_id").agg(F.avg("q").alias("daily_demand"))
    stock = catalog.select("product_id", "on_hand")
    joined = stock.join(demand, "product_id", "full")
    return stock_cover(joined.select(F.col("product_id").alias("product"), "on_hand", "daily_demand"))


def reorder_calendar(cover: DataFrame, catalog: DataFrame, today: Column) -> DataFrame:
    """The week in which each product close to running out has to be ordered.

    ``order_by`` is the last day on which an order still arrives in time. What should
    have been ordered before ``today`` is ``late``. The calendar begins with the Monday
    after today; what is due before, or has no known lead time, falls into that week."""
    short = cover.where(F.col("risk").isin("Critical", "Warning"))
    leads = catalog.select(F.col("product_id").alias("product"), F.col("supplier_lead_days").alias("lead_days"))
    days = F.floor(F.greatest(F.coalesce("days_to_stockout", F.lit(0.0)), F.lit(0.0))).cast("int")
    due = short.join(leads, "product", "left").withColumn("today", today).withColumn(
        "order_by", F.date_add("today", days - F.col("lead_days")))
    week = F.next_day(F.date_sub("order_by", 7), "MON")
    return due.select(
        "product", F.concat(F.when(F.col("risk") == "Critical", "reorder_").otherwise("plan_reorder_"), "product").alias("bandit_arm"),
        "days_to_stockout", "lead_days", "order_by", (F.col("order_by") < F.col("today")).alias("late"),
        F.greatest(week, F.next_day("today", "MON")).alias("week_start"))


def product_rank_by_revenue(quadrants: DataFrame) -> DataFrame:
    """Position of each product inside its quadrant by revenue (desc, then id)."""
    w = Window.partitionBy("quadrant").orderBy(F.col("revenue").desc(), F.col("product"))
    return quadrants.withColumn("pos", F.row_number().over(w))
