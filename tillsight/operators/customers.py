"""Customer analytics: RFM segments, churn scores, cohort retention, the
customer profile and city value.

All customer measures are aggregated with ``groupBy(customer)`` first (partial
aggregation happens before the shuffle, so a customer holding a large share of
the lines costs one partial row per task, not a hot partition). Quartiles over all
customers are told apart by the customers at their ends, found without a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import month_start, quartile_ends, whole_days_between
from tillsight.functions.persist import materialize
from tillsight.functions.ranking import keys_at_ranks

# Churn risk tiers in display order.
CHURN_TIERS = ["Active", "Cooling", "At-Risk", "Churned"]


def customer_measures(lines: DataFrame) -> DataFrame:
    """Per customer: last order, number of lines and summed amount, over lines
    with customer, date and amount present."""
    usable = lines.where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("amount").isNotNull()
    )
    return usable.groupBy(F.col("customer_id").alias("customer")).agg(
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"),
    )


def rfm_segment(rs: Column, fs: Column, ms: Column) -> Column:
    """The named segment of recency, frequency and monetary scores, first that holds."""
    return (
        F.when((rs == 4) & (fs == 4) & (ms == 4), "Champions")
        .when((rs >= 3) & (fs >= 3) & (ms >= 3), "Loyal")
        .when((rs >= 4) & (fs <= 2), "New")
        .when((rs <= 2) & (fs >= 3), "At-Risk")
        .when((rs <= 2) & (fs <= 2) & (ms >= 3), "Big Spenders Lost")
        .when(rs <= 1, "Lost")
        .otherwise("Average")
    )


def churn_probability(days: Column, window_days: int = 60) -> Column:
    """Logistic in the days since the last order, one half at ``window_days`` (3 dp)."""
    return F.round(1.0 / (1.0 + F.exp(-(6.0 / window_days) * (days - window_days))), 3)


def churn_tier(p: Column) -> Column:
    return F.when(p >= 0.8, "Churned").when(p >= 0.5, "At-Risk").when(p >= 0.2, "Cooling").otherwise("Active")


def rfm(lines: DataFrame) -> DataFrame:
    """Recency/frequency/monetary quartile scores and a named segment per
    customer.

    snapshot = latest order date + 1 day; recency in whole days. Each measure is
    ranked ascending with ties broken by customer; the score is the rank's
    quartile (see ``quartile_ends``), for recency reversed (5 - quartile). A single
    customer scores 2 throughout.
    """
    measures = customer_measures(lines)
    snapshot = measures.select(F.max("last_order") + F.expr("INTERVAL 1 DAY")).scalar()
    base = measures.select(
        "customer",
        whole_days_between(snapshot, F.col("last_order")).alias("recency_days"),
        "frequency",
        "monetary",
    )
    base, n = materialize(base)  # it is read several times
    recency, frequency, monetary = _quartiles(base, ["recency_days", "frequency", "monetary"], "customer", n)
    scored = base.select(
        "customer", "recency_days", "frequency", "monetary",
        (recency if n <= 1 else 5 - recency).alias("r_score"), frequency.alias("f_score"), monetary.alias("m_score"),
    )
    rs, fs, ms = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "customer", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        (rs * 100 + fs * 10 + ms).cast("int").alias("rfm_score"),
        rfm_segment(rs, fs, ms).alias("segment"),
    )


def _quartiles(base: DataFrame, measures: list[str], key: str, n: int) -> list[Column]:
    """Per measure, the quartile 1 to 4 of a row of ``base`` among its ``n`` rows,
    ordered by the measure and then ``key``. All measures are searched at once,
    as one order with the second measure's rows behind those of the first."""
    if n <= 1:
        return [F.lit(2) for _ in measures]
    values = F.array(*[F.col(m).cast("double") for m in measures])
    stacked = base.select(F.posexplode(values).alias("measure", "value"), key)
    ranks = [place * n + end for place in range(len(measures)) for end in quartile_ends(n)]
    ends = keys_at_ranks(stacked, ["measure", "value", key], ranks, n * len(measures))
    own = lambda m: F.struct(F.col(m).cast("double").alias("value"), F.col(key).alias("key"))
    end = lambda value, k: F.struct(F.lit(value).alias("value"), F.lit(k).alias("key"))
    return [
        sum(((own(m) > end(value, k)).cast("int") for place, value, k in ends if place == i), F.lit(1))
        for i, m in enumerate(measures)
    ]


def rfm_segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per RFM segment and their share (4 dp)."""
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    total = segments.select(F.count(F.lit(1))).scalar()
    return counts.select("segment", "customers", F.round(F.col("customers") / total, 4).alias("share"))


def churn_scores(lines: DataFrame, window_days: int = 60) -> DataFrame:
    """Churn probability from days since the last order (logistic curve
    centred on ``window_days``, 3 dp) and the risk tier of the rounded value.
    The snapshot is the latest order date (no extra day)."""
    usable = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    last = usable.groupBy(F.col("customer_id").alias("customer")).agg(F.max("order_date").alias("last_seen"))
    snapshot = last.select(F.max("last_seen")).scalar()
    days = whole_days_between(snapshot, F.col("last_seen"))
    scored = last.select("customer", "last_seen", days.alias("days_since"), churn_probability(days, window_days).alias("churn_prob"))
    return scored.withColumn("risk", churn_tier(F.col("churn_prob")))


def churn_tier_counts(scores: DataFrame) -> DataFrame:
    """Customers per churn tier, all four tiers present, in tier order."""
    spark = scores.sparkSession
    tiers = spark.createDataFrame([(t, i + 1) for i, t in enumerate(CHURN_TIERS)], "risk string, tier_order int")
    counts = scores.groupBy("risk").agg(F.count(F.lit(1)).alias("customers"))
    return (
        tiers.join(F.broadcast(counts), "risk", "left")
        .select("risk", "tier_order", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))
        .orderBy("tier_order")
    )


def churn_histogram(scores: DataFrame, bins: int = 20) -> DataFrame:
    """Customers per equal-width bin of churn probability over [0, 1]."""
    spark = scores.sparkSession
    binned = scores.groupBy(
        F.least(F.floor(F.col("churn_prob") * bins), F.lit(bins - 1)).cast("int").alias("bin")
    ).agg(F.count(F.lit(1)).alias("customers"))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        spine.join(F.broadcast(binned), "bin", "left")
        .select("bin", (F.col("bin") / bins).alias("bin_start"),
                F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))
        .orderBy("bin")
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort buying n months later.

    Lines are reduced to distinct (customer, month) pairs first, so the rest of
    the job handles at most one row per customer and month however many lines
    a customer has. The grid is every cohort times every offset that occurs;
    empty cells are 0. It is built from the written counts, a few per month.
    """
    months = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select(F.col("customer_id").alias("customer"), month_start("order_date").alias("month"))
        .distinct()
    )
    first = months.groupBy("customer").agg(F.min("month").alias("cohort"))
    offset = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    ).cast("int")
    cells = (
        months.join(first, "customer")
        .groupBy("cohort", offset.alias("offset"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    cells, _ = materialize(cells)
    offsets = sorted(r[0] for r in cells.select("offset").distinct().collect())
    cohorts = cells.where(F.col("offset") == 0).select("cohort", F.col("customers").alias("base"))
    grid = cohorts.select(
        "cohort", "base", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset")
    )
    return (
        grid.join(cells, ["cohort", "offset"], "left")
        .select(
            "cohort",
            "offset",
            F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
            F.round(F.coalesce("customers", F.lit(0)) / F.col("base"), 3).alias("retention"),
        )
        .orderBy("cohort", "offset")
    )


def customer_profile(lines: DataFrame, shoppers: DataFrame, segments: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per shopper: master data, lifetime lines/revenue/first and last
    order, RFM segment and churn tier (null when the customer is not scored)."""
    per_customer = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    seg = segments.select(F.col("customer").alias("customer_id"), "segment")
    risk = scores.select(F.col("customer").alias("customer_id"), "risk")
    return (
        shoppers.select("customer_id", "customer_name", "city", "profile")
        .join(per_customer, "customer_id", "left")
        .join(seg, "customer_id", "left")
        .join(risk, "customer_id", "left")
        .select(
            "customer_id", "customer_name", "city", "profile",
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            "first_order", "last_order", "segment", "risk",
        )
    )


def customer_value_by_city(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Customers, buying customers, revenue and lines per normalised city."""
    per_customer = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue")
    )
    city = F.coalesce(F.lower(F.trim(F.col("city"))), F.lit("unknown"))
    return (
        shoppers.select("customer_id", city.alias("city"))
        .join(per_customer, "customer_id", "left")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("lines").alias("buyers"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        )
    )


def repeat_purchase_share(lines: DataFrame) -> DataFrame:
    """Customers, customers with more than one line, and their share."""
    per_customer = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") > 1).alias("repeat_customers"),
    ).select(
        "customers", "repeat_customers",
        F.try_divide(F.col("repeat_customers").cast("double"), F.col("customers")).alias("repeat_share"),
    )
