"""The live feed by region and product: stock cover, forecasts and what actions brought.

Regions are compared without outer blanks and case. A missing region or product is a
segment of its own, so segments are kept as one struct, whose nulls are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import utc_day
from tillsight.operators.products import stock_cover

# Seconds of a bucket, the days a segment has to span for it, and its cycle: the number
# of steps of how many seconds after which revenue tends to repeat.
BUCKETS = {"D": (86_400, 25, 86_400, 7), "h": (3_600, 3, 3_600, 24), "15min": (900, 0, 3_600, 24)}
# Means of few values are drawn towards the segment's mean as if it had been seen this often.
PRIOR_WEIGHT = 4.0


def region_key(region: Column) -> Column:
    return F.lower(F.trim(region))


def _segments(live: DataFrame) -> DataFrame:
    return live.where("ts is not null").withColumn(
        "segment", F.struct(region_key(F.col("region")).alias("region"), F.col("product_id")))


def live_stock_cover(live: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Days until each segment runs out, from its latest count and its mean daily orders.

    The latest count is the one with the latest time (then the largest ``seq``), however
    late it arrived. Demand is the mean over the last days that have orders."""
    rows = _segments(live)
    latest = rows.where("orders is not null").select(F.max("ts")).scalar()
    recent = F.when(F.col("ts") >= latest - F.expr(f"INTERVAL {lookback_days} DAYS"), F.col("orders"))
    count = F.when(F.col("inventory").isNotNull(), F.struct("ts", "seq", "inventory"))
    daily = rows.groupBy("segment", utc_day("ts").alias("day")).agg(F.sum(recent).alias("orders"), F.max(count).alias("count"))
    stock = daily.groupBy("segment").agg(F.max("count").alias("count"), F.avg("orders").alias("daily_demand"))
    known = stock.where("count is not null or daily_demand is not null")
    return stock_cover(known.select(
        "segment.region", "segment.product_id", F.col("count.inventory").alias("on_hand"),
        F.col("count.ts").alias("counted_at"), "daily_demand"))


def segment_forecasts(live: DataFrame, ahead: int = 10, least_buckets: int = 10) -> DataFrame:
    """Revenue of every segment by day, hour or quarter-hour, with an 80% band, and
    ``ahead`` buckets beyond the last.

    The bucket follows from the time a segment spans. Its expected revenue is the mean of
    the segment, moved towards the mean of the same weekday or hour as far as that was
    seen often. The band has the 10% and 90% quantiles of the errors, each taken as if
    its own bucket had not been seen. Nothing is below zero."""
    rows = _segments(live.where("revenue is not null")).withColumn("at", F.unix_seconds("ts"))
    spans = rows.groupBy("segment").agg((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))).alias("span"))
    fitting = [
        F.when(F.col("span") >= days * 86_400_000_000, F.struct(
            F.lit(name).alias("bucket"), *(F.lit(v).alias(k) for k, v in zip(("width", "step", "cycle"), (width, step, cycle)))))
        for name, (width, days, step, cycle) in BUCKETS.items()]
    sums = rows.join(spans.select("segment", F.coalesce(*fitting).alias("kind")), "segment").groupBy(
        "segment", "kind", F.floor(F.col("at") / F.col("kind.width")).alias("slot")).agg(F.sum("revenue").alias("y"))
    ends = sums.groupBy("segment", "kind").agg(F.min("slot").alias("first"), F.max("slot").alias("last"))
    ends = ends.where(F.col("last") - F.col("first") + 1 >= least_buckets)
    slots = ends.select("segment", "kind", "last", F.explode(F.sequence("first", F.col("last") + ahead)).alias("slot"))
    series = slots.join(sums.select("segment", "slot", "y"), ["segment", "slot"], "left").select(
        "segment", "kind", "slot", F.when(F.col("slot") <= F.col("last"), F.coalesce("y", F.lit(0.0))).alias("y"),
        F.pmod(F.floor(F.col("slot") * F.col("kind.width") / F.col("kind.step")), F.col("kind.cycle")).alias("phase"))

    means = series.groupBy("segment").agg(F.avg("y").alias("mean"))
    phases = series.groupBy("segment", "phase").agg(F.avg("y").alias("own"), F.count("y").alias("n"))
    weight = F.col("n") / (F.col("n") + PRIOR_WEIGHT)
    fitted = series.join(phases, ["segment", "phase"]).join(means, "segment").withColumn(
        "fit", F.col("mean") + weight * (F.coalesce("own", "mean") - F.col("mean")))
    # a bucket pulls its own expectation towards itself by this part
    error = (F.col("y") - F.col("fit")) / (1 - F.try_divide(weight, F.col("n")))
    bands = fitted.groupBy("segment").agg(F.percentile_approx(error, [0.1, 0.9], 10_000).alias("band"))
    yhat = F.greatest("fit", F.lit(0.0))
    result = fitted.join(bands, "segment").select(
        "segment.region", "segment.product_id", "kind.bucket", F.timestamp_seconds(F.col("slot") * F.col("kind.width")).alias("ds"),
        F.col("y").alias("y_actual"), yhat.alias("yhat"),
        F.greatest(F.lit(0.0), F.least(yhat, F.col("fit") + F.col("band")[0])).alias("yhat_lower"),
        F.greatest(yhat, F.col("fit") + F.col("band")[1]).alias("yhat_upper"))
    outside = (F.col("y_actual") < F.col("yhat_lower")) | (F.col("y_actual") > F.col("yhat_upper"))
    return result.withColumn("anomaly", F.coalesce(outside, F.lit(False)))


def action_impact(log: DataFrame, live: DataFrame, hours: int = 24) -> DataFrame:
    """Revenue of each action's region and product in the day before and after it began.

    An action is taken as it was first logged. Where the feed does not cover a day, its
    revenue is null. Actions meet the feed by day, so no action scans a whole segment."""
    first = lambda name: F.min(F.struct("ts", F.col(name).isNull(), name))[name].alias(name)
    actions = log.groupBy("action_id").agg(*map(first, ("action", "region", "product_id")), F.min("ts").alias("opened_at"))
    span = F.expr(f"INTERVAL {hours} HOURS")
    begin, end = F.col("opened_at") - span, F.col("opened_at") + span
    near = actions.select(
        "action_id", "opened_at", region_key(F.col("region")).alias("near_region"), F.col("product_id").alias("near_product"),
        F.explode(F.sequence(utc_day(begin), utc_day(end))).alias("near_day"))
    feed = live.where("ts is not null and revenue is not null").select(
        region_key(F.col("region")).alias("near_region"), F.col("product_id").alias("near_product"), utc_day("ts").alias("near_day"), "ts", "revenue")
    found = near.join(feed, ["near_region", "near_product", "near_day"]).where((F.col("ts") >= begin) & (F.col("ts") < end))
    late = F.col("ts") >= F.col("opened_at")
    sums = found.groupBy("action_id").agg(F.sum(F.when(~late, F.col("revenue"))).alias("before"), F.sum(F.when(late, F.col("revenue"))).alias("after"))
    covered = live.agg(F.min("ts").alias("from"), F.max("ts").alias("to"))
    known = actions.join(sums, "action_id", "left").crossJoin(F.broadcast(covered)).select(
        "action_id", "action", "region", "product_id", "opened_at",
        F.when(begin >= F.col("from"), F.coalesce("before", F.lit(0.0))).alias("revenue_before"),
        F.when(end <= F.col("to"), F.coalesce("after", F.lit(0.0))).alias("revenue_after"))
    return known.withColumn("ratio", F.try_divide("revenue_after", "revenue_before"))
