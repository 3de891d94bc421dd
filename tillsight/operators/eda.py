"""Exploratory report: the profile tables rendered as report rows with
headline sentences.

Every section is computed by the profiling operators (distributed); this
module only formats their small results into ``(section, position, subject,
text)`` rows with ``format_string``, so nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_SCHEMA = "section string, position int, subject string, text string"


def _rows(df: DataFrame, section: str, subject, text, order) -> DataFrame:
    w = Window.orderBy(*order)
    return df.select(
        F.lit(section).alias("section"),
        F.row_number().over(w).cast("int").alias("position"),
        subject.cast("string").alias("subject"),
        text.alias("text"),
    )


def eda_report(
    lines: DataFrame,
    numeric: DataFrame,
    categorical: DataFrame,
    dates: DataFrame,
    correlations: DataFrame,
    outliers: DataFrame,
    season: DataFrame,
    kind: str = "sales",
) -> DataFrame:
    """Report rows for numeric distributions, top values, date ranges,
    correlations, outliers (> 2% of rows), seasonality and the headline."""
    n_rows = lines.count()
    n_cols = len(lines.columns)
    num = _rows(
        numeric, "numeric", F.col("column"),
        F.format_string("Half of all values in '%s' lie between %,.2f and %,.2f; the smallest is %,.2f, the largest %,.2f.",
                        "column", "p25", "p75", "min", "max"),
        ["column"],
    )
    cat = _rows(
        categorical.where(F.col("rank") == 1), "categorical", F.col("column"),
        F.format_string("'%s' has %,d distinct values; the most common is '%s' (%,d rows).",
                        "column", "distinct", "value", "count"),
        ["column"],
    )
    dat = _rows(
        dates, "dates", F.col("column"),
        F.format_string("'%s' runs from %s to %s (%.1f days).", F.col("column"),
                        F.col("min_ts").cast("string"), F.col("max_ts").cast("string"), F.col("span_days")),
        ["column"],
    )
    cor = _rows(
        correlations, "correlation", F.concat_ws(" vs ", "col_a", "col_b"),
        F.format_string("%s vs %s: r = %+.2f over %,d rows.", "col_a", "col_b", "pearson", "pairs"),
        [F.abs("pearson").desc(), "col_a", "col_b"],
    )
    out_long = outliers.select(
        "column",
        F.inline(F.array(
            F.struct(F.lit("IQR").alias("method"), F.col("iqr_outliers").alias("count")),
            F.struct(F.lit("Z>3").alias("method"), F.col("z_outliers").alias("count")),
        )),
    ).where(F.col("count") > 0).withColumn("share", F.col("count") / F.lit(max(n_rows, 1)))
    out = _rows(
        out_long, "outliers", F.col("column"),
        F.format_string("%s: %,d values far from the rest by the %s rule, %.1f in 100 rows.", F.col("column"), F.col("count"),
                        F.col("method"), F.col("share") * 100),
        ["column", "method"],
    )
    sea = season.select(
        F.lit("seasonality").alias("section"), F.lit(1).alias("position"), F.lit("amount").alias("subject"),
        F.concat_ws(
            " ",
            F.when(F.col("weekly_flag"), F.format_string("Weekly pattern: %s is the strongest day (x%.2f).",
                                                         "peak_weekday", "weekly_strength")),
            F.when(F.col("monthly_flag"), F.format_string("Yearly pattern: %s is the strongest month (x%.2f).",
                                                          "peak_month", "monthly_strength")),
            F.when(~F.col("weekly_flag") & ~F.col("monthly_flag"), F.lit("No marked weekly or yearly pattern.")),
        ).alias("text"),
    )
    covered = dates.orderBy(F.col("span_days").desc_nulls_last(), "column").limit(1).select(
        F.format_string("Its longest period, by %s, is %.0f days up to %s.", F.col("column"), F.col("span_days"),
                        F.to_date("max_ts").cast("string")).alias("text"), F.lit(2).alias("o"))
    busiest = season.where(F.col("weekly_flag") | F.col("monthly_flag")).select(
        F.concat(F.lit("Order lines are largest "), F.concat_ws(
            " and ", F.when(F.col("weekly_flag"), F.concat(F.lit("on "), "peak_weekday")),
            F.when(F.col("monthly_flag"), F.concat(F.lit("in "), "peak_month"))), F.lit(".")).alias("text"), F.lit(3).alias("o"))
    related = correlations.orderBy(F.abs("pearson").desc(), "col_a", "col_b").limit(1).select(
        F.format_string("%s tells most about %s (they correlate at %.2f).", "col_a", "col_b", "pearson").alias("text"),
        F.lit(4).alias("o"))
    extreme = out_long.where(F.col("share") > 0.02).groupBy().agg(F.array_sort(F.collect_set("column")).alias("columns")).where(
        F.size("columns") > 0).select(
        F.concat(F.lit("Check extreme values in: "), F.array_join("columns", ", "), F.lit(".")).alias("text"), F.lit(5).alias("o"))
    size = lines.sparkSession.createDataFrame(
        [(f"This {kind} table holds {n_rows:,} rows with {n_cols} fields each.", 1)], "text string, o int")
    headline = size.unionByName(covered).unionByName(busiest).unionByName(related).unionByName(extreme)
    head = _rows(headline, "headline", F.lit(None), F.col("text"), ["o"])
    return head.unionByName(num).unionByName(cat).unionByName(dat).unionByName(cor).unionByName(out).unionByName(sea)
