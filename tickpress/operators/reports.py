"""The attention, tone and stability reports drawn from the price-sentiment panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpress.functions.stats import pair_count, pearson


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of a result in the order of ``order_by``, nulls last."""
    return df.orderBy(*[F.asc_nulls_last(name) for name in order_by]).limit(n)


def most_mentioned(panel: DataFrame, day) -> DataFrame:
    """One day's companies by ascending mention count (ties by Company), numbered from 1.

    The day filter leaves at most one row per company, so the global ordering
    window sees a dimension-sized input.
    """
    rows = panel.where(F.col("Date") == F.lit(str(day)))
    w = Window.orderBy("mention_count", "Company")
    return rows.select(
        F.row_number().over(w).alias("position"), "Company", "mention_count", "mean_sentiment"
    )


def correlation_report(panel: DataFrame, x: str, y: str) -> DataFrame:
    """One row: complete pairs and their Pearson correlation."""
    return panel.agg(pair_count(x, y).alias("n"), pearson(x, y).alias("correlation"))


def mentions_vs_range(panel: DataFrame) -> DataFrame:
    return correlation_report(panel, "mention_count", "HighMinDifference")


def sentiment_vs_move(panel: DataFrame) -> DataFrame:
    return correlation_report(panel, "mean_sentiment", "CloseOpenDifference")


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at 1.5 IQR and outlier count per key.

    Exact percentiles keep each key's values in one aggregation buffer, which
    is bounded here by the number of trading days per company.
    """
    vals = df.where(F.col(value).isNotNull()).select(key, F.col(value).alias("_x"))
    q = vals.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("_x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select(
        key, "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    # The least value at or above ``lo`` is the lower whisker, so values below
    # the whiskers are exactly those outside [lo, hi].
    whiskers = vals.join(q, key).groupBy(key).agg(
        F.min(F.when(F.col("_x") >= lo, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= hi, F.col("_x"))).alias("upper_whisker"),
        F.count(F.when((F.col("_x") < lo) | (F.col("_x") > hi), F.lit(1))).alias("outliers"),
    )
    return q.join(whiskers, key).select(
        key, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def price_stability(panel: DataFrame) -> DataFrame:
    return box_stats(panel, "Company", "CloseOpenDifference")
