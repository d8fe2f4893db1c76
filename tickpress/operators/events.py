"""News-to-price event analytics: returns around articles, tone and attention vs price.

The as-of match of an article to the next trading day is an equi-join: each
company's bars are expanded into the calendar days they cover (from the day
after the previous bar to the bar itself), a table sized by companies times
calendar days, so articles join it on (symbol, date) without any range
condition or per-company sort of the article rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpress.functions.stats import pair_count, pearson
from tickpress.functions.timeparse import feed_time
from tickpress.operators.news import mention_pairs


def _with_next(returns: DataFrame) -> DataFrame:
    w = Window.partitionBy("Company").orderBy("Date")
    return returns.select(
        "Company", "Date", "prev_Date", "ret",
        F.lead("Date").over(w).alias("next_date"), F.lead("ret").over(w).alias("ret_next"),
    )


def news_event_returns(enriched: DataFrame, returns: DataFrame) -> DataFrame:
    """Per (link, published_at, symbol): the return of the first bar on or after publication and of the bar after."""
    events = (
        mention_pairs(enriched)
        .select("link", feed_time(F.col("pubDate")).alias("published_at"), "symbol")
        .where(F.col("link").isNotNull() & F.col("published_at").isNotNull())
        .distinct()
        .withColumn("pub_date", F.date_from_unix_date(F.floor(F.unix_seconds("published_at") / 86400).cast("int")))
    )
    bars = _with_next(returns)
    covered = bars.where(F.col("prev_Date").isNotNull()).select(
        F.col("Company").alias("symbol"),
        F.explode(F.sequence(F.date_add("prev_Date", 1), F.col("Date"))).alias("pub_date"),
        F.col("Date").alias("bar_date"), F.col("ret").alias("ret_bar"), "next_date", "ret_next",
    )
    first = bars.where(F.col("prev_Date").isNull()).select(
        F.col("Company").alias("symbol"), F.col("Date").alias("_first_date"),
        F.col("ret").alias("_f_ret"), F.col("next_date").alias("_f_next"), F.col("ret_next").alias("_f_ret_next"),
    )
    joined = events.join(covered, ["symbol", "pub_date"], "left").join(first, "symbol", "left")
    early = F.col("bar_date").isNull() & (F.col("pub_date") <= F.col("_first_date"))
    return joined.select(
        "link", "published_at", "symbol", "pub_date",
        F.when(early, F.col("_first_date")).otherwise(F.col("bar_date")).alias("bar_date"),
        F.when(early, F.col("_f_ret")).otherwise(F.col("ret_bar")).alias("ret_bar"),
        F.when(early, F.col("_f_next")).otherwise(F.col("next_date")).alias("next_date"),
        F.when(early, F.col("_f_ret_next")).otherwise(F.col("ret_next")).alias("ret_next"),
    )


def sentiment_next_day_return(sentiment: DataFrame, returns: DataFrame) -> DataFrame:
    """Per company: correlation of a news day's mean tone with the next bar's return."""
    nxt = _with_next(returns).select("Company", "Date", "ret_next")
    joined = sentiment.join(nxt, ["Date", "Company"], "left")
    return joined.groupBy("Company").agg(
        pair_count("mean_sentiment", "ret_next").alias("n"),
        pearson("mean_sentiment", "ret_next").alias("correlation"),
    )


def mention_volume_correlation(bars: DataFrame, sentiment: DataFrame, volume: DataFrame) -> DataFrame:
    """Per company: correlation of daily mention count (0 without news) with daily volume."""
    x = bars.select("Date", "Company").join(
        sentiment.select("Date", "Company", "mention_count"), ["Date", "Company"], "left"
    ).join(volume, ["Company", "Date"], "left").select(
        "Company",
        F.coalesce(F.col("mention_count"), F.lit(0)).cast("double").alias("_x"),
        F.col("volume").alias("_y"),
    )
    return x.groupBy("Company").agg(
        F.count(F.lit(1)).alias("n"),
        pearson("_x", "_y").alias("correlation"),
    )
