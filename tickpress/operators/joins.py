"""Joins between daily bars and enriched news.

The bar-news join matches a bar to the day's articles whose mention list
holds the bar's company. Rather than testing every bar against every article
of its day, each article's mention list is exploded into (day, symbol) keys,
so the join has two equi-keys. It is split into an inner join (articles are
the large side; adaptive execution broadcasts the bars when their measured
size is small, and splits skewed partitions otherwise) and an anti-join that
restores bars without news, which needs only the distinct mention keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.operators.news import mention_pairs

BAR_COLUMNS = ("Date", "Company", "High", "Open", "Close", "Low")
NEWS_COLUMNS_JOINED = ("title", "link", "description", "pubDate", "sentiment", "channel_code")


def bars_with_news(bars: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per bar and same-day article mentioning its company; bars without news kept."""
    pairs = mention_pairs(enriched).select(
        F.col("day").alias("RssDate"), F.col("symbol"), *NEWS_COLUMNS_JOINED
    )
    matched = bars.join(
        pairs,
        (bars["Date"] == pairs["RssDate"]) & (bars["Company"] == pairs["symbol"]),
        "inner",
    ).select(*BAR_COLUMNS, *NEWS_COLUMNS_JOINED, "RssDate")
    keys = pairs.select(F.col("RssDate").alias("Date"), F.col("symbol").alias("Company")).distinct()
    unmatched = bars.join(keys, ["Date", "Company"], "left_anti").select(
        *BAR_COLUMNS,
        *[F.lit(None).cast(t).alias(c) for c, t in zip(
            NEWS_COLUMNS_JOINED, ("string", "string", "string", "string", "double", "string")
        )],
        F.lit(None).cast("date").alias("RssDate"),
    )
    return matched.unionByName(unmatched)


def daily_sentiment(joined: DataFrame) -> DataFrame:
    """Per Date and Company: mean sentiment and count of articles with a description."""
    return (
        joined.groupBy("Date", "Company")
        .agg(F.avg("sentiment").alias("mean_sentiment"), F.count("description").alias("mention_count"))
        .where(F.col("mention_count") > 0)
    )


def daily_mentions(enriched: DataFrame) -> DataFrame:
    """Per news day and company: mean sentiment and count of the articles that mention it."""
    return (
        mention_pairs(enriched).groupBy(F.col("day").alias("Date"), F.col("symbol").alias("Company"))
        .agg(F.avg("sentiment").alias("mean_sentiment"), F.count("description").alias("mention_count"))
    )


def price_sentiment_panel(spreads: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Days a company was in the news, with its price spreads; Date rendered as text."""
    return spreads.join(sentiment, ["Date", "Company"], "inner").select(
        F.date_format("Date", "yyyy-MM-dd").alias("Date"),
        "Company", "Open", "Close", "Low", "High", "CloseOpenDifference", "HighMinDifference",
        "mean_sentiment", "mention_count",
    )


def news_without_bars(enriched: DataFrame, bars: DataFrame) -> DataFrame:
    """Company-days with mentioning news but no daily bar, with the article count."""
    counts = mention_pairs(enriched).groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("items"))
    bar_keys = bars.select(F.col("Company").alias("symbol"), F.col("Date").alias("day"))
    return counts.join(bar_keys, ["symbol", "day"], "left_anti")
