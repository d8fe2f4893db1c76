"""Articles as events of the companies they mention, on the clock of the price tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.functions.dimensions import matchable_companies
from tickpress.functions.text import clean_html, mentioned_symbols
from tickpress.functions.timeparse import feed_time, landing_clock


def published(news: DataFrame) -> DataFrame:
    """News items with a readable publication date, as ``published_at``."""
    return news.withColumn("published_at", feed_time(F.col("pubDate"))).where(F.col("published_at").isNotNull())


def article_mentions(items: DataFrame, companies: DataFrame) -> DataFrame:
    """``link``, ``published_at`` and ``symbol`` for each company that a published item mentions.

    Takes batches and streams. Repeated fetches of an item repeat its rows, so that only these
    three narrow columns have to be compared to drop them, not whole texts.
    """
    mentioned = mentioned_symbols(F.col("description"), matchable_companies(companies))
    return items.withColumn("description", clean_html(F.col("description"))).select(
        "link", "published_at", F.explode_outer(F.when(F.col("link").isNotNull(), mentioned)).alias("symbol"),
    ).where(F.col("symbol").isNotNull())


def company_zones(companies: DataFrame, exchanges: DataFrame) -> DataFrame:
    """``symbol`` and the ``time_zone`` of its exchange; companies of unknown exchanges are left out."""
    return companies.join(exchanges, "exchange").select("symbol", "time_zone")


def on_landing_clock(zoned: DataFrame, *times: str) -> DataFrame:
    """UTC columns ``times`` moved to the landing clock of each row's ``time_zone``."""
    return zoned.withColumns({t: landing_clock(F.col(t), F.col("time_zone")) for t in times})
