"""News read as stories: reprints grouped, and headlines set beside price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.functions.timeparse import feed_time
from tickpress.operators.components import connected_components
from tickpress.operators.news import mention_pairs


def story_clusters(near_copies: DataFrame, news: DataFrame) -> DataFrame:
    """One row per story told by two or more links, with its channels and the link that came first.

    ``near_copies`` has pairs ``link_a``, ``link_b``; a chain of near copies is one story.
    """
    stories = connected_components(near_copies, "link_a", "link_b").select(
        F.col("node").alias("link"), F.col("component").alias("story"))
    items = news.select("link", "channel_code", feed_time(F.col("pubDate")).alias("published")).distinct().join(stories, "link")
    channels = items.groupBy("story").agg(F.countDistinct("channel_code").alias("channels"))
    links = items.groupBy("story", "link").agg(F.min("published").alias("published"))
    first = F.min(F.when(F.col("published").isNotNull(), F.struct("published", "link")))
    return links.groupBy("story").agg(F.array_sort(F.collect_list("link")).alias("links"), first.alias("first")).join(
        channels, "story").select("story", "links", "channels", F.col("first.link").alias("first_link"),
                                  F.col("first.published").alias("first_published"))


def mover_headlines(movers: DataFrame, returns: DataFrame, actions: DataFrame, enriched: DataFrame) -> DataFrame:
    """Each mover with the headlines about its company since its previous bar, or one row without any.

    A headline is a distinct pair of link and title, with its mean sentiment, first day and
    number of channels. ``split`` marks days on which the company's shares were split.
    """
    splits = actions.where("kind = 'split'").select("Company", "Date", F.lit(True).alias("split")).distinct()
    known = movers.join(returns.select("Company", "Date", "prev_Date"), ["Company", "Date"]).join(
        splits, ["Company", "Date"], "left")
    # Each day since the previous bar is a key of its own, so that a company's older news is never met.
    days = known.select("Date", "Company", F.explode(F.sequence(F.date_add("prev_Date", 1), "Date")).alias("day"))
    said = mention_pairs(enriched).select(F.col("symbol").alias("Company"), "day", "link", "title", "sentiment", "channel_code")
    headlines = days.join(said, ["Company", "day"]).groupBy("Date", "Company", "link", "title").agg(
        F.avg("sentiment").alias("sentiment"), F.min("day").alias("day"), F.countDistinct("channel_code").alias("channels"))
    return known.join(headlines, ["Date", "Company"], "left").select(
        "Date", "rank", "Company", "ret", F.coalesce("split", F.lit(False)).alias("split"), "link", "title", "sentiment",
        "day", F.coalesce("channels", F.lit(0).cast("long")).alias("channels"))
