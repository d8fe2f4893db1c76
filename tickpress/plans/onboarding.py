"""Stored tables of the followed companies, and how newly followed ones join them.

A store is a folder with the tick history, the cursor log, enriched news by day and the
daily tables by company. Taking in a company costs what its own rows cost: news is only
searched for the new patterns, only days with new mentions are written again, and no
folder of another company is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.operators import bars as B
from tickpress.operators import ingest as I
from tickpress.operators import joins as J
from tickpress.operators import news as N
from tickpress.plans.ingest import DEFAULT_AS_OF
from tickpress.session import cut_lineage
from tickpress.sources.sinks import append_partitioned, overwrite_partitioned, overwrite_table, replace_partitions
from tickpress.sources.tables import SCHEMAS, read_table


def _stored(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A stored source table. Its schema is declared, as folder names alone may look like numbers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{store}/{name}").select(*SCHEMAS[name].names)


def _symbols(companies: DataFrame) -> DataFrame:
    return companies.select(F.col("symbol").alias("Company")).distinct()


def _store_daily_tables(spark: SparkSession, companies: DataFrame, store: str) -> tuple[DataFrame, DataFrame]:
    """Stores bar-news, daily sentiment and daily spreads of ``companies``; returns the latter two."""
    ticks = _stored(spark, store, "ticks").join(_symbols(companies), "Company", "left_semi")
    bars = cut_lineage(B.daily_bars(ticks))
    bar_news = cut_lineage(J.bars_with_news(bars, spark.read.parquet(f"{store}/enriched_news")))
    sentiment, spreads = cut_lineage(J.daily_sentiment(bar_news)), B.daily_spreads(bars)
    for name, rows in (("bar_news", bar_news), ("daily_sentiment", sentiment), ("daily_spreads", spreads)):
        replace_partitions(rows, f"{store}/{name}", "Company")
    return sentiment, spreads


def build_store(spark: SparkSession, base: str, companies: DataFrame, store: str) -> None:
    """Makes the store for ``companies`` from the tables in ``base``."""
    ticks = read_table(spark, base, "ticks").join(_symbols(companies), "Company", "left_semi")
    overwrite_partitioned(ticks, f"{store}/ticks", ["Company"])
    overwrite_table(read_table(spark, base, "cursors"), f"{store}/cursors")
    enriched = N.enrich_news(read_table(spark, base, "news_items"), companies, read_table(spark, base, "lexicon"))
    overwrite_partitioned(enriched, f"{store}/enriched_news", ["day"])
    _store_daily_tables(spark, companies, store)


def onboard_companies(spark: SparkSession, base: str, companies: DataFrame, store: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Takes ``companies`` into the store and returns their daily bars with the tone and number of articles.

    Their history is everything that the provider answered up to ``as_of``, whatever their cursors
    say; cursors only move forward. Each step adds what is missing, so a run that broke off can be
    repeated, and a second run changes nothing. Afterwards the tables are those that
    one run for all companies would have built.
    """
    known = _stored(spark, store, "cursors")
    bars = cut_lineage(I.new_ticks(read_table(spark, base, "quote_polls"), known.where(F.lit(False)), companies, as_of))
    missing = bars.join(_stored(spark, store, "ticks").select("Company", "Time"), ["Company", "Time"], "left_anti")
    append_partitioned(cut_lineage(missing.select(*SCHEMAS["ticks"].names)), f"{store}/ticks", ["Company"])

    news = spark.read.parquet(f"{store}/enriched_news")
    replace_partitions(cut_lineage(N.add_mentions(news, companies)), f"{store}/enriched_news", "day")

    sentiment, spreads = _store_daily_tables(spark, companies, store)
    moved = cut_lineage(I.cursor_log_rows(I.advance_cursors(known, bars), as_of))
    moved.write.mode("append").parquet(f"{store}/cursors")
    return spreads.join(sentiment, ["Date", "Company"], "left").select(
        "Date", "Company", "Open", "High", "Low", "Close", "mean_sentiment",
        F.coalesce("mention_count", F.lit(0)).alias("mention_count"))
