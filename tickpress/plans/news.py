"""News-side jobs over a folder of input tables: enrichment, statistics, feeds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.operators import news as N
from tickpress.operators import newsstats as S
from tickpress.operators import patterns as P
from tickpress.sources import feeds as FD
from tickpress.session import cut_lineage
from tickpress.sources.sinks import append_partitioned, replace_days
from tickpress.sources.tables import read_table

# A week of fetch days used when reprocessing is run without arguments.
DEFAULT_REPROCESS_FROM = _dt.date(2024, 3, 4)
DEFAULT_REPROCESS_TO = _dt.date(2024, 3, 10)


def _news(spark, base):
    return read_table(spark, base, "news_items")


def enrich_news(spark: SparkSession, base: str, day=None) -> DataFrame:
    return N.enrich_news(_news(spark, base), read_table(spark, base, "companies"),
                         read_table(spark, base, "lexicon"), day)


def run_enrich_news(spark: SparkSession, base: str, out: str, day) -> DataFrame:
    """Enrich one fetch day and replace that day in the table at ``out``."""
    return run_reprocess_news_days(spark, base, out, day, day)


def reprocess_news_days(spark: SparkSession, base: str, from_day=DEFAULT_REPROCESS_FROM,
                        to_day=DEFAULT_REPROCESS_TO) -> DataFrame:
    """Enriched rows for every fetch day in the inclusive range."""
    news = N.news_for_days(_news(spark, base), from_day, to_day)
    return N.enrich_news(news, read_table(spark, base, "companies"), read_table(spark, base, "lexicon"))


def run_reprocess_news_days(spark: SparkSession, base: str, out: str, from_day, to_day) -> DataFrame:
    """Re-enrich a range of days, replacing exactly those days in the table at ``out``."""
    first, last = N.parse_day(from_day), N.parse_day(to_day)
    rows = cut_lineage(reprocess_news_days(spark, base, first, last))
    days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    replace_days(rows, out, days, ["channel_code"])
    return rows


def dedupe_news(spark: SparkSession, base: str) -> DataFrame:
    return N.dedupe_news(_news(spark, base))


def clean_descriptions(spark: SparkSession, base: str) -> DataFrame:
    return N.clean_descriptions(_news(spark, base))


def score_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return N.score_sentiment(_news(spark, base), read_table(spark, base, "lexicon"))


def flag_mentions(spark: SparkSession, base: str) -> DataFrame:
    return N.flag_mentions(_news(spark, base), read_table(spark, base, "companies"))


def parse_pub_dates(spark: SparkSession, base: str) -> DataFrame:
    return S.parse_pub_dates(_news(spark, base))


def hourly_news_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return S.hourly_news_heatmap(N.dedupe_news(_news(spark, base)))


def channel_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    return S.channel_daily_activity(_news(spark, base))


def sentiment_by_channel_week(spark: SparkSession, base: str) -> DataFrame:
    return S.sentiment_by_channel_week(enrich_news(spark, base))


def co_mention_pairs(spark: SparkSession, base: str) -> DataFrame:
    return S.co_mention_pairs(enrich_news(spark, base))


def trending_terms_daily(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return S.trending_terms(enrich_news(spark, base), read_table(spark, base, "lexicon"), k)


def first_mention_per_company(spark: SparkSession, base: str) -> DataFrame:
    return S.first_mention_per_company(enrich_news(spark, base))


def trailing_sentiment_7d(spark: SparkSession, base: str) -> DataFrame:
    return S.trailing_sentiment(enrich_news(spark, base), 7)


def company_news_rollup(spark: SparkSession, base: str) -> DataFrame:
    return S.company_news_rollup(enrich_news(spark, base))


def approx_distinct_links_per_channel(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_distinct_links(_news(spark, base))


def approx_top_mentioned(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return S.top_mentioned(enrich_news(spark, base), k)


def feed_registry(spark: SparkSession, base: str) -> DataFrame:
    return FD.feed_registry(read_table(spark, base, "feeds"))


def feeds_to_news(spark: SparkSession, base: str) -> DataFrame:
    rows, _ = FD.feeds_to_news(read_table(spark, base, "feed_fetches"), read_table(spark, base, "feeds"))
    return rows


def feed_fetch_errors(spark: SparkSession, base: str) -> DataFrame:
    """Per feed url, fetch day and reason: how many fetched documents could not be used."""
    _, errors = FD.feeds_to_news(read_table(spark, base, "feed_fetches"), read_table(spark, base, "feeds"))
    return FD.fetch_error_summary(errors)


def run_feeds_to_news(spark: SparkSession, base: str, news_out: str, errors_out: str) -> tuple[DataFrame, DataFrame]:
    """Append parsed items to the raw news store (by fetch day) and rejects to an error table."""
    rows, errors = FD.feeds_to_news(read_table(spark, base, "feed_fetches"), read_table(spark, base, "feeds"))
    append_partitioned(rows, news_out, ["day"])
    errors.write.mode("append").parquet(errors_out)
    return rows, errors




def mention_words(spark: SparkSession, base: str) -> DataFrame:
    """Words in which each company's pattern hits the news, to find patterns that hit ordinary words."""
    return P.mention_words(enrich_news(spark, base), read_table(spark, base, "companies"))


def missed_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Companies that articles name without counting as mentions."""
    return P.missed_mentions(enrich_news(spark, base), read_table(spark, base, "companies"))
