"""Jobs that relate single articles to prices: reactions, halts, a backtest and the words that matter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickpress.operators import articles as A
from tickpress.operators import bars as B
from tickpress.operators import bursts as BU
from tickpress.operators import joins as J
from tickpress.operators import signals as SG
from tickpress.operators.impact import news_intraday_impact as _impact
from tickpress.plans import daily
from tickpress.sources.tables import read_table


def _mentions(spark: SparkSession, base: str) -> DataFrame:
    return A.article_mentions(A.published(read_table(spark, base, "news_items")), read_table(spark, base, "companies"))


def _zones(spark: SparkSession, base: str) -> DataFrame:
    return A.company_zones(read_table(spark, base, "companies"), read_table(spark, base, "exchanges"))


def news_intraday_impact(spark: SparkSession, base: str) -> DataFrame:
    """Price moves in the minutes after each article, for every company that it mentions."""
    return _impact(_mentions(spark, base), _zones(spark, base), B.five_minute_bars(read_table(spark, base, "ticks")))


def suspected_halts(spark: SparkSession, base: str) -> DataFrame:
    """Pauses in a company's prices during bursts of news about it."""
    bursts = BU.news_bursts(_mentions(spark, base).distinct())
    return BU.suspected_halts(BU.price_pauses(read_table(spark, base, "ticks")), bursts, _zones(spark, base))


def sentiment_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Return of trading on each day's news tone, by day and in total."""
    bars = daily.shared_bars(spark, base)
    sentiment = J.daily_mentions(daily.enriched_news(spark, base))
    return SG.sentiment_backtest(sentiment, bars, B.corporate_actions(read_table(spark, base, "ticks")))


def term_returns(spark: SparkSession, base: str, min_events: int = 20) -> DataFrame:
    """Words of company news that go with price gains or losses."""
    return SG.term_returns(
        daily.news_event_returns(spark, base), B.corporate_actions(read_table(spark, base, "ticks")),
        read_table(spark, base, "news_items"), read_table(spark, base, "lexicon"), min_events)
