"""Daily price and news analytics over a folder of input tables.

Each function takes a session and the folder holding the tables and returns
the result as a DataFrame. ``run_build_daily_tables`` writes the bar-news
table and its two summaries to an output location.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.operators import bars as B
from tickpress.operators import events as EV
from tickpress.operators import joins as J
from tickpress.operators import news as N
from tickpress.operators import reports as R
from tickpress.operators import returns as RT
from tickpress.session import cut_lineage
from tickpress.sources.sinks import overwrite_partitioned, overwrite_table
from tickpress.sources.tables import read_table

DEFAULT_START = B.DEFAULT_START
# The attention report is drawn for one day; by default a day in the last full week of the data.
DEFAULT_REPORT_DAY = _dt.date(2024, 4, 24)


def shared_bars(spark: SparkSession, base: str, start=DEFAULT_START) -> DataFrame:
    """Daily bars materialised once for jobs that use them in several branches.

    Bars are small (companies x days); without this, each branch that needs
    only their keys would scan the whole tick history again.
    """
    return cut_lineage(daily_bars(spark, base, start), spark)


def enriched_news(spark: SparkSession, base: str, day=None) -> DataFrame:
    return N.enrich_news(
        read_table(spark, base, "news_items"),
        read_table(spark, base, "companies"),
        read_table(spark, base, "lexicon"),
        day,
    )


def daily_bars(spark: SparkSession, base: str, start=DEFAULT_START) -> DataFrame:
    return B.daily_bars(read_table(spark, base, "ticks"), start)


def daily_spreads(spark: SparkSession, base: str, start=DEFAULT_START) -> DataFrame:
    return B.daily_spreads(daily_bars(spark, base, start))


def bars_with_news(spark: SparkSession, base: str, start=DEFAULT_START) -> DataFrame:
    # Both sides are read twice: by the matches and by the search for bars without any.
    return J.bars_with_news(shared_bars(spark, base, start), cut_lineage(enriched_news(spark, base), spark))


def daily_sentiment(spark: SparkSession, base: str, start=DEFAULT_START) -> DataFrame:
    """Mean sentiment and mention count of the days on which a company has both news and a bar."""
    traded = daily_bars(spark, base, start).select("Date", "Company")
    return J.daily_mentions(enriched_news(spark, base)).join(traded, ["Date", "Company"])


def price_sentiment_panel(spark: SparkSession, base: str, start=DEFAULT_START, day=None) -> DataFrame:
    """Price spreads and news tone of each company's news days, or of one ``day`` only."""
    bars = daily_bars(spark, base, start)
    if day is not None:
        bars = B.daily_bars(read_table(spark, base, "ticks").where(F.col("Date") == F.lit(N.parse_day(day))), start)
    return J.price_sentiment_panel(B.daily_spreads(bars), J.daily_mentions(enriched_news(spark, base, day)))


def most_mentioned_day(spark: SparkSession, base: str, day=DEFAULT_REPORT_DAY) -> DataFrame:
    return R.most_mentioned(price_sentiment_panel(spark, base, day=day), day)


def mentions_vs_range(spark: SparkSession, base: str) -> DataFrame:
    return R.mentions_vs_range(price_sentiment_panel(spark, base))


def sentiment_vs_move(spark: SparkSession, base: str) -> DataFrame:
    return R.sentiment_vs_move(price_sentiment_panel(spark, base))


def price_stability(spark: SparkSession, base: str) -> DataFrame:
    return R.price_stability(price_sentiment_panel(spark, base))


def news_without_bars(spark: SparkSession, base: str, start=DEFAULT_START) -> DataFrame:
    return J.news_without_bars(enriched_news(spark, base), daily_bars(spark, base, start))


def build_daily_tables(spark: SparkSession, base: str, start=DEFAULT_START) -> DataFrame:
    """The bar-news rows: each bar with every same-day article mentioning its company."""
    return bars_with_news(spark, base, start)


def run_build_daily_tables(spark: SparkSession, base: str, out: str, start=DEFAULT_START) -> dict[str, str]:
    """Write the bar-news table (by date and company), daily sentiment and daily spreads.

    The bar-news rows are written first and the two summaries are read back
    from that table, so all three come from one computation and a rerun
    replaces them whole.
    """
    paths = {
        "bars_with_news": f"{out}/bars_with_news",
        "daily_sentiment": f"{out}/daily_sentiment",
        "daily_spreads": f"{out}/daily_spreads",
    }
    joined = bars_with_news(spark, base, start).withColumns(
        {"partition_by_date": F.col("Date"), "partition_by_company": F.col("Company")}
    )
    overwrite_partitioned(joined, paths["bars_with_news"], ["partition_by_date", "partition_by_company"])
    written = spark.read.parquet(paths["bars_with_news"]).drop("partition_by_date", "partition_by_company")
    overwrite_table(J.daily_sentiment(written), paths["daily_sentiment"])
    bars = written.select(*J.BAR_COLUMNS).distinct()
    overwrite_table(B.daily_spreads(bars), paths["daily_spreads"])
    return paths


def _returns(spark, base, start=DEFAULT_START):
    return RT.daily_returns(shared_bars(spark, base, start))


def news_event_returns(spark: SparkSession, base: str) -> DataFrame:
    return EV.news_event_returns(enriched_news(spark, base), _returns(spark, base))


def sentiment_next_day_return(spark: SparkSession, base: str, start=DEFAULT_START) -> DataFrame:
    bars = shared_bars(spark, base, start)
    sentiment = J.daily_mentions(enriched_news(spark, base)).join(bars.select("Date", "Company"), ["Date", "Company"])
    return EV.sentiment_next_day_return(sentiment, RT.daily_returns(bars))


def mention_volume_correlation(spark: SparkSession, base: str, start=DEFAULT_START) -> DataFrame:
    bars = shared_bars(spark, base, start)
    sentiment = J.daily_mentions(enriched_news(spark, base)).join(bars.select("Date", "Company"), ["Date", "Company"])
    volume = B.daily_volume(read_table(spark, base, "ticks"))
    return EV.mention_volume_correlation(bars, sentiment, volume)
