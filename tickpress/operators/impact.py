"""How fast prices react to news: moves in the minutes after an article.

The latest bar before an article is an as-of match to the minute. Every bar is entered under
each date on which an article may need it: its own, and for the last bar of a day all dates
until the next bar. Articles then meet a company's bars of one date by an equi-join; a row holds
at most a day's bars, however long the history and however busy the company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpress.operators.articles import on_landing_clock

BAR_MINUTES = 5
# Minutes after publication at which the price move is measured.
HORIZONS = (5, 15, 30, 60)


def _minutes(n: int):
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def _bars_by_date(bars: DataFrame, reach: int) -> tuple[DataFrame, DataFrame]:
    """Each company's bars for the articles of one date; and its very last bar, for later dates."""
    closed = bars.where(F.col("close").isNotNull()).select(
        F.col("Company").alias("symbol"), F.struct((F.col("bucket") + _minutes(BAR_MINUTES)).alias("end"), "close").alias("bar"))
    end = F.col("bar")["end"]
    # A bar early in a day may also be wanted by an article late on the day before.
    served = closed.select("symbol", "bar", F.explode(F.array_distinct(F.array(
        F.to_date(end), F.to_date(end - _minutes(reach))))).alias("date"))
    by_company = Window.partitionBy("symbol").orderBy("date")
    last = closed.groupBy("symbol", F.to_date(end).alias("date")).agg(F.max("bar").alias("bar")).withColumn(
        "next", F.lead("date").over(by_company))
    carried = last.where(F.col("next").isNotNull()).select(
        "symbol", "bar", F.explode(F.sequence(F.date_add("date", 1), "next")).alias("date"))
    dates = served.unionByName(carried).groupBy("symbol", "date").agg(F.sort_array(F.collect_set("bar")).alias("bars"))
    return dates, last.where(F.col("next").isNull()).select("symbol", F.col("date").alias("last_date"), F.col("bar").alias("last_bar"))


def news_intraday_impact(mentions: DataFrame, zones: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per article and company it mentions, with the last price before it and the moves after it.

    ``base_close`` is the close of the latest bar that had ended when the article came out,
    however old. ``ret_N`` compares it with the latest bar that ended within N minutes after;
    null if there is none, as when the market is closed.
    """
    articles = mentions.distinct().join(zones, "symbol", "left").withColumn("at", F.col("published_at"))
    timed = on_landing_clock(articles, "at").withColumn("date", F.to_date("at"))
    dates, last = _bars_by_date(bars, max(HORIZONS))
    met = timed.join(dates, ["symbol", "date"], "left").join(last, "symbol", "left").withColumn(
        "bars", F.coalesce("bars", F.when(F.col("date") > F.col("last_date"), F.array("last_bar")), F.array()))
    before = F.filter("bars", lambda b: b["end"] <= F.col("at"))
    based = met.withColumn("base", F.try_element_at(before, F.lit(-1)))

    def move(minutes: int):
        within = F.filter("bars", lambda b: (b["end"] > F.col("at")) & (b["end"] <= F.col("at") + _minutes(minutes)))
        close = F.try_element_at(within, F.lit(-1))["close"]
        return (F.try_divide(close, F.col("base")["close"]) - 1).alias(f"ret_{minutes}")

    return based.select(
        "link", "published_at", "symbol", (F.col("base")["end"] - _minutes(BAR_MINUTES)).alias("base_bucket"),
        F.col("base")["close"].alias("base_close"), *[move(m) for m in HORIZONS])
