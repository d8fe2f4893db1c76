"""What news is worth: a backtest of trading on its tone, and the words that go with gains or losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpress.functions.text import clean_html, letter_tokens
from tickpress.session import cut_lineage


def splits(actions: DataFrame) -> DataFrame:
    """Company-days on which shares were split, with the ``ratio`` of that day."""
    return actions.where(F.col("kind") == "split").groupBy("Company", "Date").agg(F.product("amount").alias("ratio"))


def sentiment_backtest(sentiment: DataFrame, bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Daily and cumulative return of buying companies with good news and selling those with bad news.

    A company-day's mean tone, to six decimals, is a signal that is held until the company's
    next bar. Only a split on the day of that bar matters to the return, so later prices, splits
    and news never change earlier rows. Growth is a running product over the trading days, of
    which there are few; a day that loses everything leaves nothing to grow.
    """
    by_company = Window.partitionBy("Company").orderBy("Date")
    held = bars.select("Date", "Company", "Close", F.lead("Date").over(by_company).alias("next_date"),
                       F.lead("Close").over(by_company).alias("next_close"))
    ratio = splits(actions).select("Company", F.col("Date").alias("next_date"), "ratio")
    side = F.signum(F.round("mean_sentiment", 6))
    trades = held.where((F.col("Close") != 0) & (F.col("next_close") != 0)).join(
        sentiment.select("Date", "Company", side.alias("side")).where(F.col("side") != 0), ["Date", "Company"]).join(
        ratio, ["Company", "next_date"], "left").select(
        F.col("next_date").alias("Date"), "side",
        (F.col("next_close") * F.coalesce("ratio", F.lit(1.0)) / F.col("Close") - 1).alias("ret"))
    buy, sell = F.col("side") > 0, F.col("side") < 0
    days = trades.groupBy("Date").agg(
        F.count_if(buy).alias("buys"), F.count_if(sell).alias("sells"),
        F.avg(F.when(buy, F.col("ret"))).alias("buy_ret"), F.avg(F.when(sell, F.col("ret"))).alias("sell_ret"))
    total = days.withColumn("day_ret", F.coalesce("buy_ret", F.lit(0.0)) - F.coalesce("sell_ret", F.lit(0.0)))
    return total.withColumn("growth", F.product(F.col("day_ret") + 1).over(
        Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def link_terms(news: DataFrame) -> DataFrame:
    """Each link with the set of terms in all descriptions fetched for it."""
    terms = news.where(F.col("link").isNotNull()).select(
        "link", F.explode_outer(F.array_distinct(letter_tokens(clean_html(F.col("description"))))).alias("term"))
    return terms.groupBy("link").agg(F.collect_set("term").alias("terms"))


def term_returns(events: DataFrame, actions: DataFrame, news: DataFrame, lexicon: DataFrame,
                 min_events: int = 20) -> DataFrame:
    """Terms of company news with the mean return of the articles that hold them.

    ``events`` are returns around articles, one per article and company. ``lift`` is how far a
    term's mean is above that of all events and ``t`` how many standard errors that is, null
    when all its returns are equal. Days on which the company's shares were split don't count.
    """
    split_days = splits(actions).select(F.col("Company").alias("symbol"), F.col("Date").alias("bar_date"))
    counted = cut_lineage(events.where(F.col("ret_bar").isNotNull()).join(
        split_days, ["symbol", "bar_date"], "left_anti").select("link", F.col("ret_bar").alias("ret")))
    overall = counted.agg(F.avg("ret")).first()[0]
    found = counted.join(link_terms(news), "link").select("ret", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("events"), F.avg("ret").alias("mean_ret"), F.stddev_samp("ret").alias("deviation"),
    ).where(F.col("events") >= min_events)
    weights = lexicon.where(F.col("kind") == "polarity").select(F.col("word").alias("term"), "weight")
    lift = F.col("mean_ret") - F.lit(overall).cast("double")
    return found.join(weights, "term", "left").select(
        "term", "events", "mean_ret", lift.alias("lift"),
        F.try_divide(lift, F.col("deviation") / F.sqrt("events")).alias("t"), "weight")


# Reference SQL (DuckDB dialect) over the tables daily_sentiment, daily_bars and corporate_actions.
SENTIMENT_BACKTEST_SQL = """
WITH factors AS (
  SELECT b."Date", b."Company", b."Close" / coalesce(product(a.amount), 1) AS adjusted
  FROM daily_bars b LEFT JOIN corporate_actions a
    ON a.kind = 'split' AND a."Company" = b."Company" AND a."Date" > b."Date"
  GROUP BY b."Date", b."Company", b."Close"),
pairs AS (
  SELECT "Date", "Company", adjusted, lead("Date") OVER w AS next_date, lead(adjusted) OVER w AS next_adjusted
  FROM factors WINDOW w AS (PARTITION BY "Company" ORDER BY "Date")),
trades AS (
  SELECT next_date AS "Date", round(s.mean_sentiment, 6) AS tone, next_adjusted / adjusted - 1 AS ret
  FROM pairs p JOIN daily_sentiment s ON s."Date" = p."Date" AND s."Company" = p."Company"
  WHERE adjusted <> 0 AND next_adjusted <> 0 AND round(s.mean_sentiment, 6) <> 0),
days AS (
  SELECT "Date", count(*) FILTER (tone > 0) AS buys, count(*) FILTER (tone < 0) AS sells,
         avg(ret) FILTER (tone > 0) AS buy_ret, avg(ret) FILTER (tone < 0) AS sell_ret
  FROM trades GROUP BY "Date")
SELECT d.*, coalesce(buy_ret, 0) - coalesce(sell_ret, 0) AS day_ret,
       (SELECT product(1 + coalesce(e.buy_ret, 0) - coalesce(e.sell_ret, 0)) FROM days e WHERE e."Date" <= d."Date") AS growth
FROM days d
"""

# Reference SQL (DuckDB dialect) over the tables news_event_returns, corporate_actions, lexicon and
# link_terms (link, terms). :min_events is the least number of events of a term.
TERM_RETURNS_SQL = """
WITH events AS (
  SELECT e.link, e.ret_bar AS ret FROM news_event_returns e
  WHERE ret_bar IS NOT NULL AND NOT EXISTS (SELECT 1 FROM corporate_actions a
    WHERE a.kind = 'split' AND a."Company" = e.symbol AND a."Date" = e.bar_date)),
terms AS (SELECT link, unnest(terms) AS term FROM link_terms),
found AS (
  SELECT term, count(*) AS events, avg(ret) AS mean_ret, avg(ret) - (SELECT avg(ret) FROM events) AS lift,
         stddev_samp(ret) AS deviation
  FROM events JOIN terms USING (link) GROUP BY term HAVING count(*) >= $min_events)
SELECT f.term, events, mean_ret, lift, lift / nullif(deviation / sqrt(events), 0) AS t, weight
FROM found f LEFT JOIN lexicon l ON l.word = f.term AND l.kind = 'polarity'
"""
