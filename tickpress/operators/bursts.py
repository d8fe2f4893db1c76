"""Bursts of news about a company, and the pauses in its prices that fall into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpress.operators.articles import on_landing_clock

# Articles belong to one burst as long as each follows the one before within this time.
BURST_GAP = "2 hours"
PAUSE_MINUTES = 10


def news_bursts(mentions: DataFrame, gap: str = BURST_GAP) -> DataFrame:
    """Runs of at least two articles about one company in quick succession.

    ``mentions`` has ``link``, ``published_at`` and ``symbol``; repeated rows change nothing.
    On a stream, set a watermark on ``published_at`` first: a burst is then emitted once, when
    no article can join it any more, and an article that arrives late joins the bursts on both
    sides of it.
    """
    window = F.session_window("published_at", gap)
    found = mentions.groupBy("symbol", window.alias("burst")).agg(
        F.min(F.struct("published_at", "link")).alias("first"), F.max("published_at").alias("last_at"),
        F.collect_set("link").alias("links"))
    return found.where(F.size("links") > 1).select(
        "symbol", F.col("first.published_at").alias("started_at"), "last_at",
        F.size("links").cast("long").alias("links"), F.col("first.link").alias("first_link"))


def price_pauses(ticks: DataFrame, minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Stretches of more than ``minutes`` without a tick inside a company's day, with the price jump across.

    Of several ticks at one time the greatest price counts.
    """
    times = ticks.groupBy("Company", "Date", "Time").agg(F.max("Open").alias("open"), F.max("Close").alias("close"))
    day = Window.partitionBy("Company", "Date").orderBy("Time")
    paired = times.select(
        F.col("Company").alias("symbol"), F.col("Date").alias("date"), F.col("Time").alias("pause_start"),
        F.lead("Time").over(day).alias("pause_end"), (F.try_divide(F.lead("open").over(day), F.col("close")) - 1).alias("jump"))
    return paired.where(F.unix_micros("pause_end") - F.unix_micros("pause_start") > minutes * 60_000_000)


def suspected_halts(pauses: DataFrame, bursts: DataFrame, zones: DataFrame) -> DataFrame:
    """Pauses that overlap a burst of news about the same company, once for each such burst.

    A pause lies in one day and a burst is entered under each day that it touches, so that both
    meet by company and day: long bursts spread over their days, and no pair is found twice.
    """
    timed = on_landing_clock(
        bursts.join(zones, "symbol").withColumns({"from": F.col("started_at"), "to": F.col("last_at")}), "from", "to")
    daily = timed.withColumn("date", F.explode(F.sequence(F.to_date("from"), F.to_date("to"))))
    return pauses.join(daily, ["symbol", "date"]).where(
        (F.col("from") <= F.col("pause_end")) & (F.col("to") >= F.col("pause_start"))).select(
        "symbol", "pause_start", "pause_end", "started_at", "last_at", "links", "jump")


# Reference SQL (DuckDB dialect) over the tables ticks, news_mentions (link, published_at, symbol),
# companies and exchanges.
NEWS_BURSTS_SQL = """
WITH articles AS (SELECT DISTINCT link, published_at, symbol FROM news_mentions),
marked AS (
  SELECT *, CASE WHEN published_at <= lag(published_at) OVER w + INTERVAL 2 HOUR THEN 0 ELSE 1 END AS fresh
  FROM articles WINDOW w AS (PARTITION BY symbol ORDER BY published_at, link)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY symbol ORDER BY published_at, link) AS burst FROM marked)
SELECT symbol, min(published_at) AS started_at, max(published_at) AS last_at, count(DISTINCT link) AS links,
       first(link ORDER BY published_at, link) AS first_link
FROM numbered GROUP BY symbol, burst HAVING count(DISTINCT link) > 1
"""

SUSPECTED_HALTS_SQL = f"""
WITH bursts AS ({NEWS_BURSTS_SQL}),
timed AS (
  SELECT b.*, (b.started_at AT TIME ZONE 'UTC' AT TIME ZONE e.time_zone) + INTERVAL 6 HOUR AS burst_from,
         (b.last_at AT TIME ZONE 'UTC' AT TIME ZONE e.time_zone) + INTERVAL 6 HOUR AS burst_to
  FROM bursts b JOIN companies c USING (symbol) JOIN exchanges e USING (exchange)),
times AS (
  SELECT "Company" AS symbol, "Date", "Time", max("Open") AS open, max("Close") AS close
  FROM ticks GROUP BY "Company", "Date", "Time"),
pauses AS (
  SELECT symbol, "Time" AS pause_start, lead("Time") OVER w AS pause_end, lead(open) OVER w / nullif(close, 0) - 1 AS jump
  FROM times WINDOW w AS (PARTITION BY symbol, "Date" ORDER BY "Time"))
SELECT symbol, pause_start, pause_end, started_at, last_at, links, jump
FROM pauses JOIN timed USING (symbol)
WHERE pause_end > pause_start + INTERVAL 10 MINUTE AND burst_from <= pause_end AND burst_to >= pause_start
"""
