"""Statistics over raw and enriched news: timing, channels, co-mentions, terms.

Most inputs are enriched news rows or their (row, symbol) mention pairs. All
groupings aggregate partially before the shuffle, so a channel or company
holding a large share of the rows adds only one row per map partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpress.functions.text import letter_tokens
from tickpress.functions.timeparse import feed_time
from tickpress.operators.news import mention_pairs


def parse_pub_dates(news: DataFrame) -> DataFrame:
    """Each distinct ``pubDate`` text with its UTC instant, null when unparseable."""
    return news.select("pubDate").distinct().withColumn("published_at", feed_time(F.col("pubDate")))


def hourly_news_heatmap(items: DataFrame) -> DataFrame:
    """Items by UTC weekday (1 = Monday) and hour of publication."""
    ts = feed_time(F.col("pubDate"))
    secs = F.unix_seconds(ts)
    days = F.floor(secs / 86400)
    # 1970-01-01 was a Thursday, weekday 4 when Monday is 1.
    weekday = (F.pmod(days + 3, F.lit(7)) + 1).cast("int")
    hour = F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int")
    return (
        items.where(ts.isNotNull())
        .groupBy(weekday.alias("weekday"), hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("items"))
    )


def channel_daily_activity(news: DataFrame) -> DataFrame:
    """Per channel and fetch day: rows, distinct items, distinct links, empty items."""
    items = news.groupBy("channel_code", "day", "title", "link", "description", "pubDate").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return items.groupBy("channel_code", "day").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("link").alias("links"),
        F.count(F.when(F.col("description").isNull() | (F.col("description") == ""), F.lit(1))).alias("empty_items"),
    )


def sentiment_by_channel_week(enriched: DataFrame) -> DataFrame:
    """Weekly (Monday-based) item count, mean tone and negative share per channel."""
    s = F.col("sentiment")
    return enriched.groupBy("channel_code", F.date_trunc("week", "day").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("items"),
        F.avg(s).alias("mean_sentiment"),
        F.avg(F.when(s.isNotNull(), (s < 0).cast("double"))).alias("negative_share"),
    )


def co_mention_pairs(enriched: DataFrame) -> DataFrame:
    """Unordered symbol pairs mentioned by the same enriched row, with row counts.

    An item's mention list is bounded by the company dimension; its pairs are
    formed inside the row and counted with partial aggregation.
    """
    m = F.col("mentioned")
    n = F.size(m)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(
            F.slice(m, i + 1, F.greatest(n - i, F.lit(0))),
            lambda b: F.struct(F.element_at(m, i).alias("symbol_a"), b.alias("symbol_b")),
        ),
    ))
    return (
        enriched.select(F.explode_outer(pairs).alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("p.symbol_a", "p.symbol_b")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def trending_terms(enriched: DataFrame, lexicon: DataFrame, k: int = 10, min_len: int = 3) -> DataFrame:
    """Top ``k`` terms per fetch day by number of items holding them, lexicon words left out."""
    # explode_outer plus a null filter keeps the optimizer from pushing an
    # inferred filter, with the cleaning and tokenizing inlined, below the
    # deduplication of enriched rows. Null descriptions give no terms.
    terms = enriched.select(
        "day",
        F.explode_outer(F.array_distinct(F.filter(letter_tokens(F.col("description")), lambda t: F.length(t) >= min_len))).alias("term"),
    ).where(F.col("term").isNotNull())
    words = lexicon.select(F.col("word").alias("term")).distinct()
    counts = terms.join(words, "term", "left_anti").groupBy("day", "term").agg(F.count(F.lit(1)).alias("items"))
    w = Window.partitionBy("day").orderBy(F.col("items").desc(), F.col("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "term", "items")


def first_mention_per_company(enriched: DataFrame) -> DataFrame:
    """First and last news day, item count and channel count per mentioned symbol."""
    return mention_pairs(enriched).groupBy("symbol").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("channel_code").alias("channels"),
    )


def trailing_sentiment(enriched: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day item count and mean tone per symbol, on each day it is mentioned."""
    daily = mention_pairs(enriched).groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("sentiment").alias("_s"), F.count("sentiment").alias("_k")
    )
    w = Window.partitionBy("symbol").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "symbol", "day",
        F.sum("_n").over(w).alias(f"items_{days}d"),
        F.try_divide(F.sum("_s").over(w), F.sum("_k").over(w)).alias(f"mean_sentiment_{days}d"),
    )


def company_news_rollup(enriched: DataFrame) -> DataFrame:
    """Mention counts and mean tone by symbol and channel, by symbol, and overall."""
    pairs = mention_pairs(enriched)
    rolled = pairs.rollup("symbol", "channel_code").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "symbol_channel").when(F.col("_g") == 1, "symbol").otherwise("all")
    return rolled.select(level.alias("level"), "symbol", "channel_code", "items", "mean_sentiment")


def approx_distinct_links(news: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null links per channel."""
    return news.groupBy("channel_code").agg(F.approx_count_distinct("link", rsd).alias("links"))


def top_mentioned(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with most mentioning rows.

    Counting is keyed by symbol, so the aggregation state is bounded by the
    company dimension however many rows stream through: one pass, bounded
    memory, and counts that are exact rather than estimated.
    """
    counts = mention_pairs(enriched).groupBy("symbol").agg(F.count(F.lit(1)).alias("items"))
    return counts.orderBy(F.col("items").desc(), F.col("symbol")).limit(k)


def approx_range_quantiles(ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of (High - Low) / Low per company."""
    rows = ticks.distinct().where(
        F.col("High").isNotNull() & F.col("Low").isNotNull() & (F.col("High") > 0) & (F.col("Low") > 0)
    ).select("Company", ((F.col("High") - F.col("Low")) / F.col("Low")).alias("_r"))
    q = F.percentile_approx("_r", [0.05, 0.5, 0.95], accuracy)
    return rows.groupBy("Company").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "Company", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")
    )


# Reference SQL (DuckDB dialect) stating each result from its definition.

CHANNEL_DAILY_ACTIVITY_SQL = """
WITH i AS (SELECT channel_code, day, title, link, description, "pubDate", count(*) AS c
           FROM news_items GROUP BY ALL)
SELECT channel_code, day, CAST(sum(c) AS BIGINT) AS rows, count(*) AS items, count(DISTINCT link) AS links,
       count(*) FILTER (WHERE description IS NULL OR description = '') AS empty_items
FROM i GROUP BY channel_code, day
"""

# A feed date text column "pubDate" to a UTC instant (weekday ignored, GMT/UTC or numeric zone; ISO with Z or offset).
PUB_DATE_SQL_EXPR = r"""CASE
  WHEN regexp_full_match(trim("pubDate"), '[A-Za-z]{3}, \d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} (GMT|UTC|[+-]\d{4})')
  THEN try_strptime(regexp_replace(regexp_replace(trim("pubDate"), '^[A-Za-z]{3}, ', ''), '(GMT|UTC)$', '+0000'),
                    '%d %b %Y %H:%M:%S %z')
  WHEN regexp_full_match(trim("pubDate"), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
  THEN try_strptime(regexp_replace(trim("pubDate"), 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END"""

PARSE_PUB_DATES_SQL = f"""
SELECT "pubDate", {PUB_DATE_SQL_EXPR} AS published_at
FROM (SELECT DISTINCT "pubDate" FROM news_items)
"""

HOURLY_NEWS_HEATMAP_SQL = f"""
WITH d AS (SELECT DISTINCT title, link, description, "pubDate", channel_code, day FROM news_items),
t AS (SELECT {PUB_DATE_SQL_EXPR} AS ts FROM d)
SELECT CAST(isodow(ts AT TIME ZONE 'UTC') AS INTEGER) AS weekday, CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS items
FROM t WHERE ts IS NOT NULL GROUP BY ALL
"""
