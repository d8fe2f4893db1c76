"""News enrichment: deduplicate raw items, clean HTML, score tone, list mentions.

All steps are narrow column expressions after one ``distinct`` over the six
raw columns, so the only shuffle is the deduplication, hashed on every column
(a hot channel or day spreads over all partitions).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.functions.dimensions import Lexicon, load_lexicon, matchable_companies
from tickpress.functions.text import clean_html, mentioned_symbols, sentiment
from tickpress.sources.tables import NEWS_COLUMNS

ENRICHED_COLUMNS = (
    "title", "link", "description", "pubDate", "sentiment", "mentioned", "day", "channel_code",
)


def parse_day(day) -> _dt.date | None:
    """Accept a date, or text that is exactly a yyyy-MM-dd calendar date."""
    if day is None or isinstance(day, _dt.date):
        return day
    text = str(day)
    try:
        parsed = _dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        raise ValueError(f"day must be a yyyy-MM-dd date, got {text!r}") from None
    if parsed.isoformat() != text:
        raise ValueError(f"day must be a yyyy-MM-dd date, got {text!r}")
    return parsed


def news_for_day(news: DataFrame, day=None) -> DataFrame:
    """Restrict raw news to one fetch day (all days when ``day`` is None)."""
    d = parse_day(day)
    return news if d is None else news.where(F.col("day") == F.lit(d))


def news_for_days(news: DataFrame, from_day, to_day) -> DataFrame:
    lo, hi = parse_day(from_day), parse_day(to_day)
    return news.where(F.col("day").between(F.lit(lo), F.lit(hi)))


def dedupe_news(news: DataFrame) -> DataFrame:
    """One row per distinct six-column raw item; nulls equal, raw values compared."""
    return news.select(*NEWS_COLUMNS).distinct()


def clean_descriptions(news: DataFrame) -> DataFrame:
    """Each distinct raw description with its cleaned text."""
    return (
        news.select("description").distinct()
        .withColumn("cleaned", clean_html(F.col("description")))
    )


def with_sentiment(df: DataFrame, text_col: str, lexicon: Lexicon | DataFrame, out: str = "sentiment") -> DataFrame:
    """Add the lexicon score of ``text_col``."""
    words = lexicon if isinstance(lexicon, Lexicon) else load_lexicon(lexicon)
    return df.withColumn(out, sentiment(F.col(text_col), words))


def score_sentiment(news: DataFrame, lexicon) -> DataFrame:
    """Each distinct raw description with the score of its cleaned text."""
    cleaned = clean_descriptions(news)
    return with_sentiment(cleaned, "cleaned", lexicon).select("description", "sentiment")


def flag_mentions(news: DataFrame, companies: DataFrame) -> DataFrame:
    """(description, symbol) for every company the cleaned description mentions."""
    comps = matchable_companies(companies)
    cleaned = clean_descriptions(news)
    return cleaned.select(
        "description", F.explode_outer(mentioned_symbols(F.col("cleaned"), comps)).alias("symbol")
    ).where(F.col("symbol").isNotNull())


def enrich_news(news: DataFrame, companies: DataFrame, lexicon, day=None) -> DataFrame:
    """Raw news of one fetch day (or all days) to enriched news.

    Exact repeats over the six raw columns collapse to one item; the
    description is cleaned, scored and searched for company patterns.
    """
    comps = matchable_companies(companies)
    items = dedupe_news(news_for_day(news, day))
    cleaned = items.withColumn("description", clean_html(F.col("description")))
    scored = with_sentiment(cleaned, "description", lexicon)
    return scored.withColumn(
        "mentioned", mentioned_symbols(F.col("description"), comps)
    ).select(*ENRICHED_COLUMNS)


def add_mentions(enriched: DataFrame, companies: DataFrame) -> DataFrame:
    """Enriched news of the days on which ``companies`` change a list of mentions, with the new lists.

    Only the patterns of these companies are searched; the other mentions are taken over.
    """
    comps = matchable_companies(companies)
    names = sorted({c.symbol for c in comps})
    others = F.filter("mentioned", lambda symbol: ~symbol.isin(names))
    mentioned = F.array_sort(F.concat(others, mentioned_symbols(F.col("description"), comps)))
    days = enriched.where(mentioned != F.col("mentioned")).select(F.col("day").alias("changed")).distinct()
    rows = enriched.join(F.broadcast(days), F.col("day").eqNullSafe(F.col("changed")), "left_semi")
    return rows.withColumn("mentioned", mentioned)


def mention_pairs(enriched: DataFrame) -> DataFrame:
    """One row per enriched item and symbol it mentions.

    ``explode_outer`` plus a null filter, rather than ``explode``: the latter
    lets the optimizer infer a non-empty-list filter and push it below the
    deduplication, which would evaluate the cleaning and mention search twice.
    """
    return enriched.select("*", F.explode_outer("mentioned").alias("symbol")).where(F.col("symbol").isNotNull())


# Reference SQL (DuckDB dialect) stating the result from its definition.
DEDUPE_NEWS_SQL = """
SELECT DISTINCT title, link, description, "pubDate", channel_code, day FROM news_items
"""
