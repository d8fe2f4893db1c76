"""The feed registry and fetched RSS documents.

Documents are parsed with Spark's built-in XML reader: one document per row,
its items as an array, CDATA and XML escaping undone, surrounding spaces kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_SCHEMA = (
    "channel struct<item: array<struct<title: string, link: string, description: string, pubDate: string>>>, "
    "_corrupt_record string"
)
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}
# The end of a whole document: only white space, comments and instructions follow the root.
# The quantifiers never give back what they took, so a long tail needs no stack.
DOCUMENT_END = r"(?s)</rss\s*+>(?:\s++|<!--.*?-->|<\?.*?\?>)*+\z"


def feed_registry(feeds: DataFrame) -> DataFrame:
    """Distinct (url, channel_code) pairs as written, with the number of lines carrying each."""
    return feeds.groupBy("url", "channel_code").agg(F.count(F.lit(1)).alias("lines"))


def feeds_to_news(fetches: DataFrame, feeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fetched documents to raw news rows, plus an error output.

    Each item of a well-formed document gives one row per channel code of its
    url. Null, malformed and unregistered documents go to the error output
    with url, day and a reason; a well-formed document without items gives
    nothing.
    """
    codes = feeds.select("url", "channel_code").distinct()
    registered = feeds.select("url").distinct().withColumn("_known", F.lit(True))
    parsed = fetches.join(registered, "url", "left").withColumn(
        "_doc", F.when(F.col("xml").isNotNull(), F.from_xml("xml", ITEM_SCHEMA, XML_OPTIONS))
    )
    reason = (
        F.when(F.col("xml").isNull(), F.lit("null_document"))
        .when(F.col("_doc").isNull() | F.col("_doc._corrupt_record").isNotNull() | ~F.col("xml").rlike(DOCUMENT_END),
              F.lit("malformed"))
        .when(F.col("_known").isNull(), F.lit("unregistered"))
    )
    tagged = parsed.withColumn("reason", reason)
    errors = tagged.where(F.col("reason").isNotNull()).select("url", "day", "reason")
    items = tagged.where(F.col("reason").isNull()).select(
        "url", "day", F.explode(F.coalesce(F.col("_doc.channel.item"), F.array())).alias("it")
    )
    rows = items.join(codes, "url").select(
        F.col("it.title").alias("title"),
        F.col("it.link").alias("link"),
        F.col("it.description").alias("description"),
        F.col("it.pubDate").alias("pubDate"),
        "channel_code",
        "day",
    )
    return rows, errors


def fetch_error_summary(errors: DataFrame) -> DataFrame:
    """Unusable documents per feed url, fetch day and reason, from the error output of ``feeds_to_news``."""
    return errors.groupBy("url", "day", "reason").agg(F.count(F.lit(1)).alias("documents"))


# Reference SQL (DuckDB dialect) stating the result from its definition.
FEED_REGISTRY_SQL = """
SELECT url, channel_code, count(*) AS lines FROM feeds GROUP BY url, channel_code
"""
