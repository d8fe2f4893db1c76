"""Declared schemas and readers for the input tables.

Every input is read with an explicit schema so a scan never infers types and
only the referenced columns reach ``ReadSchema``. A table is a Parquet file or
a folder of Parquet files named ``<name>.parquet`` under a base path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


PRICE_FIELDS = ("Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits")

SCHEMAS: dict[str, StructType] = {
    "companies": _schema(
        ("symbol", StringType()), ("alias", StringType()), ("pattern", StringType()),
        ("exchange", StringType()), ("name", StringType()),
    ),
    "ticks": _schema(
        ("Date", DateType()), ("Company", StringType()), ("Time", TimestampType()),
        *[(c, DoubleType()) for c in PRICE_FIELDS],
    ),
    "quote_polls": _schema(
        ("Company", StringType()), ("poll_time", TimestampType()), ("Datetime", StringType()),
        *[(c, DoubleType()) for c in PRICE_FIELDS],
    ),
    "cursors": _schema(
        ("Company", StringType()), ("last_time", TimestampType()), ("written_at", TimestampType()),
    ),
    "tick_messages": _schema(
        ("topic", StringType()), ("partition", IntegerType()), ("offset", LongType()),
        ("timestamp", TimestampType()), ("timestampType", IntegerType()),
        ("key", BinaryType()), ("value", BinaryType()),
    ),
    "news_items": _schema(
        ("title", StringType()), ("link", StringType()), ("description", StringType()),
        ("pubDate", StringType()), ("channel_code", StringType()), ("day", DateType()),
    ),
    "feeds": _schema(("url", StringType()), ("channel_code", StringType())),
    "feed_fetches": _schema(("url", StringType()), ("day", DateType()), ("xml", StringType())),
    "lexicon": _schema(("word", StringType()), ("kind", StringType()), ("weight", DoubleType())),
    "exchanges": _schema(("exchange", StringType()), ("time_zone", StringType())),
}

NEWS_COLUMNS = ("title", "link", "description", "pubDate", "channel_code", "day")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
