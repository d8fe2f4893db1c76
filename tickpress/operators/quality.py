"""Data-quality reports over tick history, provider polls and the company dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.operators.bars import spread_ticks
from tickpress.sources.tables import PRICE_FIELDS


def tick_quality_report(ticks: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company: repeats, conflicting bars, nulls, zero volume, inverted ranges, known symbol.

    Rows are hashed once on (Company, Time); the exact-row grouping and the
    per-time grouping both reuse that partitioning, and the per-company step
    only sees pre-aggregated rows.
    """
    cols = ["Date", "Company", "Time", *PRICE_FIELDS]
    exact = spread_ticks(ticks).groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("_c")).otherwise(0))

    per_time = exact.groupBy("Company", "Time").agg(
        F.sum("_c").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        weighted(F.col("Open").isNull()).alias("_no"),
        weighted(F.col("Close").isNull()).alias("_nc"),
        weighted(F.col("Volume").isNull()).alias("_nv"),
        weighted(F.col("Volume") == 0).alias("_zv"),
        weighted(F.col("High") < F.col("Low")).alias("_hl"),
    )
    per_company = per_time.groupBy("Company").agg(
        F.sum("_rows").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("repeated_rows"),
        F.count(F.when(F.col("_distinct") >= 2, F.lit(1))).alias("conflicting_times"),
        F.sum("_no").alias("null_open"),
        F.sum("_nc").alias("null_close"),
        F.sum("_nv").alias("null_volume"),
        F.sum("_zv").alias("zero_volume"),
        F.sum("_hl").alias("high_below_low"),
    )
    symbols = companies.select(F.col("symbol").alias("Company")).distinct().withColumn("known", F.lit(True))
    return per_company.join(symbols, "Company", "left").select(
        "Company", "rows", "repeated_rows", "conflicting_times", "null_open", "null_close",
        "null_volume", "zero_volume", "high_below_low", F.coalesce("known", F.lit(False)).alias("known"),
    )


def validate_companies(companies: DataFrame) -> DataFrame:
    """Companies with alias or pattern problems, codes listed in a fixed order.

    Pattern validity is checked by the JVM regex engine that later runs the
    search, so a pattern accepted here is one the mention search can use.
    """
    valid = F.expr("try_reflect('java.util.regex.Pattern', 'compile', pattern) IS NOT NULL")
    expected_alias = F.regexp_replace(F.col("symbol"), r"\.", "_")
    codes = F.array_compact(F.array(
        F.when(F.col("alias").isNull(), F.lit("no_alias")),
        F.when(F.col("alias").isNotNull() & (F.col("alias") != expected_alias), F.lit("alias_mismatch")),
        F.when(F.col("pattern").isNull(), F.lit("no_pattern")),
        F.when(F.col("pattern").isNotNull() & ~valid, F.lit("bad_pattern")),
        F.when(F.col("pattern").isNotNull() & valid & F.regexp(F.lit(""), F.col("pattern")), F.lit("empty_match")),
    ))
    return companies.select("symbol", codes.alias("problems")).where(F.size("problems") > 0)


def poll_revision_stats(polls: DataFrame) -> DataFrame:
    """Per company: bars polled, bars revised between polls, largest close revision."""
    values = ["Open", "High", "Low", "Close", "Volume"]
    versions = polls.repartition("Company", "Datetime").groupBy("Company", "Datetime", *values).agg(
        F.count(F.lit(1)).alias("_c")
    )
    per_bar = versions.groupBy("Company", "Datetime").agg(
        F.count(F.lit(1)).alias("_versions"),
        (F.max("Close") - F.min("Close")).alias("_rev"),
    )
    return per_bar.groupBy("Company").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("_versions") >= 2, F.lit(1))).alias("revised_bars"),
        F.coalesce(F.max("_rev"), F.lit(0.0)).alias("max_close_revision"),
    )


# Reference SQL (DuckDB dialect) stating each result from its definition.

TICK_QUALITY_REPORT_SQL = """
WITH exact AS (
  SELECT "Date", "Company", "Time", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits",
         count(*) AS c
  FROM ticks GROUP BY ALL),
per_time AS (SELECT "Company", "Time", count(*) AS k FROM exact GROUP BY "Company", "Time"),
base AS (
  SELECT "Company", count(*) AS rows,
         count(*) FILTER (WHERE "Open" IS NULL) AS null_open,
         count(*) FILTER (WHERE "Close" IS NULL) AS null_close,
         count(*) FILTER (WHERE "Volume" IS NULL) AS null_volume,
         count(*) FILTER (WHERE "Volume" = 0) AS zero_volume,
         count(*) FILTER (WHERE "High" < "Low") AS high_below_low
  FROM ticks GROUP BY "Company"),
rep AS (SELECT "Company", count(*) AS distinct_rows FROM exact GROUP BY "Company"),
conf AS (SELECT "Company", count(*) FILTER (WHERE k >= 2) AS conflicting_times FROM per_time GROUP BY "Company")
SELECT b."Company", rows, rows - distinct_rows AS repeated_rows, conflicting_times, null_open, null_close,
       null_volume, zero_volume, high_below_low,
       b."Company" IN (SELECT symbol FROM companies WHERE symbol IS NOT NULL) AS known
FROM base b JOIN rep USING ("Company") JOIN conf USING ("Company")
"""

POLL_REVISION_STATS_SQL = """
WITH v AS (SELECT "Company", "Datetime", "Open", "High", "Low", "Close", "Volume" FROM quote_polls GROUP BY ALL),
bar AS (SELECT "Company", "Datetime", count(*) AS versions FROM v GROUP BY "Company", "Datetime"),
rev AS (SELECT "Company", "Datetime", max("Close") - min("Close") AS r FROM quote_polls GROUP BY "Company", "Datetime")
SELECT "Company", count(*) AS bars, count(*) FILTER (WHERE versions >= 2) AS revised_bars,
       coalesce(max(r), 0.0) AS max_close_revision
FROM bar JOIN rev USING ("Company", "Datetime") GROUP BY "Company"
"""
