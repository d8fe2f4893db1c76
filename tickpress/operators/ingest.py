"""Incremental tick ingestion: landing clock, cursors, increments and backfills.

Provider answers arrive as polls that repeat and revise recent bars. These
operators work on a table of every company's polls at once. The cursor log
is append-only: a company's cursor is its greatest logged time, so an old
row written late can never move it backwards.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpress.functions.timeparse import landing_time

PRICE_COLUMNS = ("Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits")
BACKFILL_DAYS = 28


def _ts(value) -> Column:
    """A time on the landing clock. Passed as text, so that the client's own time zone has no say."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp")


def shift_tick_time(polls: DataFrame) -> DataFrame:
    """Each distinct provider time text with its landing-clock timestamp."""
    return polls.select("Datetime").distinct().withColumn("Time", landing_time(F.col("Datetime")))


def current_cursors(cursors: DataFrame) -> DataFrame:
    """Greatest logged time per company."""
    return cursors.groupBy("Company").agg(F.max("last_time").alias("cursor"))


def company_cursors(companies: DataFrame, cursors: DataFrame) -> DataFrame:
    """Every configured symbol with its cursor, null meaning "load from the start"."""
    cur = current_cursors(cursors).withColumnRenamed("Company", "symbol")
    return companies.select("symbol").join(cur, "symbol", "left").select("symbol", "cursor")


def newly_followed(companies: DataFrame, cursors: DataFrame, since) -> DataFrame:
    """Companies that had no cursor before ``since``."""
    earlier = cursors.where(F.col("written_at") < _ts(since)).select(F.col("Company").alias("symbol"))
    return companies.where(F.col("symbol").isNotNull()).join(earlier, "symbol", "left_anti")


def cursor_status(cursors: DataFrame, as_of) -> DataFrame:
    """Latest logged time per company, log size, backwards moves and lag behind ``as_of``.

    A move back is a row whose time is below the greatest time of rows written
    strictly earlier; rows written at the same instant are not compared.
    """
    w = Window.partitionBy("Company").orderBy(F.unix_micros("written_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    marked = cursors.withColumn("_earlier", F.max("last_time").over(w))
    agg = marked.groupBy("Company").agg(
        F.max("last_time").alias("last_time"),
        F.count(F.lit(1)).alias("rows"),
        F.max(F.coalesce(F.col("last_time") < F.col("_earlier"), F.lit(False))).alias("moved_back"),
    )
    return agg.withColumn(
        "lag_seconds", F.timestamp_diff("SECOND", F.col("last_time"), _ts(as_of))
    )


def stale_companies(companies: DataFrame, ticks: DataFrame, as_of, days: int = 5) -> DataFrame:
    """Configured companies with no tick dated within ``days`` before ``as_of``, or none at all."""
    as_of_d = F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)))
    last = ticks.groupBy("Company").agg(F.max("Date").alias("last_date"))
    joined = companies.select("symbol").join(last.withColumnRenamed("Company", "symbol"), "symbol", "left")
    return joined.where(
        F.col("last_date").isNull() | (F.col("last_date") < F.date_sub(as_of_d, days))
    ).select("symbol", "last_date", F.datediff(as_of_d, F.col("last_date")).alias("days_since"))


def landed_polls(polls: DataFrame) -> DataFrame:
    """Polls with landing-clock ``Time`` and its ``Date``."""
    return polls.withColumn("Time", landing_time(F.col("Datetime"))).withColumn("Date", F.to_date("Time"))


def resolve_polls(polls: DataFrame) -> DataFrame:
    """One row per Company and Time from the latest poll; ties by greatest Close, nulls last.

    A bar repeats in at most a handful of polls, so each group is tiny; the
    row-number filter lets Spark keep only each group's best row per map
    partition before the shuffle.
    """
    w = Window.partitionBy("Company", "Time").orderBy(
        F.col("poll_time").desc(), F.col("Close").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in ("Volume", "High", "Low", "Open", "Dividends", "Stock_Splits")],
    )
    return polls.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def new_ticks(polls: DataFrame, cursors: DataFrame, companies: DataFrame, as_of) -> DataFrame:
    """Bars after each configured company's cursor and at or before ``as_of``."""
    landed = landed_polls(polls).join(
        companies.select(F.col("symbol").alias("Company")).distinct(), "Company", "left_semi"
    )
    cur = current_cursors(cursors)
    bounded = landed.join(cur, "Company", "left").where(
        (F.col("cursor").isNull() | (F.col("Time") > F.col("cursor"))) & (F.col("Time") <= _ts(as_of))
    )
    return resolve_polls(bounded).select("Company", "Time", "Date", *PRICE_COLUMNS)


def backfill_slices(polls: DataFrame, companies: DataFrame, as_of, days: int = BACKFILL_DAYS) -> DataFrame:
    """Resolved bars of the ``days`` whole days before ``as_of``'s day, keyed by slice day."""
    day = F.to_date(_ts(as_of))
    landed = landed_polls(polls).join(
        companies.select(F.col("symbol").alias("Company")).distinct(), "Company", "left_semi"
    ).where((F.col("Date") >= F.date_sub(day, days)) & (F.col("Date") < day))
    return resolve_polls(landed).select(
        F.col("Date").alias("slice_day"), "Company", "Time", *PRICE_COLUMNS
    )


def advance_cursors(cursors: DataFrame, landed: DataFrame) -> DataFrame:
    """New cursor per company: the greater of its logged and landed times; never backwards."""
    old = current_cursors(cursors).withColumnRenamed("cursor", "_old")
    new = landed.groupBy("Company").agg(F.max("Time").alias("_new"))
    both = old.join(new, "Company", "full")
    return both.select(
        "Company",
        F.greatest("_old", "_new").alias("cursor"),
        (F.col("_new").isNotNull() & (F.col("_old").isNull() | (F.col("_new") > F.col("_old")))).alias("changed"),
    )


def cursor_log_rows(advanced: DataFrame, written_at) -> DataFrame:
    """Cursor-log rows to append for companies whose cursor moved."""
    return advanced.where("changed").select(
        "Company", F.col("cursor").alias("last_time"), _ts(written_at).alias("written_at")
    )


def upsert_ticks(history: DataFrame, increment: DataFrame) -> DataFrame:
    """History rows not keyed in the increment, plus every increment row."""
    cols = ["Date", "Company", "Time", *PRICE_COLUMNS]
    keys = increment.select("Company", "Time").distinct()
    kept = history.join(keys, ["Company", "Time"], "left_anti").select(*cols)
    return kept.unionByName(increment.select(*cols))


# Reference SQL (DuckDB dialect) stating each result from its definition, with
# the default parameters of the corresponding jobs.

CURRENT_CURSORS_SQL = """
SELECT c.symbol, max(k.last_time) AS cursor
FROM companies c LEFT JOIN cursors k ON k."Company" = c.symbol
GROUP BY c.symbol
"""

CURSOR_STATUS_SQL = """
WITH flagged AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM cursors e
    WHERE e."Company" = c."Company" AND e.written_at < c.written_at AND e.last_time > c.last_time) AS back
  FROM cursors c)
SELECT "Company", max(last_time) AS last_time, count(*) AS rows, bool_or(back) AS moved_back,
       date_diff('second', max(last_time), TIMESTAMPTZ '2024-04-27 00:00:00+00') AS lag_seconds
FROM flagged GROUP BY "Company"
"""

STALE_COMPANIES_SQL = """
WITH l AS (SELECT "Company", max("Date") AS last_date FROM ticks GROUP BY "Company")
SELECT c.symbol, l.last_date, CAST(DATE '2024-04-26' - l.last_date AS INTEGER) AS days_since
FROM companies c LEFT JOIN l ON l."Company" = c.symbol
WHERE l.last_date IS NULL OR l.last_date < DATE '2024-04-21'
"""

SHIFT_TICK_TIME_SQL = r"""
SELECT DISTINCT "Datetime",
  CASE WHEN regexp_full_match("Datetime", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
       THEN try_strptime(substr("Datetime", 1, 19), '%Y-%m-%d %H:%M:%S') + INTERVAL 6 HOUR END AS "Time"
FROM quote_polls
"""

# Polls of configured companies with their landing-clock Time.
LANDED_POLLS_SQL = r"""
SELECT *, CASE WHEN regexp_full_match("Datetime", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
               THEN try_strptime(substr("Datetime", 1, 19), '%Y-%m-%d %H:%M:%S') + INTERVAL 6 HOUR END AS "Time"
FROM quote_polls WHERE "Company" IN (SELECT symbol FROM companies WHERE symbol IS NOT NULL)
"""

# Latest poll per bar; ties by greatest Close (nulls last), then the other values.
RESOLVE_POLLS_SQL = """row_number() OVER (PARTITION BY "Company", "Time" ORDER BY poll_time DESC,
  "Close" DESC NULLS LAST, "Volume" DESC NULLS LAST, "High" DESC NULLS LAST, "Low" DESC NULLS LAST,
  "Open" DESC NULLS LAST, "Dividends" DESC NULLS LAST, "Stock_Splits" DESC NULLS LAST)"""

INGEST_TICK_INCREMENT_SQL = f"""
WITH p AS ({LANDED_POLLS_SQL}),
c AS (SELECT "Company", max(last_time) AS cur FROM cursors GROUP BY "Company"),
k AS (SELECT p.* FROM p LEFT JOIN c USING ("Company")
      WHERE (c.cur IS NULL OR p."Time" > c.cur) AND p."Time" <= TIMESTAMP '2024-04-27 00:00:00'),
r AS (SELECT *, {RESOLVE_POLLS_SQL} AS rn FROM k)
SELECT "Company", "Time", CAST("Time" AS DATE) AS "Date", "Open", "High", "Low", "Close", "Volume",
       "Dividends", "Stock_Splits"
FROM r WHERE rn = 1
"""

ADVANCE_CURSORS_SQL = f"""
WITH inc AS ({INGEST_TICK_INCREMENT_SQL}),
o AS (SELECT "Company", max(last_time) AS old FROM cursors GROUP BY "Company"),
n AS (SELECT "Company", max("Time") AS new FROM inc GROUP BY "Company")
SELECT "Company", greatest(CAST(o.old AS TIMESTAMP), n.new) AS cursor,
       n.new IS NOT NULL AND (o.old IS NULL OR n.new > CAST(o.old AS TIMESTAMP)) AS changed
FROM o FULL OUTER JOIN n USING ("Company")
"""

BACKFILL_TICK_HISTORY_SQL = f"""
WITH p AS ({LANDED_POLLS_SQL}),
k AS (SELECT * FROM p WHERE CAST("Time" AS DATE) >= DATE '2024-03-30' AND CAST("Time" AS DATE) < DATE '2024-04-27'),
r AS (SELECT *, {RESOLVE_POLLS_SQL} AS rn FROM k)
SELECT CAST("Time" AS DATE) AS slice_day, "Company", "Time", "Open", "High", "Low", "Close", "Volume",
       "Dividends", "Stock_Splits"
FROM r WHERE rn = 1
"""

UPSERT_TICK_HISTORY_SQL = f"""
WITH inc AS ({INGEST_TICK_INCREMENT_SQL})
SELECT "Date", "Company", CAST("Time" AS TIMESTAMP) AS "Time", "Open", "High", "Low", "Close", "Volume",
       "Dividends", "Stock_Splits"
FROM ticks t
WHERE NOT EXISTS (SELECT 1 FROM inc i WHERE i."Company" = t."Company" AND i."Time" = CAST(t."Time" AS TIMESTAMP))
UNION ALL
SELECT "Date", "Company", "Time", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits" FROM inc
"""
