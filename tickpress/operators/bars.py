"""Tick history to bars: daily and five-minute OHLC, spreads, VWAP, gaps, actions.

Open and close need a deterministic tie-break when several rows share the
boundary time, which a struct ordering would give only through a sort-based
aggregate. Instead the rows are first collapsed per exact ``Time`` (greatest
value per column, nulls ignored) and then reduced with ``min_by``/``max_by``:
two hash aggregates, both with map-side partial aggregation. The first shuffle
is keyed by time and so stays balanced when one company holds a third of the
rows; the second carries one row per group and map partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_START = _dt.date(2024, 1, 8)


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def ticks_since(ticks: DataFrame, start=DEFAULT_START) -> DataFrame:
    """Ticks dated on or after ``start``; the predicate reaches the Parquet scan."""
    return ticks.where(F.col("Date") >= F.lit(_as_date(start)))


def _ohlc(df: DataFrame, keys: list[str], time: str, o: str, h: str, l: str, c: str,
          extra: dict[str, Column] | None = None) -> DataFrame:
    """Open of the earliest row, close of the latest, high and low of the group.

    Among rows tied on the boundary time the greatest value wins and a null
    only when all are null.
    """
    extra = extra or {}
    per_time = df.groupBy(*keys, time).agg(
        F.max(o).alias("_o"), F.max(c).alias("_c"), F.max(h).alias("_h"), F.min(l).alias("_l"),
        *[e.alias(n) for n, e in extra.items()],
    )
    return per_time.groupBy(*keys).agg(
        F.min_by("_o", time).alias("_open"),
        F.max_by("_c", time).alias("_close"),
        F.max("_h").alias("_high"),
        F.min("_l").alias("_low"),
    )


def daily_bars(ticks: DataFrame, start=DEFAULT_START) -> DataFrame:
    """One bar per Date and Company: first open, last close, highest high, lowest low."""
    bars = _ohlc(ticks_since(ticks, start), ["Date", "Company"], "Time", "Open", "High", "Low", "Close")
    return bars.select(
        "Date", "Company",
        F.col("_high").alias("High"), F.col("_open").alias("Open"),
        F.col("_close").alias("Close"), F.col("_low").alias("Low"),
    )


def daily_spreads(bars: DataFrame) -> DataFrame:
    """Close minus open and high minus low of each bar."""
    return bars.select(
        "Company", "Date", "Open", "Close", "Low", "High",
        (F.col("Close") - F.col("Open")).alias("CloseOpenDifference"),
        (F.col("High") - F.col("Low")).alias("HighMinDifference"),
    )


# Ticks that a task groups at a time: its hash tables then take some 100 MB at any size of the history.
TICKS_PER_TASK = 100_000


def spread_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks hashed on (Company, Time) into tasks of about the same number of rows.

    This satisfies any later grouping that includes both columns, so the rows
    shuffle once. The number of tasks follows the number of ticks, since each
    such grouping keeps the task's rows in memory.
    """
    return ticks.repartition(ticks.count() // TICKS_PER_TASK + 1, "Company", "Time")


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with rows equal in every column counted once, shuffled once."""
    return spread_ticks(ticks).distinct()


def five_minute_bars(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """Epoch-aligned OHLCV buckets per company over distinct tick rows."""
    width = minutes * 60 * 1_000_000
    rows = distinct_ticks(ticks).withColumn(
        "bucket", F.timestamp_micros(F.floor(F.unix_micros("Time") / width) * width)
    )
    per_time = rows.groupBy("Company", "bucket", "Time").agg(
        F.max("Open").alias("_o"), F.max("Close").alias("_c"), F.max("High").alias("_h"),
        F.min("Low").alias("_l"), F.sum("Volume").alias("_v"), F.count(F.lit(1)).alias("_n"),
    )
    return per_time.groupBy("Company", "bucket").agg(
        F.min_by("_o", "Time").alias("open"),
        F.max("_h").alias("high"),
        F.min("_l").alias("low"),
        F.max_by("_c", "Time").alias("close"),
        F.sum("_v").alias("volume"),
        F.sum("_n").alias("ticks"),
    )


def intraday_vwap(ticks: DataFrame) -> DataFrame:
    """Per Company and Date over distinct rows: tick count, volume and VWAP."""
    ok = F.col("Close").isNotNull() & (F.col("Volume") > 0)
    return distinct_ticks(ticks).groupBy("Company", "Date").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum("Volume").alias("volume"),
        F.try_divide(
            F.sum(F.when(ok, F.col("Close") * F.col("Volume"))),
            F.sum(F.when(ok, F.col("Volume"))),
        ).alias("vwap"),
    )


def daily_volume(ticks: DataFrame) -> DataFrame:
    """Sum of non-null Volume over distinct rows per Company and Date (0 when all null)."""
    return distinct_ticks(ticks).groupBy("Company", "Date").agg(
        F.coalesce(F.sum("Volume"), F.lit(0.0)).alias("volume")
    )


def gap_minutes(ticks: DataFrame) -> DataFrame:
    """Minutes with no tick between each company-day's first and last tick."""
    minutes = ticks.select("Company", "Date", F.date_trunc("minute", "Time").alias("m")).distinct()
    agg = minutes.groupBy("Company", "Date").agg(
        F.min("m").alias("first_minute"),
        F.max("m").alias("last_minute"),
        F.count(F.lit(1)).alias("minutes"),
    )
    span = ((F.unix_micros("last_minute") - F.unix_micros("first_minute")) / 60_000_000).cast("bigint") + 1
    return agg.select(
        "Company", "Date", "first_minute", "last_minute", "minutes",
        span.alias("span_minutes"), (span - F.col("minutes")).alias("missing"),
    )


def corporate_actions(ticks: DataFrame) -> DataFrame:
    """Dividend and split events recorded on ticks, one row per distinct event."""
    events = ticks.select(
        "Company", "Date", "Time",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("Dividends") > 0, F.struct(F.lit("dividend").alias("kind"), F.col("Dividends").alias("amount"))),
                    F.when(F.col("Stock_Splits") > 0, F.struct(F.lit("split").alias("kind"), F.col("Stock_Splits").alias("amount"))),
                )
            )
        ).alias("e"),
    ).where((F.col("Dividends") > 0) | (F.col("Stock_Splits") > 0))
    return events.groupBy("Company", "Date", F.col("e.kind").alias("kind"), F.col("e.amount").alias("amount")).agg(
        F.min("Time").alias("first_time"), F.count(F.lit(1)).alias("rows")
    )


def split_adjusted_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Bars divided by the product of the company's later split ratios.

    Split events are rare, so they are gathered per company (a list bounded by
    the number of splits) and joined to the bars by company.
    """
    splits = actions.where(F.col("kind") == "split").groupBy("Company").agg(
        F.collect_list(F.struct("Date", "amount")).alias("_splits")
    )
    joined = bars.join(splits, "Company", "left")
    later = F.filter(F.coalesce("_splits", F.array()), lambda e: e["Date"] > F.col("Date"))
    factor = F.aggregate(later, F.lit(1.0), lambda acc, e: acc * e["amount"])
    out = joined.withColumn("factor", factor)
    return out.select(
        "Date", "Company", "factor",
        *[(F.col(c) / F.col("factor")).alias(c) for c in ("Open", "High", "Low", "Close")],
    )


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# each result directly from its definition; the test suite compares the
# Spark operators with it.

DAILY_BARS_SQL = """
WITH t AS (
  SELECT *, min("Time") OVER w AS t0, max("Time") OVER w AS t1
  FROM ticks WHERE "Date" >= DATE '2024-01-08'
  WINDOW w AS (PARTITION BY "Date", "Company"))
SELECT "Date", "Company", max("High") AS "High",
       max("Open") FILTER (WHERE "Time" = t0) AS "Open",
       max("Close") FILTER (WHERE "Time" = t1) AS "Close",
       min("Low") AS "Low"
FROM t GROUP BY "Date", "Company"
"""

DAILY_SPREADS_SQL = f"""
WITH bars AS ({DAILY_BARS_SQL})
SELECT "Company", "Date", "Open", "Close", "Low", "High",
       "Close" - "Open" AS "CloseOpenDifference", "High" - "Low" AS "HighMinDifference"
FROM bars
"""

INTRADAY_VWAP_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks)
SELECT "Company", "Date", count(*) AS ticks, sum("Volume") AS volume,
       sum("Close" * "Volume") FILTER (WHERE "Close" IS NOT NULL AND "Volume" > 0)
       / sum("Volume") FILTER (WHERE "Close" IS NOT NULL AND "Volume" > 0) AS vwap
FROM d GROUP BY "Company", "Date"
"""

GAP_MINUTES_SQL = """
WITH m AS (SELECT DISTINCT "Company", "Date", date_trunc('minute', "Time") AS mi FROM ticks)
SELECT "Company", "Date", min(mi) AS first_minute, max(mi) AS last_minute, count(*) AS minutes,
       (epoch_us(max(mi)) - epoch_us(min(mi))) // 60000000 + 1 AS span_minutes,
       (epoch_us(max(mi)) - epoch_us(min(mi))) // 60000000 + 1 - count(*) AS missing
FROM m GROUP BY "Company", "Date"
"""

CORPORATE_ACTIONS_SQL = """
WITH e AS (
  SELECT "Company", "Date", "Time", 'dividend' AS kind, "Dividends" AS amount FROM ticks WHERE "Dividends" > 0
  UNION ALL
  SELECT "Company", "Date", "Time", 'split' AS kind, "Stock_Splits" AS amount FROM ticks WHERE "Stock_Splits" > 0)
SELECT "Company", "Date", kind, amount, min("Time") AS first_time, count(*) AS rows
FROM e GROUP BY "Company", "Date", kind, amount
"""

FIVE_MINUTE_BARS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks),
b AS (SELECT *, make_timestamp((epoch_us("Time") // 300000000) * 300000000) AS bucket FROM d),
w AS (SELECT *, min("Time") OVER p AS t0, max("Time") OVER p AS t1 FROM b
      WINDOW p AS (PARTITION BY "Company", bucket))
SELECT "Company", bucket,
       max("Open") FILTER (WHERE "Time" = t0) AS open, max("High") AS high, min("Low") AS low,
       max("Close") FILTER (WHERE "Time" = t1) AS close, sum("Volume") AS volume, count(*) AS ticks
FROM w GROUP BY "Company", bucket
"""

SPLIT_ADJUSTED_BARS_SQL = f"""
WITH bars AS ({DAILY_BARS_SQL}),
sp AS (SELECT DISTINCT "Company", "Date", "Stock_Splits" AS amount FROM ticks WHERE "Stock_Splits" > 0),
f AS (SELECT b."Date", b."Company", coalesce(product(sp.amount), 1.0) AS factor
      FROM bars b LEFT JOIN sp ON sp."Company" = b."Company" AND sp."Date" > b."Date"
      GROUP BY b."Date", b."Company")
SELECT b."Date", b."Company", f.factor, b."Open" / f.factor AS "Open", b."High" / f.factor AS "High",
       b."Low" / f.factor AS "Low", b."Close" / f.factor AS "Close"
FROM bars b JOIN f USING ("Date", "Company")
"""
