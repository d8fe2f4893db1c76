"""Tick history landed as headed CSV files, one directory per company.

Files are appended, so a bar landed twice (a rerun, or a revision) appears in
several files; reading back resolves each (Company, Time) to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tickpress.sources.sinks import every_core_writes
from tickpress.sources.tables import PRICE_FIELDS, SCHEMAS

# Microsecond timestamps keep sub-minute ticks exact through the text round trip.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {"header": "true", "timestampFormat": CSV_TIME_FORMAT, "timestampNTZFormat": CSV_TIME_FORMAT}

CSV_FIELDS = ["Time", *PRICE_FIELDS]


def csv_schema() -> StructType:
    ticks = {f.name: f for f in SCHEMAS["ticks"].fields}
    return StructType([ticks[c] for c in CSV_FIELDS] + [StructField("Company", StringType(), True)])


def land_ticks_csv(ticks: DataFrame, path: str) -> None:
    """Append rows as headed CSV, ``Time`` first, in a directory per company.

    Rows are rebalanced by the directory keys: adaptive execution clusters them
    by directory and splits a company holding a large share of the rows over
    several tasks.
    """
    with every_core_writes(ticks.sparkSession):
        _append_csv(ticks.select(*CSV_FIELDS, "Company").hint("rebalance", "Company"), path)


# Tasks that share the companies of one day.
WRITERS_PER_DAY = 4


def land_slices_csv(slices: DataFrame, path: str) -> None:
    """Append each company's slice of one day as one headed CSV file in the company's directory.

    One job writes all of them. A task gets some companies of a single ``slice_day``, so that no
    two slices of a company end in one file. Pass a materialised table: its days are counted first.
    """
    first, last = slices.agg(F.min("slice_day"), F.max("slice_day")).first()
    if first is None:
        return
    writer = F.date_diff("slice_day", F.lit(first)) * WRITERS_PER_DAY + F.pmod(F.hash("Company"), F.lit(WRITERS_PER_DAY))
    tasks = ((last - first).days + 1) * WRITERS_PER_DAY
    _append_csv(slices.repartitionById(tasks, writer).select(*CSV_FIELDS, "Company"), path)


def _append_csv(rows: DataFrame, path: str) -> None:
    (
        rows.write.partitionBy("Company")
        .options(**CSV_OPTIONS)
        .mode("append")
        .csv(path)
    )


def read_csv_history(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV read back as tick history, one row per (Company, Time).

    ``Company`` comes from the directory name and ``Date`` from ``Time``.
    Exact repeats collapse; among differing rows the greatest Close (nulls
    last), then the greatest Volume, wins.
    """
    raw = spark.read.schema(csv_schema()).options(**CSV_OPTIONS).csv(path)
    w = Window.partitionBy("Company", "Time").orderBy(
        F.col("Close").desc_nulls_last(), F.col("Volume").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in ("Open", "High", "Low", "Dividends", "Stock_Splits")],
    )
    best = raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return best.select(F.to_date("Time").cast(DateType()).alias("Date"), "Company", "Time", *PRICE_FIELDS)


# Reference SQL (DuckDB dialect): tick history as read back after landing every
# ticks row, one row per (Company, Time) chosen as described above.
LAND_TICKS_CSV_HISTORY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY "Company", "Time" ORDER BY "Close" DESC NULLS LAST,
             "Volume" DESC NULLS LAST, "Open" DESC NULLS LAST, "High" DESC NULLS LAST, "Low" DESC NULLS LAST,
             "Dividends" DESC NULLS LAST, "Stock_Splits" DESC NULLS LAST) AS rn FROM ticks)
SELECT CAST("Time" AS DATE) AS "Date", "Company", "Time", "Open", "High", "Low", "Close", "Volume",
       "Dividends", "Stock_Splits"
FROM r WHERE rn = 1
"""
