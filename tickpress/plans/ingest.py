"""Ingestion jobs: landing clock, cursor log, increments, backfills, history upserts.

The ``run_*`` functions perform the writes. Each materialises its increment
once (to the shared checkpoint directory) so that the landed rows and the
cursor rows derived from them are the same data even if a task is retried.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.operators import ingest as I
from tickpress.session import cut_lineage, work_dir
from tickpress.sources.csv_history import land_slices_csv, land_ticks_csv, read_csv_history
from tickpress.sources.sinks import publish_version
from tickpress.sources.tables import SCHEMAS, read_table

# Defaults for runs without an explicit time: just after the last landed day.
DEFAULT_AS_OF = _dt.datetime(2024, 4, 27, 0, 0, 0)
DEFAULT_STALE_AS_OF = _dt.date(2024, 4, 26)


def cursors_with_log(spark: SparkSession, base: str, log_path: str | None = None) -> DataFrame:
    """The cursor table plus any rows appended to a cursor log folder."""
    cur = read_table(spark, base, "cursors")
    if log_path:
        try:
            logged = spark.read.schema(SCHEMAS["cursors"]).parquet(log_path)
        except AnalysisException as err:
            # Before the first run appends to it, the log folder does not exist.
            if "PATH_NOT_FOUND" not in str(err):
                raise
        else:
            cur = cur.unionByName(logged)
    return cur


def shift_tick_time(spark: SparkSession, base: str) -> DataFrame:
    return I.shift_tick_time(read_table(spark, base, "quote_polls"))


def current_cursors(spark: SparkSession, base: str) -> DataFrame:
    return I.company_cursors(read_table(spark, base, "companies"), read_table(spark, base, "cursors"))


def cursor_status(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return I.cursor_status(read_table(spark, base, "cursors"), as_of)


def stale_companies(spark: SparkSession, base: str, as_of=DEFAULT_STALE_AS_OF, days: int = 5) -> DataFrame:
    return I.stale_companies(read_table(spark, base, "companies"), read_table(spark, base, "ticks"), as_of, days)


def ingest_tick_increment(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                          cursor_log: str | None = None) -> DataFrame:
    return I.new_ticks(
        read_table(spark, base, "quote_polls"),
        cursors_with_log(spark, base, cursor_log),
        read_table(spark, base, "companies"),
        as_of,
    )


def advance_cursors(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return I.advance_cursors(read_table(spark, base, "cursors"), ingest_tick_increment(spark, base, as_of))


def run_ingest_tick_increment(spark: SparkSession, base: str, landing: str, cursor_log: str,
                              as_of, written_at) -> DataFrame:
    """Land the increment as CSV per company and append the moved cursors to the log."""
    cursors = cursors_with_log(spark, base, cursor_log)
    increment = cut_lineage(I.new_ticks(
        read_table(spark, base, "quote_polls"), cursors, read_table(spark, base, "companies"), as_of
    ))
    land_ticks_csv(increment, landing)
    moved = I.cursor_log_rows(I.advance_cursors(cursors, increment), written_at)
    moved.write.mode("append").parquet(cursor_log)
    return increment


def backfill_tick_history(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return I.backfill_slices(read_table(spark, base, "quote_polls"), read_table(spark, base, "companies"), as_of)


def run_backfill_tick_history(spark: SparkSession, base: str, landing: str, cursor_log: str,
                              as_of, written_at) -> DataFrame:
    """Write each company-day slice as one CSV and raise cursors that the slices pass."""
    slices = cut_lineage(backfill_tick_history(spark, base, as_of))
    land_slices_csv(slices, landing)
    cursors = cursors_with_log(spark, base, cursor_log)
    moved = I.cursor_log_rows(I.advance_cursors(cursors, slices), written_at)
    moved.write.mode("append").parquet(cursor_log)
    return slices


def upsert_tick_history(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    increment = cut_lineage(ingest_tick_increment(spark, base, as_of), spark)
    return I.upsert_ticks(read_table(spark, base, "ticks"), increment)


def run_upsert_tick_history(spark: SparkSession, history: DataFrame, increment: DataFrame,
                            table: str, root: str) -> str:
    """Publish the merged history as a new version of catalog table ``table``."""
    return publish_version(spark, I.upsert_ticks(history, increment), table, root)


def land_ticks_csv_history(spark: SparkSession, base: str, landing: str | None = None) -> DataFrame:
    """Land every tick row as CSV and read the landed files back as tick history."""
    landing = landing or work_dir(spark, "tick-csv")
    land_ticks_csv(read_table(spark, base, "ticks"), landing)
    return read_csv_history(spark, landing)


