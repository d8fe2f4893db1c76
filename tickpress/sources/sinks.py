"""Writers for derived tables.

Tables are Parquet folders, optionally registered in the session catalog.
Partitioned writes use the ``rebalance`` hint on the partition columns:
adaptive execution then clusters rows by folder and splits a skewed one, so a hot
day or channel is written by several tasks. Their cost is in the folders as much as
in the bytes, so small partitions are merged only as far as every core keeps work.
Whole days are replaced one by one, so that a partition of the day which the new
data no longer has disappears. A full-table replacement that readers
must see atomically writes a new version folder and then repoints the
catalog table at it in one metadata change.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Adaptive execution merges shuffled partitions up to this size even if cores stay idle.
MERGE_UP_TO = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


@contextmanager
def every_core_writes(spark: SparkSession) -> Iterator[None]:
    """Writes started inside are spread over all cores, however few bytes they have."""
    before = spark.conf.get(MERGE_UP_TO)
    spark.conf.set(MERGE_UP_TO, "1")
    try:
        yield
    finally:
        spark.conf.set(MERGE_UP_TO, before)


def append_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Append rows, one folder per partition value."""
    with every_core_writes(df.sparkSession):
        df.hint("rebalance", *by).write.partitionBy(*by).mode("append").parquet(path)


def replace_days(df: DataFrame, path: str, days: list[dt.date], by: list[str]) -> None:
    """Replace everything that the table at ``path`` holds for ``days``; other days stay as they are.

    ``df`` has a ``day`` column and should be materialised, as each day is a write of
    its own, partitioned further by ``by``. A day without rows ends up empty.
    """
    for day in days:
        rows = df.where(F.col("day") == F.lit(day)).drop("day")
        (
            rows.hint("rebalance", *by).write.partitionBy(*by)
            .option("partitionOverwriteMode", "static")
            .mode("overwrite")
            .parquet(f"{path}/day={day.isoformat()}")
        )


def overwrite_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace the whole table, partitioned by ``by``."""
    with every_core_writes(df.sparkSession):
        (
            df.hint("rebalance", *by).write.partitionBy(*by)
            .option("partitionOverwriteMode", "static")
            .mode("overwrite")
            .parquet(path)
        )


def replace_partitions(df: DataFrame, path: str, by: str) -> None:
    """Replace the partitions for which ``df`` has rows; the others stay as they are.

    ``df`` must not read from ``path``; materialise it first.
    """
    with every_core_writes(df.sparkSession):
        (
            df.hint("rebalance", by).write.partitionBy(by)
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .parquet(path)
        )


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def publish_version(spark: SparkSession, df: DataFrame, table: str, root: str) -> str:
    """Write ``df`` as a new version folder under ``root`` and point catalog ``table`` at it.

    Readers resolve the table's location once per query, so they see either
    the previous version or the new one, never a mix. Earlier versions stay
    on storage for readers still using them.
    """
    location = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    return location
