"""Differences between two versions of a table whose rows may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _digest(columns: list[str]):
    """128 bits of a row. Hashes skip nulls, so the places of the nulls are hashed too."""
    nulls = [F.isnull(c) for c in columns]
    return F.struct(F.xxhash64(*columns, *nulls), F.xxhash64(F.lit(1), *columns, *nulls))


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per distinct row that the stored tables ``old`` and ``new`` hold in different numbers.

    ``change`` is 'added' or 'removed' and ``copies`` the difference. Rows are copies of each
    other if all columns are equal, nulls included. Both versions are first counted by digest,
    so that only rows that changed are shuffled whole, which are few if the versions are alike.
    """
    columns = new.columns
    signed = new.withColumn("_sign", F.lit(1)).unionByName(old.withColumn("_sign", F.lit(-1))).withColumn(
        "_digest", _digest(columns))
    changed = signed.groupBy("_digest").agg(F.sum("_sign").alias("_more")).where(F.col("_more") != 0)
    counted = signed.join(changed, "_digest", "left_semi").groupBy(*columns).agg(F.sum("_sign").alias("_more"))
    return counted.where(F.col("_more") != 0).select(
        F.when(F.col("_more") > 0, "added").otherwise("removed").alias("change"), F.abs("_more").alias("copies"), *columns)


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The version that ``changes`` lead to from ``old``, row for row."""
    counts = old.groupBy(*old.columns).agg(F.count(F.lit(1)).alias("_n"))
    signed = changes.select(*old.columns, F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies")).alias("_n"))
    total = counts.unionByName(signed).groupBy(*old.columns).agg(F.sum("_n").alias("_n"))
    return total.where(F.col("_n") > 0).select(
        *old.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias("_copy")).drop("_copy")
