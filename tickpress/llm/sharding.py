"""Byte-balanced sharding by histogram sort.

Rows are put in order of a hashed key and the order is cut into shards of nearly
equal bytes. The cuts are found without sorting: each round counts the exact rows
and bytes below a grid of candidate boundaries, keeps the boundaries that are
close enough to their targets, and lays a finer grid inside the few bins that are
still too heavy. Rows then move once, straight to their bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickpress.llm.frames import hex_digits, small_table
from tickpress.session import cut_lineage

# Hexadecimal digits of the key that one round resolves: 4,096 boundaries per bin.
DIGITS = 3
# Digits of the group, the identity and the row number in the key, in that order.
KEY_PARTS = (9, 9, 15)


def _row_key(group: Column, identity: Column) -> Column:
    group_digits, identity_digits, row_digits = KEY_PARTS
    return F.concat(
        hex_digits(F.xxhash64(group), group_digits),
        hex_digits(F.xxhash64(identity), identity_digits),
        F.lpad(F.hex(F.monotonically_increasing_id()), row_digits, "0"),
    )


def _histogram(rows: DataFrame, depth: int, within: list[str] | None) -> list[tuple[str, int, int]]:
    """(key prefix, rows, bytes) of every non-empty bin at ``depth`` digits, in key order."""
    if within is not None:
        rows = rows.where(F.substring("_key", 1, depth - DIGITS).isin(within))
    bins = rows.groupBy(F.substring("_key", 1, depth).alias("prefix")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_size").alias("size"))
    return sorted(tuple(r) for r in bins.collect())


def find_bins(rows: DataFrame, shards: int, tolerance: float, max_share: float):
    """Bins of the key order, refined until each can go to one shard whole.

    ``rows`` has ``_key`` and ``_size``. A bin is refined while a shard boundary
    falls inside it and it is heavier than ``tolerance`` of a shard, or while it
    holds more than ``max_share`` of all rows (so that no task gets a hot group).
    Returns the bins as (prefix, rows, bytes) and the refined prefixes by depth.
    The driver holds at most 4,096 bins for each refined one, whatever the data's size.
    """
    depth = DIGITS
    bins, refined = _histogram(rows, depth, None), {}
    total_rows, total_size = (sum(b[i] for b in bins) for i in (1, 2))
    share = total_size / shards
    while depth < sum(KEY_PARTS):
        below, heavy = 0, []
        for prefix, n, size in bins:
            cut_inside = below // share != (below + size) // share if share else False
            if len(prefix) == depth and n > 1 and (
                    (cut_inside and size > tolerance * share) or n > max(1, max_share * total_rows)):
                heavy.append(prefix)
            below += size
        if not heavy:
            break
        refined[depth] = heavy
        depth += DIGITS
        again = set(heavy)
        bins = sorted([b for b in bins if b[0] not in again] + _histogram(rows, depth, heavy))
    return bins, refined


def place_bins(bins: list[tuple[str, int, int]], shards: int) -> list[tuple[str, int, int]]:
    """(prefix, shard, first slot) of each bin; a bin goes where its middle byte falls."""
    total = sum(size for _, _, size in bins)
    placed, below, slots = [], 0, [0] * shards
    for prefix, n, size in bins:
        shard = min(shards - 1, int((below + size / 2) * shards / total)) if total else 0
        placed.append((prefix, shard, slots[shard]))
        slots[shard] += n
        below += size
    return placed


def shard_by_bytes(df: DataFrame, size: str, group: str, identity: str, shards: int = 16,
                   tolerance: float = 0.005, max_share: float = 0.002) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``size`` names a column of bytes per row. Shards differ from an equal share by
    about ``tolerance`` of it, or by half of one row where single rows are heavier.
    Rows equal in ``group`` are neighbours and share a shard unless the group is
    heavier than the tolerance and a boundary falls inside it. ``identity`` orders
    rows within a group, so that placement is stable; rows equal in both (repeated
    rows) are told apart by their position. Null keys form groups of their own and
    a null size counts as 0. Columns of ``df`` called ``shard`` or ``slot`` are
    replaced; all others may have any name. An empty input gives an empty result.

    The input columns are written once to the shared checkpoint folder, so pass
    only the columns that shall move.
    """
    rows = cut_lineage(df.select(
        F.struct("*").dropFields("shard", "slot").alias("_row"),
        _row_key(df[group], df[identity]).alias("_key"),
        F.coalesce(df[size].cast("long"), F.lit(0).cast("long")).alias("_size"),
    ))
    bins, refined = find_bins(rows, shards, tolerance, max_share)
    prefix = F.substring("_key", 1, DIGITS * (len(refined) + 1))
    for depth in sorted(refined, reverse=True):
        shorter = F.substring("_key", 1, depth)
        prefix = F.when(shorter.isin(refined[depth]), prefix).otherwise(shorter)
    places = small_table(df.sparkSession, place_bins(bins, shards), "_bin string, shard int, _first bigint")
    order = Window.partitionBy("_bin").orderBy("_key")
    return (
        rows.withColumn("_bin", prefix)
        .join(F.broadcast(places), "_bin")
        .withColumn("slot", F.col("_first") + F.row_number().over(order) - 1)
        .select("_row.*", "shard", "slot")
    )
