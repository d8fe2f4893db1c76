from collections import defaultdict

from pyspark.sql import functions as F

from tickpress.llm.sharding import _row_key, shard_by_bytes

# Further columns that are called like the operator's own.
EXTRA = ("shard", "_key", "_size", "_first", "_bin", "_row")
SCHEMA = "doc_id long, text string, " + ", ".join(f"{name} string" for name in EXTRA)


def sharded(spark, rows, shards=4, **options):
    df = spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA).withColumn("size", F.length("text") + 1)
    found = shard_by_bytes(df, "size", "text", "doc_id", shards, **options)
    assert sorted(found.columns) == sorted([*df.columns, "slot"])
    rows = found.collect()
    assert all(r[name] == name for r in rows for name in EXTRA[1:])
    return rows


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_bytes_are_near_equal_and_small_groups_stay_together(spark):
    rows = [(i, f"text {i // 2} " * (i % 7 + 1 if i % 2 else i // 2 % 7 + 1)) for i in range(4000)]
    found = sharded(spark, rows)
    check_slots(found)
    sizes = defaultdict(int)
    for r in found:
        sizes[r.shard] += len(r.text) + 1
    assert len(found) == 4000 and set(sizes) == {0, 1, 2, 3}
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 4
    assert sorted(r.doc_id for r in found) == list(range(4000))


def test_one_text_fills_most_of_the_table(spark):
    found = sharded(spark, [(i, "copy" if i % 3 else f"own {i}") for i in range(3000)])
    check_slots(found)
    counts = defaultdict(int)
    for r in found:
        counts[r.shard] += len(r.text) + 1
    assert max(counts.values()) - min(counts.values()) < 0.02 * sum(counts.values()) / 4


def test_nulls_repeated_rows_and_no_rows(spark):
    found = sharded(spark, [(1, None), (1, None), (None, "a"), (None, "a"), (None, "a"), (2, ""), (3, "x" * 5000)])
    check_slots(found)
    assert len(found) == 7
    assert sharded(spark, []) == []


def test_cuts_equal_those_of_a_full_sort(spark):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 700).alias("text"), (F.col("id") * 7919 % 997 + 1).alias("size"))
    key = {r[0]: r[1] for r in df.select("doc_id", _row_key(df["text"], df["doc_id"])).collect()}
    found = sorted(shard_by_bytes(df, "size", "text", "doc_id", 8).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in found] == sorted(key, key=key.get)
    below, share = 0, sum(r["size"] for r in found) / 8
    for r in found:
        # a row lies within its shard's part of all bytes, but for the tolerance and one row
        assert r.shard * share - 0.005 * share - 1000 <= below <= (r.shard + 1) * share + 0.005 * share + 1000
        below += r["size"]


def test_placement_does_not_depend_on_partitions(spark):
    df = spark.range(500).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"), F.lit(3).alias("size"))
    one, many = (sorted(shard_by_bytes(df.repartition(n), "size", "text", "doc_id").collect()) for n in (1, 7))
    assert one == many
