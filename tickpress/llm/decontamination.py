"""Benchmark decontamination by spaced seeds.

A document leaks a benchmark item if it repeats a passage of it, also with some
words replaced. Candidates come from spaced seeds: hashes of the words under a fixed
mask that skips some positions, so that a replaced word spoils only the seeds that
look at it. Around each shared seed both texts are laid side by side and compared
word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress.llm.frames import broadcast_up_to, own_columns
from tickpress.session import cut_lineage

# A passage of this many words counts as leaked ...
PASSAGE = 13
# ... if at least this share of them stand at the same places.
SIMILARITY = 0.8
# 1: the word counts, 0: it may differ. Any two replaced words in a passage leave at
# least one place where the first mask fits unspoiled, so no such passage is missed.
# Items of 8 to 12 words have fewer places and need all masks for the same.
MASKS = ("11010011", "110111", "110001011")
# Items with fewer words are found by exact copies only: one other word makes another question.
LEAST_WORDS = 8
# Items with even fewer are names and phrases that any text may mention; only a document that
# says nothing else is a copy.
LEAST_QUOTED = 5
# Seeds of all items, or ids of candidate documents, that are broadcast at most: tens of MB.
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case words (letters and digits) of a text; an empty text has one empty word."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def masks_for(words: int) -> tuple[str, ...]:
    """Masks that find every leak of an item with so many words."""
    if words < LEAST_WORDS:
        return ("1" * words,)
    return MASKS if words < PASSAGE else MASKS[:1]


def seeds(texts: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """``id``, ``seed`` and its position ``at`` for every place where a mask fits a text's ``words``.

    Masks end with 1. Where only shorter masks fit, the others have a null seed.
    """
    places = sorted({i for mask in masks for i, bit in enumerate(mask) if bit == "1"})
    fits = F.greatest(F.size("hashes") - (min(map(len, masks)) - 1), F.lit(0))
    hashed = texts.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    under = F.arrays_zip(*[F.slice("hashes", i + 1, fits).alias(f"w{i}") for i in places])
    placed = hashed.select("id", F.posexplode(under).alias("at", "under"))

    def seed(mask: str) -> Column:
        words = [F.col("under")[f"w{i}"] for i, bit in enumerate(mask) if bit == "1"]
        return F.when(words[-1].isNotNull(), F.xxhash64(F.lit(mask), *words))

    found = seed(masks[0]) if len(masks) == 1 else F.explode(F.array(*map(seed, masks)))
    return placed.select("id", "at", found.alias("seed"))


def _best_passage(doc: Column, item: Column, shift: Column) -> Column:
    """Most words in place within one passage when the item starts at word ``shift`` of the document."""
    same = F.transform(item, lambda w, i: (F.get(doc, i + shift) == w).cast("int"))
    length = F.least(F.size(item), F.lit(PASSAGE))
    sums = F.transform(
        F.sequence(F.lit(0), F.size(item) - length),
        lambda start: F.aggregate(F.slice(same, start + 1, length), F.lit(0), lambda n, x: n + F.coalesce(x, F.lit(0))))
    return F.array_max(sums) / length


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it leaks: ``doc_id``, ``item_id``, ``similarity``.

    ``similarity`` is the largest share of words in place over all passages of 13 words
    (the whole item, if shorter), 0.8 or more. Items with fewer than 8 words must occur
    unchanged, and those with fewer than 5 must be the whole document: texts that merely
    mention them don't leak. Null and empty texts are never reported. Repeated rows give
    one result. Case and punctuation don't matter.
    """
    texts = own_columns(docs, id=doc_id, text=text)
    listed = cut_lineage(own_columns(benchmark, id=item_id, text=item_text).select(
        "id", words_of(F.col("text")).alias("words")).where(F.get("words", F.lit(0)) != "").distinct())
    brief = listed.where(F.size("words") < LEAST_QUOTED)
    items = listed.where(F.size("words") >= LEAST_QUOTED)
    length = F.least(F.size("words"), F.lit(PASSAGE))
    lengths = [row[0] for row in items.select(length).distinct().collect()] or [PASSAGE]
    groups: dict[tuple[str, ...], list[int]] = {}
    for n in sorted(lengths):
        groups.setdefault(masks_for(n), []).append(n)
    known = cut_lineage(reduce(DataFrame.unionByName, [
        seeds(items.where(length.isin(group)), masks) for masks, group in groups.items()]
    ).where("seed is not null").select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "seed"))
    masks = tuple(dict.fromkeys(mask for group in groups for mask in group))
    shared = seeds(texts.select("id", words_of(F.col("text")).alias("words")), masks).join(
        broadcast_up_to(known, BROADCAST_ROWS), "seed")
    hits = cut_lineage(shared.select(
        F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    ids = cut_lineage(hits.select("doc_id").distinct())
    candidates = texts.join(broadcast_up_to(ids, BROADCAST_ROWS), texts["id"].eqNullSafe(ids["doc_id"]), "left_semi")
    candidates = cut_lineage(candidates.select("id", words_of(F.col("text")).alias("words")))
    aligned = (
        hits.join(candidates.withColumnRenamed("words", "doc_words"), hits["doc_id"].eqNullSafe(candidates["id"])).drop("id")
        .join(items.withColumnRenamed("words", "item_words"), F.col("item_id").eqNullSafe(F.col("id")))
    )
    found = (
        aligned.select("doc_id", "item_id",
                       _best_passage(F.col("doc_words"), F.col("item_words"), F.col("shift")).alias("similarity"))
        .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
    )
    if brief.isEmpty():
        return found
    whole = texts.select(F.col("id").alias("doc_id"), words_of(F.col("text")).alias("words")).where(
        F.size("words") < LEAST_QUOTED).join(brief.withColumnRenamed("id", "item_id"), "words")
    return found.unionByName(whole.select("doc_id", "item_id", F.lit(1.0).alias("similarity")).distinct())
