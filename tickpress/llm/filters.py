"""How filters overlap: what each one removes in every order in which they can be applied.

A set of filters already applied is a state of the subset lattice, and applying one more
is an edge. Documents are counted once, by the filters that they fail; each edge's removals
follow from these few counts. Counting the orders that reach an edge and those that leave it
gives its weight in a filter's Shapley value, and every order reads its steps from the same edges.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpress.llm.frames import own_columns

WORD = r"[^\x20\x09-\x0D]+"


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """Every (state, next filter, number of orders that take this edge); states are bit sets."""
    full = (1 << filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    edges = [(state, f) for state in range(full + 1) for f in range(filters) if not state >> f & 1]
    for state, f in edges:
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return [(state, f, reaching[state] * leaving[state | 1 << f]) for state, f in edges]


def _constant(rows: list[dict], schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")


def audit_orders(counts: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step.

    ``counts`` has, per ``part`` and set of failed filters (``failed``, bit i for filter i),
    the number of documents ``docs``, and of ``good`` and ``toxic`` ones among them. ``names``
    has a letter for each filter; eight filters already have 40,320 orders.
    """
    edges = lattice_edges(len(names))
    place = {(state, f): i for i, (state, f, _) in enumerate(edges)}
    steps = []
    for order in permutations(range(len(names))):
        state = 0
        for step, f in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[i] for i in order), "step": step, "edge": place[state, f]})
            state |= 1 << f

    def total(test, what: str = "docs") -> Column:
        return F.aggregate(F.filter("found", test), F.lit(0).cast("long"), lambda n, s: n + s[what])

    def measure(edge: Column) -> Column:
        def fails(s):
            return s["failed"].bitwiseAND(edge["bit"]) != 0

        def gone(s):
            return s["failed"].bitwiseAND(edge["state"]) != 0

        def removed(s):
            return fails(s) & ~gone(s)

        return F.struct(
            edge["bit"].alias("bit"), edge["orders"].alias("orders"),
            total(lambda s: ~gone(s) & ~fails(s)).alias("kept"), total(removed).alias("removed"),
            total(lambda s: fails(s) & gone(s)).alias("redundant"),
            total(lambda s: s["failed"] == edge["bit"]).alias("unique_fails"),
            total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost"))

    constant = _constant([{"state": s, "bit": 1 << f, "orders": n} for s, f, n in edges], "state int, bit int, orders long")
    measured = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("found")).select(
        "part", F.transform(constant, measure).alias("edges"))
    taken = measured.select("part", "edges", F.inline(_constant(steps, "filter_order string, step int, edge int"))).select(
        "*", F.col("edges")[F.col("edge")].alias("at"))
    return taken.select(
        "part", "filter_order", "step",
        *[F.col("at")[c].alias(c) for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")],
        F.aggregate(F.filter("edges", lambda e: e["bit"] == F.col("at")["bit"]), F.lit(0).cast("long"),
                    lambda n, e: n + e["removed"] * e["orders"]).alias("shapley"))


def _judged(docs: DataFrame) -> DataFrame:
    """Each document's text digest and the filters on its own text that it fails, as bits 0 to 3."""
    split = docs.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    words, distinct = F.size("words").cast("long"), F.size(F.array_distinct("words"))
    fails = [
        words < 200,
        100 * distinct < 50 * words,
        100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 3 * F.length("text").cast("long"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    bits = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(fails)), F.lit(0))
    return split.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), bits.alias("failed"))


def _with_copies(rows: DataFrame, bit: int) -> DataFrame:
    """Document counts with ``bit`` set for those whose text a smaller ``doc_id`` has too.

    Rows are counted per document first and per text afterwards, so a text that very many
    documents share is spread over the tasks that counted them.
    """
    once = rows.groupBy("doc_id", "digest", "part", "failed", "good", "toxic").count()
    texts = once.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.sum("count").alias("docs"), F.min("doc_id").alias("first"), F.min_by("count", "doc_id").alias("firsts"))
    least = F.min("first").over(Window.partitionBy("digest"))
    original = texts.withColumn("least", least).withColumn(
        "kept", F.when(F.col("least").isNull(), F.col("docs"))
        .when(F.col("first") == F.col("least"), F.col("firsts")).otherwise(0))
    return original.select("part", "good", "toxic", F.inline(F.array(
        F.struct("failed", F.col("kept").alias("docs")),
        F.struct((F.col("failed") + bit).alias("failed"), (F.col("docs") - F.col("kept")).alias("docs")))))


def audit_filters(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  part: str = "lang") -> DataFrame:
    """What five filters remove from ``docs`` in each of their 120 orders, by ``part``.

    A document fails A with less than 200 words, B if less than half of its words are
    distinct, C if over 3 % of its characters are capitals A to Z, D if it holds any of
    ``#$%&*|`` and E if a document with a smaller id has the same text. ``labels`` (doc_id,
    quality, toxic) tells which losses are good or toxic documents.

    A null text is empty, a null part an empty string. A document without an id comes after
    all others with its text; if none of them has an id, each counts as the first. Rows with
    one id are copies of each other only through a smaller id. Several labels of one document
    count if any says 1. An empty table gives no rows.
    """
    rows = own_columns(docs, doc_id=doc_id, text=text, part=part).fillna("", ["text", "part"])
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = _judged(rows).join(known, F.col("doc_id") == F.col("labelled"), "left").fillna(False, ["good", "toxic"])
    counts = _with_copies(judged, 1 << 4).groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"), F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"))
    return audit_orders(counts, "ABCDE")
