"""Search for many patterns at once, at a cost for each text that hardly grows with their number.

Nearly all company patterns are words, so a match holds one of few known texts. One regular
expression, a tree of these texts by their letters, finds where any of them begins; only the
patterns they belong to are then searched for.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that can make a pattern match without the words written in it.
OPERATORS = re.compile(r"[\\\[\](){}*+?^$]")
# More letters of a text hardly tell more.
LONGEST = 24


def fold_case(col: Column) -> Column:
    """Text in which all letters that a case-insensitive search takes for equal are the same.

    Some others become the same too ('ß' and 'ss'). The replacement between both steps also
    keeps them apart: Spark would leave out the first of two case conversions in a row.
    """
    return F.upper(F.replace(F.lower(F.replace(col, F.lit("İ"), F.lit("i"))), F.lit("ς"), F.lit("σ")))


def needles(pattern: str | None) -> tuple[str, ...]:
    """Texts of which each match of a folded pattern holds one; none if the pattern is not made of words, '.' and '|'."""
    if pattern is None or OPERATORS.search(pattern):
        return ()
    longest = [max(part.split("."), key=len)[:LONGEST] for part in pattern.split("|")]
    return tuple(longest) if all(longest) else ()


def longest_of(words: Iterable[str]) -> str:
    """A regular expression for the longest of ``words`` at a place, which tries each letter once."""
    tree: dict = {}
    for word in words:
        node = tree
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = {}

    def render(node: dict) -> str:
        options = [re.escape(letter) + render(rest) for letter, rest in sorted(node.items()) if letter]
        options += [""] if "" in node else []
        return options[0] if len(options) == 1 else f"(?:{'|'.join(options)})"

    return render(tree)


def matching(text: Column, patterns: dict[str, tuple[list[str], tuple[str, ...]]], before: str = "") -> Column:
    """The names of all ``patterns`` that match somewhere in ``text``, in no order.

    ``patterns`` gives the names and the needles of each pattern. ``before`` is a condition on
    what stands before a needle.
    """
    owners = defaultdict(list)
    for pattern, (names, words) in patterns.items():
        for word in set(words):
            owners[word].append({"pattern": pattern, "names": names})
    # The shorter needles with which a found one begins are found with it. Buckets may mix needles: the patterns decide.
    buckets: list[list[dict]] = [[] for _ in owners]
    for word in owners:
        bucket = buckets[zlib.crc32(word.encode()) % len(buckets)]
        bucket += [owner for end in range(1, len(word) + 1) for owner in owners.get(word[:end], ()) if owner not in bucket]
    table = F.from_json(F.lit(json.dumps(buckets)), "array<array<struct<pattern string, names array<string>>>>")
    found = F.array_distinct(F.regexp_extract_all(fold_case(text), F.lit(f"{before}(?=({longest_of(owners)}))"), F.lit(1)))
    able = F.array_distinct(F.flatten(F.transform(
        found, lambda word: F.element_at(table, (F.crc32(word) % len(buckets) + 1).cast("int")))))
    return F.flatten(F.transform(F.filter(able, lambda p: F.rlike(text, p["pattern"])), lambda p: p["names"]))
