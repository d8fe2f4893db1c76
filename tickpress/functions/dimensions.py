"""Small dimension tables turned into driver-side constants.

The company list and the sentiment lexicon are dimensions: their size follows
the number of listed companies or of words in a language, not the fact tables, so
they fit the driver at any scale. They become literal expressions that every
executor evaluates in place (the same effect as a broadcast).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress.functions.search import fold_case, needles


@dataclass(frozen=True)
class Company:
    """A company; each match of its pattern holds one of the ``needles``, if there are any."""

    symbol: str
    alias: str | None
    pattern: str | None
    valid: bool
    needles: tuple[str, ...] = ()


def company_rows(companies: DataFrame) -> list[Company]:
    """Companies with a flag telling whether the JVM regex engine accepts the pattern."""
    checked = companies.select(
        "symbol",
        "alias",
        "pattern",
        F.expr("try_reflect('java.util.regex.Pattern', 'compile', pattern) IS NOT NULL").alias("valid"),
        fold_case(F.col("pattern")).alias("folded"),
    )
    rows = checked.collect()
    return sorted(
        (Company(r["symbol"], r["alias"], r["pattern"], bool(r["valid"]), needles(r["folded"])) for r in rows),
        key=lambda c: (c.symbol is None, c.symbol or ""),
    )


def matchable_companies(companies: DataFrame) -> list[Company]:
    """Companies whose mention can be searched: alias and valid pattern present."""
    return [
        c for c in company_rows(companies)
        if c.symbol is not None and c.alias is not None and c.pattern is not None and c.valid
    ]


@dataclass(frozen=True)
class Lexicon:
    polarity: dict[str, float]
    modifiers: dict[str, float]

    @property
    def words(self) -> set[str]:
        return set(self.polarity) | set(self.modifiers)


NEGATOR_FACTOR = -0.5


def lexicon_from_rows(rows) -> Lexicon:
    polarity: dict[str, float] = {}
    modifiers: dict[str, float] = {}
    for r in rows:
        word, kind, weight = r["word"], r["kind"], r["weight"]
        if word is None or kind is None:
            continue
        if kind == "polarity" and weight is not None:
            polarity[word] = float(weight)
        elif kind == "intensifier" and weight is not None:
            modifiers[word] = float(weight)
        elif kind == "negator":
            modifiers[word] = NEGATOR_FACTOR
    return Lexicon(polarity, modifiers)


def load_lexicon(lexicon: DataFrame) -> Lexicon:
    return lexicon_from_rows(lexicon.select("word", "kind", "weight").collect())


def lookup(values: dict[str, float], key: Column) -> Column:
    """The value of ``key``, or null. Membership is a hashed set test, so misses cost little."""
    if not values:
        return F.lit(None).cast("double")
    table = F.from_json(F.lit(json.dumps(values)), "map<string,double>")
    return F.when(key.isin(sorted(values)), F.try_element_at(table, key))
