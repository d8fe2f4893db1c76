"""Column expressions for news text: HTML cleaning, tokens, sentiment, mentions.

Everything except HTML character-reference decoding is a built-in expression
that runs inside whole-stage code generation. Decoding follows the HTML5
standard's table of more than two thousand named references, which the Python
standard library carries, so it runs as an Arrow-batched pandas UDF; rows
without an ``&`` skip the Python call.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickpress.functions.dimensions import Company, Lexicon, lookup
from tickpress.functions.search import matching

# A tag: '<', one or more characters other than '>', then '>'.
TAG_PATTERN = r"<[^>]+>"
# A token: a maximal run of Unicode letters.
LETTER_RUN = r"(\p{L}+)"


def _reference_decoder():
    """An Arrow-batched decoder, built as a closure so executors receive it by value."""

    def decode(text: pd.Series) -> pd.Series:
        return text.map(lambda s: html.unescape(s) if isinstance(s, str) and "&" in s else s)

    return pandas_udf(decode, "string")


# The references decoded by the JVM-only mode, as (reference, character);
# '&amp;' comes last so that '&amp;lt;' becomes '&lt;' and not '<'.
COMMON_REFERENCES = [
    ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"), ("&nbsp;", "\u00a0"),
    ("&amp;", "&"),
]


def decode_common_references(col: Column) -> Column:
    """Decode only the common references with built-in string replacement (no Python)."""
    out = col
    for ref, char in COMMON_REFERENCES:
        out = F.replace(out, F.lit(ref), F.lit(char))
    return out


def decode_references(col: Column, entities: str = "html5") -> Column:
    """Decode character references once; null stays null.

    ``html5`` follows the full HTML5 table (named and numeric references);
    ``common`` handles the references listed in ``COMMON_REFERENCES`` inside
    the JVM, for feeds known to use only those.
    """
    if entities == "common":
        return decode_common_references(col)
    return F.when(col.contains("&"), _reference_decoder()(col)).otherwise(col)


def strip_tags(col: Column) -> Column:
    return F.regexp_replace(col, F.lit(TAG_PATTERN), F.lit(""))


def clean_html(col: Column, entities: str = "html5") -> Column:
    """Decode references, then delete tags. No trimming or space folding."""
    return strip_tags(decode_references(col, entities))


def letter_tokens(col: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters, in order."""
    return F.regexp_extract_all(F.lower(col), F.lit(LETTER_RUN), 1)


def sentiment_from_tokens(tokens: Column, lexicon: Lexicon) -> Column:
    """Mean of clamped lexicon hits, each modified by the token just before it.

    A hit is a token found among polarity words. An intensifier or negator
    directly before it multiplies it; only one preceding token counts. No hit
    gives 0.0, null tokens give null. One left fold walks the tokens, carrying
    the previous token, the running sum and the hit count, so the token array
    is produced once per row.
    """
    start = F.struct(
        F.lit(None).cast("string").alias("prev"), F.lit(0.0).alias("s"), F.lit(0).alias("n")
    )

    def step(acc, tok):
        w = lookup(lexicon.polarity, tok)
        factor = F.coalesce(lookup(lexicon.modifiers, acc["prev"]), F.lit(1.0))
        # greatest/least skip nulls, so the clamp applies to hits only.
        hit = F.when(w.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), w * factor)))
        return F.struct(
            tok.alias("prev"),
            (acc["s"] + F.coalesce(hit, F.lit(0.0))).alias("s"),
            (acc["n"] + F.when(w.isNotNull(), 1).otherwise(0)).alias("n"),
        )

    def finish(acc):
        return F.when(acc["n"] == 0, F.lit(0.0)).otherwise(acc["s"] / acc["n"])

    return F.aggregate(tokens, start, step, finish)


def sentiment(col: Column, lexicon: Lexicon) -> Column:
    """Polarity in [-1, 1] of already cleaned text."""
    return sentiment_from_tokens(letter_tokens(col), lexicon)


def mention_regex(pattern: str) -> str:
    """The company pattern as written, searched case-insensitively (simple Unicode folding)."""
    return "(?iu)" + pattern


MENTION_CHUNK = 256


def mentioned_symbols(col: Column, companies: list[Company], chunk: int = MENTION_CHUNK, before: str = "") -> Column:
    """Ascending list of symbols whose pattern matches somewhere in ``col``.

    Unanchored search, so a short stem also matches inside longer words. Null
    or empty text mentions nothing. Patterns with known needles are searched
    together, and only where ``before`` holds before a needle. The others are
    searched one by one, in chunks that bound each expression's size.
    """
    searchable = F.coalesce(col, F.lit(""))
    together: dict[str, tuple[list[str], tuple[str, ...]]] = {}
    for c in companies:
        if c.needles:
            together.setdefault(mention_regex(c.pattern), ([], c.needles))[0].append(c.symbol)
    single = [c for c in companies if not c.needles]
    parts = [
        F.array_compact(F.array(*[
            F.when(searchable.rlike(mention_regex(c.pattern)), F.lit(c.symbol)) for c in single[i:i + chunk]
        ]))
        for i in range(0, len(single), chunk)
    ]
    if together:
        parts.append(matching(searchable, together, before))
    if not parts:
        return F.array().cast("array<string>")
    found = F.array_sort(F.array_distinct(F.concat(*parts)))
    return F.when((col.isNull()) | (col == ""), F.array().cast("array<string>")).otherwise(found)
