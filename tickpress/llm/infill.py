"""Fill-in-middle examples: a document's lines cut in three, with the middle moved to the end.

One match of a pattern made for the row does the cut: it counts off the lines of the prefix
and of the middle with possessive quantifiers, which never go back, so that a text of any
length is read once and no stack grows with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress.llm.frames import own_columns

LINE = r"[^\n]*+\n|[^\n]++"
# What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


def _any_mark(marks: tuple[str, str, str]) -> str:
    return "|".join(rf"\Q{mark}\E" for mark in marks)


def _drawn(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def move_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7, rate: int = 100,
                suffix_first: int = 50, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One row per document: ``doc_id``, its number of lines ``n``, ``form`` and ``output``.

    Of 100 documents about ``rate`` are cut, and of these about ``suffix_first`` take the form
    ``spm`` (suffix, prefix, middle) and the others ``psm``. The rest are ``plain``: their
    output is the text, as it is for empty texts and for texts that hold one of the marks.
    Cuts fall between lines and depend on ``seed`` and ``doc_id`` only; any part may be empty.

    A null text is empty. Documents without an id all draw the same numbers, as do rows that
    share one. An empty table gives no rows.
    """
    if any(mark[i:] and other.startswith(mark[i:]) for mark in marks for other in marks
           for i in range(len(mark)) if (i, other) != (0, mark)):
        raise ValueError("a mark must not end with the start of a mark")
    p, s, m = marks
    first, second, chosen, turned = _drawn(F.col("doc_id"), seed)
    rows = own_columns(docs, doc_id=doc_id, text=text).fillna("", ["text"]).withColumn(
        "n", F.regexp_count("text", F.lit(LINE)).cast("long"))
    plain = (F.col("text") == "") | F.col("text").rlike(_any_mark(marks)) | (chosen % 100 >= rate)
    cut = rows.select(
        "doc_id", "text", "n",
        F.when(plain, "plain").when(turned % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        (first % (F.col("n") + 1)).alias("x"), (second % (F.col("n") + 1)).alias("y"))
    before, within = F.least("x", "y"), F.abs(F.col("x") - F.col("y"))
    pattern = F.concat(F.lit(rf"(?s)\A((?:{LINE}){{"), before, F.lit(rf"}}+)((?:{LINE}){{"), within, F.lit(r"}+)(.*+)\z"))
    p, s, m = (mark.replace("\\", "\\\\").replace("$", "\\$") for mark in marks)
    order = F.when(F.col("form") == "psm", f"{p}$1{s}$3{m}$2").otherwise(f"{s}$3{p}$1{m}$2")
    return cut.select("doc_id", "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.regexp_replace("text", pattern, order)).alias("output"))


def parts(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """Prefix, middle and suffix of an output, in the order of the text; null if it is plain."""
    found = F.split(output, _any_mark(marks), -1)
    return F.when(form == "psm", F.array(found[1], found[3], found[2])).when(
        form == "spm", F.array(found[2], found[3], found[1]))


def restore(output: Column, parts: Column) -> Column:
    """The text that an output was made from, with its ``parts``."""
    return F.coalesce(F.array_join(parts, ""), output)
