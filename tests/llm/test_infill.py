import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tickpress.llm.infill import move_middle, parts, restore

SCHEMA = "doc_id long, text string, n string, form int"
TEXTS = ["", None, "\n", "\n\n\n", "one line", "one\ntwo\n", "one\ntwo", "a\r\nb\x85c\u2028d\n\ne", "é\n😀\n$1 \\2\n", "x<P>y\nz", "<S>", "<M\n>",
         "< P>\n<P\n", "<\n<\n<", "line\n" * 300_000 + "end", "very long " * 200_000, " \n \n"]


def expected(doc_id, text, rate=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if text == "" or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", text, None
    if h[3] % 100 < suffix_first:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", [prefix, middle, suffix]
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", [prefix, middle, suffix]


@pytest.mark.parametrize("rate, suffix_first", [(100, 50), (60, 0)])
def test_equals_cutting_a_list_of_lines(spark, rate, suffix_first):
    texts = [(i, text) for i, text in enumerate(TEXTS * 4)] + [(None, "a\nb\nc"), (3, "a\nb\nc"), (3, "a\nb\nc"), (-5, "a\nb")]
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], SCHEMA).repartition(8)
    moved = move_middle(docs, rate=rate, suffix_first=suffix_first).withColumn("parts", parts(F.col("output"), F.col("form")))
    found = moved.withColumn("restored", restore(F.col("output"), F.col("parts"))).collect()

    def key(row):
        return repr(row[0]), *map(str, row[1:])

    got = sorted([(r.doc_id, r.n, r.form, r.output, r.parts, r.restored) for r in found], key=key)
    assert got == sorted([(i, *expected(i, text, rate, suffix_first), text or "") for i, text in texts], key=key)


def test_other_marks_and_empty_table(spark):
    marks = ("<|fim$1|>", "<|fim\\s|>", "(m)")
    docs = spark.createDataFrame([(i, "a\nb.\nc", "", 0) for i in range(20)], SCHEMA)
    moved = move_middle(docs, marks=marks)
    back = moved.select(restore(F.col("output"), parts(F.col("output"), F.col("form"), marks)).alias("text"), "output")
    assert {r.text for r in back.collect()} == {"a\nb.\nc"}
    assert all(mark in r.output for r in back.collect() for mark in marks)
    assert move_middle(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        move_middle(docs, marks=("<P>", ">S", "<M>"))
