"""The search for many patterns at once. Companies and texts are made up for the tests."""

from pyspark.sql import functions as F

from tickpress.functions.dimensions import matchable_companies
from tickpress.functions.text import mention_regex, mentioned_symbols

PATTERNS = ["Orbi", "Orbital Lines", "Orbital|Li", "Sun & Co.", "Straße", "ΟΔΟΣ", "İstanbul|ſolar", "a", "x+y", "(?-i)Case", "b.c", ".", "n|", "-1|#",
            "orbi", "Kelvin Energy Transmission Holdings", "\\QOrbi\\E"]
TEXTS = ["an ORBITAL lines orbit", "sun & cox", "STRASSE, STRAẞE", "οδος οδοσ", "istanbul ISTANBUL ıstanbul SOLAR", "xxy b\nc b|c", "case", "Case -1",
         "Kelvin energy transmission holdings", "Kelvin Energy Transmission Hold", "", None, "😀#orbi", "n"]


def companies(spark, patterns):
    return matchable_companies(spark.createDataFrame(
        [(f"S{i:04d}", "x", p) for i, p in enumerate(patterns)], "symbol string, alias string, pattern string"))


def test_equals_a_search_for_each_pattern(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    single = [F.when((F.col("t") != "") & F.col("t").rlike(mention_regex(p)), F.lit(f"S{i:04d}")) for i, p in enumerate(PATTERNS)]
    rows = texts.select("t", mentioned_symbols(F.col("t"), companies(spark, PATTERNS)).alias("got"), F.array_compact(F.array(*single)).alias("want"))
    for r in rows.collect():
        assert r.got == r.want, r.t


def test_work_does_not_grow_with_the_number_of_companies(spark):
    def searches(count):
        found = spark.range(1).select(mentioned_symbols(F.col("id").cast("string"), companies(spark, [f"name {i}" for i in range(count)])))
        return found._jdf.queryExecution().analyzed().toString().upper().count("RLIKE")

    assert searches(300) == searches(3)
