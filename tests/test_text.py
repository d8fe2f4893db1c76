import pytest
from pyspark.sql import functions as F

from tickpress.functions.dimensions import lexicon_from_rows, matchable_companies
from tickpress.functions.text import clean_html, mentioned_symbols, sentiment

# Weights for hand-written scoring cases.
LEXICON_ROWS = [
    {"word": "good", "kind": "polarity", "weight": 0.5},
    {"word": "great", "kind": "polarity", "weight": 0.75},
    {"word": "bad", "kind": "polarity", "weight": -0.5},
    {"word": "very", "kind": "intensifier", "weight": 1.5},
    {"word": "not", "kind": "negator", "weight": -0.5},
]


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("<p>A &amp; B</p>", "A & B"),
        ("1 &lt; 2 and 3 &gt; 2", "1  2"),
        ("<p>a</p><p>b</p>", "ab"),
        ("&amp;lt;b&amp;gt;", "&lt;b&gt;"),
        ("<script>var a</script>x", "var ax"),
        ("a<>b", "a<>b"),
        ("caf&eacute; &#39;x&#39; &nbsp;", "café 'x'  "),
        ("", ""),
        (None, None),
    ],
)
def test_clean_html(spark, raw, expected):
    out = _one_col(spark, [raw]).select(clean_html(F.col("t")).alias("c")).first()["c"]
    assert out == expected


def test_sentiment_cases(spark):
    lex = lexicon_from_rows(LEXICON_ROWS)
    cases = {"very good": 0.75, "not good": -0.25, "great but bad": 0.125, "flat": 0.0, "Good!": 0.5,
             "very very good": 0.75, "good very": 0.5, "not": 0.0, "": 0.0}
    df = _one_col(spark, list(cases) + [None]).select("t", sentiment(F.col("t"), lex).alias("s"))
    got = {r["t"]: r["s"] for r in df.collect()}
    for text, want in cases.items():
        assert got[text] == pytest.approx(want), text
    assert got[None] is None


def test_sentiment_is_clamped(spark):
    lex = lexicon_from_rows([{"word": "great", "kind": "polarity", "weight": 0.9},
                             {"word": "extremely", "kind": "intensifier", "weight": 1.8}])
    got = _one_col(spark, ["extremely great"]).select(sentiment(F.col("t"), lex).alias("s")).first()["s"]
    assert got == 1.0


def test_large_lexicon_scores_the_same(spark):
    many = LEXICON_ROWS + [{"word": f"filler{chr(97 + i % 26)}{'x' * (i // 26)}", "kind": "polarity", "weight": 0.1}
                           for i in range(5000)]
    texts = _one_col(spark, ["very good", "not good", "great but bad", "flat", None, "no words here"])
    small, large = ([r["s"] for r in texts.select(sentiment(F.col("t"), lexicon_from_rows(rows)).alias("s")).collect()]
                    for rows in (LEXICON_ROWS, many))
    assert small == large


def test_mentions_unanchored_case_insensitive(spark):
    comps = spark.createDataFrame(
        [("ORB", "ORB", "Orbi|Orbital Lines"), ("BDZK", "BDZK", "Suntar & Co."), ("X", None, "Anything"),
         ("Y", "Y", None), ("IJKQ.EU", "IJKQ_EU", "Brénrhe"), ("SS", "SS", "Straße"), ("BAD", "BAD", "a(")],
        "symbol string, alias string, pattern string",
    )
    rows = matchable_companies(comps)
    assert [c.symbol for c in rows] == ["BDZK", "IJKQ.EU", "ORB", "SS"]
    texts = ["the orbit of SUNTAR & CO. today", "BRÉNRHE said", "strasse", "STRASSE or straße", None, "",
             "anything goes"]
    df = _one_col(spark, texts).select("t", mentioned_symbols(F.col("t"), rows).alias("m"))
    got = {r["t"]: r["m"] for r in df.collect()}
    assert got["the orbit of SUNTAR & CO. today"] == ["BDZK", "ORB"]
    assert got["BRÉNRHE said"] == ["IJKQ.EU"]
    assert got["strasse"] == []
    assert got["STRASSE or straße"] == ["SS"]
    assert got[None] == [] and got[""] == []
    assert got["anything goes"] == []


def test_common_mode_matches_html5_on_common_references(spark):
    texts = ["<p>A &amp; B</p>", "1 &lt; 2 and 3 &gt; 2", "&amp;lt;b&amp;gt;", "it&#39;s &quot;x&quot;&nbsp;y", None]
    df = _one_col(spark, texts).select(
        clean_html(F.col("t")).alias("full"), clean_html(F.col("t"), "common").alias("common"))
    for r in df.collect():
        assert r["full"] == r["common"]


def test_mention_chunks_keep_order(spark):
    from tickpress.functions.dimensions import Company

    comps = [Company(f"S{i:02d}", f"S{i:02d}", f"w{i:02d}x", True) for i in range(12)]
    df = _one_col(spark, ["w11x w03x w07x", "none", None])
    one = [r["m"] for r in df.select(mentioned_symbols(F.col("t"), comps).alias("m")).collect()]
    chunked = [r["m"] for r in df.select(mentioned_symbols(F.col("t"), comps, chunk=5).alias("m")).collect()]
    assert one == chunked == [["S03", "S07", "S11"], [], []]
