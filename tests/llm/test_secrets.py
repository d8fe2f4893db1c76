"""All credentials here are made up for the tests."""

import random
import string

from pyspark.sql import functions as F

from tickpress.llm.secrets import find_spans, mask_secrets, scan_secrets

SCHEMA = "doc_id long, text string, source string, hash string"
LIVE, COPIED = "Zx9kQ2mLp7RtY4vBn8Wc", "Ab1Cd2Ef3Gh4Ij5Kl6Mn"


def test_patterns():
    def kinds(text):
        return [(text[a:b], kind) for a, b, kind, _ in find_spans(text)]

    assert kinds('API_KEY: "abcd1234"') == [('API_KEY: "abcd1234', "assign")]
    assert kinds("token=secret=abc token = x") == [("token=secret=abc", "assign")]
    assert kinds("password=short") == []
    assert kinds("AKIA" + "B" * 11) == [] and kinds("AKIA" + "B" * 12) == [("AKIA" + "B" * 12, "access")]
    assert kinds("f" * 31) == [] and kinds("g" + "0f" * 16 + "g") == [("0f" * 16, "hex")]
    assert kinds("tokeN=ſecret1") == []  # a long s is not an s


def test_only_random_strings_are_candidates():
    plain = ["https://example.com/Articles/2024/some-long-title", "https://example.com/v/" + LIVE, "AbstractFactoryBean2Builder3Impl",
             "data:image/png;base64," + LIVE * 3, "Articles/2024/Some-Long-Title-42", "a" * 30 + "B1", "MainNavigation2Column3Wide", "x" * 10**6]
    assert [list(find_spans(text)) for text in plain] == [[]] * len(plain)
    rng = random.Random(1)
    drawn = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 60))) for _ in range(500)]
    assert sum(bool(list(find_spans(f"use {text}."))) for text in drawn) > 480


def test_spans_equal_a_plain_scan():
    rng = random.Random(2)
    words = ["password", "PassWD", "api_key", "token", "=", ":", " ", '"', "'", "AKIA", "B2" * 7, "0f" * 17, "abc", "x.y/z+", "\n", "é", "-_", "ABCDEFGH"]
    for _ in range(3000):
        text = "".join(rng.choices(words, k=12))
        found = {(a, b, kind) for a, b, kind, _ in find_spans(text) if kind != "owned"}
        assert found == set(scanned(text)), text


def scanned(text):
    """The three patterns without regular expressions: at each place, the longest match that begins there."""
    value, capital, small = (set(string.ascii_letters + string.digits + "+/_.=-"), set(string.ascii_uppercase + string.digits), set("0123456789abcdef"))

    def run(start, allowed):
        end = start
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    def assign(at):
        for word in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at:at + len(word)].lower() == word:
                i = at + len(word)
                i = run(i + (text[i:i + 1] in ("'", '"') and i < len(text)), " ")
                if text[i:i + 1] in (":", "=") and i < len(text):
                    i = run(i + 1, " ")
                    i += text[i:i + 1] in ("'", '"') and i < len(text)
                    if run(i, value) > i:
                        return run(i, value), run(i, value) - i >= 8
        return None

    def access(at):
        end = run(at + 4, capital)
        return (end, end - at >= 16) if text[at:at + 4] == "AKIA" and end > at + 4 else None

    def digits(at):
        end = run(at, small)
        return (end, end - at >= 32) if end > at else None

    for kind, match in (("assign", assign), ("access", access), ("hex", digits)):
        at = 0
        while at < len(text):
            found = match(at)
            if found and found[1]:
                yield at, found[0], kind
            at = found[0] if found else at + 1


def test_ownership_tells_live_from_copied(spark):
    rows = [(i, f"see {COPIED} here", f"owner{i}", "x") for i in range(6)]
    rows += [(10, f"use {LIVE} and {LIVE}", "me", "x"), (11, f"password={COPIED}", "me", "x"), (12, None, None, "x"),
             (12, None, None, "x"), (13, "", "me", "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.spans for r in scan_secrets(df).collect()}
    assert len(found) == 10 and all(found[i] == [] for i in (*range(6), 12, 13))
    assert [(s.start, s.end, s.kind, s.copied) for s in found[10]] == [(4, 24, "owned", False), (29, 49, "owned", False)]
    assert [(s.kind, s.copied) for s in found[11]] == [("assign", True)]
    masked = df.join(scan_secrets(df).where("size(spans) > 0"), "doc_id").select(
        "doc_id", mask_secrets(F.col("text"), F.col("spans")).alias("text"))
    assert {r.doc_id: r.text for r in masked.collect()} == {10: "use <secret> and <secret>", 11: "<example>"}


def test_no_rows(spark):
    assert scan_secrets(spark.createDataFrame([], SCHEMA)).collect() == []
