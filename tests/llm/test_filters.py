import re
from itertools import permutations

from tickpress.llm.filters import audit_filters, lattice_edges

SCHEMA = "doc_id long, text string, lang string, digest string, edges int"


def words(n, every=""):
    return " ".join(every or f"w{i}" for i in range(n))


# Texts made up for the test, to fail each filter alone, several at once, or none.
TEXTS = [words(200), words(199), words(200, "same"), words(250) + " #", "ABC" * 9, "", None, " \t\n", words(210) + " É",
         words(100) + " " + words(100, "x"), words(100) + " " + words(101, "x"), "a|b", words(200) + "X" * 40]


def rows():
    found = [(i, text, lang) for i, (text, lang) in enumerate(
        (t, lang) for lang in ("en", "de", None, "") for t in TEXTS)]
    found += [(7, "twice", "en"), (7, "twice", "en"), (7, "twice", "de"), (99, "twice", "de")]
    return found + [(None, "twice", "en"), (None, "nameless", "en"), (None, "nameless", "en")]


def expected(docs, good, toxic):
    def fails(doc_id, text):
        found, text = re.findall(r"[^\x20\x09-\x0D]+", text or ""), text or ""
        earlier = [i for i, t, _ in docs if (t or "") == text and i is not None and (doc_id is None or i < doc_id)]
        return {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                "E": bool(earlier)}

    judged = [(doc_id, lang or "", {f for f, bad in fails(doc_id, text).items() if bad}) for doc_id, text, lang in docs]
    out, shapley = {}, {}
    for part in {lang for _, lang, _ in judged}:
        own = [(i, failed) for i, lang, failed in judged if lang == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i, failed in left if f in failed]
                left = [(i, failed) for i, failed in left if f not in failed]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in failed for _, failed in own) - len(gone),
                    sum(failed == {f} for _, failed in own), sum(i in good for i in gone), sum(i in toxic for i in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_equals_applying_the_filters(spark):
    docs = rows()
    labels = [(i, int(i % 2 == 0), int(i % 3 == 0)) for i in range(0, 60, 1)] + [(7, None, 1), (1, 1, 0), (None, 1, 1)]
    good = {i for i, q, _ in labels if i is not None and q == 1}
    toxic = {i for i, _, t in labels if i is not None and t == 1}
    found = audit_filters(spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA),
                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    got = {tuple(r[:3]): tuple(r[3:]) for r in found}
    assert len(got) == len(found)
    assert got == expected(docs, good, toxic)


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], SCHEMA), labels).collect() == []
    one = audit_filters(spark.createDataFrame([(1, "a", "en", "", 0)], SCHEMA), labels).where("filter_order = 'BACDE'").collect()
    assert [(r.kept, r.removed) for r in sorted(one, key=lambda r: r.step)] == [(1, 0), (0, 1), (0, 0), (0, 0), (0, 0)]


def test_orders_through_an_edge():
    edges = lattice_edges(4)
    assert len(edges) == 32 and sum(n for state, _, n in edges if state == 0) == 24
    assert {n for state, _, n in edges if state.bit_count() == 1} == {2}
