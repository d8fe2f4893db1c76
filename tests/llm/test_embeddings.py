from collections import defaultdict

import numpy as np

from tickpress.llm.embeddings import MultiIndex, link_embeddings, unit

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"


def linked(spark, rows):
    return link_embeddings(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(150, 24))
    vectors = np.concatenate([c + rng.normal(size=(n, 24)) * 0.2 for c, n in zip(centres, rng.integers(1, 8, 150))])
    labels = rng.integers(0, 2, len(vectors))
    rows = [(i, [float(np.float32(x)) for x in v], int(g)) for i, (v, g) in enumerate(zip(vectors, labels))]
    rows += [(1000 + i, *rows[0][1:]) for i in range(30)]  # one very common vector
    known = unit(np.array([r[1] for r in rows]))
    group = np.array([r[2] for r in rows])
    close = (known @ known.T >= 0.93) & (group[:, None] == group[None, :])
    np.fill_diagonal(close, False)
    found = {r.vec_id: r for r in linked(spark, rows)}
    got = np.array([found[r[0]].n_links for r in rows])
    assert len(found) == len(rows) and (got <= close.sum(1)).all()
    assert got.sum() >= 0.97 * close.sum()
    ids = np.array([r[0] for r in rows])
    members = defaultdict(set)
    for r in found.values():
        members[r.component_id].add(r.vec_id)
    assert all(min(m) == c for c, m in members.items())
    assert all(close[ids == v].any() or members[v] == {v} for v in found if v in members)


def test_vectors_that_cannot_be_compared(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")], [1.0, float("inf")]]
    rows = [(i, v, 1) for i, v in enumerate(odd)] + [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None)]
    rows += [(30, [1.0, 0.0], 1), (31, [2.0, 0.0], 1), (32, [2.0, -0.0], 1), (33, [1.0, 0.0, 0.0], 1)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in linked(spark, rows)}
    assert found == {i: (0, i) for i in (*range(6), 20, 21, 33)} | {i: (2, 30) for i in (30, 31, 32)}
    assert linked(spark, rows[:3]) and linked(spark, []) == []


def test_traversal_visits_the_nearest_cells_in_order():
    rng = np.random.default_rng(1)
    index = MultiIndex(rng.normal(size=(6, 4)), rng.normal(size=(5, 4)))
    vectors = rng.normal(size=(20, 8))
    for v, cells in zip(vectors, index.nearest(vectors, 12)):
        first, second = (((book - part) ** 2).sum(1) for book, part in ((index.first, v[:4]), (index.second, v[4:])))
        assert (np.argsort((first[:, None] + second[None, :]).ravel())[:12] == cells).all()
