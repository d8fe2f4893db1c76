import random

from tickpress.operators.components import connected_components


def brute_force(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            ra, rb = root(a), root(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def check(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == brute_force(links)


def test_random_chain_and_star(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 160)]
    rng.shuffle(chain)
    star = [(7, n) for n in range(1000, 1100)]
    loose = [(rng.randrange(2000, 2080), rng.randrange(2000, 2080)) for _ in range(45)]
    check(spark, chain + star + loose + [(5, 5), (None, 3), (9, None), (101, 100), (101, 100)])


def test_no_links(spark):
    check(spark, [])
