import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tickpress.llm.frames import stars
from tickpress.llm.simhash import fingerprint, link_fingerprints, near_duplicates


def test_fingerprint_by_definition():
    words = "the cat sat on the mat the cat sat".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("The CAT sat\ton the  mat the cat sat ", 3) == want
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("É a", 3) == xxhash.xxh64_intdigest("É a", 42)


def test_all_links_within_the_radius(spark):
    rng = random.Random(8)
    values = {rng.getrandbits(64) for _ in range(300)} | {0, 2 ** 64 - 1, 2 ** 63}
    for value in list(values)[:150]:
        for _ in range(rng.randint(1, 3)):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    known = np.array(sorted(values), np.uint64).view(np.int64)
    df = spark.createDataFrame([(int(v),) for v in known], "fingerprint long")
    for radius in (0, 1, 2, 3):
        near = np.bitwise_count((known[:, None] ^ known[None, :]).view(np.uint64)) <= radius
        i, j = np.nonzero(np.triu(near, 1))
        want = dict(zip(*stars(known[i], known[j]))) if len(i) else {}
        got = link_fingerprints(df, radius).collect()
        a, b = (np.array([r[k] for r in got], np.int64) for k in "ab")
        assert (dict(zip(*stars(a, b))) if len(a) else {}) == want


def test_groups_and_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long), (3, long), (9, long + " more"), (7, None), (8, ""), (8, ""), (1, "something else entirely here")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("x"))
    found = sorted((r.doc_id, r.component_id) for r in near_duplicates(df, 3, 2).collect())
    assert found == [(1, 1), (3, 3), (5, 3), (7, 7), (8, 7), (8, 7), (9, 3)]
    assert near_duplicates(df.limit(0), 3, 2).collect() == []
