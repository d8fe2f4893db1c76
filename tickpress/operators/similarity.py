"""Near-duplicate news texts by MinHash locality-sensitive hashing.

Texts become sets of word 3-shingles. Identical texts collapse first, so a
story copied a thousand times is one text. Each text gets a MinHash
signature; signatures are cut into bands, and texts sharing a band bucket
become candidates. Only candidates get an exact Jaccard similarity, and the
text pairs are then expanded to the links carrying them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickpress.functions.text import clean_html, letter_tokens
from tickpress.session import cut_lineage

NUM_HASHES = 120
ROWS_PER_BAND = 6
HASH_SEED = 20240101


def shingles(toks: F.Column, size: int = 3) -> F.Column:
    """Distinct runs of ``size`` consecutive tokens; empty for shorter token lists.

    ``toks`` should be a column already computed in an earlier projection, so
    the tokenizer runs once per text rather than once per position.
    """
    n = F.size(toks)
    return F.when(n < size, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.transform(
            F.sequence(F.lit(1), n - size + 1),
            lambda i: F.array_join(F.slice(toks, i, size), " "),
        ))
    )


def _signature_udf(num_hashes: int, seed: int = HASH_SEED):
    """Arrow-batched MinHash: per text, the least of ``num_hashes`` hash functions over its shingle hashes.

    Each hash function is a multiply-add on 64-bit shingle hashes (wrapping),
    keeping the high bits; numpy evaluates all functions over all shingles of
    a text at once. Built as a closure so executors receive it by value.
    """
    import numpy as np

    rng = np.random.default_rng(seed)
    a = (rng.integers(1, 2**63, size=num_hashes, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
    b = rng.integers(0, 2**63, size=num_hashes, dtype=np.uint64)

    def signatures(hashes: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for h in hashes:
                if h is None or len(h) == 0:
                    out.append(None)
                    continue
                x = np.asarray(h, dtype=np.int64).view(np.uint64)
                mixed = (a[:, None] * x[None, :] + b[:, None]) >> np.uint64(1)
                out.append(mixed.min(axis=1).astype(np.int64))
        return pd.Series(out)

    return pandas_udf(signatures, "array<bigint>")


def minhash(sh: F.Column, num_hashes: int) -> F.Column:
    """MinHash signature of a set of strings (one 64-bit hash per element in Spark, the rest in numpy)."""
    return _signature_udf(num_hashes)(F.transform(sh, lambda s: F.xxhash64(s)))


def _similar_texts(news: DataFrame, threshold: float, num_hashes: int, rows_per_band: int) -> tuple[DataFrame, DataFrame]:
    """Links with the texts they carry (link, tid), and pairs of texts that reach ``threshold``."""
    items = news.where(F.col("link").isNotNull() & F.col("description").isNotNull()).select(
        "link", clean_html(F.col("description")).alias("text")
    ).distinct()
    tokenized = items.select("text").distinct().select(
        "text", F.xxhash64("text").alias("tid"), letter_tokens(F.col("text")).alias("_toks")
    )
    texts = tokenized.select("text", "tid", shingles(F.col("_toks")).alias("sh"))
    # The text table feeds four branches; materialise it (and its signatures)
    # once. Short texts are dropped only afterwards: a filter on the shingle
    # list placed earlier would be pushed below the deduplication with the
    # whole shingling expression inlined into it.
    texts = cut_lineage(texts.withColumn("sig", minhash(F.col("sh"), num_hashes))).where(F.size("sh") > 0)
    bands = num_hashes // rows_per_band
    keyed = texts.select(
        "tid",
        F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(bands - 1)),
            lambda b: F.struct(b.alias("band"), F.xxhash64(F.slice(F.col("sig"), b * rows_per_band + 1, rows_per_band)).alias("bucket")),
        )).alias("k"),
    ).select("tid", "k.band", "k.bucket")
    left = keyed.withColumnRenamed("tid", "ta")
    right = keyed.withColumnRenamed("tid", "tb")
    candidates = left.join(right, ["band", "bucket"]).where(F.col("ta") < F.col("tb")).select("ta", "tb").distinct()
    sa = texts.select(F.col("tid").alias("ta"), F.col("sh").alias("sa"))
    sb = texts.select(F.col("tid").alias("tb"), F.col("sh").alias("sb"))
    scored = candidates.join(sa, "ta").join(sb, "tb").select(
        "ta", "tb",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("jaccard"),
    ).where(F.col("jaccard") >= threshold)
    links = items.join(texts.select("text", "tid"), "text").select("link", "tid")
    return links, scored


def near_duplicate_links(news: DataFrame, threshold: float = 0.8, num_hashes: int = NUM_HASHES,
                         rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs of different links whose cleaned texts reach ``threshold`` Jaccard similarity."""
    links, scored = _similar_texts(news, threshold, num_hashes, rows_per_band)
    la = links.select(F.col("link").alias("l1"), F.col("tid").alias("ta"))
    lb = links.select(F.col("link").alias("l2"), F.col("tid").alias("tb"))
    across = scored.join(la, "ta").join(lb, "tb").select("l1", "l2", "jaccard")
    # Different links carrying the very same text are identical (similarity 1).
    same = la.join(lb.withColumnRenamed("tb", "ta"), "ta").select("l1", "l2", F.lit(1.0).alias("jaccard"))
    pairs = across.unionByName(same).where(F.col("l1") != F.col("l2"))
    return pairs.select(
        F.least("l1", "l2").alias("link_a"), F.greatest("l1", "l2").alias("link_b"), "jaccard"
    ).groupBy("link_a", "link_b").agg(F.max("jaccard").alias("jaccard"))


def story_links(news: DataFrame, threshold: float = 0.8, num_hashes: int = NUM_HASHES,
                rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """As few pairs of links as hold all near copies together, for grouping them.

    Links with the same text are tied to the smallest of them, which alone is tied to links
    with similar texts: a story printed a hundred thousand times has about as many pairs.
    """
    links, scored = _similar_texts(news, threshold, num_hashes, rows_per_band)
    links = cut_lineage(links)
    first = links.groupBy("tid").agg(F.min("link").alias("first"))
    same = links.join(first, "tid").where("link != first").select(F.col("first").alias("link_a"), F.col("link").alias("link_b"))
    across = scored.join(first.select(F.col("tid").alias("ta"), F.col("first").alias("link_a")), "ta").join(
        first.select(F.col("tid").alias("tb"), F.col("first").alias("link_b")), "tb")
    return same.unionByName(across.select("link_a", "link_b"))
