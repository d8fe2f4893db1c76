import random

import numpy as np
from pyspark.sql import functions as F

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from tickpress.llm.quality import FlatTrees, document_statistics, score_quality, score_statistics, statistics


def sentence(rng, good):
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 80))]
    return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)


def tables(spark, n=400):
    rng = random.Random(1)
    rows = [(i, sentence(rng, i % 4 > 0), "x") for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    return docs, spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(n)], "doc_id long, quality int")


def test_held_out_accuracy(spark):
    docs, labels = tables(spark)
    found = score_quality(docs, labels, learn=F.col("doc_id") < 250).collect()
    assert len(found) == 400
    held = [(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in found if r.doc_id >= 250]
    assert np.mean(held) > 0.97


def test_scores_equal_those_of_the_model(spark):
    docs, labels = tables(spark)
    noisy = labels.withColumn("quality", F.when(F.col("doc_id") % 7 == 0, 1 - F.col("quality")).otherwise(F.col("quality")))
    found = document_statistics(docs)
    rows = found.join(noisy, "doc_id").select(
        "doc_id", array_to_vector("statistics").alias("features"), F.col("quality").cast("double").alias("label"))
    model = GBTClassifier(maxIter=6, maxDepth=4, seed=1).fit(rows)
    want = dict(model.transform(rows).select("doc_id", vector_to_array("probability")[1]).collect())
    got = dict(score_statistics(found, FlatTrees.from_model(model)).collect())
    assert len(set(want.values())) > 10 and all(np.isclose(got[i], want[i]) for i in want)


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "x" * 300_000), (4, "퟿ é")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, None), (4, 9)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    assert len(found) == 5 and all(r.score > 0.99 for r in found)  # one kind of label only
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).collect() == []
    assert np.isfinite(statistics(None)).all()


def test_flat_trees_walk_like_trees():
    # one tree: x0 <= 1 ? (x1 <= 2 ? -1 : 1) : 3
    trees = FlatTrees(np.array([0]), np.array([0, 1, 0, 0, 0]), np.array([1.0, 2.0, 0, 0, 0]), np.array([1, 2, 2, 3, 4]),
                      np.array([4, 3, 2, 3, 4]), np.array([0, 0, -1.0, 1.0, 3.0]), 2)
    got = trees.score(np.array([[1.0, 2.0], [0.0, 5.0], [2.0, 0.0]]))
    assert np.allclose(got, 1 / (1 + np.exp(-2 * np.array([-1.0, 1.0, 3.0]))))
