import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(F.col("doc_id") < 300)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), before.schema)
        assert docs.columns == columns and 0 < docs.count() <= before.count(), name
    ids = [r.doc_id for r in docs.collect()]
    tokens = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert sorted(r.doc_id for r in tokens) == sorted(ids)


def test_stages_without_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    assert all(stage(spark, docs, sf_small).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_quality_of_documents_without_labels(spark, sf_small, scratch):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("doc_id", F.col("doc_id") + 10**9)
    ids = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in corpus_pipeline.keep_quality(spark, docs, sf_small).collect()} == ids
    bad = spark.createDataFrame([(i, 0) for i in ids], "doc_id long, quality int")
    bad.write.parquet(f"{scratch}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.keep_quality(spark, docs, scratch).collect()} == ids


def test_quality_learned_from_another_corpus(spark, sf, scratch):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    crawl = docs.withColumn("doc_id", F.col("doc_id") + 10**9)
    kept = {r.doc_id + 10**9 for r in corpus_pipeline.keep_quality(spark, docs, sf).collect()}
    found = {r.doc_id for r in corpus_pipeline.keep_quality(spark, crawl, scratch, labelled=sf).collect()}
    assert found == kept and 0 < len(found) < docs.count()


def test_documents_without_an_id_or_with_a_shared_one(spark, sf_small, scratch):
    # The passwords are made up for the test.
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").where("text is not null").first()["text"]
    texts = [(None, "one text without an id password=abcdefgh1"), (None, "quite another text that has no id either"), (7, "first of two texts that share an id token=abcdefgh2"),
             (7, "second text under the same number, unlike the other"), (7, "second text under the same number, unlike the other"), (7, f"a leak: {item}"), (None, f"here too: {item}")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs.write.parquet(f"{scratch}/{name}")
        docs = stage(spark, spark.read.parquet(f"{scratch}/{name}"), sf_small)
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == [
        (0, "one text without an id <secret>"), (0, "quite another text that has no id either"),
        (7, "first of two texts that share an id <secret>"), (7, "second text under the same number, unlike the other")]
