"""From raw documents to token ids: the corpus operators applied one after the other.

``STAGES`` lists (name, function). A function takes ``(spark, docs, folder)``, where
``docs`` is what the stage before it kept and ``folder`` holds the other tables, and
returns the documents that it keeps; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.llm import jobs
from tickpress.llm.bpe import encode_texts
from tickpress.llm.decontamination import find_leaks
from tickpress.llm.frames import broadcast_up_to
from tickpress.llm.quality import document_statistics, learn_quality, score_statistics
from tickpress.llm.secrets import mask_secrets, scan_secrets
from tickpress.llm.simhash import near_duplicates
from tickpress.session import cut_lineage, work_dir

# Decisions on so many documents are broadcast at most; beyond it the join is shuffled.
BROADCAST_ROWS = 1_000_000
# Names each row of the stored documents while a stage decides on it: ids may be missing or repeated.
ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """Documents with a ``ROW`` number, the same whenever the stored rows are read."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Numbered documents but for the ``doc_id`` numbers in ``rows``. Texts stay where they are if these are few."""
    gone = cut_lineage(rows.select(F.col("doc_id").alias(ROW)).distinct())
    return docs.join(broadcast_up_to(gone, BROADCAST_ROWS), ROW, "left_anti").drop(ROW)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str, labelled: str | None = None) -> DataFrame:
    """Drops documents scored below the quality threshold.

    Quality is learned from the labelled ones among ``docs``, or from the documents and
    labels of the folder ``labelled``. If these don't tell good documents from bad ones,
    for want of labels, all documents stay.
    """
    rows = numbered(docs)
    found = cut_lineage(document_statistics(rows, ROW))
    labels = jobs.table(spark, labelled or folder, "labels").where(~jobs.held_out(F.col("doc_id")))
    if labelled:
        known = document_statistics(jobs.table(spark, labelled, "documents").join(labels, "doc_id", "left_semi"))
    else:
        known = found
        labels = rows.select(ROW, "doc_id").join(labels, "doc_id").drop("doc_id").withColumnRenamed(ROW, "doc_id")
    trees = learn_quality(known, labels)
    if not trees.tell_apart():
        return docs
    return without(rows, score_statistics(found, trees).where(F.col("score") < jobs.QUALITY_THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, that with the smallest id."""
    rows = numbered(docs)
    found = cut_lineage(near_duplicates(rows, shingle=jobs.SHINGLE, radius=jobs.RADIUS, doc_id=ROW))
    grouped = found.withColumnRenamed("doc_id", ROW).join(rows.select(ROW, "doc_id"), ROW)
    first = grouped.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW))[ROW].alias("first"))
    others = found.join(first, "component_id").where("doc_id != first")
    return without(rows, others)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat a passage of a benchmark item."""
    rows = numbered(docs)
    return without(rows, find_leaks(rows, jobs.table(spark, folder, "benchmark"), doc_id=ROW))


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts; all documents stay."""
    rows = numbered(docs)
    found = cut_lineage(scan_secrets(jobs.with_repository(rows), repository="repository", doc_id=ROW)
                        .where(F.size("spans") > 0))
    marked = broadcast_up_to(found.withColumnRenamed("doc_id", ROW), BROADCAST_ROWS // 10, "spans")
    masked = rows.join(marked, ROW).withColumn("text", mask_secrets(F.col("text"), F.col("spans")))
    return without(rows, found).unionByName(
        masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, jobs.tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", mask_credentials),
    ("token encoding", tokenize),
]


def run(spark: SparkSession, folder: str, labelled: str | None = None) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's result is written and read again.

    ``labelled`` is a folder whose documents and labels teach quality, if not ``folder`` itself.
    """
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        kept = stage(spark, docs, folder, labelled) if stage is keep_quality else stage(spark, docs, folder)
        kept.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
