"""Corpus jobs: each reads the tables of a folder and applies one operator to all of it.

Every function takes ``(spark, folder)`` and returns one row per document, page,
vector or conversation, with digests in place of large texts so that results can
be compared cheaply.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.llm.bpe import encode_texts
from tickpress.llm.chat import format_replies, read_chat, turns_as_replies, unescape
from tickpress.llm.decontamination import find_leaks
from tickpress.llm.embeddings import link_embeddings
from tickpress.llm.filters import audit_filters
from tickpress.llm.frames import map_slices
from tickpress.llm.html import main_text
from tickpress.llm.infill import move_middle, parts, restore
from tickpress.llm.products import search_products
from tickpress.llm.quality import score_quality
from tickpress.llm.repeats import remove_repeats
from tickpress.llm.secrets import scan_secrets
from tickpress.llm.sharding import shard_by_bytes
from tickpress.llm.simhash import near_duplicates


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """All documents in ``shards`` shards of nearly equal bytes.

    A document weighs the UTF-8 bytes of its text plus 1 (a separator).
    """
    text = F.col("text")
    rows = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return shard_by_bytes(rows, "size", "text_hash", "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_file() -> str:
    """The tokenizer used unless another is named, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count, ids and decoded text of every document, the latter two as digests."""
    return encode_texts(table(spark, folder, "documents"), tokenizer or tokenizer_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def with_repository(docs: DataFrame) -> DataFrame:
    """Documents with a ``repository``: a source owns one for each language of its texts."""
    return docs.withColumn("repository", F.concat_ws("/", "source", "lang"))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern, the spans found, and those that are copied examples."""
    docs = with_repository(table(spark, folder, "documents"))
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] != "owned")

    def listed(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return scan_secrets(docs, repository="repository").select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"), listed(F.filter(spans, lambda s: s["copied"])).alias("copied_spans"))


# Words in a shingle, and bits by which fingerprints of near-duplicates may differ.
SHINGLE, RADIUS = 3, 2


def near_duplicate_documents(spark: SparkSession, folder: str, shingle: int = SHINGLE,
                             radius: int = RADIUS) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, folder, "documents"), shingle, radius)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


# Documents with a lower quality score are rejected.
QUALITY_THRESHOLD = 0.7


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are for measuring only."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    scored = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"),
                           learn=~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def leaking_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a passage of a benchmark item, with the item and the share of equal words."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all formatted conversations, read back from the formatted text.

    Rows without a ``conv_id`` make one conversation without an id.
    """
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        turns = [read_chat(text) for text in rows["text"]]
        learned = ["".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                   for text, spans in zip(rows["text"], rows["learned"], strict=True)]
        return pd.DataFrame({
            "conv_id": pd.Series([int(root.rpartition(":")[0]) if ":" in root else None for root in rows["root"]], dtype=object),
            "n_turns": [len(t) for t in turns],
            "turns_sha256": [digest("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
            "loss_chars": [len(t) for t in learned],
            "loss_sha256": [digest(t) for t in learned],
            "formatted_chars": [len(t) for t in rows["text"]],
        })

    return map_slices(
        format_replies(turns_as_replies(conversations)), read, conv_id=pa.int64(), n_turns=pa.int64(),
        turns_sha256=pa.string(), loss_chars=pa.int64(), loss_sha256=pa.string(), formatted_chars=pa.int64())


def near_duplicate_embeddings(spark: SparkSession, folder: str, threshold: float = 0.93) -> DataFrame:
    """Links and near-duplicate group of every embedding; the first of each group is kept."""
    return link_embeddings(table(spark, folder, "embeddings"), threshold).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def remove_repeated_passages(spark: SparkSession, folder: str, length: int = 200) -> DataFrame:
    """Every document without the passages of ``length`` bytes or more that occur more than once."""
    found = remove_repeats(table(spark, folder, "documents"), length)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def audit_document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five common filters remove from the documents of each language, in every order."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


# One vector in so many asks for its nearest ones.
QUERY_EVERY = 50


def search_embeddings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` embeddings with the highest inner product for every fiftieth embedding."""
    return search_products(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0, k)


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-middle form of every document, with digests of the output and of the text rebuilt from it."""
    moved = move_middle(table(spark, folder, "documents")).withColumn("parts", parts(F.col("output"), F.col("form")))
    return moved.select(
        "doc_id", "n", "form", *[F.length(F.col("parts")[i]).cast("long").alias(f"{name}_chars")
                                 for i, name in enumerate(("prefix", "middle"))],
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("parts")), 256).alias("restored_sha256"))
