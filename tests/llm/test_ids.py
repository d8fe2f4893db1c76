"""Large ids next to missing ones come back unchanged from every operator that runs Python."""

import os

import pytest

from tickpress.llm import jobs
from tickpress.llm.bpe import encode_texts
from tickpress.llm.html import main_text
from tickpress.llm.quality import score_quality
from tickpress.llm.repeats import remove_repeats
from tickpress.llm.secrets import scan_secrets
from tickpress.llm.simhash import near_duplicates

IDS = [2**60 + 1, 2**60 + 3, None, 5]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, f"text number {n} of a few", "s") for n, i in enumerate(IDS)], "doc_id long, text string, source string").coalesce(1)


@pytest.mark.parametrize("apply", [
    lambda spark, docs: near_duplicates(docs, 3, 2), lambda spark, docs: scan_secrets(docs), lambda spark, docs: remove_repeats(docs, 200),
    lambda spark, docs: encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda spark, docs: score_quality(docs, spark.createDataFrame([], "doc_id long, quality int")),
    lambda spark, docs: main_text(docs.selectExpr("doc_id page_id", "'http://a.example/' url", "text html")).withColumnRenamed("page_id", "doc_id"),
], ids=["near duplicates", "secrets", "repeats", "tokens", "quality", "pages"])
def test_ids_stay_exact(spark, docs, apply):
    assert sorted((r.doc_id or 0) for r in apply(spark, docs).collect()) == sorted(i or 0 for i in IDS)


def test_conversation_without_an_id(spark):
    rows = [(2**60 + 1, 0, "user", "a"), (None, 1, "assistant", "c"), (None, 0, "user", "b")]  # made up for the test
    found = jobs.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in found} == {(2**60 + 1, 1, 0), (None, 2, 1)}
