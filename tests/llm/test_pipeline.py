"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lakeward.llm.corpus import PIECE_MODEL, read_table, tokenizer_path
from lakeward.session import materialize
from tests.helpers import values
from tests.llm.samples import documents, collect_sorted, prose

CLEAN_TEXTS = [prose(seed, 1500) for seed in range(30)]
PASSAGE, ITEM = prose(100, 120), prose(101, 30)
INJECTED_TEXTS = {
    100: prose(50, 200).replace(" ", " | "),
    101: None,
    102: "too short",
    103: CLEAN_TEXTS[0],
    104: CLEAN_TEXTS[1] + " postscript",
    105: f"{prose(51, 100)}1{PASSAGE}",
    106: f"{PASSAGE}2{prose(52, 100)}",
    107: PASSAGE,
    108: f"{prose(53, 100)} {ITEM} {prose(54, 100)}",
}


def write_corpus(spark, corpus_dir, texts, doc_ids) -> str:
    docs = documents(spark, texts, doc_ids).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.withColumn("lang", lit(None).cast("string")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = docs.filter("doc_id < 15").selectExpr(
        "doc_id", "1 AS quality", "0 AS toxic"
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_targeted_documents_and_preserves_clean_ones(
    spark, tmp_path
):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*CLEAN_TEXTS, CLEAN_TEXTS[2], *INJECTED_TEXTS.values()],
        [*range(30), 2, *INJECTED_TEXTS],
    )
    input_df = docs = read_table(spark, corpus_dir, "documents")
    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        remaining_ids.append(values(docs.filter("doc_id >= 100"), "doc_id"))
    assert remaining_ids == [
        [103, 104, 105, 106, 107, 108],
        [105, 106, 107, 108],
        [105, 106, 108],
        [105, 106],
    ]

    expected_texts = [
        *CLEAN_TEXTS,
        *(INJECTED_TEXTS[doc_id].replace(PASSAGE, "") for doc_id in (105, 106)),
    ]
    assert [(row["text"], row["n_chars"]) for row in collect_sorted(docs)] == [
        (text, len(text)) for text in expected_texts
    ]
    encoded = collect_sorted(corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir))
    assert [row["piece_ids"] for row in encoded] == SentencePieceProcessor(
        tokenizer_path(PIECE_MODEL)
    ).encode(expected_texts)


def test_removes_repeated_60_word_passage_under_400_bytes(spark):
    passage = prose(102, 60)
    docs = documents(spark, [f"( {passage} )", f"[ {passage} ]"])
    assert len(passage.encode()) < 400
    assert values(
        corpus_pipeline.remove_repeated_passages(spark, docs, ""), "text"
    ) == ["()", "[]"]


@pytest.mark.parametrize("count", [0, 3])
def test_pipeline_end_to_end(spark, tmp_path, count):
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, CLEAN_TEXTS[:count] * 2, range(2 * count))
    )
    assert values(result, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in range(count)
    ]
