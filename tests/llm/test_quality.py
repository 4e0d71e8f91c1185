"""Tests for text statistics and likelihood-ratio quality filtering."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from lakeward.llm import quality
from lakeward.llm.corpus import read_table
from lakeward.llm.expected import TEXT_STATISTICS
from lakeward.llm.quality import (
    fit_log_ratios,
    score_quality,
    filter_by_quality,
    select_trusted_documents,
)
from lakeward.llm.queries import quality_rules
from tests.helpers import get_query_plan, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    documents,
    collect_sorted,
    prose,
)

CLEAN_TEXTS = [prose(seed, 120) for seed in range(40)]
LOW_QUALITY_TEXTS = [prose(seed, 120).replace(" ", "### ") for seed in range(40, 48)]


def ngrams(text: str) -> list[tuple]:
    tokens = re.findall(r"[^\W_]+|[^\w\s]+", text)
    return [*zip(tokens), *zip(tokens, tokens[1:])]


def test_corpus_statistics_match_sql(spark, corpus, corpus_docs):
    assert_agrees_with_sql(
        quality_rules(spark, corpus), TEXT_STATISTICS, documents=corpus_docs
    )


def test_edge_case_statistics_match_sql(spark):
    boundary_texts = [
        " ".join(["a b c d e", *map(str, range(filler_count)), "a b c d e"])
        for filler_count in (39, 40)
    ]
    docs = documents(
        spark,
        [
            *boundary_texts,
            *EDGE_CASE_TEXTS,
            "a a a a a a",
            "<#|&>*$%",
            prose(1, 150_000),
            *CLEAN_TEXTS[:1] * 2,
        ],
    )
    scored_df = score_quality(docs, fit_log_ratios(docs, docs))
    assert_agrees_with_sql(
        scored_df, TEXT_STATISTICS, documents=docs.select("doc_id", "text")
    )
    rows = collect_sorted(scored_df)
    assert [row["base_failed"] for row in rows[:3]] == [True, False, True]
    assert all(
        row["kept"] != row["base_failed"] and row["log_ratio"] == 0 for row in rows
    )


def test_score_is_mean_ngram_log_ratio(spark):
    texts = [prose(seed, 60, ["a", "b"]) for seed in range(6)] + [
        "a## b## ab## ba## aa## bb##"
    ]
    docs = documents(spark, texts)
    trusted_counts, raw_counts = (
        Counter(gram for text in subset for gram in ngrams(text))
        for subset in (texts[:3], texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    pseudo_count = quality.PSEUDO_COUNT
    ratios = [
        [
            math.log(
                (trusted_counts[g] + pseudo_count)
                / (raw_counts[g] * scale + pseudo_count)
            )
            for g in ngrams(text)
        ]
        for text in texts
    ]
    rows = collect_sorted(
        score_quality(
            docs, fit_log_ratios(docs.filter("doc_id < 3"), docs, buckets=1 << 20)
        )
    )
    assert [row["log_ratio"] for row in rows] == pytest.approx(
        [sum(doc_ratios) / len(doc_ratios) for doc_ratios in ratios]
    )


def test_filter_drops_low_quality_rows_and_preserves_columns_and_duplicates(spark):
    docs = documents(
        spark,
        [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, CLEAN_TEXTS[0], CLEAN_TEXTS[1], None],
        [*range(48), 0, None, 99],
    )
    ratios = fit_log_ratios(docs.filter("doc_id < 20"), docs)
    filtered_df = filter_by_quality(docs, ratios)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == [None, 0, *range(40)]
    assert set(values(filtered_df, "kept")) == {"own kept"}


def test_predictions_match_held_out_labels(spark, corpus, corpus_docs):
    labels = read_table(spark, corpus, "labels")
    ratios = fit_log_ratios(
        select_trusted_documents(corpus_docs, labels.filter("doc_id % 2 = 0")),
        corpus_docs,
    )
    scored_df = score_quality(corpus_docs, ratios)
    assert "Exchange" not in get_query_plan(scored_df)
    held_out_df = scored_df.filter("NOT base_failed").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(values(held_out_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


@pytest.mark.parametrize(
    "limit, join", [(3, "BroadcastHashJoin LeftSemi"), (2, "SortMergeJoin LeftSemi")]
)
def test_trusted_documents_require_high_quality_non_toxic_labels(
    spark, no_broadcast, monkeypatch, limit, join
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_IDS", limit)
    rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, 1),
        (2, 0, 0),
        (3, None, 0),
        (4, 1, None),
        (None, 1, 0),
    ]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    trusted_df = select_trusted_documents(documents(spark, CLEAN_TEXTS[:6]), labels)
    assert values(trusted_df, "doc_id") == [0] and join in get_query_plan(trusted_df)


def test_empty_training_data_falls_back_to_base_rules(spark):
    docs = documents(spark, [CLEAN_TEXTS[0], LOW_QUALITY_TEXTS[0], "short"])
    empty_df = documents(spark, [])
    assert [
        row["kept"]
        for row in collect_sorted(score_quality(docs, fit_log_ratios(empty_df, docs)))
    ] == [True, True, False]
    assert score_quality(empty_df, fit_log_ratios(empty_df, empty_df)).collect() == []
