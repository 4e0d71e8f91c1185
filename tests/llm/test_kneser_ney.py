"""Test the Kneser-Ney n-gram model against a pure-Python reference implementation."""

from __future__ import annotations

import math
import shutil
import zlib
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest

from lakeward.llm import kneser_ney
from lakeward.llm.hash_arrays import MappedTable, assign_shards, write_shard
from lakeward.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    NgramModel,
    estimate_discounts,
    fit_ngram_model,
    score_texts,
)
from lakeward.llm.queries import ngram_scores
from lakeward.llm.words import row_hashes
from tests.helpers import get_query_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents, collect_sorted, prose, words

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.tokens = Counter(
            ngram[-1] for text in texts for ngram in self.ngrams(text)
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.counts = Counter()
        self.discounts = {}
        self.total = Counter()
        self.freed = defaultdict(float)
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *estimate_discounts(
                    *(counts_of_counts[count] for count in range(1, 5))
                ),
            ]
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]
            self.counts.update(counts)
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + words(text, lower=True) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        count = self.counts[ngram]
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if not self.total[context]:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * lower_order_prob
        ) / self.total[context]

    def assert_scored(self, texts: list, rows: list[dict]) -> None:
        smoothed_total = self.tokens.total() + 0.1 * (len(self.tokens) + 1)
        for text, row in zip(texts, rows, strict=True):
            ngrams = self.ngrams(text)
            counts = [self.tokens[ngram[-1]] for ngram in ngrams]
            assert (row["n_tokens"], row["n_known"]) == (
                len(ngrams),
                sum(count > 0 for count in counts),
            )
            assert row["base_score"] == pytest.approx(
                sum(math.log10((count + 0.1) / smoothed_total) for count in counts)
            )
            assert row["score"] == pytest.approx(
                sum(math.log10(self.probability(ngram)) for ngram in ngrams)
            )
            assert row["perplexity"] == pytest.approx(
                10 ** (-row["score"] / len(ngrams))
            )


def test_corpus_scores_match_reference_fitted_on_training_split(
    spark, corpus, corpus_texts
):
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in corpus_texts]
    reference = ReferenceModel(
        [
            text
            for text, is_held_out in zip(corpus_texts.values(), held_out)
            if not is_held_out
        ],
        3,
    )
    scores_df = ngram_scores(spark, corpus)
    assert "Exchange" not in get_query_plan(scores_df)
    rows = collect_sorted(scores_df)
    assert [(row["held_out"], row["train_tokens"]) for row in rows] == [
        (flag, reference.tokens.total()) for flag in held_out
    ]
    reference.assert_scored(list(corpus_texts.values()), rows)


@pytest.mark.parametrize("order, shard_bytes", [(1, 10**7), (2, 20_000), (5, 10**7)])
def test_edge_case_scores_match_reference_across_ngram_orders(
    spark, tmp_path, order, shard_bytes
):
    train_texts = [
        *EDGE_CASE_TEXTS[:8],
        *[prose(0, 300)] * 2,
        prose(1, 3000),
        "hot " * 150_000,
    ]
    eval_texts = [*EDGE_CASE_TEXTS, prose(0, 300), prose(2, 300), "hot " * 150_000]
    train_df = documents(spark, train_texts, [None] * len(train_texts))
    model = fit_ngram_model(train_df, str(tmp_path / "model"), order, shard_bytes)
    assert NgramModel.load(spark, str(tmp_path / "model")) == model
    ReferenceModel(train_texts, order).assert_scored(
        eval_texts, collect_sorted(score_texts(documents(spark, eval_texts), model))
    )


def test_probabilities_sum_to_one_in_any_context():
    reference = ReferenceModel(
        [prose(seed, 200, ["a", "b", "c"]) for seed in range(5)], 3
    )
    for context in [(START, START), ("a", "b"), ("unseen", "a"), ("a", "unseen")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.tokens, "unseen"]
        ) == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(5, 0, 1, 1)
        == estimate_discounts(100, 1, 50, 0)
        == FALLBACK_DISCOUNTS
    )


def test_copies_unmounted_tables_to_executors(spark, tmp_path):
    texts = [prose(0, 200), prose(1, 200)]
    with mock.patch.object(kneser_ney, "mounted_path", return_value=None):
        model = fit_ngram_model(documents(spark, texts[:1]), str(tmp_path / "far"), 2)
        ReferenceModel(texts[:1], 2).assert_scored(
            texts, collect_sorted(score_texts(documents(spark, texts), model))
        )


def test_model_can_be_copied_to_another_directory(spark, tmp_path):
    docs_df = documents(spark, [prose(0, 200)])
    model = fit_ngram_model(docs_df, str(tmp_path / "model"), 1)
    copied_model = NgramModel.load(
        spark, str(shutil.copytree(tmp_path / "model", tmp_path / "copy"))
    )
    assert collect_sorted(score_texts(docs_df, copied_model)) == collect_sorted(
        score_texts(docs_df, model)
    )


def test_handles_empty_tables_and_rejects_existing_model_directory(spark, tmp_path):
    model = fit_ngram_model(documents(spark, []), str(tmp_path / "model"))
    rows = collect_sorted(
        score_texts(documents(spark, ["a b", "a b"], [None, None]), model)
    )
    assert [tuple(row.values()) for row in rows] == [(None, 3, 0, 0, 0, 1)] * 2
    assert score_texts(documents(spark, []), model).collect() == []
    with pytest.raises(FileExistsError):
        fit_ngram_model(documents(spark, []), str(tmp_path / "model"))


@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
def test_mapped_table_lookup_finds_only_stored_hashes(tmp_path, key_type):
    hashes = np.append(
        np.random.default_rng(0).integers(0, 2**64, 9998, np.uint64),
        np.uint64([0, 2**64 - 1]),
    )
    counts = np.where(np.arange(10_000) % 3 > 0, np.arange(10_000) ** 3, 0)
    for shard in range(5):
        shard_mask = (assign_shards([hashes], 5) == shard) & (counts > 0)
        write_shard(
            f"{tmp_path}/{shard}",
            row_hashes([hashes[shard_mask]]),
            [counts[shard_mask]],
            key_type,
        )
    assert MappedTable(str(tmp_path), 5, 1).lookup([hashes]).tolist() == [
        counts.tolist()
    ]
