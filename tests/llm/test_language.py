"""Test language identification with naive Bayes over character n-grams."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, crc32, when

from lakeward.llm import language
from lakeward.llm.language import fit_languages, identify_languages
from lakeward.llm.queries import language_id
from tests.llm.samples import EDGE_CASE_TEXTS, documents, collect_sorted, prose


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def ngrams(text: str) -> list[str]:
    padded = f" {text.lower()} "
    return [
        padded[i : i + n]
        for n in range(1, language.LONGEST_NGRAM + 1)
        for i in range(len(padded) - n + 1)
    ]


def test_held_out_accuracy_is_at_least_97_percent(spark, corpus, corpus_docs):
    rows = collect_sorted(
        language_id(spark, corpus).join(corpus_docs.select("doc_id", "lang"), "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert len(rows) == corpus_docs.count() and sum(is_correct) >= 0.97 * len(
        is_correct
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    fold = crc32(col("doc_id").cast("string")) % 4
    docs_df = documents(spark, [prose(seed, 20) for seed in range(20)])
    docs_df.withColumn("lang", when(fold == 2, "secret").otherwise("xx")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row["lang_pred"] for row in collect_sorted(language_id(spark, str(tmp_path)))
    } == {"xx"}


def test_posterior_matches_reference_naive_bayes(spark):
    train_rows = [
        ("abab ba", "ab"),
        ("abab ba", "ab"),
        ("Bäcä cb", "bc"),
        ("ccc", None),
        (None, "zz"),
    ]
    eval_texts = ["b", "ca", "Ä", "ab c"]
    bucket_bits = 20
    rows = collect_sorted(
        identify_languages(
            documents(spark, eval_texts),
            fit_languages(create_labelled_df(spark, train_rows), bucket_bits),
        )
    )
    for text, row in zip(eval_texts, rows):
        joint_probs = {}
        for label, prior in (("ab", 2 / 3), ("bc", 1 / 3)):
            counts = Counter(
                ngram
                for train_text, lang in train_rows
                if lang == label
                for ngram in ngrams(train_text)
            )
            total = counts.total() + language.PSEUDO_COUNT * 2**bucket_bits
            joint_probs[label] = prior * math.prod(
                (counts[ngram] + language.PSEUDO_COUNT) / total
                for ngram in ngrams(text)
            )
        assert row["lang_pred"] == max(joint_probs, key=joint_probs.get)
        assert row["score"] == pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-4
        )


def test_texts_without_letters_are_undetermined(spark):
    model = fit_languages(
        create_labelled_df(spark, [(prose(0, 50), "aa"), ("xyz zyx", "zz")])
    )
    texts = [*EDGE_CASE_TEXTS, "xyz " * 200_000, "²½ 😀"]
    rows = collect_sorted(
        identify_languages(documents(spark, [*texts, b"xyz \xff"]), model)
    )
    assert [row["lang_pred"] == "und" for row in rows[:-1]] == [
        not any(map(str.isalpha, t or "")) for t in texts
    ]
    assert all(
        (row["score"] == 0) if row["lang_pred"] == "und" else 0.5 <= row["score"] <= 1
        for row in rows
    )
    assert rows[-3]["lang_pred"] == rows[-1]["lang_pred"] == "zz"


def test_breaks_ties_alphabetically_for_all_duplicate_rows(spark):
    model = fit_languages(create_labelled_df(spark, [("same", "fr"), ("same", "de")]))
    rows = collect_sorted(
        identify_languages(documents(spark, ["same"] * 3, [7, 7, None]), model)
    )
    assert [tuple(row.values()) for row in rows] == [
        (None, "de", 0.5),
        (7, "de", 0.5),
        (7, "de", 0.5),
    ]


def test_handles_empty_tables(spark):
    model = fit_languages(create_labelled_df(spark, []))
    assert [
        row["lang_pred"]
        for row in collect_sorted(identify_languages(documents(spark, ["word"]), model))
    ] == ["und"]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rejects_matrix_exceeding_size_limit(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(
            create_labelled_df(spark, [("a", "a"), ("b", "b"), ("c", "c")]),
            bucket_bits=23,
        )
