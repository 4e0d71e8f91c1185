"""Test template automata and license scanning. Copyright holders and projects in the notices are fictional."""

from __future__ import annotations

import re
from itertools import product

import pytest

from lakeward.llm.automata import TemplateAutomaton, tokenize_words
from lakeward.llm.expected import LICENSE_PHRASES
from lakeward.llm.license_templates import TEMPLATES
from lakeward.llm.licenses import scan_licenses
from lakeward.llm.queries import license_scan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    documents,
    collect_sorted,
    prose,
)

OPEN = "<<beginOptional>>"
CLOSE = "<<endOptional>>"


def render_template(template: str) -> str:
    """Render a template with all optional sections, the first alternative of each choice and one word per wildcard."""
    text = re.sub(r'<<var;[^>]*match="([^"|]*)[^>]*>>', r" \1 ", template)
    return (
        re.sub(r"<<var;.*?>>", " Example ", text).replace(OPEN, " ").replace(CLOSE, " ")
    )


@pytest.mark.parametrize(
    "template, pattern",
    [
        (f"a {OPEN}b {OPEN}c{CLOSE}{CLOSE} a", "a(bc?)?a"),
        (
            f"{OPEN}a{CLOSE} {OPEN}{OPEN}c{CLOSE} a{CLOSE} b {OPEN}b c{CLOSE}",
            "a?(c?a)?b(bc)?",
        ),
        ('a <<var;name="x";words="1,3">> b', "a.{1,3}b"),
        (
            '<<var;name="x";words="0,2">> c <<var;name="y";match="a|b b|">> c',
            ".{0,2}c(a|bb|)c",
        ),
    ],
)
def test_automaton_matches_equivalent_regex(template, pattern):
    automaton = TemplateAutomaton(template)
    for text in map("".join, product("abc", repeat=7)):
        starts_by_end = {
            end: [s for s in range(end) if re.fullmatch(pattern, text[s:end])]
            for end in range(1, 8)
        }
        expected = [(starts[0], end) for end, starts in starts_by_end.items() if starts]
        assert (
            list(automaton.matches(tokenize_words(" ".join(text).encode()))) == expected
        )


@pytest.mark.parametrize(
    "template",
    [f"a {OPEN} b", f"a {CLOSE}", f"{OPEN}a{CLOSE}", 'a <<var;name="x">>', "a <<b>>"],
)
def test_rejects_invalid_markup(template):
    with pytest.raises(ValueError):
        TemplateAutomaton(template)


def test_each_rendered_template_matches_only_its_own_label(spark):
    cases = [
        (label, render_template(template))
        for label, templates in TEMPLATES.items()
        for template in templates
    ]
    rows = collect_sorted(scan_licenses(documents(spark, [text for _, text in cases])))
    assert [
        ({match["label"] for match in row["matches"]}, row["score"]) for row in rows
    ] == [({label}, 1.0) for label, _ in cases]


def test_requires_mandatory_wording_but_ignores_formatting(spark):
    text = render_template(TEMPLATES["bsd-2-clause"][0])
    variants = {
        "bsd-2-clause": [
            "# " + text.upper().replace("\n", "\n# "),
            text.replace("BY  Example", "BY Ann Roe & Co."),
        ],
        "": [
            text.replace("are permitted", "are not permitted"),
            text.replace("must retain", "retain"),
            text[:-20],
        ],
    }
    for labels, texts in variants.items():
        assert {
            row["labels"]
            for row in collect_sorted(scan_licenses(documents(spark, texts)))
        } == {labels}


def test_corpus_phrases_match_sql(spark, corpus, corpus_docs, corpus_texts):
    licenses_df = license_scan(spark, corpus)
    assert_agrees_with_sql(licenses_df, LICENSE_PHRASES, documents=corpus_docs)
    notices = {
        "CC BY-NC 4.0.": "cc-by-nc-4.0",
        "License, Version 2.0.": "apache-2.0",
        "License, version 3.": "gpl-3.0",
    }
    for text, row in zip(corpus_texts.values(), collect_sorted(licenses_df)):
        assert {label for notice, label in notices.items() if notice in text} <= set(
            row["labels"].split(",")
        )


def test_edge_case_phrases_match_sql(spark):
    texts = [
        "MIT license mit_LICENSE",
        "submit license, mit licensed",
        "émit license general\npublic-License",
    ]
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *texts,
            f"Apache License {prose(0, 150_000)} under the MIT License",
        ],
    )
    assert_agrees_with_sql(
        scan_licenses(docs_df),
        LICENSE_PHRASES,
        documents=docs_df.select("doc_id", "text"),
    )


def test_handles_duplicates_null_ids_and_empty_tables(spark):
    notice = b"\xff Licensed under the Apache License, Version 2.0. Bye"
    rows = collect_sorted(scan_licenses(documents(spark, [notice] * 3, [None, 1, 1])))
    assert [(row["doc_id"], row["labels"], row["score"]) for row in rows] == [
        (doc_id, "apache,apache-2.0", 0.8) for doc_id in (None, 1, 1)
    ]
    assert rows[0]["matches"] == [
        {"label": "apache-2.0", "first_word": 1, "n_words": 8}
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
