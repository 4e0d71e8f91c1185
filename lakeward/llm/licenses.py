"""License detection using literal license-name phrases and templates whose required text must match exactly.

The scan is a single pass without a shuffle. Each task finds the templates' anchors with one Aho-Corasick search
per text and then runs only those templates' automata over the whole text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeward.llm.automata import TemplateAutomaton, tokenize_words
from lakeward.llm.license_templates import TEMPLATES
from lakeward.llm.tasks import Columns, map_texts, select_document_fields
from lakeward.llm.words import as_bytes

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_FINDINGS_SCHEMA = """n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,
    score double, matches array<struct<label: string, first_word: long, n_words: long>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Detect licenses in ``docs``, returning one row per input row, including duplicates and null ids.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0; null text has no words.
    ``templates`` maps each label to its marked-up texts, and ``phrases`` maps each phrase to its label.
    Extra input columns are ignored. The result contains ``doc_id`` and:

    - ``n_words`` and ``n_base``: the word count and the number of phrase matches;
    - ``first_word`` and ``last_word``: the start index of the first and last phrase match, or null if none;
    - ``base_labels`` (phrases only) and ``labels`` (phrases and templates): distinct, sorted and comma-separated;
    - ``score``: the fraction of words covered by template matches, or 0 if there are none;
    - ``matches``: the sorted template matches. Overlapping spans are merged only if they have the same label.
    """
    scanner_bc = docs.sparkSession.sparkContext.broadcast(
        _LicenseScanner(templates, phrases)
    )

    def scan_batch(texts: pa.Array) -> Columns:
        findings = [scanner_bc.value.scan(text) for text in as_bytes(texts)]
        return {name: [finding[name] for finding in findings] for name in findings[0]}

    return select_document_fields(docs, map_texts("text", scan_batch, _FINDINGS_SCHEMA))


class _LicenseScanner:
    def __init__(
        self, templates: Mapping[str, Sequence[str]], phrases: Mapping[str, str]
    ):
        self._phrases = {
            _join_words(tokenize_words(phrase.encode())): label
            for phrase, label in phrases.items()
        }
        self._automata = defaultdict(list)
        for label, texts in templates.items():
            for automaton in map(TemplateAutomaton, texts):
                self._automata[_join_words(automaton.anchor)].append((label, automaton))
        if not self._phrases and not self._automata:
            raise ValueError("there is nothing to scan for")
        self._needles = ahocorasick.Automaton()
        for pattern in (*self._phrases, *self._automata):
            self._needles.add_word(pattern, pattern)
        self._needles.make_automaton()

    def scan(self, text: bytes) -> dict:
        words = tokenize_words(text)
        normalized = _join_words(words)
        hits = sorted(
            (end + 1 - len(pattern), pattern)
            for end, pattern in self._needles.iter(normalized)
        )
        phrase_starts, word_index, prev_offset = [], 0, 0
        for offset, pattern in hits:
            if pattern in self._phrases:
                word_index = word_index + normalized.count(" ", prev_offset, offset)
                prev_offset = offset
                phrase_starts.append(word_index)

        matched_patterns = {pattern for _, pattern in hits}
        base_labels = {
            self._phrases[pattern]
            for pattern in matched_patterns & self._phrases.keys()
        }
        matches = self._accepted(words, matched_patterns)
        covered_indices = {
            index
            for _, start, length in matches
            for index in range(start, start + length)
        }
        return {
            "n_words": len(words),
            "n_base": len(phrase_starts),
            "first_word": min(phrase_starts, default=None),
            "last_word": max(phrase_starts, default=None),
            "base_labels": ",".join(sorted(base_labels)),
            "labels": ",".join(
                sorted(base_labels.union(label for label, _, _ in matches))
            ),
            "score": len(covered_indices) / max(len(words), 1),
            "matches": matches,
        }

    def _accepted(
        self, words: list[bytes], anchors: set[str]
    ) -> list[tuple[str, int, int]]:
        automata = (
            pair for anchor in anchors for pair in self._automata.get(anchor, ())
        )
        spans = sorted(
            (label, *span)
            for label, automaton in automata
            for span in automaton.matches(words)
        )
        merged = []
        for label, start, end in spans:
            if merged and merged[-1][0] == label and start < merged[-1][2]:
                merged[-1][2] = max(merged[-1][2], end)
            else:
                merged.append([label, start, end])
        return [(label, start, end - start) for label, start, end in merged]


def _join_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces for substring matching. Latin-1 keeps one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")
