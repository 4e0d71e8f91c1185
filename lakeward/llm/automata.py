"""Compile a license template into a word-level nondeterministic finite automaton (NFA).

The markup is based on SPDX license templates. All text outside the markup is required::

    <<beginOptional>> ... <<endOptional>>      optional section; may be nested
    <<var;name="holder";words="1,20">>         matches any 1 to 20 words
    <<var;name="verb";match="may|is able to">> matches one of the listed alternatives

Matching is done on word tokens: A-Z are lowercased, and ASCII punctuation and whitespace act as delimiters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from lakeward.llm.words import ALPHANUMERIC

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE = re.compile(r'(\w+)="([^"]*)"')
_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()
_ANY_WORD = None


def tokenize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class TemplateAutomaton:
    """An NFA in which each transition consumes one word. Raises ``ValueError`` for invalid markup.

    ``anchor`` is the longest sequence of required words; a text that doesn't contain it cannot match.
    """

    def __init__(self, template: str):
        self.anchor: list[bytes] = []
        self._edges: list[list[tuple[bytes | None, int]]] = []
        self._skips: list[list[int]] = []
        state, optional_stack = self._new_state(), []
        for position, part in enumerate(_MARKUP.split(template)):
            tag = part.partition(";")[0]
            if position % 2 == 0:
                words = tokenize_words(part.encode())
                state = self._read(state, words)
                if not optional_stack:
                    self.anchor = max(
                        self.anchor, words, key=lambda tokens: sum(map(len, tokens))
                    )
            elif tag == "beginOptional":
                optional_stack.append(state)
            elif tag == "endOptional" and optional_stack:
                state = self._join([optional_stack.pop(), state])
            elif tag == "var":
                state = self._replaceable(state, dict(_ATTRIBUTE.findall(part)))
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if optional_stack or not self.anchor:
            raise ValueError(
                "a template must close its optional regions and have mandatory words"
            )
        self._accepting = state
        self._moves = self._without_skips()

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the longest matching ``(start, end)`` span for each position where a match ends.

        All active states advance together, each tracking its earliest start, so runtime is linear in text length.
        """
        active, initial_transitions = {}, self._moves[0]
        for position, word in enumerate(words):
            if word in initial_transitions or _ANY_WORD in initial_transitions:
                active[0] = position
            elif not active:
                continue
            previous, active = active, {}
            for state, start in previous.items():
                transitions = self._moves[state]
                for target in transitions.get(word, ()) + transitions.get(
                    _ANY_WORD, ()
                ):
                    active.setdefault(target, start)
            if self._accepting in active:
                yield active[self._accepting], position + 1

    def _replaceable(self, state: int, attributes: dict[str, str]) -> int:
        if "match" in attributes:
            return self._join(
                [
                    self._read(state, tokenize_words(text.encode()))
                    for text in attributes["match"].split("|")
                ]
            )
        if not (limits := re.fullmatch(r"(\d+),(\d+)", attributes.get("words", ""))):
            raise ValueError(
                'a replaceable region needs match="a|b" or words="least,most"'
            )
        min_words, max_words = map(int, limits.groups())
        exit_states = [self._read(state, [_ANY_WORD] * min_words)]
        for _ in range(min_words, max_words):
            exit_states.append(self._read(exit_states[-1], [_ANY_WORD]))
        return self._join(exit_states)

    def _new_state(self) -> int:
        self._edges.append([])
        self._skips.append([])
        return len(self._edges) - 1

    def _read(self, state: int, words: Sequence[bytes | None]) -> int:
        for word in words:
            target = self._new_state()
            self._edges[state].append((word, target))
            state = target
        return state

    def _join(self, states: list[int]) -> int:
        join_state = self._new_state()
        for state in states:
            self._skips[state].append(join_state)
        return join_state

    def _without_skips(self) -> list[dict[bytes | None, tuple[int, ...]]]:
        """Build the epsilon-free transition table. Epsilon edges only point forward, so one reverse pass suffices."""
        transitions = [{} for _ in self._edges]
        accepts = [False] * len(transitions)
        for state in reversed(range(len(transitions))):
            accepts[state] = state == self._accepting or any(
                accepts[successor] for successor in self._skips[state]
            )
            edges = [
                (word, (dst, self._accepting) if accepts[dst] else (dst,))
                for word, dst in self._edges[state]
            ]
            edges += [
                edge
                for successor in self._skips[state]
                for edge in transitions[successor].items()
            ]
            for word, targets in edges:
                transitions[state][word] = tuple(
                    {*transitions[state].get(word, ()), *targets}
                )
        return transitions
