"""Detect licence statements using templates compiled into word-level automata.

A template is licence text with two kinds of special region:

- ``[this|or that]`` matches one of its alternatives, and is optional if one of them is empty. Regions may nest.
- ``{1-8}`` is a wildcard that matches any one to eight words, such as a name.

All other text is required and must match word for word. Case, punctuation and whitespace are ignored.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm import arrays
from sensorloom.llm.frames import to_utf8_bytes, with_struct_fields
from sensorloom.llm.license_templates import TEMPLATES
from sensorloom.llm.words import SPLIT_ON_PUNCTUATION, Words, split_words

_TEMPLATE_SYNTAX = re.compile(r"(\[|\||\]|\{\d+-\d+\})")
# An edge's symbol is a word hash or one of these sentinels (epsilon and wildcard).
_NO_WORD, _ANY_WORD = -1, -2
_POSITION_MASK = 0xFFFFFFFF
_RESULT_SCHEMA = """n_words bigint, score double,
    matches array<struct<template: bigint, label: string, start: bigint, end: bigint>>"""


class TemplateAutomaton:
    """An acyclic NFA with word, wildcard and epsilon transitions. State 0 is the start state."""

    def __init__(self, template: str):
        # Each state is created after its predecessors, so the edges are in topological order.
        self._edges: list[tuple[int, int, int]] = []
        self._n_states = 1
        self._accepting, delimiter = self._compile_wording(
            iter(_TEMPLATE_SYNTAX.split(template)), 0
        )
        if delimiter is not None:
            raise ValueError(
                f"{delimiter!r} outside a region in the template {template!r}"
            )
        if self._accepting in self._reached_over(_NO_WORD, _ANY_WORD):
            raise ValueError(f"the template {template!r} has no mandatory wording")
        initial_states = self._reached_over(_NO_WORD)
        self._first_reads = {
            symbol for source, symbol, _ in self._edges if source in initial_states
        } - {_NO_WORD}

    def _new_state(self, sources: Iterable[int], symbol: int) -> int:
        self._edges += [(source, symbol, self._n_states) for source in sources]
        self._n_states += 1
        return self._n_states - 1

    def _compile_wording(
        self, parts: Iterator[str], state: int
    ) -> tuple[int, str | None]:
        """Compile from ``state`` to the end of the current alternative; return the end state and closing delimiter."""
        for part in parts:
            if part in ("|", "]"):
                return state, part
            if part == "[":
                state = self._compile_alternatives(parts, state)
            elif _TEMPLATE_SYNTAX.fullmatch(part):
                state = self._compile_replaceable(
                    *map(int, part[1:-1].split("-")), state
                )
            else:
                for word_hash in split_words(
                    [part.encode()], SPLIT_ON_PUNCTUATION
                ).hashes.tolist():
                    state = self._new_state([state], word_hash)
        return state, None

    def _compile_alternatives(self, parts: Iterator[str], state: int) -> int:
        end_states, delimiter = [], "|"
        while delimiter == "|":
            end_state, delimiter = self._compile_wording(parts, state)
            end_states.append(end_state)
        if delimiter is None:
            raise ValueError("a template's region is not closed")
        return self._new_state(end_states, _NO_WORD)

    def _compile_replaceable(self, min_words: int, max_words: int, state: int) -> int:
        if min_words > max_words:
            raise ValueError(
                f"no number of words lies between {min_words} and {max_words}"
            )
        states = [state]
        for _ in range(max_words):
            states.append(self._new_state(states[-1:], _ANY_WORD))
        return self._new_state(states[min_words:], _NO_WORD)

    def _reached_over(self, *symbols: int) -> set[int]:
        reachable = {0}
        for source, symbol, target in self._edges:
            if source in reachable and symbol in symbols:
                reachable.add(target)
        return reachable

    def _possible_starts(self, hashes: np.ndarray) -> np.ndarray:
        if _ANY_WORD in self._first_reads:
            return np.arange(len(hashes))
        return np.flatnonzero(
            np.logical_or.reduce(
                [hashes == word_hash for word_hash in self._first_reads]
            )
        )

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the longest match at each word position, without crossing text boundaries.

        Matching is vectorised over all start positions. Each run of the automaton is packed into one integer:
        the start position in the high 32 bits and the position of the next word in the low 32 bits.
        """
        starts = self._possible_starts(words.hashes)
        runs = {0: starts << 32 | starts}
        for source, symbol, target in self._edges:
            active = runs.get(source)
            if active is not None and symbol != _NO_WORD:
                active = active[active & _POSITION_MASK < len(words.hashes)]
                active = (
                    active
                    if symbol == _ANY_WORD
                    else active[words.hashes[active & _POSITION_MASK] == symbol]
                ) + 1
            if active is not None and active.size:
                runs[target] = (
                    np.union1d(runs[target], active) if target in runs else active
                )
        accepted = runs.get(self._accepting, starts[:0])
        starts = accepted >> 32
        ends = accepted & _POSITION_MASK
        in_bounds = (
            ends <= words.offsets[arrays.find_item_indices(words.offsets, starts) + 1]
        )
        starts, ends = starts[in_bounds], ends[in_bounds]
        is_longest = np.roll(arrays.mark_group_starts(starts), -1)
        return starts[is_longest], ends[is_longest]


class _Scanner:
    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.labels = pa.array([label for label, _ in templates], pa.string())
        self.automata = [TemplateAutomaton(template) for _, template in templates]

    def scan(self, texts: list[bytes]) -> pa.Array:
        """Match all templates and return one ``_RESULT_SCHEMA`` struct per text."""
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        spans = [np.empty((3, 0), np.int64)]
        for template_id, automaton in enumerate(self.automata):
            starts, ends = automaton.matches(words)
            spans.append(np.stack([np.full(len(starts), template_id), starts, ends]))
        spans = np.hstack(spans)
        template_ids, starts, ends = spans[:, np.argsort(spans[1], kind="stable")]
        text_indices = arrays.find_item_indices(words.offsets, starts)
        starts = starts - words.offsets[text_indices]
        ends = ends - words.offsets[text_indices]
        matches = arrays.to_struct_array(
            template=template_ids,
            label=self.labels.take(template_ids),
            start=starts,
            end=ends,
        )
        merged_text_indices, merged_starts, merged_ends = arrays.merge_spans(
            text_indices, starts, ends
        )
        return arrays.to_struct_array(
            n_words=words.counts,
            score=np.bincount(
                merged_text_indices, merged_ends - merged_starts, len(texts)
            )
            / np.maximum(words.counts, 1),
            matches=arrays.group_into_lists(text_indices, matches, len(texts)),
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    text_column: str = "text",
) -> DataFrame:
    """Match ``(label, template)`` pairs and add or replace the ``n_words``, ``score`` and ``matches`` columns.

    Each match holds the template's index and label and the half-open range of matched words. Only the longest
    match per template and start position is returned, ordered by start. The score is the fraction of words
    covered by any match, which distinguishes a licence file from a page that only contains a notice.

    Words are split on non-alphanumeric ASCII characters, and only A to Z are lower-cased. Null or empty text has
    no words, no matches and a score of 0. Long texts are not truncated. Rows are processed independently,
    including duplicates, and empty input produces empty output.
    """
    scanner = _Scanner(templates)

    @F.arrow_udf(_RESULT_SCHEMA)
    def scan_udf(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(scanner.scan, texts)

    return with_struct_fields(docs, scan_udf(to_utf8_bytes(text_column)))
