"""License statements found with template markup.

A template is the wording of a statement. ``[...]`` encloses an optional region, and
``<name:2-5>`` a replaceable one of two to five arbitrary words; all other words are mandatory and
must stand there exactly. Templates are compiled into one automaton over words, so punctuation,
case and line breaks do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.texts import id_and_text

# Short phrases that point to a license, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_FREE_SOFTWARE = ("free software you can redistribute it and or modify it under the terms of the gnu {} "
                  "[as published by the free software foundation] [either] version {} [of the license] [or at your option any later version]")
_CREATIVE_COMMONS = ["licensed under [a] [the] [creative commons] [cc] {} 4 0 [international] [license]",
                     "creative commons {} 4 0 international [public] [license]"]

# Notices as they usually stand in works, and the beginnings or telling sentences of the full texts.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license [version 2 0]", "apache license version 2 0 [january 2004]"],
    "mit": ["under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files [the software] to deal in the software without restriction"],
    "isc": ["permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies"],
    "0bsd": ["permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
             "the software is provided as is"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"],
    "bsd-3-clause": ["neither the name of <holder:1-12> nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission"],
    "gpl-3.0": [_FREE_SOFTWARE.format("general public license", "3"), "gnu general public license version 3 [29 june 2007]"],
    "gpl-2.0": [_FREE_SOFTWARE.format("general public license", "2"), "gnu general public license version 2 [june 1991]"],
    "lgpl-3.0": [_FREE_SOFTWARE.format("lesser general public license", "3"), "gnu lesser general public license version 3 [29 june 2007]"],
    "lgpl-2.1": [_FREE_SOFTWARE.format("lesser general public license", "2 1"), "gnu lesser general public license version 2 1 [february 1999]"],
    "agpl-3.0": [_FREE_SOFTWARE.format("affero general public license", "3"), "gnu affero general public license version 3 [19 november 2007]"],
    "gfdl-1.3": ["gnu free documentation license version 1 3"],
    "mpl-2.0": ["mozilla public license [v] [version] 2 0"],
    "epl-2.0": ["eclipse public license [v] [version] 2 0"],
    "eupl-1.2": ["european union public licence [eupl] [v] [version] 1 2"],
    "cddl-1.0": ["common development and distribution license [cddl] [v] [version] 1 0"],
    "ms-pl": ["microsoft public license [ms pl]"],
    "bsl-1.0": ["boost software license version 1 0"],
    "zlib": ["provided as is without any express or implied warranty in no event will the authors be held liable for any damages "
             "arising from the use of this software"],
    "artistic-2.0": ["artistic license [version] 2 0"],
    "ofl-1.1": ["sil open font license version 1 1"],
    "postgresql": ["permission to use copy modify and distribute this software and its documentation for any purpose without fee "
                   "and without a written agreement is hereby granted"],
    "unlicense": ["free and unencumbered software released into the public domain"],
    "cc0-1.0": ["cc0 1 0 [universal]"],
    "cc-by-4.0": [t.format(kind) for t in _CREATIVE_COMMONS for kind in ("by", "attribution")],
    "cc-by-sa-4.0": [t.format(kind) for t in _CREATIVE_COMMONS for kind in ("by sa", "attribution sharealike")],
    "cc-by-nc-4.0": [t.format(kind) for t in _CREATIVE_COMMONS for kind in ("by nc", "attribution noncommercial")],
    "cc-by-nd-4.0": [t.format(kind) for t in _CREATIVE_COMMONS for kind in ("by nd", "attribution noderivatives")],
    "copyright": ["copyright [c] <year:1-2> <holder:1-6> all rights reserved"],
}

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MARK = re.compile(r"\[|\]|<[^<>:]+:(\d+)-(\d+)>|[^\s\[\]<>]+")


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return _WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


@dataclass
class WordAutomaton:
    """States with the words that lead on; ``None`` stands for any word."""

    steps: list[dict[bytes | None, list[int]]] = field(default_factory=lambda: [{}])
    skips: list[list[int]] = field(default_factory=lambda: [[]])
    accepts: dict[int, tuple[str, int]] = field(default_factory=dict)
    starts: dict[bytes, list[int]] = field(default_factory=dict)

    def _state(self) -> int:
        self.steps.append({})
        self.skips.append([])
        return len(self.steps) - 1

    def _word(self, state: int, word: bytes | None) -> int:
        after = self._state()
        self.steps[state].setdefault(word, []).append(after)
        return after

    def add(self, template: str, label: str) -> None:
        """Adds a template. It must not be able to begin with a replaceable region."""
        first = state = self._state()
        opened, wording = [], 0
        for mark in _MARK.finditer(template):
            if mark[0] == "[":
                opened.append(state)
            elif mark[0] == "]":
                after = self._state()
                self.skips[state].append(after)
                self.skips[opened.pop()].append(after)
                state = after
            elif mark[1]:
                low, high = int(mark[1]), int(mark[2])
                ends = [state] if not low else []
                for k in range(1, high + 1):
                    state = self._word(state, None)
                    if k >= low:
                        ends.append(state)
                after = self._state()
                for end in ends:
                    self.skips[end].append(after)
                state = after
            else:
                for word in words_of(mark[0]):
                    state, wording = self._word(state, word), wording + 1
        if opened or not wording:
            raise ValueError(f"not a template: {template!r}")
        self.accepts[state] = (label, wording)
        reached = self.reach([first])
        if reached & self.accepts.keys() or any(None in self.steps[s] for s in reached):
            raise ValueError(f"a template needs a word to begin with: {template!r}")
        for word in {w for s in reached for w in self.steps[s]}:
            self.starts.setdefault(word, []).append(first)

    def reach(self, states: list[int]) -> set[int]:
        """These states and those that skipping optional regions leads to."""
        found, todo = set(), list(states)
        while todo:
            if (s := todo.pop()) not in found:
                found.add(s)
                todo += self.skips[s]
        return found

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, str, int]]:
        """``(first word, length, label, words in the template)`` of the longest match per label and place."""
        for at in [i for i, w in enumerate(words) if w in self.starts]:
            states, found = self.reach(self.starts[words[at]]), {}
            for k in range(at, len(words)):
                states = self.reach([t for s in states for w in (words[k], None) for t in self.steps[s].get(w, ())])
                if not states:
                    break
                for s in states & self.accepts.keys():
                    label, wording = self.accepts[s]
                    found[label] = (at, k + 1 - at, label, wording)
            yield from found.values()


def _compiled(templates: dict[str, list[str]]) -> WordAutomaton:
    automaton = WordAutomaton()
    for label, wordings in templates.items():
        for wording in wordings:
            automaton.add(wording, label)
    return automaton


def _scan(phrases: dict[str, str], templates: dict[str, list[str]]) -> Callable:
    by_phrase: dict[str, list[str]] = {}
    for phrase, label in phrases.items():
        by_phrase.setdefault(label, []).append(phrase)

    def row(text: str | None, short: WordAutomaton, long: WordAutomaton) -> tuple:
        words = words_of(text)
        base, full, ends = list(short.matches(words)), [], {}
        for match in long.matches(words):
            if sum(match[:2]) > ends.get(match[2], 0):  # else part of the statement found before
                full.append(match)
                ends[match[2]] = sum(match[:2])
        places = [m[0] for m in base]
        share = max((min(1.0, length / wording) for _, length, _, wording in full), default=0.0)
        return (len(words), len(base), min(places, default=None), max(places, default=None),
                ",".join(sorted({m[2] for m in base})), ",".join(sorted({m[2] for m in base + full})),
                0.5 + share / 2 if full else 0.5 if base else 0.0,
                [{"label": m[2], "first_word": m[0], "n_words": m[1]} for m in full])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, long = _compiled(by_phrase), _compiled(templates)
        kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64(), pa.list_(
            pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))]
        for batch in batches:
            rows = [row(t.as_py(), short, long) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])

    return run


def license_statements(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """One row per document with the license phrases and statements in its whole text.

    ``n_words`` counts the words; ``n_base`` the places where a phrase stands, of which
    ``first_word`` and ``last_word`` are the outermost (NULL without any); ``base_labels`` and
    ``labels`` are the phrases' labels and those with the templates' labels, distinct, sorted and
    comma-joined; ``spans`` are the statements. ``score`` is 0 without license wording, 0.5 for
    phrases alone, and up to 1 for a statement with all the words of its template. A NULL text
    counts as empty, and repeated rows come back as often as they came.
    """
    texts, id_type = id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(
        _scan(phrases, templates),
        f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, spans array<struct<label: string, first_word: long, n_words: long>>",
    ).withColumnRenamed("doc_id", id_col)
