"""Licence statements in texts, found with templates.

A template is the wording of a licence with markup: `[[...]]` may be left out,
and `<<a-b>>` stands for any a to b words, such as a holder's name. All
templates are compiled into one automaton over words. A place in a text is
accepted when the mandatory wording stands there word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.batches import bound_batches

#: Names of licences, each with the label it gives.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: Licence wording in force: short statements, notices and the full text of short licences.
TEMPLATES = (
    ("licensed under the apache license [[version]] 2.0", "apache-2.0"),
    ("licensed under the apache license version 2.0 [[the license]] you may not use this file except in compliance with the license",
     "apache-2.0-notice"),
    ("gnu general public license [[as published by the free software foundation either]] version 2", "gpl-2.0"),
    ("gnu general public license [[as published by the free software foundation either]] version 3", "gpl-3.0"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("program is free software you can redistribute it and/or modify it under the terms of the gnu general public license", "gpl-notice"),
    ("under the [[terms of the]] mit license", "mit-statement"),
    ("licensed under [[a]] [[creative commons attribution]] [[cc by]] 4.0 [[international]]", "cc-by-4.0"),
    ("cc by sa <<0-1>> 4.0", "cc-by-sa-4.0"),
    ("cc by nc <<0-1>> 4.0", "cc-by-nc-4.0"),
    ("cc by nd <<0-1>> 4.0", "cc-by-nd-4.0"),
    ("""permission is hereby granted free of charge to any person obtaining a copy of this software and associated
     documentation files the software to deal in the software without restriction including without limitation the rights
     to use copy modify merge publish distribute sublicense and/or sell copies of the software and to permit persons to whom
     the software is furnished to do so subject to the following conditions the above copyright notice and this permission
     notice [[including the next paragraph]] shall be included in all copies or substantial portions of the software""", "mit-text"),
    ("""permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby granted
     provided that the above copyright notice and this permission notice appear in all copies""", "isc-text"),
    ("""redistribution and use in source and binary forms with or without modification are permitted provided that the
     following conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of
     conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice
     this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
     distribution [[[[3]] neither the name of <<1-12>> nor the names of its contributors may be used to endorse or promote
     products derived from this software without specific prior written permission]]""", "bsd-text"),
)

#: What separates words, once A-Z are in lower case. Bytes of other scripts belong to words.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_MARKUP = re.compile(rb"\[\[|\]\]|<<(\d+)-(\d+)>>|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_PIECE = 1 << 20

_FOUND = "struct<n_words: bigint, places: array<struct<start: bigint, end: bigint, label: string>>>"


class Place(NamedTuple):
    start: int
    end: int
    label: str


class TemplateAutomaton:
    """Accepts the wording of any of the templates (markup, label).

    Each word or free slot of a template is a position. A state of the
    automaton is the set of positions that the last word may stand at; states
    and moves are worked out when a text first needs them."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self._word: list[bytes | None] = [None]  # position 0 is before the first word
        self._next: list[set[int]] = [set()]
        self._label: dict[int, set[str]] = {}
        for markup, label in templates:
            for end in self._add(markup.encode().translate(_LOWER)):
                self._label.setdefault(end, set()).add(label)
        self.first = {self._word[p] for p in self._next[0]}
        if None in self.first or 0 in self._label:
            raise ValueError("A template must begin with a word and cannot be all optional")
        self.alphabet = set(self._word) - {None}
        self._sets, self._numbers = [frozenset([0])], {frozenset([0]): 0}
        self.moves: list[dict[bytes | None, int]] = [{}]
        self.labels: list[tuple[str, ...]] = [()]
        self.reach = len(self._word)  # no match is longer

    def _add(self, markup: bytes) -> set[int]:
        """Add one template's positions; gives those it may end at."""
        ends, opened = {0}, []

        def then(word: bytes | None) -> set[int]:
            self._word.append(word)
            self._next.append(set())
            for end in ends:
                self._next[end].add(len(self._word) - 1)
            return {len(self._word) - 1}

        for token in _MARKUP.finditer(markup):
            if token[0] == b"[[":
                opened.append(ends)
            elif token[0] == b"]]":
                ends = ends | opened.pop()
            elif token[1]:
                least, most, skipped = int(token[1]), int(token[2]), set()
                for i in range(most):
                    skipped |= ends if i >= least else set()
                    ends = then(None)
                ends = ends | skipped
            else:
                ends = then(token[0])
        return ends

    def step(self, state: int, word: bytes) -> int:
        """The state after one more word; -1 when nothing can match any more."""
        known = word if word in self.alphabet else None
        moves = self.moves[state]
        if known not in moves:
            after = frozenset(p for q in self._sets[state] for p in self._next[q] if self._word[p] in (None, known))
            number = self._numbers.setdefault(after, len(self._sets)) if after else -1
            if number == len(self._sets):
                self._sets.append(after)
                self.moves.append({})
                self.labels.append(tuple(sorted({label for p in after for label in self._label.get(p, ())})))
            moves[known] = number
        return moves[known]

    def matches(self, words: list[bytes], start: int) -> dict[str, int]:
        """For each template that matches from `start`, the end of its longest match."""
        state, found = 0, {}
        for at in range(start, len(words)):
            state = self.step(state, words[at])
            if state < 0:
                break
            for label in self.labels[state]:
                found[label] = at + 1
        return found

    def scan(self, text: bytes) -> tuple[int, list[Place]]:
        """The number of words of a text and all places where a template
        matches, in order. Long texts are read in pieces; the last words of a
        piece are looked at again together with the next."""
        places, held, before = [], [], 0
        for words, last in _word_pieces(text):
            words = held + words
            sure = len(words) if last else max(len(words) - self.reach, 0)
            if not self.first.isdisjoint(words):
                for start in [i for i, word in enumerate(words[:sure]) if word in self.first]:
                    places += [Place(before + start, before + end, label) for label, end in sorted(self.matches(words, start).items())]
            before, held = before + sure, words[sure:]
        return before, places


def _word_pieces(text: bytes) -> Iterator[tuple[list[bytes], bool]]:
    at, text = 0, text.translate(_LOWER)
    while True:
        gap = _GAP.search(text, at + _PIECE)
        end = gap.start() if gap else len(text)
        yield _WORD.findall(text, at, end), gap is None
        if gap is None:
            return
        at = end


@lru_cache(4)
def _automaton(templates: tuple[tuple[str, str], ...]) -> TemplateAutomaton:
    return TemplateAutomaton(templates)


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = PHRASES + TEMPLATES, text: str = "text",
                  result: str = "licenses") -> DataFrame:
    """`docs` with a column `result`: the number of words of each whole text,
    and the places (first word, word after the last, label) where a template
    matches, counted from 0.

    A null text has no words. Of matches from the same word, each template
    keeps its longest. Repeated rows are searched each; an empty table stays
    empty; other columns stay, but one named `result` is replaced."""
    bound_batches(docs.sparkSession)

    def search(texts: pa.Array) -> pa.Array:
        automaton = _automaton(templates)
        found = (automaton.scan(t or b"") for t in texts.cast(pa.binary()).to_pylist())
        places = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())]))
        return pa.array([{"n_words": n, "places": [p._asdict() for p in at]} for n, at in found],
                        pa.struct([("n_words", pa.int64()), ("places", places)]))

    return docs.withColumn(result, F.arrow_udf(search, _FOUND).asNondeterministic()(text))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: how often and where they are named, the
    names' labels, and all labels. The score is 1 where licence wording is
    in force, 0.5 where a licence is only named, else 0."""
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select("doc_id", "licenses.*")
    names = sorted({label for _, label in PHRASES})
    named = F.filter("places", lambda p: p["label"].isin(names))
    starts = F.transform("named", lambda p: p["start"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined("named").alias("base_labels"), joined("places").alias("labels"),
        F.when(F.size("places") > F.size("named"), 1.0).when(F.size("named") > 0, 0.5).otherwise(0.0).alias("score"))
