"""Licence wording found by templates with optional and replaceable regions.

A template is ordinary wording with ``[words]`` for what may be missing and ``{n}`` for up to n words
of any kind. It is compiled into an automaton over words; a text matches where its words lead from
the automaton's start to its end, so all mandatory wording must be there exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from bankwatch.llm.texts import documents, per_text

# Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z lower-cased.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# Phrases that name a licence by themselves.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))

TEMPLATES = (
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all
     copies or substantial portions of the Software."""),
    ("isc", """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met: [1.] Redistributions of source code must retain the above copyright notice,
     this list of conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the above
     copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
     provided with the distribution."""),
    ("apache-2", """Licensed under the Apache License, Version 2.0 [(the "License"); you may not use {4} except in
     compliance with the License.]"""),
    ("gpl-2", """under the terms of the GNU General Public License as published by the Free Software Foundation;
     [either] version 2"""),
    ("gpl-3", """under the [terms of the] GNU General Public License [as published by the Free Software Foundation],
     [either] version 3"""),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", """licensed under [a] [the] Creative Commons Attribution-NonCommercial [{2}] 4.0 [International]
     License"""),
    ("cc-by", "licensed under [a] [the] Creative Commons Attribution 4.0 [International] License"),
)


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower())


class TokenAutomaton:
    """The states of one template: arcs by word, arcs for any word, and free moves past optional regions."""

    def __init__(self, template: str):
        self.by_word: list[dict[bytes, int]] = [{}]
        self.any_word: list[int | None] = [None]
        self.free: list[list[int]] = [[]]
        self.mandatory: list[bytes] = []
        opened: list[int] = []
        for part in re.findall(r"\[|\]|\{\d+\}|[^\[\]{}]+", template):
            if part == "[":
                opened.append(len(self.by_word) - 1)
            elif part == "]":
                self.free[opened.pop()].append(len(self.by_word) - 1)
            elif part[0] == "{":
                begin = len(self.by_word) - 1
                for _ in range(int(part[1:-1])):
                    self._add(None)
                for state in range(begin, len(self.by_word) - 1):
                    self.free[state].append(len(self.by_word) - 1)
            else:
                for word in words_of(part):
                    self._add(word)
                    if not opened:
                        self.mandatory.append(word)
        self.end = len(self.by_word) - 1
        self.start = self._closed({0})
        self.first_words = {w for s in self.start for w in self.by_word[s]}

    def _add(self, word: bytes | None) -> None:
        state = len(self.by_word)
        if word is None:
            self.any_word[-1] = state
        else:
            self.by_word[-1][word] = state
        self.by_word.append({})
        self.any_word.append(None)
        self.free.append([])

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def match(self, words: list[bytes], at: int) -> int:
        """How many words from position ``at`` the template accepts at most; 0 without a match."""
        states, longest = self.start, 0
        for used, word in enumerate(words[at : at + self.end], 1):
            states = self._closed({t for s in states for t in (self.by_word[s].get(word), self.any_word[s]) if t is not None})
            if not states:
                break
            if self.end in states:
                longest = used
        return longest


class LicenceFinder:
    """Phrases and templates found in a text; texts without any of their key words cost one lookup a word."""

    def __init__(self, phrases=PHRASES, templates=TEMPLATES):
        self.machines = [(label, TokenAutomaton(text), base) for texts, base in ((phrases, True), (templates, False))
                         for label, text in texts]
        self.key_words = {max(machine.mandatory, key=len) for _, machine, _ in self.machines}

    def __call__(self, text: str) -> tuple:
        words = words_of(text)
        if self.key_words.isdisjoint(words):
            return len(words), 0, None, None, "", "", 0.0
        places, base, labels, covered = [], set(), set(), set()
        for at, word in enumerate(words):
            for label, machine, is_base in self.machines:
                if word in machine.first_words and (length := machine.match(words, at)):
                    labels.add(label)
                    covered.update(range(at, at + length))
                    if is_base:
                        places.append(at)
                        base.add(label)
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), len(covered) / len(words))


def find_licences(docs: DataFrame, phrases=PHRASES, templates=TEMPLATES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences named or quoted in every row's text.

    ``n_base``, ``first_word`` and ``last_word`` tell where phrases stand (words counted from 0),
    ``base_labels`` and ``labels`` which licences phrases alone and phrases with templates show, and
    ``score`` the share of the words that licence wording covers. NULL and empty texts have no words
    and no labels; repeated rows are searched each.
    """
    columns = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
               "score double")
    return per_text(docs, lambda: LicenceFinder(phrases, templates), columns, id_column, text_column)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence wording in the texts of ``documents``."""
    return find_licences(documents(spark, folder))
