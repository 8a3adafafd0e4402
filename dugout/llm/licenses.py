"""License scan by likeness to templates.

Passages of a text (its lines, its paragraphs and the whole text) and the
licence templates are normalised to lower-case words and compared by the Dice
coefficient of their sets of word pairs. Two sets of sizes a and b cannot reach
a coefficient t unless the smaller has at least t / (2 - t) of the larger, so
only templates of a fitting size are compared. Notices within other text, or
wrapped over the lines of a comment, are found by windows of words that start
and end at word pairs of a template, whatever line ends and marks lie between.

Null and empty texts match nothing. A passage equally like two templates goes
to the one listed first. Rows are judged one by one.
"""

from __future__ import annotations

import re
from functools import lru_cache
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import prepare


def gnu(work: str, kind: str, version: str) -> tuple[str, str]:
    """Usual notice of a GNU licence: for one version, and for later ones too."""
    start = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License"
    return (f"{start} version {version} as published by the Free Software Foundation.",
            f"{start} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


#: Licence and the texts by which it is known: usual notices and, for short licences, the grant itself.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License. See LICENSE in the project root for license information."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    *((name, notice) for name, kind, version in (
        ("GPL-3.0", "", "3"), ("GPL-2.0", "", "2"), ("LGPL-3.0", "Lesser ", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
        ("LGPL-2.0", "Library ", "2"), ("AGPL-3.0", "Affero ", "3"))
      for work in ("program", "library") for notice in gnu(work, kind, version)),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)
LIKENESS = 0.8
WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
RESULT = "array<struct<license:string,dice:double,start:int,end:int>>"


def word_pairs(text: str) -> frozenset[tuple[str, str]]:
    """Neighbouring words of a normalised text."""
    w = WORD.findall(text.lower())
    return frozenset(zip(w, w[1:]))


class Templates:
    """Templates by size, with the smallest and largest size that can still match one of them."""

    def __init__(self, templates, likeness: float):
        self.likeness, self.least = likeness, likeness / (2 - likeness)
        self.all = [(name, word_pairs(text)) for name, text in templates]
        self.pairs = frozenset().union(*(p for _, p in self.all))
        sizes = [len(p) for _, p in self.all]
        self.smallest, self.largest = min(sizes) * self.least, max(sizes) / self.least
        self.having: dict[tuple[str, str], list[int]] = {}
        for t, (_, own) in enumerate(self.all):
            for pair in own:
                self.having.setdefault(pair, []).append(t)

    def best(self, passage: str) -> tuple[str, float] | None:
        """The most similar template at least as alike as asked."""
        pairs = word_pairs(passage)
        if not self.smallest <= len(pairs) <= self.largest or self.pairs.isdisjoint(pairs):
            return None
        found, top = None, self.likeness
        for name, own in self.all:
            if min(len(own), len(pairs)) >= self.least * max(len(own), len(pairs)):
                dice = 2 * len(own & pairs) / (len(own) + len(pairs))
                if dice >= top and (found is None or dice > top):
                    found, top = name, dice
        return found and (found, top)


    def windows(self, w: list[str]):
        """``(likeness, first word, last word, name)`` of the runs of words that are like a template.

        A run shorter than the template counts as if other words filled it up,
        so that the start of a notice is not taken for the whole.
        """
        places: dict[int, list[int]] = {}
        for i, pair in enumerate(zip(w, w[1:])):
            for t in self.having.get(pair, ()):
                places.setdefault(t, []).append(i)
        for t, at in places.items():
            name, own = self.all[t]
            need, longest = ceil(self.likeness * len(own) - 1e-9), len(own) / self.least
            for k in range(len(at) - need + 1):
                if at[k + need - 1] - at[k] >= longest:
                    continue
                seen, shared, top, end = set(), 0, self.likeness, None
                for i in range(at[k], min(len(w) - 1, at[k] + int(longest) + 1)):
                    pair = w[i], w[i + 1]
                    if pair not in seen:
                        seen.add(pair)
                        shared += pair in own
                        dice = 2 * shared / (len(own) + max(len(own), len(seen)))
                        if pair in own and dice >= top and (end is None or dice > top):
                            top, end = dice, i + 1
                if end is not None:
                    yield top, at[k], end, name


@lru_cache(maxsize=4)
def _templates(templates, likeness):
    return Templates(templates, likeness)


def passages(text: str):
    """``(start, end)`` of the sentences, lines and paragraphs of a text, and of the whole."""
    seen = set()
    for pattern in (r"[^\s][^\n]*?(?:[.:;!?](?=\s|\Z)|(?=\n|\Z))", r"[^\n]+", r"\S(?:.|\n(?!\s*\n))*", r"(?s)\S.*"):
        for m in re.finditer(pattern, text):
            if m.span() not in seen:
                seen.add(m.span())
                yield m.span()


def scan(text: str | None, templates: Templates) -> list[dict]:
    """Matches of a whole text, in text order; of matches that overlap the most alike stays."""
    found = []
    # Most texts share no word pair with any template, which one look at the whole text shows.
    w = WORD.findall((text or "").lower())
    if templates.pairs.isdisjoint(zip(w, w[1:])):
        return []
    for start, end in passages(text):
        if match := templates.best(text[start:end]):
            found.append((-match[1], False, start, end, match[0]))
    if windows := list(templates.windows([x.lower() for x in WORD.findall(text)])):
        spans = [m.span() for m in WORD.finditer(text)]
        found += [(-dice, True, spans[first][0], spans[last][1], name) for dice, first, last, name in windows]
    kept: list[tuple] = []
    # Of equally alike ones a whole passage goes before a window.
    for likeness, _, start, end, name in sorted(found):
        if all(end <= s or start >= e for _, s, e, _ in kept):
            kept.append((likeness, start, end, name))
    return [{"license": n, "dice": -d, "start": s, "end": e} for d, s, e, n in sorted(kept, key=lambda k: k[1])]


def with_licenses(docs: DataFrame, text: str = "text", out: str = "licenses", templates=TEMPLATES,
                  likeness: float = LIKENESS) -> DataFrame:
    """``docs`` with the licences found in each text: name, Dice coefficient and place (end exclusive)."""
    @F.pandas_udf(RESULT)
    def run(texts: pd.Series) -> pd.Series:
        t = _templates(templates, likeness)
        return pd.Series([scan(x, t) for x in texts], dtype=object)

    prepare(docs.sparkSession)
    return docs.withColumn(out, run(F.col(text)))
