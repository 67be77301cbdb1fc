"""License scan: find passages of documents that follow a license template.

Templates are winnowed into fingerprints, kept in an inverted index.  Fingerprints that a
document shares with a template propose where the template may stand; a banded alignment
of the words there reports how much of it matches and which stretch of the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.llm import bytetext as bt

#: Words of one fingerprint, and windows of which one is kept.  Any common run of
#: SHINGLE + WINNOW - 1 words shares a fingerprint.
SHINGLE, WINNOW = 3, 3
#: Inserted or missing words that an alignment can bridge.
BAND = 8
#: Words of all templates together; they are sent to every executor.
TEMPLATE_WORDS = 2_000_000

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met"""
_BSD_2 = _BSD + """: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_3 = _BSD_2 + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""


def _short(name: str) -> list[str]:
    return [f"{verb} under {article} {name} License" for verb in ("Licensed", "Released", "Distributed", "Available") for article in ("the", "a", "an")]


def _gnu(license: str, version: str, what: str = "program") -> list[str]:
    """The notice in source files under a GNU license, with and without later versions."""
    opening = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {license}"
    publisher = "as published by the Free Software Foundation"
    return [f"{opening} {publisher}, either version {version} of the License, or (at your option) any later version.",
            f"{opening} {publisher}, version {version}.", f"{opening} version {version} {publisher}.",
            f"Licensed under the GNU {license}, version {version}", f"This work is licensed under the GNU {license}, version {version}"]


#: Notices by which works name their license, license texts without their disclaimers, and
#: the titles of the long ones.
NOTICES = {
    "AGPL-3.0": [*_gnu("Affero General Public License", "3"), "GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD": [_BSD, *_short("BSD")],
    "BSD-2-Clause": [_BSD_2, *_short("BSD 2-Clause")],
    "BSD-3-Clause": [_BSD_3, *_short("BSD 3-Clause")],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": [*_gnu("General Public License", "2"), "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": [*_gnu("General Public License", "3"), "GNU General Public License Version 3, 29 June 2007"],
    "ISC": [_ISC, *_short("ISC")],
    "LGPL-2.1": [*_gnu("Lesser General Public License", "2.1", "library"), "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": [*_gnu("Lesser General Public License", "3"), "GNU Lesser General Public License Version 3, 29 June 2007"],
    "MIT": [_MIT, " ".join(_MIT.split()[:20]), *_short("MIT")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
}

_FOUND = "array<struct<license:string,coverage:double,start:long,end:long>>"
_STRUCT = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])


def winnowed(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places of the fingerprints of texts whose words begin at ``first``: of every WINNOW
    neighbouring shingle hashes the smallest, the leftmost of equal ones."""
    count = np.maximum(np.diff(first) - SHINGLE + 1, 0)
    places = bt.ranges(first[:-1], count)
    if not len(places):
        return places
    hashes = bt.window_hashes(words, places, SHINGLE)
    ends = np.repeat(np.cumsum(count), count)
    at = np.arange(len(places))
    best, least = at.copy(), hashes.copy()
    for k in range(1, WINNOW):
        ahead = np.minimum(at + k, len(at) - 1)
        lower = (at + k < ends) & (hashes[ahead] < least)
        best[lower], least[lower] = ahead[lower], hashes[ahead][lower]
    full = (at + WINNOW <= ends) | (at == ends - np.repeat(count, count))  # a short text has one window
    return places[np.unique(best[full])]


def align(template: np.ndarray, words: np.ndarray, shift: int, free: int = 0) -> tuple[int, int, int]:
    """Most template words matched in order within BAND of the diagonal ``shift``, and the
    first and last matched place in ``words``; places before ``free`` are taken."""
    width = 2 * BAND + 1
    # For each place in the band: matches, first and last matched word.
    row = [(0, -1, -1)] * (width + 1)
    for i, word in enumerate(template.tolist()):
        new = [(0, -1, -1)] * (width + 1)
        for d in range(width):
            j = i + shift + d - BAND
            best = max(row[d + 1], new[d - 1] if d else (0, -1, -1), key=lambda x: x[0])
            if free <= j < len(words) and words[j] == word:
                n, first, _ = row[d]
                if n + 1 > best[0]:
                    best = (n + 1, j if first < 0 else first, j)
            new[d] = best
        row = new
    return max(row, key=lambda x: x[0])


class _Index:
    """Fingerprints of all templates and where they stand."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        named = _split(self.names)
        words, first = _hashed([text for _, text in templates])
        self.words = [words[a:b] for a, b in zip(first, first[1:])]
        # Words of a license's name tell it from others, such as MIT or the 2 of GPL-2.0.
        self.own = [set(name.tolist()) & set(text.tolist()) for name, text in zip(named, self.words, strict=True)]
        telling = set().union(*self.own)
        self.rivals = [telling - set(text.tolist()) for text in self.words]
        self.places = defaultdict(list)
        at = winnowed(words, first)
        for place, value in zip(at.tolist(), bt.window_hashes(words, at, SHINGLE).tolist() if len(at) else []):
            k = int(np.searchsorted(first, place, "right")) - 1
            self.places[value].append((k, place - int(first[k])))
        self.known = np.sort(np.array(list(self.places), np.uint64))

    def _names(self, k: int, words: np.ndarray) -> bool:
        """Whether the words hold at least half of what names the license, and no other name."""
        found = set(words.tolist())
        return 2 * len(self.own[k] & found) >= len(self.own[k]) and not self.rivals[k] & found

    def search(self, words: np.ndarray, at: np.ndarray, values: np.ndarray, least: float) -> list[tuple[str, float, int, int]]:
        """License, coverage, first and last word of the best match at each stretch."""
        shifts = defaultdict(set)
        for place, value in zip(at.tolist(), values.tolist(), strict=True):
            for k, i in self.places[value]:
                shifts[k].add(place - i)
        found = []
        for k, all_shifts in shifts.items():
            free = 0
            for shift in sorted(all_shifts):
                n, first, end = align(self.words[k], words, shift, free)
                if n and n >= least * len(self.words[k]) and self._names(k, words[first:end + 1]):
                    free = end + 1
                    found.append((2 * n - len(self.words[k]), n / len(self.words[k]), self.names[k], first, end))
        found.sort(key=lambda x: (-x[0], -x[1], x[2], x[3]))
        kept = []
        for _, coverage, name, first, end in found:  # the best of overlapping matches
            if all(end < x[2] or first > x[3] for x in kept):
                kept.append((name, coverage, first, end))
        return sorted(kept, key=lambda x: x[2])


def _hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, and where each text's begin."""
    data, offsets = bt.text_bytes(pa.array(texts, pa.string()))
    return _words(data, offsets)[2:]


def _split(texts: list[str]) -> list[np.ndarray]:
    words, first = _hashed(texts)
    return [words[a:b] for a, b in zip(first, first[1:])]


def _words(data: np.ndarray, offsets: np.ndarray):
    starts, ends, first = bt.word_spans(data, offsets, bt.ALNUM)
    return starts, ends, bt.span_hashes(bt.FOLD[data], starts, ends), first


def find_licenses(docs: DataFrame, templates: DataFrame | None = None, *, text: str = "text", license_column: str = "license",
                  template_text: str = "text", least_coverage: float = 0.8, into: str = "licenses") -> DataFrame:
    """All rows and columns with an array column ``into`` of license, coverage, start, end.

    ``coverage`` is the share of the template's words found in order; start and end are
    code points of the document.  Of matches that overlap, the one with most words, less
    those of the template that it lacks, stays.
    If a template holds words of its license's name, so must the match, and none by which
    another template is named: one version's notice is never taken for another's.
    Templates default to NOTICES; those shorter than SHINGLE words or null are ignored.
    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  Null and
    empty texts hold none, and an older column of that name is replaced.
    """
    if templates is None:
        rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    else:
        size = templates.agg(F.sum(F.octet_length(template_text))).first()[0] or 0
        if size > 6 * TEMPLATE_WORDS:
            raise ValueError(f"templates of {size} bytes: pass them in parts of at most {6 * TEMPLATE_WORDS}")
        rows = [tuple(r) for r in templates.select(license_column, template_text).dropna().distinct().collect()]
    return docs.withColumn(into, _search(F.coalesce(F.col(text), F.lit("")), sorted(rows), least_coverage))


def _search(text: Column, templates: list[tuple[str, str]], least: float) -> Column:
    @F.arrow_udf(_FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _Index(templates)
        for texts in batches:
            data, offsets = bt.text_bytes(texts)
            out = []
            for a, b in bt.blocks(offsets):
                out += _matches(index, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], least)
            yield pa.array(out, pa.list_(_STRUCT))

    return search(text)


def _matches(index: _Index, data: np.ndarray, offsets: np.ndarray, least: float) -> list[list[dict]]:
    starts, ends, words, first = _words(data, offsets)
    out: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
    at = winnowed(words, first)
    if not len(at) or not len(index.known):
        return out
    values = bt.window_hashes(words, at, SHINGLE)
    near = np.minimum(np.searchsorted(index.known, values), len(index.known) - 1)
    hit = index.known[near] == values
    at, values = at[hit], values[hit]
    of = np.searchsorted(first, at, "right") - 1
    for k in np.unique(of).tolist():
        a, b = first[k], first[k + 1]
        mine = of == k
        body = data[offsets[k]:offsets[k + 1]]
        points = np.r_[0, np.cumsum((body & 0xC0) != 0x80)]
        for name, coverage, i, j in index.search(words[a:b], at[mine] - a, values[mine], least):
            out[k].append({"license": name, "coverage": coverage, "start": int(points[starts[a + i] - offsets[k]]), "end": int(points[ends[a + j] - offsets[k]])})
    return out
