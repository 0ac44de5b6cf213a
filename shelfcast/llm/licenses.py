"""Finding licence notices in texts by winnowed fingerprints and banded alignment.

Templates are cut into runs of three words; of every three consecutive runs
the one with the smallest hash goes into an inverted index, so any five words
in a row that a text shares with a template hit the index. Around a hit, text
and template are aligned word by word within a narrow band, which tolerates
changed, missing and added words and tells how much of the template is there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import SpanHashes, find_words, mixed, slices, text_bytes
from shelfcast.session import ship_package

RUN_WORDS, WINNOW = 3, 3
BAND = 6  # words that text and template may be shifted against each other
COVERAGE = 0.8  # share of a template's words that a match must have

# Words that make another licence of one with otherwise the same words.
VARIANTS = "lesser library affero noncommercial nc sharealike sa noderivatives noderivs nd"

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)

# Common notices by which texts state a licence, and how full texts begin, under the licences' usual short names.
NOTICES = [
    ("All-rights-reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", _BSD + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"),
    ("BSD-3-Clause", _BSD + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"),
    *[(f"BSD-{n}-Clause", f"Licensed under the BSD {n}-Clause License.") for n in (2, 3)],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC0-1.0", "This work is licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]
for _short, _long, _versions in (
    ("GPL", "General Public License", ("2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("AGPL", "Affero General Public License", ("3",)),
):
    for _version in _versions:
        _name = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        NOTICES += [(_name, f"This work is licensed under the GNU {_long}, version {_version}."), (_name, _GNU.format(_long, _version))]
        NOTICES += [(_name, f"GNU {_long} Version {_version}")]
for _short, _long in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported")):
        NOTICES += [(f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons {_long} {_version} {_scope} License.")]
        NOTICES += [(f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}.")]

# Letters in lower case; digits and bytes beyond ASCII as they are; anything else separates words.
_PLAIN = np.full(256, 32, np.uint8)
for _low, _high in ((48, 58), (97, 123), (128, 256)):
    _PLAIN[_low:_high] = np.arange(_low, _high)
_PLAIN[65:91] = np.arange(97, 123)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (in the batch's bytes) of every word, and each text's first word."""
    data, offsets = text_bytes(texts)
    data = _PLAIN[data]
    start, end, first = find_words(data, offsets)
    return SpanHashes(data)(start, end), start, end, first


def _runs(words: np.ndarray) -> np.ndarray:
    found = words[: len(words) - RUN_WORDS + 1] if len(words) >= RUN_WORDS else words[:0]
    for i in range(1, RUN_WORDS):
        found = mixed(found * np.uint64(3) + words[i : i + len(found)])
    return found


_VARIANTS = {int(h): w for h, w in zip(_words(pa.array([VARIANTS]))[0], VARIANTS.split(), strict=True)}
_NUMBERS = {int(h): str(i // 2 + 1) for i, h in enumerate(_words(pa.array([" ".join(f"{i} v{i}" for i in range(1, 10))]))[0])}


def _edition(words: np.ndarray) -> tuple[list[str], list[str]]:
    """The words that tell a licence's variant, and the numbers (without zeros) that tell its version."""
    words = words.tolist()
    return [_VARIANTS[w] for w in words if w in _VARIANTS], [_NUMBERS[w] for w in words if w in _NUMBERS]


def _same_edition(template: np.ndarray, text: np.ndarray) -> bool:
    """Whether a text names the template's variant and version; a template without a version fits any."""
    (variant, version), (own_variant, own_version) = _edition(template), _edition(text)
    return variant == own_variant and (not version or version == own_version)


@dataclass
class TemplateIndex:
    names: list[str]
    words: list[np.ndarray]
    places: dict[int, list[tuple[int, int]]]  # by fingerprint: template and word

    @classmethod
    def of(cls, templates: list[tuple[str, str]]) -> TemplateIndex:
        places, words = defaultdict(set), []
        for i, (_, text) in enumerate(templates):
            words.append(_words(pa.array([text]))[0])
            runs = _runs(words[-1])
            for begin in range(max(1, len(runs) - WINNOW + 1)) if len(runs) else ():
                at = begin + int(runs[begin : begin + WINNOW].argmin())
                places[int(runs[at])].add((i, at))
        return cls([name for name, _ in templates], words, {k: sorted(v) for k, v in places.items()})


def align(template: np.ndarray, text: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Align a template with a text that it is expected at word ``shift`` of: words matched, first and last word.

    The alignment with the most equal words, in order and at most ``BAND``
    words off the expected place, counts; of equally good ones the shortest.
    """
    width = 2 * BAND + 1
    best = [(0, 0, 0)] * width  # equal words, the first one's place, minus the last one's
    for i, word in enumerate(template.tolist()):
        row = []
        for j in range(width):
            at = shift + i + j - BAND
            options = [best[j + 1]] if j + 1 < width else []  # the template's word is missing here
            if row:
                options.append(row[-1])  # the text has a word more
            if 0 <= at < len(text) and int(text[at]) == word:
                n, begin, _ = best[j]
                options.append((n + 1, begin if n else at, -at))
            else:
                options.append(best[j])  # the word was changed
            row.append(max(options))
        best = row
    n, begin, end = max(best)
    return n, begin, -end


def find_notices(texts: pa.Array, index: TemplateIndex) -> list[tuple[int, str, float, int, int]]:
    """Text, licence, coverage and span (bytes of the text) of every notice found."""
    hashes, start, end_of, first = _words(texts)
    _, offsets = text_bytes(texts)
    keys = np.array(sorted(index.places), np.uint64)
    runs = _runs(hashes)
    if not len(keys) or not len(runs):
        return []
    at = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
    hits = np.flatnonzero(keys[at] == runs)
    text = np.searchsorted(first, hits, "right") - 1
    found, done = [], {}
    for hit, own in zip(hits.tolist(), text.tolist(), strict=True):
        if hit + RUN_WORDS > first[own + 1]:
            continue  # the run goes on into the next text
        for template, word in index.places[int(runs[hit])]:
            if hit < done.get((own, template), 0):
                continue
            words = index.words[template]
            n, a, b = align(words, hashes[first[own] : first[own + 1]], hit - int(first[own]) - word)
            a, b = int(first[own]) + a, int(first[own]) + b
            if n >= COVERAGE * len(words) and _same_edition(words, hashes[a : b + 1]):
                done[own, template] = b + 1
                found.append((-n, -n / len(words), own, a, b, index.names[template]))
    # Of overlapping matches the one with the most equal words counts.
    best, taken = [], defaultdict(list)
    for n, coverage, own, a, b, name in sorted(found):
        if all(b < begin or end < a for begin, end in taken[own]):
            taken[own].append((a, b))
            best.append((own, a, name, -coverage, int(start[a] - offsets[own]), int(end_of[b] - offsets[own])))
    return [(own, *rest) for own, _, *rest in sorted(best)]


def scan(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per notice: ``doc_id``, ``license``, ``coverage`` and the span's first and last place and text.

    ``begin`` and ``length`` count characters from 0. A null or empty text has
    no notices; repeated rows are each scanned; a notice that occurs several
    times in a text is reported each time.
    """
    ship_package(docs.sparkSession)
    index = TemplateIndex.of(NOTICES if templates is None else templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text, name, coverage, a, b in find_notices(part.column("text"), index):
                    whole = part.column("text")[text].as_py().encode()
                    span = whole[a:b].decode()
                    rows.append((part.column("doc_id")[text].as_py(), name, coverage, len(whole[:a].decode()), len(span), span))
                if rows:
                    kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "coverage", "begin", "length", "span"])

    kinds = "doc_id long, license string, coverage double, begin long, length long, span string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, kinds)
