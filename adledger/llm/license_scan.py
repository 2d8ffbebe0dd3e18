"""Find licenses in documents: whole license texts, file headers, one-line notices and SPDX lines.

The word grams of every template are winnowed, and those kept go into an
inverted index. A document's grams are looked up in it; enough hits on about the
same diagonal make a candidate, which a banded alignment of words confirms,
giving the matched share of the template and the span in the document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.text_arrays import LOWER, Texts, Words, cuts, flatten, word_grams, words

#: Short notices by which works declare their license.
NOTICES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "bsd-3-clause": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-nc-nd-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "cc-by-nc-sa-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "cc-by-nd-4.0": "Licensed under CC BY-ND 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "agpl-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "lgpl-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "isc": "Released under the ISC License.",
    "mit": "Released under the MIT License.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: Kind and version of the GNU licenses, whose file headers differ in nothing else.
GNU_LICENSES = {"agpl-3.0": ("Affero ", "3"), "gpl-2.0": ("", "2"), "gpl-3.0": ("", "3"), "lgpl-2.1": ("Lesser ", "2.1"), "lgpl-3.0": ("Lesser ", "3")}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
#: A line with this tag names its license exactly, so none of its words may differ.
SPDX_TAG = "SPDX-License-Identifier:"
#: Words that tell licenses apart where the rest of a notice is the same.
NAME_WORDS = "affero agpl apache artistic boost bsd cc cc0 eclipse gnu gpl isc lesser lgpl mit mozilla mpl nc nd sa unlicense zlib 0 1 2 3 4 5"
#: Of these, the words that also tell whole license texts apart.
VARIANT_WORDS = "affero lesser"
#: Templates of up to so many words are notices; longer ones are license texts.
NOTICE_WORDS = 60
GRAM = 3
#: Longest template: the alignment packs word positions into 15 bits.
MOST_WORDS = 1 << 14
_WORD_BYTES = np.where((np.arange(256) >= 128) | np.isin(LOWER, np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789", np.uint8)), LOWER, 32).astype(np.uint8)
_LIKELY_BITS = 18
_SCORE, _MATCH, _FIRST = 1 << 44, 1 << 30, 1 << 15


def license_templates() -> list[tuple[str, str]]:
    """License and text of every template: the files in ``licenses``, headers, notices, and an SPDX line for each license."""
    files = sorted(resources.files("adledger.llm").joinpath("licenses").iterdir(), key=lambda f: f.name)
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]
    headers = [("apache-2.0", APACHE_HEADER), *((name, GNU_HEADER.format(*own)) for name, own in GNU_LICENSES.items())]
    named = sorted({name for name, _ in [*texts, *headers, *NOTICES.items()]} - {"all-rights-reserved"})
    return [*texts, *headers, *NOTICES.items(), *((name, f"{SPDX_TAG} {name}") for name in named)]


def _words(texts: Texts) -> Words:
    """Words of letters and digits, with ASCII case folded."""
    return words(Texts(_WORD_BYTES[texts.data], texts.starts))


def _hashes(text: str) -> np.ndarray:
    return _words(flatten(pa.array([text]))).hashes


@dataclass
class Template:
    """A license text as word hashes.

    ``gram`` words in a row stay whole somewhere, wherever the text misses as many
    words as it may; ``needed`` of its winnowed grams then remain in any copy.
    """

    license: str
    words: np.ndarray
    least: int
    band: int
    names: Counter
    gram: int = 0
    needed: int = 0


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least hash in every ``window`` grams in a row, the last one on ties."""
    views = np.lib.stride_tricks.sliding_window_view(grams, min(window, len(grams)))
    return np.unique(np.arange(len(views)) + views.shape[1] - 1 - views[:, ::-1].argmin(axis=1))


class TemplateIndex:
    """Inverted index from the winnowed word grams of all templates to where they stand."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float, band: int):
        names, variants = _hashes(NAME_WORDS), _hashes(VARIANT_WORDS)
        self.templates: list[Template] = []
        entries: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for license_, text in templates:
            found = _words(flatten(pa.array([text])))
            n = len(found.hashes)
            if not GRAM <= n <= MOST_WORDS:
                raise ValueError(f"the template of {license_} has {n} words, not {GRAM} to {MOST_WORDS}")
            least = n if text.startswith(SPDX_TAG) else math.ceil(round(min_coverage * n, 9))
            missing = n - least
            whole = math.ceil(least / (missing + 1))
            own_names = names if n <= NOTICE_WORDS else variants
            template = Template(license_, found.hashes, least, max(band, n // 10), Counter(), min(GRAM, whole))
            template.names = Counter({int(w): int((found.hashes == w).sum()) for w in own_names})
            grams, _ = word_grams(found, template.gram)
            kept = winnow(grams, whole - template.gram + 1)
            template.needed = max(1, len(kept) - template.gram * missing)
            entries.setdefault(template.gram, []).append((grams[kept], np.full(len(kept), len(self.templates)), kept))
            self.templates.append(template)
        self.places = {}
        for size, parts in entries.items():
            grams, template, at = map(np.concatenate, zip(*parts))
            order = np.argsort(grams, kind="stable")
            likely = np.zeros(1 << _LIKELY_BITS, bool)
            likely[grams >> np.uint64(64 - _LIKELY_BITS)] = True
            self.places[size] = likely, grams[order], template[order], at[order]
        self.bands = np.array([t.band for t in self.templates])
        self.needed = np.array([t.needed for t in self.templates])

    def candidates(self, found: Words) -> np.ndarray:
        """Text, template, first diagonal and hits of every band, two ``band`` wide, with enough hits.

        Bands overlap by half, so hits that drift by up to ``band`` words lie in one of them.
        """
        hits = [np.zeros((0, 3), np.int64)]
        for size, (likely, known, template, offset) in self.places.items():
            grams, at = word_grams(found, size)
            some = np.flatnonzero(likely[grams >> np.uint64(64 - _LIKELY_BITS)])
            grams, at = grams[some], at[some]
            low, high = np.searchsorted(known, grams), np.searchsorted(known, grams, side="right")
            some = np.flatnonzero(high > low)
            times = (high - low)[some]
            entry = np.repeat(low[some] - np.cumsum(times) + times, times) + np.arange(times.sum())
            at = np.repeat(at[some], times)
            text = np.searchsorted(found.first, at, side="right") - 1
            begin = (at - found.first[text] - offset[entry]) // self.bands[template[entry]]
            hits += [np.stack([text, template[entry], begin - back], axis=1) for back in (0, 1)]
        bands, n = np.unique(np.concatenate(hits), axis=0, return_counts=True)
        bands[:, 2] *= self.bands[bands[:, 1]]
        return np.column_stack([bands, n])[n >= self.needed[bands[:, 1]]]


def align(template: np.ndarray, words_: np.ndarray, begin: int, width: int) -> tuple[int, int, int]:
    """Best local alignment of ``template`` with ``words_``: matched words, first and last matched word.

    Only the ``width`` diagonals from ``begin`` on are filled, a row at a time. A
    match scores 2, a skipped word on either side costs 1. A cell packs score,
    matches, first and last word, so that the larger number is the better cell.
    """
    span = len(template) + width - 1
    window = np.zeros(span, np.uint64)
    low, high = max(begin, 0), min(begin + span, len(words_))
    if low >= high:
        return 0, -1, -1
    window[low - begin : high - begin] = words_[low:high]
    columns = np.arange(width, dtype=np.int64)
    slope = columns * _SCORE
    row, above, best = np.zeros(width, np.int64), np.zeros(width, np.int64), 0
    for i, word in enumerate(template):
        above[:-1] = row[1:] - _SCORE
        cells = np.maximum(above, 0)
        same = np.flatnonzero(window[i : i + width] == word)
        if len(same):
            before = row[same]
            matched = np.where(before == 0, (same + i) * _FIRST, before & -_FIRST) + 2 * _SCORE + _MATCH + same + i
            cells[same] = np.maximum(cells[same], matched)
            best = max(best, int(matched.max()))
        row = np.maximum(np.maximum.accumulate(cells + slope) - slope, 0)
    if not best:
        return 0, -1, -1
    return best % _SCORE // _MATCH, best % _MATCH // _FIRST + begin, best % _FIRST + begin


def names_another(template: Template, own: np.ndarray, first: int, last: int) -> bool:
    """Whether the matched span, with what stands in place of missing ends, names another license."""
    missing = len(template.words) - template.least
    low = first if own[first] == template.words[0] else max(0, first - missing)
    high = last if own[last] == template.words[-1] else last + missing
    span = own[low : high + 1]
    return any((span == word).sum() > n for word, n in template.names.items())


def find_licenses(index: TemplateIndex, found: Words) -> Iterator[tuple[int, Template, int, int, int]]:
    """Text, template, matched words, first and last word of every license; spans of a text don't overlap.

    Long templates come first, and their matches hide the words from templates too short to match more of them.
    """
    bands = index.candidates(found)
    for part in np.split(bands, np.flatnonzero(np.diff(bands[:, 0])) + 1) if len(bands) else []:
        d = int(part[0, 0])
        own, matches = found.hashes[found.first[d] : found.first[d + 1]], []
        for t in sorted(set(part[:, 1].tolist()), key=lambda t: -len(index.templates[t].words)):
            template, left = index.templates[t], own.copy()
            for n, _, _, first, last in matches:
                if -n > len(template.words):
                    left[first : last + 1] = 0
            width, mine = 2 * template.band, part[part[:, 1] == t]
            for begin in mine[np.argsort(-mine[:, 3], kind="stable"), 2].tolist():
                while np.count_nonzero(left[max(begin, 0) : max(begin + len(template.words) + width, 0)]) >= template.least:
                    n, first, last = align(template.words, left, begin, width)
                    if n < template.least:
                        break
                    left[first : last + 1] = 0
                    if not names_another(template, own, first, last):
                        matches.append((-n, -n / len(template.words), t, first, last))
        taken: list[tuple[int, int]] = []
        for n, _, t, first, last in sorted(matches):
            if all(last < x or first > y for x, y in taken):
                taken.append((first, last))
                yield d, index.templates[t], -n, first, last


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] | None = None, min_coverage: float = 0.8, band: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each license found: ``key``, ``license``, ``coverage``, ``start`` and ``end``.

    ``templates`` are pairs of license and text, by default ``license_templates()``.
    ``coverage`` is the share of the template's words matched in order, at least
    ``min_coverage``; the span is in code points of the text. Case and ASCII
    punctuation don't matter. Words put in or left out may shift the rest by
    ``band`` words, or by a tenth of a longer template. Of templates matching at
    the same place the one with more matched words is reported, then the better
    covered; so is the first of several licenses in an SPDX line. A span that
    names another license than its template doesn't count. Null and empty texts
    give no row; repeated rows give a row each time.
    """
    index = TemplateIndex(license_templates() if templates is None else templates, min_coverage, band)

    def matches(texts: Texts) -> Iterator[tuple[int, str, float, int, int]]:
        found = _words(texts)
        for d, template, n, first, last in find_licenses(index, found):
            chars = np.cumsum(texts.data[texts.starts[d] : texts.starts[d + 1]] & 0xC0 != 0x80)
            start, end = found.start[found.first[d] + first] - texts.starts[d], found.end[found.first[d] + last] - texts.starts[d]
            yield d, template.license, n / len(template.words), int(chars[start]) - 1, int(chars[end - 1])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n in cuts(batch.column(1)):
                found = list(matches(flatten(batch.column(1).slice(at, n))))
                d, *rest = zip(*found) if found else [()] * 5
                keys = batch.column(0).slice(at, n).take(pa.array(d, pa.int64()))
                yield pa.record_batch([keys, *(pa.array(x, kind) for x, kind in zip(rest, (pa.string(), pa.float64(), pa.int64(), pa.int64())))], names=[key, "license", "coverage", "start", "end"])

    rows = docs.select(F.col(key), F.col(text))
    return rows.mapInArrow(scan, f"`{key}` {rows.schema[key].dataType.simpleString()}, license string, coverage double, start long, end long")
