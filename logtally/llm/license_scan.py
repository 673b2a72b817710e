"""License notices found in documents: whole license texts, and the sentences that name a license.

For whole texts, documents are cut into overlapping windows of words, sized for each template
length so that a license always lies whole inside one of them and fills about two thirds of it.
A window retrieves a template when they agree in one of ``BANDS`` MinHash values; with similarity
``s`` they miss each other with probability ``(1 - s) ** BANDS``, under one in 100,000 for a
whole license.  What is retrieved counts if it holds enough of the template's shingles.

A changed word breaks most shingles of a short notice, so sentences are compared word by word.
Some words may differ, but not those that tell one license from another.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logtally.llm import textarrays as ta

SHINGLE_WORDS = 5
BANDS = 16
MIN_CONTAINMENT = 0.8

#: Whole license texts, each named by its SPDX identifier.
TEXTS = Path(__file__).with_name("licenses")

_GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the {%s} Public License as "
    "published by the Free Software Foundation; either version {%s} of the License",
    "under the terms of the {%s} Public License as published by the Free Software Foundation, version {%s}",
    "under the terms of the {%s} Public License version {%s} as published by the Free Software Foundation",
    "This work is licensed under the {%s} Public License, version {%s}.",
)
_CREATIVE = ("Licensed under {CC %s 4.0}.", "This work is licensed under a {Creative Commons %s 4.0} International License")


def _each(sentences: tuple[str, ...], *values: str) -> tuple[str, ...]:
    return tuple(sentence % values[: sentence.count("%s")] for sentence in sentences)


#: Sentences by SPDX identifier or family name; words in braces must be there unchanged.
NOTICES: dict[str, tuple[str, ...]] = {
    "All rights reserved": ("{All rights reserved}.",),
    "MIT": (
        "Released under the {MIT} License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "Apache-1.1": ("Licensed under the {Apache} License, Version {1.1}.",),
    "Apache-2.0": ("Licensed under the {Apache} License, Version {2.0}.",),
    "GPL-2.0": _each(_GNU, "GNU General", "2"),
    "GPL-3.0": _each(_GNU, "GNU General", "3"),
    "LGPL-2.0": _each(_GNU, "GNU Library General", "2"),
    "LGPL-2.1": _each(_GNU, "GNU Lesser General", "2.1"),
    "LGPL-3.0": _each(_GNU, "GNU Lesser General", "3"),
    "AGPL-3.0": _each(_GNU, "GNU Affero General", "3"),
    "BSD": (
        "Released under the {BSD} License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a {BSD}-style license that can be found in the LICENSE file",
    ),
    "ISC": (
        "Released under the {ISC} License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}.",),
    "EPL-2.0": ("made available under the terms of the {Eclipse} Public License {2.0}",),
    "BSL-1.0": ("Distributed under the {Boost} Software License, Version {1.0}.",),
    "Unlicense": ("This is free and unencumbered software released into the {public domain}.",),
    "CC-BY-4.0": (_CREATIVE[0] % "BY", _CREATIVE[1] % "Attribution"),
    "CC-BY-SA-4.0": (_CREATIVE[0] % "BY-SA", _CREATIVE[1] % "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": (_CREATIVE[0] % "BY-ND", _CREATIVE[1] % "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": (_CREATIVE[0] % "BY-NC", _CREATIVE[1] % "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": (_CREATIVE[0] % "BY-NC-SA", _CREATIVE[1] % "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": (_CREATIVE[0] % "BY-NC-ND", _CREATIVE[1] % "Attribution-NonCommercial-NoDerivatives"),
}

_INSIDE = np.zeros(256, bool)
_INSIDE[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
_INSIDE[128:] = True

FOUND = (
    T.StructField("license", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("containment", T.DoubleType()),
)


@lru_cache(maxsize=1)
def license_texts() -> dict[str, tuple[str, ...]]:
    return {path.stem: (path.read_text("utf-8"),) for path in sorted(TEXTS.glob("*.txt"))}


def _words(texts: ta.Texts) -> tuple[ta.Spans, np.ndarray]:
    found = ta.spans(texts, _INSIDE[texts.data])
    return found, ta.span_hashes(ta.prefix_hashes(texts.data, ta.LOWER_CODES), found.starts, found.ends)


def _band_values(keys: np.ndarray, band: int) -> np.ndarray:
    return ta.mix(keys ^ ta.BYTE_CODES[band])


class Templates:
    """The shingles of whole texts, grouped by how many each has."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        column = pa.array([text for texts in notices.values() for text in texts], pa.string())
        self.keys: list[np.ndarray] = []
        for texts in ta.text_slices(column):
            found, hashes = _words(texts)
            keys, at = ta.shingles(hashes, found.text, SHINGLE_WORDS)
            self.keys += [np.unique(keys[found.text[at] == i]) for i in range(len(texts))]
        if not all(map(len, self.keys)):
            raise ValueError(f"a license text needs at least {SHINGLE_WORDS} words")
        self.by_size: dict[int, list[int]] = {}
        for i, keys in enumerate(self.keys):
            self.by_size.setdefault(len(keys), []).append(i)
        self.lowest = np.array([[_band_values(k, band).min() for k in self.keys] for band in range(BANDS)])
        self.any = np.unique(np.concatenate(self.keys)) if self.keys else np.zeros(0, np.uint64)


class Sentences:
    """Word hashes of sentences, which of the words must stay, and words to look for first.

    A sentence without words that must stay is looked for by one word more than may differ.
    """

    def __init__(self, notices: Mapping[str, tuple[str, ...]], min_containment: float):
        self.names = [name for name, texts in notices.items() for _ in texts]
        self.words: list[np.ndarray] = []
        self.fixed: list[np.ndarray] = []
        self.first: list[list[int]] = []
        for sentence in (text for texts in notices.values() for text in texts):
            (texts,) = ta.text_slices(pa.array([sentence], pa.string()))
            found, hashes = _words(texts)
            braces = np.cumsum((texts.data == ord("{")).astype(int) - (texts.data == ord("}")))
            fixed = braces[found.starts] > 0
            longest = np.argsort(found.starts - found.ends, kind="stable")
            changes = int((1 - min_containment) * len(hashes) + 1e-9)
            self.words.append(hashes)
            self.fixed.append(fixed)
            self.first.append([int(np.argmax(fixed))] if fixed.any() else longest[: changes + 1].tolist())


def _scan_sentences(found: ta.Spans, hashes: np.ndarray, sentences: Sentences, min_containment: float) -> Iterator[tuple[str, int, int, float]]:
    """``license, first word, last word, containment`` of each sentence met."""
    for name, own, fixed, first in zip(sentences.names, sentences.words, sentences.fixed, sentences.first):
        starts = np.unique(np.concatenate([np.flatnonzero(hashes == own[k]) - k for k in first]))
        starts = starts[(starts >= 0) & (starts + len(own) <= len(hashes))]
        starts = starts[found.text[starts] == found.text[starts + len(own) - 1]]
        same = hashes[starts[:, None] + np.arange(len(own))] == own
        share = same.mean(1)
        for i in np.flatnonzero(same[:, fixed].all(1) & (share >= min_containment)).tolist():
            yield name, int(starts[i]), int(starts[i]) + len(own) - 1, float(share[i])


def _retrieve(keys: np.ndarray, templates: Templates) -> dict[int, np.ndarray]:
    """For each template met, which shingle places lie in a window that retrieved it."""
    met: dict[int, np.ndarray] = {}
    for band in range(BANDS):
        values = _band_values(keys, band)
        for size, members in templates.by_size.items():
            step = -(-size // 2)
            blocks = -(-len(values) // step)
            padded = np.full((blocks + 2) * step, np.iinfo(np.uint64).max)
            padded[: len(values)] = values
            low = padded.reshape(-1, step).min(1) if step > 1 else padded
            low = np.minimum(np.minimum(low[:-2], low[1:-1]), low[2:])
            for i in members:
                for block in np.flatnonzero(low == templates.lowest[band, i]).tolist():
                    met.setdefault(i, np.zeros(len(keys), bool))[block * step : (block + 3) * step] = True
    return met


def _scan_whole(found: ta.Spans, hashes: np.ndarray, templates: Templates, min_containment: float) -> Iterator[tuple[str, int, int, float]]:
    """``license, first word, last word, containment`` of each whole license text met."""
    keys, at = ta.shingles(hashes, found.text, SHINGLE_WORDS)
    owner = found.text[at]
    near = np.isin(owner, owner[np.isin(keys, templates.any)])
    keys, at = keys[near], at[near]
    for i, places in (_retrieve(keys, templates) if len(keys) else {}).items():
        own = templates.keys[i]
        hits = np.flatnonzero(places & np.isin(keys, own))
        if not len(hits):
            continue
        text = found.text[at[hits]]
        apart = np.flatnonzero((np.diff(at[hits]) > len(own)) | (np.diff(text) != 0)) + 1
        for group in np.split(hits, apart):
            share = len(np.unique(keys[group])) / len(own)
            if share >= min_containment:
                yield templates.names[i], int(at[group[0]]), int(at[group[-1]]) + SHINGLE_WORDS - 1, share


def scan_texts(
    texts: ta.Texts, templates: Templates, sentences: Sentences, min_containment: float
) -> list[tuple[int, str, int, int, float]]:
    """``(text, license, first byte, end byte, containment)`` of each notice, in text order."""
    found, hashes = _words(texts)
    out = []
    for part, rows in enumerate((
        _scan_whole(found, hashes, templates, min_containment),
        _scan_sentences(found, hashes, sentences, min_containment),
    )):
        for name, first, last, share in rows:
            owner = int(found.text[first])
            base = int(texts.offsets[owner])
            out.append((part, (owner, name, int(found.starts[first]) - base, int(found.ends[last]) - base, share)))
    best: dict[int, list[tuple]] = {}
    for _, row in sorted(out, key=lambda r: (r[0], -r[1][4], r[1][2] - r[1][3], r[1][1])):
        taken = best.setdefault(row[0], [])
        if not any(row[2] < b[3] and b[2] < row[3] for b in taken):
            taken.append(row)
    return sorted(row for rows in best.values() for row in rows)


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, tuple[str, ...]] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
    whole: Mapping[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """``doc_id, license, start, end, containment``: one row for each notice found.

    ``start`` and ``end`` are UTF-8 byte positions.  Case and punctuation don't matter.  Where
    notices overlap, a whole license text counts before a sentence, then the one with the highest
    containment.  ``whole`` are license texts, by default ``license_texts()``.  Null and empty
    texts have none.
    """
    templates = Templates(license_texts() if whole is None else whole)
    sentences = Sentences(notices, min_containment)
    schema = T.StructType([docs.schema["doc_id"], *FOUND])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.text_slices(batch.column(1)):
                rows = scan_texts(texts, templates, sentences, min_containment)
                owner, *columns = zip(*rows) if rows else ((),) * 5
                ids = batch.column(0).take(pa.array([texts.first + i for i in owner], pa.int64()))
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, kinds)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
