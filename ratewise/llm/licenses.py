"""Find licence notices in documents.

A logistic regression over hashed word n-grams reads every run of words and
proposes those that read like a licence notice, however their lines are
wrapped.  Where such a stretch has most of a known notice's word pairs, the
model names its licence family, or calls it unknown.  The bar for a family is
set on held-out paragraphs without a licence.  A comparison with the family's
own wording confirms each prediction: it needs a word pair that only this
family's notices have, such as "gnu lesser".
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text import mixed, slices, split_words, text_key, word_hashes

# Usual wording of licence notices, by SPDX family.
NOTICES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "Released under the GNU AGPL, version 3.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
        "This project is released under the Apache License 2.0.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Released under the BSD License.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "SPDX-License-Identifier: CC0-1.0",
        "Released under CC0 1.0 Universal.",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
        "Released under the Eclipse Public License 2.0.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Released under the GNU GPL, version 2.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
        "Released under the ISC License.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
        " as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "Released under the GNU LGPL, version 3.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files,"
        " to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
        "Licensed under the MIT License.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "Released under the Mozilla Public License 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
        "Released under the Unlicense.",
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"
        " for any damages arising from the use of this software.",
        "SPDX-License-Identifier: Zlib",
        "Released under the zlib License.",
    ),
}
# Sentences that share words with notices but grant nothing.
LOOKALIKES = (
    "Her driving licence was released under a new version of the law.",
    "The general public may use the work of the foundation free of charge.",
    "The source of the text is the work of a common author.",
    "He was licensed to practise medicine under state law.",
    "The film was released under the title of the book.",
    "Permission to enter is granted to any person with a copy of the ticket.",
    "The students of MIT released a new version of the report.",
    "The Apache people live in the south.",
)
UNKNOWN = "unknown"
FEATURES = 1 << 15
TRAINING_PARAGRAPHS = 6_000
PARAGRAPH_CHARS = 2_000  # of a training paragraph
RUNS = (4, 8, 16, 32)  # words that the model reads at a time to propose passages
VARIANTS = 60
FALSE_ALARMS = 0.001
WORDING = 0.6


def paragraph_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-cased words and word parts, digits as 0, and where each text's words start."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[0-9.]*[0-9]", "0")
    words, starts = split_words(pc.replace_substring_regex(plain, r"[^\pL0\s]+", " "))
    return word_hashes(words), starts


def _ngrams(words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one, two and three words: the n-grams inside texts, as (text, hash)."""
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    grams = words
    for n in (1, 2, 3):
        if n > 1:
            grams = mixed(grams[:-1] * np.uint64(31) + words[n - 1 :]) if len(grams) > 1 else grams[:0]
        inside = rows[: len(grams)] == rows[n - 1 : n - 1 + len(grams)]
        yield rows[: len(grams)][inside], grams[inside]


@dataclass
class LicenseModel:
    """Class names, one weight row per feature, intercepts, and the least probability of a family.

    ``floor`` is the least score at which a run of words is proposed.
    """

    families: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    bar: float = 0.5
    floor: float = 0.0

    @cached_property
    def leaning(self) -> np.ndarray:
        """How much each feature speaks for its likeliest family."""
        return self.weights[:, 1:].max(axis=1) - self.weights[:, 0]

    def run_scores(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each size of ``RUNS``: how much every run of so many words reads like its likeliest family."""
        at_word = np.zeros(len(words))
        for _, grams in _ngrams(words, np.array([0, len(words)])):
            at_word[: len(grams)] += self.leaning[(grams % np.uint64(FEATURES)).astype(np.int64)]
        sums = np.concatenate([[0.0], np.cumsum(at_word)])
        for size in RUNS:
            size = min(size, len(words))
            yield size, (sums[size:] - sums[: len(sums) - size]) / np.sqrt(max(3 * size, 1))

    def proposed(self, words: np.ndarray) -> np.ndarray:
        """Which words lie in or near a run that reads like a licence notice."""
        edges = np.zeros(len(words) + 1, np.int64)
        for size, scores in self.run_scores(words) if len(words) else ():
            first = np.flatnonzero(scores >= self.floor)
            np.add.at(edges, np.maximum(first - max(RUNS), 0), 1)
            np.add.at(edges, np.minimum(first + size + max(RUNS), len(words)), -1)
        return np.cumsum(edges)[:-1] > 0

    def probabilities(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of class probabilities per text."""
        scores = np.zeros((len(starts) - 1, len(self.families)))
        total = np.zeros(len(starts) - 1)
        for rows, grams in _ngrams(words, starts):
            if len(rows):
                first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
                scores[rows[first]] += np.add.reduceat(self.weights[(grams % np.uint64(FEATURES)).astype(np.int64)], first, axis=0)
                total[rows[first]] += np.diff(np.append(first, len(rows)))
        scores = scores / np.sqrt(np.maximum(total, 1))[:, None] + self.intercepts
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashed n-gram counts of each text, as the model weighs them."""
    for batch in batches:
        words, starts = paragraph_words(batch.column("text"))
        rows, grams = (np.concatenate(x) for x in zip(*_ngrams(words, starts), strict=True))
        places, counts = np.unique(rows * FEATURES + (grams % np.uint64(FEATURES)).astype(np.int64), return_counts=True)
        row = places // FEATURES
        total = np.bincount(rows, minlength=batch.num_rows)
        edges = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("label"),
                pa.ListArray.from_arrays(edges, pa.array((places % FEATURES).astype(np.int32))),
                pa.ListArray.from_arrays(edges, pa.array(counts / np.sqrt(total[row]))),
            ],
            names=["label", "places", "counts"],
        )


_sparse = F.udf(lambda places, counts: Vectors.sparse(FEATURES, places, counts), VectorUDT())


def _variants(notice: str, fillers: list[str], rng: np.random.Generator) -> Iterator[str]:
    """The notice as people write it: with words missing and other text around."""
    words = notice.split()
    yield notice
    for _ in range(VARIANTS - 1):
        kept = [w for w in words if rng.random() > 0.08] or words
        around = fillers[rng.integers(len(fillers))].split()[: rng.integers(0, 12)]
        yield " ".join([*kept, *around] if rng.random() < 0.5 else [*around, *kept])


def train_license_model(docs: DataFrame, sample: int = TRAINING_PARAGRAPHS) -> LicenseModel:
    """Fit on variants of the known notices against paragraphs of the corpus.

    At most ``sample`` paragraphs, chosen by a hash and cut to
    ``PARAGRAPH_CHARS``, stand for the unknown class; those with the wording of a notice are left out.  Half of them are
    held out to set the bar, so that about one in a thousand passes it.
    """
    texts = docs.where("text is not null").select("text")
    n_lines = texts.agg(F.sum(F.char_length("text") - F.char_length(F.translate("text", "\n", "")) + 1)).first()[0] or 0
    paragraphs = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''")
    drawn = paragraphs.select(F.substring("line", 1, PARAGRAPH_CHARS).alias("line"), F.xxhash64("line", F.lit(5)).alias("at"))
    # Some four times the sample passes here, however large the corpus is.
    share = min(1.0, 4 * sample / max(n_lines, 1))
    drawn = drawn.where(F.pmod("at", F.lit(1 << 30)) < int(share * (1 << 30)))
    plain = [row.line for row in drawn.orderBy("at", "line").limit(sample).toLocalIterator()]
    like, _ = wording(*paragraph_words(pa.array(plain, pa.string())))
    plain = [text for text, share in zip(plain, like.max(axis=1), strict=True) if share < WORDING / 2] + list(LOOKALIKES) * VARIANTS
    rng = np.random.default_rng(11)
    known, held = [text for i, text in enumerate(plain) if i % 2], [text for i, text in enumerate(plain) if not i % 2]
    families = [UNKNOWN, *NOTICES]
    rows = [(0.0, text) for text in known]
    for label, family in enumerate(NOTICES, 1):
        rows += [(float(label), text) for notice in NOTICES[family] for text in _variants(notice, plain, rng)]
    counted = docs.sparkSession.createDataFrame(rows, "label double, text string").mapInArrow(
        _features, "label double, places array<int>, counts array<double>"
    )
    table = counted.select("label", _sparse("places", "counts").alias("features"))
    fitted = LogisticRegression(maxIter=40, regParam=1e-4, standardization=False, family="multinomial").fit(table)
    model = LicenseModel(families, fitted.coefficientMatrix.toArray().T.astype(np.float32).copy(), np.array(fitted.interceptVector))
    away = 1 - model.probabilities(*paragraph_words(pa.array(held, pa.string())))[:, 0]
    model.bar = max(0.5, float(np.quantile(away, 1 - FALSE_ALARMS)))
    # Low enough to propose every notice, also with words missing.
    words, starts = paragraph_words(pa.array([text for label, text in rows if label]))
    model.floor = min(max(scores.max() for _, scores in model.run_scores(x)) for x in np.split(words, starts[1:-1]) if len(x))
    return model


def wording(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The largest share of a notice's word pairs that each text has, by family.

    A notice counts only where the text has one of its pairs that no other family's notices have.
    """
    out = np.zeros((len(starts) - 1, len(NOTICES)))
    _, (rows, pairs), _ = _ngrams(words, starts)
    theirs = []
    for notices in NOTICES.values():
        _, (which, found), _ = _ngrams(*paragraph_words(pa.array(notices)))
        theirs.append([np.unique(found[which == notice]) for notice in range(len(notices))])
    for k, notices in enumerate(theirs):
        others = np.concatenate([own for j, more in enumerate(theirs) if j != k for own in more])
        for own in notices:
            hit = np.isin(pairs, own)
            both = np.unique(np.stack([rows[hit].astype(np.uint64), pairs[hit]]), axis=1)
            row = both[0].astype(np.int64)
            telling = np.bincount(row[~np.isin(both[1], others)], minlength=len(out)) > 0
            out[:, k] = np.maximum(out[:, k], telling * np.bincount(row, minlength=len(out)) / max(len(own), 1))
    return out, list(NOTICES)


def _notice_pairs() -> list[tuple[np.ndarray, int]]:
    """Of each known notice: its distinct word pairs, sorted, and its number of words."""
    words, starts = paragraph_words(pa.array([notice for notices in NOTICES.values() for notice in notices]))
    _, (rows, pairs), _ = _ngrams(words, starts)
    return [(np.unique(pairs[rows == k]), int(size)) for k, size in enumerate(np.diff(starts))]


def passages(words: np.ndarray, starts: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """(start, stop) of the words of every passage among the ``proposed`` words that may be a notice, in order.

    A passage has at least ``WORDING`` of a notice's word pairs within twice
    the notice's length and doesn't leave its text.  Of overlapping ones for
    the same notice the fullest counts; those for different notices are joined.
    """
    if len(words) < 2 or not proposed.any():
        return np.zeros((0, 2), np.int64)
    notices = _notice_pairs()
    pairs = mixed(words[:-1] * np.uint64(31) + words[1:])
    low = np.uint64((1 << 16) - 1)
    every = np.unique(np.concatenate([own for own, _ in notices]))
    small = np.zeros(1 << 16, bool)
    small[(every & low).astype(np.int64)] = True
    inside = proposed[:-1].copy()
    edges = starts[1:-1]
    inside[edges[(edges > 0) & (edges <= len(pairs))] - 1] = False
    at = np.flatnonzero(small[(pairs & low).astype(np.int64)] & inside)
    at = at[np.isin(pairs[at], every)]
    text = np.searchsorted(starts, at, side="right")
    found = []
    for own, size in notices:
        hit = np.isin(pairs[at], own)
        places, texts = at[hit], text[hit]
        need = int(np.ceil(WORDING * len(own) - 1e-9))
        last = np.arange(len(places)) + need - 1
        first = np.flatnonzero(last < len(places))
        last = last[first]
        first = first[(places[last] - places[first] < 2 * size) & (texts[last] == texts[first])]
        spans = []
        for k in first.tolist():
            stop = min(np.searchsorted(places, places[k] + 2 * size), np.searchsorted(texts, texts[k], side="right"))
            _, new = np.unique(pairs[places[k:stop]], return_index=True)
            if len(new) >= need:
                spans.append((-len(new), int(places[k + new.max()] - places[k]), int(places[k])))
        found += _fullest(spans)
    joined: list[list[int]] = []
    for start, stop in sorted(found):
        if joined and start < joined[-1][1]:
            joined[-1][1] = max(stop, joined[-1][1])
        else:
            joined.append([start, stop])
    return np.array(joined, np.int64).reshape(-1, 2)


def _fullest(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """(start, stop) of the best of (rank, length, start) where they overlap; the last pair adds two words."""
    kept: list[tuple[int, int]] = []
    for _, length, start in sorted(spans):
        place = bisect(kept, (start, start))
        stop = start + length + 2
        if (place == 0 or kept[place - 1][1] <= start) and (place == len(kept) or stop <= kept[place][0]):
            kept.insert(place, (start, stop))
    return kept


_FOUND = "doc_id long, text_key long, paragraph int, family string, probability double, wording double"


def _line_of(text: str, word: int) -> int:
    """The line, from 0, that holds the text's given word."""
    _, starts = paragraph_words(pa.array(text.split("\n"), pa.string()))
    return int(np.searchsorted(starts, word, side="right")) - 1


def _scan(model: LicenseModel):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            words, starts = paragraph_words(texts)
            spans = passages(words, starts, model.proposed(words))
            sizes = spans[:, 1] - spans[:, 0]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            taken = np.concatenate([words[start:stop] for start, stop in spans] or [words[:0]])
            sure = model.probabilities(taken, ends)
            shares = wording(taken, ends)[0]
            best = np.where(shares >= WORDING, sure[:, 1:], 0).argmax(axis=1)
            share = shares[np.arange(len(spans)), best]
            rows = np.searchsorted(starts, spans[:, 0], side="right") - 1
            found: dict[tuple[int, int, int], tuple[float, float]] = {}
            for k in np.flatnonzero((1 - sure[:, 0] >= model.bar) & (share >= WORDING)).tolist():
                place = int(rows[k]), _line_of(texts[int(rows[k])].as_py(), int(spans[k, 0] - starts[rows[k]])), int(best[k])
                found[place] = max(found.get(place, (0.0, 0.0)), (float(sure[k, 1 + best[k]]), float(share[k])))
            rows = pa.array([row for row, _, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows),
                    batch.column("text_key").take(rows),
                    pa.array([line for _, line, _ in found], pa.int32()),
                    pa.array([model.families[1 + family] for _, _, family in found], pa.string()),
                    pa.array([probability for probability, _ in found.values()], pa.float64()),
                    pa.array([part for _, part in found.values()], pa.float64()),
                ],
                names=["doc_id", "text_key", "paragraph", "family", "probability", "wording"],
            )

    return scan


def find_licenses(docs: DataFrame, model: LicenseModel | None = None) -> DataFrame:
    """Every line on which a licence notice begins; the notice may go on over further lines.

    Returns doc_id, text_key, paragraph (the line, from 0), family, its
    probability, and the share of the notice's wording found.  Documents without a notice, null
    and empty texts give no rows.
    """
    model = model or train_license_model(docs)
    return docs.select("doc_id", "text", text_key().alias("text_key")).mapInArrow(_scan(model), _FOUND)
