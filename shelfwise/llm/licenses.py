"""Licence notices in documents, found by a paragraph classifier and told apart by templates.

A logistic regression over hashed words and word pairs gives every line a probability for each
licence family, for a notice of another licence and for being ordinary text.  Lines that look like
parts of a notice and stand close together are one notice, as long notices are wrapped.  It is of the
families that the model predicts for it and whose templates confirm that, and of the family
``unknown`` if there is none.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from shelfwise.llm.batches import annotate, utf8_buffer

# Usual wordings of licence notices, by family.
TEMPLATES = {
    "All rights reserved": ["All rights reserved.", "Alle Rechte vorbehalten.", "Tous droits réservés.",
                            "Todos los derechos reservados.", "Tutti i diritti riservati."],
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "You may not use this file except in compliance with the License.",
               "This project is available under the terms of the Apache License 2.0.", "SPDX-License-Identifier: Apache"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Use of this source code is governed by a BSD-style license.", "Released under the BSD 3-Clause License.",
            "SPDX-License-Identifier: BSD"],
    "Boost": ["Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: BSL"],
    "CC": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.",
           "This work is licensed under a Creative Commons Attribution 4.0 International License.",
           "To the extent possible under law, the author has waived all copyright and related rights to this work.",
           "SPDX-License-Identifier: CC"],
    "EPL": ["This program is made available under the terms of the Eclipse Public License 2.0.",
            "SPDX-License-Identifier: EPL"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License.", "Released under the GNU Lesser General Public License.",
            "Released under the GNU Affero General Public License.", "Licensed under the GPL.", "Licensed under the LGPL.",
            "Licensed under the AGPL.", "Licensed under the GPLv3.", "SPDX-License-Identifier: GPL",
            "SPDX-License-Identifier: LGPL", "SPDX-License-Identifier: AGPL"],
    "ISC": ["Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any "
            "purpose with or without fee is hereby granted.", "SPDX-License-Identifier: ISC"],
    "MIT": ["Released under the MIT License.", "This software is distributed under the terms of the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
            "SPDX-License-Identifier: MIT"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Mozilla Public License, version 2.0.", "Licensed under the MPL 2.0.", "SPDX-License-Identifier: MPL"],
    "Unlicense": ["This is free and unencumbered software released into the public domain.",
                  "Released under the Unlicense.", "SPDX-License-Identifier: Unlicense"],
}
# Names by which notices call a family for short, and how they do so.
SHORT_NAMES = {"Apache": ["Apache"], "BSD": ["BSD"], "Boost": ["Boost"], "EPL": ["EPL"], "GPL": ["GPL", "LGPL", "AGPL"],
               "ISC": ["ISC"], "MIT": ["MIT"], "MPL": ["MPL"]}
SHORT_FORMS = ["License: {}", "{} licensed.", "{} license."]
for _family, _names in SHORT_NAMES.items():
    TEMPLATES[_family] = TEMPLATES[_family] + [form.format(name) for name in _names for form in SHORT_FORMS]
# What notices of any licence say; the braces stand for its name or its owner's.
ANY_LICENCE = [
    "Licensed under the {} License, Version 1.0.", "This work is licensed under the {} Public License, version 2.",
    "This work is licensed under a {} International License.", "Released under the {} Licence.", "Licensed under {}.",
    "This program is made available under the terms of the {} License.", "Distributed under the {} Software License.",
    "This project is available under the terms of the {} license.", "SPDX-License-Identifier: {}",
    "This software is distributed under the terms of the {} License.", "Copyright (c) 2020 {}", "Copyright 2019 {}", "© 2021 {}",
    "Use of this source code is governed by a {} license that can be found in the LICENSE file.",
    "Use of this software is subject to the terms of the {} license agreement.", "See the LICENSE file for the terms of use.",
    "The software is provided as is, without warranty of any kind.", "Veröffentlicht unter der {} Lizenz.",
    "Publié sous la licence {}.", "Publicado bajo la licencia {}."]
# Ordinary sentences with words that notices use too.
NO_NOTICE = [
    "The license of the driver was in the car.", "Under the terms of this agreement.", "The bar lost its licence to sell beer.",
    "She was granted a fishing license in May.", "He is a licensed plumber and works under pressure.",
    "All people have the same rights.", "They had all rights to complain.", "We reserved a table for all of them.", "The court heard a case about copyright.",
    "They asked for permission to use the hall.", "The new version was released in spring.", "The public library is free.",
    "The warranty of the car ended last year.", "You may use this road.", "A copy of the letter is in the file.",
    "The police took his driving licence away.", "Teachers need a license from the state.",
    "Her driving license expired last year."]
FAMILIES = [*TEMPLATES, "unknown"]
TERMS = re.compile(r"licen[cs]|lizenz|copyright|copyleft|©|\(c\)|public domain|redistribut|warrant[yi]|permission|rights? reserved"
                   r"|rechte vorbehalten|droits réservés|derechos reservados|diritti riservati", re.I)
"""Words of which every notice has one; a paragraph with one may be a notice and teaches no ordinary text."""
SLOTS = 1 << 14
TRAIN_LINES, TRAIN_CHARS = 6000, 2000
"""Most lines that teach the model what ordinary text is, and their most characters; all texts are scanned whole."""
COPIES, STEPS = 60, 150
SURE, ALIKE = 0.5, 0.5
PREDICTED = 3
"""Families that the model may predict for one line, the likeliest first, as a work can have several licences."""
GAP = 6
"""Lines of one notice are at most so far apart; licence texts have lines that say nothing by themselves."""

FOUND = T.ArrayType(T.StructType([
    T.StructField("family", T.StringType()), T.StructField("line", T.LongType()),
    T.StructField("probability", T.DoubleType()), T.StructField("similarity", T.DoubleType())]))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all words and word pairs and the lines they are in, and every line's text row, begin and end."""
    raw, offsets = utf8_buffer(texts)
    feeds = np.flatnonzero(raw == 10)
    begin = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    row = np.searchsorted(offsets[1:], begin, "right")
    keep = row < len(texts)
    begin, row = begin[keep], row[keep]
    end = np.minimum(np.concatenate([begin[1:], [len(raw)]]), offsets[row + 1])
    small = np.where((raw >= 65) & (raw < 91), raw + 32, raw).astype(np.uint8)
    word = ((small >= 97) & (small < 123)) | ((small >= 48) & (small < 58)) | (small >= 128)
    edge = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).astype(np.int8)))
    first, stop = edge[::2], edge[1::2]
    padded = np.concatenate([np.zeros(8, np.uint8), small, np.zeros(8, np.uint8)])
    blocks = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    size = np.minimum(stop - first, 8).astype(np.uint64)
    drop = (np.uint64(8) - size) * np.uint64(8)
    key = (blocks[first + 8] << drop) * np.uint64(0x9E3779B97F4A7C15) ^ (blocks[stop] >> drop) * np.uint64(0xD6E8FEB86659FD93)
    line = np.searchsorted(begin, first, "right") - 1
    pair = key[:-1] * np.uint64(31) + key[1:]
    near = line[1:] == line[:-1]
    slot = np.concatenate([key, pair[near]]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(50)
    return slot.astype(np.int64), np.concatenate([line, line[1:][near]]), row, begin, end, raw


@dataclass
class NoticeModel:
    """One row of weights for each of ``FAMILIES``, and the last one for ordinary text."""

    weights: np.ndarray
    bias: np.ndarray
    heat: float = 1.0

    def logits(self, slots: np.ndarray, lines: np.ndarray, count: int) -> np.ndarray:
        size = np.sqrt(np.maximum(np.bincount(lines, minlength=count), 1))
        return np.stack([np.bincount(lines, self.weights[k][slots], count) / size for k in range(len(self.bias))], 1) + self.bias

    def probabilities(self, slots: np.ndarray, lines: np.ndarray, count: int) -> np.ndarray:
        return _softmax(self.logits(slots, lines, count) / self.heat)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _pairs(text: str) -> set[tuple[str, str]]:
    """Neighbouring words, without numbers, as these are versions and years."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    return set(zip(words, words[1:]))


_ANY_PAIRS = set().union(*[_pairs(t.format("0")) for t in ANY_LICENCE])
_TEMPLATE_PAIRS = {family: [_pairs(t) - _ANY_PAIRS for t in texts] for family, texts in TEMPLATES.items()}


def similarity(text: str, family: str) -> float:
    """The largest share of a template's word pairs that the text has; pairs that notices of any
    licence use do not count."""
    # Each licence that a line of identifiers joins by "or" or "and" is named like the first one.
    own = _pairs(re.sub(r"(?i)[\s()]+(or|and)[\s()]+", " identifier ", text) if "spdx-" in text.lower() else text)
    return max(len(own & t) / len(t) for t in _TEMPLATE_PAIRS[family])


def _ordinary(docs: DataFrame, text: str, most: int) -> list[str]:
    """Up to ``most`` different lines without licence terms: those with the least hashes."""
    lines = docs.select(F.explode(F.split(F.col(f"`{text}`").cast("string"), "\n")).alias("line")).where(
        (F.length("line") <= TRAIN_CHARS) & F.col("line").rlike(r"\S")).select(F.xxhash64("line").alias("h"), "line")
    last = lines.select("h").distinct().orderBy("h").limit(most).agg(F.max("h")).first()[0]
    picked = lines.where(F.col("h") <= last).dropDuplicates(["h"]).orderBy("h").collect() if last is not None else []
    return [r.line for r in picked if not TERMS.search(r.line)]


def train_notices(docs: DataFrame, text: str = "text", most: int = TRAIN_LINES, seed: int = 8) -> NoticeModel:
    """A model from varied templates, and from up to ``most`` lines of ``docs`` as ordinary text; a
    fifth is held back to calibrate the probabilities."""
    rng = np.random.default_rng(seed)
    texts, truth = [], []
    for number, templates in enumerate([*TEMPLATES.values(), ANY_LICENCE, NO_NOTICE]):
        for template in templates:
            for _ in range(COPIES):
                name = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6))
                texts.append(" ".join(w for w in template.format(name).split() if rng.random() > 0.12))
                truth.append(number)
    ordinary = _ordinary(docs, text, most)
    texts += ordinary
    truth += [len(FAMILIES)] * len(ordinary)
    texts.append("")
    truth.append(len(FAMILIES))
    order = rng.permutation(len(texts))
    texts, truth = [texts[i].replace("\n", " ") for i in order], np.array(truth)[order]
    slots, lines, *_ = _features(pa.array(texts, pa.large_string()))
    learn = np.arange(len(texts)) % 5 > 0
    kinds = len(FAMILIES) + 1
    weight = learn / np.bincount(truth, minlength=kinds)[truth]
    model = NoticeModel(np.zeros((kinds, SLOTS)), np.zeros(kinds))
    size, target = np.sqrt(np.maximum(np.bincount(lines, minlength=len(texts)), 1)), np.eye(kinds)[truth]
    for _ in range(STEPS):
        miss = (_softmax(model.logits(slots, lines, len(texts))) - target) * weight[:, None]
        each = np.ascontiguousarray((miss / size[:, None]).T)
        slope = np.stack([np.bincount(slots, each[k][lines], SLOTS) for k in range(kinds)])
        model.weights -= 3 * slope + 1e-4 * model.weights
        model.bias -= miss.sum(0)
    held = model.logits(slots, lines, len(texts))[~learn]
    loss = lambda heat: -np.log(_softmax(held / heat)[np.arange(len(held)), truth[~learn]] + 1e-12).mean()
    model.heat = min((0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0), key=loss)
    return model


def _notice(text: str, chance: np.ndarray, first: int) -> list[dict]:
    """The families of one notice; ``chance`` has a row for each of its lines, the first being number ``first``."""
    predicted = np.unique(np.argsort(-chance[:, :len(TEMPLATES)], 1)[:, :PREDICTED])
    alike = {family: share for k, family in enumerate(TEMPLATES) if k in predicted and (share := similarity(text, family)) >= ALIKE}
    if len(alike) > 1:  # who grants a licence reserves the other rights
        alike.pop("All rights reserved", None)
    if not alike and TERMS.search(text):
        alike = {"unknown": 0.0}
    lines = text.split("\n")

    def speaks(family: str, i: int) -> tuple[float, float]:
        return (similarity(lines[i], family) if family in TEMPLATES else 0.0), chance[i, FAMILIES.index(family)]

    found = [{"family": family, "line": first + max(range(len(chance)), key=lambda i: speaks(family, i)),
              "probability": float(1 - chance[:, -1].min()), "similarity": share} for family, share in alike.items()]
    return sorted(found, key=lambda f: (f["line"], f["family"]))


def find_notices(docs: DataFrame, model: NoticeModel, keep: list[str], name: str, text: str = "text") -> DataFrame:
    """``keep`` columns plus ``name``, the licence notices of every document in order.

    Each has its ``family``, the ``line`` (from 0) that speaks most for it, ``probability`` of being a
    notice and ``similarity`` to a template of the family, 0 for ``unknown``.  A notice that names
    several families has an entry for each.  Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(texts: pa.Array) -> list:
        slots, lines, row, begin, end, raw = _features(texts)
        chance = shared.value.probabilities(slots, lines, len(begin))
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        first = np.searchsorted(row, np.arange(len(texts)))
        flagged = np.flatnonzero(chance[:, -1] <= 1 - SURE)
        apart = np.flatnonzero((np.diff(flagged) > GAP) | (np.diff(row[flagged]) > 0)) + 1
        for own in np.split(flagged, apart) if len(flagged) else []:
            a, b = own[0], own[-1]
            out[row[a]] += _notice(raw[begin[a]:end[b]].tobytes().decode(), chance[a:b + 1], int(a - first[row[a]]))
        return out

    return annotate(docs, text, keep, name, FOUND, find)
