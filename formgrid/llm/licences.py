"""Licence statements and texts in documents.

Every line and every paragraph is reduced to its letters and digits in lower case and
compared with licence templates by the Dice coefficient over word bigrams. A passage can
reach the threshold only if its number of bigrams lies within bounds that follow from
the template's, so most templates are never compared.

A notice may also stand within a longer line. Where enough bigrams of a template lie close
together, the windows that begin there are compared too. They are at least as long as the
template, or they could leave out the very word that names another licence.

Notices of related licences differ in a word or two, so all of them have templates and
each passage counts only for the licence that it resembles most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formgrid.llm.words import BYTES, UPPER, Texts, hashes, slices, spans, windows

SIMILARITY = 0.8
TOKEN = (((BYTES >= 48) & (BYTES <= 57)) | UPPER | ((BYTES >= 97) & (BYTES <= 122))
         | (BYTES >= 128))

# Public licence notices, and paragraphs of short licence texts, by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        this software and associated documentation files (the "Software"), to deal in the
        Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the
        License at http://www.apache.org/licenses/LICENSE-2.0""",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        """Redistribution and use in source and binary forms, with or without modification,
        are permitted provided that the following conditions are met:""",
    ],
    "ISC": [
        "SPDX-License-Identifier: ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies.""",
    ],
    "MPL-2.0": [
        "SPDX-License-Identifier: MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright."],
}

GNU = (("GPL", "General", ("1", "2", "3")), ("LGPL", "Library General", ("2",)),
       ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",)))
for short, name, versions in GNU:
    for version in versions:
        full = version if "." in version else f"{version}.0"
        title = f"GNU {name} Public License"
        TEMPLATES[f"{short}-{full}"] = [
            f"This work is licensed under the {title}, version {version}.",
            f"Licensed under the {title} v{full}.",
            f"SPDX-License-Identifier: {short}-{full}",
            f"SPDX-License-Identifier: {short}-{full}-only",
            f"SPDX-License-Identifier: {short}-{full}-or-later",
            f"""This program is free software: you can redistribute it and/or modify it under the
            terms of the {title} as published by the Free Software Foundation,
            either version {version} of the License, or (at your option) any later version.""",
            f"""This program is free software; you can redistribute it and/or modify it under the
            terms of the {title} version {version} as published by the Free Software
            Foundation.""",
        ]

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
EDITIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported",
            "4.0": "International"}
for short, name in CREATIVE_COMMONS.items():
    for version, edition in EDITIONS.items():
        TEMPLATES[f"CC-{short}-{version}"] = [
            f"Licensed under CC {short} {version}.",
            f"SPDX-License-Identifier: CC-{short}-{version}",
            f"This work is licensed under a Creative Commons {name} {version} {edition} License.",
        ]


class Template(NamedTuple):
    """A licence, the distinct bigrams of one of its texts and the number of all of them."""

    licence: str
    bigrams: frozenset[int]
    length: int


class Match(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) of a slice of texts that resemble a licence."""

    similarity: float
    text: int
    start: int
    end: int
    licence: str


def passages(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First word, text, passage and hash of all word bigrams: first within lines, then
    paragraphs, then whole texts."""
    found = spans(texts, ~TOKEN[texts.data])
    if not len(found.starts):
        return
    keys = hashes(texts, found, fold=True)
    line = np.cumsum(texts.data == 10)[found.starts]
    for gap in (1, 2, len(texts.data) + 1):
        new = (np.diff(line) >= gap) | (np.diff(found.text) > 0)
        unit = np.concatenate(([0], np.cumsum(new)))
        first, pairs = windows(keys, unit, 2)
        yield first, found.text[first], unit[first], pairs


def template_bigrams() -> list[Template]:
    """All templates."""
    result = []
    for licence, listed in TEMPLATES.items():
        for text in listed:
            data = np.frombuffer(" ".join(text.split()).encode(), np.uint8)
            *_, (*_, pairs) = passages(Texts(0, data, np.array([0, len(data)])))
            result.append(Template(licence, frozenset(pairs.tolist()), len(pairs)))
    return result


def best_window(pairs: list[int], template: Template) -> tuple[float, int]:
    """The best similarity of a window that begins with ``pairs``, and its length."""
    seen, shared, best = set(), 0, (0.0, 0)
    for length, pair in enumerate(pairs, 1):
        if pair not in seen:
            seen.add(pair)
            shared += pair in template.bigrams
        if length >= template.length:
            dice = 2 * shared / (len(seen) + len(template.bigrams))
            best = max(best, (dice, length), key=lambda x: x[0])
    return best


def find_matches(texts: Texts, templates: list[Template], similarity: float) -> Iterator[Match]:
    """Lines, paragraphs and windows that reach the threshold."""
    known = np.array(sorted(set().union(*(t.bigrams for t in templates))), np.uint64)
    longest = (2 - similarity) / similarity
    units = list(passages(texts))
    for first, text, unit, pairs in units[:-1]:
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        for u in np.unique(unit[known[at] == pairs]):
            a, b = np.searchsorted(unit, [u, u + 1])
            seen = frozenset(pairs[a:b].tolist())
            for licence, wanted, _ in templates:
                # Sharing at most the smaller set bounds the coefficient.
                if 2 * min(len(seen), len(wanted)) < similarity * (len(seen) + len(wanted)):
                    continue
                dice = 2 * len(seen & wanted) / (len(seen) + len(wanted))
                if dice >= similarity:
                    yield Match(dice, int(text[a]), int(first[a]), int(first[b - 1]) + 2, licence)
    for first, text, _, pairs in units[-1:]:
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        hits = np.flatnonzero(known[at] == pairs)
        for template in templates:
            wanted = np.array(list(template.bigrams), np.uint64)
            member = np.zeros(len(known), bool)
            member[np.searchsorted(known, wanted)] = True
            places = hits[member[at[hits]]]
            # The same bound gives the fewest shared bigrams and the longest window.
            fewest = max(1, math.ceil(len(wanted) / longest - 1e-9))
            most = int(template.length * longest + 1e-9)
            begin, end = places[:max(len(places) - fewest + 1, 0)], places[fewest - 1:]
            for a in begin[(end - begin < most) & (text[begin] == text[end])].tolist():
                low, high = np.searchsorted(text, [text[a], text[a] + 1]).tolist()
                # At the end of a text, the window reaches back instead.
                a = max(low, min(a, high - template.length))
                dice, length = best_window(pairs[a:min(a + most, high)].tolist(), template)
                if dice >= similarity:
                    yield Match(dice, int(text[a]), int(first[a]),
                                int(first[a + length - 1]) + 2, template.licence)


def scan_texts(texts: Texts, templates: list[Template],
               similarity: float) -> dict[tuple[int, str], float]:
    """The best similarity of every text and licence that reaches the threshold.

    A match is left out if better matches of other licences hold half of its words.
    """
    matches = sorted(find_matches(texts, templates, similarity),
                     key=lambda m: (-m.similarity, m.start - m.end))
    numbers = {licence: n for n, licence in enumerate(TEMPLATES, 1)}
    holder = np.zeros(max((m.end for m in matches), default=0), np.int32)
    best: dict[tuple[int, str], float] = {}
    for match in matches:
        held, number = holder[match.start:match.end], numbers[match.licence]
        if 2 * np.count_nonzero((held != 0) & (held != number)) < len(held):
            held[held == 0] = number
            best.setdefault((match.text, match.licence), match.similarity)
    return best


def scan_licences(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, licence and similarity of every licence found in a whole text.

    A document without licences gives no row, as does a null text; repeated rows give
    repeated results.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = template_bigrams()
        for part in parts:
            for texts in slices(part.column(1)):
                found = scan_texts(texts, templates, similarity)
                rows = pa.array([texts.first + t for t, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), pa.array([x for _, x in found], pa.string()),
                     pa.array(found.values(), pa.float64())],
                    names=["doc_id", "licence", "similarity"])

    return documents.select("doc_id", "text").mapInArrow(
        batches, "doc_id long, licence string, similarity double")
