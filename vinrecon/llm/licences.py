"""Find licence notices in texts, with their family.

A logistic regression over words and word pairs reads a short run of words and tells which licence it
grants: one of the known families, a licence of no known family, or none at all. Comparison with the
notices of the family it names has to confirm it; an unconfirmed family is reported as "unknown".

Two kinds of runs are read. A notice may be wrapped over several lines and stand anywhere in its
paragraph, a run of lines that all hold a word: runs that hold most of the word pairs of a known notice
are looked up first. Then come the surroundings of words such as "license" that no notice covers, where
short mentions ("License: MIT") and licences without a known notice stand. What is neither learns from a
sample of the corpus, and held-out rows calibrate the probabilities.

Defined cases: null and empty texts hold no notice; letter case and punctuation don't matter; a text
with several notices gives a row for each, with the lines it stands on; of notices that share words,
the one with the most word pairs counts, and only with its own version and variant words; repeated rows
each give their notices; long texts are read whole; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import chunks, hash_words, join_texts, mix
from .documents import solid_id, true_id

# Short notices as they stand in files and on pages, by SPDX identifier where there is one.
NOTICES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the AGPL version 3.",
        "Licensed under AGPLv3.",
        "GNU Affero General Public License Version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "All-Rights-Reserved": [
        "All rights reserved.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Released under the Apache 2.0 license.",
        "Apache License Version 2.0, January 2004",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD License.",
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "SPDX-License-Identifier: BSL-1.0",
    ],
    "CC-BY-3.0": [
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
        "Licensed under CC BY 3.0.",
        "SPDX-License-Identifier: CC-BY-3.0",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-NC-3.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.",
        "Licensed under CC BY-NC 3.0.",
        "SPDX-License-Identifier: CC-BY-NC-3.0",
    ],
    "CC-BY-NC-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "CC-BY-NC-ND-3.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 3.0 Unported License.",
        "Licensed under CC BY-NC-ND 3.0.",
        "SPDX-License-Identifier: CC-BY-NC-ND-3.0",
    ],
    "CC-BY-NC-ND-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-ND-4.0",
    ],
    "CC-BY-NC-SA-3.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.",
        "Licensed under CC BY-NC-SA 3.0.",
        "SPDX-License-Identifier: CC-BY-NC-SA-3.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0",
    ],
    "CC-BY-ND-3.0": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 3.0 Unported License.",
        "Licensed under CC BY-ND 3.0.",
        "SPDX-License-Identifier: CC-BY-ND-3.0",
    ],
    "CC-BY-ND-4.0": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ],
    "CC-BY-SA-3.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        "Licensed under CC BY-SA 3.0.",
        "SPDX-License-Identifier: CC-BY-SA-3.0",
    ],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Licensed under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
        "Licensed under the Eclipse Public License 1.0.",
        "SPDX-License-Identifier: EPL-1.0",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
        "Licensed under the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GPL version 2.",
        "Licensed under GPLv2.",
        "GNU General Public License Version 2",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GPL version 3.",
        "Licensed under GPLv3.",
        "GNU General Public License Version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL-2.0": [
        "GNU Library General Public License Version 2",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: LGPL-2.0-only",
        "SPDX-License-Identifier: LGPL-2.0-or-later",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the LGPL version 2.1.",
        "Licensed under LGPLv2.1.",
        "GNU Lesser General Public License Version 2.1",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "SPDX-License-Identifier: LGPL-2.1",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the LGPL version 3.",
        "Licensed under LGPLv3.",
        "GNU Lesser General Public License Version 3",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: LGPL-3.0-only",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "SPDX-License-Identifier: LGPL-3.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
    ],
}
# Words that tell versions and variants of a licence apart: a run has to hold just those of the notice.
VARIANT_WORDS = """1 2 3 4 5 v1 v2 v3 gplv2 gplv3 lgplv2 lgplv3 agplv3 gpl lgpl agpl lesser affero commercial noncommercial nc
    alike sharealike sa derivatives noderivatives noderivs nd""".split()
UNKNOWN = "unknown"
# Words around which a run without a known notice is read, and how many words before and after.
_LICENCE_WORDS = "license licence licensed licenced permission redistribution".split()
_BEFORE, _AFTER = 12, 6
# Words that short mentions put between a licence's name and version.
_FILLERS = re.compile(r"\b(?:the|licen[cs]ed?|version|v)\b ?")
# How families, licences of no known family and other texts speak of a licence; {} is a name.
_MENTIONS = ["{}", "{} License", "License: {}", "Licensed under {}", "Released under the {} license", "Licensed under the {} License"]
_UNKNOWN_MENTIONS = [
    "Released under the {} License.", "Licensed under the {} License, Version 7.", "Licensed under {}",
    "Distributed under the terms of the {} license", "Available under the {} licence.", "This work is licensed under a {} License.",
    "SPDX-License-Identifier: {}", "Use is subject to the {} license", "Permission is granted to {}", "Published under the {} License",
]
_OTHER_MENTIONS = [
    "Distributed under the License.", "under the License", "in compliance with the License", "see the License for {}", "{} the license {}",
    "{} his license", "driver license {}", "a {} license plate", "permission to {}", "with permission of {}", "{} licence fee", "{} license",
    "licensed {}", "{} redistribution of {}", "{} permission",
]
# What the conditions after the opening of a BSD licence say, by the number of clauses.
_BSD_CLAUSES = {"BSD-4-Clause": "all advertising materials mentioning", "BSD-3-Clause": "neither the name of",
                "BSD-2-Clause": "redistributions in binary form must reproduce"}
_BSD_OPENING = "redistribution and use in source and binary forms"
# Documents, and lines of them, that stand for everything that is no licence.
SAMPLE_ROWS = 500
SAMPLE_LINES = 4_000
MIN_PROBABILITY = 0.5
# Share of a notice's word pairs that a run of words has to hold.
MIN_MATCH = 0.75
# Words that such a run may have for each word pair of the notice.
MAX_SPREAD = 2

_TABLE_BITS = 16
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _words(texts, gap: bytes = b"\n") -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts: their hashes and lines; then the ends of lines and the texts' bytes."""
    text, _, _ = join_texts(texts, gap)
    breaks = np.flatnonzero(text == 10)
    words, starts, _ = hash_words(_LETTERS[text], _GAP[text])
    return words, np.searchsorted(breaks, starts), breaks, text


def _pairs(words: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of neighbouring words within a part, and the places of their first words."""
    places = np.flatnonzero(parts[1:] == parts[:-1])
    return mix(words[places] * np.uint64(3) + words[places + 1]), places


def _grams(words: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, then word pairs, and their parts."""
    pairs, places = _pairs(words, parts)
    return np.concatenate([words, pairs]), np.concatenate([parts, parts[places]])


def _plain(text: str) -> str:
    """The words of a text in lower case, with single spaces."""
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def _bsd_family(after: str) -> str:
    """The BSD licence whose conditions follow its opening; "BSD" if they don't."""
    conditions = _plain(after).partition(_BSD_OPENING)[2].partition(_BSD_OPENING)[0]
    return next((family for family, clause in _BSD_CLAUSES.items() if clause in conditions), "BSD")


def _runs(places: list[int], pairs: list[int], need: int, reach: int) -> Iterator[tuple[int, int, int]]:
    """(different pairs, first word, last word) of runs of up to ``reach`` words with ``need`` different pairs."""
    held, first = Counter(), 0
    for place, pair in zip(places, pairs):
        held[pair] += 1
        while place - places[first] >= reach or held[pairs[first]] > 1:
            held[pairs[first]] -= 1
            if not held[pairs[first]]:
                del held[pairs[first]]
            first += 1
        if len(held) >= need:
            yield len(held), places[first], place + 1


@dataclass
class LicenceModel:
    """``grams`` are the known n-grams in order; ``weights`` has a column for each family, then one for
    licences of no known family and one for other text."""

    families: list[str]
    grams: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0

    def __post_init__(self):
        self.notices = [(place, notice) for place, family in enumerate(self.families) for notice in NOTICES[family]]
        words, lines, _, _ = _words([notice for _, notice in self.notices])
        pairs, places = _pairs(words, lines)
        self.pairs = np.unique(pairs)
        self.hit = np.zeros(1 << _TABLE_BITS, bool)
        self.hit[self.pairs >> np.uint64(64 - _TABLE_BITS)] = True
        # Which pairs (rows) each notice (column) has.
        self.parts = np.zeros((len(self.pairs), len(self.notices)), np.float32)
        self.parts[np.searchsorted(self.pairs, pairs), lines[places]] = 1
        self.sizes = self.parts.sum(0)
        self.variant_words, self.licence_words = (_words([" ".join(w)])[0] for w in (VARIANT_WORDS, _LICENCE_WORDS))
        self.variants = [self.variants_in(words[lines == k]) for k in range(len(self.notices))]

    def variants_in(self, words: np.ndarray) -> set[int]:
        return set(words[np.isin(words, self.variant_words)].tolist())

    def counts(self, grams: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The parts that hold known n-grams, and which ones they hold."""
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[at] == grams
        found, row = np.unique(parts[known], return_inverse=True)
        held = np.zeros((len(found), len(self.grams) + 1), np.float32)
        held[row, at[known]] = 1
        held[:, -1] = 1
        return found, held

    def probabilities(self, held: np.ndarray) -> np.ndarray:
        scores = self.sharpness * (held @ self.weights)
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def find(self, words: np.ndarray, paragraphs: np.ndarray) -> Iterator[tuple[int, int, dict[str, float]]]:
        """(first word, last word, match by family) of every run that is like known notices, in the order of
        their paragraphs."""
        pairs, places = _pairs(words, paragraphs)
        maybe = np.flatnonzero(self.hit[pairs >> np.uint64(64 - _TABLE_BITS)])
        at = np.minimum(np.searchsorted(self.pairs, pairs[maybe]), len(self.pairs) - 1)
        known = self.pairs[at] == pairs[maybe]
        at, places = at[known], places[maybe[known]]
        # A paragraph with fewer known pairs than any notice needs is done.
        _, row, size = np.unique(paragraphs[places], return_inverse=True, return_counts=True)
        enough = size[row] >= np.ceil(MIN_MATCH * self.sizes.min())
        at, places = at[enough], places[enough]
        found, starts = np.unique(paragraphs[places], return_index=True)
        held = np.zeros((len(found), len(self.pairs)), np.float32)
        held[np.searchsorted(found, paragraphs[places]), at] = 1
        fits = held @ self.parts >= MIN_MATCH * self.sizes
        ends = np.append(starts[1:], len(places))
        for row in np.flatnonzero(fits.any(1)):
            here, which = places[starts[row] : ends[row]], at[starts[row] : ends[row]]
            runs = []
            for notice in np.flatnonzero(fits[row]):
                own, size = self.parts[which, notice] > 0, int(self.sizes[notice])
                runs += [(-n, last - first, first, last, notice) for n, first, last in _runs(
                    here[own].tolist(), which[own].tolist(), int(np.ceil(MIN_MATCH * size)), MAX_SPREAD * size)]
            taken = np.zeros(here[-1] + 2 - here[0], bool)
            for n, _, first, last, notice in sorted(runs):
                span = slice(first - here[0], last + 1 - here[0])
                variants = self.variants_in(words[first : last + 1])
                if not taken[span].any() and variants == self.variants[notice]:
                    taken[span] = True
                    fitting = {}
                    for m, _, a, b, other in runs:
                        if a <= last and b >= first and variants == self.variants[other]:
                            family = self.families[self.notices[other][0]]
                            fitting[family] = max(fitting.get(family, 0.0), float(-m / self.sizes[other]))
                    yield first, last, fitting

    def scan(self, texts) -> list[tuple[int, str, str, float, float]]:
        """(text's place, paragraph, family, probability, match) of every notice in ``texts``."""
        words, lines, breaks, text = _words(texts, b"\n\n")
        if not len(words):
            return []
        paragraphs = np.cumsum(np.diff(lines, prepend=lines[0]) > 1)
        text_ends = np.cumsum([len(t.encode()) + 2 if isinstance(t, str) else 2 for t in texts])
        out, taken = [], np.zeros(len(breaks), bool)

        def lines_of(first: int, last: int) -> tuple[int, str]:
            """The place of the text with these lines, and the lines."""
            start = breaks[first - 1] + 1 if first else 0
            return int(np.searchsorted(text_ends, start, "right")), text[start : breaks[last]].tobytes().decode()

        def read(first: int, last: int) -> tuple[str | None, float]:
            """What these words grant, and how likely; no family for other text or without a clear answer."""
            _, held = self.counts(*_grams(words[first : last + 1], np.zeros(last + 1 - first, np.int64)))
            if not len(held):
                return None, 0.0
            p = self.probabilities(held)[0]
            # The families differ in few words, so they answer together whether this is a licence.
            licence, best = 1 - p[-1], int(p[:-1].argmax())
            clear = licence >= MIN_PROBABILITY and p[best] >= 2 / len(p)  # twice what guessing would give
            return ([*self.families, UNKNOWN][best] if clear else None), float(licence)

        for first, last, fitting in self.find(words, paragraphs):
            family, p = read(first, last)
            if family in fitting:
                match = fitting[family]
            elif family is not None:  # the comparison doesn't confirm it
                family, match = UNKNOWN, 0.0
            else:
                continue
            taken[lines[first] : lines[last] + 1] = True
            at, paragraph = lines_of(lines[first], lines[last])
            if family == "BSD" and _BSD_OPENING in _plain(paragraph):
                _, after = lines_of(lines[first], np.searchsorted(breaks, text_ends[at] - 1))
                family = _bsd_family(after)
            out.append((at, paragraph, family, p, match))

        for place in np.flatnonzero(np.isin(words, self.licence_words)):
            if taken[lines[place]]:
                continue
            near = np.arange(max(place - _BEFORE, 0), min(place + _AFTER + 1, len(words)))
            # A line with a known notice parts what stands before and after it.
            parts = paragraphs[near] * 2 + taken[lines[near]]
            same = np.flatnonzero(parts != parts[near == place][0])
            at_place = int(np.flatnonzero(near == place)[0])
            first = near[max([s + 1 for s in same if s < at_place], default=0)]
            last = near[min([s - 1 for s in same if s > at_place], default=len(near) - 1)]
            family, p = read(first, last)
            if family is None:
                continue
            pairs, at = _pairs(words[first : place + 1], np.zeros(place + 1 - first, np.int64))
            known = at[np.isin(pairs, self.grams)]
            start = lines[first + known[0]] if len(known) else lines[place]
            taken[start : lines[place] + 1] = True
            text_at, paragraph = lines_of(start, lines[place])
            if family != UNKNOWN and not self.names(family, paragraph):
                family = UNKNOWN
            out.append((text_at, paragraph, family, p, float(family != UNKNOWN)))
        return out

    def names(self, family: str, paragraph: str) -> bool:
        """Whether a short mention names this very family, version and variant included."""
        plain = f" {_FILLERS.sub('', _plain(paragraph))} "
        own = self.variants_in(_words([family])[0])
        return f" {_plain(family)} " in plain and self.variants_in(_words([paragraph])[0]) == own


def train_licences(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LicenceModel:
    """Learn the notices, whole and in part, against the paragraphs of ``sample_rows`` documents."""
    chosen = documents.where(F.length("text") > 0).select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    others = documents.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").select(
        F.explode(F.array_distinct(F.slice(F.shuffle(F.split("text", "\n"), 5), 1, 50))).alias("line"), F.lit(0)).toPandas()["line"]
    families, rng = sorted(NOTICES), np.random.default_rng(11)
    made_up = lambda: " ".join("".join(rng.choice([*"abcdefghijklmnoprstuvwz"], 6)) for _ in range(rng.integers(1, 4)))
    unknown = [rng.choice(_UNKNOWN_MENTIONS).format(made_up()) for _ in range(1_500)]
    other = [rng.choice(_OTHER_MENTIONS).replace("{}", made_up()) for _ in range(1_500)]
    mentions = {f: [m.format(f) for m in _MENTIONS] for f in families}
    known = [*(n for f in families for n in NOTICES[f] + mentions[f]), *unknown, *other]
    grams, times = np.unique(_grams(*_words(known)[:2])[0], return_counts=True)
    fixed = _grams(*_words([n for f in families for n in NOTICES[f] + mentions[f]])[:2])[0]
    grams = grams[(times > 3) | np.isin(grams, fixed)]  # made-up names aren't worth a weight
    model = LicenceModel(families, grams, np.zeros((len(grams) + 1, len(families) + 2), np.float32))

    texts, labels = [*unknown, *other], [len(families)] * len(unknown) + [len(families) + 1] * len(other)
    for label, family in enumerate(families):
        for notice in NOTICES[family] + mentions[family] * 2:
            words = notice.split()
            for turn in range(20):  # a few words get lost, and a long notice may come in part
                first = rng.integers(0, len(words)) if turn % 2 and len(words) > 12 else 0
                part = words[first : first + rng.integers(6, 16)] if turn % 2 and len(words) > 12 else words
                texts.append(" ".join([w for w in part if rng.random() > 0.08 or len(part) < 5]))
                labels.append(label)
    # Single words of a notice are no notice.
    vocabulary = sorted({w for f in families for n in NOTICES[f] for w in n.split()})
    noise = [" ".join(rng.choice(vocabulary, rng.integers(1, 9))) for _ in range(1_000)]
    words, lines, _, _ = _words([*texts, *noise, *others.sort_values().iloc[:: max(1, len(others) // SAMPLE_LINES)]])
    found, held = model.counts(*_grams(words, lines))
    labels = np.append(labels, np.full(max(len(lines) and lines[-1] + 1, len(labels)) - len(labels), len(families) + 1))[found]
    # Notices in the corpus sample itself are no examples of other text.
    notices = lines[[first for first, _, _ in model.find(words, lines)]]
    clean = (found < len(texts)) | ~np.isin(found, notices)
    held, goal = held[clean], np.eye(len(families) + 2, dtype=np.float32)[labels[clean].astype(int)]
    test, step = rng.random(len(held)) < 0.2, np.zeros_like(model.weights)
    for _ in range(250):
        error = goal[~test] - model.probabilities(held[~test])
        step = 0.9 * step + 2.0 * (held[~test].T @ error / len(error)).astype("f4") - 1e-5 * model.weights
        model.weights += step
    # The sharpness under which held-out rows are most likely.
    likely = []
    for model.sharpness in (tries := np.geomspace(0.25, 8, 21)):
        likely.append(np.log((model.probabilities(held[test]) * goal[test]).sum(1) + 1e-9).sum())
    model.sharpness = float(tries[int(np.argmax(likely))])
    return model


def find_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """(doc_id, paragraph, family, probability, match) of every licence notice."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in chunks(batches):
            rows = shared.value.scan(batch["text"].tolist())
            out = pd.DataFrame(rows, columns=["doc_id", "paragraph", "family", "probability", "match"])
            out["doc_id"] = batch["doc_id"].to_numpy()[out["doc_id"].to_numpy(np.int64)] if len(out) else out["doc_id"]
            yield out

    return documents.select(solid_id(), "text").mapInPandas(
        scan, "doc_id long, paragraph string, family string, probability double, match double").withColumn("doc_id", true_id())
