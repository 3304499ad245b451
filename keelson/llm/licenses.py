"""Find license statements in documents.

Documents are cut into overlapping windows of words.  MinHash bands retrieve the
license templates a window may hold, and the share of the template's shingles
found there decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.decontaminate import WORD, words_of
from keelson.llm.shingles import in_slices, mix, shingle_hashes, word_hashes

#: Names of common licenses, as they follow "under the" or "under".
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-clause BSD License", "New BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero v1.0 Universal"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
}
#: Statements that licenses prescribe for the works under them: the license texts themselves, if short, or their notices.
NOTICES = (
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)


def _short_statements() -> Iterator[tuple[str, str]]:
    """(license, statement) such as "released under the MIT License" and "SPDX-License-Identifier: MIT"."""
    for license, names in NAMES.items():
        yield license, f"SPDX-License-Identifier: {license}"
        for name in names:
            for verb in ("licensed", "released", "distributed", "available", "published"):
                yield license, f"{verb} under {name}"
                yield license, f"{verb} under the {name}"
            yield license, f"under the terms of the {name}"


#: Usual statements of common licenses: (license, statement).
TEMPLATES = (*NOTICES, *_short_statements())
SHINGLE, BANDS = 3, 64
_BAND = mix(np.arange(1, BANDS + 1, dtype=np.uint64))[:, None]


def _normal(text: bytes | None) -> bytes:
    return b" ".join(words_of(text))


def _bands(shingles: np.ndarray) -> np.ndarray:
    """One minwise value for each band."""
    return mix(shingles ^ _BAND).min(axis=1)


class _Templates:
    """Templates by the window that fits them: the smallest power of two of at least twice their words."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in templates]
        self.sets, self.by_band = [], {}
        for number, (_, statement) in enumerate(templates):
            words, _ = word_hashes([_normal(statement.encode())])
            shingles = np.unique(shingle_hashes(words, SHINGLE)[: max(1, len(words) - SHINGLE + 1)])
            self.sets.append(shingles)
            bands = self.by_band.setdefault(1 << (2 * len(words) - 1).bit_length(), {})
            for band, value in enumerate(_bands(shingles).tolist()):
                bands.setdefault((band, value), set()).add(number)
        self.known = np.unique(np.concatenate(self.sets))

    def find(self, shingles: np.ndarray, least: float) -> list[tuple[str, int, int, float]]:
        """(license, first word, last word, containment) in the shingles of one document, in order."""
        known = np.flatnonzero(np.isin(shingles, self.known))
        best: dict[tuple, tuple] = {}
        for size, bands in self.by_band.items():
            # A window without any template shingle cannot agree with a template in any band.
            step = size // 2
            for start in sorted({w * step for at in (known // step).tolist() for w in (at - 1, at) if w >= 0}):
                window = shingles[start : start + size - SHINGLE + 1]
                hits = set().union(*(bands.get(key, ()) for key in enumerate(_bands(window).tolist())))
                for number in hits:
                    at = np.flatnonzero(np.isin(window, self.sets[number])) + start
                    share = len(np.unique(shingles[at])) / len(self.sets[number])
                    if share >= least:
                        found = (self.names[number], int(at[0]), int(at[-1]) + SHINGLE - 1, share)
                        key = (found[0], found[1])
                        best[key] = max(best.get(key, found), found, key=lambda x: (x[3], x[2]))
        # Of statements that overlap, the one matched best stays: licenses share many phrases.
        out: list[tuple] = []
        for x in sorted(best.values(), key=lambda x: (-x[3], x[1] - x[2], x[0])):
            if all(x[2] < y[1] or y[2] < x[1] for y in out):
                out.append(x)
        return sorted(out, key=lambda x: x[1])


def find_licenses(
    docs: DataFrame, text: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = 0.8
) -> DataFrame:
    """``docs`` with an array column ``licenses`` of (license, start, end, containment), in order.

    A statement counts if ``containment`` or more of a template's three-word
    shingles stand together.  ``start`` and ``end`` are characters of the text,
    end exclusive.  Windows overlap by half and are at most four times as long
    as their templates, so a window with a full statement has a similarity of
    0.2 or more and meets it in one of 64 bands with a probability above
    0.999999.  Null or empty texts have none.  A column of ``docs`` already
    named ``licenses`` is replaced.
    """

    @F.pandas_udf("array<struct<license: string, start: int, end: int, containment: double>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _Templates(templates)
        for texts in batches:
            out = []
            for some in in_slices(texts.tolist()):
                words, counts = word_hashes([_normal(t) for t in some])
                shingles, at = shingle_hashes(words, SHINGLE), 0
                maybe = np.r_[0, np.cumsum(np.isin(shingles, known.known))]
                for text, n in zip(some, counts, strict=True):
                    rows = []
                    if maybe[at + n] > maybe[at]:
                        found = known.find(shingles[at : at + max(0, n - SHINGLE + 1)], containment)
                        spans = [m.span() for m in WORD.finditer(text)] if found else []
                        for name, first, last, share in found:
                            start, end = (len(text[:x].decode()) for x in (spans[first][0], spans[last][1]))
                            rows.append({"license": name, "start": start, "end": end, "containment": share})
                    out.append(rows)
                    at += n
            yield pd.Series(out, dtype=object)

    return docs.withColumn("licenses", find(F.col(text).cast("binary")))
