"""Find licence notices and licence texts in documents.

Every window of words that is about as long as a template is compared with it, by
the Dice coefficient of their sets of word pairs. Line breaks play no part, so
notices are found within longer lines and in wrapped text. Only templates of
which a text holds enough word pairs at all are compared, which loses no match.

Notices of related licences differ by a word or a version number. A window matches a
notice only if it agrees with it in all of these.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")

#: GNU licences: short name, name and versions.
GNU_LICENSES = (
    ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "Library General Public License", ("2.0",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
)
#: Wordings by which programs are put under them: briefly, from any version on, and under one version only.
GNU_NOTICES = (
    "This work is licensed under the GNU {name}, version {version}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
    "version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation; version {version} of the License.",
)
#: Creative Commons licences: short and full names of their terms.
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
#: Words that tell licences with similar notices apart, besides version numbers and the word after "GNU".
TELLING_WORDS = {"sa", "nc", "nd", "sharealike", "noncommercial", "noderivatives"}
DIGITS = set("0123456789")
#: Templates with fewer word pairs are notices. Full texts name other licences too and differ by more than a few words.
NOTICE_PAIRS = 200
#: Licence identifiers and wordings by which texts are put under them.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    *((f"{short}-{version}", notice.format(name=name, version=version.removesuffix(".0")))
      for short, name, versions in GNU_LICENSES for version in versions for notice in GNU_NOTICES),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((f"CC-{terms}-{version}", notice) for terms, name in CREATIVE_COMMONS for version in ("3.0", "4.0") for notice in (
        f"Licensed under CC {terms} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {'Inter' if version == '4.0' else 'Un'}"
        f"{'national' if version == '4.0' else 'ported'} License.")),
    *((p.stem, p.read_text()) for p in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))),
)
#: Window sizes tried between the smallest and the largest that can match.
WINDOW_SIZES = 9


def _pairs(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:]))


def _telling(pair: tuple[str, str]) -> bool:
    """Whether the pair tells similar notices apart."""
    before, word = pair
    return before == "gnu" or word in TELLING_WORDS or word in DIGITS and before in DIGITS | {"version", "v"}


def _distinct(last: np.ndarray, at: np.ndarray, size: int, starts: int) -> np.ndarray:
    """Number of distinct values in each window of ``size`` places.

    The values stand at the places ``at``, and each stood at ``last`` before (or
    -1), so a value counts as new in the windows that start after that.
    """
    first = np.maximum(np.maximum(last, at - size) + 1, 0)
    own = first < np.minimum(at + 1, starts)
    change = (np.bincount(first[own], minlength=starts + 1)
              - np.bincount(np.minimum(at + 1, starts)[own], minlength=starts + 1))
    return np.cumsum(change)[:starts]


class LicenseTemplates:
    """Templates by their word pairs. A template with a single word can't match."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        self.least = least
        listed = [(name, _pairs(WORD.findall(text.lower()))) for name, text in templates]
        self.templates = [(name, len(pairs), set(pairs)) for name, pairs in listed if pairs]
        self.used_by: dict[tuple[str, str], list[int]] = defaultdict(list)
        for number, (_, _, own) in enumerate(self.templates):
            for pair in own:
                self.used_by[pair].append(number)

    def _windows(self, number: int, pairs: list[tuple[str, str]], last: np.ndarray,
                 telling: np.ndarray) -> list[np.ndarray]:
        """(score, similarity, template, start, end) of all windows that match a template."""
        _, length, own = self.templates[number]
        at = np.flatnonzero(np.fromiter((p in own for p in pairs), bool, len(pairs)))
        own_telling = np.intersect1d(telling, at)
        everywhere, bound, found = np.arange(len(pairs)), self.least / (2 - self.least), []
        sizes = {length, *np.linspace(length * bound, length / bound, WINDOW_SIZES).round().astype(int).tolist()}
        for size in sorted({min(max(1, s), len(pairs)) for s in sizes}):
            starts = len(pairs) - size + 1
            shared, distinct = _distinct(last[at], at, size, starts), _distinct(last, everywhere, size, starts)
            similarity = 2 * shared / (distinct + len(own))
            matches = similarity >= self.least
            if length < NOTICE_PAIRS:
                needed = sum(map(_telling, own))
                matches &= _distinct(last[telling], telling, size, starts) == needed
                matches &= _distinct(last[own_telling], own_telling, size, starts) == needed
            hits = np.flatnonzero(matches)
            found.append(np.column_stack([(3 * shared - distinct - len(own))[hits], similarity[hits],
                                          np.full(len(hits), number), hits, hits + size]))
        return found

    def notices(self, text: str | None) -> list[dict]:
        """Each notice with its licence, similarity and line range (from 0, end exclusive).

        Where windows overlap, the one counts that shares most word pairs with its
        template, less those that only one of the two has.
        """
        text = text or ""
        pairs = _pairs(WORD.findall(text.lower()))
        held = Counter(n for p in self.used_by.keys() & set(pairs) for n in self.used_by[p])
        bound = self.least / (2 - self.least)
        likely = [n for n, count in held.items() if count >= bound * len(self.templates[n][2]) - 1e-9]
        if not likely:
            return []
        seen: dict[tuple[str, str], int] = {}
        last = np.empty(len(pairs), np.int64)
        for i, p in enumerate(pairs):
            last[i] = seen.get(p, -1)
            seen[p] = i
        telling = np.flatnonzero(np.fromiter(map(_telling, pairs), bool, len(pairs)))
        windows = np.concatenate([w for n in likely for w in self._windows(n, pairs, last, telling)])
        order = np.lexsort((windows[:, 3], -windows[:, 2], -windows[:, 1], -windows[:, 0]))
        starts: list[int] = []
        ends: list[int] = []
        chosen: list[tuple[float, int]] = []
        for _, similarity, number, start, end in windows[order].tolist():
            k = bisect_right(ends, start)
            if k == bisect_left(starts, end):
                starts.insert(k, int(start))
                ends.insert(k, int(end))
                chosen.insert(k, (similarity, int(number)))
        if not chosen:
            return []
        words = np.array([m.start() for m in WORD.finditer(text.lower())])
        breaks = np.array([m.start() for m in re.finditer("\n", text.lower())])
        return [{"license": self.templates[number][0], "similarity": similarity,
                 "first_line": int(np.searchsorted(breaks, words[start])),
                 "end_line": int(np.searchsorted(breaks, words[end])) + 1}
                for start, end, (similarity, number) in zip(starts, ends, chosen)]


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, license, similarity, first_line, end_line) for every licence notice in a document.

    Null and empty texts have none. Repeated notices count each time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LicenseTemplates(templates, least))
    kind = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("first_line", pa.int64()),
                               ("end_line", pa.int64())]))

    @F.arrow_udf("array<struct<license:string,similarity:double,first_line:bigint,end_line:bigint>>")
    def notices(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.notices(t.as_py()) for t in texts), kind)

    return (docs.select(F.col(id_col).alias("id"), F.explode(notices(F.col(text_col))).alias("n"))
            .select(F.col("id").alias(id_col), "n.*"))
