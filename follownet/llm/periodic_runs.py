"""Find stretches of text that repeat themselves, and cut them down to one repeat.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that repeats at least ``least_repeats`` times, has at least
``least_words`` words and can't be extended. Such texts come from stuck
generators and broken extraction.

Every word of a run occurs in it once in each period, so at least
``least_repeats`` times. A word that is rarer in a segment of the text can't belong
to a run there and splits it. In the smaller segments more words become too
rare; splitting goes on until no segment changes. Ordinary prose has nothing
left then. The segments that remain are scanned for every lag.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lags from here on are first tried at single places, by blocks of so many words.
BLOCK = 8


def frequent_segments(words: list, least_count: int, least_words: int) -> Iterator[tuple[int, int]]:
    """The longest segments (start, end) in which every word occurs ``least_count`` times or more.

    Segments of less than ``least_words`` words are left out. When a segment is
    split, only its smaller parts are counted anew; the largest keeps the counts
    that remain. So each word is counted at most log2(n) times, however deep the
    splitting goes.
    """
    places = defaultdict(list)
    for i, word in enumerate(words):
        places[word].append(i)
    work = [(0, len(words), {w: len(p) for w, p in places.items()}, places.keys())]
    while work:
        start, end, counts, changed = work.pop()
        cuts = []
        for word in changed:
            if 0 < counts[word] < least_count:
                first = bisect_left(places[word], start)
                cuts += places[word][first:first + counts[word]]
                counts[word] = 0
        if not cuts:
            if end - start >= least_words:
                yield start, end
            continue
        cuts.sort()
        parts = [(a + 1, b) for a, b in zip([start - 1, *cuts], [*cuts, end])]
        largest = max(parts, key=lambda part: part[1] - part[0])
        if largest[1] - largest[0] < least_words:
            continue
        left = set()
        for part in parts:
            if part != largest:
                own = words[part[0]:part[1]]
                for word in own:
                    counts[word] -= 1
                left.update(own)
                if len(own) >= least_words:
                    own_counts = Counter(own)
                    work.append((*part, own_counts, list(own_counts)))
        work.append((*largest, counts, left))


def _stretches(flags: np.ndarray, least: int) -> list[tuple[int, int]]:
    """(start, end) of every stretch of at least ``least`` true flags."""
    if not flags.any():
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= least]


def runs_in_segment(x: np.ndarray, least_repeats: int, least_words: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a segment of word numbers.

    Words are compared with those one lag further on, for every lag in
    ascending order. A run shows at its period first and again at multiples of it,
    over the same stretch, which is skipped then. For long lags, blocks of words
    are first compared at places one lag apart. Every run has at least
    ``least_repeats - 2`` such places in a row where they are equal, so only
    stretches around those are compared in full.
    """
    n, runs, seen = len(x), [], set()
    owner = np.full(n, -1)
    blocks = np.zeros(max(n - BLOCK + 1, 0), np.uint64)
    for i in range(BLOCK if len(blocks) else 0):
        blocks = blocks * np.uint64(0x9E3779B97F4A7C15) + x[i:i + len(blocks)].astype(np.uint64) + np.uint64(1)

    def known(lag: int, first: int, last: int) -> bool:
        """Whether a run found at a divisor of ``lag`` holds all places from ``first`` to ``last``."""
        run = owner[(first + last) // 2]
        start, length, period = runs[run] if run >= 0 else (n, 0, 1)
        return start <= first and last < start + length and lag % period == 0

    for lag in range(1, n // least_repeats + 1):
        spans = [(0, n)]
        if lag >= BLOCK:
            places = blocks[::lag]
            spans = [(max((a - 1) * lag, 0), min((b + 1) * lag + BLOCK, n))
                     for a, b in _stretches(places[1:] == places[:-1], least_repeats - 2)
                     if not known(lag, a * lag, b * lag)]
        for low, high in spans:
            same = x[low:high - lag] == x[low + lag:high]
            for a, b in _stretches(same, max(least_words - lag, (least_repeats - 1) * lag)):
                start, end = low + a, low + b + lag
                if (start, end) not in seen:
                    seen.add((start, end))
                    owner[start:end] = len(runs)
                    runs.append((start, end - start, lag))
    return runs


def find_runs(words: list, least_repeats: int, least_words: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's words, by start, then period."""
    runs = []
    for start, end in frequent_segments(words, least_repeats, least_words):
        number = defaultdict(lambda: len(number))
        x = np.array([number[w] for w in words[start:end]])
        runs += [(start + s, length, period) for s, length, period in runs_in_segment(x, least_repeats, least_words)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [w for w, k in zip(words, keep.tolist()) if k] if runs else words


def with_runs(docs: DataFrame, least_repeats: int = 4, least_words: int = 6, text_col: str = "text",
              into: str = "repeats") -> DataFrame:
    """``docs`` with a struct of ``n_words``, ``runs`` and the ``collapsed`` text.

    ``runs`` is an array of (start, length, period), counted in words from 0.
    ``collapsed`` has the words that no run holds after its first period, joined
    by single spaces. Words are separated by ASCII white space. A null or empty
    text has no words, no runs and an empty ``collapsed``. Every row stays, also
    repeated ones. ``least_repeats`` is 3 or more.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    def repeats(text: str | None) -> dict:
        words = (text or "").encode().split()
        runs = find_runs(words, least_repeats, least_words)
        return {"n_words": len(words), "runs": [dict(zip(("start", "length", "period"), r)) for r in runs],
                "collapsed": b" ".join(without_repeats(words, runs)).decode()}

    @F.arrow_udf("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array((repeats(t.as_py()) for t in texts), kind)

    return docs.withColumn(into, find(F.col(text_col)))
