"""Content-defined phrases: where a rolling hash triggers, texts are cut alike wherever they agree."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
#: Window starts worked on at once.
SEGMENT = 1 << 20


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse modulo 2**64."""
    result = []
    for factor in (FACTOR, pow(FACTOR, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        result.append(np.cumprod(steps, dtype=np.uint64))
    return tuple(result)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position on, from running sums."""
    room = 1 << max(12, (len(data)).bit_length())
    up, down = _powers(room)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])))
    hashes = (sums[size:] - sums[:-size]) * down[:len(data) - size + 1]
    hashes ^= hashes >> np.uint64(31)
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    from_start = np.minimum.accumulate(rows, axis=1).ravel()
    to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(to_end[:n], from_start[width - 1:width - 1 + n])


def triggers(text: bytes, window: int, gram: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(trigger, first, last) arrays: windows starting at first to last have their trigger there.

    The trigger of a window is the position in it whose next ``gram`` bytes have
    the lowest hash, the leftmost of several. It depends on the window's bytes
    alone, so equal windows have it at the same distance from their start.
    """
    starts = len(text) - window + 1
    for at in range(0, max(starts, 0), SEGMENT):
        data = np.frombuffer(text, np.uint8, min(SEGMENT, starts - at) + window - 1, at)
        hashes = _gram_hashes(data, gram)
        place = np.uint64((1 << 21) - 1)
        lowest = _sliding_minimum((hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), window - gram + 1)
        trigger = (lowest & place).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], trigger[1:] != trigger[:-1])))
        last = np.append(first[1:], len(trigger)) - 1
        yield trigger[first] + at, first + at, last + at
