"""Texts as arrays of code points, with their words: runs of letters of one script."""

from __future__ import annotations

import sys
from functools import cache
from typing import NamedTuple

import numpy as np

#: First code point of the Unicode ranges of common scripts, up to the next entry. Empty names are other scripts.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, ""), (0x0750, "arabic"), (0x0780, ""), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"),
    (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"),
    (0x0F00, "tibetan"), (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"),
    (0x13A0, ""), (0x1780, "khmer"), (0x1800, "mongolian"), (0x18B0, ""), (0x1C90, "georgian"), (0x1CC0, ""),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, ""), (0x2C60, "latin"), (0x2C80, ""), (0x2DE0, "cyrillic"),
    (0x2E00, ""), (0x2E80, "han"), (0x3040, "kana"), (0x3100, "han"), (0x3130, "hangul"), (0x3190, "han"),
    (0x31F0, "kana"), (0x3200, ""), (0x3400, "han"), (0xA000, ""), (0xA640, "cyrillic"), (0xA6A0, ""),
    (0xA720, "latin"), (0xA800, ""), (0xAC00, "hangul"), (0xD7B0, ""), (0xF900, "han"), (0xFB00, "latin"),
    (0xFB13, "armenian"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFE00, ""), (0xFE70, "arabic"),
    (0xFF00, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, ""), (0x20000, "han"), (0x323B0, ""),
)
SCRIPT_NAMES = ("", *sorted({name for _, name in SCRIPTS if name}))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """By code point: 0 for no letter or else 1 + the script's number, and the lower-case form."""
    size = sys.maxunicode + 1
    script = np.zeros(size, np.uint8)
    for (first, name), (end, _) in zip(SCRIPTS, [*SCRIPTS[1:], (size, "")]):
        script[first:end] = 1 + SCRIPT_NAMES.index(name)
    characters = [chr(i) for i in range(size)]
    script[[not c.isalpha() for c in characters]] = 0
    lower = np.arange(size, dtype=np.uint32)
    for i, c in enumerate(characters):
        if c.isupper() and len(c.lower()) == 1:
            lower[i] = ord(c.lower())
    return script, lower


class Words(NamedTuple):
    """The letters of a list of texts and the words they form.

    ``letter`` has lower-case code points, ``script`` their scripts. Word k has
    the letters from ``first[k]`` to ``first[k + 1]``, lies in text ``text[k]``
    and covers its characters ``start[k]`` to ``end[k]``.
    """
    letter: np.ndarray
    script: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def words_of(texts: list[str]) -> Words:
    script_of, lower = _tables()
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    script = script_of[codes]
    at = np.flatnonzero(script)
    own = script[at]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (own[1:] != own[:-1])
    first = np.flatnonzero(new)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    start = at[first]
    text = np.searchsorted(begins, start, side="right") - 1
    last = np.append(first[1:], len(at))
    return Words(lower[codes[at]], own, np.append(first, len(at)), text, start - begins[text],
                 start + (last - first) - begins[text])
