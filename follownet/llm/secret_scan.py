"""Find credentials in text, also inside nested encodings.

Every text is scanned for three kinds of secrets. Then each encoded part is
unwrapped and scanned again: percent-encoding, backslash-u escapes, base64, and
zlib or gzip data within base64, which may be wrapped. Unwrapped layers join a
worklist until none is left. In the original text one level of percent-encoding or
escapes is decoded at first; a layer that still has any is decoded down to the last
level at once, so that thousands of levels take no longer than two. Each distinct
text is unwrapped once, which also ends cycles, but every place where it is encoded
is remembered. What is found in a layer is reported at the characters of the
original text that encode it, for each of these places.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
                    r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

PERCENT = re.compile(r"%[0-9A-Fa-f]{2}")
PERCENT_RUN = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})")
#: A run of base64 digits over single line breaks, unless it is a short word within a line.
BREAK = r"[ \t]*(?:\r\n?|\n)[ \t]*"
DIGITS = r"[A-Za-z0-9+/_-]"
BASE64 = re.compile(rf"(?<!{DIGITS})(?={DIGITS}{{16}}|{DIGITS}{{1,15}}+{BREAK}{DIGITS}){DIGITS}++(?:{BREAK}{DIGITS}++)*+={{0,2}}")
BASE64_LINE = re.compile(rf"{DIGITS}++")
LEAST_DIGITS = 16
#: UTF-8 without control characters other than white space, long enough for the shortest secret.
READABLE = re.compile(rb"(?:[\t-\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|\xed[\x80-\x9f][\x80-\xbf]"
                      rb"|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}"
                      rb"|\xf4[\x80-\x8f][\x80-\xbf]{2}){12,}+")
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")

Span = tuple[str, int, int]


def scan(text: str) -> list[Span]:
    """(kind, start, end) of each secret written plainly in the text.

    Matches of one kind are leftmost and don't overlap. A value after a key
    word has 8 characters or more, an access id 16, a run of hex digits 32.
    """
    found: list[Span] = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return found


def in_order(spans: set[Span] | list[Span]) -> list[Span]:
    """Spans by start, then kind as listed, then end."""
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


class Layer:
    """A decoded text whose characters know the range of the text around it that encodes them."""

    def __init__(self, text: str, starts: np.ndarray, ends: np.ndarray):
        self.text, self.starts, self.ends = text, starts, ends

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with each match decoded in place; None if none can be decoded.

    ``decode`` gives the new text of a match and, for each of its characters,
    the range in the match that encodes it.
    """
    text, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        decoded = decode(m[0])
        if decoded is None:
            continue
        new, first, last = decoded
        text += [layer.text[at:m.start()], new]
        starts += [layer.starts[at:m.start()], layer.starts[m.start() + first]]
        ends += [layer.ends[at:m.start()], layer.ends[m.start() + last - 1]]
        at = m.end()
    if not text:
        return None
    return Layer("".join([*text, layer.text[at:]]), np.concatenate([*starts, layer.starts[at:]]),
                 np.concatenate([*ends, layer.ends[at:]]))


def _byte_ends(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each character in the text's UTF-8 bytes."""
    sizes = np.fromiter((len(c.encode("utf-8")) for c in text), np.int64, len(text))
    ends = np.cumsum(sizes)
    return ends - sizes, ends


def _percent(run: str):
    """A run of percent-encoded bytes: UTF-8, or else one character for each byte."""
    data = bytes.fromhex(run.replace("%", ""))
    try:
        text = data.decode("utf-8")
        first, last = _byte_ends(text)
    except UnicodeDecodeError:
        text, first = data.decode("latin-1"), np.arange(len(data))
        last = first + 1
    return text, first * 3, last * 3


def _escapes(layer: Layer) -> Layer | None:
    def decode(run: str):
        code = int(run[2:], 16)
        return None if 0xD800 <= code < 0xE000 else (chr(code), np.array([0]), np.array([6]))
    return _replaced(layer, ESCAPE, decode)


def _last_level(layer: Layer) -> Layer:
    """The layer without any percent-encoding or escape, also none that decoding brings about.

    Characters are taken one by one. As soon as the last ones taken are an encoded
    character, it replaces them and may complete another one itself. Bytes from 128 on
    wait, as U+DC80 to U+DCFF, for the rest of their UTF-8 sequence; those that get
    none become the characters of their number.
    """
    text: list[str] = []
    spans: list[tuple[int, int]] = []

    def replace_last(count: int, new: str) -> None:
        start, end = min(s for s, _ in spans[-count:]), max(e for _, e in spans[-count:])
        del text[-count:], spans[-count:]
        text.append(new)
        spans.append((start, end))

    for char, start, end in zip(layer.text, layer.starts.tolist(), layer.ends.tolist()):
        text.append(char)
        spans.append((start, end))
        while text[-1] in HEX_DIGITS:
            if len(text) > 2 and text[-3] == "%" and text[-2] in HEX_DIGITS:
                code = int(text[-2] + text[-1], 16)
                replace_last(3, chr(code if code < 128 else 0xDC00 + code))
                for size in (2, 3, 4) if code >= 128 else ():
                    try:
                        whole = "".join(text[-size:]).encode("ascii", "surrogateescape").decode("utf-8")
                    except UnicodeError:
                        continue
                    if len(whole) == 1:
                        replace_last(size, whole)
                    break
            elif len(text) > 5 and text[-6] == "\\" and text[-5] == "u" and (m := ESCAPE.fullmatch("".join(text[-6:]))) \
                    and not 0xD800 <= int(m[1], 16) < 0xE000:
                replace_last(6, chr(int(m[1], 16)))
            else:
                break
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    return Layer("".join(chr(ord(c) - 0xDC00) if "\udc80" <= c <= "\udcff" else c for c in text), starts, ends)


def _decoded_in_place(layer: Layer, original: bool) -> Iterator[Layer | None]:
    """The text with its percent-encoding and its escapes decoded, by one level if it is the original one."""
    if not original:
        if PERCENT.search(layer.text) or ESCAPE.search(layer.text):
            yield _last_level(layer)
        return
    if "%" in layer.text:
        yield _replaced(layer, PERCENT_RUN, _percent)
    if "\\u" in layer.text:
        yield _escapes(layer)


def _unpacked(data: bytes) -> Iterator[tuple[bytes, int, int]]:
    """Content, start and end of all complete zlib and gzip data within the bytes."""
    at = 0
    while m := PACKED.search(data, at):
        at = m.start() + 1
        unpacker = zlib.decompressobj(wbits=47)
        try:
            content = unpacker.decompress(memoryview(data)[m.start():])
        except zlib.error:
            continue
        if unpacker.eof:
            at = len(data) - len(unpacker.unused_data)
            yield content, m.start(), at


def _digits_decoded(layer: Layer, at: np.ndarray, digits: str) -> Iterator[Layer]:
    """A layer for each readable stretch in a run of base64 digits, also within compressed data.

    ``at`` has the digits' places in the layer. The encoded data may begin and
    end anywhere in the run, as a path or a word can stand before or after it,
    so the run is decoded from each of its first four digits.
    """
    digits = digits.replace("-", "+").replace("_", "/")
    for skipped in range(4):
        run = digits[skipped:]
        run = run[:-1] if len(run) % 4 == 1 else run
        data = base64.b64decode(run + "=" * (-len(run) % 4))
        for m in READABLE.finditer(data):
            text = m[0].decode("utf-8")
            first, last = _byte_ends(text)
            last = np.minimum(-(-(last + m.start()) * 4 // 3), len(run))
            yield Layer(text, layer.starts[at[skipped + (first + m.start()) * 4 // 3]], layer.ends[at[skipped + last - 1]])
        for content, start, end in _unpacked(data):
            first, last = at[skipped + start * 4 // 3], at[skipped + min(-(-end * 4 // 3), len(run)) - 1]
            for m in READABLE.finditer(content):
                text = m[0].decode("utf-8")
                yield Layer(text, np.broadcast_to(layer.starts[first], len(text)), np.broadcast_to(layer.ends[last], len(text)))


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    """Layers of all base64 in a text.

    Lines that follow each other are decoded as one run, since long data is
    wrapped, and also one by one, since each may be encoded on its own.
    """
    for m in BASE64.finditer(layer.text):
        lines = [(x.start(), x.end()) for x in BASE64_LINE.finditer(layer.text, m.start(), m.end())]
        for run in [lines, *([line] for line in lines)] if len(lines) > 1 else [lines]:
            if sum(end - start for start, end in run) >= LEAST_DIGITS:
                yield from _digits_decoded(layer, np.concatenate([np.arange(*line) for line in run]),
                                           "".join(layer.text[start:end] for start, end in run))


def _may_be_encoded(text: str) -> bool:
    return bool("%" in text and PERCENT.search(text) or "\\u" in text or BASE64.search(text))


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """(plain, all) spans of a text, in order; a null text has none.

    Ends are exclusive and count code points. A secret inside compressed data
    covers all of that data.
    """
    text = text or ""
    plain = in_order(scan(text))
    if not _may_be_encoded(text):
        return plain, plain
    spans: dict[str, set[Span]] = {text: set(plain)}
    places: dict[str, list[tuple[str, Layer]]] = {text: []}
    work = [text]
    while work:
        outer = work.pop()
        layer = Layer(outer, np.arange(len(outer)), np.arange(1, len(outer) + 1))
        for inner in (*_decoded_in_place(layer, outer == text), *_base64_layers(layer)):
            if inner is None:
                continue
            if inner.text not in spans:
                spans[inner.text], places[inner.text] = set(scan(inner.text)), []
                work.append(inner.text)
            places[inner.text].append((outer, inner))
    news = [(t, found) for t, found in spans.items() if found]
    while news:
        inner, found = news.pop()
        for outer, layer in places[inner]:
            new = {(kind, *layer.origin(start, end)) for kind, start, end in found} - spans[outer]
            if new:
                spans[outer] |= new
                news.append((outer, new))
    return plain, in_order(spans[text])


SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def with_secrets(docs: DataFrame, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with a struct (``plain``, ``found``) of span lists for every whole text.

    ``plain`` holds the secrets written in the text itself, ``found`` those and
    the ones inside encodings. Null and empty texts have empty lists.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    kind = pa.struct([("plain", span), ("found", span)])

    @F.arrow_udf(f"struct<plain:{SPANS},found:{SPANS}>")
    def secrets(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            plain, found = find_secrets(t.as_py())
            rows.append({"plain": [dict(zip(("kind", "start", "end"), s)) for s in plain],
                         "found": [dict(zip(("kind", "start", "end"), s)) for s in found]})
        return pa.array(rows, kind)

    return docs.withColumn(into, secrets(F.col(text_col)))


def redact(text: str | None, mask: str = "[SECRET]") -> str | None:
    """The text with every secret replaced by ``mask``; overlapping ones become a single mask."""
    if text is None:
        return None
    parts, at = [], 0
    for _, start, end in find_secrets(text)[1]:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def with_redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in its texts masked; all other columns and rows stay."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array((redact(t.as_py()) for t in texts), pa.string())

    return docs.withColumn(text_col, redacted(F.col(text_col)))
