"""Pack tokenized documents into sequences of a fixed length, nearly without gaps.

Documents end with a separator id. Only those longer than a sequence are cut.
The pieces are packed by bulk-synchronous best fit:

1. Spark range-sorts the pieces by length, so each knows its position in that
   order, and counts the pieces of each length.
2. The longest pieces open as many sequences as the remaining ids need.
3. In a sweep from long to short, pieces take gaps that hold them; where more
   pieces than gaps compete, the longer ones win by rank. A second sweep gives
   the winners the tightest gaps that suffice. All matches of a round are made
   at once, then the gaps shrink and the next round begins.

Lengths are whole numbers up to the sequence length, so pieces and gaps in
order are runs of equal size, and a round works on runs: their number depends on
the sequence length and the number of rounds, never on the number of documents.
Every piece finally looks up its own position among the runs.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import unicodedata
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from follownet.llm.tables import stored

#: How the tokenizer file divides text into the parts that it encodes by themselves.
PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Texts with one of these are encoded whole: special tokens, and controls that only Python counts as white space.
UNSPLIT = ("<|startoftext|>", "<|endoftext|>", "\x1c", "\x1d", "\x1e", "\x1f")
#: Words after which the cache starts anew with those still in use.
CACHED_WORDS = 300_000
JOINED = 64
#: A round places pieces longer than this share of the longest one left, so short ones remain to fill small gaps.
BAND = 0.99


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit numbers, through a cache of words.

    The tokenizer drops white space and encodes each part of a word alone, so a
    text's ids are those of its words in order. New parts are encoded in bulk,
    many per call; the last id of each part is one that ends a word. Texts with
    one of ``UNSPLIT`` go through the tokenizer whole.

    Texts hold any number of words that occur once. When the cache is full, it is set
    aside and a new one begins, which takes over the words that come up again.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.whole_text = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.single_parts = None, pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str], steps: tuple) -> list[np.ndarray]:
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = steps
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _part_ids(self, parts: list[str]) -> dict[str, bytes]:
        found = {}
        groups = [parts[i:i + JOINED] for i in range(0, len(parts), JOINED)]
        for group, ids in zip(groups, self._ids([" ".join(g) for g in groups], self.single_parts)):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            data, start = ids.tobytes(), 0
            if len(ends) == len(group):
                for part, end in zip(group, (ends * 4).tolist()):
                    found[part] = data[start:end]
                    start = end
            else:
                found |= {part: own.tobytes() for part, own in zip(group, self._ids(group, self.whole_text))}
        return found

    def learn(self, texts: list[list[str]]) -> None:
        """Cache all words of these texts."""
        if len(self.words) > CACHED_WORDS:
            self.words, self.older = {}, self.words
        new = set().union(*texts).difference(self.words)
        known = {w: self.older[w] for w in new if w in self.older}
        self.words |= known
        # The tokenizer lower-cases each letter alone, so a capital sigma never becomes a final one.
        split = {w: [w.lower()] if w.isascii() and w.isalpha()
                 else PART.findall(unicodedata.normalize("NFC", w).replace("\u03a3", "\u03c3").lower())
                 for w in new if w not in known}
        parts = self._part_ids(list(set().union(*split.values())))
        for word, own in split.items():
            self.words[word] = b"".join([parts[p] for p in own])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [[] if any(s in t for s in UNSPLIT) else t.split() for t in texts]
        self.learn(split)
        words = self.words
        for text, own in zip(texts, split):
            if own or not text:
                yield b"".join([words[w] for w in own])
            else:
                yield self._ids([text], self.whole_text)[0].tobytes()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker: loading it anew in every task takes time and fragments memory."""
    return WordEncoder(path)


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32) for each piece of each document.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A null text counts as empty: its only id is ``end_id``.
    """
    kind = pa.list_(pa.struct([("length", pa.int64()), ("ids_crc32", pa.int64())]))
    last = np.array([end_id], dtype="<u4").tobytes()

    @F.arrow_udf("array<struct<length:bigint,ids_crc32:bigint>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(tokenizer)
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 200):
                for ids in encoder.encode([t or "" for t in texts[at:at + 200].to_pylist()]):
                    ids += last
                    parts = [ids[i:i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
                    rows.append([{"length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for p in parts])
            yield pa.array(rows, kind)

    return (docs.select(F.col(id_col).alias("id"), F.posexplode(pieces(F.col(text_col))).alias("piece", "p"))
            .select(F.col("id").alias(id_col), "piece", (F.col("piece") * F.lit(capacity).cast("long")).alias("start"),
                    "p.length", "p.ids_crc32"))


def _sweep(pieces: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many pieces of each length are placed, and how many gaps of each size are filled.

    Pieces and gaps are counts by size. From long to short, pieces take any gap
    that holds them. From short to long, the placed pieces then take the
    tightest gaps.
    """
    longer = pieces[::-1].cumsum()
    without_gap = np.maximum.accumulate(np.maximum(longer - gaps[::-1].cumsum(), 0))
    placed = np.diff(longer - without_gap, prepend=0)[::-1]
    smaller = gaps.cumsum()
    unused = np.maximum.accumulate(np.maximum(smaller - placed.cumsum(), 0))
    return placed, np.diff(smaller - unused, prepend=0)


def plan_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where runs of pieces go: rows (first position, first sequence, offset).

    Positions number the pieces from the longest to the shortest. A run ends
    where the next begins; its pieces go to consecutive sequences.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    sizes = np.arange(capacity + 1)
    position = left[::-1].cumsum()[::-1] - left
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps = np.zeros_like(left)
    runs: list[tuple[int, int, int]] = []
    sequences = 0

    def place(length: int, n: int, sequence: int, offset: int, into: dict) -> None:
        runs.append((int(position[length]), sequence, offset))
        position[length] += n
        left[length] -= n
        gap = capacity - offset - length
        if gap:
            into.setdefault(gap, []).append((sequence, n))
            open_gaps[gap] += n

    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        band = np.where(sizes > longest * BAND, left, 0)
        placed, filled = _sweep(band, open_gaps)
        if not placed.any():
            number = max(-(-int(left @ sizes) // capacity), int(left[capacity // 2 + 1:].sum()))
            for length in np.flatnonzero(band)[::-1].tolist():
                n = min(int(left[length]), number)
                if n:
                    place(length, n, sequences, 0, gaps)
                    sequences += n
                    number -= n
            continue
        fresh: dict[int, list[tuple[int, int]]] = {}
        lengths = iter(np.flatnonzero(placed).tolist())
        length, wanted = 0, 0
        for size in np.flatnonzero(filled).tolist():
            todo = int(filled[size])
            while todo:
                if not wanted:
                    length = next(lengths)
                    wanted = int(placed[length])
                sequence, n = gaps[size].pop()
                take = min(n, todo, wanted)
                if take < n:
                    gaps[size].append((sequence + take, n - take))
                open_gaps[size] -= take
                place(length, take, sequence, capacity - size, fresh)
                todo -= take
                wanted -= take
        for size, own in fresh.items():
            gaps.setdefault(size, []).extend(own)
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; its ``length`` is 1 to ``capacity``.

    Equal lengths are interchangeable, so ties and repeated rows need no rule.
    An empty table stays empty.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    ordered = stored(
        stored(pieces, "pieces").withColumn("_tie", F.xxhash64(*columns))
        .repartitionByRange(F.col("length").desc(), "_tie").sortWithinPartitions(F.col("length").desc())
        .select(*columns, F.monotonically_increasing_id().alias("_row")), "ordered_pieces")
    counts = {r["length"]: r["count"] for r in ordered.groupBy("length").count().collect()}
    parts = sorted((r["part"], r["count"]) for r in ordered.groupBy(
        F.shiftright("_row", 33).alias("part")).count().collect())
    first = dict(zip((p for p, _ in parts), np.cumsum([0, *(n for _, n in parts)]).tolist()))
    plan = spark.sparkContext.broadcast((first, plan_runs(counts, capacity)))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(rows: pa.Array) -> pa.Array:
        start, runs = plan.value
        row = rows.to_numpy(zero_copy_only=False)
        part, own = np.unique(row >> 33, return_inverse=True)
        position = np.array([start[p] for p in part.tolist()], np.int64)[own] + (row & ((1 << 33) - 1))
        run = runs[np.searchsorted(runs[:, 0], position, side="right") - 1]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 1] + position - run[:, 0]), pa.array(run[:, 2])], ["sequence_id", "offset"])

    return ordered.withColumn("_at", place("_row")).select(*columns, "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize, cut and pack all documents: one row per piece with its place."""
    return pack(cut_into_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), capacity)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
