"""Quality selection by importance resampling.

Two generative models count hashed words and word pairs: one over texts of the
wanted kind, one over all raw texts. The ratio of their probabilities for a
document is its importance weight. Adding Gumbel noise to the log-weights and
keeping the highest k draws k documents without replacement in proportion to
their weights.

A word equal to the one before it counts as a repetition whatever the word is,
so that texts stuck on a word are recognised by their kind.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.llm.tables import stored

BUCKETS = 1 << 14
TOKEN = re.compile(r"\w+|[^\w\s]+")
CACHED_WORDS = 1_000_000
#: Added to both counts of a bucket.
SMOOTHING = 5.0
INDEPENDENT = 100
REPEATED = np.uint32(1)
#: Keys of the selection are compared in steps of 2**-20.
KEY_STEPS = 1 << 20


class TokenHashes(dict):
    """Word -> the 32-bit hashes of its letter and punctuation runs, as bytes."""

    def __missing__(self, word: str) -> bytes:
        hashes = b"".join([xxhash.xxh32_digest(t.encode("utf-8", "surrogatepass")) for t in TOKEN.findall(word)])
        self[word] = hashes
        return hashes


def features(text: str | None, hashes: TokenHashes) -> np.ndarray:
    """Buckets of all words and word pairs of the lower-cased text, with repeats."""
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    tokens = np.frombuffer(b"".join(map(hashes.__getitem__, (text or "").lower().split())), ">u4").astype(np.uint32)
    pairs = tokens[:-1] * np.uint32(0x9E3779B1) + tokens[1:] * np.uint32(0x85EBCA6B)
    pairs[tokens[:-1] == tokens[1:]] = REPEATED
    return np.concatenate([tokens, pairs]) * np.uint32(0xC2B2AE35) >> np.uint32(32 - BUCKETS.bit_length() + 1)


class TextModels(NamedTuple):
    """Counts of each bucket in all raw texts and in the wanted ones."""
    raw: np.ndarray
    target: np.ndarray

    def log_weight(self, text: str | None, is_target: bool | None, hashes: TokenHashes) -> float:
        """log P(text | wanted) - log P(text | raw), as counted over all other texts.

        A text's own rare words would else make it look unlike the wanted texts
        merely because it isn't known to be one of them. The words of a text
        depend on each other, so a long text counts as ``INDEPENDENT`` words
        and word pairs of its average ratio.
        """
        bucket, n = np.unique(features(text, hashes), return_counts=True)
        size = n.sum()
        if not size or not self.target.any():
            return 0.0
        target, raw = self.target[bucket] - (n if is_target else 0), self.raw[bucket] - n
        target_size, raw_size = self.target.sum() - (size if is_target else 0), self.raw.sum() - size
        expected = raw * (target_size / max(raw_size, 1.0))
        ratio = n @ (np.log(target + SMOOTHING) - np.log(expected + SMOOTHING)) / size
        return float(ratio * min(size, INDEPENDENT))


def learn_models(docs: DataFrame, is_target: F.Column, text_col: str = "text") -> TextModels:
    """Count the buckets over all documents; those where ``is_target`` holds are the wanted kind."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, totals = TokenHashes(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                own = np.bincount(features(text.as_py(), hashes), minlength=BUCKETS)
                totals[0] += own
                if wanted:
                    totals[1] += own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, totals)],
                                         ["bucket", "raw", "target"])

    rows = (docs.select(F.col(text_col), F.coalesce(is_target, F.lit(False)))
            .mapInArrow(count, "bucket bigint, raw bigint, target bigint")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    models = TextModels(np.zeros(BUCKETS), np.zeros(BUCKETS))
    for name, counts in models._asdict().items():
        counts[rows["bucket"].to_numpy()] = rows[name].to_numpy()
    return models


def _kth_largest(keys: DataFrame, k: int) -> int | None:
    """The k-th largest value of the long column ``key``, found digit by digit from counts."""
    known = 0
    for shift in (48, 32, 16, 0):
        digits = keys if shift == 48 else keys.where(F.shiftright("key", shift + 16) == known)
        counts = digits.groupBy(F.shiftright("key", shift).alias("top")).count().collect()
        for top, n in sorted(((r["top"], r["count"]) for r in counts), reverse=True):
            if k <= n:
                known = top
                break
            k -= n
        else:
            return None
    return known


class Sampler:
    """Weights and draws the documents of one corpus; see ``importance_sample``."""

    def __init__(self, docs: DataFrame, is_target: F.Column, seed: int, id_col: str, text_col: str):
        shared = docs.sparkSession.sparkContext.broadcast(learn_models(docs, is_target, text_col))

        @F.arrow_udf("double")
        def log_weight(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            hashes = TokenHashes()
            for texts, wanted in batches:
                yield pa.array([shared.value.log_weight(t.as_py(), w.as_py(), hashes) for t, w in zip(texts, wanted)],
                               pa.float64())

        uniform = (F.pmod(F.xxhash64(F.lit(seed), id_col, text_col), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        self.noise = -F.log(-F.log(uniform))
        self.log_weight = log_weight(F.col(text_col), is_target)

    @staticmethod
    def key(log_weight: F.Column, noise: F.Column) -> F.Column:
        """What the draw orders documents by, as a whole number."""
        return ((log_weight + noise) * KEY_STEPS).cast("long")


def _least_key(scored: DataFrame, target_share: float, k: int | None) -> int | None:
    """The key of the last document drawn; None if none is."""
    k = math.ceil(target_share * scored.count()) if k is None else min(k, scored.count())
    return _kth_largest(scored, k) if k > 0 else None


def importance_sample(docs: DataFrame, is_target: F.Column, target_share: float, k: int | None = None,
                      seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, log_weight, kept) for each document; ``kept`` tells whether it was drawn.

    ``is_target`` marks known documents of the wanted kind; null counts as
    false. ``target_share`` is the share of all documents that are of that kind.
    ``k`` documents are drawn, by default that share of them. Documents tied
    at the last place are all drawn. Null and empty texts have weight 1.
    """
    sampler = Sampler(docs, is_target, seed, id_col, text_col)
    scored = stored(docs.select(F.col(id_col).alias("id"), sampler.log_weight.alias("log_weight"),
                                sampler.noise.alias("noise"))
                    .select("id", "log_weight", sampler.key(F.col("log_weight"), F.col("noise")).alias("key")),
                    "weighted_documents")
    least = _least_key(scored, target_share, k)
    drawn = F.lit(False) if least is None else F.col("key") >= least
    return scored.select(F.col("id").alias(id_col), "log_weight", drawn.alias("kept"))


def keep_sample(docs: DataFrame, is_target: F.Column, target_share: float, k: int | None = None, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``importance_sample`` draws, with all their columns.

    Weights are computed once to find the last key drawn and again to filter
    by it, which costs less than joining the texts with their weights.
    """
    sampler = Sampler(docs, is_target, seed, id_col, text_col)
    key = sampler.key(sampler.log_weight, sampler.noise)
    least = _least_key(stored(docs.select(key.alias("key")), "sampling_keys"), target_share, k)
    return docs.where(F.lit(False) if least is None else key >= least)
