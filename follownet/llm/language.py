"""Language identification, also of texts that mix languages.

The model is learned from labelled documents: how often each language uses
each group of three letters, and which scripts it is written in. A word's
script narrows the languages it can be in, and its letter groups score each of
them. A Viterbi search then finds the best labelling of all words of a text
when every change of language costs a penalty, so single foreign-looking words
don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.llm.letters import SCRIPT_NAMES, Words, words_of

GROUPS = 1 << 16
UNKNOWN = "und"
#: A language uses a script if this share of its letters is written in it.
SCRIPT_SHARE = 0.01
#: Characters of text, and documents, that are worked on at once.
CHUNK_CHARS, CHUNK_DOCS = 1 << 21, 2048


def _letter_groups(words: Words) -> np.ndarray:
    """For each letter, the number of its group: the letter and its neighbours in the word."""
    letter = words.letter.astype(np.uint32)
    before, after = np.zeros_like(letter), np.zeros_like(letter)
    before[1:], after[:-1] = letter[:-1], letter[1:]
    before[words.first[:-1]] = 0
    after[words.first[1:] - 1] = 0
    return (before * np.uint32(0x9E3779B1) + letter * np.uint32(0x85EBCA6B) + after * np.uint32(0xC2B2AE35)) >> 16


class LanguageModel(NamedTuple):
    languages: list[str]
    group_score: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-probability of each word in each language; very low where its script rules the language out."""
        per_letter = self.group_score[_letter_groups(words)]
        scores = np.add.reduceat(per_letter, words.first[:-1], axis=0)
        allowed = self.uses_script[words.script[words.first[:-1]]]
        return np.where(allowed, scores, scores.min(axis=1, keepdims=True) - 100)


def best_labels(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word: the labelling with the highest sum of scores less penalties.

    ``text`` has the ascending text number of each word. All texts advance
    together, a word at a time; those that have ended drop out.
    """
    _, first, count = np.unique(text, return_index=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    active = np.searchsorted(-count, -np.arange(count.max(initial=0)), side="left")
    best = scores[first].copy()
    came_from = np.zeros(scores.shape, np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    for step in range(1, len(active)):
        n = active[step]
        best_before = best[:n]
        top = best_before.argmax(axis=1)
        switched = best_before[np.arange(n), top][:, None] - penalty
        at = first[:n] + step
        came_from[at] = np.where(switched > best_before, top[:, None], stay)
        best[:n] = np.maximum(best_before, switched) + scores[at]
    label = np.zeros(len(scores), np.int16)
    now = best.argmax(axis=1).astype(np.int16)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        label[at] = now[:n]
        now[:n] = came_from[at, now[:n]]
    return label


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    chunk, size = [], 0
    for t in texts:
        chunk.append(t.as_py() or "")
        size += len(chunk[-1])
        if size > CHUNK_CHARS or len(chunk) == CHUNK_DOCS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the letter groups and scripts of every language over all labelled texts.

    Rows with a null text or language teach nothing. The counts of a language
    have a fixed size, however many texts there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0), np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in set(langs):
                own = totals.setdefault(lang, np.zeros(GROUPS + 256, np.int64))
                for chunk in _chunks(texts.filter(pa.array(langs == lang))):
                    words = words_of(chunk)
                    if len(words.letter):
                        own[:GROUPS] += np.bincount(_letter_groups(words), minlength=GROUPS)
                        own[GROUPS:] += np.bincount(words.script, minlength=256)
        for lang, own in totals.items():
            slot = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot), pa.string()), pa.array(slot),
                                              pa.array(own[slot])], ["lang", "slot", "n"])

    rows = (labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
            .select(F.col(text_col), F.col(lang_col)).mapInArrow(count, "lang string, slot bigint, n bigint")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    languages, number = np.unique(np.array(rows["lang"].to_pylist(), dtype=str), return_inverse=True)
    counts = np.zeros((GROUPS + 256, len(languages)))
    counts[rows["slot"].to_numpy(), number] = rows["n"].to_numpy()
    groups, scripts = counts[:GROUPS] + 0.1, counts[GROUPS:]
    uses = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    uses[~uses.any(axis=1)] = True
    return LanguageModel(languages.tolist(), np.log(groups / groups.sum(axis=0)).astype(np.float32), uses)


def with_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, text_col: str = "text",
                   into: str = "language") -> DataFrame:
    """``docs`` with a struct (``lang``, ``score``, ``spans``) for every whole text.

    ``lang`` has most letters of the text and ``score`` is its share of them;
    ``spans`` are (lang, start, end) in characters. A null text and one
    without a letter are ``und`` with score 0, and so is every text if nothing was
    learned. ``penalty`` is what a change of language costs in natural-log units.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(
        pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])

    def label(texts: list[str], model: LanguageModel) -> Iterator[dict]:
        words = words_of(texts)
        if not len(words.text) or not model.languages:
            yield from ({"lang": UNKNOWN, "score": 0.0, "spans": []} for _ in texts)
            return
        labels = best_labels(model.word_scores(words), words.text, penalty)
        n = len(model.languages)
        letters = np.bincount(words.text * n + labels, np.diff(words.first), len(texts) * n).reshape(-1, n)
        new = np.ones(len(labels), bool)
        new[1:] = (labels[1:] != labels[:-1]) | (words.text[1:] != words.text[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(labels)) - 1
        spans: list[list[dict]] = [[] for _ in texts]
        for t, k, a, b in zip(words.text[first].tolist(), labels[first].tolist(), words.start[first].tolist(),
                              words.end[last].tolist()):
            spans[t].append({"lang": model.languages[k], "start": a, "end": b})
        for own, most, total, found in zip(letters.argmax(1), letters.max(1), letters.sum(1), spans):
            yield ({"lang": model.languages[own], "score": most / total, "spans": found} if total
                   else {"lang": UNKNOWN, "score": 0.0, "spans": []})

    @F.arrow_udf(f"struct<lang:string,score:double,spans:array<struct<lang:string,start:bigint,end:bigint>>>")
    def languages(texts: pa.Array) -> pa.Array:
        return pa.array([row for chunk in _chunks(texts) for row in label(chunk, shared.value)], kind)

    return docs.withColumn(into, languages(F.col(text_col)))
