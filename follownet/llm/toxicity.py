"""Toxicity scores from two class-conditional Kneser-Ney language models.

Both models give the probability of a word's stem, its first letters, after the stem
before it: one as toxic texts use it, one as ordinary texts do. The border of a text
counts as a stem too. What a class has not seen after a stem, or only once, is smoothed
by the number of different stems that it has seen the word after. What a class has
seldom seen at all is smoothed by one distribution that both share: in how many contexts
a stem occurs in all documents, labelled or not. Rare but harmless words thus look alike
to both models, while stems that only toxic texts use stand out in any inflection, and
so do ordinary words that only toxic texts put side by side.

A text is judged by how far the toxic model's log-likelihood exceeds the ordinary
one's, for its length, and by how much of that comes from words that the toxic model
clearly prefers, by themselves and after the word before them. A logistic curve, fitted
on labelled texts whose labels the models did not see, turns all three into a score.

The log-likelihood ratio of a word after another is a sum: one term for each of the two
stems and one for their pair, which is 0 if neither class has seen it twice. The terms
grow with the labelled texts and stay in a table. A fixed number of them, those of the
most frequent stems and pairs, are sent to all tasks; the rest are looked up by a join,
after a filter has left out nearly all stems and pairs that have no term.

Pairs of stems are by far the most that is counted. While they are, a stem goes by the
first half of its key if no other stem has the same, so that a pair takes one number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.llm.letters import Words, words_of
from follownet.llm.tables import stored

STEM_LETTERS = 6
DISCOUNT = 0.75
#: Log-likelihood ratio from which the toxic model clearly prefers a word.
MARGIN = 2.0
#: At most so many terms of stems and pairs are sent to all tasks, 20 bytes each.
MOST_FREQUENT = 1 << 22
#: Bits of a stem's key that are its name if no other stem has the same, 32 at most.
NAME_BITS = 32
#: The filter of the other stems and pairs has 2 to this power numbers of 64 bits.
FILTER_BITS = 21
TERMS = ("ratio", "alone", "placed")
EVIDENCE = ("difference", "alone", "placed")
CHUNK_CHARS = 1 << 20
BORDER = 0x5851F42D4C957F2D


def stems(words: Words) -> np.ndarray:
    """64-bit keys of the first letters of each word."""
    key = np.zeros(len(words.text), np.uint64)
    begin, end = words.first[:-1], words.first[1:]
    for i in range(STEM_LETTERS):
        inside = begin + i < end
        key[inside] += words.letter[begin[inside] + i].astype(np.uint64)
        key *= np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts with about ``CHUNK_CHARS`` characters, each with the number of its first text."""
    first, chunk, size = 0, [], 0
    for i, t in enumerate(texts):
        chunk.append(t or "")
        size += len(chunk[-1])
        if size > CHUNK_CHARS:
            yield first, chunk
            first, chunk, size = i + 1, [], 0
    if chunk:
        yield first, chunk


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text, stem and following stem of each step through the texts, and a key of the two stems.

    A text's border is the stem ``BORDER``: its steps lead from there through all words and back.
    Texts without a word have no steps.
    """
    words = words_of(texts)
    with_words, first = np.unique(words.text, return_index=True)
    text, stem = np.insert(words.text, first, with_words), np.insert(stems(words), first, BORDER)
    following = np.append(stem, BORDER)[1:]
    bits = stem.view(np.uint64)
    return text, stem, following, (bits << np.uint64(23) | bits >> np.uint64(41)).view(np.int64) ^ following


def pair_key(stem: str, following: str) -> F.Column:
    """The same key of two stems as in ``sequences``."""
    return F.shiftleft(stem, 23).bitwiseOR(F.shiftrightunsigned(stem, 41)).bitwiseXOR(F.col(following))


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def stem_contexts(texts: list[str], _: np.ndarray) -> pa.RecordBatch | None:
    """The groups of stems that each stem follows: there are 64, and each has a bit in ``after``."""
    _, before, stem, _ = sequences(texts)
    if not len(stem):
        return None
    order = np.argsort(stem)
    stem = stem[order]
    first = np.flatnonzero(np.append(True, stem[1:] != stem[:-1]))
    groups = np.left_shift(np.uint64(1), before.view(np.uint64)[order] >> np.uint64(58))
    return _batch({"stem": stem[first], "after": np.bitwise_or.reduceat(groups, first).view(np.int64)})


def named(contexts: DataFrame) -> DataFrame:
    """``contexts`` with each stem's key as ``key`` and its name as ``stem``.

    The name is the first bits of the key, or the whole key if other stems share those bits.
    """
    alike = contexts.groupBy(F.shiftrightunsigned("stem", 64 - NAME_BITS).alias("short")).agg(
        F.collect_list(F.struct("stem", "after")).alias("own"))
    name = F.when(F.col("n") == 1, F.col("short")).otherwise(F.col("c.stem"))
    return alike.select("short", F.size("own").alias("n"), F.explode("own").alias("c")).select(
        F.col("c.stem").alias("key"), name.alias("stem"), "c.after")


def pair_counts(texts: list[str], toxic: np.ndarray, alike: np.ndarray, name_bits: int) -> pa.RecordBatch | None:
    """Occurrences of each pair of neighbouring stems by class.

    Stems go by their names; those in ``alike`` share their first bits. A pair of two
    short names is one number in ``stem``, without ``following``.
    """
    text, stem, following, pair = sequences(texts)
    if not len(stem):
        return None
    order = np.argsort(pair)
    pair, label = pair[order], toxic[text[order]]
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    keys = np.stack([stem[order[first]], following[order[first]]])
    long = np.isin(keys, alike)
    name, following = np.where(long, keys, (keys.view(np.uint64) >> np.uint64(64 - name_bits)).view(np.int64))
    short = ~long.any(axis=0)
    return _batch({"stem": np.where(short, name << 32 | following, name), "following": pa.array(following, mask=short),
                   "ordinary": np.add.reduceat((label != 1).astype(np.int64), first),
                   "toxic": np.add.reduceat((label == 1).astype(np.int64), first)})


def apart(pairs: DataFrame) -> DataFrame:
    """``pairs`` with both names of each pair, whether or not they were one number."""
    short = F.col("following").isNull()
    return pairs.withColumns({
        "stem": F.when(short, F.shiftrightunsigned("stem", 32)).otherwise(F.col("stem")),
        "following": F.when(short, F.col("stem").bitwiseAND(F.lit((1 << 32) - 1))).otherwise(F.col("following"))})


class ToxicityModel(NamedTuple):
    """Terms of the log-likelihood ratio by key of a stem or pair, and the weights of the curve.

    ``frequent`` holds the frequent keys in order and ``frequent_terms`` their ``TERMS``;
    the table ``others`` (key and ``TERMS``) has the rest, and ``filter`` a bit for each
    of its keys, or nothing if there are none. ``unseen`` is the ratio of stems that neither class has; terms are what
    is to be added to it.
    """
    frequent: np.ndarray
    frequent_terms: np.ndarray
    others: DataFrame
    filter: np.ndarray
    unseen: float
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, -1.0)


def _terms(pairs: DataFrame, contexts: DataFrame) -> tuple[DataFrame, float]:
    """Key, occurrences ``n`` and ``TERMS`` of the classes' stems and repeated pairs, and the ratio of unseen stems.

    ``alone`` is the term of what exceeds ``MARGIN`` in the ratio of a word by itself,
    ``placed`` of what exceeds it in the change that the word before brings.
    Without any toxic or any ordinary text there are no terms.
    """
    classes = ("ordinary", "toxic")
    leading = pairs.groupBy("stem").agg(
        *[F.sum(c).alias(f"{c}_n") for c in classes],
        *[F.sum(F.least(F.col(c), F.when(F.col(c) > 1, DISCOUNT).otherwise(1.0))).alias(f"{c}_free") for c in classes])
    reached = pairs.groupBy(F.col("following").alias("stem")).agg(
        *[F.count_if(F.col(c) > 0).alias(f"{c}_before") for c in classes])
    counts = stored(leading.join(reached, "stem").join(contexts, "stem"), "stem_counts")
    total = counts.agg(*[F.sum(f"{c}_before").alias(c) for c in classes],
                       *[F.count_if(F.col(f"{c}_before") > 0).alias(f"{c}_stems") for c in classes]).first()
    if not total["toxic"] or not total["ordinary"]:
        return pairs.limit(0).select(F.col("stem").alias("key"), F.col("toxic").alias("n"),
                                     *[F.lit(0.0).alias(term) for term in TERMS]), 0.0
    all_contexts = contexts.agg(F.sum(F.bit_count("after"))).first()[0]
    backoff = {c: DISCOUNT * total[f"{c}_stems"] / total[c] for c in classes}
    unseen = math.log(backoff["toxic"] / backoff["ordinary"])

    def log_ratio(name: str) -> F.Column:
        return F.ln(F.col(f"toxic_{name}") / F.col(f"ordinary_{name}"))

    def above(ratio: F.Column) -> F.Column:
        return F.greatest(ratio - MARGIN, F.lit(0.0))

    def chance(c: str) -> F.Column:
        own = F.greatest(F.col(f"{c}_before") - DISCOUNT, F.lit(0.0)) / total[c]
        return own + backoff[c] * F.bit_count("after") / all_contexts

    # What a class leaves for words that it has not seen twice after a stem, and how likely each word then is.
    stem = stored(counts.select(
        "stem", "key", *[f"{c}_n" for c in classes],
        *[F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_free") / F.greatest(f"{c}_n", F.lit(1))).otherwise(1.0)
          .alias(f"{c}_left") for c in classes],
        *[chance(c).alias(f"{c}_alone") for c in classes]).withColumns({"left": log_ratio("left"), "alone": log_ratio("alone")}), "stem_chances")
    by_itself = ["alone", *[f"{c}_alone" for c in classes]]
    pair = (pairs.where("ordinary > 1 OR toxic > 1").join(stem.drop(*by_itself), "stem")
            .join(stem.select(F.col("stem").alias("following"), F.col("key").alias("following_key"), *by_itself), "following")
            .withColumns({f"{c}_pair": F.when(F.col(c) > 1, F.col(c) - DISCOUNT).otherwise(0.0)
                          / F.greatest(f"{c}_n", F.lit(1)) + F.col(f"{c}_left") * F.col(f"{c}_alone") for c in classes})
            .withColumn("both", log_ratio("pair")))
    return stem.select(
        "key", (F.col("ordinary_n") + F.col("toxic_n")).alias("n"),
        (F.col("left") + F.col("alone") - unseen).alias("ratio"),
        (above(F.col("alone")) - max(unseen - MARGIN, 0.0)).alias("alone"), F.lit(0.0).alias("placed")).union(pair.select(
            pair_key("key", "following_key"), F.col("ordinary") + F.col("toxic"), F.col("both") - F.col("left") - F.col("alone"),
            F.lit(0.0), above(F.col("both") - F.col("alone")))), unseen


def least_sent(terms: DataFrame) -> int:
    """The least ``n`` from which on there are at most ``MOST_FREQUENT`` terms."""
    sizes = terms.groupBy("n").agg(F.count("*").alias("terms")).toArrow().sort_by([("n", "descending")])
    n, fits = sizes["n"].to_numpy(), np.cumsum(sizes["terms"].to_numpy()) <= MOST_FREQUENT
    return int(n[fits][-1]) if fits.any() else int(n.max(initial=0)) + 1


def fit_models(docs: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Count the neighbouring stems of labelled ``docs`` and compare the two classes.

    Rows without a label only add to the contexts that both share. Without any toxic or
    any ordinary text all ratios are 0.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))

    def counted(rows: DataFrame, count: Callable, schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                toxic = batch.column(1).fill_null(-1).to_numpy(zero_copy_only=False)
                for first, chunk in _chunks(batch.column(0).to_pylist()):
                    found = count(chunk, toxic[first:first + len(chunk)])
                    if found is not None:
                        yield found
        return rows.mapInArrow(run, schema)

    contexts = stored(named(counted(texts, stem_contexts, "stem bigint, after bigint")
                            .groupBy("stem").agg(F.bit_or("after").alias("after"))), "stem_contexts")
    alike = contexts.where("stem = key").select("key").toArrow()["key"].to_numpy()
    pairs = stored(apart(counted(texts.where("label IS NOT NULL"), partial(pair_counts, alike=alike, name_bits=NAME_BITS),
                                 "stem bigint, following bigint, ordinary bigint, toxic bigint")
                         .groupBy("stem", "following").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))),
                   "stem_pairs")
    terms, unseen = _terms(pairs, contexts)
    terms = stored(terms.withColumns({term: F.col(term).cast("float") for term in TERMS}), "likelihood_terms")
    often = F.col("n") >= least_sent(terms)
    frequent = terms.where(often).select("key", *TERMS).toArrow()
    order = np.argsort(frequent["key"].to_numpy())
    others = terms.where(~often).select("key", *TERMS)
    bits = others.groupBy(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS INT))")).alias("bits")).toArrow()
    known = np.zeros(1 << FILTER_BITS if bits.num_rows else 0, np.int64)
    known[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return ToxicityModel(frequent["key"].to_numpy()[order], np.column_stack(
        [frequent[c].to_numpy()[order] for c in TERMS]), others, known, unseen)


def evidence(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, difference, alone, placed) of every row of ``docs``.

    ``difference`` is the mean log-likelihood ratio of the words and the text's end.
    The other two tell how much of the ratios lies beyond ``MARGIN``: ``alone`` for
    words by themselves, ``placed`` for what the word before adds, if a class has both twice.
    They are logarithms of sums divided by the root of the number of words, as chance
    would grow. Texts without a word have no difference.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, model.frequent_terms, model.filter))
    kind = pa.struct([("steps", pa.int64()), *((term, pa.float64()) for term in TERMS), ("others", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<steps:bigint,ratio:double,alone:double,placed:double,others:array<bigint>>")
    def known(texts: pa.Array) -> pa.Array:
        frequent, terms, possible = shared.value
        rows = []
        for _, chunk in _chunks(texts.to_pylist()):
            text, stem, _, pair = sequences(chunk)
            steps = np.bincount(text, minlength=len(chunk))
            text, key = np.repeat(text, 2), np.column_stack([stem, pair]).ravel()
            at = np.minimum(np.searchsorted(frequent, key), max(len(frequent) - 1, 0))
            found = frequent[at] == key if len(frequent) else np.zeros(len(key), bool)
            sums = [np.bincount(text[found], term[at[found]], len(chunk)) for term in terms.T]
            other = np.zeros(len(key), bool)
            if len(possible):
                bits = possible[key.view(np.uint64) >> np.uint64(64 - FILTER_BITS)]
                other = ~found & ((bits >> (key & 63)) & 1 == 1)
            ends, key = np.searchsorted(text[other], np.arange(len(chunk) + 1)), key[other]
            rows += [{"steps": n, **dict(zip(TERMS, own)), "others": key[a:b]}
                     for n, a, b, *own in zip(steps, ends, ends[1:], *sums)]
        return pa.array(rows, kind)

    rows = stored(docs.select(F.col(id_col).alias("id"), known(F.col(text_col)).alias("k"))
                  .select(F.monotonically_increasing_id().alias("row"), "id", "k.*"), "known_terms")
    others = (rows.select("row", F.explode("others").alias("key")).join(model.others, "key")
              .groupBy("row").agg(*[F.sum(term).alias(f"more_{term}") for term in TERMS]))
    length = F.greatest("steps", F.lit(1))

    def total(term: str, unseen: float = 0.0) -> F.Column:
        return F.col(term) + F.coalesce(f"more_{term}", F.lit(0.0)) + F.col("steps") * unseen

    def preferred(beyond: F.Column) -> F.Column:
        return F.ln(F.greatest(beyond, F.lit(0.0)) / F.sqrt(length) + 0.1)

    return rows.drop("others").join(others, "row", "left").select(
        "id", (total("ratio", model.unseen) / length).alias("difference"),
        preferred(total("alone", max(model.unseen - MARGIN, 0.0))).alias("alone"), preferred(total("placed")).alias("placed"))


def fit_curve(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Weights of the logistic curve that best predicts ``toxic``; the last one is the constant.

    Newton's method with a slight pull towards a flat curve, which keeps
    perfectly separated classes finite.
    """
    x = np.column_stack([features, np.ones(len(features))])
    weights, pull = np.zeros(x.shape[1]), np.append(np.full(features.shape[1], 1e-2), 1e-4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (toxic - p) - pull * weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def learn_toxicity(docs: DataFrame, for_curve: F.Column, curve_rows: int = 20_000, text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """Fit the language models on ``docs``, then the curve on the labelled rows where ``for_curve`` holds.

    The labels of those rows are kept from the language models. The curve has four
    parameters and is fitted on at most ``curve_rows`` rows.
    """
    label = F.col(label_col).cast("int")
    texts = docs.select(F.col(text_col).alias("text"), label.alias("label"), F.coalesce(for_curve, F.lit(False)).alias("c"))
    model = fit_models(texts.withColumn("label", F.when(~F.col("c"), F.col("label"))), "text", "label")
    # Only hashes are sorted to draw the sample, and texts are judged where they are.
    place = F.struct(F.xxhash64("text").alias("hash"), "label")
    labelled = texts.where("c AND label IS NOT NULL").withColumn("place", place)
    last = labelled.select("place").orderBy("place").limit(curve_rows).agg(F.max("place")).first()[0]
    if last is None:
        return model
    sample = labelled.where(F.col("place") <= F.struct(F.lit(last["hash"]).cast("long"), F.lit(last["label"])))
    table = evidence(sample, model, "place").orderBy("id").limit(curve_rows).select("id.label", *EVIDENCE).toArrow()
    toxic = table["label"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        return model
    return model._replace(weights=fit_curve(np.column_stack([table[c] for c in EVIDENCE]), toxic))


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, toxicity) of every row of ``docs``: from 0 to 1, higher means more likely toxic.

    Repeated ids keep a row each. Null texts and texts without a letter are scored as
    texts without evidence; other columns play no part.
    """
    logit = sum((weight * F.col(c) for weight, c in zip(model.weights, EVIDENCE)), F.lit(model.weights[-1]))
    return evidence(docs, model, id_col, text_col).select(F.col("id").alias(id_col), (1 / (1 + F.exp(-logit))).alias("toxicity"))
