"""Rank all documents for each of a set of search items by shared terms, exactly.

A document scores for an item the sum of its impacts over the item's terms. An
impact grows with the term's rarity and its share in the document, and is a
whole number, so scores don't depend on the order of addition:

1. Every text is read once: its length and how often it has each term of the
   items are stored. Term and corpus counts come from this table.
2. Tasks take the stored documents in tiles. The terms that occur in a tile are
   its columns, a dense matrix of impacts. It is multiplied by the matrix that
   says which item has which term, a tile of items and terms at a time.
3. The products are 64-bit floating-point numbers. A tile of terms is so narrow
   that no sum in it reaches 2**53, so all are exact; tiles are added as integers.
4. Each task keeps the best documents of each item, equal scores by id, and the
   best of these over all tasks are the result.

Items go through in passes of at most about ``TERMS_IN_PASS`` terms, which bounds
what is sent to the tasks, whatever the number of items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.llm.tables import stored

TERMS_IN_PASS = 500_000
#: Documents, items and terms in a tile, at most.
TILE = (1_024, 512, 4_096)
#: No impact is larger than the largest weight times this.
LARGEST_SHARE = 1_000_000
#: Turns text in UTF-8 into terms and blanks: letters A-Z in lower case, other ASCII signs than letters and digits blank.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
LAST_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: letters, digits and all signs beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """(item, terms, item_row): the distinct terms of each item that has any."""

    @F.arrow_udf("array<binary>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(terms_of(t))) for t in texts.to_pylist()], pa.list_(pa.binary()))

    return stored(items.select(F.col(item_col).alias("item"), distinct_terms(F.col(text_col)).alias("terms"),
                               F.monotonically_increasing_id().alias("item_row")).where("size(terms) > 0"), "item_terms")


def _term_counts(docs: DataFrame, number: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, counts): each text's length in terms, and how often it has each numbered term."""
    numbers = docs.sparkSession.sparkContext.broadcast(number)
    kind = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])

    def counted(text: str | None) -> dict:
        words = terms_of(text)
        found = Counter(map(numbers.value.get, words))
        found.pop(None, None)
        return {"n": len(words), "terms": list(found), "counts": list(found.values())}

    @F.arrow_udf("struct<n:bigint,terms:array<int>,counts:array<bigint>>")
    def count_terms(texts: pa.Array) -> pa.Array:
        return pa.array((counted(t.as_py()) for t in texts), kind)

    return stored(docs.select(F.col(id_col).cast("long").alias("id"), count_terms(F.col(text_col)).alias("c"))
                  .select("id", "c.*").where("n > 0"), "term_counts")


class BestOfItems:
    """The best ``k`` documents of each item among those seen so far."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = np.zeros((items, k), np.int64)
        self.ids = np.full((items, k), LAST_ID)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores (items from ``first`` on x documents) of documents with these ids."""
        rows = slice(first, first + len(scores))
        able = np.flatnonzero((scores >= np.maximum(self.scores[rows, -1:], 1)).any(axis=0))
        if len(able):
            both = np.hstack([self.scores[rows], scores[:, able]])
            names = np.hstack([self.ids[rows], np.broadcast_to(ids[able], (len(scores), len(able)))])
            best = np.lexsort((names, -both), axis=-1)[:, :self.k]
            self.scores[rows] = np.take_along_axis(both, best, axis=1)
            self.ids[rows] = np.take_along_axis(names, best, axis=1)


class Tiles:
    """Multiplies the impacts of a tile of documents by the terms of the items."""

    def __init__(self, wanted: list[np.ndarray], weights: np.ndarray, items: int, terms: int):
        self.wanted = wanted
        self.items = items
        self.column = np.full(len(weights), -1)
        self.width = min(terms, 2 ** 53 // (int(weights.max(initial=0)) * LARGEST_SHARE + 1))

    def scores(self, first: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int) -> np.ndarray:
        """Scores (items from ``first`` on x documents); document ``doc[i]`` has ``impact[i]`` for ``term[i]``."""
        group = self.wanted[first:first + self.items]
        used = np.intersect1d(np.concatenate(group), term)
        total = np.zeros((len(group), n_docs), np.int64)
        for at in range(0, len(used), self.width):
            part = used[at:at + self.width]
            self.column[part] = np.arange(len(part))
            here = self.column[term] >= 0
            impacts = np.zeros((n_docs, len(part)))
            impacts[doc[here], self.column[term[here]]] = impact[here]
            has_term = np.zeros((len(group), len(part)))
            for row, terms in enumerate(group):
                columns = self.column[terms]
                has_term[row, columns[columns >= 0]] = 1
            total += (has_term @ impacts.T).astype(np.int64)
            self.column[part] = -1
        return total


def _search_pass(items: list, docs: DataFrame, k: int, tile_size: tuple[int, int, int], id_col: str,
                 text_col: str) -> DataFrame:
    """(item_row, id, score): the best ``k`` documents of each of these items in every task."""
    number = {t: i for i, t in enumerate(sorted(set().union(*(r["terms"] for r in items))))}
    counts = _term_counts(docs, number, id_col, text_col)
    n_docs, all_terms = counts.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(number), np.int64)
    for term, df in counts.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    wanted = [np.array([number[t] for t in r["terms"]], np.int64) for r in items]
    shared = docs.sparkSession.sparkContext.broadcast(([r["item_row"] for r in items], wanted, weights))

    def tile_impacts(tile: pa.RecordBatch, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """(document, term, impact) of every count in the tile."""
        sizes = np.array([10 + 90 * n * n_docs // all_terms for n in tile["n"].to_pylist()], np.int64)
        own = np.repeat(np.arange(len(tile)), np.diff(tile["terms"].offsets.to_numpy()))
        term, tf = tile["terms"].flatten().to_numpy(), tile["counts"].flatten().to_numpy()
        return own, term, weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * sizes[own]))

    def best_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wanted, weights = shared.value
        docs_in_tile, items_in_tile, terms_in_tile = tile_size
        best, tiles = BestOfItems(len(names), k), Tiles(wanted, weights, items_in_tile, terms_in_tile)
        for batch in batches:
            for at in range(0, len(batch), docs_in_tile):
                tile = batch.slice(at, docs_in_tile)
                own, term, impact = tile_impacts(tile, weights)
                ids = tile["id"].fill_null(LAST_ID).to_numpy()
                for first in range(0, len(names), items_in_tile):
                    best.add(first, tiles.scores(first, own, term, impact, len(tile)), ids)
        item, place = np.nonzero(best.scores)
        ids = best.ids[item, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(names, np.int64)[item]), pa.array(ids, mask=ids == LAST_ID),
             pa.array(best.scores[item, place])], ["item_row", "id", "score"])

    return stored(counts.mapInArrow(best_documents, "item_row bigint, id bigint, score bigint"), "best_in_tasks")


def search(items: DataFrame, docs: DataFrame, k: int = 10, item_col: str = "item_id",
           id_col: str = "doc_id", text_col: str = "text", tile_size: tuple[int, int, int] = TILE) -> DataFrame:
    """(item, ``rank``, id, ``score``): the ``k`` best documents of each row of ``items``.

    Only documents that share a term with the item are ranked, equal scores by
    ascending id. Ids are whole numbers; a null id comes last. Repeated rows are
    ranked one by one, those of ``items`` too. Null texts and texts without terms
    are neither found nor counted, and such items find nothing. Empty tables
    give an empty result. Further columns are ignored.
    """
    queries = _item_terms(items, item_col, text_col)
    passes = 1 + (queries.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_IN_PASS
    found = []
    for number in range(passes):
        group = queries.where(F.pmod(F.xxhash64("item_row"), F.lit(passes)) == number).collect()
        if group:
            found.append(_search_pass(group, docs, k, tile_size, id_col, text_col))
    if not found:
        found = [docs.sparkSession.createDataFrame([], "item_row bigint, id bigint, score bigint")]
    order = Window.partitionBy("item_row").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(queries.select("item_row", "item"), "item_row").select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
