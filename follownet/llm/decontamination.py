"""Find benchmark items that occur in training documents.

The items are indexed for BM25 and every passage of every document is a query.
A passage is retrieved for each item whose score reaches that item's threshold,
and a retrieved pair counts as a leak when enough of the item's word shingles
occur in the passage: those of its question and, where the benchmark has one,
those of its answer.

The threshold loses nothing: a passage that holds the required share of an
item's shingles lacks at most as many of its words as it lacks shingles, so the
threshold is the item's score against itself less its heaviest words of that
number. Search follows block-max WAND: items lie in blocks, and each block has an
upper bound for each of its rarer words and one for all common words together.
The lists of common words, which are the long ones, are never read, and only
blocks whose bounds for a passage sum to the threshold are scored.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
BLOCK_ITEMS = 4
#: The commonest words of an item are bounded together, up to this share of its threshold.
COMMON_SHARE = 0.5
WORD = re.compile(r"\w+")


def _shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    """Distinct runs of ``width`` words; a shorter text is one run, an empty one none."""
    width = min(width, len(words))
    return set(zip(*[words[i:] for i in range(width)])) if width else set()


class ItemIndex:
    """BM25 postings of benchmark items, with scores divided by each item's threshold.

    ``items`` are (id, question, answer); the answer may be null. Items without
    a word can't be found. After the division every threshold is 1.
    """

    def __init__(self, items: list[tuple[int, str | None, str | None]], shingle_words: int, overlap: float):
        self.shingle_words, self.overlap = shingle_words, overlap
        self.items = []
        for item_id, question, answer in items:
            parts = [WORD.findall((part or "").lower()) for part in (question, answer)]
            if any(parts):
                self.items.append((item_id, [_shingles(p, shingle_words) for p in parts if p], sum(parts, [])))
        words = [Counter(w) for _, _, w in self.items]
        sizes = [sum(c.values()) for c in words]
        self.longest = max(sizes, default=0)
        mean = sum(sizes) / max(1, len(sizes))
        found_in = Counter(w for c in words for w in c)
        idf = {w: math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) for w, n in found_in.items()}
        self.weights: list[dict[str, float]] = []
        self.blocks: dict[str, dict[int, float]] = defaultdict(dict)
        self.common = [0.0] * (len(words) // BLOCK_ITEMS + 1)
        for number, (counts, size) in enumerate(zip(words, sizes)):
            weight = {w: idf[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * size / mean)) for w, n in counts.items()}
            missing = sum(math.floor((1 - overlap) * len(s) + 1e-9) for s in self.items[number][1])
            least = sum(sorted(weight.values())[:max(1, len(weight) - missing)])
            weight = {w: x / least for w, x in weight.items()}
            self.weights.append(weight)
            block, total = number // BLOCK_ITEMS, 0.0
            for w in sorted(weight, key=lambda w: (-found_in[w], w)):
                if total + weight[w] < COMMON_SHARE:
                    total += weight[w]
                else:
                    self.blocks[w][block] = max(weight[w], self.blocks[w].get(block, 0.0))
            self.common[block] = max(total, self.common[block])

    def search(self, words: set[str]) -> list[int]:
        """Numbers of all items whose threshold a passage with these words reaches."""
        bounds: dict[int, float] = {}
        for w in words & self.blocks.keys():
            for block, top in self.blocks[w].items():
                bounds[block] = bounds.get(block, self.common[block]) + top
        return [number for block, bound in bounds.items() if bound >= 1 - 1e-9
                for number in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.weights)))
                if sum(x for w, x in self.weights[number].items() if w in words) >= 1 - 1e-9]

    def leaks(self, text: str | None) -> dict[int, float]:
        """Item number -> smallest overlap of its parts, for each item leaked in the text.

        Passages are twice as long as the longest item and start every half
        passage, so each copy of an item lies whole in one of them.
        """
        words = WORD.findall((text or "").lower())
        if not words or not self.items:
            return {}
        step = self.longest
        found: dict[int, float] = {}
        for k in range(max(1, -(-len(words) // step) - 1)):
            hits = self.search(set(words[k * step:(k + 2) * step]))
            if hits:
                seen = _shingles(words[k * step:(k + 2) * step], self.shingle_words)
                passage = " " + " ".join(words[k * step:(k + 2) * step]) + " "
                for number in hits:
                    share = min(sum(s in seen if len(s) == self.shingle_words else f" {' '.join(s)} " in passage
                                    for s in part) / len(part) for part in self.items[number][1])
                    if share >= self.overlap - 1e-9:
                        found[number] = max(share, found.get(number, 0))
        return found


def _leaks_in(text_col: str, index: Broadcast) -> F.Column:
    """For each text, the array of (item, overlap) that the shared index finds in it."""
    kind = pa.list_(pa.struct([("item", pa.int64()), ("overlap", pa.float64())]))

    @F.arrow_udf("array<struct<item:bigint,overlap:double>>")
    def leaks(texts: pa.Array) -> pa.Array:
        items = index.value
        return pa.array(([{"item": items.items[n][0], "overlap": share}
                          for n, share in sorted(items.leaks(t.as_py()).items())] for t in texts), kind)

    return leaks(F.col(text_col))


def _indexes(items: DataFrame, shingle_words: int = 5, overlap: float = 0.8, item_col: str = "item_id",
             question_col: str = "text", answer_col: str | None = None,
             items_per_index: int = 20_000) -> Iterator[Broadcast]:
    """Shared indexes that together hold every distinct item."""
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    wanted = items.select(F.col(item_col).cast("long").alias("i"), F.col(question_col).alias("q"),
                          answer.alias("a")).distinct()
    shards = max(1, -(-wanted.count() // items_per_index))
    for shard in range(shards):
        own = wanted.where(F.pmod(F.xxhash64("i", "q", "a"), F.lit(shards)) == shard)
        index = ItemIndex([tuple(r) for r in own.sort("i", "q", "a").collect()], shingle_words, overlap)
        yield items.sparkSession.sparkContext.broadcast(index)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", **options) -> DataFrame:
    """(id, item id, overlap) for every benchmark item that occurs in a document.

    Words are compared in lower case, without punctuation. A part of an item
    with fewer words than a shingle must occur as a whole. Null and empty texts
    and items match nothing; repeated items are reported once per id and text.
    An index holds at most ``items_per_index`` items and is sent to every task.
    A larger benchmark gets several, each searched with all documents; as the
    thresholds lose nothing, the leaks found don't depend on how items are divided.
    """
    item_type = items.schema[item_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t"))
    result = None
    for index in _indexes(items, item_col=item_col, **options):
        part = rows.select("id", F.explode(_leaks_in("t", index)).alias("leak"))
        result = part if result is None else result.union(part)
    return result.select(F.col("id").alias(id_col), F.col("leak.item").cast(item_type).alias(item_col),
                         F.col("leak.overlap").alias("overlap"))


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents in which no benchmark item occurs, with all their columns.

    Every row is judged by its own text, whatever its id. Options are those of ``find_leaks``.
    """
    for index in _indexes(items, **options):
        docs = docs.where(F.size(_leaks_in(text_col, index)) == 0)
    return docs
