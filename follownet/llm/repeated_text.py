"""Remove long strings that occur more than once in a corpus, to the byte.

The method follows prefix-free parsing. A rolling hash triggers phrase
boundaries that depend on nearby bytes only, so repeated text is cut alike
everywhere. Equal phrases with their surroundings collapse into one entry of a
dictionary, whatever their number, and the corpus is a parse: a list of entries.

An entry covers the windows of ``window`` bytes that share a trigger. If its
string occurs twice in the parse, all its windows are repeated. Otherwise a
window can only equal one of an entry with the same text after the trigger.
Those entries are ordered against each other by refinement, as suffix sorting by
ever longer keys does. Ranges of windows that agree in all their bytes are
repeated as they are, and one of them stands for all from then on. Ranges that
agree only in what their windows have in common are split further. The order is
needed to the depth of one window, so it ends at single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.llm.phrases import triggers
from follownet.llm.tables import stored

#: Bytes after a trigger that entries must share to be compared.
GRAM = 128
#: Parts that a range of windows is split into at each refinement.
SPLIT = 7


def _digest(data: bytes) -> bytes:
    return xxhash.xxh3_128_digest(data)


def _short_digest(data: bytes) -> bytes:
    """For strings that are only compared to find candidates: a collision costs work, not correctness."""
    return xxhash.xxh3_64_digest(data)


def _parse(window: int) -> F.Column:
    """For each text its phrases: trigger, range of windows, and digests of the gram and the whole string."""
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("trigger", "first", "last")]
                              + [("gram", pa.binary()), ("entry", pa.binary())]))

    @F.arrow_udf("array<struct<trigger:bigint,first:bigint,last:bigint,gram:binary,entry:binary>>")
    def phrases(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            rows.append([{"trigger": x, "first": a, "last": z, "gram": _short_digest(data[x:x + GRAM]),
                          "entry": _digest(data[a:z + window])}
                         for found in triggers(data, window, GRAM)
                         for x, a, z in zip(*(part.tolist() for part in found))])
        return pa.array(rows, kind)

    return phrases(F.col("text"))


def _strings_of(docs: DataFrame, entries: DataFrame, window: int) -> DataFrame:
    """(entry, string, trigger, size): each entry's string, read from one text that has it.

    ``trigger`` is its place in the string, which covers ``size`` windows.
    """
    kind = pa.list_(pa.struct([("entry", pa.binary()), ("string", pa.binary()), ("trigger", pa.int64()),
                               ("size", pa.int64())]))

    @F.arrow_udf("array<struct<entry:binary,string:binary,trigger:bigint,size:bigint>>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, places):
            data = text.as_py().encode("utf-8", "surrogatepass")
            rows.append([{"entry": p["entry"], "string": data[p["first"]:p["last"] + window],
                          "trigger": p["trigger"] - p["first"], "size": p["last"] - p["first"] + 1}
                         for p in own.as_py()])
        return pa.array(rows, kind)

    places = entries.groupBy("place.key").agg(
        F.collect_list(F.struct("entry", "place.trigger", "place.first", "place.last")).alias("own"))
    one_each = docs.join(places, "key").dropDuplicates(["key"])
    return one_each.select(F.explode(cut("text", "own")).alias("e")).select("e.*")


def _split(strings: F.Column, window: int, step: int) -> F.Column:
    """Ranges of ``step`` windows within larger ones.

    A range is named by the least distance ``back`` from its windows' starts to
    the trigger, which is the same for equal windows of different entries.
    ``shared`` is a digest of the bytes that all its windows have in common,
    ``whole`` one of all their bytes; its ``size`` windows begin at ``at``.
    """
    kind = pa.list_(pa.struct([("back", pa.int64()), ("shared", pa.binary()), ("whole", pa.binary()),
                               ("at", pa.int64()), ("size", pa.int64())]))

    def part(data: bytes, trigger: int, size: int, back: int) -> dict:
        first, last = max(trigger - back - step + 1, 0), min(trigger - back, size - 1)
        return {"back": back, "shared": _short_digest(data[trigger - back:trigger - back - step + 1 + window]),
                "whole": _digest(data[first:last + window]), "at": first, "size": last - first + 1}

    @F.arrow_udf("array<struct<back:bigint,shared:binary,whole:binary,at:bigint,size:bigint>>")
    def split(strings: pa.Array, triggers: pa.Array, sizes: pa.Array, backs: pa.Array) -> pa.Array:
        rows = []
        for string, trigger, size, back in zip(strings, triggers.to_pylist(), sizes.to_pylist(), backs.to_pylist()):
            data = string.as_py()
            rows.append([part(data, trigger, size, b) for b in range(back, back + SPLIT * step, step)
                         if b <= trigger and b + step > trigger - size + 1])
        return pa.array(rows, kind)

    return split(strings, F.col("trigger"), F.col("size"), F.col("back"))


def _shared_windows(dictionary: DataFrame, window: int) -> DataFrame:
    """(entry, at, size): ``size`` windows, from the entry's window ``at`` on, that another entry has too."""
    step = 1
    while step * SPLIT <= window - GRAM:
        step *= SPLIT
    ranges = dictionary.select("entry", F.explode(F.array(*[
        F.lit(back).cast("long") for back in range(0, window - GRAM + 1, step * SPLIT)])).alias("back"))
    found = []
    while step:
        parts = stored(dictionary.join(ranges, "entry")
                       .select("entry", F.explode(_split(F.col("string"), window, step)).alias("p"))
                       .select("entry", "p.*"), "window_ranges")
        classes = stored(parts.groupBy("back", "shared", "whole").agg(F.min("entry").alias("entry"),
                                                                      F.count("*").alias("n")), "range_classes")
        found.append(parts.join(classes.where("n > 1").select("whole"), "whole", "left_semi")
                     .select("entry", "at", "size"))
        differing = classes.groupBy("back", "shared").agg(F.count("*").alias("m")).where("m > 1")
        ranges = classes.join(differing, ["back", "shared"], "left_semi").select("entry", "back")
        step //= SPLIT
    return reduce(DataFrame.union, found)


def remove_repeats(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept) for each document.

    Texts are judged as UTF-8 bytes; null counts as empty. Each byte is removed
    that lies in a string of ``window`` bytes that also starts anywhere else,
    in the same document or another. ``n_spans`` counts maximal removed runs
    and ``kept`` holds the remaining bytes. Repeated rows remove each other.

    Texts are joined by a key of text and id, so that copies of a text are
    spread over tasks. Grams and entries that very many texts share remain: what
    they are joined with is stored first, which lets Spark split them.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    own_id = F.coalesce(F.col("id").cast("string"), F.lit(""))
    texts = texts.withColumn("key", F.unhex(F.md5(F.concat(F.md5("text"), own_id))))
    parse = stored(texts.select("key", F.explode(_parse(window)).alias("p")).select("key", "p.*"), "parse")
    again = stored(parse.groupBy("gram").agg(F.count("*").alias("m")).where("m > 1").select("gram"), "recurring_grams")
    phrases = stored(parse.join(again, "gram", "left_semi"), "recurring_phrases")
    entries = stored(phrases.groupBy("gram", "entry").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "trigger", "first", "last")).alias("place")), "phrase_entries")
    several = entries.groupBy("gram").agg(F.count("*").alias("m")).where("m > 1")
    dictionary = stored(_strings_of(texts, entries.join(several, "gram", "left_semi"), window), "dictionary")
    whole = entries.where("n > 1").select("entry", F.lit(0).cast("long").alias("at"), F.lit(None).cast("long").alias("size"))
    repeated = stored(whole.union(_shared_windows(dictionary, window)
                                  .join(whole.select("entry"), "entry", "left_anti")), "repeated_ranges")
    start = F.col("first") + F.col("at")
    spans = (phrases.select("key", "entry", "first", "last").join(repeated, "entry")
             .groupBy("key").agg(F.collect_set(F.struct(
                 start.alias("a"), (F.coalesce(start + F.col("size") - 1, "last") + window).alias("z"))).alias("spans")))
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                      ("kept_sha256", pa.string()), ("kept", pa.binary())])

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,kept:binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, removed in batches:
            rows = []
            for text, own in zip(batch, removed):
                data, parts, at, runs = text.as_py().encode("utf-8", "surrogatepass"), [], 0, 0
                for a, z in sorted((s["a"], s["z"]) for s in own.as_py() or ()):
                    if a > at or not runs:
                        parts.append(data[at:a])
                        runs += 1
                    at = max(at, z)
                kept = b"".join([*parts, data[at:]])
                rows.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": runs,
                             "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
            yield pa.array(rows, kind)

    return (texts.join(spans, "key", "left").select(F.col("id").alias(id_col), cut("text", "spans").alias("r"))
            .select(id_col, "r.*"))
