"""SimHash near-duplicates: 64-bit fingerprints linked through a multi-index.

A fingerprint's bit is set when more than half of the text's word shingles
have it set in their hash. Two texts are linked when their fingerprints differ
in at most ``max_bits`` bits, and linked texts form groups.

Links are found by multi-index hashing. The 64 bits are cut into segments, so
that two fingerprints within ``max_bits`` differ in at most
``max_bits // segments`` bits of some segment. Every fingerprint is stored in
one table row per segment under the segment's value; looking up all values in
the small Hamming ball around a fingerprint's own segment value finds every
partner, and the full distance then decides.

Copies never meet in pairs: equal fingerprints are one node from the start, so
a group of any number of copies costs as much as a single text.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.llm.components import connected_components
from follownet.llm.tables import stored, unused_name

BITS = 64
#: Beyond this, candidates in three segments cost more than the many lookups in two.
MANY_FINGERPRINTS = 30_000_000
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a null text or one without words.

    Words are runs of non-blank characters with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(set_in * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, text_col: str = "text",
                      into: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every whole text as a long column."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return docs.withColumn(into, fingerprints(F.col(text_col)))


def hex_digits(fp: str | F.Column) -> F.Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def _flips(width: int, radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of ``width`` bits, the empty mask included."""
    return [sum(1 << i for i in bits) for r in range(radius + 1)
            for bits in combinations(range(width), r)]


def _segments(count: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment."""
    cuts = [round(i * BITS / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _around(number: int, value: F.Column, flips: F.Column) -> F.Column:
    """The table keys (segment, value) of all values that differ from ``value`` by one of the masks."""
    return F.transform(flips, lambda mask: F.struct(F.lit(number).alias("seg"), value.bitwiseXOR(mask).alias("value")))


def _links(nodes: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Links (a, b), a < b, of all nodes whose fingerprints differ in at most ``max_bits`` bits."""
    entries, lookups = [], []
    for number, (first, width) in enumerate(_segments(segments)):
        value = F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << width) - 1))
        flips = F.array(*[F.lit(m).cast("long") for m in _flips(width, max_bits // segments)])
        entries.append(F.struct(F.lit(number).alias("seg"), value.alias("value")))
        lookups.append(_around(number, value, flips))
    table = nodes.select("node", "fp", F.explode(F.array(*entries)).alias("e")).select("e.*", "node", "fp")
    around = (nodes.select(F.col("node").alias("node2"), F.col("fp").alias("fp2"),
                           F.explode(F.flatten(F.array(*lookups))).alias("e"))
              .select("e.*", "node2", "fp2"))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= max_bits
    # Spark takes an exploded table for as small as what it came from, and would broadcast it whole.
    return (table.hint("merge").join(around, (table["seg"] == around["seg"]) & (table["value"] == around["value"])
                       & (F.col("node") < F.col("node2")) & near)
            .select(F.col("node").alias("a"), F.col("node2").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, segments: int | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (hex), ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included. Null texts and texts without words have fingerprint zero and
    are linked like any other. Rows with a null id are in no group: their
    ``component_id`` is null. More ``segments`` mean fewer lookups per
    fingerprint but more candidates in each. The links are the same; by default
    it is 3, and 2 for more than ``MANY_FINGERPRINTS`` different ones.
    """
    prints = stored(with_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                      shingle_words).select("id", "fingerprint"), "fingerprints")
    nodes = stored(prints.where("id IS NOT NULL").groupBy(F.col("fingerprint").alias("fp"))
                   .agg(F.min("id").alias("node")), "fingerprint_nodes")
    segments = segments or (2 if nodes.count() > MANY_FINGERPRINTS else 3)
    groups = connected_components(_links(nodes, max_bits, segments))
    classes = nodes.join(groups, "node", "left").select(
        F.col("fp").alias("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return (prints.join(classes, "fingerprint", "left")
            .select(F.col("id").alias(id_col), hex_digits("fingerprint").alias("fingerprint"),
                    F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))


def first_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                        id_col: str = "doc_id") -> DataFrame:
    """Exactly one document of each group, with all its columns: the one with the smallest id.

    Rows are told apart by a key that is stored with them, so repeated rows,
    shared ids and null ids are grouped by their texts like any others. A row
    with a null id is kept only if its group has no other id.
    """
    key = unused_name(docs, "row_key")
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed_documents")
    groups = stored(near_duplicates(keyed, shingle_words, max_bits, id_col=key).select(F.col(key).alias("row"), "component_id")
                    .join(keyed.select(F.col(key).alias("row"), F.col(id_col).alias("id")), "row"), "row_groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("id"), "id", "row")).alias("first"))
    later = groups.select("row").join(first.select("first.row"), "row", "left_anti").withColumnRenamed("row", key)
    return keyed.join(later, key, "left_anti").select(*docs.columns)
