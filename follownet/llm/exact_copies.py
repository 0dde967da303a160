"""Find documents with equal texts, however often a single text repeats.

Two texts are equal if they are the same once every run of white space is one
space. They are compared by SHA-256:

1. Misra-Gries counters (Spark's ``approx_top_k`` functions) run over the digests,
   first in groups of tasks, then over the groups. Every digest that more than
   one in ``FREQUENT`` rows has is among those left, with some others.
2. The rows of these candidates are counted exactly. Fewer than ``FREQUENT``
   digests can be frequent, so the verified ones are broadcast: their rows, which
   may be most of the table, find their group without being shuffled.
3. All other rows are grouped by digest in an ordinary shuffle, in which no group
   is large.

Only digests and ids move between tasks, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.llm.tables import stored, unused_name

#: A text is frequent if more than one in so many rows has it.
FREQUENT = 5_000
#: Counters kept. Digests with more than 7 in 65,536 rows are sure to hold one at the end.
COUNTERS = 30_000
#: White space other than a single blank.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def _frequent(rows: DataFrame) -> DataFrame:
    """(digest, first, group_size) of every frequent digest: fewer than ``FREQUENT`` rows."""
    counters = (rows.groupBy((F.shiftright("row", 33) % 256).alias("task_group"))
                .agg(F.expr(f"approx_top_k_accumulate(xxhash64(digest), {COUNTERS})").alias("counters"))
                .groupBy(F.lit(0).alias("all"))  # no row for an empty table, unlike an aggregate without a key
                .agg(F.expr(f"approx_top_k_combine(counters, {COUNTERS})").alias("counters")))
    candidates = counters.select(F.explode(F.expr(f"approx_top_k_estimate(counters, {COUNTERS})")).alias("top"))
    verified = (rows.join(F.broadcast(candidates.select("top.item")), F.xxhash64("digest") == F.col("item"), "left_semi")
                .groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("group_size")))
    return stored(verified.where(F.col("group_size") * FREQUENT > rows.count()), "frequent_texts")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of each group of equal texts exactly one row is ``kept``, the one with the
    smallest id, ``keep_id``. A null id comes after all others, and of rows that
    share the id any one stays. A null text counts as empty. An empty table
    gives an empty result; other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), UNEVEN_SPACE, " ")
    rows = stored(docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest"),
                              F.monotonically_increasing_id().alias("row")), "text_digests")
    rows = rows.withColumn("place", F.struct(F.isnull("id").alias("unnamed"), "id", "row"))
    frequent = F.broadcast(_frequent(rows))
    group = Window.partitionBy("digest")
    others = (rows.join(frequent, "digest", "left_anti")
              .withColumn("first", F.min("place").over(group)).withColumn("group_size", F.count("*").over(group)))
    return rows.join(frequent, "digest").unionByName(others).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``equal_texts`` keeps, with all their columns.

    The rows are stored once with a key of their own, so repeated rows, shared
    ids and null ids are told apart.
    """
    key, order = unused_name(docs, "row_key"), F.struct(F.isnull(id_col).alias("unnamed"), id_col)
    keyed = stored(docs.withColumn(key, F.struct(order.alias("order"), F.monotonically_increasing_id().alias("row"))),
                   "keyed_documents")
    dropped = equal_texts(keyed, key, text_col).where("NOT kept").select(key)
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)
