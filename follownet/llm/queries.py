"""The operators with production settings, applied to the tables of a folder.

Each function takes ``(spark, base_dir)`` and returns one result for every row of
``<base_dir>/documents.parquet``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.llm import (decontamination, exact_copies, language, licenses, line_rules, packing, periodic_runs,
                           ranked_search, repeated_text, resampling, secret_scan, simhash, toxicity)
from follownet.llm.tables import fold, read, stored, unused_name

SEQUENCE_LENGTH = 4096
SEPARATOR_ID = 1


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): the main language of every document.

    Learned from the language labels of three quarters of the documents; the
    held-out quarter shows how well that works on unseen texts.
    """
    docs = read(spark, base_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = language.learn_languages(docs.where(~F.col("held_out")))
    return (language.with_languages(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    return packing.pack_documents(read(spark, base_dir, "documents"), packing.tokenizer_file(),
                                  SEQUENCE_LENGTH, SEPARATOR_ID)


def some_labels(labels: DataFrame, label: str, name: str, most_labels: int) -> DataFrame:
    """(labelled, ``name``): the ids of labelled documents and whether ``label`` is 1.

    At most ``most_labels`` are used, picked by a hash of their id, so that they can
    be sent to every task and no text is moved.
    """
    return stored(labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
                  .groupBy(F.col("doc_id").alias("labelled")).agg(F.min(F.col(label) == 1).alias(name))
                  .orderBy(F.xxhash64("labelled"), "labelled").limit(most_labels), f"{label}_labels")


def with_quality(docs: DataFrame, labels: DataFrame, most_labels: int = 100_000) -> tuple[DataFrame, str, float]:
    """``docs`` with a boolean column that marks good ones, its name, and the share of good documents.

    The column is null without a label; at most ``most_labels`` are used. The share is
    the upper end of its range of two standard errors, so that chance in which
    documents are labelled costs no good ones. It is 1 without labels.
    """
    good = unused_name(docs, "good")
    known = some_labels(labels, "quality", good, most_labels)
    n, n_good = known.agg(F.count("*"), F.sum(F.col(good).cast("int"))).first()
    share = n_good / n if n else 1.0
    return (docs.join(F.broadcast(known), docs["doc_id"] == known["labelled"], "left").select(docs["*"], known[good]),
            good, min(1.0, share + 2 * math.sqrt(share * (1 - share) / n)) if n else 1.0)


def quality_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, log_weight, kept): which documents importance resampling towards good ones draws."""
    docs, good, share = with_quality(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
    return resampling.importance_sample(docs, F.col(good), share)


def without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without the strings of 400 bytes that occur more than once.

    ``text`` is the remaining text. Where a cut leaves part of a character, a
    replacement character stands for it; ``kept_sha256`` is taken from the exact bytes.
    """
    return repeated_text.remove_repeats(read(spark, base_dir, "documents"), window=400).withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def toxicity_scores(spark: SparkSession, base_dir: str, most_labels: int = 100_000) -> DataFrame:
    """(doc_id, held_out, score, predicted): how likely each document is toxic.

    Learned from at most ``most_labels`` labelled documents outside the held-out
    fifth; one of the four other fifths fits the curve from evidence to score. How
    common words are is counted over all documents.
    """
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    labels = read(spark, base_dir, "labels").where(fold("doc_id", 5) != 0)
    known = F.broadcast(some_labels(labels, "toxic", "toxic", most_labels))
    model = toxicity.learn_toxicity(docs.join(known, docs["doc_id"] == known["labelled"], "left"), fold("doc_id", 5) == 1)
    return toxicity.toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def cleaned_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures of every document and whether it survives line-first cleaning."""
    return line_rules.clean_lines(read(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, license, similarity, first_line, end_line) for every licence notice in a document."""
    return licenses.find_licenses(read(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document."""
    return simhash.near_duplicates(read(spark, base_dir, "documents"), shingle_words=4, max_bits=4)


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document, as kind:start:end lists."""
    docs = secret_scan.with_secrets(read(spark, base_dir, "documents").select("doc_id", "text"))

    def listed(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("secrets.plain", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return docs.select("doc_id", *counts, F.sha2(listed("secrets.plain"), 256).alias("base_sha256"),
                       listed("secrets.found").alias("spans"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, item_id, overlap) for every benchmark item that occurs in a document."""
    return decontamination.find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def equal_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every document."""
    return exact_copies.equal_texts(read(spark, base_dir, "documents"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """(item_id, rank, doc_id, score): the ten best documents of every benchmark item."""
    return ranked_search.search(read(spark, base_dir, "benchmark"), read(spark, base_dir, "documents"), k=10)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the
    shorter period.
    """
    found = periodic_runs.with_runs(docs.select("doc_id", "text"))
    runs = F.col("repeats.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size(runs).cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
                    "longest.length", (-F.col("longest.shorter")).alias("period"),
                    F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
                    F.sha2(F.when(F.size(runs) > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                    F.sha2("repeats.collapsed", 256).alias("collapsed_sha256")))
