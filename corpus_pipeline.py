"""From raw documents to packed training sequences, in five stored stages.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last one returns the packed pieces.
``run`` stores every stage's result as Parquet in the shared work folder and
reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.llm import decontamination, packing, queries, resampling, secret_scan, simhash
from follownet.llm.tables import read, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw the documents that importance resampling finds like those labelled as good."""
    judged, good, share = queries.with_quality(docs, read(spark, base_dir, "labels"))
    return resampling.keep_sample(judged, F.col(good), share).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.first_of_each_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in which a benchmark item occurs."""
    return decontamination.without_leaks(docs, read(spark, base_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask; every document stays."""
    return (secret_scan.with_redacted(docs)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into training sequences."""
    return packing.pack_documents(docs, packing.tokenizer_file(), queries.SEQUENCE_LENGTH, queries.SEPARATOR_ID)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages on ``<base_dir>/documents.parquet``; returns the packed pieces."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
