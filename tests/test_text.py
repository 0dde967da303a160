"""Cleaners, tokenizer, handle normalisation and key parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from follownet.functions import keys, text


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_escape_text(spark):
    got = _apply(spark, text.escape_text, ['say "spark"\nnow\tplease', "a\rb\\c", None, "é​x"])
    assert got == ["say 'spark'\\nnow\\tplease", "a\rb\\c", None, "é​x"]


def test_flatten_text_is_idempotent(spark):
    values = ['say "spark"\nnow\tplease', "a\rb\\c", None, "\n\t\"", "東京​"]
    once = _apply(spark, text.flatten_text, values)
    assert once == ["say sparknow please", "a\rb\\c", None, " ", "東京​"]
    df = spark.createDataFrame([(v,) for v in once], "v string")
    twice = [r[0] for r in df.select(text.flatten_text(F.col("v"))).collect()]
    assert twice == once


def test_normalize_handle(spark):
    got = _apply(spark, text.normalize_handle,
                 ["  @Ann\t", "@@bob", "　cat ", "", "zero​"])
    assert got == ["Ann", "@bob", "cat", "", "zero​"]


def test_word_tokens(spark):
    got = _apply(spark, text.word_tokens,
                 ["#Spark rocks @ann, SPARK!", "CAFÉ niño_1 ΛΌΓΟΣ", "???", None])
    assert got == [["spark", "rocks", "ann"], ["café", "niño_1", "λόγος"], [], None]


def test_key_tokens_and_ids(spark):
    df = spark.createDataFrame([("7, +7,007 ,,x7, -3, 99999999999999999999, 1e3",)], "k string")
    toks = df.select(F.explode(keys.key_tokens(F.col("k"))).alias("t"))
    got = [(r["t"], r["i"]) for r in toks.select("t", keys.id_from_token(F.col("t")).alias("i")).collect()]
    assert got == [("7", 7), ("+7", 7), ("007", 7), ("x7", None), ("-3", -3),
                   ("99999999999999999999", None), ("1e3", None)]


@pytest.mark.parametrize("value", ["plain", "tab\there", "quote\"d", "line\nfeed", "crlf\r\n"])
def test_flatten_removes_line_breakers(spark, value):
    out = _apply(spark, text.flatten_text, [value])[0]
    assert "\n" not in out and "\t" not in out and '"' not in out
