"""Equal texts, ranked search and periodic runs against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from follownet.llm import exact_copies, periodic_runs, queries, ranked_search

ODD_TEXTS = [None, "", " ", "\t \n", "a", "A", " a", "a ", "a b", "a\tb", "a  b", "a b", "été ☃", "x" * 100_000]


def some_texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    return [" ".join(rng.choice("red green blue grey pink".split()) for _ in range(rng.randrange(1, 5)))
            + rng.choice(["", "", " ", "\n"]) for _ in range(n)] + ODD_TEXTS


@pytest.fixture(params=["every text may be frequent", "few are frequent", "none is frequent"])
def frequent(request, monkeypatch):
    """The three ways groups can be split between the broadcast and the shuffle."""
    monkeypatch.setattr(exact_copies, "FREQUENT", {"e": 5000, "f": 20, "n": 1}[request.param[0]])


def test_equal_texts_equal_grouping_by_hand(spark, frequent):
    texts = some_texts(1, 300)
    ids = random.Random(2).sample(range(1000), len(texts))
    groups = defaultdict(list)
    for i, t in zip(ids, texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id bigint, text string, digest string")
    found = [tuple(r) for r in exact_copies.equal_texts(docs).collect()]
    assert sorted(found) == sorted((i, min(own), len(own), i == min(own), hashlib.sha256(text.encode()).hexdigest())
                                   for text, own in groups.items() for i in own)


def test_one_row_of_equal_texts_stays_with_all_its_columns(spark, frequent):
    docs = spark.createDataFrame(
        [(1, "a", 1), (1, "a", 1), (None, "a", 2), (None, "b", 3), (None, "b", 3), (7, None, 4), (5, "", 5), (7, "c", 6)],
        "doc_id bigint, text string, row_key int")
    kept = exact_copies.without_copies(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(1, "a", 1), (None, "b", 3), (5, "", 5), (7, "c", 6)}
    assert kept.count() == 4
    assert exact_copies.without_copies(docs.limit(0)).count() == 0


def ranked_by_hand(items, docs, k):
    def terms(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, length = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score:
                scores.append((-score, i is None, i))
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize(("tile", "terms_in_pass"), [(ranked_search.TILE, ranked_search.TERMS_IN_PASS), ((7, 3, 2), 9)])
def test_search_equals_ranking_by_hand(spark, monkeypatch, tile, terms_in_pass):
    monkeypatch.setattr(ranked_search, "TERMS_IN_PASS", terms_in_pass)
    docs = [*enumerate(some_texts(3, 200)), (None, "red green"), (5000, "Été red \x7fgreen")]
    items = [(i, t) for i, t in enumerate(some_texts(4, 12))] + [(None, "red"), (99, "unheard")]
    found = ranked_search.search(spark.createDataFrame(items, "item_id int, text string"),
                                 spark.createDataFrame(docs, "doc_id bigint, text string"), k=5, tile_size=tile).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, ranked_by_hand(items, docs, 5)))


def test_search_of_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "red"), (1, "red"), (2, "blue"), (3, "blue")], "doc_id bigint, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    for some_items, some_docs in ((items.limit(0), docs), (items, docs.limit(0))):
        assert ranked_search.search(some_items, some_docs).count() == 0
    hits = ranked_search.search(items.where("item_id = 1").limit(1), docs).collect()
    assert [(h["rank"], h["doc_id"]) for h in hits] == [(1, 1), (2, 1)]


def test_large_scores_stay_exact():
    """A tile's sums stay below 2**53 even if every impact is as large as it can be."""
    weights = np.full(6000, 26_000)
    tiles = ranked_search.Tiles([np.arange(6000)], weights, 1, 10**9)
    impact = np.full(6000, 26_000 * ranked_search.LARGEST_SHARE - 1)
    assert tiles.width * impact[0] < 2**53
    assert tiles.scores(0, np.zeros(6000, int), np.arange(6000), impact, 1)[0, 0] == 6000 * int(impact[0])


def runs_by_hand(words, repeats=4, least=6):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, repeats * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_scan_of_every_lag():
    rng = random.Random(6)
    total = 0
    for _ in range(1500):
        words = []
        size = rng.choice([0, 5, 30, 120, 300])
        letters = rng.choice([1, 2, 3, 5])
        while len(words) < size:
            words += [rng.randrange(letters) for _ in range(rng.choice([1, 2, 3, 5, 9, 20, 30]))] * rng.choice([1, 1, 2, 4, 8])
            words = words[:len(words) - rng.randrange(3)] + [100 + rng.randrange(20)] * (rng.random() < 0.3)
        expected = runs_by_hand(words)
        total += len(expected)
        assert periodic_runs.find_runs(words, 4, 6) == expected
    assert total > 1000


@pytest.mark.parametrize("words", [
    ["a"] * 100_000, list(range(20_000)) * 5, [i // 6 % 2 for i in range(100_000)],
    [i // 3 if i % 2 else i // 5 for i in range(100_000)]])
def test_long_texts_take_little_time(words):
    start = time.process_time()
    periodic_runs.find_runs(words, 4, 6)
    assert time.process_time() - start < 10


def test_report_of_runs(spark):
    """``a b a b a b a b`` is one run of period 2; of it, one period stays."""
    docs = spark.createDataFrame([(1, "x a  b a b a b\na b y"), (2, None), (3, "z z z z z z"), (4, "a b c")],
                                 "doc_id bigint, text string").withColumn("repeats", F.lit(0))
    rows = {r["doc_id"]: r for r in queries.run_report(docs).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(rows[1]) == (1, 1, 1, 8, 2, 4000, digest("1,8,2\n"), digest("x a b y"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert tuple(rows[3]) == (3, 1, 0, 6, 1, 6000, digest("0,6,1\n"), digest("z"))
    assert tuple(rows[4]) == (4, 0, None, None, None, None, digest(""), digest("a b c"))
