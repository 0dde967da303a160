"""Each operator against a brute-force version, a round trip or held-out labels, on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from follownet.llm import (components, decontamination, language, letters, licenses, line_rules, packing, queries,
                           repeated_text, resampling, secret_scan, simhash, tables, toxicity)

WORDS = "river stone walks under quiet morning light while seven birds carry old songs over green hills and far".split()


def prose(seed: int, n: int, words: list[str] = WORDS) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


def frame(spark, texts: list[str | None]):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    links = [tuple(sorted(rng.sample(range(300), 2))) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in found} == root and len(found) == len(root)


def test_lookups_of_near_fingerprints_are_never_broadcast(spark):
    """Each fingerprint has dozens of lookups, which Spark's estimate of their size leaves out."""
    nodes = tables.stored(spark.range(50).select(F.col("id").alias("node"), F.xxhash64("id").alias("fp")), "nodes")
    for segments in (2, 3):
        links = simhash._links(nodes, 4, segments)
        plan = links._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_equal_all_pairs(spark):
    texts = [prose(i // 6, 300).replace("river", "lake", i % 6) for i in range(60)] + [None, "", " ", "one word", "One WORD"]
    prints = [simhash.fingerprint(t, 4) & (2**64 - 1) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    rows = simhash.near_duplicates(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_near_duplicate_links_do_not_depend_on_the_segments(spark):
    docs = frame(spark, [prose(i // 6, 300).replace("river", "lake", i % 6) for i in range(60)]).cache()
    two, three = (sorted(map(tuple, simhash.near_duplicates(docs, segments=n).collect())) for n in (2, 3))
    assert two == three and len({r[2] for r in two}) < 60


def test_columns_of_any_name_survive(spark):
    names = ["row_key", "_row_key", "measures", "good", "_good", "labelled", "_m", "_labelled", "Row"]
    docs = frame(spark, [prose(i % 3, 40) for i in range(9)]).select("*", *[F.lit(n).alias(n) for n in names])
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int")
    judged, good, _ = queries.with_quality(docs, labels)
    assert judged.where(F.col(good)).count() == 1
    for kept in (judged, line_rules.clean_lines(docs), simhash.first_of_each_group(docs)):
        row = kept.first()
        assert [row[n] for n in names] == names


@pytest.mark.parametrize("text", ["%" + "25" * 50_000 + "41KIA1234567890ABCDEF",
                                  "%5cu0025" + "5cu0025" * 10_000 + "41KIA1234567890ABCDEF"])
def test_thousands_of_levels_of_encoding_take_little_time(text):
    """The key id at the innermost level is made up."""
    start = time.process_time()
    assert ("access", 0, len(text)) in secret_scan.find_secrets(text)[1]
    assert time.process_time() - start < 5


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (prose(i, 300) for i in range(4))
    docs = spark.createDataFrame([(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, a), (3, d), (0, d)],
                                 "doc_id bigint, text string")
    kept = [tuple(r) for r in simhash.first_of_each_group(docs).collect()]
    assert len(kept) == 4 and set(kept) == {(1, a), (None, b), (2, c), (0, d)}


def test_packing_holds_every_id_once_without_gaps(spark):
    texts = [prose(i, 1 + i * 7 % 90) + " Don't! <|endoftext|>" * (i % 9 == 0) for i in range(80)]
    texts += [None, "", "Été 2024…", "ΛΌΓΟΣ ΣΟΦΟΣ", "a\x1cb \x1f", "a\x85b\u3000c"]
    capacity, path = 64, packing.tokenizer_file()
    rows = packing.pack_documents(frame(spark, texts), path, capacity).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = {}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), capacity):
            part = ids[start:start + capacity]
            expected[i, start // capacity] = (start, len(part), zlib.crc32(part.tobytes()))
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= capacity
    assert len(filled) <= 1.05 * sum(filled.values()) / capacity + 1


@pytest.mark.parametrize("window", [140, 400])
def test_repeats_are_removed_to_the_byte(spark, window):
    shared = prose(1, 120)
    texts = [prose(10 + i, 60 + i) + " ü " + shared[i * 3:i * 3 + 380 + 9 * i] + prose(50 + i, 30) for i in range(12)]
    texts += [shared, shared, "ab" * 600, prose(99, 300), None, "", "short"]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    rows = {r["doc_id"]: r for r in repeated_text.remove_repeats(frame(spark, texts), window).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for at in range(len(d) - window + 1):
            if seen[d[at:at + window]] > 1:
                gone[at:at + window] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected = (len(d), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
        assert tuple(rows[i][c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) == expected


def test_language_spans_of_a_mixed_text(spark):
    english = [prose(i, 60) for i in range(20)]
    other = [prose(i, 60, "der fluss schweigt unter morgenlicht zwischen hügeln singen vögel".split()) for i in range(20)]
    greek = [prose(i, 60, "το ποτάμι κυλά ήσυχα κάτω από τα δέντρα".split()) for i in range(20)]
    labelled = spark.createDataFrame([(t, lang) for lang, own in (("en", english), ("de", other), ("el", greek))
                                      for t in own] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language.learn_languages(labelled)
    mixed = english[0] + ". " + other[0] + ". " + greek[0]
    rows = [r["language"] for r in language.with_languages(
        frame(spark, [prose(77, 40), other[3], "Ποτάμι", mixed, None, "12 !"]), model).sort("doc_id").collect()]
    assert [r["lang"] for r in rows[:3]] == ["en", "de", "el"]
    assert [s["lang"] for s in rows[3]["spans"]] == ["en", "de", "el"]
    assert rows[3]["spans"][1]["start"] == len(english[0]) + 2
    assert [(r["lang"], r["score"]) for r in rows[4:]] == [("und", 0.0)] * 2


def test_importance_sampling_prefers_the_wanted_kind(spark):
    noise = "%% ## && ||".split()
    rows = [(i, prose(i, 80) if i % 4 else prose(i, 80, noise + WORDS[:3]), bool(i % 4) if i % 2 else None)
            for i in range(200)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, good boolean")
    found = resampling.importance_sample(docs, F.col("good"), 0.7, k=140).collect()
    drawn = [r["doc_id"] for r in found if r["kept"]]
    assert len(found) == 201 and len(drawn) == 140 and all(i is None or i % 4 for i in drawn)
    assert resampling.keep_sample(docs, F.col("good"), 0.7, k=140).count() == 140


def test_the_text_without_repeats_is_returned(spark, tmp_path):
    shared = prose(70, 120)
    frame(spark, [f"{prose(71, 30)} é{shared}", f"{prose(72, 30)} ê{shared}", None]).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r["text"] for r in queries.without_repeats(spark, str(tmp_path)).collect()}
    assert found == {0: f"{prose(71, 30)} é", 1: f"{prose(72, 30)} ê", 2: ""}


def test_toxic_words_are_recognised_in_new_inflections(spark):
    """The insults are invented for the test."""
    def text(i: int) -> str:
        return prose(i, 60) + (f" you grobnik{'aeiou'[i % 5]} and grobnik{'xyz'[i % 3]}" if i % 3 == 0 else "")
    labelled = spark.createDataFrame([(text(i), int(i % 3 == 0), i % 5) for i in range(300)] + [(None, 1, 1), ("x", None, 2)],
                                     "text string, toxic int, part int")
    model = toxicity.learn_toxicity(labelled, F.col("part") == 1)
    rows = toxicity.toxicity(frame(spark, [prose(900, 80), prose(901, 80) + " grobnikson grobnikum", None, ""]), model)
    assert [r["toxicity"] >= 0.5 for r in rows.sort("doc_id").collect()] == [False, True, False, False]


@pytest.mark.parametrize("most_frequent", [1, 30, 1 << 20])
def test_toxicity_evidence_equals_a_plain_count(spark, monkeypatch, most_frequent):
    """Whether stems are sent to tasks or joined makes no difference."""
    monkeypatch.setattr(toxicity, "MOST_FREQUENT", most_frequent)
    texts = [prose(i, 5 + i) + " nasty" * (i % 3 == 0) + f" rare{'abcdefghijklmnopqrst'[i]}" for i in range(20)] + [None, "", "new"]
    labels = [int(i % 3 == 0) if i % 4 else None for i in range(20)] + [1, None, None]
    words = [[w[:6] for w in re.findall("[a-z]+", (t or "").lower())] for t in texts]
    steps = [list(zip(["", *own], [*own, ""])) if own else [] for own in words]
    key = {w: int(toxicity.stems(letters.words_of([w]))[0]) % 2**64 >> 58 for own in words for w in own}
    key[""] = toxicity.BORDER >> 58
    groups = {w: {key[v] for own in steps for v, x in own if x == w} for w in key}
    contexts = sum(map(len, groups.values()))

    def model(label: int):
        pairs = Counter(step for own, c in zip(steps, labels) if c == label for step in own)
        before, leading, free = Counter(w for _, w in pairs), Counter(), Counter()
        for (v, _), n in pairs.items():
            leading[v] += n
            free[v] += 1 if n == 1 else 0.75

        def alone(w: str) -> float:
            return (max(before[w] - 0.75, 0) + 0.75 * len(before) * len(groups[w]) / contexts) / len(pairs)

        def chance(v: str, w: str) -> float:
            own = pairs[v, w] - 0.75 if pairs[v, w] > 1 else 0
            return (own + free[v] * alone(w)) / leading[v] if leading[v] else alone(w)
        return pairs, alone, chance

    (ordinary, ordinary_alone, ordinary_chance), (toxic, toxic_alone, toxic_chance) = model(0), model(1)
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(zip(texts, labels))], "doc_id int, text string, toxic int")
    found = {r["id"]: r for r in toxicity.evidence(docs, toxicity.fit_models(docs)).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(steps):
        ratios = [math.log(toxic_chance(*step) / ordinary_chance(*step)) for step in own]
        alone = [math.log(toxic_alone(w) / ordinary_alone(w)) for _, w in own]
        placed = [r - a for r, a, step in zip(ratios, alone, own) if max(ordinary[step], toxic[step]) > 1]
        n = max(len(own), 1)
        assert found[i]["difference"] == pytest.approx(sum(ratios) / n, abs=1e-5)
        for name, parts in (("alone", alone), ("placed", placed)):
            assert found[i][name] == pytest.approx(math.log(sum(max(r - 2, 0) for r in parts) / n ** 0.5 + 0.1), abs=1e-5)


def test_all_toxicity_terms_that_fit_are_sent(spark, monkeypatch):
    """Otherwise every document's rarer stems and pairs are moved to look them up."""
    docs = spark.createDataFrame([(prose(i, 40), i % 2) for i in range(40)], "text string, toxic int")
    terms = len(toxicity.fit_models(docs).frequent)
    monkeypatch.setattr(toxicity, "MOST_FREQUENT", terms)
    assert toxicity.fit_models(docs).others.isEmpty()
    monkeypatch.setattr(toxicity, "MOST_FREQUENT", terms - 1)
    model = toxicity.fit_models(docs)
    assert 0 < len(model.frequent) < terms == len(model.frequent) + model.others.count()


def test_toxicity_counts_keep_stems_with_like_keys_apart(spark, monkeypatch):
    """With names of 4 bits, many stems have the same first bits."""
    docs = spark.createDataFrame([(i, prose(i, 40), i % 2) for i in range(40)], "doc_id int, text string, toxic int")
    expected = toxicity.fit_models(docs)
    monkeypatch.setattr(toxicity, "NAME_BITS", 4)
    found = toxicity.fit_models(docs)
    assert (found.frequent == expected.frequent).all() and np.allclose(found.frequent_terms, expected.frequent_terms)


def test_a_pair_of_stems_is_counted_as_one_number():
    pairs = toxicity.pair_counts([prose(1, 40)], np.array([1]), np.array([], np.int64), 32)
    assert pairs["following"].null_count == len(pairs) > 0


def test_ordinary_words_are_toxic_side_by_side(spark):
    """Both classes use the same words equally often; only their order differs. The insult is invented for the test."""
    def text(i: int, insult: bool) -> str:
        return f"{prose(i, 30)} {'wooden kettle' if insult else 'kettle wooden'} {prose(i + 5000, 30)}"
    labelled = spark.createDataFrame([(text(i, i % 2 == 0), int(i % 2 == 0), i % 5) for i in range(300)],
                                     "text string, toxic int, part int")
    model = toxicity.learn_toxicity(labelled, F.col("part") == 1)
    rows = toxicity.toxicity(frame(spark, [text(900 + i, i % 2 == 0) for i in range(10)]), model).sort("doc_id").collect()
    assert [r["toxicity"] >= 0.5 for r in rows] == [True, False] * 5


def test_text_measures_equal_a_plain_count(spark):
    line = prose(3, 9) + "."
    texts = [prose(i, 50) + ".\n" + "\n".join([line] * (i % 4)) + "\n$ a|b\n" for i in range(12)]
    texts += [None, "", "\x0b \n", "the the " * 40, "a b é", "x | y | z\n" * 30]
    rows = {r["doc_id"]: r for r in line_rules.clean_lines(frame(spark, texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        count = Counter(windows)
        covered = {j for k, w in enumerate(windows) if count[w] > 1 for j in range(k, k + 8)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                          "base_failed")) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)),
            len(covered), failed)
    assert rows[0]["kept"] and not rows[len(texts) - 1]["kept"]
    assert rows[0]["cleaned_text"] == texts[0].replace("$ a|b\n", "")


def test_secrets_inside_nested_encodings_map_to_the_text():
    """The credentials are made up."""
    secret = "password = Xy12345678"
    packed = base64.b64encode(zlib.compress(secret.encode())).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in secret)
    for inner in (quote(secret), base64.b64encode(secret.encode()).decode(), packed, escaped,
                  quote(base64.b64encode(quote(secret).encode()).decode()).replace("c", "%63")):
        text = f"see {inner} there"
        plain, found = secret_scan.find_secrets(text)
        assert not plain and len(found) == 1
        kind, start, end = found[0]
        assert kind == "assign" and 4 <= start < end <= 4 + len(inner)
        assert "[SECRET]" in secret_scan.redact(text)
    both = secret_scan.find_secrets(f"AKIA{'A1' * 8} token: {'0af3' * 10}")
    assert [s[0] for s in both[0]] == ["access", "assign", "hex"] and both[0] == both[1]
    assert secret_scan.find_secrets(None) == ([], []) and secret_scan.redact(None) is None


def test_every_copy_of_an_encoded_secret_is_found():
    """The credentials are made up."""
    inner = base64.b64encode(b"password = Xy12345678").decode()
    outer = base64.b64encode(f"one {inner} two {inner}.".encode()).decode()
    for run, copies in ((inner, 1), (outer, 2), (quote(inner).replace("c", "%63"), 1)):
        text = f"first: {run} and\nsecond: {run} end"
        found = secret_scan.find_secrets(text)[1]
        second = text.index("second")
        assert sum(end < second for _, _, end in found) == sum(start > second for _, start, _ in found) == copies
        assert secret_scan.redact(text).count("[SECRET]") == 2 * copies


@pytest.mark.parametrize("pack", [bytes, zlib.compress, gzip.compress])
def test_wrapped_and_prefixed_base64_is_decoded(pack):
    """The credentials are made up."""
    for before in range(0, 60, 7):
        inner = prose(4, 30)[:before] + " password = Xy12345678 " + prose(5, 30)
        data = base64.b64encode(pack(inner.encode())).decode()
        wrapped = [(end + " ").join(data[i:i + width] for i in range(0, len(data), width))
                   for width in (64, 76) for end in ("\n", "\r\n")]
        for run in (data, *wrapped):
            for prefix in ("", "example.com/x/", "a_", "name-", "-----BEGIN DATA-----\n", "attached\n"):
                text = f"see {prefix}{run}\nthen more"
                at = 4 + len(prefix)
                found = secret_scan.find_secrets(text)[1]
                assert found and all(kind == "assign" and at <= start < end <= at + len(run) for kind, start, end in found)


def test_benchmark_leaks_equal_shingle_overlap(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(3, 40)))) for i in range(70)] + [(70, None), (71, "")]
    texts = []
    for i in range(80):
        own = items[i % 70][1].split()
        if i % 3 == 1:
            own[len(own) // 2] = "changed"
        texts.append(" ".join(rng.choices(vocabulary, k=150) + own[i % 5 if i % 3 == 2 else 0:] + rng.choices(vocabulary, k=90)))
    expected = set()
    for d, text in enumerate(texts):
        seen = decontamination._shingles(text.split(), 5)
        for i, item in items[:70]:
            own = decontamination._shingles(item.split(), 5)
            share = len(own & seen) / len(own) if len(item.split()) >= 5 else float(f" {item} " in f" {text} ")
            expected |= {(d, i)} if share >= 0.8 else set()
    table = spark.createDataFrame(items, "item_id int, text string")
    docs = frame(spark, [*texts, None, ""])
    for size in (20_000, 30):
        rows = decontamination.find_leaks(docs, table, items_per_index=size).collect()
        assert {(r["doc_id"], r["item_id"]) for r in rows} == expected and len(rows) == len(expected)
    assert decontamination.without_leaks(docs, table).count() == 82 - len({d for d, _ in expected})


def test_only_rows_with_a_leak_are_dropped(spark):
    item = "which seven birds carry songs over the far hills"
    docs = spark.createDataFrame([(None, f"x {item} y"), (None, "clean"), (7, f"{item}."), (7, "clean too"), (8, None)],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(1, item), (2, "quite another question with enough words")], "item_id int, text string")
    for size in (20_000, 1):
        kept = decontamination.without_leaks(docs, items, items_per_index=size).collect()
        assert {tuple(r) for r in kept} == {(None, "clean"), (7, "clean too"), (8, None)} and len(kept) == 3


def test_license_notices(spark):
    name, text = licenses.TEMPLATES[1]
    wrapped = text.replace("including without", "including\nwithout").replace("and to permit", "and\nto permit")
    rows = licenses.find_licenses(frame(spark, [
        "A line.\nAnother.\nReleased under the MIT License.", f"Intro\n{wrapped}\nend", None, "",
        prose(1, 100)])).collect()
    assert [(r["doc_id"], r["license"], r["first_line"], r["end_line"]) for r in rows] == [(0, "MIT", 2, 3), (1, name, 1, 4)]


@pytest.mark.parametrize("notice, name", [
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later "
     "version.", "GPL-2.0"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
     "any later version.", "LGPL-2.1"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
     "later version.", "AGPL-3.0"),
    ("This file is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    *[(f"This work is licensed under a Creative Commons {terms} 4.0 International License.", name) for terms, name in (
        ("Attribution", "CC-BY-4.0"), ("Attribution-ShareAlike", "CC-BY-SA-4.0"), ("Attribution-NonCommercial", "CC-BY-NC-4.0"),
        ("Attribution-NonCommercial-NoDerivatives", "CC-BY-NC-ND-4.0"))],
    ("Licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"), ("Licensed under CC BY 2.5.", None),
])
def test_similar_licenses_are_told_apart(notice, name):
    found = licenses.LicenseTemplates(licenses.TEMPLATES, 0.8).notices(f"{prose(1, 40)}\n{notice}\n{prose(2, 40)}")
    assert [(n["license"], n["first_line"], n["end_line"]) for n in found] == ([(name, 1, 2)] if name else [])


def test_license_notices_anywhere_in_a_text():
    templates = licenses.LicenseTemplates(licenses.TEMPLATES, 0.8)

    def found(text: str) -> list[tuple]:
        return [(n["license"], n["first_line"], n["end_line"]) for n in templates.notices(text)]

    mit, apache = licenses.TEMPLATES[1][1], licenses.TEMPLATES[3][1]
    assert found(f"{prose(1, 50)} Released under the MIT License. {prose(2, 50)}") == [("MIT", 0, 1)]
    wrapped = "\n".join(re.findall(r".{1,30}(?: |$)", mit) + re.findall(r".{1,30}(?: |$)", apache))
    assert [n[0] for n in found(wrapped)] == ["MIT", "Apache-2.0"]
    full = [(name, text) for name, text in licenses.TEMPLATES if len(text) > 1000]
    assert {"BSD-3-Clause", "Apache-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= {name for name, _ in full}
    for name, text in full:
        for layout in (text, " ".join(text.split())):
            assert [n[0] for n in found(f"{prose(3, 40)}\n{layout}\n{prose(4, 40)}")] == [name]


ODD_ROWS = [(1, None, None, None, 5), (1, None, None, None, 5), (2, "", "en", "", None), (3, "\n \t", None, "a", 1),
            (None, "some words without an id", "en", "a", 1), (4, "same text twice.", "en", "b", 2),
            (4, "same text twice.", "en", "b", 2), (5, "long " * 50_000, "en", "b", 2)]


@pytest.mark.parametrize("rows", [ODD_ROWS, []], ids=["odd", "empty"])
def test_odd_rows_and_clashing_columns(spark, rows):
    """Columns named like the operators' own don't disturb them, and every row has a result."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, key string, n bigint").withColumns(
        {c: F.lit("x") for c in ("id", "fingerprint", "length", "node", "component", "entry", "gram", "score")})
    items = spark.createDataFrame([(1, "no such words here at all")], "item_id bigint, text string")
    n = len(rows)
    assert language.with_languages(docs, language.learn_languages(docs)).count() == n
    assert line_rules.clean_lines(docs).count() == n
    assert simhash.near_duplicates(docs).count() == n
    assert simhash.first_of_each_group(docs).columns == docs.columns
    assert repeated_text.remove_repeats(docs).count() == n
    assert resampling.importance_sample(docs, F.lit(None).cast("boolean"), 1.0).where("kept").count() == n
    assert toxicity.toxicity(docs, toxicity.learn_toxicity(docs.withColumn("toxic", F.lit(None).cast("int")),
                                                           F.lit(False))).count() == n
    assert secret_scan.with_secrets(docs).count() == secret_scan.with_redacted(docs).count() == n
    assert decontamination.without_leaks(docs, items).count() == n
    assert decontamination.without_leaks(docs, items.limit(0)).count() == n
    assert licenses.find_licenses(docs).count() == 0
    assert packing.pack_documents(docs, packing.tokenizer_file()).count() >= n


def test_stored_tables_keep_their_rows(spark):
    assert tables.stored(spark.range(5).toDF("x"), "numbers").count() == 5
