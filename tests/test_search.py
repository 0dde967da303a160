"""Keyword search, per-keyword limits, resume positions and the backfill."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from follownet.operators import search
from follownet.plans import backfill, harvest
from follownet.sources import CrawlTables
from tests.conftest import rows


def _matches(spark, hand_dir):
    t = CrawlTables(spark, hand_dir)
    return t, search.search_statuses(search.keyword_terms(t.search_terms), t.posts, t.profiles)


def test_matches_need_every_token_and_an_unprotected_author(spark, hand_dir):
    _, m = _matches(spark, hand_dir)
    assert rows(m, "keyword", "status_id") == [
        ("spark", 101), ("spark", 102), ("spark", 104), ("spark", 106),
        ("spark meetup", 101), ("spark meetup", 106)]


def test_resumed_harvests_have_no_gap_or_overlap(spark, hand_dir, tmp_path):
    t = CrawlTables(spark, hand_dir)
    terms = t.search_terms.where(F.col("keyword") == "spark")
    first = harvest.harvest(terms, t.raw_posts, t.profiles, str(tmp_path / "a"), limit=2)
    assert rows(first.records, "status_id") == [(104,), (106,)]
    assert rows(first.cursors, "keyword", "max_id") == [("spark", 103)]
    second = harvest.harvest(terms, t.raw_posts, t.profiles, str(tmp_path / "b"), limit=2,
                             cursors=first.cursors)
    assert rows(second.records, "status_id") == [(101,), (102,)]
    assert rows(second.cursors, "keyword", "max_id") == [("spark", 100)]
    third = harvest.harvest(terms, t.raw_posts, t.profiles, str(tmp_path / "c"), limit=2,
                            cursors=second.cursors)
    assert third.records.count() == 0
    assert rows(third.cursors, "keyword", "max_id") == [("spark", 100)]


def test_two_resumes_of_k_equal_one_run_of_2k(spark, hand_dir, tmp_path):
    t = CrawlTables(spark, hand_dir)
    one = harvest.harvest(t.search_terms, t.raw_posts, t.profiles, str(tmp_path / "one"), limit=4)
    a = harvest.harvest(t.search_terms, t.raw_posts, t.profiles, str(tmp_path / "a"), limit=2)
    b = harvest.harvest(t.search_terms, t.raw_posts, t.profiles, str(tmp_path / "b"), limit=2,
                        cursors=a.cursors)
    assert rows(one.records) == sorted(rows(a.records) + rows(b.records))


def test_records_and_lines(spark, hand_dir, tmp_path):
    t = CrawlTables(spark, hand_dir)
    out = harvest.harvest(t.search_terms, t.raw_posts, t.profiles, str(tmp_path / "h"), limit=500)
    rec = {(r["keyword"], r["status_id"]): r for r in out.records.collect()}
    assert rec[("spark", 102)]["text"] == "say 'spark'\\nnow\\tplease"
    assert rec[("spark", 104)]["retweet_count"] == 0
    from follownet.sinks import text as text_sink
    lines = rows(text_sink.read_search_lines(spark, out.lines_dir))
    assert ("spark", '"spark","104","bob","#spark rocks @ann @cat","0","web","2"') in lines
    assert {slug for slug, _ in lines} == {"spark", "spark_meetup"}


def test_saved_cursor_applies_ignoring_case_and_padding(spark, hand_dir):
    t = CrawlTables(spark, hand_dir)
    bounds = search.cursor_bounds(search.keyword_terms(t.search_terms), t.search_cursors)
    assert rows(bounds) == [("spark", 103)]


def test_backfill_rounds_match_brute_force_and_resume(spark, hand_dir, tmp_path):
    _, m = _matches(spark, hand_dir)
    out = str(tmp_path / "bf")
    partial = backfill.backfill(m, out, limit=1, first_pass_rounds=1, max_passes=1)
    assert partial.count() == 2  # one round of one post for each keyword
    done = rows(backfill.backfill(m, out, limit=1, first_pass_rounds=1))
    expected = []
    for kw, ids in {"spark": [106, 104, 102, 101], "spark meetup": [106, 101]}.items():
        expected += [(kw, sid, i + 1) for i, sid in enumerate(ids)]
    assert done == sorted(expected)
    sized = backfill.backfill(m, str(tmp_path / "sized"), limit=1)
    assert rows(sized) == sorted(expected)


def test_backfill_survives_interrupted_writes_and_no_matches(spark, hand_dir, tmp_path):
    _, m = _matches(spark, hand_dir)
    out = tmp_path / "stopped"
    backfill.backfill(m, str(out), limit=1, first_pass_rounds=1, max_passes=1)
    os.remove(out / "added=0" / "cursors" / "until=1" / "_SUCCESS")
    again = rows(backfill.backfill(m, str(out), limit=1, first_pass_rounds=2))
    assert again == rows(backfill.backfill(m, str(tmp_path / "whole"), limit=1))
    for _ in range(2):
        assert backfill.backfill(m.limit(0), str(tmp_path / "none")).count() == 0


def test_backfill_takes_matches_that_appear_between_runs(spark, hand_dir, tmp_path):
    """An added keyword is harvested as in a fresh run; a late post of a known one follows as a further round."""
    _, m = _matches(spark, hand_dir)
    out = str(tmp_path / "grown")
    backfill.backfill(m.where("keyword = 'spark'"), out, limit=1, first_pass_rounds=1, max_passes=1)
    fresh = rows(backfill.backfill(m, str(tmp_path / "fresh"), limit=1))
    assert rows(backfill.backfill(m, out, limit=1)) == fresh
    late = spark.createDataFrame([("spark", 103)], "keyword string, status_id bigint")
    assert rows(backfill.backfill(m.select("keyword", "status_id").union(late), out, limit=1)) == sorted([*fresh, ("spark", 103, 5)])


def test_positions_of_keywords_left_out_are_kept(spark, hand_dir, tmp_path):
    t = CrawlTables(spark, hand_dir)
    saved = spark.createDataFrame([("other word", 77), (" SPARK ", 103)], "keyword string, max_id bigint")
    out = harvest.harvest(t.search_terms, t.raw_posts, t.profiles, str(tmp_path / "h"), limit=1, cursors=saved)
    assert dict(rows(out.cursors, "keyword", "max_id")) == {"other word": 77, "spark": 101, "spark meetup": 105}


def test_author_reach_estimate(spark, hand_dir):
    _, m = _matches(spark, hand_dir)
    assert rows(search.keyword_author_reach(m)) == [("spark", 3, 4), ("spark meetup", 2, 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matching_raw_fetches_equals_matching_clean_posts(spark, data_root, folder):
    t = CrawlTables(spark, os.path.join(data_root, folder))
    kw = search.keyword_terms(t.search_terms)
    clean = search.search_statuses(kw, t.posts, t.profiles)
    raw = search.search_fetches(kw, t.raw_posts, t.profiles)
    assert rows(raw.drop("fetched_at")) == rows(clean) and rows(clean)
    assert (rows(search.fetch_records(raw, t.raw_posts, t.profiles))
            == rows(search.search_records(clean, t.posts, t.profiles)))
