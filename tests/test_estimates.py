"""Sketch-based estimates stay within 5% of the exact counts on real tables.

The exact counts come from plain SQL over the same raw tables, run in DuckDB.
Direct followee and post counts are exact and must match exactly.
"""

from __future__ import annotations

import os

import pytest

from follownet.plans import harvest, network, reference_sql
from tests.oracle import duck

TOLERANCE = 0.05


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _exact(base: str, name: str) -> dict:
    rel = duck(base).execute(reference_sql(name))
    return {r[0]: tuple(r[1:]) for r in rel.fetchall()}


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= TOLERANCE * exact


def test_two_hop_reach_within_tolerance(spark, folder):
    exact = _exact(folder, "two_hop_reach_exact")
    got = {r["seed_id"]: (r["direct"], r["reach"])
           for r in network.two_hop_reach(spark, folder).collect()}
    assert set(got) == set(exact) and exact
    for seed, (direct, reach) in got.items():
        assert direct == exact[seed][0]
        assert _within(reach, exact[seed][1]), (seed, reach, exact[seed][1])


def test_keyword_author_reach_within_tolerance(spark, folder):
    exact = _exact(folder, "keyword_author_reach_exact")
    got = {r["keyword"]: (r["authors"], r["posts"])
           for r in harvest.keyword_author_reach(spark, folder).collect()}
    assert set(got) == set(exact) and exact
    for kw, (authors, posts) in got.items():
        assert posts == exact[kw][1]
        assert _within(authors, exact[kw][0]), (kw, authors, exact[kw][0])
