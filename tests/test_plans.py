"""Plan shape: no Python in the data path, no cartesian products, limits below the shuffle."""

from __future__ import annotations

import pytest

from follownet.plans import harvest, lookups, network

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    network.user_universe, network.ego_timelines, network.two_hop_reach, network.crawl_counts,
    harvest.search_records, harvest.keyword_author_reach, lookups.lookup_users_job,
    lookups.search_users_job, lookups.reference_integrity_check,
])
def test_no_python_and_no_cartesian_product(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize(("job", "key"), [
    (network.following_ids, "src_id"), (network.second_hop, "src_id"), (network.timelines_job, "user_id"),
    (harvest.newest_matches, "keyword"), (lookups.search_users, "query"), (lookups.user_timeline_job, "user_id")])
def test_per_key_limit_runs_before_the_shuffle(spark, sf_small, job, key):
    """The limit that counts is the one on the ranking key, also when nothing is broadcast."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(job(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert any(f"WindowGroupLimit [{key}#" in line and "Partial" in line for line in plan.splitlines())


def test_profile_search_cuts_texts_into_grams_once(spark, sf_small):
    """The n-grams are stored before they are counted and joined, so the last plan makes none."""
    assert "Generate" not in _plan(lookups.search_users(spark, sf_small))


def test_keyword_match_is_an_equi_join(spark, sf_small):
    plan = _plan(harvest.search_statuses(spark, sf_small))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(network.drop_celebrities(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "description" not in scan and "location" not in scan


@pytest.mark.parametrize("job", [network.crawl_counts, network.second_hop, network.follower_ids])
def test_crawl_filters_edge_rows_before_their_shuffle(spark, sf_small, job):
    df = job(spark, sf_small)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0].splitlines()
    scans = [i for i, line in enumerate(final) if "follow_edges.parquet" in line]
    assert scans
    for i in scans:
        above = final[:i][::-1]
        shuffle = next(n for n, line in enumerate(above) if "Exchange hashpartitioning" in line)
        assert any("LeftSemi" in line for line in above[:shuffle]), "\n".join(final)
