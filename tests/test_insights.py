"""Suggestions, circles, threads, history, mentions, influence, trends and topics on small hand-made tables."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from follownet import schemas
from follownet.operators import circles, components, history, mentions, threads, topics, trends
from follownet.operators.graph import EgoNetwork
from follownet.plans import incremental
from tests.conftest import T0, rows, ts


def network(spark, friendships, one_way=(), seeds=(0,), protected=(), n=100):
    """The ego network of ``seeds`` among accounts 0 to n - 1; friends follow each other."""
    profiles = spark.createDataFrame([(i, f"u{i}", 10, i in protected, True) for i in range(n)],
                                     "user_id bigint, screen_name string, followers_count int, is_protected boolean, has_status boolean")
    pairs = sorted({p for a, b in friendships for p in ((a, b), (b, a))} | set(one_way))
    edges = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(pairs)], "src_id bigint, dst_id bigint, list_pos bigint")
    return EgoNetwork(spark.createDataFrame([(s,) for s in seeds], "seed_id bigint"), profiles, edges)


def test_suggestions_leave_out_followed_accounts_and_protected_friends(spark):
    """0 has friends 1, 2 and 3 (protected). 10 and 12 share two and one of them; 11 is followed already."""
    net = network(spark, [(0, 1), (0, 2), (0, 3), (1, 10), (2, 10), (1, 11), (2, 11), (2, 12), (3, 13), (1, 9)],
                  one_way=[(0, 11), (1, 14)], protected=[3])
    assert rows(circles.suggest_friends(net)) == [(0, 9, 1, 2), (0, 10, 2, 1), (0, 12, 1, 3)]
    assert rows(circles.suggest_friends(net, k=1)) == [(0, 10, 2, 1)]


def test_suggestions_of_many_seeds_equal_single_runs(spark):
    rng = random.Random(3)
    friendships = [tuple(rng.sample(range(40), 2)) for _ in range(120)] + [(0, i) for i in range(1, 30)]
    together = rows(circles.suggest_friends(network(spark, friendships, seeds=range(3))))
    alone = [r for s in range(3) for r in rows(circles.suggest_friends(network(spark, friendships, seeds=[s])))]
    assert together == sorted(alone) and len(together) > 10


def test_circles_connect_friends_without_the_seed(spark):
    """Friends 1-2-3 form a chain, 5 and 6 are joined only by an outsider and by the seed, 4 is protected."""
    net = network(spark, [(0, i) for i in range(1, 7)] + [(1, 2), (2, 3), (5, 50), (6, 50), (4, 3)], protected=[4],
                  one_way=[(5, 6)])
    assert rows(circles.friend_circles(net)) == [
        (0, 1, 1, 1, 4), (0, 2, 2, 1, 4), (0, 3, 2, 1, 4), (0, 4, 1, 1, 4), (0, 5, 0, 5, 1), (0, 6, 0, 6, 1)]


def test_connected_groups_follow_long_chains_and_keep_graphs_apart(spark):
    rng = random.Random(4)
    order = rng.sample(range(1000), 300)
    links = {(1, *sorted(p)) for p in zip(order, order[1:])} | {(2, *sorted(rng.sample(range(200), 2))) for _ in range(90)}
    smallest = {(g, n): n for g, *ends in links for n in ends}
    changed = True
    while changed:
        changed = False
        for g, a, b in links:
            low = min(smallest[g, a], smallest[g, b])
            changed |= (smallest[g, a], smallest[g, b]) != (low, low)
            smallest[g, a] = smallest[g, b] = low
    found = components.connected_groups(spark.createDataFrame(sorted(links), "g int, a bigint, b bigint"), "g")
    assert rows(found) == sorted((*key, low) for key, low in smallest.items())


def test_threads_of_any_length_are_followed_to_their_start(spark):
    """A chain of 1,000 replies; a reply to a missing post, one to a later post, and one to itself."""
    posts = [(1, None)] + [(i, i - 1) for i in range(2, 1002)] + [(2000, 1), (3000, 2999), (3001, 3000), (4000, 4001), (4001, None), (5000, 5000)]
    found = {r[0]: r[1:] for r in rows(threads.reply_threads(
        spark.createDataFrame(posts, "status_id bigint, in_reply_to_status_id bigint")))}
    assert len(found) == len(posts)
    assert all(found[i] == (1, i - 1, 1002, False) for i in range(1, 1002))
    assert found[2000] == (1, 1, 1002, False)
    assert (found[3000], found[3001]) == ((3000, 0, 2, True), (3000, 1, 2, False))
    assert (found[4000], found[4001], found[5000]) == ((4000, 0, 1, True), (4001, 0, 1, False), (5000, 0, 1, True))


def snapshot(uid, minute, name, protected=False, status="hi"):
    shown = None if status is None else {"status_id": 1, "text": status, "created_at": T0}
    return (uid, name, None, None, None, 1, 0, 0, protected, T0, shown, ts(minute))


def versions_by_hand(snapshots):
    found = []
    for uid in sorted({s[0] for s in snapshots}):
        own = []
        for at, state in sorted({(s[11], (s[1], s[8], s[10] is not None)) for s in snapshots if s[0] == uid}):
            if own and own[-1][0] == state:
                own[-1][2] += 1
            else:
                own.append([state, at, 1])
        ends = [v[1] for v in own[1:]] + [None]
        found += [(uid, i, *state, at, end, n) for i, ((state, at, n), end) in enumerate(zip(own, ends), 1)]
    return found


def test_history_is_the_same_in_any_order_of_batches(spark, tmp_path):
    """Snapshots lie minutes to days apart; late ones split a version and join two."""
    rng = random.Random(7)
    every = [snapshot(u, m, rng.choice("aab"), rng.random() < 0.1, rng.choice(["x", "y", None]))
             for u in range(6) for m in rng.sample(range(0, 9000, 300), 20)]
    expected = versions_by_hand(every)
    for run in range(2):
        table = str(tmp_path / f"history{run}")
        rng.shuffle(every)
        batches = [every[:30], every[30:35], every[:30], every[35:]]
        for batch in batches:
            incremental.merge_profile_history(spark.createDataFrame(batch, schemas.ACCOUNTS), table, parts=3)
        assert rows(incremental.read_profile_history(spark, table)) == expected
    parts = history.profile_versions(history.profile_snapshots(spark.createDataFrame(every, schemas.ACCOUNTS)))
    assert rows(parts) == expected


def test_mentions_find_the_last_owner_of_a_handle(spark):
    """``old`` went from 1 to 2; 3 is now ``new`` but was ``gone`` before. Texts are made up."""
    accounts = spark.createDataFrame([snapshot(1, 0, "Old"), snapshot(1, 9, "one"), snapshot(2, 5, "OLD"), snapshot(3, 1, "gone"),
                                      snapshot(3, 2, "new"), snapshot(4, 1, "shy", True)], schemas.ACCOUNTS)
    profiles = spark.createDataFrame([(1, False), (2, False), (3, False), (4, True)], "user_id bigint, is_protected boolean")
    posts = spark.createDataFrame([(10, 1, ts(1), ["old", "OLD"]), (11, 1, ts(3), ["Gone", "new", "one"]), (12, 1, ts(2), ["NEW", "nobody"]),
                                   (13, 4, ts(1), ["one"]), (14, 2, ts(1), None), (15, 5, ts(1), ["one"])],
                                  "status_id bigint, user_id bigint, created_at timestamp, mentions array<string>")
    edges = spark.createDataFrame([(1, 2), (1, 2), (3, 1)], "src_id bigint, dst_id bigint")
    assert rows(mentions.mention_network(posts, accounts, profiles, edges)) == [
        (1, 2, 1, ts(1), True, False), (1, 3, 2, ts(3), False, True)]


def test_trends_fill_days_without_matches(spark):
    first = date(2025, 2, 26)
    per_day = {0: [1, 1, 2], 1: [3], 9: [1]}
    matches = spark.createDataFrame([("k", u, first + timedelta(d)) for d, users in per_day.items() for u in users]
                                    + [("other", 1, first)], "keyword string, user_id bigint, day date")
    found = rows(trends.keyword_trends(matches).where("keyword = 'k'"))
    posts = [len(per_day.get(d, [])) for d in range(10)]
    assert found == [("k", first + timedelta(d), posts[d], len(set(per_day.get(d, []))),
                      None if d == 0 else pytest.approx(sum(posts[max(0, d - 7):d]) / min(d, 7))) for d in range(10)]
    assert rows(trends.keyword_trends(matches.where("keyword = 'other'"))) == [("other", first, 1, 1, None)]


def test_topics_rank_shared_rare_words(spark):
    """Everybody writes ``the``; friends 1 and 2 share two rare words, which tie. Texts are made up."""
    posts = spark.createDataFrame([(1, "the zebra, the Apple"), (1, "zebra"), (2, "the apple zebra solo"), (3, "the"), (4, "the zeal"), (5, "...")],
                                  "user_id bigint, text string")
    profiles = spark.createDataFrame([(i, False) for i in range(1, 6)], "user_id bigint, is_protected boolean")
    friends = spark.createDataFrame([(0, 1), (0, 2), (0, 3), (9, 3)], "seed_id bigint, friend_id bigint")
    rare, common = round(2 * np.log(5 / 2), 6), round(3 * np.log(5 / 4), 6)
    found = topics.friend_topics(friends, posts, profiles)
    assert rows(found) == [(0, "apple", 2, rare, 1), (0, "the", 3, common, 3), (0, "zebra", 2, rare, 2)]
    assert found.where(F.col("rank") > 20).isEmpty()
    everybody = topics.friend_topics(friends, posts.where("user_id < 5"), profiles.where("user_id < 5"), limit=3)
    assert (0, "the", 3, 0.0, 3) in rows(everybody)
