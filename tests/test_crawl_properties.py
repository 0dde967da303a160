"""The two-hop crawl equals a brute-force crawl on random small graphs.

Hypothesis builds made-up graphs with odd rows: accounts without a profile,
repeated and self edges, celebrities at and above the threshold, protected
accounts, accounts without a status, and fan-outs from uncapped to 3. The
same graph is crawled by ``EgoNetwork`` and by plain Python following the
crawl's definitions, and the hop-2 edges, friends and universes must agree.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from follownet import schemas
from follownet.operators import seeds
from follownet.operators.graph import EgoNetwork
from follownet.sources import crawl_profiles, edge_list
from tests.conftest import T0, rows, ts

MAX_FOLLOWERS = 1000
N = 9

profiles_st = st.lists(
    st.tuples(st.booleans(),                                # has a profile
              st.sampled_from([3, 1000, 1001, 5000]),        # followers
              st.booleans(),                                # protected
              st.booleans()),                               # shows a status
    min_size=N, max_size=N)
edges_st = st.lists(st.tuples(st.integers(1, N), st.integers(1, N), st.integers(0, 6)),
                    max_size=40)
requests_st = st.lists(st.integers(1, N + 1), min_size=1, max_size=4)


def brute_force(profiles, edges, requested, fanout):
    prof = {uid: p for uid, p in enumerate(profiles, start=1) if p[0]}
    first = {}
    for src, dst, pos in edges:
        if src != dst:
            first[(src, dst)] = min(pos, first.get((src, dst), pos))
    out = {}
    for (src, dst), pos in sorted(first.items(), key=lambda kv: (kv[1], kv[0][1])):
        out.setdefault(src, []).append(dst)
    accepted = {u for u in requested if u in prof and prof[u][3]}
    hop2_edges, friends, universe = set(), set(), set()
    for s in accepted:
        hop1 = [d for d in out.get(s, []) if d in prof and prof[d][1] <= MAX_FOLLOWERS]
        mutual = [d for d in hop1 if s in out.get(d, [])]
        friends |= {(s, d) for d in mutual}
        universe |= {(s, s)} | {(s, d) for d in hop1}
        for f in mutual:
            if prof[f][2]:
                continue
            listed = out.get(f, [])
            taken = listed[:fanout] if fanout > 0 else listed
            for d in taken:
                if d in prof and prof[d][3]:
                    hop2_edges.add((s, f, d))
                    universe.add((s, d))
    return sorted(hop2_edges), sorted(friends), sorted(universe)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(profiles=profiles_st, edges=edges_st, requested=requests_st,
       fanout=st.sampled_from([0, 1, 2, 3]))
def test_crawl_equals_brute_force(spark, profiles, edges, requested, fanout):
    accounts = [(uid, f"u{uid}", None, None, None, followers, 0, 0, protected, T0,
                 {"status_id": uid, "text": "hi", "created_at": T0} if status else None, ts(1))
                for uid, (present, followers, protected, status) in enumerate(profiles, start=1)
                if present]
    acc = spark.createDataFrame(accounts, schemas.ACCOUNTS)
    fe = spark.createDataFrame([(s, d, p, ts(2)) for s, d, p in edges], schemas.FOLLOW_EDGES)
    req = spark.createDataFrame([(f"u{u}", T0) for u in requested], schemas.SEED_REQUESTS)
    prof = crawl_profiles(acc)
    net = EgoNetwork(seeds.accepted_seeds(req, prof), prof, edge_list(fe),
                     max_followers=MAX_FOLLOWERS, fanout=fanout)

    hop2, friends, universe = brute_force(profiles, edges, requested, fanout)
    assert rows(net.hop2) == hop2
    assert rows(net.friends, "seed_id", "friend_id") == friends
    assert rows(net.universe) == universe
    hop1 = set(rows(net.hop1, "seed_id", "user_id"))
    assert set(friends) <= hop1
    if fanout > 0:
        per_friend = {}
        for s, f, _ in hop2:
            per_friend[(s, f)] = per_friend.get((s, f), 0) + 1
        assert all(n <= fanout for n in per_friend.values())
