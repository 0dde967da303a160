"""Shared fixtures: one local session, the table folders, and small built tables."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from follownet import schemas
from follownet.session import local_session, work_dir


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8)
    work_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


T0 = datetime(2025, 1, 1, 12, 0, 0)


def ts(minutes: int) -> datetime:
    return T0 + timedelta(minutes=minutes)


def _status(text):
    return None if text is None else {"status_id": 1, "text": text, "created_at": T0}


# A hand-traced graph of twelve accounts. Names, counts and texts are made up
# for the test. Columns: id, name, followers, protected, has status, follows.
HAND_USERS = [
    (1, "ann", 50, False, True, [2, 3, 4, 5, 6, 10]),
    (2, "bob", 1000, False, True, [3, 8, 9, 1]),
    (3, "cat", 1001, False, True, [1, 12]),
    (4, "dan", 10, True, False, [12, 1]),
    (5, "eve", 10, False, True, [12]),
    (6, "fay", 10, False, False, [8, 4, 1]),
    (7, "gus", 10, False, True, [1]),
    (8, "hal", 10, False, False, []),
    (9, "ivy", 10, False, True, []),
    (10, "jon", 10, False, True, [1, 11]),
    (11, "kim", 10, False, True, [12]),
    (12, "lee", 10, False, True, []),
]

# Posts of the hand graph, made up for the test: id, author, text, mentions.
HAND_POSTS = [
    (101, 1, "Spark meetup today", None),
    (102, 1, 'say "spark"\nnow\tplease', None),
    (103, 1, "sparkle", None),
    (104, 2, "#spark rocks @ann @cat", ["ann", "cat"]),
    (105, 4, "spark in private", None),
    (106, 12, "meetup about SPARK", None),
    (107, 5, "a\rb", []),
]


def hand_tables(spark):
    """Raw tables of the hand graph, with odd rows mixed in.

    Odd rows: an older snapshot of ann with another count and no status, an
    exact repeat of bob's snapshot, an older snapshot of cat under a former
    name, a followee list fetched twice with overlapping pages (bob -> 3 again
    at a later position), a self-follow, and a post fetched twice (the later
    fetch shows fewer reposts and must lose).
    """
    accounts = []
    for uid, name, followers, protected, has_status, _ in HAND_USERS:
        row = (uid, name, None, None, None, followers, 0, 0, protected, T0,
               _status("hi") if has_status else None, ts(10))
        accounts.append(row)
    accounts.append((1, "ann", None, None, None, 5000, 0, 0, False, T0, None, ts(1)))
    accounts.append(accounts[1])
    accounts.append((3, "oldcat", None, None, None, 10, 0, 0, False, T0, _status("x"), ts(2)))
    edges = []
    for uid, _, _, _, _, follows in HAND_USERS:
        for pos, dst in enumerate(follows):
            edges.append((uid, dst, pos, ts(5)))
    edges.append((2, 3, 7, ts(6)))
    edges.append((9, 9, 0, ts(6)))
    posts = []
    for sid, uid, text, mentions in HAND_POSTS:
        name = next(u[1] for u in HAND_USERS if u[0] == uid)
        posts.append((sid, {"id": uid, "screen_name": name}, text, "web", 0, mentions, None,
                      "en", ts(sid), ts(200)))
    posts.append((104, {"id": 2, "screen_name": "bob"}, "#spark rocks @ann @cat", "web", 9,
                  ["ann", "cat"], None, "en", ts(104), ts(100)))
    return {
        "accounts": spark.createDataFrame(accounts, schemas.ACCOUNTS),
        "follow_edges": spark.createDataFrame(edges, schemas.FOLLOW_EDGES),
        "posts": spark.createDataFrame(posts, schemas.POSTS),
        "seed_requests": spark.createDataFrame([("ann", T0)], schemas.SEED_REQUESTS),
        "lookup_batches": spark.createDataFrame(
            [(1, "ids", "1,2,", T0), (2, "names", " ANN, nobody ,bob,bob", T0),
             (3, "ids", "7, +7, 007, x7, 99999999999999999999", T0)], schemas.LOOKUP_BATCHES),
        "search_terms": spark.createDataFrame(
            [("spark", T0), ("spark meetup", T0), ("???", T0), ("", T0)], schemas.SEARCH_TERMS),
        "search_cursors": spark.createDataFrame([(" SPARK ", 103, T0)], schemas.SEARCH_CURSORS),
        "user_queries": spark.createDataFrame([("  AN ", T0), ("", T0)], schemas.USER_QUERIES),
    }


@pytest.fixture(scope="session")
def hand_dir(spark, tmp_path_factory) -> str:
    """The hand graph written as a table folder the jobs can read."""
    base = str(tmp_path_factory.mktemp("hand"))
    for name, df in hand_tables(spark).items():
        df.write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    return base


def rows(df, *cols):
    """Sorted tuples of the given columns (all columns when none are named)."""
    cols = cols or tuple(df.columns)
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
