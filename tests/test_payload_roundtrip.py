"""JSON payloads parse back to exactly the current row they serialize.

Runs on a real table folder and on the odd copy (nulls, repeated fetches).
The current rows are computed independently in DuckDB.
"""

from __future__ import annotations

import datetime
import json
import os

import pytest

from follownet.plans import lookups
from tests.oracle import duck

CURRENT_POSTS = """
SELECT status_id, author.id AS user_id, text, source, retweet_count, mentions, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) AS rn
      FROM posts) t WHERE rn = 1
"""

CURRENT_PROFILES = """
SELECT user_id, screen_name, name, description, followers_count, is_protected,
       status.text AS latest_status_text
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC) AS rn
      FROM accounts) t WHERE rn = 1
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _instant(value: str) -> datetime.datetime:
    parsed = datetime.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return parsed.astimezone(datetime.timezone.utc).replace(tzinfo=None)


def _expected(folder: str, sql: str) -> dict:
    rel = duck(folder).execute(sql)
    cols = [d[0] for d in rel.description]
    return {r[0]: dict(zip(cols, r)) for r in rel.fetchall()}


def test_status_payloads_round_trip(spark, folder):
    expected = _expected(folder, CURRENT_POSTS)
    got = lookups.status_records_json(spark, folder).collect()
    assert len(got) == len(expected) and got
    for row in got:
        payload = json.loads(row["payload"])
        want = dict(expected[row["status_id"]])
        assert row["user_id"] == want["user_id"]
        created = want.pop("created_at")
        if created.tzinfo is not None:
            created = created.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        assert _instant(payload.pop("created_at")) == created
        assert {k: payload[k] for k in want} == want


def test_user_payloads_round_trip(spark, folder):
    expected = _expected(folder, CURRENT_PROFILES)
    got = lookups.user_records_json(spark, folder).collect()
    assert len(got) == len(expected) and got
    for row in got:
        payload = json.loads(row["payload"])
        assert {k: payload[k] for k in expected[row["user_id"]]} == expected[row["user_id"]]
