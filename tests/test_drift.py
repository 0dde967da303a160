"""Follower drift across snapshots, on snapshots built here.

Ids, counts and times are made up for the test. Account 1 crosses the
threshold upward, 2 downward, 3 crosses and comes back, 4 sits exactly on
the threshold, and 5 has one snapshot stored twice (copies count once).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from follownet.operators.drift import follower_drift
from tests.conftest import rows

T0 = datetime(2025, 3, 1)


def test_follower_drift_states(spark):
    snaps = [(1, 900, 0), (1, 1200, 5), (1, 1001, 9),
             (2, 5000, 0), (2, 1000, 3),
             (3, 10, 0), (3, 2000, 1), (3, 20, 2),
             (4, 1000, 0), (4, 1000, 1),
             (5, 7, 0), (5, 7, 0)]
    df = spark.createDataFrame(
        [(u, n, T0 + timedelta(days=d)) for u, n, d in snaps],
        "user_id bigint, followers_count int, fetched_at timestamp")
    assert rows(follower_drift(df)) == [
        (1, 3, 900, 1001, 101, 900, 1200, "became_celebrity"),
        (2, 2, 5000, 1000, -4000, 1000, 5000, "left_celebrity"),
        (3, 3, 10, 20, 10, 10, 2000, "crossed_and_returned"),
        (4, 2, 1000, 1000, 0, 1000, 1000, "steady"),
        (5, 1, 7, 7, 0, 7, 7, "steady"),
    ]
    assert rows(follower_drift(df, max_followers=2000))[2][-1] == "steady"
