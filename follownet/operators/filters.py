"""Profile filters applied by the crawl.

All three take the clean profile table (``current_profiles``) and are plain
``where`` clauses, pushed by Catalyst as close to the scan as the window that
picks the newest snapshot allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accounts with more followers than this are treated as celebrities and are
# not followed further at the first hop; exactly this many still passes.
DEFAULT_MAX_FOLLOWERS = 1000


def drop_celebrities(profiles: DataFrame, max_followers: int = DEFAULT_MAX_FOLLOWERS) -> DataFrame:
    """Keep accounts with at most ``max_followers`` followers."""
    return profiles.where(F.col("followers_count") <= F.lit(max_followers))


def drop_protected(profiles: DataFrame) -> DataFrame:
    """Keep accounts whose current profile is not protected."""
    return profiles.where(~F.col("is_protected"))


def keep_with_status(profiles: DataFrame) -> DataFrame:
    """Keep accounts whose current profile shows a latest status (any text)."""
    return profiles.where(F.col("has_status"))
