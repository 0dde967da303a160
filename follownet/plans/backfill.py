"""Backfill every keyword's harvest until it is exhausted, resumably.

A round takes, per keyword, the next ``limit`` eligible matches below the
previous round's oldest one; a keyword stops after an empty round. The
result assigns every match to exactly one round: round r holds ranks
``limit*(r-1)+1 .. limit*r`` by descending status_id.

The matches are ranked and stored with their round. Rounds are then written in
groups, each committed with its resume positions before the next begins. Groups
double in size, so a keyword with very many rounds takes few jobs, and progress is
saved early and often. A keyword is a naturally hot key; ``ranked_within`` numbers
its matches across many tasks.

Every start compares the matches with those ranked before. What is new, such as
the matches of an added keyword or of posts that arrived late, is ranked by itself
and follows as further rounds of its keyword. The state of each such addition is
what makes the job restartable:

* ``added=N/ranks``: (keyword, status_id, round) of the N-th addition;
* ``added=N/rounds/until=R``: the matches of the group of rounds that ends with R;
* ``added=N/cursors/until=R``: per keyword and round of the group, the next bound
  ``max_id`` and the round's size ``n``. Written last, it commits the group.

A restarted run continues after the last committed group. A group that stopped
halfway is redone and overwrites its own folders, so no match is lost or
written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import search
from follownet.operators.ranking import ranked_within
from follownet.operators.search import DEFAULT_SEARCH_LIMIT
from follownet.session import fresh_dir, stored
from follownet.sinks.paths import committed_folders, exists
from follownet.sources import CrawlTables


RANKS = "keyword string, status_id bigint, round int"


def _add_new_matches(matches: DataFrame, out_dir: str, limit: int) -> int:
    """Rank and store the matches that no earlier start has seen; returns the number of additions so far."""
    spark = matches.sparkSession
    n = 0
    while exists(spark, f"{out_dir}/added={n}/ranks/_SUCCESS"):
        n += 1
    new = matches.select("keyword", "status_id")
    if n:
        known = spark.read.schema(RANKS).parquet(*[f"{out_dir}/added={i}/ranks" for i in range(n)])
        new = stored(new.join(known, ["keyword", "status_id"], "left_anti"), "new_matches")
        if new.isEmpty():
            return n
        last = known.groupBy("keyword").agg(F.max("round").alias("_last"))
    ranked = ranked_within(new, "keyword", [F.col("status_id").desc()], "_rank")
    ranked = ranked.join(last, "keyword", "left") if n else ranked.withColumn("_last", F.lit(0))
    round_number = F.coalesce("_last", F.lit(0)) + F.ceil(F.col("_rank") / F.lit(limit))
    (ranked.select("keyword", "status_id", round_number.cast("int").alias("round"))
     .write.mode("overwrite").parquet(f"{out_dir}/added={n}/ranks"))
    return n + 1


def backfill(matches: DataFrame, out_dir: str, limit: int = DEFAULT_SEARCH_LIMIT,
             first_pass_rounds: int = 8, max_passes: int | None = None) -> DataFrame:
    """Assign every match (keyword, status_id) to its harvest round; resumable.

    The first group has ``first_pass_rounds`` rounds and each later one twice
    as many. ``max_passes`` stops the run after that many groups (the saved
    state stays valid); call again with the same ``out_dir`` to continue, also
    with further matches. Returns (keyword, status_id, round) of every committed round.
    """
    spark = matches.sparkSession
    groups = []
    passes_run = 0
    for n in range(_add_new_matches(matches, out_dir, limit)):
        folder = f"{out_dir}/added={n}"
        ranks = spark.read.schema(RANKS).parquet(f"{folder}/ranks")
        last_round = ranks.agg(F.max("round")).first()[0] or 0
        done = sorted(int(r) for r in committed_folders(spark, f"{folder}/cursors", "until="))
        while (done[-1] if done else 0) < last_round and (max_passes is None or passes_run < max_passes):
            after = done[-1] if done else 0
            until = after + first_pass_rounds * 2 ** len(done)
            group = f"{folder}/rounds/until={until}"
            ranks.where((F.col("round") > after) & (F.col("round") <= until)).write.mode("overwrite").parquet(group)
            (spark.read.schema(RANKS).parquet(group).groupBy("keyword", "round")
             .agg((F.min("status_id") - 1).alias("max_id"), F.count(F.lit(1)).alias("n"))
             .write.mode("overwrite").parquet(f"{folder}/cursors/until={until}"))
            done.append(until)
            passes_run += 1
        groups += [f"{folder}/rounds/until={until}" for until in done]
    return spark.read.schema(RANKS).parquet(*groups) if groups else spark.createDataFrame([], RANKS)


def keyword_backfill_until_exhausted(spark: SparkSession, base_dir: str,
                                     limit: int = DEFAULT_SEARCH_LIMIT,
                                     out_dir: str | None = None) -> DataFrame:
    """(keyword, status_id, round) of every eligible match over all rounds."""
    t = CrawlTables(spark, base_dir)
    matches = search.search_fetches(search.keyword_terms(t.search_terms), t.raw_posts, t.stored_profiles)
    return backfill(matches, out_dir or fresh_dir(spark, "keyword_backfill"), limit)
