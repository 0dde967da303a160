"""Line-oriented text exports of the crawl and the harvest.

Lines are built with ``format_string`` and written with the text writer; the
CSV writer would double backslashes, trim spaces and print null as an empty
string, none of which these formats want. Null fields print as ``null``.
Writers append by default, as a rerun of a crawl adds its lines to earlier
ones; pass ``mode="overwrite"`` to replace a folder instead. Readers split
on line feeds only, because cleaned text may still carry carriage returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.functions.payloads import status_payload, user_payload
from follownet.functions.text import flatten_text, null_as_text

SEARCH_FIELDS = ["keyword", "status_id", "screen_name", "text", "retweet_count", "source",
                 "mention_count"]


def keyword_slug(col):
    """Output name of a keyword: each space replaced by an underscore."""
    return F.replace(col, F.lit(" "), F.lit("_"))


def search_line(df: DataFrame):
    """The seven record fields, each in double quotes, joined by commas."""
    fmt = ",".join(['"%s"'] * len(SEARCH_FIELDS))
    return F.format_string(fmt, *[null_as_text(F.col(c)) for c in SEARCH_FIELDS])


def write_search_records(records: DataFrame, out_dir: str, mode: str = "append") -> None:
    """Quoted record lines, one sub-folder per keyword slug (``slug=<slug>``).

    Spark escapes characters that cannot appear in a folder name and
    restores them on read, so any keyword gives a valid, distinct folder.
    """
    (records.select(search_line(records).alias("value"),
                    keyword_slug(F.col("keyword")).alias("slug"))
     .write.mode(mode).partitionBy("slug").text(out_dir))


def read_search_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """(slug, line) read back from ``write_search_records`` output."""
    return (spark.read.schema("value string, slug string").option("lineSep", "\n")
            .text(out_dir).select("slug", F.col("value").alias("line")))


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """(line) of every text file under ``out_dir``, split on line feeds only."""
    return (spark.read.schema("value string").option("lineSep", "\n").text(out_dir)
            .select(F.col("value").alias("line")))


def friend_pair_lines(friends: DataFrame) -> DataFrame:
    """(line): ``seed_id,friend_id`` in decimal, in that direction only."""
    return friends.select(F.format_string("%d,%d", "seed_id", "friend_id").alias("line"))


def write_friend_pairs(friends: DataFrame, out_dir: str, mode: str = "append") -> None:
    """Plain ``seed_id,friend_id`` lines, no header, no quoting."""
    friend_pair_lines(friends).write.mode(mode).text(out_dir)


def adjacency_blocks(adjacency: DataFrame, profiles: DataFrame) -> DataFrame:
    """(seed_id, key_id, block): ``key:`` line then one ``follows:`` line per member.

    Every line carries the ``User{id, screenName}`` payload of the current
    profile (``screenName=null`` without one) and is cleaned for line
    output. An empty set gives a block of its key line alone. A block is one
    row, so a writer never splits it across files.
    """
    names = profiles.select(F.col("user_id").alias("_uid"), F.col("screen_name").alias("_name"))
    members = (adjacency.select("seed_id", "key_id", F.explode("follows").alias("_uid"))
               .join(names, "_uid", "left")
               .select("seed_id", "key_id",
                       flatten_text(F.concat(F.lit("follows:"),
                                             user_payload(F.col("_uid"), F.col("_name"))))
                       .alias("_line"))
               .groupBy("seed_id", "key_id")
               .agg(F.sort_array(F.collect_list("_line")).alias("_members")))
    keys = (adjacency.select("seed_id", "key_id")
            .join(names, F.col("key_id") == F.col("_uid"), "left")
            .select("seed_id", "key_id",
                    flatten_text(F.concat(F.lit("key:"), user_payload(F.col("key_id"), F.col("_name"))))
                    .alias("_key_line")))
    return (keys.join(members, ["seed_id", "key_id"], "left")
            .select("seed_id", "key_id",
                    F.array_join(F.concat(F.array("_key_line"),
                                          F.coalesce("_members", F.array().cast("array<string>"))),
                                 "\n").alias("block")))


def write_blocks(blocks: DataFrame, out_dir: str, mode: str = "append") -> None:
    """Write adjacency blocks as text; each block lands whole in one file."""
    blocks.select(F.col("block").alias("value")).write.mode(mode).text(out_dir)


def status_record_lines(posts: DataFrame) -> DataFrame:
    """(user_id, status_id, line): ``USER_ID,Status{id=..., text=...}`` cleaned.

    The whole line is cleaned for line output; commas in the text are not
    escaped.
    """
    line = flatten_text(F.concat(null_as_text(F.col("user_id")), F.lit(","),
                                 status_payload(F.col("status_id"), F.col("text"))))
    return posts.select("user_id", "status_id", line.alias("line"))


def write_status_records(lines: DataFrame, out_dir: str, mode: str = "append") -> None:
    """Write the ``line`` column of ``status_record_lines`` as text."""
    lines.select(F.col("line").alias("value")).write.mode(mode).text(out_dir)
