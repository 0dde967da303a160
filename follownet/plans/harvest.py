"""Keyword harvest jobs: matches, newest-k per keyword, resume positions, exports.

A harvest takes, for every keyword, the newest ``limit`` eligible matching
posts (optionally below a saved position), turns them into seven-field
records, appends them as quoted lines to one output per keyword, and saves
the next resume position per keyword: the smallest harvested id minus one.
Every saved position that did not advance is kept, also those of keywords that
are not searched in this run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.functions.text import escape_text as escape_expr
from follownet.functions.text import flatten_text as flatten_expr
from follownet.operators import search
from follownet.operators.search import DEFAULT_SEARCH_LIMIT
from follownet.session import fresh_dir
from follownet.sinks import text as text_sink
from follownet.sources import CrawlTables


def _matches(t: CrawlTables) -> DataFrame:
    """(keyword, status_id, user_id, fetched_at) of every eligible match, from raw fetches."""
    return search.search_fetches(search.keyword_terms(t.search_terms), t.raw_posts, t.stored_profiles)


def search_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """(keyword, status_id, user_id): every eligible match, no limit."""
    return _matches(CrawlTables(spark, base_dir)).select("keyword", "status_id", "user_id")


def newest_matches(spark: SparkSession, base_dir: str, limit: int = DEFAULT_SEARCH_LIMIT,
                   max_id: int | None = None) -> DataFrame:
    """(keyword, status_id, rank): newest ``limit`` matches per keyword."""
    m = search.newest_matches(_matches(CrawlTables(spark, base_dir)), limit, max_id=max_id)
    return m.select("keyword", "status_id", "rank")


def search_checkpoint(spark: SparkSession, base_dir: str,
                      limit: int = DEFAULT_SEARCH_LIMIT) -> DataFrame:
    """(keyword, oldest_id, max_id, n) of a first harvest of ``limit`` per keyword."""
    return search.search_checkpoint(
        search.newest_matches(_matches(CrawlTables(spark, base_dir)), limit))


def search_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seven-field records of every eligible match, no limit.

    The matches are stored first (under ``out_dir`` or a fresh work folder),
    so their true size decides whether they are broadcast into the scan that
    reads the matched fetches' text.
    """
    t = CrawlTables(spark, base_dir)
    path = out_dir or fresh_dir(spark, "search_matches")
    _matches(t).write.mode("overwrite").parquet(path)
    return search.fetch_records(spark.read.parquet(path), t.raw_posts, t.stored_profiles)


def keyword_author_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """(keyword, authors, posts): estimated distinct authors, exact matches."""
    return search.keyword_author_reach(_matches(CrawlTables(spark, base_dir)))


def escape_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """(status_id, text, source) of current posts cleaned for quoted export."""
    t = CrawlTables(spark, base_dir)
    return t.posts.select("status_id", escape_expr(F.col("text")).alias("text"),
                          escape_expr(F.col("source")).alias("source"))


def flatten_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """(status_id, text) of current posts cleaned for line output."""
    t = CrawlTables(spark, base_dir)
    return t.posts.select("status_id", flatten_expr(F.col("text")).alias("text"))


@dataclass
class HarvestResult:
    """Where a harvest run left its outputs."""

    records: DataFrame      # the harvested seven-field records
    cursors: DataFrame      # (keyword, max_id, saved_at) after the run
    lines_dir: str          # quoted lines, one sub-folder per keyword slug


def harvest(terms: DataFrame, raw_posts: DataFrame, profiles: DataFrame, out_dir: str,
            limit: int = DEFAULT_SEARCH_LIMIT, cursors: DataFrame | None = None) -> HarvestResult:
    """Run one harvest of ``limit`` per keyword and store its outputs.

    ``terms`` are raw search terms (``keyword`` column), ``raw_posts`` the
    raw post fetches, ``cursors`` saved positions (keyword, max_id) from an
    earlier run or none. The harvested matches are stored first under
    ``out_dir/top``: read back, their true (small) size lets Spark broadcast
    them into the scan that reads the matched fetches' text. Records are
    written once as Parquet under ``out_dir/records``; the quoted lines and
    the new positions are derived from that stored copy, so the search runs
    a single time however many outputs are produced.
    """
    spark = raw_posts.sparkSession
    kw = search.keyword_terms(terms)
    bounds = search.cursor_bounds(kw, cursors) if cursors is not None else None
    top = search.newest_matches(search.search_fetches(kw, raw_posts, profiles), limit,
                                bounds=bounds)
    top.write.mode("overwrite").parquet(f"{out_dir}/top")
    records = search.fetch_records(spark.read.parquet(f"{out_dir}/top"), raw_posts, profiles)
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    stored = spark.read.parquet(f"{out_dir}/records")

    lines_dir = f"{out_dir}/lines"
    text_sink.write_search_records(stored, lines_dir)

    advanced = (search.search_checkpoint(stored)
                .select("keyword", "max_id", F.current_timestamp().alias("saved_at")))
    if bounds is not None:
        moved = advanced.select(search.cursor_key(F.col("keyword")).alias("_moved")).distinct()
        kept = (cursors.join(moved, search.cursor_key(F.col("keyword")) == F.col("_moved"), "left_anti")
                .select("keyword", "max_id", F.current_timestamp().alias("saved_at")))
        advanced = advanced.unionByName(kept)
    advanced.write.mode("overwrite").parquet(f"{out_dir}/cursors")
    return HarvestResult(stored, spark.read.parquet(f"{out_dir}/cursors"), lines_dir)


def keyword_harvest(spark: SparkSession, base_dir: str, limit: int = DEFAULT_SEARCH_LIMIT,
                    out_dir: str | None = None) -> DataFrame:
    """First harvest of every keyword; returns its records."""
    t = CrawlTables(spark, base_dir)
    out = out_dir or fresh_dir(spark, "keyword_harvest")
    return harvest(t.search_terms, t.raw_posts, t.stored_profiles, out, limit).records


def keyword_harvest_resume(spark: SparkSession, base_dir: str, limit: int = DEFAULT_SEARCH_LIMIT,
                           out_dir: str | None = None) -> DataFrame:
    """Harvest continuing from the saved positions in ``search_cursors``."""
    t = CrawlTables(spark, base_dir)
    out = out_dir or fresh_dir(spark, "keyword_harvest_resume")
    return harvest(t.search_terms, t.raw_posts, t.stored_profiles, out, limit,
                   cursors=t.search_cursors).records


def write_search_records(spark: SparkSession, base_dir: str, limit: int = DEFAULT_SEARCH_LIMIT,
                         out_dir: str | None = None) -> DataFrame:
    """(slug, line): the quoted lines of a first harvest, as read back."""
    t = CrawlTables(spark, base_dir)
    out = out_dir or fresh_dir(spark, "write_search_records")
    result = harvest(t.search_terms, t.raw_posts, t.stored_profiles, out, limit)
    return text_sink.read_search_lines(spark, result.lines_dir)
