"""Keyword search over posts, per keyword top-k, resume positions, records.

Matching: keyword and text are lower-cased (Unicode, no accent folding) and
split into word tokens (``follownet.functions.text.TOKEN_PATTERN``); a post
matches a keyword when every keyword token occurs among the post's tokens. A
keyword without tokens matches nothing. A post is eligible when its author has
a current profile that is not protected.

The match is an equi-join on the token: each post's distinct tokens are
exploded in the scan stage and joined to the small keyword-token table, which
Spark broadcasts when its size estimate is under the broadcast threshold.
Only matching (keyword, post, token) rows leave the stage; they are counted
per (keyword, post) with a partial aggregate. No keyword is ever compared
with every post in a nested loop.

Over raw post fetches (``search_fetches``, ``fetch_records``) the match runs
on every fetch inside the scan stage, and a match counts only when it comes
from the post's newest fetch, found from a narrow (status_id, fetched_at)
aggregate. Post text is never shuffled; only matched rows and fetch keys
are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from follownet.functions.text import escape_text, trim_ws, word_tokens
from follownet.operators.timelines import readable_authors

# Matches kept per keyword and harvest run (five requests of 100).
DEFAULT_SEARCH_LIMIT = 500


def keyword_terms(search_terms: DataFrame) -> DataFrame:
    """(keyword, tokens, n_tokens): distinct keywords as stored, with tokens."""
    kw = search_terms.select("keyword").distinct()
    return (kw.select("keyword", word_tokens(F.col("keyword")).alias("tokens"))
            .select("keyword", "tokens", F.size("tokens").alias("n_tokens")))


def _token_hits(terms: DataFrame, rows: DataFrame, keys: list[str], copies: bool) -> DataFrame:
    """(keyword, *keys) of rows whose tokens include every token of the keyword.

    ``rows`` has ``keys`` and ``text``. When rows may repeat (``copies``),
    distinct tokens are counted, so two copies of one fetch count once.
    """
    kt = (terms.where(F.col("n_tokens") > 0)
          .select("keyword", "n_tokens", F.explode("tokens").alias("token")))
    pt = rows.select(*keys, F.explode(word_tokens(F.col("text"))).alias("token"))
    hit_count = F.count_distinct("token") if copies else F.count(F.lit(1))
    return (pt.join(kt, "token")
            .groupBy("keyword", "n_tokens", *keys)
            .agg(hit_count.alias("_hits"))
            .where(F.col("_hits") == F.col("n_tokens"))
            .select("keyword", *keys))


def search_statuses(terms: DataFrame, posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """(keyword, status_id, user_id) for every eligible post matching a keyword.

    ``terms`` comes from ``keyword_terms``; ``posts`` is the clean post table
    (one row per status_id), so a token is counted once per post.
    """
    hits = _token_hits(terms, posts, ["status_id", "user_id"], copies=False)
    return (hits.join(readable_authors(profiles), "user_id", "left_semi")
            .select("keyword", "status_id", "user_id"))


def newest_fetches(raw_posts: DataFrame) -> DataFrame:
    """(status_id, fetched_at) of each post's newest fetch: a narrow aggregate."""
    return raw_posts.groupBy("status_id").agg(F.max("fetched_at").alias("fetched_at"))


def search_fetches(terms: DataFrame, raw_posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """(keyword, status_id, user_id, fetched_at): ``search_statuses`` over raw fetches.

    Equal to ``search_statuses`` over the clean post table: a post matches
    by the text of its newest fetch, and user_id is that fetch's author.
    Every fetch is tokenized and matched in the scan stage; matches of older
    fetches are dropped by joining on the newest fetch time per post (on
    status_id alone, so the aggregate's partitioning serves the join).
    """
    rows = raw_posts.select("status_id", F.col("author.id").alias("user_id"), "fetched_at", "text")
    hits = _token_hits(terms, rows, ["status_id", "user_id", "fetched_at"], copies=True)
    newest = newest_fetches(raw_posts).withColumnRenamed("fetched_at", "_newest")
    current = (hits.join(newest, "status_id")
               .where(F.col("fetched_at") == F.col("_newest")).drop("_newest"))
    return (current.join(readable_authors(profiles), "user_id", "left_semi")
            .select("keyword", "status_id", "user_id", "fetched_at"))


def cursor_key(keyword: Column) -> Column:
    """What a keyword and a saved position must share: the keyword trimmed, in lower case."""
    return F.lower(trim_ws(keyword))


def cursor_bounds(terms: DataFrame, cursors: DataFrame) -> DataFrame:
    """(keyword, max_id): the smallest saved bound applying to each keyword.

    A saved cursor applies to a keyword when both, trimmed and lower-cased,
    are equal; keywords without a cursor get no row.
    """
    c = (cursors.select(cursor_key(F.col("keyword")).alias("_k"), "max_id")
         .groupBy("_k").agg(F.min("max_id").alias("max_id")))
    k = terms.select("keyword", cursor_key(F.col("keyword")).alias("_k"))
    return k.join(c, "_k").select("keyword", "max_id")


def newest_matches(matches: DataFrame, limit: int = DEFAULT_SEARCH_LIMIT,
                   max_id: int | None = None, bounds: DataFrame | None = None) -> DataFrame:
    """Newest ``limit`` matches per keyword, optionally at or below a bound.

    ``max_id`` bounds every keyword; ``bounds`` (keyword, max_id) bounds the
    keywords it lists and leaves the others unbounded. Adds ``rank`` (1 =
    newest). A keyword is a naturally hot key; the limit is applied per map
    task before the shuffle, so each task ships at most ``limit`` rows of it.
    """
    m = matches
    if max_id is not None:
        m = m.where(F.col("status_id") <= F.lit(max_id))
    if bounds is not None:
        m = (m.join(bounds.select("keyword", F.col("max_id").alias("_bound")), "keyword", "left")
             .where(F.col("_bound").isNull() | (F.col("status_id") <= F.col("_bound")))
             .drop("_bound"))
    w = Window.partitionBy("keyword").orderBy(F.col("status_id").desc())
    return m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(limit))


def search_checkpoint(harvest: DataFrame) -> DataFrame:
    """(keyword, oldest_id, max_id, n): where the next, older harvest resumes.

    ``max_id = oldest_id - 1``. Keywords with no harvested post get no row.
    """
    return (harvest.groupBy("keyword")
            .agg(F.min("status_id").alias("oldest_id"), F.count(F.lit(1)).alias("n"))
            .select("keyword", "oldest_id", (F.col("oldest_id") - 1).alias("max_id"),
                    F.col("n").cast("bigint").alias("n")))


def search_records(matches: DataFrame, posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """The seven-field search record for each (keyword, status_id) match.

    Columns: keyword, status_id, screen_name (the author's current one),
    text and source cleaned for quoted export, retweet_count, mention_count.
    Keyword and screen name are not cleaned.
    """
    p = posts.select("status_id", "text", "source", "retweet_count", "mention_count")
    names = profiles.select("user_id", "screen_name")
    return (matches.select("keyword", "status_id", "user_id")
            .join(p, "status_id").join(names, "user_id")
            .select("keyword", "status_id", "screen_name",
                    escape_text(F.col("text")).alias("text"), "retweet_count",
                    escape_text(F.col("source")).alias("source"), "mention_count"))


def fetch_records(matches: DataFrame, raw_posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """``search_records`` for matches from ``search_fetches``, reading the raw fetches.

    Only the matched fetches (status_id, fetched_at) are read from the raw
    post rows, one copy each; store small match sets first so that Spark
    broadcasts them into the post scan.
    """
    keys = matches.select("status_id", "fetched_at").distinct()
    fetched = (raw_posts.join(keys, ["status_id", "fetched_at"], "left_semi")
               .dropDuplicates(["status_id"])
               .select("status_id", "text", "source", "retweet_count",
                       F.coalesce(F.size("mentions"), F.lit(0)).cast("int").alias("mention_count")))
    return search_records(matches, fetched, profiles)


def keyword_author_reach(matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(keyword, authors, posts): estimated distinct authors, exact post count.

    ``authors`` is a HyperLogLog estimate (relative standard deviation
    ``rsd``); each map task sends one sketch per keyword instead of every
    author id.
    """
    return (matches.groupBy("keyword")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("authors"),
                 F.count(F.lit(1)).cast("bigint").alias("posts")))
