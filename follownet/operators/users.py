"""Profile lookups by id or name, key-list parsing, and profile search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from follownet.functions.keys import id_from_token, key_tokens
from follownet.functions.text import handle_key, trim_ws
from follownet.session import stored

# Profiles kept per search query (49 pages of 20).
DEFAULT_USER_SEARCH_LIMIT = 980

KIND_IDS = "ids"


def explode_keys(batches: DataFrame) -> DataFrame:
    """(batch_id, kind, token, key_id): one row per distinct key token of a batch.

    Tokens are split on commas, trimmed, and empty ones dropped; case is
    kept. For batches of kind ``ids`` key_id is the token as a BIGINT, null
    when the token is not a well-formed id; for name batches it is null.
    """
    tokens = (batches.select("batch_id", "kind", F.explode(key_tokens(F.col("keys"))).alias("token"))
              .distinct())
    key_id = F.when(F.col("kind") == KIND_IDS, id_from_token(F.col("token")))
    return tokens.select("batch_id", "kind", "token", key_id.alias("key_id"))


def validate_keys(keys: DataFrame) -> DataFrame:
    """Adds ``valid``: name tokens are valid, id tokens when they parse."""
    valid = (F.col("kind") != KIND_IDS) | F.col("key_id").isNotNull()
    return keys.withColumn("valid", valid)


def lookup_by_id(keys: DataFrame, profiles: DataFrame) -> DataFrame:
    """(batch_id, user_id, ...profile) for well-formed id tokens with a profile.

    Tokens naming the same id (``7``, ``+7``, ``007``) collapse to one row.
    """
    ids = (keys.where((F.col("kind") == KIND_IDS) & F.col("key_id").isNotNull())
           .select("batch_id", F.col("key_id").alias("user_id")).distinct())
    return ids.join(profiles, "user_id")


def lookup_by_name(keys: DataFrame, profiles: DataFrame) -> DataFrame:
    """(batch_id, user_id, ...profile) for name tokens matching a current name.

    Names match ignoring case; names differing only in case collapse, and
    names a profile carried in older snapshots do not match.
    """
    names = (keys.where(F.col("kind") != KIND_IDS)
             .select("batch_id", handle_key(F.col("token")).alias("_name_key")).distinct())
    prof = profiles.withColumn("_name_key", handle_key(F.col("screen_name")))
    return (names.join(prof, "_name_key").drop("_name_key")
            .dropDuplicates(["batch_id", "user_id"]))


# Longest n-gram used to find candidate profiles for a query.
_GRAM = 3


def _profile_text(profiles: DataFrame) -> DataFrame:
    return profiles.select("user_id", "followers_count",
                           F.lower("screen_name").alias("_sn"), F.lower("name").alias("_nm"),
                           F.lower("description").alias("_ds"))


def _hit() -> Column:
    return (F.coalesce(F.contains("_sn", "_needle"), F.lit(False))
            | F.coalesce(F.contains("_nm", "_needle"), F.lit(False))
            | F.coalesce(F.contains("_ds", "_needle"), F.lit(False)))


def _words(text_: Column) -> Column:
    """Distinct parts of a text between white space."""
    return F.array_distinct(F.split(text_, r"\s+"))


def _match_by_grams(q: DataFrame, p: DataFrame) -> DataFrame:
    """Candidate pairs by equi-join on the needle's rarest n-gram, then verified.

    A profile that contains a needle has, for each word of the needle, a word
    that contains it, so n-grams are taken within words. A needle word of
    length L is indexed by its grams of length k = min(L, ``_GRAM``). Profile
    words are exploded only into the gram lengths some needle uses, and only
    grams that occur in some needle are kept (a semi join in the scan stage).
    Grams are joined by their 64-bit hash, which is cheaper to look up than a
    text. What is left of the profiles is stored, because it is needed twice:
    to count how often each gram is used, and to join each needle on its least
    frequent one, which keeps the candidate pairs of common prefixes such as
    "the" away. A gram absent from all profiles is picked first and yields no
    candidates. The substring test drops the false candidates.
    """
    parts = (q.select("query", "_needle", F.explode(_words(F.col("_needle"))).alias("_part"))
             .withColumn("_k", F.least(F.length("_part"), F.lit(_GRAM))))
    lengths = sorted(r["_k"] for r in parts.select("_k").distinct().collect())
    needle_grams = parts.select("query", "_needle", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("_part") - F.col("_k") + 1),
        lambda i: F.xxhash64(F.substring(F.col("_part"), i, F.col("_k"))))).alias("_gram"))
    grams_at_start = F.array(*[F.xxhash64(F.substring("_word", F.col("_start"), F.lit(k))) for k in lengths])
    profile_grams = stored(
        p.select("user_id", F.explode(_words(F.concat_ws(" ", "_sn", "_nm", "_ds"))).alias("_word"))
        .select("user_id", "_word", F.explode(F.sequence(F.lit(1), F.length("_word"))).alias("_start"))
        .select("user_id", F.explode(grams_at_start.cast("array<bigint>")).alias("_gram"))
        .join(needle_grams.select("_gram").distinct(), "_gram", "left_semi"), "profile_grams")
    freq = profile_grams.groupBy("_gram").agg(F.count(F.lit(1)).alias("_n"))
    pick = stored(needle_grams.join(freq, "_gram", "left").groupBy("query", "_needle")
                  .agg(F.min_by("_gram", F.struct(F.coalesce("_n", F.lit(0)), F.col("_gram"))).alias("_gram")),
                  "rarest_grams")
    candidates = profile_grams.join(pick, "_gram").select("query", "_needle", "user_id").distinct()
    return candidates.join(p, "user_id").where(_hit())


def search_users(queries: DataFrame, profiles: DataFrame,
                 limit: int = DEFAULT_USER_SEARCH_LIMIT) -> DataFrame:
    """(query, user_id, rank): profiles matching each query, most-followed first.

    A profile matches when the trimmed query is a case-insensitive substring
    of its screen_name, name or description (nulls never match); empty
    queries match nothing. Rank orders by followers_count descending, then
    user_id. Candidates come from an n-gram equi-join (``_match_by_grams``),
    however many queries there are. The top ``limit`` per query is cut
    per map task before the shuffle.
    """
    q = (queries.select("query").distinct()
         .withColumn("_needle", F.lower(trim_ws(F.col("query"))))
         .where(F.col("_needle") != F.lit("")))
    p = _profile_text(profiles)
    matched = _match_by_grams(q, p)
    w = Window.partitionBy("query").orderBy(F.col("followers_count").desc(), F.col("user_id").asc())
    return (matched.select("query", "user_id", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= F.lit(limit)))
