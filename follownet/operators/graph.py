"""Follow-graph operators: hops, friends, capped expansion, adjacency, reach.

Every operator takes and returns DataFrames and carries ``seed_id`` through
its joins, so one job crawls any number of seeds and one seed's followers can
never leak into another seed's friends.

Definitions, for an accepted seed ``s`` and ``out(u)``, the accounts ``u``
follows ordered by (list position, id):

* hop1(s): members of out(s) that have a profile with at most
  ``max_followers`` followers;
* friends(s): hop1 members that follow ``s`` back;
* expanded(s): friends whose profile is not protected;
* hop2(f): of the first ``fanout`` members of out(f), those whose profile shows
  a status. The cap comes before the status test, and an id without a
  profile still uses up a slot. ``fanout <= 0`` means no cap;
* universe(s): ``s``, hop1(s) and hop2(f) for every f in expanded(s).

The celebrity filter applies at hop 1 only; hop 2 may contain the seed,
hop-1 accounts, protected accounts or celebrities.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.operators.filters import DEFAULT_MAX_FOLLOWERS
from follownet.operators.ranking import ranked_within
from follownet.session import stored
from follownet.sources.clean import FollowEdges

# Followee ids taken per expanded friend at the second hop.
DEFAULT_FANOUT = 2


def out_edges(seeds: DataFrame, edges: DataFrame | FollowEdges) -> DataFrame:
    """(seed_id, user_id, list_pos): every account each seed follows."""
    return (FollowEdges.of(edges).from_accounts(seeds, "seed_id")
            .select(F.col("src_id").alias("seed_id"), F.col("dst_id").alias("user_id"),
                    "list_pos"))


def following(seeds: DataFrame, edges: DataFrame | FollowEdges, profiles: DataFrame) -> DataFrame:
    """Current profile of every account each seed follows, any follower count.

    Followees without a profile yield no row. Columns: seed_id, user_id,
    screen_name, followers_count, is_protected, latest_status_text, position.
    """
    prof = profiles.select("user_id", "screen_name", "followers_count", "is_protected",
                           "latest_status_text")
    return (out_edges(seeds, edges).join(prof, "user_id")
            .select("seed_id", "user_id", "screen_name", "followers_count", "is_protected",
                    "latest_status_text", F.col("list_pos").alias("position")))


def follower_ids(seeds: DataFrame, edges: DataFrame | FollowEdges) -> DataFrame:
    """(seed_id, follower_id): distinct accounts that follow each seed.

    The restricted edges are one row per pair without self-follows, so no
    further de-duplication is needed.
    """
    return (FollowEdges.of(edges).to_accounts(seeds, "seed_id")
            .select(F.col("dst_id").alias("seed_id"), F.col("src_id").alias("follower_id")))


def first_hop(seeds: DataFrame, edges: DataFrame | FollowEdges, profiles: DataFrame,
              max_followers: int = DEFAULT_MAX_FOLLOWERS) -> DataFrame:
    """hop1 with the profile fields the later steps need.

    Columns: seed_id, user_id, list_pos, screen_name, followers_count,
    is_protected.
    """
    prof = (profiles.where(F.col("followers_count") <= F.lit(max_followers))
            .select("user_id", "screen_name", "followers_count", "is_protected"))
    return out_edges(seeds, edges).join(prof, "user_id")


def mutual_friends(hop1: DataFrame, edges: DataFrame | FollowEdges,
                   seeds: DataFrame | None = None) -> DataFrame:
    """hop1 rows whose account follows the seed back (same columns as hop1).

    Only edges into a seed can follow one back, so the edges are first
    restricted to those (``seeds``, by default the seeds of ``hop1``). Then a
    left-semi join on the (follower, followed) pair: no key of it is hot,
    whatever the popularity of single accounts.
    """
    targets = seeds if seeds is not None else hop1.select("seed_id").distinct()
    back = (FollowEdges.of(edges).to_accounts(targets, "seed_id")
            .select(F.col("src_id").alias("user_id"), F.col("dst_id").alias("seed_id")))
    return hop1.join(back, ["user_id", "seed_id"], "left_semi")


def following_ids(edges: DataFrame, fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """(src_id, dst_id, rank): the first ``fanout`` followees of each account.

    Order is (list_pos, dst_id). With a cap, Spark applies it per map task
    before the shuffle, so an account with a huge followee list ships at most
    ``fanout`` rows from each task. With ``fanout <= 0`` every followee is
    kept and ranked with ``ranked_within``, which spreads one account's list
    over many tasks instead of sorting it in one.
    """
    if fanout <= 0:
        return ranked_within(edges.select("src_id", "dst_id", "list_pos"), "src_id",
                             [F.col("list_pos"), F.col("dst_id")]).drop("list_pos")
    w = Window.partitionBy("src_id").orderBy("list_pos", "dst_id")
    return (edges.select("src_id", "dst_id", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= F.lit(fanout)))


def second_hop(expanded: DataFrame, edges: DataFrame | FollowEdges, profiles: DataFrame,
               fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """(seed_id, src_id, dst_id) for src_id in expanded(seed), dst_id in hop2(src_id).

    ``expanded`` has (seed_id, friend_id). Each distinct friend is capped
    once, then joined back to every seed that reached it, so a friend shared
    by many seeds does not use up its cap twice. The friends are stored first: Spark
    then knows their size and filters the edge rows in the scan if it is small.
    """
    sources = stored(expanded.select("friend_id").distinct(), "expanded_friends")
    capped = following_ids(FollowEdges.of(edges).from_accounts(sources, "friend_id"), fanout)
    with_status = profiles.where(F.col("has_status")).select(F.col("user_id").alias("dst_id"))
    hop2 = capped.join(with_status, "dst_id", "left_semi").select("src_id", "dst_id")
    return (expanded.join(hop2, F.col("friend_id") == F.col("src_id"))
            .select("seed_id", "src_id", "dst_id"))


class EgoNetwork:
    """The two-hop crawl around every accepted seed, built lazily.

    ``seeds`` has a distinct ``seed_id`` column; ``profiles`` is the clean
    profile table; ``edges`` is a clean edge list or a ``FollowEdges`` (which
    may wrap raw rows, restricted per step before they are reduced). Each
    attribute is one DataFrame of the crawl and is built once, so outputs
    derived from the same crawl share its plan.
    """

    def __init__(self, seeds: DataFrame, profiles: DataFrame,
                 edges: DataFrame | FollowEdges,
                 max_followers: int = DEFAULT_MAX_FOLLOWERS, fanout: int = DEFAULT_FANOUT):
        self.seeds = seeds.select("seed_id")
        self.profiles = profiles
        self.edges = FollowEdges.of(edges)
        self.max_followers = max_followers
        self.fanout = fanout

    def materialized(self, store) -> "EgoNetwork":
        """A copy whose seeds, hop1, friends and hop2 are read from stored copies.

        ``store(df, name)`` writes a DataFrame and returns it read back. The
        pieces are stored in dependency order, so each is computed once; all
        other attributes of the copy derive from the stored pieces.
        """
        net = EgoNetwork(store(self.seeds, "seeds"), self.profiles, self.edges,
                         self.max_followers, self.fanout)
        net.__dict__["hop1"] = store(net.hop1, "hop1")
        net.__dict__["friends"] = store(net.friends, "friends")
        net.__dict__["hop2"] = store(net.hop2, "hop2")
        return net

    @cached_property
    def hop1(self) -> DataFrame:
        return first_hop(self.seeds, self.edges, self.profiles, self.max_followers)

    @cached_property
    def friends(self) -> DataFrame:
        """(seed_id, friend_id, screen_name, followers_count, is_protected, expand)."""
        return (mutual_friends(self.hop1, self.edges, self.seeds)
                .select("seed_id", F.col("user_id").alias("friend_id"), "screen_name",
                        "followers_count", "is_protected",
                        (~F.col("is_protected")).alias("expand")))

    @cached_property
    def expanded(self) -> DataFrame:
        """(seed_id, friend_id) of unprotected friends."""
        return self.friends.where(F.col("expand")).select("seed_id", "friend_id")

    @cached_property
    def hop2(self) -> DataFrame:
        """(seed_id, src_id, dst_id) second-hop edges."""
        return second_hop(self.expanded, self.edges, self.profiles, self.fanout)

    @cached_property
    def edge_set(self) -> DataFrame:
        """(seed_id, src_id, dst_id, hop) of both hops.

        Hop-1 rows have src_id = seed_id and hop-2 rows have src_id = a friend,
        which is never the seed (self-follows are dropped), so the two parts
        cannot share a key and their union is already duplicate-free.
        """
        h1 = self.hop1.select("seed_id", F.col("seed_id").alias("src_id"),
                              F.col("user_id").alias("dst_id"), F.lit(1).alias("hop"))
        h2 = self.hop2.select("seed_id", "src_id", "dst_id", F.lit(2).alias("hop"))
        return h1.unionByName(h2)

    @cached_property
    def keys(self) -> DataFrame:
        """(seed_id, key_id): the seed itself and each expanded friend."""
        own = self.seeds.select("seed_id", F.col("seed_id").alias("key_id"))
        return own.unionByName(self.expanded.select("seed_id", F.col("friend_id").alias("key_id")))

    @cached_property
    def adjacency(self) -> DataFrame:
        """(seed_id, key_id, follows): each key's followee set, ascending.

        Keys with an empty set keep a row with an empty array.
        """
        sets = (self.edge_set.groupBy("seed_id", F.col("src_id").alias("key_id"))
                .agg(F.sort_array(F.collect_list("dst_id")).alias("follows")))
        return (self.keys.join(sets, ["seed_id", "key_id"], "left")
                .select("seed_id", "key_id",
                        F.coalesce("follows", F.array().cast("array<bigint>")).alias("follows")))

    @cached_property
    def universe(self) -> DataFrame:
        """(seed_id, user_id): the seed, hop1 and every hop2 account, distinct."""
        own = self.seeds.select("seed_id", F.col("seed_id").alias("user_id"))
        found = self.edge_set.select("seed_id", F.col("dst_id").alias("user_id"))
        return own.unionByName(found).distinct()

    @cached_property
    def counts(self) -> DataFrame:
        """(seed_id, n_friends, n_universe) for every accepted seed."""
        nf = self.friends.groupBy("seed_id").agg(F.count(F.lit(1)).alias("n_friends"))
        nu = self.universe.groupBy("seed_id").agg(F.count(F.lit(1)).alias("n_universe"))
        return (self.seeds.join(nf, "seed_id", "left").join(nu, "seed_id", "left")
                .select("seed_id",
                        F.coalesce("n_friends", F.lit(0)).cast("bigint").alias("n_friends"),
                        F.coalesce("n_universe", F.lit(1)).cast("bigint").alias("n_universe")))

    @cached_property
    def membership(self) -> DataFrame:
        """(seed_id, user_id, is_seed, in_hop1, is_friend, in_hop2) over the universe."""
        flags = (self.universe.select("seed_id", "user_id", F.lit(True).alias("_u"))
                 .join(self.hop1.select("seed_id", "user_id", F.lit(True).alias("_h1")),
                       ["seed_id", "user_id"], "left")
                 .join(self.friends.select("seed_id", F.col("friend_id").alias("user_id"),
                                           F.lit(True).alias("_f")),
                       ["seed_id", "user_id"], "left")
                 .join(self.hop2.select("seed_id", F.col("dst_id").alias("user_id"))
                       .distinct().withColumn("_h2", F.lit(True)),
                       ["seed_id", "user_id"], "left"))
        return flags.select(
            "seed_id", "user_id",
            (F.col("user_id") == F.col("seed_id")).alias("is_seed"),
            F.coalesce("_h1", F.lit(False)).alias("in_hop1"),
            F.coalesce("_f", F.lit(False)).alias("is_friend"),
            F.coalesce("_h2", F.lit(False)).alias("in_hop2"))


# Seeds that share a search: as many as a long has bits.
SEEDS_TOGETHER = 64


def _together(seeds: DataFrame) -> DataFrame:
    """(batch, bit, seed_id): every seed has a bit of its own in a batch of ``SEEDS_TOGETHER``.

    Stored, since the numbers follow the partitions and would change if computed again.
    """
    numbered = seeds.select("seed_id").distinct().sort("seed_id").withColumn("_n", F.monotonically_increasing_id())
    return stored(numbered.select(F.expr(f"_n div {SEEDS_TOGETHER}").alias("batch"),
                                  (F.col("_n") % SEEDS_TOGETHER).cast("int").alias("bit"), "seed_id"), "seed_batches")


def reachable(seeds: DataFrame, edges: DataFrame, depth: int = 3,
              cut_lineage=None) -> DataFrame:
    """(seed_id, user_id, distance): accounts within ``depth`` follow steps.

    A breadth-first search that ``SEEDS_TOGETHER`` seeds share: one row per
    account and batch of seeds holds a bit for each seed that has reached the
    account. Each step joins the newest frontier to the edge list and clears
    the bits of seeds that were there before, so every (seed, account) pair is
    expanded once, at its shortest distance. Pairs get a row of their own only
    at the end, after the last shuffle. No profile filter applies.
    ``cut_lineage`` (a DataFrame -> DataFrame function, such as a reliable
    checkpoint) is applied to each level so the plan does not grow with the
    depth.
    """
    cut = cut_lineage or (lambda df: df)
    together = _together(seeds)
    step_edges = edges.select(F.col("src_id").alias("_node"), F.col("dst_id").alias("user_id"))
    frontier = cut(together.select(F.col("seed_id").alias("user_id"), "batch",
                                   F.expr("shiftleft(1L, bit)").alias("bits")))
    reached = frontier.withColumn("distance", F.lit(0))
    for d in range(1, max(depth, 0) + 1):
        before = reached.groupBy("user_id", "batch").agg(F.bit_or("bits").alias("_before"))
        nxt = (frontier.withColumnRenamed("user_id", "_node").join(step_edges, "_node")
               .groupBy("user_id", "batch").agg(F.bit_or("bits").alias("bits"))
               .join(before, ["user_id", "batch"], "left")
               .select("user_id", "batch", F.expr("bits & ~coalesce(_before, 0L)").alias("bits"))
               .where("bits != 0"))
        nxt = cut(nxt)
        reached = reached.unionByName(nxt.withColumn("distance", F.lit(d)))
        frontier = nxt
    members = together.groupBy("batch").agg(F.collect_list(F.struct("bit", "seed_id")).alias("_members"))
    own = F.filter("_members", lambda m: F.expr("bits").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), m["bit"])) != 0)
    return (reached.join(stored(members, "batch_members"), "batch")
            .select("user_id", "distance", F.explode(own).alias("_m"))
            .where(F.col("user_id") != F.col("_m.seed_id"))
            .select("_m.seed_id", "user_id", F.col("distance").cast("int").alias("distance")))


# HyperLogLog sketch precision for reach estimates: 2^14 registers, a
# relative standard error near 0.8%; small sets are counted exactly.
HLL_LG_K = 14


def two_hop_reach(seeds: DataFrame, edges: DataFrame | FollowEdges,
                  lg_k: int = HLL_LG_K) -> DataFrame:
    """(seed_id, direct, reach): exact followee count and estimated 2-step reach.

    ``reach`` counts distinct accounts other than the seed within one or two
    follow steps. Instead of materialising every two-step pair, each account
    that some seed follows gets one HyperLogLog sketch of its followees; a
    seed's sketch is the union of its followees' sketches and a sketch of the
    followees themselves. The seed itself can only be reached in two steps
    (self-follows are dropped), which happens exactly when one of its
    followees follows it back; that case is found with an exact semi join
    and subtracted.
    """
    graph = FollowEdges.of(edges)
    first = out_edges(seeds, graph).select("seed_id", F.col("user_id").alias("node"))
    nodes = first.select("node").distinct()
    node_sketch = (graph.from_accounts(nodes, "node").groupBy("src_id")
                   .agg(F.hll_sketch_agg("dst_id", lg_k).alias("sk")))
    via = (first.join(node_sketch, F.col("node") == F.col("src_id"))
           .select("seed_id", "sk"))
    own = first.groupBy("seed_id").agg(F.hll_sketch_agg("node", lg_k).alias("sk"),
                                       F.count(F.lit(1)).alias("direct"))
    merged = (own.select("seed_id", "sk").unionByName(via).groupBy("seed_id")
              .agg(F.hll_union_agg("sk", True).alias("sk")))
    into_seeds = graph.to_accounts(seeds, "seed_id").select(
        F.col("src_id").alias("node"), F.col("dst_id").alias("seed_id"))
    back = (first.join(into_seeds, ["node", "seed_id"], "left_semi")
            .select("seed_id").distinct().withColumn("_self", F.lit(1)))
    est = (merged.join(own.select("seed_id", "direct"), "seed_id")
           .join(back, "seed_id", "left")
           .select("seed_id", F.col("direct").cast("bigint").alias("direct"),
                   (F.hll_sketch_estimate("sk") - F.coalesce("_self", F.lit(0)))
                   .cast("bigint").alias("reach")))
    none = (seeds.select("seed_id").join(est.select("seed_id"), "seed_id", "left_anti")
            .select("seed_id", F.lit(0).cast("bigint").alias("direct"),
                    F.lit(0).cast("bigint").alias("reach")))
    return est.unionByName(none)

