"""All-time driver rating that weights teammate head-to-head wins by opponent strength."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.drivers import LINEUP_KEY
from pitwall.operators.joins import join_group_summary
from pitwall.operators.linear import Solution, solve_fixed_point
from pitwall.operators.running import surrogate_key
from pitwall.operators.shaping import with_columns, summarise
from pitwall.scratch import materialize
from pitwall.warehouse.star import Star

# Lineups up to this size get pairwise edges; larger ones are routed through pool nodes.
MAX_PAIRWISE_LINEUP_SIZE = 16

_NODE_KEY = ["is_pool", "id"]


def compute_driver_strength_rating(star: Star, damping: float = 0.85) -> Solution:
    """Compute PageRank over teammate duels, normalised to a mean of 1, with win and loss counts.

    When two teammates both finish a race, the loser casts a vote for the winner. Each driver's
    rating is distributed in proportion to their votes; an unbeaten driver (a dangling node)
    distributes it uniformly. The uniform term only rescales the solution, so it is omitted and the
    ratings are normalised at the end.
    """
    place_expr = "bigint(if(retired, NULL, finish)) AS place"
    entries = materialize(star.facts.selectExpr(*LINEUP_KEY, "driver_id", place_expr))
    edges = materialize(_build_vote_edges(entries.dropna(subset="place")))

    endpoints = edges.selectExpr(
        "stack(2, is_pool, id, 0L, votes, to_is_pool, to_id, votes, 0L) AS (is_pool, id, won, lost)"
    ).union(entries.selectExpr("false", "driver_id", "0L", "0L"))
    nodes = materialize(
        summarise(endpoints, _NODE_KEY, duels_won="sum(won)", duels_lost="sum(lost)")
    )
    # Pool nodes are undamped, so a pooled vote is damped exactly once, like a direct vote.
    edge_weight = F.when(F.col("is_pool"), 1.0).otherwise(damping) * F.expr(
        "votes / duels_lost"
    )
    reset_prob = 1 - damping
    constants = with_columns(
        nodes, b=f"if(is_pool, 0, {reset_prob!r}D)", leverage=F.lit(1 / reset_prob)
    )
    solution = solve_fixed_point(
        constants,
        with_columns(edges.join(nodes, _NODE_KEY), weight=edge_weight),
        _NODE_KEY,
    )

    drivers = solution.values.filter("NOT is_pool")
    ratings = join_group_summary(
        drivers.join(nodes, _NODE_KEY), summarise(drivers, mean="avg(x)"), ()
    ).selectExpr("id AS driver_id", "duels_won", "duels_lost", "x / mean AS rating")
    return solution._replace(values=ratings)


def _build_vote_edges(entries: DataFrame) -> DataFrame:
    """Build the vote edges for all duels, aggregated across races per loser-winner pair.

    Pool nodes are used only for large lineups, where pairs would far outnumber cars.
    """
    lineup_sizes = summarise(entries, LINEUP_KEY, cars="count(*)")
    large_lineups = materialize(
        lineup_sizes.filter(F.col("cars") > MAX_PAIRWISE_LINEUP_SIZE).select(
            *LINEUP_KEY
        )
    )
    pairwise_entries = join_group_summary(
        entries, large_lineups, LINEUP_KEY, "left_anti"
    )
    losers = pairwise_entries.selectExpr(*LINEUP_KEY, "driver_id AS id", "place")
    winners = pairwise_entries.selectExpr(
        *LINEUP_KEY, "driver_id AS to_id", "place AS better"
    )
    duels = losers.join(winners, LINEUP_KEY).filter("better < place")
    direct_edges = summarise(duels, ["id", "to_id"], votes="count(*)").selectExpr(
        "false AS is_pool", "id", "false AS to_is_pool", "to_id", "votes"
    )
    if large_lineups.isEmpty():
        return direct_edges
    return direct_edges.unionByName(
        _build_pooled_vote_edges(
            join_group_summary(entries, large_lineups, LINEUP_KEY, "left_semi")
        )
    )


def _build_pooled_vote_edges(entries: DataFrame) -> DataFrame:
    """Encode all duels exactly, using one edge per car and bit of its place instead of per pair.

    Two different places share a binary prefix, after which the worse has a 1 and the better a 0.
    Among cars with the same prefix, every car whose next bit is 1 therefore lost to every car whose
    next bit is 0, and each duel belongs to exactly one such *pool*. Edges run from the losers to
    the pool node, and from the pool node to the winners.
    """
    pool_key = [*LINEUP_KEY, "bit", "prefix"]
    place_ranges = summarise(
        entries, LINEUP_KEY, best="min(place)", span="max(place) - min(place)"
    )
    entry_bits = with_columns(
        join_group_summary(
            entries, place_ranges.filter("span > 0"), LINEUP_KEY, "inner"
        ),
        unsigned="place - best",
        bit="explode(sequence(0, length(bin(span)) - 1))",
    )
    pool_members = entry_bits.selectExpr(
        *LINEUP_KEY,
        "driver_id",
        "bit",
        "shiftright(unsigned, bit + 1) AS prefix",
        "bit_get(unsigned, bit) = 1 AS beaten",
    )
    pool_sizes = summarise(
        pool_members,
        pool_key,
        losers="count_if(beaten)",
        winners="count_if(NOT beaten)",
    )
    pools = surrogate_key(
        pool_sizes.filter("losers > 0 AND winners > 0"), pool_key, "pool_id"
    )
    return pool_members.join(pools, pool_key).selectExpr(
        "NOT beaten AS is_pool",
        "if(beaten, driver_id, pool_id) AS id",
        "beaten AS to_is_pool",
        "if(beaten, pool_id, driver_id) AS to_id",
        "if(beaten, winners, losers) AS votes",
    )
