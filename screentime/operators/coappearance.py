"""Co-appearance of named people: pairs sharing the screen, groups linked by
sharing it often (connected components) and centrality (weighted random-walk
rank).

Pairs are generated inside one frame's id list, so their number per row is
bounded by that list. Components and ranks are iterative: each round is a join
and an aggregate over the edge table, and the lineage is cut by a reliable
checkpoint every few rounds, so a lost executor recomputes at most those
rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentime.operators.blocks import counted_frames
from screentime.operators.components import connected_components
from screentime.operators.grid import grid_ctes
from screentime.operators.quality import SPECIAL_IDS
from screentime.operators.sql import with_ctes
from screentime.session import checkpoint_root, staged

CHECKPOINT_EVERY = 5


def co_appearance_pairs(frames: DataFrame) -> DataFrame:
    """Seconds two named people share the screen, per season and pair.

    For each counted frame, the set of named ids gives every unordered pair
    (id_a < id_b in code-point order), each adding the episode's interval."""
    counted = counted_frames(frames)
    named = F.array_sort(F.array_distinct(F.filter("ids", lambda x: x.isNotNull() & ~x.isin(*SPECIAL_IDS, ""))))
    people = counted.select("version_season", "episode", "sampling_interval", named.alias("_ids")).where(
        F.size("_ids") >= 2
    )
    firsts = people.select(
        "version_season", "episode", "sampling_interval", "_ids", F.posexplode("_ids").alias("_p", "id_a")
    )
    pairs = firsts.select(
        "version_season",
        "episode",
        "sampling_interval",
        "id_a",
        F.explode(F.slice("_ids", F.col("_p") + 2, F.size("_ids") - F.col("_p") - 1)).alias("id_b"),
    )
    per_episode = pairs.groupBy("version_season", "id_a", "id_b", "episode").agg(
        F.sum("sampling_interval").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return per_episode.groupBy("version_season", "id_a", "id_b").agg(
        F.sum("_s").cast("bigint").alias("shared_seconds"),
        F.sum("_n").cast("bigint").alias("n_frames"),
        F.count(F.lit(1)).alias("n_episodes"),
    )


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/screentime-iterations")


def _both_directions(edges: DataFrame, *extra: str) -> DataFrame:
    forward = edges.select("version_season", F.col("id_a").alias("src"), F.col("id_b").alias("dst"), *extra)
    backward = edges.select("version_season", F.col("id_b").alias("src"), F.col("id_a").alias("dst"), *extra)
    return forward.unionByName(backward)


def co_appearance_components(pairs: DataFrame, min_seconds: int = 60) -> DataFrame:
    """Connected components of the graph of pairs sharing at least
    ``min_seconds``; component = smallest id reachable (code-point order)."""
    node = lambda name: F.struct("version_season", F.col(name).alias("id"))
    edges = pairs.where(F.col("shared_seconds") >= min_seconds).select(node("id_a").alias("a"), node("id_b").alias("b"))
    labels = connected_components(edges, "a", "b").select(
        "node.version_season", F.col("node.id").alias("castaway_id"), F.col("component.id").alias("component")
    )
    sizes = labels.groupBy("version_season", "component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["version_season", "component"]).select(
        "version_season", "castaway_id", "component", "component_size"
    )


def co_appearance_rank(
    pairs: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_rounds: int = 500
) -> DataFrame:
    """Weighted random-walk rank of each person in the season's co-appearance
    graph: r_i = (1-d)/N + d * sum_j r_j * w_ij / W_j, ranks summing to 1.

    Power iteration; the largest relative change of each season is checked every
    few rounds, where the ranks are also checkpointed. Once half of the seasons have
    settled, only the others go on. Raises if ranks still change by more than
    ``tolerance`` after ``max_rounds``."""
    _ensure_checkpoint_dir(pairs.sparkSession)
    pairs = staged(pairs, "co-appearance-pairs")  # read several times below
    edges = _both_directions(pairs, F.col("shared_seconds").cast("double").alias("w"))
    out_weight = edges.groupBy("version_season", "src").agg(F.sum("w").alias("_W"))
    n_nodes = out_weight.groupBy("version_season").agg(F.count(F.lit(1)).cast("double").alias("_N"))
    moves = (
        edges.join(out_weight, ["version_season", "src"])
        .select("version_season", "src", "dst", (F.col("w") / F.col("_W")).alias("p"))
        .checkpoint()
    )
    nodes = out_weight.join(n_nodes, "version_season").select(
        "version_season", F.col("src").alias("node"), "_N"
    ).checkpoint()
    ranks = nodes.select("version_season", "node", (F.lit(1.0) / F.col("_N")).alias("rank"))
    previous, settled_ranks = ranks, []
    for round_no in range(1, max_rounds + 1):
        received = (
            moves.join(ranks.select("version_season", F.col("node").alias("src"), "rank"), ["version_season", "src"])
            .groupBy("version_season", F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        ranks = nodes.join(received, ["version_season", "node"], "left").select(
            "version_season",
            "node",
            ((1.0 - damping) / F.col("_N") + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
        )
        if round_no % CHECKPOINT_EVERY == 0:
            ranks = ranks.checkpoint()
            change = F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank"))
            seasons = (
                ranks.join(previous.withColumnRenamed("rank", "_old"), ["version_season", "node"])
                .groupBy("version_season")
                .agg((change < tolerance).alias("settled"))
                .checkpoint()
            )
            previous = ranks
            n_seasons, n_open = seasons.agg(F.count(F.lit(1)), F.count_if(~F.col("settled"))).first()
            if n_open == 0:
                break
            if 2 * n_open <= n_seasons:
                of = lambda rows, settled: rows.join(seasons.where(F.col("settled") == settled), "version_season", "left_semi")
                settled_ranks.append(of(ranks, True))
                moves, nodes, ranks = (of(rows, False).checkpoint() for rows in (moves, nodes, ranks))
                previous = ranks
    else:
        raise RuntimeError(f"ranks did not settle within {max_rounds} rounds")
    for rows in settled_ranks:
        ranks = ranks.unionByName(rows)
    return ranks.select("version_season", F.col("node").alias("castaway_id"), "rank")


# Reference SQL (DuckDB): pairs from the literal grid join, and components as
# the transitive closure of the strong edges (a recursive expression).
PAIRS_CTE = """
people AS (
  SELECT version_season, episode, sampling_interval,
         list_sort(list_distinct(list_filter(ids, lambda x: x IS NOT NULL AND x NOT IN ('unknown', 'host', ''))))
           AS s
  FROM gridjoin WHERE has_frame
),
pairs AS (
  SELECT version_season, id_a, id_b, CAST(sum(sampling_interval) AS BIGINT) AS shared_seconds,
         count(*) AS n_frames, count(DISTINCT episode) AS n_episodes
  FROM (SELECT version_season, episode, sampling_interval, id_a, unnest(list_filter(s, lambda y: y > id_a)) AS id_b
        FROM (SELECT version_season, episode, sampling_interval, s, unnest(s) AS id_a FROM people))
  GROUP BY ALL
)
"""

CO_APPEARANCE_PAIRS_SQL = with_ctes("SELECT * FROM pairs", *grid_ctes(), PAIRS_CTE)

CO_APPEARANCE_COMPONENTS_SQL = with_ctes(
    """
SELECT version_season, node AS castaway_id, min(r) AS component, count(DISTINCT r) AS component_size
FROM reach GROUP BY ALL
""",
    *grid_ctes(),
    PAIRS_CTE,
    """
edges AS (
  SELECT version_season, id_a AS src, id_b AS dst FROM pairs WHERE shared_seconds >= 60
  UNION ALL
  SELECT version_season, id_b, id_a FROM pairs WHERE shared_seconds >= 60
),
reach(version_season, node, r) AS (
  SELECT version_season, src, src FROM edges
  UNION
  SELECT reach.version_season, reach.node, edges.dst
  FROM reach JOIN edges ON reach.version_season = edges.version_season AND reach.r = edges.src
)
""",
    recursive=True,
)
