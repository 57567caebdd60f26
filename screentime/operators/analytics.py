"""Analyses of screen time: totals, shares, rankings, running totals, careers,
continuous on-screen stretches and agreement between detector runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screentime.operators.blocks import counted_frames, fact_ctes
from screentime.operators.frames import KEYS
from screentime.operators.grid import grid_ctes
from screentime.operators.intervals import frames_with_interval, interval_ctes
from screentime.operators.quality import SPECIAL_IDS, exit_episodes
from screentime.operators.sql import with_ctes

SEASON_ID = ["version_season", "castaway_id"]


def named_only(fact: DataFrame) -> DataFrame:
    """Fact rows of named people: without 'unknown', 'host' and the empty id."""
    return fact.where(~F.col("castaway_id").isin(*SPECIAL_IDS, ""))


def season_screen_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy(*SEASON_ID).agg(
        F.sum("screen_time").cast("bigint").alias("total_screen_time"),
        F.count(F.lit(1)).alias("n_episodes"),
        F.min("episode").alias("first_episode"),
        F.max("episode").alias("last_episode"),
    )


def episode_screen_share(fact: DataFrame) -> DataFrame:
    """Each named person's share of the episode's named screen time.

    The episode totals are an aggregate joined back (a small table), so no
    task has to hold a whole episode's rows."""
    named = named_only(fact)
    totals = named.groupBy(*KEYS).agg(F.sum("screen_time").alias("_total"))
    return named.join(totals, KEYS).select(
        *SEASON_ID,
        "episode",
        "screen_time",
        (F.col("screen_time") / F.col("_total")).alias("share"),
    )


def top_screen_time_per_episode(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` named people with most screen time per episode, ties kept."""
    order = Window.partitionBy(*KEYS).orderBy(F.desc("screen_time"))
    ranked = named_only(fact).withColumn("rank", F.rank().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*KEYS, "castaway_id", "screen_time", "rank")


def cumulative_screen_time(fact: DataFrame) -> DataFrame:
    order = (
        Window.partitionBy(*SEASON_ID)
        .orderBy("episode")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return fact.select(
        *SEASON_ID,
        "episode",
        "screen_time",
        F.sum("screen_time").over(order).cast("bigint").alias("cumulative_screen_time"),
    )


def screen_time_trend(fact: DataFrame) -> DataFrame:
    order = Window.partitionBy(*SEASON_ID).orderBy("episode")
    prev_ep = F.lag("episode").over(order)
    prev_st = F.lag("screen_time").over(order)
    return fact.select(
        *SEASON_ID,
        "episode",
        "screen_time",
        prev_ep.alias("prev_episode"),
        (F.col("screen_time") - prev_st).cast("bigint").alias("delta"),
    )


def career_screen_time(fact: DataFrame, castaways: DataFrame) -> DataFrame:
    """Per cast member: seasons played with screen time and the total."""
    kept = fact.join(castaways.select(*SEASON_ID), SEASON_ID, "left_semi")
    per_season = kept.groupBy(*SEASON_ID).agg(F.sum("screen_time").alias("_st"))
    return per_season.groupBy("castaway_id").agg(
        F.count(F.lit(1)).alias("n_seasons"),
        F.sum("_st").cast("bigint").alias("total_screen_time"),
        F.array_sort(F.collect_list("version_season")).alias("seasons"),
    )


def version_summary(fact: DataFrame) -> DataFrame:
    """Per show version: seasons, episodes, total and the host's and unknown
    faces' shares."""
    version = F.regexp_extract(F.col("version_season"), r"^[A-Za-z]+", 0)
    per_episode = fact.groupBy(version.alias("version"), *KEYS).agg(
        F.sum("screen_time").alias("_st"),
        F.sum(F.when(F.col("castaway_id") == "host", F.col("screen_time")).otherwise(0)).alias("_host"),
        F.sum(F.when(F.col("castaway_id") == "unknown", F.col("screen_time")).otherwise(0)).alias("_unknown"),
    )
    per_season = per_episode.groupBy("version", "version_season").agg(
        F.count(F.lit(1)).alias("_eps"),
        F.sum("_st").alias("_st"),
        F.sum("_host").alias("_host"),
        F.sum("_unknown").alias("_unknown"),
    )
    per = per_season.groupBy("version").agg(
        F.count(F.lit(1)).alias("n_seasons"),
        F.sum("_eps").cast("bigint").alias("n_episodes"),
        F.sum("_st").cast("bigint").alias("total_screen_time"),
        F.sum("_host").alias("_host"),
        F.sum("_unknown").alias("_unknown"),
    )
    return per.select(
        "version",
        "n_seasons",
        "n_episodes",
        "total_screen_time",
        (F.col("_host") / F.col("total_screen_time")).alias("host_share"),
        (F.col("_unknown") / F.col("total_screen_time")).alias("unknown_share"),
    )


def seconds_per_confessional(fact: DataFrame, confessionals: DataFrame) -> DataFrame:
    """Season screen seconds per interview segment, for ids with both."""
    screen = fact.groupBy(*SEASON_ID).agg(F.sum("screen_time").cast("bigint").alias("screen_time"))
    conf = (
        confessionals.distinct()
        .groupBy(*SEASON_ID)
        .agg(F.sum("confessional_count").cast("bigint").alias("confessionals"))
    )
    joined = screen.join(conf, SEASON_ID)
    ratio = F.when(F.col("confessionals") != 0, F.col("screen_time") / F.col("confessionals"))
    return joined.select(*SEASON_ID, "screen_time", "confessionals", ratio.alias("ratio"))


def _named_ids(ids):
    return F.filter(ids, lambda x: x.isNotNull() & ~x.isin(*SPECIAL_IDS, ""))


def episode_face_coverage(frames: DataFrame) -> DataFrame:
    """Share of each episode's grid ticks whose frame names a person.

    The number of ticks is ``floor(max_second / interval)``; ticks with a frame
    are exactly the counted frames, so the grid itself is not built."""
    framed = frames_with_interval(frames)
    i = F.col("sampling_interval")
    ts = F.col("episode_ts")
    on_grid = (ts >= i) & (ts % i == 0)
    per = framed.groupBy(*KEYS).agg(
        F.max(F.floor(F.col("max_ts") / i)).cast("bigint").alias("n_ticks"),
        F.count(F.when(on_grid, 1)).alias("n_with_frame"),
        F.count(F.when(on_grid & (F.coalesce(F.size(_named_ids(F.col("ids"))), F.lit(0)) > 0), 1)).alias("n_named"),
    )
    coverage = F.when(F.col("n_ticks") > 0, F.col("n_named") / F.col("n_ticks"))
    return per.withColumn("coverage", coverage.cast("double"))


def presence_segments(frames: DataFrame) -> DataFrame:
    """Continuous on-screen stretches of each person within an episode.

    A person is present at a tick when the frame there yields their id; a run
    of consecutive ticks (step = interval) is one segment. Classic gaps and
    islands: tick number minus the row number within the person's ticks is
    constant along a run."""
    counted = counted_frames(frames)
    present = (
        counted.select(*KEYS, "episode_ts", "sampling_interval", F.explode_outer("ids").alias("castaway_id"))
        .where(F.col("castaway_id").isNotNull())
        .distinct()
    )
    tick = (F.col("episode_ts") / F.col("sampling_interval")).cast("bigint")
    order = Window.partitionBy(*KEYS, "castaway_id").orderBy("episode_ts")
    islands = present.withColumn("_run", tick - F.row_number().over(order))
    return islands.groupBy(*KEYS, "castaway_id", "_run").agg(
        F.min("episode_ts").alias("start_ts"),
        F.max("episode_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_frames"),
        F.sum("sampling_interval").cast("bigint").alias("seconds"),
    ).drop("_run")


def longest_appearance(segments: DataFrame) -> DataFrame:
    """Per person and episode: stretches, the longest one and where it starts
    (the earliest of equally long ones)."""
    per = segments.groupBy(*KEYS, "castaway_id").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.max(F.struct(F.col("seconds"), (-F.col("start_ts")).alias("neg_start"))).alias("_best"),
    )
    return per.select(
        *KEYS,
        "castaway_id",
        "n_segments",
        F.col("_best.seconds").alias("longest_seconds"),
        (-F.col("_best.neg_start")).cast("int").alias("longest_start"),
    )


def rerun_frame_agreement(frames_a: DataFrame, frames_b: DataFrame) -> DataFrame:
    """How often two detector runs name the same people at shared seconds.

    Only episodes with an interval in both runs; per shared second the ids
    (labels without an id ignored) are compared as multisets."""

    def ok(frames: DataFrame, name: str) -> DataFrame:
        framed = frames_with_interval(frames)
        ids = F.array_sort(F.filter(F.col("ids"), lambda x: x.isNotNull()))
        return framed.select(*KEYS, "episode_ts", F.coalesce(ids, F.array().cast("array<string>")).alias(name))

    shared = ok(frames_a, "_a").join(ok(frames_b, "_b"), [*KEYS, "episode_ts"])
    per = shared.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_shared"),
        F.count(F.when(F.col("_a") == F.col("_b"), 1)).alias("n_equal"),
    )
    return per.withColumn("agreement", (F.col("n_equal") / F.col("n_shared")).cast("double"))


def cast_presence_by_episode(fact: DataFrame, castaways: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per season and episode with an interval: cast members still in the
    game (largest known exit episode at or after the episode), how many of
    them have screen time in it, and that share.

    The in-game count is a range count: exits and episodes of a season are
    ordered by episode number, descending, in one window (a season holds its
    episodes and cast, not its frames), and a running count of exits gives
    each episode the exits at or after it. No episode is paired with every
    cast member."""
    exits = exit_episodes(castaways)
    episodes = intervals.where(F.col("status") == "ok").select(*KEYS)
    events = exits.select(
        "version_season", F.col("exit_episode").alias("_at"), F.lit(1).alias("_exit"), F.lit(None).cast("int").alias("episode")
    ).unionByName(episodes.select("version_season", F.col("episode").alias("_at"), F.lit(0).alias("_exit"), "episode"))
    order = (
        Window.partitionBy("version_season")
        .orderBy(F.desc("_at"), F.desc("_exit"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_game = (
        events.withColumn("n_in_game", F.sum("_exit").over(order).cast("bigint"))
        .where(F.col("_exit") == 0)
        .select(*KEYS, "n_in_game")
    )
    seen = (
        fact.join(exits, SEASON_ID)
        .where(F.col("episode") <= F.col("exit_episode"))
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("n_seen"))
    )
    joined = in_game.join(seen, KEYS, "left").withColumn("n_seen", F.coalesce(F.col("n_seen"), F.lit(0)).cast("bigint"))
    share = F.when(F.col("n_in_game") > 0, F.col("n_seen") / F.col("n_in_game"))
    return joined.select(*KEYS, "n_in_game", "n_seen", share.cast("double").alias("presence_rate"))


def rerun_episode_delta(
    fact_a: DataFrame, intervals_a: DataFrame, fact_b: DataFrame, intervals_b: DataFrame
) -> DataFrame:
    """Per season, episode and id: screen seconds under run ``a`` and run
    ``b`` (0 when the id has no row in that run) and ``delta = b - a``, over
    episodes that have an interval in both runs (elsewhere a missing row would
    mean an unusable episode, not an absent person)."""
    both = (
        intervals_a.where(F.col("status") == "ok")
        .select(*KEYS)
        .join(intervals_b.where(F.col("status") == "ok").select(*KEYS), KEYS)
    )
    keys = [*KEYS, "castaway_id"]
    a = fact_a.join(both, KEYS, "left_semi").select(*keys, F.col("screen_time").alias("_a"))
    b = fact_b.join(both, KEYS, "left_semi").select(*keys, F.col("screen_time").alias("_b"))
    joined = a.join(b, keys, "full")
    first = F.coalesce(F.col("_a"), F.lit(0)).cast("bigint")
    rerun = F.coalesce(F.col("_b"), F.lit(0)).cast("bigint")
    return joined.select(
        *keys, first.alias("first_seconds"), rerun.alias("rerun_seconds"), (rerun - first).alias("delta")
    )


# Reference SQL (DuckDB) of the analyses, over the expressions of the frames,
# intervals, grid and blocks modules.
NAMED_FACT_CTE = "named AS (SELECT * FROM fact WHERE castaway_id NOT IN ('unknown', 'host', ''))"

SEASON_SCREEN_TOTALS_SQL = with_ctes(
    """
SELECT version_season, castaway_id, CAST(sum(screen_time) AS BIGINT) AS total_screen_time, count(*) AS n_episodes,
       min(episode) AS first_episode, max(episode) AS last_episode
FROM fact GROUP BY ALL
""",
    *fact_ctes(),
)

EPISODE_SCREEN_SHARE_SQL = with_ctes(
    """
SELECT version_season, castaway_id, episode, screen_time,
       screen_time / sum(screen_time) OVER (PARTITION BY version_season, episode) AS share
FROM named
""",
    *fact_ctes(),
    NAMED_FACT_CTE,
)

TOP_SCREEN_TIME_PER_EPISODE_SQL = with_ctes(
    """
SELECT * FROM (
  SELECT version_season, episode, castaway_id, screen_time,
         CAST(rank() OVER (PARTITION BY version_season, episode ORDER BY screen_time DESC) AS INTEGER) AS rank
  FROM named)
WHERE rank <= 3
""",
    *fact_ctes(),
    NAMED_FACT_CTE,
)

CUMULATIVE_SCREEN_TIME_SQL = with_ctes(
    """
SELECT version_season, castaway_id, episode, screen_time,
       CAST(sum(screen_time) OVER (PARTITION BY version_season, castaway_id ORDER BY episode
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_screen_time
FROM fact
""",
    *fact_ctes(),
)

SCREEN_TIME_TREND_SQL = with_ctes(
    """
SELECT version_season, castaway_id, episode, screen_time,
       lag(episode) OVER w AS prev_episode,
       CAST(screen_time - lag(screen_time) OVER w AS BIGINT) AS delta
FROM fact
WINDOW w AS (PARTITION BY version_season, castaway_id ORDER BY episode)
""",
    *fact_ctes(),
)

CAREER_SCREEN_TIME_SQL = with_ctes(
    """
SELECT castaway_id, count(DISTINCT version_season) AS n_seasons, CAST(sum(screen_time) AS BIGINT) AS total_screen_time,
       list_sort(list(DISTINCT version_season)) AS seasons
FROM fact f
WHERE EXISTS (SELECT 1 FROM castaways c WHERE c.version_season = f.version_season AND c.castaway_id = f.castaway_id)
GROUP BY ALL
""",
    *fact_ctes(),
)

VERSION_SUMMARY_SQL = with_ctes(
    """
SELECT version, n_seasons, n_episodes, total_screen_time,
       host / total_screen_time AS host_share, unknown / total_screen_time AS unknown_share
FROM (
  SELECT regexp_extract(version_season, '^[A-Za-z]+') AS version,
         count(DISTINCT version_season) AS n_seasons,
         count(DISTINCT version_season || '|' || CAST(episode AS VARCHAR)) AS n_episodes,
         CAST(sum(screen_time) AS BIGINT) AS total_screen_time,
         coalesce(sum(screen_time) FILTER (WHERE castaway_id = 'host'), 0) AS host,
         coalesce(sum(screen_time) FILTER (WHERE castaway_id = 'unknown'), 0) AS unknown
  FROM fact GROUP BY ALL)
""",
    *fact_ctes(),
)

SECONDS_PER_CONFESSIONAL_SQL = with_ctes(
    """
SELECT version_season, castaway_id, CAST(s.st AS BIGINT) AS screen_time, CAST(c.n AS BIGINT) AS confessionals,
       CASE WHEN c.n <> 0 THEN s.st / c.n END AS ratio
FROM (SELECT version_season, castaway_id, sum(screen_time) AS st FROM fact GROUP BY ALL) s
JOIN (SELECT version_season, castaway_id, sum(confessional_count) AS n
      FROM (SELECT DISTINCT * FROM confessionals) GROUP BY ALL) c USING (version_season, castaway_id)
""",
    *fact_ctes(),
)

EPISODE_FACE_COVERAGE_SQL = with_ctes(
    """
SELECT e.version_season, e.episode, coalesce(g.n_ticks, 0) AS n_ticks, coalesce(g.n_with_frame, 0) AS n_with_frame,
       coalesce(g.n_named, 0) AS n_named, CASE WHEN g.n_ticks > 0 THEN g.n_named / g.n_ticks END AS coverage
FROM eps e
LEFT JOIN (
  SELECT version_season, episode, count(*) AS n_ticks, count(*) FILTER (WHERE has_frame) AS n_with_frame,
         count(*) FILTER (WHERE has_frame AND
           len(list_filter(ids, lambda x: x IS NOT NULL AND x NOT IN ('unknown', 'host', ''))) > 0) AS n_named
  FROM gridjoin GROUP BY ALL) g USING (version_season, episode)
WHERE e.status = 'ok'
""",
    *grid_ctes(),
)

SEGMENTS_CTE = """
present AS (
  SELECT DISTINCT version_season, episode, episode_ts, sampling_interval, castaway_id
  FROM (SELECT version_season, episode, episode_ts, sampling_interval, unnest(ids) AS castaway_id
        FROM gridjoin WHERE has_frame)
  WHERE castaway_id IS NOT NULL
),
segments AS (
  SELECT version_season, episode, castaway_id, min(episode_ts) AS start_ts, max(episode_ts) AS end_ts,
         count(*) AS n_frames, CAST(sum(sampling_interval) AS BIGINT) AS seconds
  FROM (SELECT *, episode_ts // sampling_interval
                  - row_number() OVER (PARTITION BY version_season, episode, castaway_id ORDER BY episode_ts) AS run
        FROM present)
  GROUP BY version_season, episode, castaway_id, run
)
"""

PRESENCE_SEGMENTS_SQL = with_ctes("SELECT * FROM segments", *grid_ctes(), SEGMENTS_CTE)

LONGEST_APPEARANCE_SQL = with_ctes(
    """
SELECT version_season, episode, castaway_id, count(*) AS n_segments, max(longest) AS longest_seconds,
       min(start_ts) FILTER (WHERE seconds = longest) AS longest_start
FROM (SELECT *, max(seconds) OVER (PARTITION BY version_season, episode, castaway_id) AS longest FROM segments)
GROUP BY ALL
""",
    *grid_ctes(),
    SEGMENTS_CTE,
)

RERUN_FRAME_AGREEMENT_SQL = with_ctes(
    """
SELECT version_season, episode, count(*) AS n_shared, count(*) FILTER (WHERE a.m = b.m) AS n_equal,
       count(*) FILTER (WHERE a.m = b.m) / count(*) AS agreement
FROM (SELECT f.version_season, f.episode, f.episode_ts,
             list_sort(coalesce(list_filter(f.ids, lambda x: x IS NOT NULL), []::VARCHAR[])) AS m
      FROM frames f JOIN eps e USING (version_season, episode) WHERE e.status = 'ok') a
JOIN (SELECT f.version_season, f.episode, f.episode_ts,
             list_sort(coalesce(list_filter(f.ids, lambda x: x IS NOT NULL), []::VARCHAR[])) AS m
      FROM r_frames f JOIN r_eps e USING (version_season, episode) WHERE e.status = 'ok') b
  USING (version_season, episode, episode_ts)
GROUP BY ALL
""",
    *interval_ctes(),
    *interval_ctes("frame_log_rerun", "r_"),
)

CAST_PRESENCE_BY_EPISODE_SQL = with_ctes(
    """
SELECT version_season, episode, n_in_game, n_seen,
       CASE WHEN n_in_game > 0 THEN n_seen / n_in_game END AS presence_rate
FROM (
  SELECT e.version_season, e.episode,
         (SELECT count(*) FROM exits x
          WHERE x.version_season = e.version_season AND x.exit_episode >= e.episode) AS n_in_game,
         (SELECT count(*) FROM fact f JOIN exits x USING (version_season, castaway_id)
          WHERE f.version_season = e.version_season AND f.episode = e.episode AND x.exit_episode >= e.episode)
           AS n_seen
  FROM eps e WHERE e.status = 'ok')
""",
    *fact_ctes(),
    """
exits AS (SELECT version_season, castaway_id, max(episode) AS exit_episode
          FROM castaways WHERE episode IS NOT NULL GROUP BY ALL)
""",
)

RERUN_EPISODE_DELTA_SQL = with_ctes(
    """
SELECT coalesce(a.version_season, b.version_season) AS version_season, coalesce(a.episode, b.episode) AS episode,
       coalesce(a.castaway_id, b.castaway_id) AS castaway_id,
       coalesce(a.screen_time, 0) AS first_seconds, coalesce(b.screen_time, 0) AS rerun_seconds,
       coalesce(b.screen_time, 0) - coalesce(a.screen_time, 0) AS delta
FROM (SELECT f.* FROM fact f JOIN both_ok USING (version_season, episode)) a
FULL JOIN (SELECT f.* FROM r_fact f JOIN both_ok USING (version_season, episode)) b
  ON a.version_season = b.version_season AND a.episode = b.episode AND a.castaway_id = b.castaway_id
""",
    *fact_ctes(),
    *fact_ctes("frame_log_rerun", 5, "r_"),
    """
both_ok AS (SELECT version_season, episode FROM eps WHERE status = 'ok'
            INTERSECT SELECT version_season, episode FROM r_eps WHERE status = 'ok')
""",
)
