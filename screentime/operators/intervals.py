"""Sampling interval of each episode and gaps between frames.

An episode's interval is the smallest gap between its sorted seconds. Episodes
with a single frame, or with two distinct frames at the same second, have no
interval and yield no screen time.

The interval is found from the episode's distinct seconds, not its frames:
frames are first counted per second (a map-side combined aggregate, so a
second that many deliveries share costs one row per task), then ordered.
Ordering a whole episode in one window partition would put an arbitrarily
long episode into one task, so the seconds are cut into fixed chunks of
``2**CHUNK_BITS`` seconds: the window orders one chunk at a time (at most
``2**CHUNK_BITS`` rows), and the first second of a chunk takes its previous
second from the last second of the nearest earlier chunk, found on the much
smaller table of chunk summaries. The result is one row per episode, which
the frames join on (season, episode). Jobs over whole logs sort the frames
themselves instead (:func:`timed_frames`), which computes them once.

Per-frame gaps (:func:`frame_gaps`) order the frames themselves the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screentime.operators.frames import KEYS, parsed_frames_sql
from screentime.operators.sql import with_ctes

CHUNK_BITS = 12
CHUNK = "_chunk"


def _with_chunk(df: DataFrame) -> DataFrame:
    # Seconds of parsed frames are never NULL; the coalesce makes the chunk a
    # non-nullable column, so a join on it adds no inferred NULL filter.
    return df.withColumn(CHUNK, F.coalesce(F.shiftright(F.col("episode_ts"), CHUNK_BITS), F.lit(0)))


def second_counts(frames: DataFrame) -> DataFrame:
    """One row per season, episode and second with ``n_at_second``, the
    number of distinct frames taken at that second."""
    return frames.groupBy(*KEYS, "episode_ts").agg(F.count(F.lit(1)).alias("n_at_second"))


def chunk_summaries(seconds: DataFrame) -> DataFrame:
    """One row per episode and chunk of :func:`second_counts`: frame count,
    first and last second, smallest gap inside the chunk and to the previous
    chunk's last second (``_prev_last``), and the most frames at one second."""
    in_chunk = Window.partitionBy(*KEYS, CHUNK).orderBy("episode_ts")
    ts = F.col("episode_ts")
    chunked = _with_chunk(seconds).withColumn("_prev", F.lag("episode_ts").over(in_chunk))
    per_chunk = chunked.groupBy(*KEYS, CHUNK).agg(
        F.sum("n_at_second").alias("_n"),
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.min(ts - F.col("_prev")).alias("_gap"),
        F.max("n_at_second").alias("_most"),
    )
    by_chunk = Window.partitionBy(*KEYS).orderBy(CHUNK)
    return per_chunk.withColumn("_prev_last", F.lag("_last").over(by_chunk))


def episode_sampling_interval(frames: DataFrame) -> DataFrame:
    """One row per season and episode: n_frames, first_ts, max_ts,
    sampling_interval and status ('ok', 'one_frame' or 'repeated_second')."""
    chunks = chunk_summaries(second_counts(frames.select(*KEYS, "episode_ts")))
    smallest = F.least(F.col("_gap"), F.col("_first") - F.col("_prev_last"))
    per_episode = chunks.groupBy(*KEYS).agg(
        F.sum("_n").cast("bigint").alias("n_frames"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("max_ts"),
        F.min(smallest).alias("_min_gap"),
        F.max("_most").alias("_most"),
    )
    status = (
        F.when(F.col("n_frames") == 1, F.lit("one_frame"))
        .when(F.col("_most") > 1, F.lit("repeated_second"))
        .otherwise(F.lit("ok"))
    )
    return per_episode.select(
        *KEYS,
        "n_frames",
        "first_ts",
        "max_ts",
        F.when(status == "ok", F.col("_min_gap")).cast("int").alias("sampling_interval"),
        status.alias("status"),
    )


def timed_frames(frames: DataFrame) -> DataFrame:
    """All frames, with their episode's ``sampling_interval`` (NULL when it has
    none) and ``max_ts``, its last second.

    The frames of an episode are sorted once, in the partition that they are in.
    So they are neither computed a second time nor joined to a table of episodes."""
    in_time = Window.partitionBy(*KEYS).orderBy("episode_ts")
    episode = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gaps = frames.withColumn("_gap", F.col("episode_ts") - F.lag("episode_ts").over(in_time))
    smallest = F.min("_gap").over(episode)  # 0: a repeated second, NULL: one frame
    return gaps.select(
        *frames.columns,
        smallest.alias("_smallest"),
        F.max("episode_ts").over(episode).alias("max_ts"),
    ).select(*frames.columns, F.when(F.col("_smallest") > 0, F.col("_smallest")).alias("sampling_interval"), "max_ts")


def frames_with_interval(frames: DataFrame) -> DataFrame:
    """Frames of episodes that have an interval, with ``sampling_interval``
    and ``max_ts`` (the episode's last second). The episode table has one row
    per episode; adaptive execution broadcasts it when it is small and
    otherwise joins on (season, episode), splitting a hot episode."""
    return frames.join(ok_intervals(episode_sampling_interval(frames)), KEYS)


def frame_gaps(frames: DataFrame) -> DataFrame:
    """Gap from each distinct frame to the previous frame of its episode, in
    increasing second order (NULL for the first frame; frames sharing a
    second: one takes the gap to the previous second, the others 0).

    Frames are ordered within their chunk; the first frame of a chunk takes
    its previous second from the chunk summaries, joined on the same keys."""
    secs = frames.select(*KEYS, "episode_ts")
    in_chunk = Window.partitionBy(*KEYS, CHUNK).orderBy("episode_ts")
    chunked = _with_chunk(secs).withColumn("_prev", F.lag("episode_ts").over(in_chunk))
    starts = chunk_summaries(second_counts(secs)).select(*KEYS, CHUNK, "_prev_last")
    joined = chunked.join(starts, [*KEYS, CHUNK])
    gap = (F.col("episode_ts") - F.coalesce(F.col("_prev"), F.col("_prev_last"))).cast("int")
    return joined.select(*KEYS, "episode_ts", gap.alias("gap"))


def ok_intervals(intervals: DataFrame) -> DataFrame:
    """Episodes that have an interval: version_season, episode, sampling_interval, max_ts."""
    return intervals.where(F.col("status") == "ok").select(*KEYS, "sampling_interval", "max_ts")


def season_interval_label(intervals: DataFrame) -> DataFrame:
    """Interval of the season's lowest-numbered episode (NULL when it has none).

    The lowest episode holds the season's first frame, so its interval labels
    the season's saved screen time."""
    first = F.min(F.struct("episode", "sampling_interval"))
    return intervals.groupBy("version_season").agg(first["sampling_interval"].alias("sampling_interval"))


def season_interval_mix(intervals: DataFrame) -> DataFrame:
    """Seasons with an interval: how many episodes, which intervals, the label,
    and whether the episodes were sampled at more than one interval."""
    ok = intervals.where(F.col("status") == "ok")
    per_season = ok.groupBy("version_season").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.array_sort(F.collect_set("sampling_interval")).alias("intervals"),
    )
    labels = season_interval_label(intervals).withColumnRenamed("sampling_interval", "label")
    return per_season.join(labels, "version_season", "left").select(
        "version_season",
        "n_episodes",
        "intervals",
        "label",
        (F.size("intervals") > 1).alias("mixed"),
    )


# Reference SQL (DuckDB): ``{p}eps`` = one row per episode with its interval
# and status, and ``{p}labels`` = the season labels, from the ``{p}frames``
# expression of the frames module.
EPISODE_INTERVALS_CTE = """
{p}secs AS (
  SELECT version_season, episode, episode_ts, count(*) AS n FROM {p}frames GROUP BY ALL
),
{p}secgaps AS (
  SELECT *, episode_ts - lag(episode_ts) OVER (PARTITION BY version_season, episode ORDER BY episode_ts) AS gap
  FROM {p}secs
),
{p}eps AS (
  SELECT version_season, episode, CAST(sum(n) AS BIGINT) AS n_frames,
         min(episode_ts) AS first_ts, max(episode_ts) AS max_ts,
         CASE WHEN sum(n) = 1 THEN 'one_frame' WHEN max(n) > 1 THEN 'repeated_second' ELSE 'ok' END AS status,
         CAST(CASE WHEN sum(n) > 1 AND max(n) = 1 THEN min(gap) END AS INTEGER) AS sampling_interval
  FROM {p}secgaps GROUP BY ALL
),
{p}labels AS (
  SELECT version_season, sampling_interval FROM (
    SELECT version_season, sampling_interval,
           row_number() OVER (PARTITION BY version_season ORDER BY episode) AS rn
    FROM {p}eps)
  WHERE rn = 1
)
"""


def episode_intervals_sql(p: str = "") -> str:
    return EPISODE_INTERVALS_CTE.format(p=p)


def interval_ctes(log: str = "frame_log", p: str = "") -> list[str]:
    """Parsed frames and episode intervals of the table ``log``."""
    return [parsed_frames_sql(log, p), episode_intervals_sql(p)]


EPISODE_SAMPLING_INTERVAL_SQL = with_ctes(
    "SELECT version_season, episode, n_frames, first_ts, max_ts, sampling_interval, status FROM eps",
    *interval_ctes(),
)

SEASON_INTERVAL_LABEL_SQL = with_ctes("SELECT version_season, sampling_interval FROM labels", *interval_ctes())

FRAME_GAPS_SQL = with_ctes(
    """
SELECT version_season, episode, episode_ts,
       CAST(episode_ts - lag(episode_ts) OVER (PARTITION BY version_season, episode ORDER BY episode_ts) AS INTEGER)
         AS gap
FROM frames
""",
    *interval_ctes(),
)

SEASON_INTERVAL_MIX_SQL = with_ctes(
    """
SELECT e.version_season, count(*) AS n_episodes,
       list_sort(list(DISTINCT e.sampling_interval)) AS intervals,
       any_value(l.sampling_interval) AS label,
       count(DISTINCT e.sampling_interval) > 1 AS mixed
FROM eps e JOIN labels l USING (version_season)
WHERE e.status = 'ok'
GROUP BY e.version_season
""",
    *interval_ctes(),
)
