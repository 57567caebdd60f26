"""The published data set: who is on screen when, timed from the start of the
season and of the episode.

One row per counted second and id. An episode starts where the one before it
ends; its length is the last second among its frames, also if it has no sampling
interval and so no rows of its own. Second 0 is never counted, so no two episodes
of a season share a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screentime.operators.blocks import fact_ctes, occurrences, on_grid
from screentime.operators.frames import KEYS, distinct_frames
from screentime.operators.intervals import episode_sampling_interval, timed_frames
from screentime.operators.sql import with_ctes

TIMELINE_COLUMNS = ["version_season", "season_ts", "episode", "episode_ts", "castaway_id", "screen_time"]


def episode_starts(intervals: DataFrame) -> DataFrame:
    """Seconds of the season before each episode: ``starts_at``. The window
    orders one row per episode, not the frames."""
    before = Window.partitionBy("version_season").orderBy("episode").rowsBetween(Window.unboundedPreceding, -1)
    length = F.col("max_ts").cast("bigint")
    return intervals.select(*KEYS, F.coalesce(F.sum(length).over(before), F.lit(0)).alias("starts_at"))


def season_timeline(log: DataFrame) -> DataFrame:
    """Seconds on screen (not rounded to blocks) per season, episode, counted second and id."""
    frames = distinct_frames(log)
    seen = occurrences(on_grid(timed_frames(frames))).groupBy(*KEYS, "episode_ts", "castaway_id").agg(F.sum("sampling_interval").cast("bigint").alias("screen_time"))
    timed = seen.join(episode_starts(episode_sampling_interval(frames)), KEYS)
    return timed.withColumn("season_ts", F.col("starts_at") + F.col("episode_ts")).select(*TIMELINE_COLUMNS)


SEASON_TIMELINE_SQL = with_ctes(
    """
SELECT d.version_season, CAST(d.episode_ts + coalesce(before.seconds, 0) AS BIGINT) AS season_ts,
       d.episode, d.episode_ts, d.castaway_id, CAST(sum(d.sampling_interval) AS BIGINT) AS screen_time
FROM dets d LEFT JOIN before USING (version_season, episode)
WHERE d.castaway_id IS NOT NULL GROUP BY ALL
""",
    *fact_ctes(),
    "lengths AS (SELECT version_season, episode, max(episode_ts) AS seconds FROM parsed GROUP BY ALL)",
    """before AS (
  SELECT later.version_season, later.episode, sum(earlier.seconds) AS seconds
  FROM lengths later JOIN lengths earlier
    ON earlier.version_season = later.version_season AND earlier.episode < later.episode
  GROUP BY ALL
)""",
)
