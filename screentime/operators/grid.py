"""The regular grid of sampling ticks and the frames that sit on it.

Ticks of an episode with interval ``i`` are ``i, 2i, ...`` up to its last
second; second 0 is never a tick. These tables show the grid explicitly, for
checks and coverage reports. The screen-time fact itself never builds the
grid: a tick is unique within its episode, so joining ticks to frames and
dropping empty ticks keeps exactly the frames with ``second >= i`` and
``second % i == 0`` (see :func:`screentime.operators.blocks.counted_frames`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentime.operators.frames import KEYS
from screentime.operators.intervals import interval_ctes, ok_intervals
from screentime.operators.sql import with_ctes

# Ticks generated per row in the first explode; a long episode becomes several
# rows before the second explode, so no single array grows with the episode.
TICK_CHUNK = 4096


def time_grid(intervals: DataFrame) -> DataFrame:
    """One row per tick of every episode with an interval."""
    ok = ok_intervals(intervals)
    i = F.col("sampling_interval")
    n_ticks = F.floor(F.col("max_ts") / i).cast("int")
    chunked = ok.select(
        *KEYS,
        "sampling_interval",
        n_ticks.alias("_n"),
        F.explode(
            F.when(n_ticks > 0, F.sequence(F.lit(0), n_ticks - 1, F.lit(TICK_CHUNK))).otherwise(
                F.array().cast("array<int>")
            )
        ).alias("_start"),
    )
    ticks = chunked.select(
        *KEYS,
        "sampling_interval",
        F.explode(F.sequence(F.col("_start") + 1, F.least(F.col("_start") + TICK_CHUNK, F.col("_n")))).alias("_k"),
    )
    return ticks.select(*KEYS, (F.col("_k") * i).cast("int").alias("episode_ts"), "sampling_interval")


def _named_ids(ids):
    return F.filter(ids, lambda x: x.isNotNull())


def grid_frame_join(frames: DataFrame, intervals: DataFrame) -> DataFrame:
    """Every tick left-joined to the frame taken at that second.

    has_frame tells whether a frame sits on the tick; n_ids counts the ids its
    labels yield (0 for an empty or NULL list, NULL without a frame). ``ids``
    carries the frame's ids for the tables built on this one.
    """
    ticks = time_grid(intervals)
    on_grid = frames.select(*KEYS, "episode_ts", "ids", F.lit(True).alias("has_frame"))
    joined = ticks.join(on_grid, [*KEYS, "episode_ts"], "left")
    has_frame = F.coalesce(F.col("has_frame"), F.lit(False))
    n_ids = F.when(has_frame, F.coalesce(F.size(_named_ids(F.col("ids"))), F.lit(0)))
    return joined.select(
        *KEYS,
        "episode_ts",
        "sampling_interval",
        has_frame.alias("has_frame"),
        n_ids.cast("int").alias("n_ids"),
        "ids",
    )


def detections_unnested(grid_join: DataFrame) -> DataFrame:
    """One row per id occurrence on a tick; a tick without ids gives one NULL row."""
    return grid_join.select(
        *KEYS,
        "episode_ts",
        "sampling_interval",
        F.explode_outer(_named_ids(F.col("ids"))).alias("castaway_id"),
    )


# Reference SQL (DuckDB): the grid built literally and left-joined to the
# frames, from the ``{p}frames`` and ``{p}eps`` expressions.
GRID_CTE = """
{p}grid AS (
  SELECT version_season, episode,
         CAST(unnest(generate_series(sampling_interval, max_ts, sampling_interval)) AS INTEGER) AS episode_ts,
         sampling_interval
  FROM {p}eps WHERE status = 'ok' AND max_ts >= sampling_interval
),
{p}gridjoin AS (
  SELECT g.*, f.ids, f.episode_ts IS NOT NULL AS has_frame
  FROM {p}grid g LEFT JOIN {p}frames f USING (version_season, episode, episode_ts)
)
"""


def grid_ctes(log: str = "frame_log", p: str = "") -> list[str]:
    """Frames, intervals, the grid and its join to the frames of ``log``."""
    return [*interval_ctes(log, p), GRID_CTE.format(p=p)]


TIME_GRID_SQL = with_ctes("SELECT version_season, episode, episode_ts, sampling_interval FROM grid", *grid_ctes())

GRID_FRAME_JOIN_SQL = with_ctes(
    """
SELECT version_season, episode, episode_ts, sampling_interval, has_frame,
       CAST(CASE WHEN has_frame THEN coalesce(len(list_filter(ids, lambda x: x IS NOT NULL)), 0) END AS INTEGER) AS n_ids
FROM gridjoin
""",
    *grid_ctes(),
)

DETECTIONS_UNNESTED_SQL = with_ctes(
    """
SELECT version_season, episode, episode_ts, sampling_interval,
       unnest(CASE WHEN len(list_filter(ids, lambda x: x IS NOT NULL)) > 0
                   THEN list_filter(ids, lambda x: x IS NOT NULL) ELSE [NULL::VARCHAR] END) AS castaway_id
FROM gridjoin
""",
    *grid_ctes(),
)
