"""Blocks and the screen-time fact.

Each id occurrence in a counted frame adds the episode's interval to the
person's block ``floor(second / B) * B``. A block total of at least half a
block is rounded up to a full block (totals above ``B`` are kept); a smaller
total counts as measured. The fact sums the rounded blocks per season, person
and episode.

Plan: one scan; one shuffle that brings each episode's rows together; there the
copies are dropped, the episode's interval is found from per-second counts and
joined to its frames, frames off the grid are left out, and the detections are
summed by block and person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screentime.operators.frames import KEYS, distinct_frames
from screentime.operators.grid import grid_ctes
from screentime.operators.intervals import frames_with_interval, timed_frames
from screentime.operators.sql import with_ctes

FACT_COLUMNS = ["version_season", "castaway_id", "episode", "screen_time"]
BLOCK_KEYS = ["version_season", "castaway_id", "episode", "blocks"]


def _check_block_size(block_size: int) -> int:
    if isinstance(block_size, bool) or not isinstance(block_size, int) or block_size <= 0:
        raise ValueError(f"block size must be a positive whole number of seconds, got {block_size!r}")
    return block_size


def counted_frames(frames: DataFrame) -> DataFrame:
    """Distinct frames of episodes with an interval that sit on the grid
    (``second >= i`` and ``second % i == 0``), with ``sampling_interval``.

    Joining the grid of ticks to the frames and dropping ticks without a
    frame keeps exactly these frames (each tick is unique in its episode), so
    the grid itself is never built here."""
    return on_grid(frames_with_interval(frames))


def on_grid(framed: DataFrame) -> DataFrame:
    """Frames that have a ``sampling_interval`` and sit on its grid."""
    return framed.where(_is_tick())


def _is_tick() -> Column:
    i = F.col("sampling_interval")
    ts = F.col("episode_ts")
    return (ts >= i) & (ts % i == 0)


def detections(frames: DataFrame) -> DataFrame:
    """One row per id occurrence in a counted frame (repeats kept; labels
    without an id dropped): version_season, episode, episode_ts,
    sampling_interval, castaway_id."""
    return occurrences(counted_frames(frames))


def occurrences(counted: DataFrame, *more: Column | str) -> DataFrame:
    """The id occurrences of counted frames, with ``more`` of their columns."""
    # explode_outer + a filter on the generated column, rather than explode:
    # explode would add an inferred filter on ``ids`` that is pushed below the
    # de-duplicating aggregate and stops the plan from reusing its shuffle.
    return counted.select(
        *KEYS, "episode_ts", "sampling_interval", *more, F.explode_outer("ids").alias("castaway_id")
    ).where(F.col("castaway_id").isNotNull())


def block_count(dets: DataFrame, block_size: int = 5, *more: str) -> DataFrame:
    """Raw seconds per season, person, episode and block of ``block_size`` s.
    ``more`` names columns to keep that are the same throughout an episode."""
    b = _check_block_size(block_size)
    blocks = (F.floor(F.col("episode_ts") / F.lit(b)) * F.lit(b)).cast("bigint")
    return (
        dets.groupBy("version_season", "castaway_id", "episode", *more, blocks.alias("blocks"))
        .agg(F.sum("sampling_interval").cast("bigint").alias("screen_blocks"))
    )


def round_block(screen_blocks, block_size: int):
    """At least half a block becomes ``max(s, B)``; less stays ``min(s, B)``."""
    b = F.lit(block_size).cast("bigint")
    return (
        F.when(screen_blocks * 2 >= b, F.greatest(screen_blocks, b))
        .otherwise(F.least(screen_blocks, b))
        .cast("bigint")
    )


def block_rounding(blocks: DataFrame, block_size: int = 5) -> DataFrame:
    """Block counts with ``likely_screen_time`` (the rounded seconds)."""
    b = _check_block_size(block_size)
    return blocks.withColumn("likely_screen_time", round_block(F.col("screen_blocks"), b))


def fact_from_blocks(rounded: DataFrame, *more: str) -> DataFrame:
    return (
        rounded.groupBy("version_season", "castaway_id", "episode", *more)
        .agg(F.sum("likely_screen_time").cast("bigint").alias("screen_time"))
        .select(*FACT_COLUMNS, *more)
    )


def fact_from_frames(frames: DataFrame, block_size: int = 5) -> DataFrame:
    """The fact from distinct frames (see :func:`distinct_frames`)."""
    blocks = block_count(detections(frames), block_size)
    return fact_from_blocks(block_rounding(blocks, block_size))


def screen_time_fact(log: DataFrame, block_size: int = 5, strict: bool = False) -> DataFrame:
    """Seconds each person is on screen per season and episode, from a raw frame log.

    Lenient (the default): unparsable rows and episodes without an interval
    give no rows and are counted by the quality report. Strict: raise
    :class:`UnusableFramesError` before returning when the log has any of
    them (one small aggregate is run to find out)."""
    if strict:
        check_usable(log)
    return fact_from_frames(distinct_frames(log), block_size)


def labelled_fact(log: DataFrame, block_size: int = 5) -> DataFrame:
    """Fact rows of every season of the log with its interval label, if it has
    one. A season without a fact has one row, without an episode.

    The label is the interval of the season's lowest-numbered episode. Frames that
    do not count stay, without an id, until it is known, so that one pass over the
    frames gives both; the window orders one row per person and episode."""
    frames = timed_frames(distinct_frames(log)).withColumn("ids", F.when(_is_tick(), F.col("ids")))
    seen = frames.select(*KEYS, "episode_ts", "sampling_interval", F.explode_outer("ids").alias("castaway_id"))
    rounded = block_rounding(block_count(seen, block_size, "sampling_interval"), block_size)
    season = Window.partitionBy("version_season")
    fact = fact_from_blocks(rounded, "sampling_interval").select(
        "*",
        F.min(F.struct("episode", "sampling_interval")).over(season).alias("first"),
        F.count("castaway_id").over(season).alias("n_rows"),
    )
    named = F.col("castaway_id").isNotNull()
    return fact.where(named | ((F.col("n_rows") == 0) & (F.col("episode") == F.col("first.episode")))).select(
        "version_season",
        F.col("first.sampling_interval").alias("sampling_interval"),
        "castaway_id",
        F.when(named, F.col("episode")).alias("episode"),
        F.when(named, F.col("screen_time")).alias("screen_time"),
    )


class UnusableFramesError(ValueError):
    """The frame log holds rows or episodes the screen-time rules cannot use."""


STRICT_CHECKS = ("unparsed_name", "one_frame", "repeated_second")


def check_usable(log: DataFrame, shown: int = 10) -> None:
    """Raise :class:`UnusableFramesError` naming up to ``shown`` problems when
    a name does not parse or an episode has no interval."""
    from screentime.operators.quality import quality_report

    problems = quality_report(log).where(F.col("check").isin(*STRICT_CHECKS))
    found = problems.orderBy("check", "version_season", "episode").limit(shown).collect()
    if found:
        listed = ", ".join(f"{r['check']} {r['version_season']} E{r['episode']} (n={r['n']})" for r in found)
        raise UnusableFramesError(f"frame log has unusable rows or episodes: {listed}")


def block_size_sensitivity(log: DataFrame, block_sizes: tuple[int, ...] = (5, 30, 60)) -> DataFrame:
    """The fact under several block sizes side by side, with the raw seconds.

    The detections are computed once and fanned out over the block sizes
    inside one plan; the result is one aggregate with a column per size.
    """
    sizes = [_check_block_size(b) for b in block_sizes]
    dets = detections(distinct_frames(log))
    fanned = dets.withColumn("_b", F.explode(F.array(*[F.lit(b) for b in sizes])))
    blocks = (F.floor(F.col("episode_ts") / F.col("_b")) * F.col("_b")).cast("bigint")
    per_block = fanned.groupBy("version_season", "castaway_id", "episode", "_b", blocks.alias("blocks")).agg(
        F.sum("sampling_interval").cast("bigint").alias("screen_blocks")
    )
    b = F.col("_b").cast("bigint")
    likely = F.when(F.col("screen_blocks") * 2 >= b, F.greatest("screen_blocks", b)).otherwise(
        F.least("screen_blocks", b)
    )
    per_block = per_block.withColumn("likely", likely)
    first = sizes[0]
    aggs = [
        F.sum(F.when(F.col("_b") == first, F.col("screen_blocks"))).cast("bigint").alias("raw_seconds"),
    ] + [F.sum(F.when(F.col("_b") == s, F.col("likely"))).cast("bigint").alias(f"st_{s}") for s in sizes]
    return per_block.groupBy("version_season", "castaway_id", "episode").agg(*aggs)


def rounding_gain(log: DataFrame, block_size: int = 5) -> DataFrame:
    """Seconds the rounding adds per person and episode and blocks rounded up."""
    rounded = block_rounding(block_count(detections(distinct_frames(log)), block_size), block_size)
    per = rounded.groupBy("version_season", "castaway_id", "episode").agg(
        F.sum("screen_blocks").cast("bigint").alias("raw_seconds"),
        F.sum("likely_screen_time").cast("bigint").alias("screen_time"),
        F.count(F.lit(1)).alias("n_blocks"),
        F.count(F.when(F.col("likely_screen_time") > F.col("screen_blocks"), 1)).alias("blocks_rounded_up"),
    )
    return per.select(
        "version_season",
        "castaway_id",
        "episode",
        "raw_seconds",
        "screen_time",
        (F.col("screen_time") - F.col("raw_seconds")).alias("gain"),
        "n_blocks",
        "blocks_rounded_up",
    )


# Reference SQL (DuckDB): detections, blocks and the fact from the literal
# grid join. ``{p}`` prefixes the chain of one log, ``{q}`` the tables of one
# block size ``{b}``.
DETECTIONS_CTE = """
{p}dets AS (
  SELECT version_season, episode, episode_ts, sampling_interval, unnest(ids) AS castaway_id
  FROM {p}gridjoin WHERE has_frame
)
"""

BLOCKS_CTE = """
{p}{q}blocks AS (
  SELECT version_season, castaway_id, episode,
         CAST(floor(episode_ts / {b}) * {b} AS BIGINT) AS blocks,
         CAST(sum(sampling_interval) AS BIGINT) AS screen_blocks
  FROM {p}dets WHERE castaway_id IS NOT NULL GROUP BY ALL
),
{p}{q}rounded AS (
  SELECT *, CAST(CASE WHEN screen_blocks * 2 >= {b} THEN greatest(screen_blocks, {b})
                      ELSE least(screen_blocks, {b}) END AS BIGINT) AS likely_screen_time
  FROM {p}{q}blocks
),
{p}{q}fact AS (
  SELECT version_season, castaway_id, episode, CAST(sum(likely_screen_time) AS BIGINT) AS screen_time
  FROM {p}{q}rounded GROUP BY ALL
)
"""


def blocks_sql(block_size: int = 5, p: str = "", q: str = "") -> str:
    return BLOCKS_CTE.format(b=int(block_size), p=p, q=q)


def fact_ctes(log: str = "frame_log", block_size: int = 5, p: str = "") -> list[str]:
    """Every expression from the raw ``log`` to ``{p}fact`` with block size ``block_size``."""
    return [*grid_ctes(log, p), DETECTIONS_CTE.format(p=p), blocks_sql(block_size, p)]


SCREEN_TIME_FACT_SQL = with_ctes("SELECT version_season, castaway_id, episode, screen_time FROM fact", *fact_ctes())

BLOCK_COUNT_SQL = with_ctes(
    "SELECT version_season, castaway_id, episode, blocks, screen_blocks FROM blocks", *fact_ctes()
)

BLOCK_ROUNDING_SQL = with_ctes(
    "SELECT version_season, castaway_id, episode, blocks, screen_blocks, likely_screen_time FROM rounded",
    *fact_ctes(),
)

BLOCK_SIZE_SENSITIVITY_SQL = with_ctes(
    """
SELECT f.version_season, f.castaway_id, f.episode, r.raw_seconds,
       f.screen_time AS st_5, f30.screen_time AS st_30, f60.screen_time AS st_60
FROM fact f
JOIN b30_fact f30 USING (version_season, castaway_id, episode)
JOIN b60_fact f60 USING (version_season, castaway_id, episode)
JOIN (SELECT version_season, castaway_id, episode, CAST(sum(screen_blocks) AS BIGINT) AS raw_seconds
      FROM blocks GROUP BY ALL) r USING (version_season, castaway_id, episode)
""",
    *fact_ctes(),
    blocks_sql(30, q="b30_"),
    blocks_sql(60, q="b60_"),
)

ROUNDING_GAIN_SQL = with_ctes(
    """
SELECT version_season, castaway_id, episode,
       CAST(sum(screen_blocks) AS BIGINT) AS raw_seconds,
       CAST(sum(likely_screen_time) AS BIGINT) AS screen_time,
       CAST(sum(likely_screen_time) - sum(screen_blocks) AS BIGINT) AS gain,
       count(*) AS n_blocks,
       count(*) FILTER (WHERE likely_screen_time > screen_blocks) AS blocks_rounded_up
FROM rounded GROUP BY ALL
""",
    *fact_ctes(),
)
