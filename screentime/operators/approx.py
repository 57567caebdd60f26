"""Cheap monitoring figures: approximate distinct labels, approximate
screen-time quantiles, and season totals estimated from a sample of frames.

The approximations are mergeable sketches (HyperLogLog++ and a quantile
summary) built per task and combined, so their cost does not depend on how
the rows are spread over keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screentime.functions import episode_of, season_of
from screentime.operators.blocks import screen_time_fact
from screentime.operators.frames import distinct_frames
from screentime.operators.intervals import episode_sampling_interval, ok_intervals


def approx_distinct_faces(frames: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per season: exact distinct frames and the approximate number of
    distinct label texts (case-sensitive)."""
    n_frames = frames.groupBy("version_season").agg(F.count(F.lit(1)).alias("n_frames"))
    labels = (
        frames.select("version_season", F.explode("faces").alias("label"))
        .groupBy("version_season")
        .agg(F.approx_count_distinct("label", relative_sd).alias("approx_labels"))
    )
    return n_frames.join(labels, "version_season", "left").select(
        "version_season",
        "n_frames",
        F.coalesce(F.col("approx_labels"), F.lit(0)).cast("bigint").alias("approx_labels"),
    )


def approx_screen_time_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per season: fact rows and approximate 50th, 90th and 99th percentiles
    of person-episode screen time (rank error about n / accuracy)."""
    q = F.percentile_approx("screen_time", [0.5, 0.9, 0.99], accuracy)
    per = fact.groupBy("version_season").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select(
        "version_season",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def sampled_screen_estimate(log: DataFrame, fraction: float = 0.1, seed: int = 7, block_size: int = 5) -> DataFrame:
    """Estimate season screen totals per person from a sample of episodes.

    Only episodes with a sampling interval count, as others have no screen time;
    finding them takes copy removal and intervals over the whole log. Of each
    season, the first ``fraction`` of these episodes (rounded up, so at least
    one) by a hash of season, episode number and the seed is sampled. Every
    frame of a sampled episode is kept, so intervals and block rounding are
    exact there; labels and blocks are computed on the sampled rows only.
    Season totals are scaled up by the ratio of the season's episodes with an
    interval to its sampled episodes. A rerun with the same seed picks the same
    sample.

    Columns: version_season, castaway_id, sample_fraction, n_episodes,
    n_sampled_episodes, sampled_screen_time, est_screen_time.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"fraction must be in (0, 1], got {fraction!r}")
    file = F.col("file")
    season, episode = season_of(file), episode_of(file)
    episodes = ok_intervals(episode_sampling_interval(distinct_frames(log)))
    season_rows = Window.partitionBy("version_season")
    place = F.row_number().over(season_rows.orderBy(F.xxhash64("version_season", "episode", F.lit(seed)), "episode"))
    ranked = episodes.select("version_season", "episode", place.alias("_place"), F.count(F.lit(1)).over(season_rows).alias("n_episodes"))
    sampled = ranked.where(F.col("_place") <= F.ceil(F.col("n_episodes") * fraction))
    seasons = sampled.groupBy("version_season").agg(
        F.first("n_episodes").alias("n_episodes"), F.count(F.lit(1)).alias("n_sampled_episodes")
    )
    chosen = sampled.select(F.col("version_season").alias("_season"), F.col("episode").alias("_episode"))
    fact = screen_time_fact(log.join(chosen, (season == F.col("_season")) & (episode == F.col("_episode")), "left_semi"), block_size)
    per = fact.groupBy("version_season", "castaway_id").agg(F.sum("screen_time").alias("sampled_screen_time"))
    scale = F.col("n_episodes") / F.col("n_sampled_episodes")
    return per.join(seasons, "version_season").select(
        "version_season",
        "castaway_id",
        F.lit(fraction).alias("sample_fraction"),
        "n_episodes",
        "n_sampled_episodes",
        F.col("sampled_screen_time").cast("bigint").alias("sampled_screen_time"),
        (F.col("sampled_screen_time") * scale).alias("est_screen_time"),
    )
