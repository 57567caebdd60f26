"""The cast in every episode they were still in the game, unseen people included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentime.functions import strict_sum
from screentime.operators.blocks import block_count, block_rounding, detections, fact_from_blocks
from screentime.operators.frames import KEYS, distinct_frames
from screentime.operators.intervals import episode_sampling_interval, ok_intervals

PERSON = ["version_season", "castaway_id"]


def cast_episode_panel(log: DataFrame, castaways: DataFrame, confessionals: DataFrame, block_size: int = 5) -> DataFrame:
    """One row per season, cast member and episode up to their exit (their latest
    one, if the cast list has several): exit_episode, screen_time (0 if never
    seen) and confessional_count (0 without a row, null if a count is missing).

    A face counts for the person whose whole label it has, id and short name,
    so hyphens in names lose nothing. Episodes need a sampling interval."""
    frames = distinct_frames(log)
    labels = castaways.select(*PERSON, F.concat_ws("-", "castaway_id", F.lower("castaway")).alias("label")).distinct()
    seen = detections(frames.withColumn("ids", F.col("faces"))).withColumnRenamed("castaway_id", "label").join(labels, ["version_season", "label"])
    fact = fact_from_blocks(block_rounding(block_count(seen, block_size), block_size))
    exits = castaways.groupBy(*PERSON).agg(F.max("episode").alias("exit_episode")).where("exit_episode is not null")
    in_game = exits.join(ok_intervals(episode_sampling_interval(frames)).select(*KEYS), "version_season").where("episode <= exit_episode")
    counts = confessionals.distinct().groupBy(*PERSON, "episode").agg(strict_sum(F.col("confessional_count")).alias("count"), F.lit(True).alias("asked"))
    nothing = F.lit(0).cast("bigint")
    return in_game.join(fact, [*PERSON, "episode"], "left").join(counts, [*PERSON, "episode"], "left").select(
        *PERSON,
        "episode",
        "exit_episode",
        F.coalesce("screen_time", nothing).alias("screen_time"),
        F.when(F.col("asked"), F.col("count")).otherwise(nothing).cast("bigint").alias("confessional_count"),
    )


def visibility_before_exit(panel: DataFrame) -> DataFrame:
    """Per show version and number of episodes before the exit: how visible
    people are, relative to the mean of all who were still in the game."""
    means = panel.groupBy("version_season", "episode").agg(F.avg("screen_time").alias("mean")).where("mean > 0")
    relative = panel.join(means, KEYS).select(
        F.regexp_extract("version_season", r"^\p{L}+", 0).alias("version"),
        (F.col("exit_episode") - F.col("episode")).alias("episodes_before_exit"),
        "screen_time",
        (F.col("screen_time") / F.col("mean")).alias("relative"),
    )
    return relative.groupBy("version", "episodes_before_exit").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("screen_time") == 0, 1)).alias("n_unseen"),
        F.avg("relative").alias("relative_screen_time"),
    )
