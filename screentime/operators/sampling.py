"""How the sampling rate shapes the fact: the finer of two detector runs for each
episode, and what a coarser rate would have cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentime.operators.blocks import block_count, block_rounding, detections, fact_from_blocks, occurrences, on_grid, round_block
from screentime.operators.frames import KEYS, distinct_frames
from screentime.operators.intervals import episode_sampling_interval, ok_intervals


def best_run_fact(logs: dict[str, DataFrame], block_size: int = 5) -> DataFrame:
    """One fact from several detector runs: each episode comes whole from the run
    that sampled it most finely, the first named one if several did.

    Every run's log is cut to the episodes chosen from it before any detection
    is expanded. Columns of the fact, with source (the run's name) and the
    episode's sampling_interval there."""
    frames = {name: distinct_frames(log) for name, log in logs.items()}
    offers = None
    for place, (name, own) in enumerate(frames.items()):
        offer = ok_intervals(episode_sampling_interval(own)).select(*KEYS, F.struct("sampling_interval", F.lit(place).alias("place"), F.lit(name).alias("source")).alias("run"))
        offers = offer if offers is None else offers.unionByName(offer)
    chosen = offers.groupBy(*KEYS).agg(F.min("run").alias("run")).select(*KEYS, "run.source", "run.sampling_interval")
    found = None
    for name, own in frames.items():
        seen = occurrences(on_grid(own.join(chosen.where(F.col("source") == name), KEYS)))
        found = seen if found is None else found.unionByName(seen)
    return fact_from_blocks(block_rounding(block_count(found, block_size), block_size)).join(chosen, KEYS).select(
        "version_season", "castaway_id", "episode", "screen_time", "source", "sampling_interval"
    )


def coarser_sampling_cost(log: DataFrame, factors: tuple[int, ...] = (2, 5), block_size: int = 5) -> DataFrame:
    """For each season and factor k, the fact against the one that only every k-th
    frame would give: rows, rows missed altogether, both totals, and the mean
    absolute difference in seconds (a missed row counts as 0).

    All factors are summed side by side in one pass over the detections."""
    if not factors or any(isinstance(k, bool) or not isinstance(k, int) or k < 1 for k in factors):
        raise ValueError(f"factors must be positive whole numbers, got {factors!r}")
    i, ts = F.col("sampling_interval"), F.col("episode_ts")
    kept = lambda k: F.sum(F.when(ts % (i.cast("bigint") * k) == 0, i.cast("bigint") * k))
    blocks = detections(distinct_frames(log)).groupBy("version_season", "castaway_id", "episode", F.floor(ts / block_size).alias("block")).agg(
        F.sum(i.cast("bigint")).alias("all"), *(kept(k).alias(f"every_{k}") for k in factors)
    )
    total = lambda c: F.sum(round_block(F.col(c), block_size)).alias(c)  # null if no block has a kept frame
    rows = blocks.groupBy("version_season", "castaway_id", "episode").agg(total("all"), *(F.sum(F.when(F.col(f"every_{k}").isNotNull(), round_block(F.col(f"every_{k}"), block_size))).alias(f"every_{k}") for k in factors))
    thinned = F.explode(F.array(*(F.struct(F.lit(k).alias("factor"), F.col(f"every_{k}").alias("seconds")) for k in factors)))
    each = rows.select("version_season", "all", thinned.alias("thinned")).select("version_season", "all", "thinned.*")
    seconds = F.coalesce("seconds", F.lit(0).cast("bigint"))
    return each.groupBy("version_season", "factor").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("seconds").isNull(), 1)).alias("n_missed"),
        F.sum("all").alias("screen_time"),
        F.sum(seconds).alias("thinned_screen_time"),
        F.avg(F.abs(seconds - F.col("all"))).alias("mean_abs_diff"),
    )
