"""Reports from the saved facts table, without going back to the frame log.

Only the partitions of the seasons and intervals asked for are read, and screen
times of different intervals are never added together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentime.functions import title_case
from screentime.operators.reports import SEASON_ID, exit_totals, interview_totals
from screentime.plans.store import read_facts

SAVED = ["version_season", "sampling_interval"]


def saved_facts(spark: SparkSession, facts_path: str, season: str | None = None, intervals: tuple[int, ...] = ()) -> DataFrame:
    """Saved rows of a season (any case) and of some intervals; by default of all."""
    facts = read_facts(spark, facts_path)
    if season is not None:
        facts = facts.where(F.col("version_season") == season.strip().upper())
    return facts.where(F.col("sampling_interval").isin(*intervals)) if intervals else facts


def saved_fact_reports(
    spark: SparkSession, facts_path: str, confessionals: DataFrame, castaways: DataFrame, season: str | None = None, interval: int | None = None
) -> DataFrame:
    """The interview report and the exit report of each saved season and
    interval, one below the other, with screen_time in seconds."""
    facts = saved_facts(spark, facts_path, season, () if interval is None else (interval,))
    missing = lambda kind, name: F.lit(None).cast(kind).alias(name)
    interviews = interview_totals(facts, confessionals, *SAVED).select(
        F.lit("interviews").alias("report"),
        *SAVED,
        missing("string", "castaway_id"),
        F.col("castaway").alias("label"),
        missing("int", "exit_episode"),
        "screen_time",
        "confessional_count",
    )
    exits = exit_totals(facts, castaways, *SAVED).select(
        F.lit("exits").alias("report"),
        *SAVED,
        "castaway_id",
        F.col("full_name").alias("label"),
        F.col("episode").alias("exit_episode"),
        F.col("total_screen_time").alias("screen_time"),
        missing("bigint", "confessional_count"),
    )
    return interviews.unionByName(exits)


def saved_interval_comparison(
    spark: SparkSession, facts_path: str, castaways: DataFrame, season: str | None = None, intervals: tuple[int, int] | None = None
) -> DataFrame:
    """Each person's screen minutes under two saved intervals of a season, the
    first as x, the second as y. By default every pair of every season's
    intervals, the smaller as x. Null where an interval has no row of the person."""
    if intervals is not None and (len(intervals) != 2 or intervals[0] == intervals[1]):
        raise ValueError(f"compare two different intervals, got {intervals!r}")
    facts = saved_facts(spark, facts_path, season, intervals or ())
    names = castaways.select(*SEASON_ID, F.col("full_name").alias("name"))
    name = F.coalesce("name", title_case(F.col("castaway_id"))).alias("full_name")
    totals = facts.join(names, SEASON_ID, "left").groupBy(*SAVED, "castaway_id", name).agg(F.sum("screen_time").alias("seconds"))
    saved = facts.select(*SAVED).distinct()
    x, y = (saved.select("version_season", F.col("sampling_interval").alias(c)) for c in ("interval_x", "interval_y"))
    pairs = x.join(y, "version_season")
    if intervals is None:
        pairs = pairs.where("interval_x < interval_y")
    else:
        pairs = pairs.where((F.col("interval_x") == intervals[0]) & (F.col("interval_y") == intervals[1]))
    minutes = lambda c: (F.sum(F.when(F.col("sampling_interval") == F.col(f"interval_{c}"), F.col("seconds"))) / F.lit(60.0)).alias(c)
    both = totals.join(pairs, "version_season").where("sampling_interval in (interval_x, interval_y)")
    return both.groupBy("version_season", "interval_x", "interval_y", "castaway_id", "full_name").agg(minutes("x"), minutes("y"))
