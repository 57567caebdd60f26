"""The fact as it stood after each landing day.

Frames land late, so a published figure may change. The history is worked out from
each frame once, not from the whole fact of every day: an episode's sampling
interval can only shrink as frames land, so it has a few spans with one interval
each. Within a span, every frame adds its seconds from the day on which it landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screentime.operators.blocks import _check_block_size, occurrences, on_grid, round_block
from screentime.operators.frames import KEYS, distinct_frames
from screentime.operators.intervals import CHUNK, _with_chunk, episode_sampling_interval, ok_intervals


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def _smallest_gaps(seconds: DataFrame) -> DataFrame:
    """One row per episode: its smallest gap over all frames, a day since which
    that gap is known, and the day that brought a second frame at one second
    (``ends``: there is no interval from then on)."""
    in_chunk = Window.partitionBy(*KEYS, CHUNK).orderBy("episode_ts", "day")
    at = F.struct("episode_ts", "day")
    gap = lambda to, since: F.struct((to["episode_ts"] - since["episode_ts"]).alias("gap"), F.greatest(to["day"], since["day"]).alias("day"))
    pairs = _with_chunk(seconds).withColumn("at", at).withColumn("pair", gap(F.col("at"), F.lag("at").over(in_chunk)))
    chunks = pairs.groupBy(*KEYS, CHUNK).agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.min(F.when(F.col("pair.gap") > 0, F.col("pair"))).alias("pair"),
        F.min(F.when(F.col("pair.gap") == 0, F.col("pair.day"))).alias("ends"),
    )
    before = F.lag("last").over(Window.partitionBy(*KEYS).orderBy(CHUNK))
    chunks = chunks.withColumn("before", before)
    across = F.when(F.col("before").isNotNull(), gap(F.col("first"), F.col("before")))
    smallest = chunks.groupBy(*KEYS).agg(F.min(F.least("pair", across)).alias("pair"), F.min("ends").alias("ends"))
    return smallest.where("pair is not null").select(*KEYS, F.col("pair.gap").alias("sampling_interval"), F.col("pair.day").alias("since"), "ends")


def interval_spans(seconds: DataFrame) -> DataFrame:
    """The sampling intervals that each episode has had: ``sampling_interval``,
    ``since`` (its first day) and ``until`` (the day that ended it, or null),
    from the second and landing day of each distinct frame.

    The smallest gap of all is mostly known from the first days on. Only the
    days before it are worked out one by one, from the frames landed until then."""
    smallest = _smallest_gaps(seconds)
    open_on = lambda day: F.col("ends").isNull() | (F.col(day) < F.col("ends"))
    early = seconds.select(*KEYS, F.col("day").alias("revised")).distinct().join(smallest, KEYS)
    early = early.where((F.col("revised") < F.col("since")) & open_on("revised")).select(*KEYS, "revised")
    # A day's state is a season of its own to the intervals: its code is followed by the day.
    known = seconds.join(early, KEYS).where("day <= revised")
    known = known.withColumn("version_season", F.concat_ws("@", "version_season", "revised"))
    found = ok_intervals(episode_sampling_interval(known)).select(
        F.substring_index("version_season", "@", 1).alias("version_season"),
        "episode",
        "sampling_interval",
        F.substring_index("version_season", "@", -1).cast("date").alias("since"),
    )
    spans = found.unionByName(smallest.where(open_on("since")).drop("ends"))
    spans = spans.groupBy(*KEYS, "sampling_interval").agg(F.min("since").alias("since"))
    following = F.lead("since").over(Window.partitionBy(*KEYS).orderBy("since"))
    return spans.withColumn("until", following).join(smallest.select(*KEYS, "ends"), KEYS).select(
        *KEYS, "sampling_interval", "since", F.coalesce("until", "ends").alias("until")
    )


def fact_revision_history(log: DataFrame, block_size: int = 5) -> DataFrame:
    """Validity spans of every value that the fact has had: version_season,
    castaway_id, episode, valid_from (the landing day that brought the value),
    valid_to (the day that changed or removed it; null while it holds) and
    screen_time. A value that comes back starts a new span."""
    b = _check_block_size(block_size)
    frames = distinct_frames(log).withColumn("day", utc_day(F.col("landed_at")))
    spans = interval_spans(frames.select(*KEYS, "episode_ts", "day"))
    counted = on_grid(frames.select(*KEYS, "episode_ts", "day", "ids").join(spans, KEYS))
    counted = counted.where(F.col("until").isNull() | (F.col("day") < F.col("until")))
    person = ["version_season", "castaway_id", "episode"]
    span = [*person, "sampling_interval", "until"]
    shown = occurrences(counted, F.greatest("day", "since").alias("valid_from"), "until").withColumn("block", F.floor(F.col("episode_ts") / b))
    # Everything below groups by person and episode or finer, so rows are dealt out once.
    added = shown.drop("episode_ts").repartition(*person).groupBy(*span, "block", "valid_from").agg(F.sum("sampling_interval").cast("bigint").alias("seconds"))
    total = F.sum("seconds").over(Window.partitionBy(*span, "block").orderBy("valid_from"))
    added = added.withColumn("total", total)
    gain = round_block(F.col("total"), b) - round_block(F.col("total") - F.col("seconds"), b)
    of_span = Window.partitionBy(*span).orderBy("valid_from")
    values = added.groupBy(*span, "valid_from").agg(F.sum(gain).alias("gain")).select(
        *person,
        "valid_from",
        F.coalesce(F.lead("valid_from").over(of_span), "until").alias("valid_to"),
        F.sum("gain").over(of_span).alias("screen_time"),
    )
    of_person = Window.partitionBy(*person).orderBy("valid_from")
    goes_on = (F.lag("valid_to").over(of_person) == F.col("valid_from")) & (F.lag("screen_time").over(of_person) == F.col("screen_time"))
    dated = values.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(of_person))
    return dated.groupBy(*person, "run").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to"), F.first("screen_time").alias("screen_time")
    ).drop("run")
