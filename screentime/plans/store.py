"""Saved screen-time tables on Parquet and the jobs that maintain them.

Tables:

* current table: the fact, one version per season, partitioned by
  ``version_season``;
* facts table: the fact with ``sampling_interval``, partitioned by
  ``version_season`` and ``sampling_interval``. Each write adds its partitions
  in a folder of its own and then publishes, in one small file, which
  partitions now make up the table;
* episode table: the fact kept current by the daily upsert. Each write adds one
  partition with the rows of the episodes it replaces, and a marker row with a
  NULL id for each of them. Readers take an episode from its newest write and
  drop the markers, so an episode that yields nothing loses its rows;
* history: versions of the merged history, partitioned by ``history_version``;
  a new version becomes visible only when its write commits.

Writes of the other tables replace partitions with dynamic partition overwrite.
Rerunning a job gives the same table, and partitions it does not produce stay
untouched.
No job reads and overwrites the same path in one run.
"""

from __future__ import annotations

from collections.abc import Iterable
import datetime as dt
import math
import time
from urllib.parse import unquote
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screentime.functions import label_ids
from screentime.operators.blocks import FACT_COLUMNS, fact_from_frames, labelled_fact
from screentime.operators.frames import KEYS, distinct_frames, parsed_rows, unparsed_rows
from screentime.operators.intervals import episode_sampling_interval, season_interval_label
from screentime.operators.quality import quality_counts, quality_report
from screentime.operators.timeline import TIMELINE_COLUMNS
from screentime.session import staged
from screentime.sources.tables import FACT, FACT_HISTORY

FACTS_BY_INTERVAL = T.StructType(
    [
        T.StructField("castaway_id", T.StringType()),
        T.StructField("episode", T.IntegerType()),
        T.StructField("screen_time", T.LongType()),
        T.StructField("version_season", T.StringType()),
        T.StructField("sampling_interval", T.IntegerType()),
    ]
)

#: Published states of the facts table: its partitions and the folder of each.
FACTS_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot", T.LongType()),
        T.StructField(
            "partitions",
            T.ArrayType(T.StructType([T.StructField("folder", T.StringType()), *FACTS_BY_INTERVAL.fields[3:]])),
        ),
    ]
)

QUALITY_TABLE = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("episode", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("version_season", T.StringType()),
    ]
)

PROGRESS = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


def _overwrite_partitions(df: DataFrame, path: str, *partition_by: str | int) -> None:
    """Replace the partitions that ``df`` has rows of. Rows are gathered by
    partition first, so that not every task writes a file into each; adaptive
    execution splits a partition that is too large for one task. As in
    ``DataFrame.repartition``, a number of tasks may come first."""
    if isinstance(partition_by[0], int):
        gathered, partition_by = df.repartition(*partition_by), partition_by[1:]
    else:
        gathered = df.hint("rebalance", *(F.col(c) for c in partition_by))
    (
        gathered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _read(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty table of ``schema`` when no
    write has created it yet (a job whose input gave no rows)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _emptied(rows: DataFrame, schema: T.StructType, path: str, seasons: list[str], *partition_by: str) -> DataFrame:
    """A marker row for each partition that the table at ``path`` has of the
    seasons and ``rows`` has not, so that a write of both empties it. Readers
    drop markers: they have partition columns only."""
    spark = rows.sparkSession
    held = _read(spark, schema, path).where(F.col("version_season").isin(*seasons)).select(*partition_by).distinct()
    held = spark.createDataFrame(held.collect(), T.StructType([schema[c] for c in partition_by]))
    return held.join(rows, list(partition_by), "left_anti")


def season_filter(season: str):
    """Rows of one season. The prefix test on the raw file name is implied by
    the exact test and can be pushed to the Parquet scan."""
    code = season.strip()
    return F.col("file").startswith(code.lower()), F.col("version_season") == F.lit(code.upper())


# ---------------------------------------------------------------- current table


def write_current(fact: DataFrame, path: str, seasons: Iterable[str] = ()) -> None:
    """Replace the seasons present in ``fact`` in the current table, and those
    named in ``seasons`` even if ``fact`` has no rows of them: each gets a
    marker row without an episode, which readers drop."""
    rows = fact.select(*FACT_COLUMNS)
    if named := [(s,) for s in seasons]:
        markers = fact.sparkSession.createDataFrame(named, "version_season string")
        rows = rows.unionByName(markers, allowMissingColumns=True)
    _overwrite_partitions(rows, path, "version_season")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([f for f in FACT.fields if f.name != "version_season"] + [FACT["version_season"]])
    return _read(spark, schema, path).where(F.col("episode").isNotNull()).select(*FACT_COLUMNS)


def season_fact(log: DataFrame, season: str, block_size: int = 5) -> DataFrame:
    """Fact rows of one season (any case), reading only that season's rows."""
    prefix, exact = season_filter(season)
    frames = distinct_frames(log.where(prefix)).where(exact)
    return fact_from_frames(frames, block_size)


def season_fact_refresh(
    spark: SparkSession, log: DataFrame, season: str, current_path: str, block_size: int = 5
) -> DataFrame:
    """Recompute one season and replace only its partition of the current table.

    Returns the season's rows read back from the table."""
    write_current(season_fact(log, season, block_size), current_path, [season.strip().upper()])
    return read_current(spark, current_path).where(F.col("version_season") == season.strip().upper())


# ---------------------------------------------------------------- facts table


def facts_by_interval(log: DataFrame, block_size: int = 5) -> DataFrame:
    """Fact rows tagged with their season's interval label (seasons without a
    label are left out)."""
    return labelled_fact(log, block_size).where("sampling_interval is not null and episode is not null")


def save_labelled(labelled: DataFrame, facts_path: str) -> None:
    """Write rows of :func:`labelled_fact` to the facts table. Seasons that have
    no label lose their saved rows."""
    unlabelled = labelled.where("sampling_interval is null").select("version_season").distinct()
    rows = labelled.where("sampling_interval is not null and episode is not null")
    write_facts(rows, facts_path, [r[0] for r in unlabelled.collect()])


def _published_facts(spark: SparkSession, path: str) -> tuple[int, list[tuple[str, str, int | None]]]:
    """The newest snapshot's number, and the folder, season and interval of each
    of its partitions (a season has a few)."""
    newest = _read(spark, FACTS_SNAPSHOTS, f"{path}/snapshots").agg(F.max("snapshot"), F.max_by("partitions", "snapshot")).first()
    return newest[0] or 0, [tuple(p) for p in newest[1] or []]


def write_facts(rows: DataFrame, path: str, seasons: Iterable[str] = ()) -> None:
    """Replace the partitions present in ``rows``, and drop all others of the
    named ``seasons``.

    Readers see the whole change or nothing of it. A write that stops early
    leaves the table as it was, and a reader that has begun keeps the rows it
    began with. One writer at a time. Folders below ``rows`` that the newest
    snapshot does not name may be deleted when no reader uses them any more."""
    spark, keys = rows.sparkSession, ["version_season", "sampling_interval"]
    before, partitions = _published_facts(spark, path)
    write = max(time.time_ns(), before + 1)
    folder = f"{path}/rows/write={write}"
    # Many seasons have few rows each, so files, not bytes, are dealt out to the tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _overwrite_partitions(rows.select(*FACTS_BY_INTERVAL.fieldNames()), folder, tasks, *keys)
    files = spark.read.schema(FACTS_BY_INTERVAL).parquet(folder).groupBy(*keys).agg(F.min("_metadata.file_path"))
    new = {(season, interval): "/".join(unquote(file).split("/")[-4:-1]) for season, interval, file in files.collect()}
    dropped = set(seasons)
    kept = [p for p in partitions if p[1:] not in new and p[1] not in dropped]
    snapshot = spark.createDataFrame([(write, kept + [(place, *key) for key, place in new.items()])], FACTS_SNAPSHOTS)
    snapshot.coalesce(1).write.mode("append").parquet(f"{path}/snapshots")


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The facts table as last published. Only its own partitions are read."""
    columns = [*FACTS_BY_INTERVAL.fieldNames()[3:], *FACTS_BY_INTERVAL.fieldNames()[:3]]
    _, partitions = _published_facts(spark, path)
    if not partitions:
        return spark.createDataFrame([], FACTS_BY_INTERVAL).select(*columns)
    schema = T.StructType([*FACTS_BY_INTERVAL.fields, T.StructField("write", T.LongType())])
    folders = [f"{path}/rows/{folder}" for folder, *_ in partitions]
    return spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*folders).select(*columns)


def facts_by_interval_write(spark: SparkSession, log: DataFrame, facts_path: str, block_size: int = 5) -> DataFrame:
    """Write every season's fact under its interval label; return the table.

    A season that has lost its label (its first episode can't be used any more)
    loses its saved rows."""
    save_labelled(staged(labelled_fact(log, block_size), "labelled-fact"), facts_path)
    return read_facts(spark, facts_path)


def fact_slice(spark: SparkSession, facts_path: str, season: str, interval: int) -> DataFrame:
    """One season at one interval from the facts table; only that partition is
    read (both are partition columns)."""
    return read_facts(spark, facts_path).where(
        (F.col("version_season") == season.strip().upper()) & (F.col("sampling_interval") == interval)
    )


# ---------------------------------------------------------------- timeline

TIMELINE = T.StructType(
    [
        T.StructField("season_ts", T.LongType()),
        T.StructField("episode", T.IntegerType()),
        T.StructField("episode_ts", T.IntegerType()),
        T.StructField("castaway_id", T.StringType()),
        T.StructField("screen_time", T.LongType()),
        T.StructField("version_season", T.StringType()),
    ]
)


def write_timeline(rows: DataFrame, path: str) -> None:
    """Replace the seasons present in ``rows`` in the published data set."""
    _overwrite_partitions(rows.select(*TIMELINE.fieldNames()), path, "version_season")


def read_timeline(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, TIMELINE, path).select(*TIMELINE_COLUMNS)


# ---------------------------------------------------------------- history


def merge_history(new: DataFrame, history: DataFrame) -> DataFrame:
    """New rows plus the history of every season the new rows lack.

    History rows with a NULL season or id are dropped; other history rows are
    kept as they are, copies included. Columns in history order."""
    seasons = new.select("version_season").distinct()
    kept = (
        history.where(F.col("version_season").isNotNull() & F.col("castaway_id").isNotNull())
        .join(seasons, "version_season", "left_anti")
        .select(*FACT_HISTORY.fieldNames())
    )
    return kept.unionByName(new.select(*FACT_HISTORY.fieldNames()))


def write_history_version(merged: DataFrame, root: str) -> int:
    """Append ``merged`` as a new version of the history table and return the
    version number. Readers of the latest version keep seeing the previous one
    until this write commits."""
    version = int(time.time() * 1000)
    merged.withColumn("history_version", F.lit(version)).write.mode("append").partitionBy("history_version").parquet(
        root
    )
    return version


def read_history_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    schema = T.StructType(FACT_HISTORY.fields + [T.StructField("history_version", T.LongType())])
    table = spark.read.schema(schema).parquet(root)
    if version is None:
        version = table.agg(F.max("history_version")).first()[0]
    return table.where(F.col("history_version") == version).select(*FACT_HISTORY.fieldNames())


def fact_history_merge(
    spark: SparkSession, log: DataFrame, history: DataFrame, history_root: str, block_size: int = 5
) -> DataFrame:
    """Merge the fresh fact into the history and save it as a new version."""
    from screentime.operators.blocks import screen_time_fact

    version = write_history_version(merge_history(screen_time_fact(log, block_size), history), history_root)
    return read_history_version(spark, history_root, version)


# ---------------------------------------------------------------- progress


def record_progress(spark: SparkSession, path: str, steps: list[str]) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(s, now) for s in steps], PROGRESS).write.mode("append").parquet(path)


def finished_steps(spark: SparkSession, path: str) -> set[str]:
    if not _exists(spark, path):
        return set()
    return {r["step"] for r in spark.read.schema(PROGRESS).parquet(path).select("step").distinct().collect()}


# ---------------------------------------------------------------- backfill


STAGED = "staged"
FINISHED = "finished"
#: The step that saves the quality rows whose file name gives no season.
NO_SEASON = "no season"
#: Seasons that a batch has at least, and the most batches of a run.
LEAST_PER_BATCH, MOST_BATCHES = 25, 20


def season_batches(seasons: list[str], per_batch: int | None = None) -> list[list[str]]:
    """The seasons in batches of ``per_batch``. A batch costs a dozen small jobs
    however few seasons it has, so by default batches grow with the log."""
    size = per_batch or max(LEAST_PER_BATCH, math.ceil(len(seasons) / MOST_BATCHES))
    return [seasons[start : start + size] for start in range(0, len(seasons), size)]


def all_seasons_backfill(
    spark: SparkSession,
    log: DataFrame,
    current_path: str,
    facts_path: str,
    quality_path: str,
    progress_path: str,
    block_size: int = 5,
    seasons_per_batch: int | None = None,
    staging_path: str | None = None,
) -> DataFrame:
    """Rebuild the current and facts tables and the quality report for every
    season of the log.

    One pass over the log computes the fact (with each season's interval
    label) and the quality report and stages them, partitioned by season, in
    ``staging_path`` (default: beside the progress table); the step is
    recorded when its write has committed. Then batches of
    ``seasons_per_batch`` seasons (see :func:`season_batches`) are copied from the staged tables (reading
    only their partitions) into the current table, the facts table and the
    quality report, each batch recorded after its writes. A restart skips
    what is recorded and rewrites (idempotently) a batch stopped midway.

    Steps and staged tables belong to one run. A run that was stopped after
    staging is completed by the next call, from what it had staged; after a
    finished run the next call reads the log again. Staged tables of finished
    runs are not read again and may be deleted.

    Seasons absent from the log keep their partitions. Returns the current
    table's rows of the log's seasons."""
    staging = (staging_path or progress_path.rstrip("/") + "_staging").rstrip("/")
    steps = {tuple(s.split(":", 1)) for s in finished_steps(spark, progress_path) if ":" in s}
    stopped = {run for run, step in steps if step == STAGED} - {run for run, step in steps if step == FINISHED}
    run = max(stopped, default=uuid.uuid4().hex[:12])
    done = {step for of, step in steps if of == run}
    record = lambda names: record_progress(spark, progress_path, [f"{run}:{name}" for name in names])
    staged_fact, staged_quality = f"{staging}/{run}/fact", f"{staging}/{run}/quality"
    if STAGED not in done:
        frames = distinct_frames(log)
        labels = season_interval_label(episode_sampling_interval(frames))
        fact = fact_from_frames(frames, block_size).join(labels, "version_season", "left")
        write_facts(fact, staged_fact)
        _overwrite_partitions(quality_report(log), staged_quality, "version_season")
        record([STAGED])
    staged = read_facts(spark, staged_fact)
    staged_checks = _read(spark, QUALITY_TABLE, staged_quality)
    named = staged.select("version_season").union(staged_checks.select("version_season")).where("version_season is not null")
    seasons = sorted(r[0] for r in named.distinct().collect())
    if NO_SEASON not in done:
        quality = staged_checks.where(F.col("version_season").isNull())
        _overwrite_partitions(quality.select("check", "version_season", "episode", "n"), quality_path, "version_season")
        record([NO_SEASON])
    for batch in season_batches([s for s in seasons if s not in done], seasons_per_batch):
        rows = staged.where(F.col("version_season").isin(*batch))
        write_current(rows, current_path, batch)
        write_facts(rows.where(F.col("sampling_interval").isNotNull()), facts_path, batch)
        quality = staged_checks.where(F.col("version_season").isin(*batch)).select("check", "version_season", "episode", "n")
        emptied = _emptied(quality, QUALITY_TABLE, quality_path, batch, "version_season")
        _overwrite_partitions(quality.unionByName(emptied, allowMissingColumns=True), quality_path, "version_season")
        record(batch)
    record([FINISHED])
    return read_current(spark, current_path).where(F.col("version_season").isin(*seasons))


def read_quality_report(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, QUALITY_TABLE, path).where(F.col("check").isNotNull()).select("check", "version_season", "episode", "n")


def write_quality_report(log: DataFrame, path: str) -> None:
    """Save the quality report beside the fact, one partition per season
    (rows without a parsed season go to the NULL-season partition). Seasons of
    the log without a problem lose their old rows."""
    counts = staged(quality_counts(log), "quality-counts")  # zeros too: they name every season of the log
    rows = counts.where(F.col("n") > 0)
    parsed = counts.where(F.col("check") != "unparsed_name")
    seasons = [r[0] for r in parsed.select("version_season").distinct().collect()]
    emptied = _emptied(rows, QUALITY_TABLE, path, seasons, "version_season")
    _overwrite_partitions(rows.unionByName(emptied, allowMissingColumns=True), path, "version_season")


# ---------------------------------------------------------------- daily upsert

EPISODE_TABLE = T.StructType(
    [
        T.StructField("castaway_id", T.StringType()),
        T.StructField("screen_time", T.LongType()),
        T.StructField("version_season", T.StringType()),
        T.StructField("episode", T.IntegerType()),
        T.StructField("write", T.LongType()),
    ]
)


def newest_rows(table: DataFrame, write: str) -> DataFrame:
    """Each episode's rows of its newest ``write``."""
    newest = F.max(write).over(Window.partitionBy(*KEYS))
    return table.withColumn("_newest", newest).where(F.col(write) == F.col("_newest")).drop("_newest")


def read_episode_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest fact of each episode, without the markers."""
    return newest_rows(_read(spark, EPISODE_TABLE, path), "write").where(F.col("castaway_id").isNotNull()).select(*FACT_COLUMNS)


def replace_episodes(fact: DataFrame, touched: DataFrame, path: str, write: int | None = None) -> None:
    """Replace the rows of the ``touched`` episodes with those in ``fact``.

    ``write`` numbers the change (default: above all earlier ones); the same
    number again replaces that change. One writer at a time."""
    if write is None:
        newest = _read(touched.sparkSession, EPISODE_TABLE, path).agg(F.max("write")).first()[0] or 0
        write = max(time.time_ns(), newest + 1)
    rows = fact.join(touched, KEYS, "left_semi").unionByName(touched.select(*KEYS), allowMissingColumns=True)
    _overwrite_partitions(rows.withColumn("write", F.lit(write).cast("bigint")).select(*EPISODE_TABLE.fieldNames()), path, "write")


def _day(col):
    return F.to_date(F.col(col))


EPISODE_FRAMES = T.StructType(
    [
        T.StructField("episode_ts", T.IntegerType()),
        T.StructField("file", T.StringType()),
        T.StructField("faces", T.ArrayType(T.StringType())),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("episode", T.IntegerType()),
        T.StructField("version_season", T.StringType()),
    ]
)


def read_episode_frames(spark: SparkSession, path: str) -> DataFrame:
    """Distinct frames landed so far, partitioned by season."""
    return _read(spark, EPISODE_FRAMES, path)


def land_new_frames(spark: SparkSession, rows: DataFrame, frames_path: str) -> DataFrame:
    """Append the distinct frames of ``rows`` that the frames table lacks
    (one row per new file-and-faces pair, with its earliest landing) and
    return the (season, episode) keys ``rows`` touch.

    Only the touched seasons' partitions of the frames table are read for
    the comparison (the join on the partition column prunes the rest).
    Landing the same rows again adds nothing."""
    parsed = parsed_rows(rows)
    # Saved, as several steps use it. Spark builds run-time partition filters from
    # filtered tables only; this filter keeps every season.
    touched = staged(parsed.select(*KEYS).distinct(), "touched").where(F.col("version_season") > "")
    pairs = (
        parsed
        .groupBy(*KEYS, "episode_ts", "file", "faces")
        .agg(F.min("landed_at").alias("landed_at"))
    )
    known = read_episode_frames(spark, frames_path).join(touched, KEYS, "left_semi").select("file", "faces")
    is_known = (pairs["file"] == known["file"]) & pairs["faces"].eqNullSafe(known["faces"])
    new = pairs.join(known, is_known, "left_anti")
    new = new.select(*EPISODE_FRAMES.fieldNames()).hint("rebalance", F.col("version_season"))
    new.write.mode("append").partitionBy("version_season").parquet(frames_path)
    return touched


def upsert_days(
    spark: SparkSession,
    log: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    path: str,
    frames_path: str,
    block_size: int = 5,
) -> None:
    """Apply the landing days ``first_day``..``last_day`` (UTC) to the episode
    table.

    Only those days' raw rows are read: their new distinct frames are landed
    in the frames table (partitioned by season), and the episodes
    they touch are recomputed from that table, which holds every frame landed
    so far, then replaced in the episode table. Applying a run of days at once
    leaves the same table as applying them one after the other; applying a
    day again lands nothing new and recomputes its episodes from everything
    known, so the table does not change."""
    day = _day("landed_at")
    rows = log.where((day >= F.lit(first_day)) & (day <= F.lit(last_day)))
    touched = land_new_frames(spark, rows, frames_path)
    frames = (
        read_episode_frames(spark, frames_path)
        .join(touched, KEYS, "left_semi")
        .withColumn("ids", label_ids(F.col("faces")))
    )
    replace_episodes(fact_from_frames(frames, block_size), touched, path)


def landing_days(log: DataFrame) -> list[dt.date]:
    """Distinct UTC landing days of the log (one small row per day)."""
    return sorted(r[0] for r in log.select(_day("landed_at").alias("d")).distinct().collect())


def last_finished_day(spark: SparkSession, progress_path: str) -> dt.date | None:
    return max((dt.date.fromisoformat(d) for d in finished_steps(spark, progress_path)), default=None)


def _frames_path(progress_path: str, frames_path: str | None) -> str:
    return frames_path or progress_path.rstrip("/") + "_frames"


def episode_fact_upsert(
    spark: SparkSession,
    log: DataFrame,
    path: str,
    progress_path: str,
    days_per_run: int = 1,
    block_size: int = 5,
    frames_path: str | None = None,
) -> DataFrame:
    """Run the daily upsert over every landing day after the last finished
    one, ``days_per_run`` days per table write, recording each finished day.
    The distinct frames landed so far are kept in ``frames_path`` (default:
    beside the progress table). Returns the episode table."""
    frames_path = _frames_path(progress_path, frames_path)
    last_done = last_finished_day(spark, progress_path)
    days = [d for d in landing_days(log) if last_done is None or d > last_done]
    for start in range(0, len(days), days_per_run):
        run = days[start : start + days_per_run]
        upsert_days(spark, log, run[0], run[-1], path, frames_path, block_size)
        record_progress(spark, progress_path, [d.isoformat() for d in run])
    return read_episode_table(spark, path)


def replay_day(
    spark: SparkSession,
    log: DataFrame,
    day: dt.date,
    path: str,
    progress_path: str,
    block_size: int = 5,
    frames_path: str | None = None,
) -> None:
    """Apply one landing day again (after a doubtful write, or to repair its
    episodes); the table ends as it was."""
    upsert_days(spark, log, day, day, path, _frames_path(progress_path, frames_path), block_size)


# ---------------------------------------------------------------- ingest


def clean_frames(log: DataFrame) -> DataFrame:
    """One row per distinct (file, faces) among rows whose name parses, with
    the earliest landing time of its copies."""
    return distinct_frames(log).select(*KEYS, "episode_ts", "file", "faces", "landed_at")


CLEAN_FRAMES = T.StructType(
    [
        T.StructField("episode", T.IntegerType()),
        T.StructField("episode_ts", T.IntegerType()),
        T.StructField("file", T.StringType()),
        T.StructField("faces", T.ArrayType(T.StringType())),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("version_season", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)


def check_frame_schema(log: DataFrame) -> None:
    """Fail before writing when the input lacks a column or has another type."""
    from screentime.sources.tables import FRAME_LOG

    got = {f.name: f.dataType for f in log.schema.fields}
    for field in FRAME_LOG.fields:
        if field.name not in got:
            raise ValueError(f"frame log lacks column {field.name!r}")
        if got[field.name] != field.dataType:
            raise ValueError(f"frame log column {field.name!r} is {got[field.name]}, expected {field.dataType}")


def frame_log_ingest(spark: SparkSession, log: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Land the raw log: clean frames partitioned by season, and a quarantine
    of the rows whose name does not parse (each copy kept)."""
    check_frame_schema(log)
    _overwrite_partitions(clean_frames(log).select(*CLEAN_FRAMES.fieldNames()), clean_path, "version_season")
    unparsed_rows(log).select("file", "landed_at", "reason").write.mode("overwrite").parquet(quarantine_path)
    return read_clean_frames(spark, clean_path)


def read_clean_frames(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, CLEAN_FRAMES, path).select(*KEYS, "episode_ts", "file", "faces", "landed_at")
