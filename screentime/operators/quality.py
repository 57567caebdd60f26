"""Input-quality checks: every problem that changes or removes screen time.

Each check is a plain aggregate; where a group of copies or a hot episode may
be large, the aggregate combines rows before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screentime.operators.blocks import fact_ctes
from screentime.operators.frames import KEYS, distinct_frames, parse_names, parsed_frames_sql, parsed_rows, rows_by_episode, unparsed_rows
from screentime.operators.intervals import episode_sampling_interval, interval_ctes
from screentime.operators.sql import with_ctes

SPECIAL_IDS = ["unknown", "host"]
DAY_MICROS = 24 * 3600 * 1_000_000
HOUR_MICROS = 3600 * 1_000_000

QUALITY_CHECKS = ["unparsed_name", "repeated_frame", "one_frame", "repeated_second", "second_zero", "off_grid"]


def episode_checks(frames: DataFrame) -> DataFrame:
    """Per season and episode of distinct frames: n_distinct, repeated_frame
    (copies beyond the first, from ``n_copies``), one_frame, repeated_second,
    second_zero and off_grid.

    Built from one row per second (frames combined per task before the
    shuffle) joined to one row per episode, so no step holds an episode's
    frames together."""
    seconds = frames.groupBy(*KEYS, "episode_ts").agg(
        F.count(F.lit(1)).alias("n_at_second"),
        F.sum(F.col("n_copies") - 1).alias("_extra"),
    )
    info = episode_sampling_interval(frames).select(*KEYS, "sampling_interval", "status")
    ok = F.col("status") == "ok"
    ts = F.col("episode_ts")
    i = F.col("sampling_interval")
    n = F.col("n_at_second")
    return (
        seconds.join(info, KEYS)
        .groupBy(*KEYS)
        .agg(
            F.sum(n).alias("n_distinct"),
            F.sum("_extra").cast("bigint").alias("repeated_frame"),
            F.max(F.when(F.col("status") == "one_frame", 1).otherwise(0)).cast("bigint").alias("one_frame"),
            F.count(F.when(n > 1, 1)).alias("repeated_second"),
            F.sum(F.when(ok & (ts == 0), n).otherwise(0)).cast("bigint").alias("second_zero"),
            F.sum(F.when(ok & (ts > 0) & (ts % i != 0), n).otherwise(0)).cast("bigint").alias("off_grid"),
        )
    )


def stack_checks(per_episode: DataFrame, checks: list[str]) -> DataFrame:
    """One row per check and episode (``check, version_season, episode, n``)
    from one column per check."""
    return per_episode.select(
        *KEYS,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("n")) for c in checks])
        ).alias("_c"),
    ).select(F.col("_c.check").alias("check"), *KEYS, F.col("_c.n").alias("n"))


def quality_report(log: DataFrame) -> DataFrame:
    """One row per check, season and episode with a positive count ``n``, see :func:`quality_counts`."""
    return quality_counts(log).where(F.col("n") > 0)


def quality_counts(log: DataFrame) -> DataFrame:
    """One row per check, season and episode with its count ``n``, which may be 0.

    unparsed_name: raw rows whose name lacks a part (season and episode as
    parsed, possibly NULL); repeated_frame: raw parsed rows minus distinct
    frames; one_frame: 1 per one-frame episode; repeated_second: seconds held
    by more than one distinct frame; second_zero and off_grid: frames of
    episodes with an interval at second 0, or at a positive second that is not
    a multiple of the interval.
    """
    unparsed = (
        parse_names(log)
        .where(F.col("version_season").isNull() | F.col("episode").isNull() | F.col("episode_ts").isNull())
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("unparsed_name").alias("check"), *KEYS, "n")
    )
    stacked = stack_checks(episode_checks(distinct_frames(log)), QUALITY_CHECKS[1:])
    return unparsed.unionByName(stacked)


def conflicting_frames(log: DataFrame) -> DataFrame:
    """Files delivered with at least two different face lists."""
    versions = rows_by_episode(log).groupBy("file", *KEYS, "episode_ts", "faces").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("landed_at").alias("_first"),
        F.max("landed_at").alias("_last"),
    )
    per_file = versions.groupBy("file", *KEYS, "episode_ts").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("_rows").alias("n_rows"),
        F.min("_first").alias("first_landed"),
        F.max("_last").alias("last_landed"),
    )
    return per_file.where(F.col("n_versions") >= 2)


def _micros_between(later, earlier):
    return F.unix_micros(later) - F.unix_micros(earlier)


def late_frames(log: DataFrame) -> DataFrame:
    """Episodes that received rows more than a day after their first row.

    n_late counts late raw rows; n_late_new the late rows whose file-and-faces
    pair had not landed before them; max_delay_hours the largest delay.
    """
    base = rows_by_episode(log).groupBy(*KEYS, "file", "faces", "landed_at").agg(F.count(F.lit(1)).alias("c"))
    earliest = lambda *of: F.min("landed_at").over(Window.partitionBy(*KEYS, *of))
    delay = _micros_between(F.col("landed_at"), F.col("first_landed"))
    late = base.withColumns({"first_landed": earliest(), "_pair_first": earliest("file", "faces")}).where(delay > DAY_MICROS)
    is_new = F.col("landed_at") == F.col("_pair_first")
    return late.groupBy(*KEYS, "first_landed").agg(
        F.sum("c").alias("n_late"),
        F.sum(F.when(is_new, F.col("c")).otherwise(0)).cast("bigint").alias("n_late_new"),
        (F.max(delay) / F.lit(float(HOUR_MICROS))).alias("max_delay_hours"),
    )


def landing_latency(log: DataFrame) -> DataFrame:
    """Per episode: raw rows, first and last arrival and the spread in hours."""
    per = parsed_rows(log).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    span = _micros_between(F.col("last_landed"), F.col("first_landed")) / F.lit(float(HOUR_MICROS))
    return per.select(*KEYS, "n_rows", "first_landed", "last_landed", span.alias("span_hours"))


def _size0(arr):
    return F.coalesce(F.size(arr), F.lit(0))


def unknown_face_rate(log: DataFrame) -> DataFrame:
    """Per episode: labels, labels naming 'unknown' or 'host', labels without an id."""
    frames = distinct_frames(log)
    ids = F.col("ids")
    per = frames.groupBy(*KEYS).agg(
        F.sum(_size0(ids)).cast("bigint").alias("n_labels"),
        F.sum(_size0(F.filter(ids, lambda x: x == "unknown"))).cast("bigint").alias("n_unknown"),
        F.sum(_size0(F.filter(ids, lambda x: x == "host"))).cast("bigint").alias("n_host"),
        F.sum(_size0(F.filter(ids, lambda x: x.isNull()))).cast("bigint").alias("n_no_id"),
    )
    share = F.when(F.col("n_labels") > 0, F.col("n_unknown") / F.col("n_labels"))
    return per.withColumn("unknown_share", share.cast("double"))


def frame_name_quarantine(logs: dict[str, DataFrame]) -> DataFrame:
    """Raw rows of each named log whose file name does not parse, with the reason."""
    out = None
    for source, log in logs.items():
        rows = unparsed_rows(log).select(F.lit(source).alias("source"), "file", "landed_at", "reason")
        out = rows if out is None else out.unionByName(rows)
    return out


def dimension_key_duplicates(castaways: DataFrame) -> DataFrame:
    """Cast-list keys (season, id) held by more than one row."""
    whole = castaways.groupBy(*castaways.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy("version_season", "castaway_id").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.array_sort(F.collect_set("episode")).alias("exits"),
    )
    return per_key.where(F.col("n_rows") >= 2)


def unmatched_fact_ids(fact: DataFrame, castaways: DataFrame) -> DataFrame:
    """Screen time of ids without a cast-list row in their season, by kind."""
    per = fact.groupBy("version_season", "castaway_id").agg(
        F.sum("screen_time").cast("bigint").alias("screen_time"),
        F.count(F.lit(1)).alias("n_episodes"),
    )
    season_keys = castaways.select("version_season", "castaway_id").distinct()
    unmatched = per.join(season_keys, ["version_season", "castaway_id"], "left_anti")
    known = castaways.select("castaway_id", F.lit(True).alias("_known")).distinct()
    joined = unmatched.join(known, "castaway_id", "left")
    kind = (
        F.when(F.col("castaway_id").isin(*SPECIAL_IDS), F.lit("special"))
        .when(F.col("_known"), F.lit("other_season"))
        .otherwise(F.lit("not_in_cast"))
    )
    return joined.select("version_season", "castaway_id", kind.alias("kind"), "screen_time", "n_episodes")


def exit_episodes(castaways: DataFrame) -> DataFrame:
    """Largest non-NULL exit episode per season and person."""
    return (
        castaways.where(F.col("episode").isNotNull())
        .groupBy("version_season", "castaway_id")
        .agg(F.max("episode").alias("exit_episode"))
    )


def after_exit_screen_time(fact: DataFrame, castaways: DataFrame) -> DataFrame:
    """Fact rows in episodes after the person's exit episode."""
    joined = fact.join(exit_episodes(castaways), ["version_season", "castaway_id"])
    return joined.where(F.col("episode") > F.col("exit_episode")).select(
        "version_season", "castaway_id", "episode", "exit_episode", "screen_time"
    )


def confessional_coverage(fact: DataFrame, confessionals: DataFrame) -> DataFrame:
    """Per season: person-episodes with screen time and interviews, or only one."""
    keys = ["version_season", "castaway_id", "episode"]
    screen = fact.where(~F.col("castaway_id").isin(*SPECIAL_IDS)).select(*keys, F.lit(True).alias("_s")).distinct()
    conf = confessionals.select(*keys, F.lit(True).alias("_c")).distinct()
    both = screen.join(conf, keys, "full")
    status = (
        F.when(F.col("_s") & F.col("_c"), F.lit("both"))
        .when(F.col("_s"), F.lit("screen_only"))
        .otherwise(F.lit("confessional_only"))
    )
    return both.groupBy("version_season", status.alias("status")).agg(F.count(F.lit(1)).alias("n_keys"))


def history_drift(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Added, removed and changed person-episode values against saved history."""
    keys = ["version_season", "episode", "castaway_id"]
    seasons = fact.select("version_season").distinct()
    old = (
        history.where(F.col("version_season").isNotNull() & F.col("castaway_id").isNotNull())
        .join(seasons, "version_season", "left_semi")
        .groupBy(*keys)
        .agg(F.max("screen_time").alias("old_screen_time"), F.count(F.lit(1)).alias("n_old_rows"))
        .withColumn("_old", F.lit(True))
    )
    new = fact.select(*keys, F.col("screen_time").alias("new_screen_time"), F.lit(True).alias("_new"))
    joined = new.join(old, keys, "full")
    status = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(
            (F.col("new_screen_time") != F.col("old_screen_time")) | (F.col("n_old_rows") > 1),
            F.lit("changed"),
        )
    )
    return joined.select(
        *keys,
        status.alias("status"),
        "old_screen_time",
        "new_screen_time",
        "n_old_rows",
    ).where(F.col("status").isNotNull())


# Reference SQL (DuckDB) of the checks, over the expressions of the frames,
# intervals and blocks modules.
QUALITY_REPORT_SQL = with_ctes(
    """
SELECT * FROM (
  SELECT 'unparsed_name' AS "check", version_season, episode, count(*) AS n
  FROM raw WHERE version_season IS NULL OR episode IS NULL OR episode_ts IS NULL GROUP BY ALL
  UNION ALL
  SELECT 'repeated_frame', p.version_season, p.episode, p.n - f.n
  FROM (SELECT version_season, episode, count(*) AS n FROM parsed GROUP BY ALL) p
  JOIN (SELECT version_season, episode, count(*) AS n FROM frames GROUP BY ALL) f USING (version_season, episode)
  UNION ALL
  SELECT 'one_frame', version_season, episode, 1 FROM eps WHERE status = 'one_frame'
  UNION ALL
  SELECT 'repeated_second', version_season, episode, count(*) FROM secs WHERE n > 1 GROUP BY ALL
  UNION ALL
  SELECT 'second_zero', f.version_season, f.episode, count(*)
  FROM frames f JOIN eps e USING (version_season, episode)
  WHERE e.status = 'ok' AND f.episode_ts = 0 GROUP BY ALL
  UNION ALL
  SELECT 'off_grid', f.version_season, f.episode, count(*)
  FROM frames f JOIN eps e USING (version_season, episode)
  WHERE e.status = 'ok' AND f.episode_ts > 0 AND f.episode_ts % e.sampling_interval <> 0 GROUP BY ALL
) WHERE n > 0
""",
    *interval_ctes(),
)

CONFLICTING_FRAMES_SQL = with_ctes(
    """
SELECT file, version_season, episode, episode_ts, count(*) AS n_versions, CAST(sum(r) AS BIGINT) AS n_rows,
       min(f) AS first_landed, max(l) AS last_landed
FROM (SELECT file, version_season, episode, episode_ts, faces, count(*) AS r,
             min(landed_at) AS f, max(landed_at) AS l
      FROM parsed GROUP BY ALL)
GROUP BY ALL HAVING count(*) >= 2
""",
    parsed_frames_sql(),
)

DIMENSION_KEY_DUPLICATES_SQL = """
SELECT version_season, castaway_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       coalesce(list_sort(list(DISTINCT episode) FILTER (WHERE episode IS NOT NULL)), []::INTEGER[]) AS exits
FROM (SELECT *, count(*) AS c FROM castaways GROUP BY ALL)
GROUP BY ALL HAVING sum(c) >= 2
"""

UNMATCHED_FACT_IDS_SQL = with_ctes(
    """
SELECT version_season, castaway_id,
       CASE WHEN castaway_id IN ('unknown', 'host') THEN 'special'
            WHEN castaway_id IN (SELECT castaway_id FROM castaways WHERE castaway_id IS NOT NULL) THEN 'other_season'
            ELSE 'not_in_cast' END AS kind,
       CAST(sum(screen_time) AS BIGINT) AS screen_time, count(*) AS n_episodes
FROM fact p
WHERE NOT EXISTS (SELECT 1 FROM castaways c
                  WHERE c.version_season = p.version_season AND c.castaway_id = p.castaway_id)
GROUP BY ALL
""",
    *fact_ctes(),
)

AFTER_EXIT_SCREEN_TIME_SQL = with_ctes(
    """
SELECT f.version_season, f.castaway_id, f.episode, x.exit_episode, f.screen_time
FROM fact f
JOIN (SELECT version_season, castaway_id, max(episode) AS exit_episode
      FROM castaways WHERE episode IS NOT NULL GROUP BY ALL) x USING (version_season, castaway_id)
WHERE f.episode > x.exit_episode
""",
    *fact_ctes(),
)

UNKNOWN_FACE_RATE_SQL = with_ctes(
    """
SELECT version_season, episode, n_labels, n_unknown, n_host, n_no_id,
       CASE WHEN n_labels > 0 THEN n_unknown / n_labels END AS unknown_share
FROM (
  SELECT version_season, episode,
         CAST(sum(coalesce(len(ids), 0)) AS BIGINT) AS n_labels,
         CAST(sum(coalesce(len(list_filter(ids, lambda x: x = 'unknown')), 0)) AS BIGINT) AS n_unknown,
         CAST(sum(coalesce(len(list_filter(ids, lambda x: x = 'host')), 0)) AS BIGINT) AS n_host,
         CAST(sum(coalesce(len(list_filter(ids, lambda x: x IS NULL)), 0)) AS BIGINT) AS n_no_id
  FROM frames GROUP BY ALL)
""",
    parsed_frames_sql(),
)

LANDING_LATENCY_SQL = with_ctes(
    """
SELECT version_season, episode, count(*) AS n_rows, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       (epoch_us(max(landed_at)) - epoch_us(min(landed_at))) / 3600e6 AS span_hours
FROM parsed GROUP BY ALL
""",
    parsed_frames_sql(),
)

LATE_FRAMES_SQL = with_ctes(
    """
SELECT version_season, episode, first_landed, count(*) AS n_late,
       count(*) FILTER (WHERE landed_at = pair_first) AS n_late_new,
       max(delay) / 3600e6 AS max_delay_hours
FROM (
  SELECT p.version_season, p.episode, p.landed_at, e.first_landed, q.pair_first,
         epoch_us(p.landed_at) - epoch_us(e.first_landed) AS delay
  FROM parsed p
  JOIN (SELECT version_season, episode, min(landed_at) AS first_landed FROM parsed GROUP BY ALL) e
    USING (version_season, episode)
  JOIN (SELECT file, faces, min(landed_at) AS pair_first FROM parsed GROUP BY ALL) q
    ON p.file = q.file AND p.faces IS NOT DISTINCT FROM q.faces
)
WHERE delay > 86400e6
GROUP BY version_season, episode, first_landed
""",
    parsed_frames_sql(),
)

FRAME_NAME_QUARANTINE_SQL = with_ctes(
    """
SELECT 'frame_log' AS source, file, landed_at,
       CASE WHEN version_season IS NULL THEN 'no_season' WHEN episode IS NULL THEN 'no_episode'
            ELSE 'no_second' END AS reason
FROM raw WHERE version_season IS NULL OR episode IS NULL OR episode_ts IS NULL
UNION ALL
SELECT 'frame_log_rerun', file, landed_at,
       CASE WHEN version_season IS NULL THEN 'no_season' WHEN episode IS NULL THEN 'no_episode'
            ELSE 'no_second' END
FROM r_raw WHERE version_season IS NULL OR episode IS NULL OR episode_ts IS NULL
""",
    parsed_frames_sql(),
    parsed_frames_sql("frame_log_rerun", "r_"),
)

CONFESSIONAL_COVERAGE_SQL = with_ctes(
    """
SELECT coalesce(s.version_season, c.version_season) AS version_season,
       CASE WHEN s.castaway_id IS NOT NULL AND c.castaway_id IS NOT NULL THEN 'both'
            WHEN s.castaway_id IS NOT NULL THEN 'screen_only' ELSE 'confessional_only' END AS status,
       count(*) AS n_keys
FROM (SELECT DISTINCT version_season, castaway_id, episode FROM fact
      WHERE castaway_id NOT IN ('unknown', 'host')) s
FULL JOIN (SELECT DISTINCT version_season, castaway_id, episode FROM confessionals) c
  ON s.version_season = c.version_season AND s.castaway_id = c.castaway_id AND s.episode = c.episode
GROUP BY ALL
""",
    *fact_ctes(),
)

HISTORY_DRIFT_SQL = with_ctes(
    """
SELECT version_season, episode, castaway_id,
       CASE WHEN NOT has_old THEN 'added' WHEN NOT has_new THEN 'removed' ELSE 'changed' END AS status,
       old_screen_time, new_screen_time, n_old_rows
FROM (
  SELECT coalesce(n.version_season, o.version_season) AS version_season,
         coalesce(n.episode, o.episode) AS episode,
         coalesce(n.castaway_id, o.castaway_id) AS castaway_id,
         o.old_screen_time, n.screen_time AS new_screen_time, o.n_old_rows,
         n.castaway_id IS NOT NULL AS has_new, o.castaway_id IS NOT NULL AS has_old
  FROM fact n
  FULL JOIN (SELECT version_season, episode, castaway_id, max(screen_time) AS old_screen_time,
                    count(*) AS n_old_rows
             FROM fact_history
             WHERE version_season IS NOT NULL AND castaway_id IS NOT NULL
               AND version_season IN (SELECT version_season FROM fact)
             GROUP BY ALL) o
    ON n.version_season = o.version_season AND n.episode = o.episode AND n.castaway_id = o.castaway_id
)
WHERE NOT has_old OR NOT has_new OR new_screen_time <> old_screen_time OR n_old_rows > 1
""",
    *fact_ctes(),
)
