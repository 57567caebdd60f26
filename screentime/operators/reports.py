"""Reports on the screen-time fact: screen time against interviews, totals by
exit episode, agreement between two detector runs, cast-list selections and
the portrait manifest.

Dimension joins are written as plain equi-joins; adaptive execution
broadcasts the cast list or interview table when its measured size is under
the broadcast threshold and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screentime.functions import na_text, strict_sum, title_case
from screentime.operators.blocks import fact_ctes
from screentime.operators.sql import with_ctes

SEASON_ID = ["version_season", "castaway_id"]


def confessional_report(fact: DataFrame, confessionals: DataFrame) -> DataFrame:
    """Per season and short name: screen minutes against interview count.

    Fact rows are left-joined to the interview rows of the same person and
    episode (repeated rows repeat the fact row); rows without a short name are
    dropped, so episodes with interviews but no screen time do not count. The
    interview total is NULL as soon as one joined count is NULL."""
    return interview_totals(fact, confessionals, "version_season").select(
        "version_season", "castaway", (F.col("screen_time") / F.lit(60.0)).alias("screen_minutes"), "confessional_count"
    )


def interview_totals(fact: DataFrame, confessionals: DataFrame, *by: str) -> DataFrame:
    """Screen seconds and interviews per short name within the columns ``by``."""
    joined = fact.join(confessionals, [*SEASON_ID, "episode"], "left").where(F.col("castaway").isNotNull())
    return joined.groupBy(*by, "castaway").agg(
        F.sum("screen_time").alias("screen_time"),
        strict_sum(F.col("confessional_count")).cast("bigint").alias("confessional_count"),
    )


def exit_episode_report(fact: DataFrame, castaways: DataFrame) -> DataFrame:
    """Total screen seconds per person, labelled ``Ep. <exit> - <name>``."""
    return exit_totals(fact, castaways, "version_season")


def exit_totals(fact: DataFrame, castaways: DataFrame, *by: str) -> DataFrame:
    """Screen seconds per person, label and exit within the columns ``by``."""
    cast = castaways.select(*SEASON_ID, F.col("episode").alias("_exit"), F.col("full_name").alias("_name"))
    joined = fact.join(cast, SEASON_ID, "left")
    label = F.concat(
        F.lit("Ep. "),
        na_text(F.col("_exit")),
        F.lit(" - "),
        F.coalesce(F.col("_name"), F.col("castaway_id")),
    )
    return joined.groupBy(*by, "castaway_id", label.alias("full_name"), F.col("_exit").alias("episode")).agg(
        F.sum("screen_time").cast("bigint").alias("total_screen_time")
    )


def exit_label_order(report: DataFrame) -> DataFrame:
    """Order of the exit-report labels within a season: by the median exit
    episode of the label's rows, NULLs last, ties by label text.

    The window ranks labels of one season, a table with one row per label."""
    per_label = report.groupBy("version_season", "full_name").agg(
        F.median("episode").cast("double").alias("median_episode")
    )
    order = Window.partitionBy("version_season").orderBy(F.asc_nulls_last("median_episode"), F.asc("full_name"))
    return per_label.withColumn("sort_key", F.row_number().over(order).cast("int"))


def interval_totals(runs: dict[str, DataFrame], castaways: DataFrame) -> DataFrame:
    """Total screen seconds per person and season for each detector run.

    ``runs`` maps a source name to its fact, tagged with the season's
    ``sampling_interval``. The name is the cast list's full name, or the id in
    title case when there is none."""
    cast = castaways.select(*SEASON_ID, F.col("full_name").alias("_name"))
    out = None
    for source, fact in runs.items():
        tagged = fact.join(cast, SEASON_ID, "left")
        name = F.coalesce(F.col("_name"), title_case(F.col("castaway_id")))
        totals = tagged.groupBy(
            F.lit(source).alias("source"),
            "version_season",
            "sampling_interval",
            "castaway_id",
            name.alias("full_name"),
        ).agg(F.sum("screen_time").cast("bigint").alias("total_screen_time"))
        out = totals if out is None else out.unionByName(totals)
    return out


def interval_comparison(totals: DataFrame, source_x: str, source_y: str) -> DataFrame:
    """Per person, total minutes under run ``x`` against run ``y`` side by side,
    for seasons where both runs have different, non-NULL interval labels.

    A window over the season's totals finds its two labels, so the totals are
    computed once."""
    if source_x == source_y:
        raise ValueError(f"compare two different runs, got {source_x!r} twice")
    is_x = F.col("source") == source_x
    is_y = F.col("source") == source_y
    season = Window.partitionBy("version_season")
    both = totals.where(is_x | is_y).select(
        "*",
        F.max(F.when(is_x, F.col("sampling_interval"))).over(season).alias("interval_x"),
        F.max(F.when(is_y, F.col("sampling_interval"))).over(season).alias("interval_y"),
    ).where("interval_x <> interval_y")
    return both.groupBy("version_season", "castaway_id", "full_name", "interval_x", "interval_y").agg(
        (F.sum(F.when(is_x, F.col("total_screen_time"))) / F.lit(60.0)).alias("x"),
        (F.sum(F.when(is_y, F.col("total_screen_time"))) / F.lit(60.0)).alias("y"),
    )


def comparison_in_range(comparison: DataFrame, low: float = 0.0, high: float = 100.0) -> DataFrame:
    """Points a chart with both axes from ``low`` to ``high`` minutes shows."""
    return comparison.where(F.col("x").between(low, high) & F.col("y").between(low, high))


def compare_intervals(
    runs: dict[str, tuple[DataFrame, DataFrame]],
    report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``report`` (a function of a fact) to each run's fact and stack the
    results, tagged with the source and the season's interval label."""
    out = None
    for source, (fact, labels) in runs.items():
        rows = report(fact).join(labels, "version_season", "left")
        cols = [c for c in rows.columns if c not in ("sampling_interval",)]
        rows = rows.select(F.lit(source).alias("source"), "sampling_interval", *cols)
        out = rows if out is None else out.unionByName(rows)
    return out


def castaway_filter(castaways: DataFrame, version: str, season: int) -> DataFrame:
    """Cast-list rows of one version and season (exact, case-sensitive)."""
    return castaways.where((F.col("version") == F.lit(version)) & (F.col("season") == F.lit(season)))


def portrait_manifest(castaways: DataFrame, base_url: str) -> DataFrame:
    """Download manifest of cast portraits, one row per cast-list row.

    The target folder always uses ``us`` whatever the version, as the portrait
    store is laid out; a missing part is written as ``NA``."""
    url_suffix = F.concat(na_text(F.col("version_season")), na_text(F.col("castaway_id")), F.lit(".png"))
    return castaways.select(
        "season",
        "castaway_id",
        "castaway",
        url_suffix.alias("url_suffix"),
        F.concat(F.lit("img/us"), na_text(F.col("season")), F.lit("/cast/")).alias("folder"),
        F.concat(na_text(F.col("castaway_id")), F.lit("-"), na_text(F.lower(F.col("castaway"))), F.lit(".png")).alias(
            "file"
        ),
        F.concat(F.lit(base_url), url_suffix).alias("url"),
    )


def confessional_trend_fit(report: DataFrame) -> DataFrame:
    """Least-squares line of interview count against screen minutes per season.

    slope, intercept and r2 are NULL with fewer than two points or when all
    screen minutes are equal; r2 is NULL too when all counts are equal."""
    pts = report.where(F.col("confessional_count").isNotNull())
    x = F.col("screen_minutes")
    y = F.col("confessional_count").cast("double")
    per = pts.groupBy("version_season").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(x).alias("_nx"),
        F.count_distinct(y).alias("_ny"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    fits = F.col("_nx") >= 2
    slope = F.col("_cov") / F.col("_vx")
    r2 = F.col("_cov") * F.col("_cov") / (F.col("_vx") * F.col("_vy"))
    return per.select(
        "version_season",
        "n",
        F.when(fits, slope).alias("slope"),
        F.when(fits, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(fits & (F.col("_ny") >= 2), r2).alias("r2"),
    )


# Reference SQL (DuckDB) of the reports, over the fact expressions of the
# blocks module (``fact`` for the first log, ``r_fact`` for the second run).
CONFESSIONAL_REPORT_BODY = """
{name} AS (
  SELECT version_season, castaway, sum(screen_time) / 60.0 AS screen_minutes,
         CAST(CASE WHEN count(*) = count(confessional_count) THEN sum(confessional_count) END AS BIGINT)
           AS confessional_count
  FROM (SELECT f.version_season, c.castaway, f.screen_time, c.confessional_count
        FROM {fact} f LEFT JOIN confessionals c
          ON f.version_season = c.version_season AND f.castaway_id = c.castaway_id AND f.episode = c.episode)
  WHERE castaway IS NOT NULL
  GROUP BY ALL
)
"""

EXIT_REPORT_BODY = """
exit_report AS (
  SELECT version_season, castaway_id,
         'Ep. ' || coalesce(CAST(ex AS VARCHAR), 'NA') || ' - ' || coalesce(nm, castaway_id) AS full_name,
         ex AS episode, CAST(sum(screen_time) AS BIGINT) AS total_screen_time
  FROM (SELECT f.version_season, f.castaway_id, f.screen_time, c.episode AS ex, c.full_name AS nm
        FROM fact f LEFT JOIN castaways c
          ON f.version_season = c.version_season AND f.castaway_id = c.castaway_id)
  GROUP BY ALL
)
"""

# Title case of an id: a letter is upper-cased at the start or after a
# character that is neither letter nor digit, lower-cased otherwise.
TITLE_CASE_EXPR = (
    "array_to_string(list_transform(range(1, length({x}) + 1), lambda i: "
    "CASE WHEN i = 1 OR NOT regexp_matches(substr({x}, i - 1, 1), '[\\p{{L}}\\p{{N}}]') "
    "THEN upper(substr({x}, i, 1)) ELSE lower(substr({x}, i, 1)) END), '')"
)

INTERVAL_TOTALS_BODY = """
totals AS (
  SELECT source, version_season, sampling_interval, castaway_id, full_name,
         CAST(sum(screen_time) AS BIGINT) AS total_screen_time
  FROM (
    SELECT 'frame_log' AS source, f.version_season, l.sampling_interval, f.castaway_id,
           coalesce(c.full_name, {title}) AS full_name, f.screen_time
    FROM fact f LEFT JOIN labels l USING (version_season)
    LEFT JOIN castaways c ON c.version_season = f.version_season AND c.castaway_id = f.castaway_id
    UNION ALL
    SELECT 'frame_log_rerun', f.version_season, l.sampling_interval, f.castaway_id,
           coalesce(c.full_name, {title}), f.screen_time
    FROM r_fact f LEFT JOIN r_labels l USING (version_season)
    LEFT JOIN castaways c ON c.version_season = f.version_season AND c.castaway_id = f.castaway_id
  ) GROUP BY ALL
),
comparison AS (
  SELECT t.version_season, t.castaway_id, t.full_name, s.ix AS interval_x, s.iy AS interval_y,
         sum(t.total_screen_time) FILTER (WHERE t.source = 'frame_log') / 60.0 AS x,
         sum(t.total_screen_time) FILTER (WHERE t.source = 'frame_log_rerun') / 60.0 AS y
  FROM totals t
  JOIN (SELECT version_season,
               max(sampling_interval) FILTER (WHERE source = 'frame_log') AS ix,
               max(sampling_interval) FILTER (WHERE source = 'frame_log_rerun') AS iy
        FROM totals GROUP BY ALL) s USING (version_season)
  WHERE s.ix IS NOT NULL AND s.iy IS NOT NULL AND s.ix <> s.iy
  GROUP BY ALL
)
""".format(title=TITLE_CASE_EXPR.format(x="f.castaway_id"))


def _two_runs() -> list[str]:
    return [*fact_ctes(), *fact_ctes("frame_log_rerun", 5, "r_")]


CONFESSIONAL_REPORT_SQL = with_ctes(
    "SELECT * FROM report", *fact_ctes(), CONFESSIONAL_REPORT_BODY.format(name="report", fact="fact")
)

EXIT_EPISODE_REPORT_SQL = with_ctes("SELECT * FROM exit_report", *fact_ctes(), EXIT_REPORT_BODY)

EXIT_LABEL_ORDER_SQL = with_ctes(
    """
SELECT version_season, full_name, median_episode,
       CAST(row_number() OVER (PARTITION BY version_season ORDER BY median_episode ASC NULLS LAST, full_name)
            AS INTEGER) AS sort_key
FROM (SELECT version_season, full_name, CAST(median(episode) AS DOUBLE) AS median_episode
      FROM exit_report GROUP BY ALL)
""",
    *fact_ctes(),
    EXIT_REPORT_BODY,
)

INTERVAL_TOTALS_SQL = with_ctes("SELECT * FROM totals", *_two_runs(), INTERVAL_TOTALS_BODY)

INTERVAL_COMPARISON_SQL = with_ctes("SELECT * FROM comparison", *_two_runs(), INTERVAL_TOTALS_BODY)

COMPARISON_IN_RANGE_SQL = with_ctes(
    "SELECT * FROM comparison WHERE x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100", *_two_runs(), INTERVAL_TOTALS_BODY
)

COMPARE_INTERVALS_SQL = with_ctes(
    """
SELECT 'frame_log' AS source, l.sampling_interval, r.version_season, r.castaway, r.screen_minutes,
       r.confessional_count
FROM report r LEFT JOIN labels l USING (version_season)
UNION ALL
SELECT 'frame_log_rerun', l.sampling_interval, r.version_season, r.castaway, r.screen_minutes, r.confessional_count
FROM r_report r LEFT JOIN r_labels l USING (version_season)
""",
    *_two_runs(),
    CONFESSIONAL_REPORT_BODY.format(name="report", fact="fact"),
    CONFESSIONAL_REPORT_BODY.format(name="r_report", fact="r_fact"),
)

# The cast season with most rows (ties by version, then season) is the
# default selection.
CASTAWAY_FILTER_SQL = """
SELECT c.castaway_id, c.version, c.season, c.version_season, c.castaway, c.full_name, c.episode
FROM castaways c
JOIN (SELECT version, season FROM castaways GROUP BY ALL ORDER BY count(*) DESC, version, season LIMIT 1) k
  ON c.version = k.version AND c.season = k.season
"""

PORTRAIT_MANIFEST_BODY = """
SELECT season, castaway_id, castaway,
       coalesce(version_season, 'NA') || coalesce(castaway_id, 'NA') || '.png' AS url_suffix,
       'img/us' || coalesce(CAST(season AS VARCHAR), 'NA') || '/cast/' AS folder,
       coalesce(castaway_id, 'NA') || '-' || coalesce(lower(castaway), 'NA') || '.png' AS file,
       '{base}' || coalesce(version_season, 'NA') || coalesce(castaway_id, 'NA') || '.png' AS url
FROM castaways
"""

CONFESSIONAL_TREND_FIT_SQL = with_ctes(
    """
SELECT version_season, n,
       CASE WHEN nx >= 2 THEN slope END AS slope,
       CASE WHEN nx >= 2 THEN intercept END AS intercept,
       CASE WHEN nx >= 2 AND ny >= 2 THEN r2 END AS r2
FROM (SELECT version_season, count(*) AS n,
             count(DISTINCT screen_minutes) AS nx, count(DISTINCT confessional_count) AS ny,
             regr_slope(confessional_count, screen_minutes) AS slope,
             regr_intercept(confessional_count, screen_minutes) AS intercept,
             regr_r2(confessional_count, screen_minutes) AS r2
      FROM report WHERE confessional_count IS NOT NULL GROUP BY ALL)
""",
    *fact_ctes(),
    CONFESSIONAL_REPORT_BODY.format(name="report", fact="fact"),
)
