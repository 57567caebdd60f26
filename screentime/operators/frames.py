"""Frame log parsing and de-duplication.

The detector lands one row per sampled frame: a file name and the list of face
labels found in the frame. Rows are re-sent (exact copies, or chunks delivered
again days later), so the jobs count each distinct ``(file, faces)`` pair once.
Rows whose name lacks the season, episode or second are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentime.functions import episode_of, label_id, label_ids, name_problem, second_of, season_of
from screentime.operators.sql import with_ctes

KEYS = ["version_season", "episode"]


def parse_names(log: DataFrame) -> DataFrame:
    """Raw rows with the parsed name parts added (NULL where a part is missing)."""
    file = F.col("file")
    return log.select(
        "*",
        season_of(file).alias("version_season"),
        episode_of(file).alias("episode"),
        second_of(file).alias("episode_ts"),
    )


def parsed_rows(log: DataFrame) -> DataFrame:
    """Raw rows whose name parses, copies included."""
    return parse_names(log).where(
        F.col("version_season").isNotNull() & F.col("episode").isNotNull() & F.col("episode_ts").isNotNull()
    )


def unparsed_rows(log: DataFrame) -> DataFrame:
    """Raw rows whose name does not parse, with the first missing part as ``reason``."""
    parsed = parse_names(log)
    reason = name_problem(F.col("version_season"), F.col("episode"), F.col("episode_ts"))
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())


def rows_by_episode(log: DataFrame) -> DataFrame:
    """Raw rows whose name parses, copies included, each episode's in one partition.

    All that follows per episode, second, file or person of an episode then needs no
    further shuffle. An episode has no more seconds than its video."""
    return parsed_rows(log).repartition(*KEYS)


def distinct_frames(log: DataFrame) -> DataFrame:
    """One row per distinct ``(file, faces)`` pair among rows whose name parses.

    Columns: version_season, episode, episode_ts, file, faces, ids (the person
    id of each label, NULL where a label names nobody), landed_at (earliest
    copy) and n_copies. The frames of an episode are in one partition, see
    :func:`rows_by_episode`; labels are resolved once per distinct frame.
    """
    pairs = rows_by_episode(log).groupBy(*KEYS, "episode_ts", "file", "faces").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_copies")
    )
    return pairs.select(
        "version_season",
        "episode",
        "episode_ts",
        "file",
        "faces",
        "landed_at",
        "n_copies",
        label_ids(F.col("faces")).alias("ids"),
    )


def frame_parse(log: DataFrame) -> DataFrame:
    """Every raw row parsed into season, episode, second and its list of ids."""
    parsed = parse_names(log)
    return parsed.select(
        "file",
        "version_season",
        "episode",
        "episode_ts",
        label_ids(F.col("faces")).alias("castaway_ids"),
    )


def face_label_ids(log: DataFrame) -> DataFrame:
    """One row per label occurrence of every raw row, with the id it resolves to."""
    exploded = log.select("file", F.posexplode("faces").alias("pos", "label"))
    return exploded.select(
        "file",
        (F.col("pos") + 1).cast("int").alias("position"),
        "label",
        label_id(F.col("label")).alias("castaway_id"),
    )


# Reference SQL (DuckDB) of the parsed, de-duplicated frames, as common table
# expressions other reference statements start from: ``{p}raw`` (every row,
# parsed), ``{p}parsed`` (rows whose name parses) and ``{p}frames`` (distinct
# parsed frames with ``ids``); ``p`` is a name prefix so that two logs can
# share one statement. DuckDB has no look-around, so the name patterns use
# capture groups and the label rule is a CASE over the label ``{x}``.
LABEL_ID_EXPR = (
    "CASE WHEN starts_with({x}, 'unknown') THEN 'unknown' "
    "WHEN starts_with({x}, 'host') THEN 'host' "
    "WHEN contains({x}, '-') THEN regexp_extract({x}, '^(.*)-', 1) "
    "WHEN contains({x}, 'unknown') OR contains({x}, 'host') THEN regexp_extract({x}, 'unknown|host', 0) END"
)

PARSED_FRAMES_CTE = """
{p}raw AS (
  SELECT file, faces, landed_at,
         nullif(upper(regexp_extract(file, '^[a-z]+[0-9]+')), '') AS version_season,
         try_cast(nullif(regexp_extract(file, '[0-9]E([0-9]+)', 1), '') AS INTEGER) AS episode,
         try_cast(nullif(regexp_extract(file, '_([0-9]+)', 1), '') AS INTEGER) AS episode_ts
  FROM {log}
),
{p}parsed AS (
  SELECT * FROM {p}raw
  WHERE version_season IS NOT NULL AND episode IS NOT NULL AND episode_ts IS NOT NULL
),
{p}frames AS (
  SELECT version_season, episode, episode_ts, file, faces,
         list_transform(faces, lambda x: {label_id}) AS ids
  FROM (SELECT DISTINCT version_season, episode, episode_ts, file, faces FROM {p}parsed)
)
"""


def label_id_sql(x: str) -> str:
    """The label rule over the DuckDB expression ``x``."""
    return LABEL_ID_EXPR.format(x=x)


def parsed_frames_sql(log: str = "frame_log", p: str = "") -> str:
    """The ``raw``, ``parsed`` and ``frames`` expressions over the table ``log``."""
    return PARSED_FRAMES_CTE.format(log=log, p=p, label_id=label_id_sql("x"))


FRAME_PARSE_SQL = with_ctes(
    """
SELECT file, version_season, episode, episode_ts,
       list_transform(faces, lambda x: {label_id}) AS castaway_ids
FROM raw
""".format(label_id=label_id_sql("x")),
    parsed_frames_sql(),
)

FACE_LABEL_IDS_SQL = """
SELECT file, CAST(i AS INTEGER) AS position, faces[i] AS label, {label_id} AS castaway_id
FROM (SELECT file, faces, unnest(range(1, len(faces) + 1)) AS i FROM frame_log WHERE len(faces) > 0)
""".format(label_id=label_id_sql("faces[i]"))

FRAME_LOG_INGEST_SQL = with_ctes(
    """
SELECT version_season, episode, episode_ts, file, faces, min(landed_at) AS landed_at
FROM parsed GROUP BY ALL
""",
    parsed_frames_sql(),
)
