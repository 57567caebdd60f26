"""Checks the cast portraits against the labels that the detector gives.

The detector names a face after the portrait it matches, and the label rule
takes the person's id from that name. A short name with a hyphen is so credited
to an id that nobody has, and a label without a portrait names somebody whom the
season's cast list lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentime.functions import label_id
from screentime.operators.frames import distinct_frames, label_id_sql, parsed_frames_sql
from screentime.operators.sql import with_ctes
from screentime.session import staged


def portrait_label_audit(log: DataFrame, castaways: DataFrame) -> DataFrame:
    """One row per season and label: portrait_id and credited_id, how often the
    label was given, and status (right, wrong_id, never_seen or no_portrait).

    All portraits of the seasons in the log are listed, and all labels but
    ``unknown`` and ``host``. The labels are counted once; a season whose frames
    show nobody keeps a row without a label there, so its portraits are listed
    too."""
    shown = distinct_frames(log).select("version_season", F.explode_outer("faces").alias("label"))
    counts = staged(shown.groupBy("version_season", "label").agg(F.count("label").alias("n_labels")), "label-counts")
    name = F.concat("castaway_id", F.lit("-"), F.lower("castaway")).alias("label")
    portraits = (
        castaways.select("version_season", name, "castaway_id")
        .groupBy("version_season", "label")
        .agg(F.min("castaway_id").alias("portrait_id"))
        .join(counts.select("version_season").distinct(), "version_season", "left_semi")
    )
    given = counts.where(F.col("label").isNotNull() & ~F.col("label").isin("unknown", "host"))
    both = given.join(portraits, ["version_season", "label"], "full").withColumn("credited_id", label_id(F.col("label")))
    status = (
        F.when(F.col("portrait_id").isNull(), "no_portrait")
        .when(F.col("n_labels").isNull(), "never_seen")
        .when(F.col("portrait_id") == F.col("credited_id"), "right")
        .otherwise("wrong_id")
    )
    n_labels = F.coalesce("n_labels", F.lit(0)).alias("n_labels")
    return both.select("version_season", "label", "portrait_id", "credited_id", n_labels, status.alias("status"))


PORTRAIT_LABEL_AUDIT_SQL = with_ctes(
    """
SELECT version_season, label, p.portrait_id, {label_id} AS credited_id, coalesce(n, 0) AS n_labels,
       CASE WHEN p.portrait_id IS NULL THEN 'no_portrait' WHEN n IS NULL THEN 'never_seen'
            WHEN p.portrait_id = {label_id} THEN 'right' ELSE 'wrong_id' END AS status
FROM given FULL JOIN portraits p USING (version_season, label)
""".format(label_id=label_id_sql("label")),
    parsed_frames_sql(),
    """given AS (
  SELECT version_season, label, count(*) AS n FROM (SELECT version_season, unnest(faces) AS label FROM frames)
  WHERE label NOT IN ('unknown', 'host') GROUP BY ALL
)""",
    """portraits AS (
  SELECT version_season, castaway_id || '-' || lower(castaway) AS label, min(castaway_id) AS portrait_id
  FROM castaways WHERE version_season IN (SELECT version_season FROM frames) GROUP BY ALL
)""",
)
