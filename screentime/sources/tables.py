"""Fixed schemas and readers of the input and saved tables.

Tables are read with their schema given, never inferred, so a file with a
changed layout fails at the scan instead of deep inside a job. A folder holds
one Parquet table per name (``<folder>/<name>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FRAME_LOG = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("faces", T.ArrayType(T.StringType())),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

CASTAWAYS = T.StructType(
    [
        T.StructField("castaway_id", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("version_season", T.StringType()),
        T.StructField("castaway", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("episode", T.IntegerType()),
    ]
)

CONFESSIONALS = T.StructType(
    [
        T.StructField("version_season", T.StringType()),
        T.StructField("castaway_id", T.StringType()),
        T.StructField("episode", T.IntegerType()),
        T.StructField("castaway", T.StringType()),
        T.StructField("confessional_count", T.LongType()),
    ]
)

# Screen-time fact as saved in the history table (column order of the history).
FACT_HISTORY = T.StructType(
    [
        T.StructField("version_season", T.StringType()),
        T.StructField("episode", T.IntegerType()),
        T.StructField("castaway_id", T.StringType()),
        T.StructField("screen_time", T.LongType()),
    ]
)

# Screen-time fact as the jobs produce it.
FACT = T.StructType(
    [
        T.StructField("version_season", T.StringType()),
        T.StructField("castaway_id", T.StringType()),
        T.StructField("episode", T.IntegerType()),
        T.StructField("screen_time", T.LongType()),
    ]
)

# How sure the detector was of each label, in the order of the frame's faces.
MATCH_SCORES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS = {
    "frame_log": FRAME_LOG,
    "frame_log_rerun": FRAME_LOG,
    "castaways": CASTAWAYS,
    "confessionals": CONFESSIONALS,
    "fact_history": FACT_HISTORY,
    "match_scores": MATCH_SCORES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_frame_log(spark: SparkSession, folder: str, name: str = "frame_log") -> DataFrame:
    return read_table(spark, folder, name)


def read_castaways(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "castaways")


def read_confessionals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "confessionals")


def read_fact_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fact_history")


def read_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_scores")
