"""Predict a person's exit episode from early screen time and interviews.

Features per person and season: screen seconds and interview segments in the
season's first ``early_episodes`` episodes, and the person's share of the
season's early named screen time. The label is the cast list's exit episode
(largest non-NULL per person and season). Seasons are split into training and
held-out sets by a hash of the season code, so all people of one season fall
on the same side. The model is Spark ML's linear regression (normal-equation
solver: the feature Gram matrix is aggregated across the cluster).
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentime.operators.analytics import named_only
from screentime.operators.quality import exit_episodes
from screentime.session import staged

SEASON_ID = ["version_season", "castaway_id"]
FEATURES = ["early_screen_time", "early_confessionals", "early_share"]


def exit_features(
    fact: DataFrame, confessionals: DataFrame, castaways: DataFrame, early_episodes: int = 3
) -> DataFrame:
    """One row per cast member who leaves after the early episodes: features and
    ``exit_episode``. Repeated interview rows count once."""
    early = F.col("episode") <= early_episodes
    screen = (
        named_only(fact)
        .where(early)
        .groupBy(*SEASON_ID)
        .agg(F.sum("screen_time").cast("double").alias("early_screen_time"))
    )
    season_total = screen.groupBy("version_season").agg(F.sum("early_screen_time").alias("_season"))
    conf = (
        confessionals.where(early)
        .distinct()
        .groupBy(*SEASON_ID)
        .agg(F.sum("confessional_count").cast("double").alias("early_confessionals"))
    )
    people = exit_episodes(castaways).where(F.col("exit_episode") > early_episodes)
    rows = (
        people.join(screen, SEASON_ID, "left")
        .join(conf, SEASON_ID, "left")
        .join(season_total, "version_season", "left")
    )
    return rows.select(
        *SEASON_ID,
        F.coalesce("early_screen_time", F.lit(0.0)).alias("early_screen_time"),
        F.coalesce("early_confessionals", F.lit(0.0)).alias("early_confessionals"),
        F.coalesce(F.col("early_screen_time") / F.col("_season"), F.lit(0.0)).alias("early_share"),
        F.col("exit_episode").cast("double").alias("exit_episode"),
    )


def holdout_split(df: DataFrame, holdout_buckets: int = 1, buckets: int = 5) -> DataFrame:
    """Tag rows 'train' or 'test' by a hash of the season code."""
    bucket = F.pmod(F.xxhash64("version_season"), F.lit(buckets))
    return df.withColumn("split", F.when(bucket < holdout_buckets, F.lit("test")).otherwise(F.lit("train")))


def exit_episode_model(
    fact: DataFrame, confessionals: DataFrame, castaways: DataFrame, early_episodes: int = 3
) -> DataFrame:
    """Predicted exit episode of every cast member who leaves after the early
    episodes (for the others the answer is known by then).

    Columns: version_season, castaway_id, split, early_screen_time,
    early_confessionals, early_share, exit_episode, predicted_exit. Held-out rows
    never train the model: without any other, predictions are null."""
    # Training reads its rows several times: they are kept, so that the fact is computed once.
    rows = staged(holdout_split(exit_features(fact, confessionals, castaways, early_episodes)), "exit-features")
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    train = assembled.where(F.col("split") == "train")
    if train.limit(1).count() == 0:
        return rows.select(
            *SEASON_ID, "split", *FEATURES, F.col("exit_episode").cast("int"), F.lit(None).cast("double").alias("predicted_exit")
        )
    model = LinearRegression(
        featuresCol="features", labelCol="exit_episode", predictionCol="predicted_exit", solver="normal", regParam=0.0
    ).fit(train)
    scored = model.transform(assembled)
    return scored.select(
        *SEASON_ID, "split", *FEATURES, F.col("exit_episode").cast("int").alias("exit_episode"), "predicted_exit"
    )


def model_error(scored: DataFrame) -> DataFrame:
    """Root-mean-square error of the model and of the training-mean baseline,
    per split."""
    train_mean = scored.where(F.col("split") == "train").agg(F.avg("exit_episode")).first()[0]
    baseline = F.lit(train_mean).cast("double")
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("predicted_exit") - F.col("exit_episode"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(baseline - F.col("exit_episode"), 2))).alias("baseline_rmse"),
    )
