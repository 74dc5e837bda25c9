"""An expected-goals model: logistic regression on shot geometry, technique and body part.

Features are the shot's pitch location, its distance to the centre of the goal and
the angle the goal mouth spans from it (goal at x = 120 between y = 36 and y = 44),
plus one-hot technique and body part. Training runs as a Spark ML pipeline, so the
optimiser's passes over the shots are distributed aggregates. Every shot is scored,
including those with a missing location (imputed by the training median).
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.store import remove_own_folder
from touchline.session import shared_dir

GOAL_X, POST_LOW, POST_HIGH = 120.0, 36.0, 44.0
NUMERIC = ["location_x", "location_y", "distance", "goal_angle"]
CATEGORIES = ["shot_technique", "shot_body_part"]


def shot_features(shots: DataFrame) -> DataFrame:
    x = F.col("location_x").cast("double")
    y = F.col("location_y").cast("double")
    dx = F.lit(GOAL_X) - x
    angle = F.abs(F.atan2(F.lit(POST_HIGH) - y, dx) - F.atan2(F.lit(POST_LOW) - y, dx))
    return shots.select(
        "*",
        x.alias("_x"), y.alias("_y"),
        F.sqrt(dx * dx + (F.lit((POST_LOW + POST_HIGH) / 2) - y) ** 2).alias("distance"),
        angle.alias("goal_angle"),
        F.coalesce("shot_technique", F.lit("(none)")).alias("_technique"),
        F.coalesce("shot_body_part", F.lit("(none)")).alias("_body_part"),
        F.when(F.col("shot_outcome") == "Goal", 1.0).otherwise(0.0).alias("label"),
    ).drop("location_x", "location_y").withColumnRenamed("_x", "location_x").withColumnRenamed("_y", "location_y")


def xg_pipeline(reg_param: float = 0.01) -> Pipeline:
    imputed = [f"{c}_i" for c in NUMERIC]
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=["_technique", "_body_part"], outputCols=["_ti", "_bi"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_ti", "_bi"], outputCols=["_tv", "_bv"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*imputed, "_tv", "_bv"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg_param),
    ])


def fit_xg_model(shots: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on shots with a known outcome.

    A fresh regression keeps a summary of its training, and with it the session, which can't be sent to tasks
    once a write was observed in it. A stored and loaded one has only what scoring needs.
    """
    train = shot_features(shots).where(F.col("shot_outcome").isNotNull())
    *features, regression = xg_pipeline(reg_param).fit(train).stages
    path = f"{shared_dir(shots.sparkSession)}/touchline/xg-model-{uuid.uuid4().hex}"
    regression.save(path)
    try:
        return PipelineModel([*features, LogisticRegressionModel.load(path)])
    finally:
        remove_own_folder(shots.sparkSession, path)


def score_shots(model: PipelineModel, shots: DataFrame) -> DataFrame:
    """Every shot with the model's goal probability beside the provider's xG."""
    scored = model.transform(shot_features(shots))
    return scored.select(
        "event_id", "match_id", "team", "player_id", "player_name", "distance", "goal_angle",
        F.col("xg").alias("provider_xg"),
        vector_to_array("probability")[1].alias("model_xg"),
        F.when(F.col("shot_outcome").isNotNull(), F.col("label").cast("int")).alias("is_goal"),
    )
