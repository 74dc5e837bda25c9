"""The xG model on held-out matches: calibrated, and no worse than the base rate."""

import math
import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.conftest import data_root
from touchline import jobs
from touchline.operators import xg_model


def _log_loss(rows, p_of):
    eps = 1e-12
    return -sum(math.log(max(eps, p_of(r) if r.is_goal else 1 - p_of(r))) for r in rows) / len(rows)


def test_held_out_log_loss_and_calibration(spark):
    shots = jobs.extract_shots(spark, os.path.join(data_root(), "sf0.1"))
    held = F.abs(F.xxhash64("match_id")) % 5 == 0
    train, test = shots.where(~held), shots.where(held)
    model = xg_model.fit_xg_model(train)
    scored = xg_model.score_shots(model, test.where(F.col("shot_outcome").isNotNull())).collect()
    base = train.where(F.col("shot_outcome").isNotNull()).select(
        F.avg((F.col("shot_outcome") == "Goal").cast("double"))).first()[0]
    assert scored and all(0 < r.model_xg < 1 for r in scored)
    assert _log_loss(scored, lambda r: r.model_xg) <= _log_loss(scored, lambda r: base) + 0.02
    mean_pred = sum(r.model_xg for r in scored) / len(scored)
    mean_obs = sum(r.is_goal for r in scored) / len(scored)
    assert abs(mean_pred - mean_obs) < 0.05


def test_every_shot_is_scored(spark):
    d = os.path.join(data_root(), "odd")
    assert jobs.fit_xg_model(spark, d).count() == jobs.extract_shots(spark, d).count()


def test_shots_are_scored_after_an_observed_write(spark, tmp_path):
    rows = Observation()
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("n")).write.parquet(str(tmp_path / "rows"))
    assert rows.get["n"] == 3
    d = os.path.join(data_root(), "odd")
    scored = jobs.fit_xg_model(spark, d).collect()
    assert scored and all(0 < r.model_xg < 1 for r in scored)
