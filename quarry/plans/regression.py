"""Regressions: the one-feature elastic-net line and the house-price tree.

Reads ``points`` (point_id, label, x) and ``homes``.  Splits are
reproducible: a row trains when the MD5 bucket of its key is below the
training share, so equal keys always land on the same side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import regression as reg
from quarry.sources.tables import read_table

REG_PARAM = 0.3
L1_RATIO = 0.8
HOMES_LABEL = "price_per_area"
HOMES_KEY = "listing_no"


def points_split(spark: SparkSession, data_dir: str, train_percent: int = 50) -> DataFrame:
    """``(point_id, bucket, in_train)`` for every points row."""
    pts = read_table(spark, data_dir, "points").select("point_id", "label", "x")
    return reg.with_split(pts, "point_id", train_percent).select("point_id", "bucket", "in_train")


POINTS_SPLIT_SQL = """
SELECT point_id, CAST(CAST(concat('0x', substr(md5(concat('42:', CAST(point_id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket,
       CAST(concat('0x', substr(md5(concat('42:', CAST(point_id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 < 50 AS in_train
FROM points
"""


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = read_table(spark, data_dir, "points").select("point_id", "label", "x")
    return reg.with_split(pts, "point_id", 50)


def _model(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _points(spark, data_dir).where(
        F.col("in_train") & F.col("label").isNotNull() & F.col("x").isNotNull()
    )
    return reg.elastic_net_one_feature(train, "label", "x", REG_PARAM, L1_RATIO)


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``(n_train, slope, intercept)`` of the elastic-net line on the training half."""
    return _model(spark, data_dir)


def linear_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(point_id, label, prediction)`` for held-out rows with an ``x``."""
    test = _points(spark, data_dir).where(~F.col("in_train") & F.col("x").isNotNull())
    return reg.score_linear(test, _model(spark, data_dir), "x").select("point_id", "label", "prediction")


def linear_regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``(n_test, rmse)`` over held-out rows with a label."""
    preds = linear_regression_predictions(spark, data_dir).where(F.col("label").isNotNull())
    return reg.rmse(preds, "label")


_SPLIT_CTE = """
WITH pts AS (
  SELECT point_id, label, x,
         CAST(concat('0x', substr(md5(concat('42:', CAST(point_id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 < 50 AS in_train
  FROM points),
train AS (SELECT * FROM pts WHERE in_train AND label IS NOT NULL AND x IS NOT NULL),
stats AS (SELECT count(*) AS n_train, avg(x) AS mx, avg(label) AS my, stddev_pop(x) AS sx, stddev_pop(label) AS sy,
                 corr(label, x) AS rho FROM train),
model AS (SELECT n_train, sign(rho) * greatest(abs(rho) - 0.24 / sy, 0) / (1 + 0.06 / sy) * sy / sx AS slope, mx, my
          FROM stats)
"""
LINEAR_REGRESSION_FIT_SQL = _SPLIT_CTE + "SELECT n_train, slope, my - slope * mx AS intercept FROM model"
LINEAR_REGRESSION_PREDICTIONS_SQL = _SPLIT_CTE + (
    "SELECT p.point_id, p.label, (m.my - m.slope * m.mx) + m.slope * p.x AS prediction"
    " FROM pts p, model m WHERE NOT p.in_train AND p.x IS NOT NULL"
)
LINEAR_REGRESSION_RMSE_SQL = _SPLIT_CTE + (
    "SELECT count(*) AS n_test, sqrt(avg(((m.my - m.slope * m.mx) + m.slope * p.x - p.label) ^ 2)) AS rmse"
    " FROM pts p, model m WHERE NOT p.in_train AND p.x IS NOT NULL AND p.label IS NOT NULL"
)


def _homes(spark: SparkSession, data_dir: str, train_percent: int = 70):
    homes = read_table(spark, data_dir, "homes")
    features = [c for c in homes.columns if c not in (HOMES_KEY, HOMES_LABEL)]
    complete = homes.dropna(subset=[*features, HOMES_LABEL])
    split = reg.with_split(complete, HOMES_KEY, train_percent)
    numeric = split.select(HOMES_KEY, *[F.col(c).cast("double").alias(c) for c in features], HOMES_LABEL, "in_train")
    return numeric.where("in_train"), numeric.where(~F.col("in_train")), features


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(listing_no, price_per_area, prediction)`` for held-out homes.

    The tree has depth at most 5, 32 bins per feature and variance impurity,
    and is grown on a signed-log scale of the price so that rare outlying
    prices do not dominate a leaf; predictions are in price per area.
    """
    train, test, features = _homes(spark, data_dir)
    model = reg.fit_tree(train, HOMES_LABEL, features)
    return model.predict(test).select(HOMES_KEY, HOMES_LABEL, "prediction")


def decision_tree_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``(n_train, n_test, rmse, baseline_rmse)`` for the house-price tree."""
    train, test, features = _homes(spark, data_dir)
    model = reg.fit_tree(train, HOMES_LABEL, features)
    scored = reg.rmse(model.predict(test), HOMES_LABEL)
    baseline = reg.mean_predictor_rmse(train, test, HOMES_LABEL)
    n_train = train.agg(F.count("*").alias("n_train"))
    return n_train.crossJoin(scored).crossJoin(baseline).select("n_train", "n_test", "rmse", "baseline_rmse")
