"""Regression: reproducible splits, elastic-net least squares, trees, errors.

The one-feature elastic-net fit has a closed form, so it is computed from a
handful of mergeable aggregates (means, population deviations, correlation)
in one pass over the training rows: no iterations and no driver-side data.
``fit_linear_mllib`` fits the same model with MLlib for any number of
features.  Trees are MLlib pipelines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_bucket


def with_split(df: DataFrame, key: str, train_percent: int, seed: int = 42) -> DataFrame:
    """Add ``bucket`` (0-99, from the key's MD5) and ``in_train`` (bucket < train_percent)."""
    bucket = md5_bucket(F.col(key), seed)
    return df.withColumn("bucket", bucket).withColumn("in_train", F.col("bucket") < train_percent)


def elastic_net_one_feature(
    train: DataFrame, label: str, feature: str, reg: float = 0.3, l1_ratio: float = 0.8
) -> DataFrame:
    """One row ``(n_train, slope, intercept)`` of the standardised elastic-net fit.

    With correlation rho, population deviations sx and sy and means mx, my:
    slope = sign(rho) * max(|rho| - reg*l1/sy, 0) / (1 + reg*(1-l1)/sy) * sy/sx
    and intercept = my - slope * mx.  A constant label gives slope 0; a
    constant feature under a varying label says nothing about the slope, which
    is then null like the intercept.
    """
    y, x = F.col(label), F.col(feature)
    stats = train.agg(
        F.count("*").alias("n_train"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
        F.covar_pop(y, x).alias("cov"),
    )
    sx, sy = F.col("sx"), F.col("sy")
    rho = F.try_divide("cov", sx * sy)
    shrunk = F.abs(rho) - F.try_divide(F.lit(reg * l1_ratio), sy)
    penalty = F.lit(1.0) + F.try_divide(F.lit(reg * (1 - l1_ratio)), sy)
    varying = F.when(shrunk <= 0, 0.0).otherwise(F.try_divide(F.signum(rho) * shrunk / penalty * sy, sx))
    slope = F.when(sy == 0, 0.0).otherwise(varying)
    return stats.select(
        "n_train",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def fit_linear_mllib(
    train: DataFrame, label: str, features: Sequence[str], reg: float = 0.3, l1_ratio: float = 0.8,
    max_iter: int = 100, tol: float = 1e-6,
) -> LinearRegressionModel:
    """MLlib elastic-net linear regression with intercept and standardisation."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(train)
    lr = LinearRegression(
        featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=l1_ratio, maxIter=max_iter, tol=tol
    )
    return lr.fit(assembled)


def score_linear(test: DataFrame, model_row: DataFrame, feature: str) -> DataFrame:
    """Add ``prediction = intercept + slope * feature`` from a one-row model table.

    The model is one row, so broadcasting it has a fixed size.
    """
    model = F.broadcast(model_row.select("slope", "intercept"))
    return test.crossJoin(model).withColumn(
        "prediction", F.col("intercept") + F.col("slope") * F.col(feature)
    ).drop("slope", "intercept")


def rmse(predictions: DataFrame, label: str, prediction: str = "prediction", count_name: str = "n_test") -> DataFrame:
    """One row: the row count and the root mean squared error."""
    err = F.col(prediction) - F.col(label)
    return predictions.agg(F.count("*").alias(count_name), F.sqrt(F.avg(err * err)).alias("rmse"))


TREE_TARGET = "__target"


def signed_log(value: Column) -> Column:
    """sign(v) * log(1 + |v|): compresses outlying values, defined for every real v."""
    return F.signum(value) * F.log1p(F.abs(value))


def signed_exp(value: Column) -> Column:
    """Inverse of ``signed_log``."""
    return F.signum(value) * F.expm1(F.abs(value))


def fit_tree(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    max_depth: int = 5,
    max_bins: int = 32,
    min_rows_per_leaf: int = 5,
    log_label: bool = True,
    seed: int = 42,
) -> "TreeModel":
    """Pipeline of a feature assembler and a variance-impurity regression tree.

    With ``log_label`` the tree is grown on ``signed_log(label)``: a few
    outlying labels then cannot claim a leaf of their own and drag the
    predictions of ordinary rows that fall into it.  ``TreeModel.predict`` maps
    predictions back to the label's scale.
    """
    target = signed_log(F.col(label)) if log_label else F.col(label)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    tree = DecisionTreeRegressor(
        featuresCol="features",
        labelCol=TREE_TARGET,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_rows_per_leaf,
        impurity="variance",
        seed=seed,
    )
    pipeline = Pipeline(stages=[assembler, tree]).fit(train.withColumn(TREE_TARGET, target.cast("double")))
    return TreeModel(pipeline, log_label)


@dataclass
class TreeModel:
    """A fitted tree pipeline and the scale its target was grown on."""

    pipeline: PipelineModel
    log_label: bool

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` with ``prediction`` on the label's own scale."""
        scored = self.pipeline.transform(df)
        if self.log_label:
            scored = scored.withColumn("prediction", signed_exp(F.col("prediction")))
        return scored


def mean_predictor_rmse(train: DataFrame, test: DataFrame, label: str) -> DataFrame:
    """One row: the test error of always predicting the training mean label."""
    mean = F.broadcast(train.agg(F.avg(label).alias("__mean")))
    err = F.col(label) - F.col("__mean")
    return test.crossJoin(mean).agg(F.sqrt(F.avg(err * err)).alias("baseline_rmse"))
