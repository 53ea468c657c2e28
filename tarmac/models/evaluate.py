"""Scoring, metrics and importance tables of fitted regressors.

Predictions are clipped to [0, 1] before any metric. R² compares squared error with the
spread of the test labels around the test mean. Predictions of all models are stacked in
one long table, so every metric is a ``groupBy("model")`` aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import FEATURE_COLS, ID_COLS


def clip01(c: Column) -> Column:
    """``c`` clipped to [0, 1]; NULL stays NULL."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def score(model, test: DataFrame) -> DataFrame:
    """Long predictions of one model: model, identifiers, actual and clipped predicted."""
    scored = model.transform(test, "_raw")
    return scored.select(F.lit(model.name).alias("model"), *ID_COLS,
                         F.col("label").alias("actual"),
                         clip01(F.col("_raw")).alias("predicted"))


def metrics(predictions: DataFrame) -> DataFrame:
    """mae, rmse and r2 per model over its test rows, plus the row count."""
    err = F.col("predicted") - F.col("actual")
    agg = predictions.groupBy("model").agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("actual") * F.count("actual")).alias("_sst"),
        F.count(F.lit(1)).alias("test_rows"))
    r2 = (F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
          .when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select("model", "mae", "rmse", r2.alias("r2"), "test_rows")


def leaderboard(predictions: DataFrame) -> DataFrame:
    """Metrics of every model with rank 1 for the lowest rmse."""
    m = metrics(predictions)
    rank = F.row_number().over(Window.orderBy(F.asc("rmse"), F.asc("model")))
    return m.select("model", "mae", "rmse", "r2", rank.alias("rank"))


def importance_table(spark, fitted: list, features: list[str] | None = None) -> DataFrame:
    """Raw importances of tree models: 21 rows per model, largest first (rank 1)."""
    features = features or FEATURE_COLS
    rows = [(m.name, f, float(m.feature_importances.get(f, 0.0)))
            for m in fitted if m.feature_importances is not None for f in features]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    rank = F.row_number().over(Window.partitionBy("model")
                               .orderBy(F.desc("importance"), F.asc("feature")))
    return df.withColumn("rank", rank)


def importance_matrix(importances: DataFrame) -> DataFrame:
    """Importances scaled per model to sum to one (NULL when a model's sum is 0)."""
    total = F.sum("importance").over(Window.partitionBy("model"))
    return importances.select("feature", "model",
                              F.when(total != 0, F.col("importance") / total)
                              .alias("scaled_importance"))


def importance_consistency(matrix: DataFrame) -> DataFrame:
    """Mean and sample std of each feature's scaled importance across models."""
    per = matrix.groupBy("feature").agg(
        F.avg(F.coalesce("scaled_importance", F.lit(0.0))).alias("mean_importance"),
        F.coalesce(F.stddev_samp(F.coalesce("scaled_importance", F.lit(0.0))), F.lit(0.0))
        .alias("std_importance"))
    rank = F.row_number().over(Window.orderBy(F.desc("mean_importance"), F.asc("feature")))
    return per.withColumn("rank", rank)


def predicted_vs_actual(predictions: DataFrame) -> DataFrame:
    """Every test row's actual and predicted value with the actuals' range, r2, rmse."""
    m = metrics(predictions).select("model", "r2", "rmse")
    bounds = predictions.groupBy("model").agg(F.min("actual").alias("actual_min"),
                                              F.max("actual").alias("actual_max"))
    # Both side tables hold one row per model, so they are broadcast.
    return (predictions.join(F.broadcast(bounds), "model").join(F.broadcast(m), "model")
            .select("model", *ID_COLS, "actual", "predicted", "actual_min", "actual_max",
                    "r2", "rmse"))


def residual_table(predictions: DataFrame) -> DataFrame:
    """Prediction, residual (predicted − actual) and the model's mae for every test row."""
    with_res = predictions.withColumn("residual", F.col("predicted") - F.col("actual"))
    mae = with_res.groupBy("model").agg(F.avg(F.abs("residual")).alias("mae"))
    return (with_res.join(F.broadcast(mae), "model")
            .select("model", *ID_COLS, "actual", "predicted", "residual", "mae"))
