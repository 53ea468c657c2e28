"""Ridge regression solved exactly from distributed sums, and the mean baseline."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.config import FEATURE_COLS


@dataclass
class MeanBaseline:
    """Predicts the training mean of the label for every row."""

    name: str = "baseline_mean"
    label: str = "label"

    def fit(self, train: DataFrame) -> "ConstantModel":
        mean = train.agg(F.avg(self.label)).first()[0]
        return ConstantModel(self.name, float(mean) if mean is not None else 0.0)


@dataclass
class ConstantModel:
    name: str
    value: float
    feature_importances: dict | None = None

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, F.lit(self.value))


@dataclass
class RidgeRegression:
    """Minimises sum((y - x.w - b)^2) + alpha * |w|^2 with a free, unpenalised intercept.

    Two aggregation passes build the centred normal equations (means first, then centred
    cross-products, which keeps the sums well conditioned); the small F x F system is
    solved on the driver. The fitted model scores with a plain column expression.
    """

    name: str = "ridge"
    alpha: float = 1.0
    features: list[str] = field(default_factory=lambda: list(FEATURE_COLS))
    label: str = "label"

    def fit(self, train: DataFrame) -> "LinearModel":
        cols = [F.col(c).cast("double") for c in self.features]
        y = F.col(self.label).cast("double")
        means = train.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("y"),
                          *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
        n = means["n"]
        mx = np.array([means[f"m{i}"] for i in range(len(cols))], dtype=float)
        my = float(means["y"])
        xc = [c - F.lit(float(m)) for c, m in zip(cols, mx)]
        yc = y - F.lit(my)
        k = len(cols)
        pairs = [(i, j) for i in range(k) for j in range(i, k)]
        sums = train.agg(*[F.sum(xc[i] * xc[j]).alias(f"a{i}_{j}") for i, j in pairs],
                         *[F.sum(xc[i] * yc).alias(f"b{i}") for i in range(k)]).first()
        a = np.zeros((k, k))
        for i, j in pairs:
            a[i, j] = a[j, i] = sums[f"a{i}_{j}"]
        b = np.array([sums[f"b{i}"] for i in range(k)], dtype=float)
        w = np.linalg.solve(a + self.alpha * np.eye(k), b)
        intercept = my - float(mx @ w)
        return LinearModel(self.name, list(self.features), w.tolist(), intercept, n)


@dataclass
class LinearModel:
    name: str
    features: list[str]
    weights: list[float]
    intercept: float
    train_rows: int = 0
    feature_importances: dict | None = None

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        expr = F.lit(self.intercept)
        for c, w in zip(self.features, self.weights):
            expr = expr + F.col(c).cast("double") * F.lit(float(w))
        return df.withColumn(output, expr)

    def coefficients(self, spark) -> DataFrame:
        rows = list(zip(self.features, map(float, self.weights))) + [("intercept",
                                                                     float(self.intercept))]
        return spark.createDataFrame(rows, "feature string, weight double")


def _baseline_sql() -> str:
    from tarmac.operators.holdout import HOLDOUT_FRAMES_SQL
    return f"""
WITH d AS ({HOLDOUT_FRAMES_SQL}),
m AS (SELECT AVG(label) AS p, COUNT(*) AS n FROM d WHERE split = 'train'),
t AS (SELECT label, LEAST(GREATEST(p, 0.0), 1.0) AS pred FROM d, m WHERE split = 'test')
SELECT 'baseline_mean' AS model, AVG(ABS(pred - label)) AS mae,
       SQRT(AVG((pred - label) * (pred - label))) AS rmse,
       CASE WHEN VAR_POP(label) * COUNT(*) > 0
            THEN 1 - SUM((pred - label) * (pred - label)) / (VAR_POP(label) * COUNT(*))
            WHEN SUM((pred - label) * (pred - label)) = 0 THEN 1.0 ELSE 0.0 END AS r2,
       (SELECT n FROM m) AS train_rows, COUNT(*) AS test_rows,
       (SELECT LEAST(GREATEST(p, 0.0), 1.0) FROM m) AS prediction
FROM t
"""


MEAN_BASELINE_SQL = _baseline_sql()
