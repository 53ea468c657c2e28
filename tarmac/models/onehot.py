"""Ridge regression with one column per carrier and per airport, without building those columns.

No row has two airports, so the airports' block of the normal equations is diagonal and can be solved for
in advance: what remains is a small system over the numbers and the carriers. Airports may thus be as many
as the data hold; only sums by airport are shuffled, and the airports' weights stay a table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import ensure_checkpoint_dir


def cross_products(rows: DataFrame, values: Column, width: int) -> np.ndarray:
    """Sum of v v' over all rows, for an array column of ``width`` doubles. Every task sends one matrix."""
    def add_up(batches):
        total = np.zeros((width, width))
        for batch in batches:
            v = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            total += v.T @ v
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())],
                                         names=["place", "total"])

    found = (rows.select(values.alias("v")).mapInArrow(add_up, "place long, total double")
             .groupBy("place").agg(F.sum("total").alias("total")).collect())
    total = np.zeros(width * width)
    for r in found:
        total[r.place] = r.total
    return total.reshape(width, width)


@dataclass
class OneHotRidge:
    """Ridge over ``features`` and a 0/1 column for every carrier and airport of the training rows.

    Rows without a carrier or airport, or with one that training did not see, have 0 in all its columns.
    """

    name: str
    features: list[str]
    alpha: float = 1.0
    label: str = "label"

    def fit(self, train: DataFrame) -> "OneHotModel":
        ensure_checkpoint_dir(train.sparkSession)
        carriers = sorted(r.carrier for r in train.select("carrier").distinct().collect() if r.carrier is not None)
        means = train.agg(*[F.avg(c).alias(c) for c in [*self.features, self.label]]).first()
        # Constant, numbers around their means, carriers, label around its mean.
        parts = [F.lit(1.0), *[F.col(c).cast("double") - F.lit(means[c]) for c in self.features],
                 *[F.coalesce(F.col("carrier") == c, F.lit(False)).cast("double") for c in carriers],
                 F.col(self.label) - F.lit(means[self.label])]
        width = len(parts)
        rows = train.select("airport", *[p.alias(f"v{i}") for i, p in enumerate(parts)])
        names = [f"v{i}" for i in range(width)]
        airports = rows.filter("airport IS NOT NULL").groupBy("airport") \
            .agg(*[F.sum(c).alias(c) for c in names]).checkpoint()
        shrunk = F.array(*[F.col(c) / F.sqrt(F.col("v0") + self.alpha) for c in names])
        system = (cross_products(rows, F.array(*names), width) - cross_products(airports, shrunk, width))
        penalty = self.alpha * np.eye(width - 1)
        penalty[0, 0] = 0
        weights = np.linalg.solve(system[:-1, :-1] + penalty, system[:-1, -1]).tolist()
        explained = sum((F.col(c) * w for c, w in zip(names, weights)), F.lit(0.0))
        by_airport = airports.select("airport", (
            (F.col(names[-1]) - explained) / (F.col("v0") + self.alpha)).alias("_airport_weight"))
        numbers = dict(zip(self.features, weights[1:]))
        intercept = means[self.label] + weights[0] - sum(w * means[c] for c, w in numbers.items())
        return OneHotModel(self.name, intercept, numbers, dict(zip(carriers, weights[1 + len(numbers):])), by_airport)


@dataclass
class OneHotModel:
    name: str
    intercept: float
    numbers: dict[str, float]
    carriers: dict[str, float]
    airports: DataFrame

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        total = F.lit(self.intercept) + F.coalesce("_airport_weight", F.lit(0.0))
        for c, w in self.numbers.items():
            total = total + F.col(c).cast("double") * w
        for c, w in self.carriers.items():
            total = total + F.when(F.col("carrier") == c, w).otherwise(0.0)
        return df.join(self.airports, "airport", "left").withColumn(output, total).drop("_airport_weight")
