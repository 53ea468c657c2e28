"""Random forest regressor on Spark MLlib."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from tarmac.config import FEATURE_COLS, SEED


@dataclass
class RandomForest:
    """Bootstrapped regression trees considering every feature at each split.

    MLlib grows trees level by level with binned splits and ``min_rows_per_node`` 1 lets
    leaves run down to single rows. Depth is capped: the work per tree roughly doubles with
    each level while the test error barely moves past depth 10-12 on this panel, and MLlib
    accepts at most 30.
    """

    name: str = "random_forest"
    num_trees: int = 100
    max_depth: int = 12
    max_bins: int = 64
    min_rows_per_node: int = 1
    seed: int = SEED
    features: list[str] = field(default_factory=lambda: list(FEATURE_COLS))
    label: str = "label"

    def fit(self, train: DataFrame) -> "ForestModel":
        assembler = VectorAssembler(inputCols=self.features, outputCol="_features")
        rf = RandomForestRegressor(
            featuresCol="_features", labelCol=self.label, predictionCol="_rf_prediction",
            numTrees=self.num_trees, maxDepth=self.max_depth, maxBins=self.max_bins,
            minInstancesPerNode=self.min_rows_per_node, featureSubsetStrategy="all",
            bootstrap=True, subsamplingRate=1.0, seed=self.seed, maxMemoryInMB=256,
            cacheNodeIds=True, checkpointInterval=10)
        model = rf.fit(assembler.transform(train))
        imp = model.featureImportances.toArray()
        return ForestModel(self.name, assembler, model,
                           {f: float(v) for f, v in zip(self.features, imp)})


@dataclass
class ForestModel:
    name: str
    assembler: VectorAssembler
    model: object
    feature_importances: dict

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        scored = self.model.transform(self.assembler.transform(df))
        return scored.withColumnRenamed("_rf_prediction", output).drop("_features")
