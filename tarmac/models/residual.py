"""Plain gradient boosting of squared error: small trees, each fitted to what the trees before left over.

The start is the training mean, and every tree counts by the learning rate. All rows and features
take part in every tree, and leaves have no penalty.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tarmac.config import FEATURE_COLS, SEED
from tarmac.models.boosting import HistogramBooster, HistogramBoosterModel


@dataclass
class ResidualBoosting:
    """Estimator: ``rounds`` trees of ``max_depth`` levels, each scaled by ``learning_rate``."""

    name: str = "gradient_boosting"
    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    max_bins: int = 128
    seed: int = SEED
    features: list[str] = field(default_factory=lambda: list(FEATURE_COLS))
    label: str = "label"

    def fit(self, train: DataFrame) -> HistogramBoosterModel:
        return HistogramBooster(
            self.name, n_rounds=self.rounds, learning_rate=self.learning_rate, max_depth=self.max_depth,
            max_bins=self.max_bins, seed=self.seed, importance="gain_share", features=list(self.features),
            label=self.label).fit(train)
