"""The seven delay-rate regressors of the training run, in run order.

Settings mirror the project's model choices: a mean baseline; ridge with penalty 1.0;
a 100-tree random forest over all features; 100 depth-3 boosting stages at rate 0.1 from
the training mean; and three regularised boosters of 400 rounds at rate 0.05 and depth 6
that differ in how trees grow (level by level, best leaf first, or symmetric).
"""

from __future__ import annotations

from tarmac.config import SEED
from tarmac.models.boosting import HistogramBooster
from tarmac.models.forest import RandomForest
from tarmac.models.linear import MeanBaseline, RidgeRegression
from tarmac.models.residual import ResidualBoosting


def mean_baseline():
    return MeanBaseline("baseline_mean")


def ridge():
    return RidgeRegression("ridge", alpha=1.0)


def random_forest():
    return RandomForest("random_forest", num_trees=100, seed=SEED)


def gradient_boosting():
    return ResidualBoosting("gradient_boosting", rounds=100, learning_rate=0.1, max_depth=3, seed=SEED)


def depthwise_boosting():
    return HistogramBooster("depthwise_boosting", policy="depthwise", n_rounds=400,
                            learning_rate=0.05, max_depth=6, min_child_rows=1.0,
                            subsample=0.8, colsample=0.8, reg_alpha=0.1, reg_lambda=1.0,
                            seed=SEED, importance="mean_gain")


def leafwise_boosting():
    return HistogramBooster("leafwise_boosting", policy="leafwise", n_rounds=400,
                            learning_rate=0.05, max_depth=6, max_leaves=31,
                            min_child_rows=20.0, subsample=1.0, colsample=0.8,
                            reg_alpha=0.1, reg_lambda=1.0, seed=SEED, importance="split_count")


def symmetric_boosting():
    return HistogramBooster("symmetric_boosting", policy="symmetric", n_rounds=400,
                            learning_rate=0.05, max_depth=6, min_child_rows=1.0,
                            reg_alpha=0.0, reg_lambda=3.0, seed=SEED,
                            importance="prediction_change")


def default_models() -> list:
    """All seven estimators in run order."""
    return [mean_baseline(), ridge(), random_forest(), gradient_boosting(),
            depthwise_boosting(), leafwise_boosting(), symmetric_boosting()]


TREE_MODELS = ["random_forest", "gradient_boosting", "depthwise_boosting",
               "leafwise_boosting", "symmetric_boosting"]
