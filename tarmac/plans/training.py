"""The training run: prepare, featurise, split, encode, fit, score and rank.

Each stage's result is written as a Parquet table under one output folder (by default a
fresh folder under the session's shared checkpoint folder), and the next stage reads it
back. Writing cuts the lineage, so a lost executor costs at most the stage in flight, and
the train and test tables that every model reads are scanned from storage rather than
recomputed seven times.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.models import evaluate as E
from tarmac.models.registry import TREE_MODELS, default_models
from tarmac.operators.holdout import holdout_frames
from tarmac.operators.prepare import prepare_panel, preparation_counts
from tarmac.operators.temporal import temporal_features
from tarmac.session import modified_at, scratch_path
from tarmac.sources import read_arrivals
from tarmac.sources.tables import table_path


@dataclass
class TrainingRun:
    """Runs the whole modelling path over ``arrivals`` and keeps its written tables."""

    spark: SparkSession
    arrivals: DataFrame
    out_dir: str
    models: list = field(default_factory=default_models)
    report: dict = field(default_factory=dict)
    fitted: dict = field(default_factory=dict)
    versions: dict = field(default_factory=dict)
    parallel_fits: int = 7

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(self.versions.get(name, name)))

    def _write_version(self, df: DataFrame, name: str) -> None:
        """Writes a table that grows with the fitted models; readers of earlier ones keep theirs."""
        version = f"{name}-{len(self.fitted)}-models"
        df.write.mode("overwrite").parquet(self.path(version))
        self.versions[name] = version

    def prepare(self) -> "TrainingRun":
        """Writes the feature table of the cleaned panel and the design rows."""
        self.report["preparation"] = preparation_counts(self.arrivals).first().asDict()
        obs = Observation("complete_cases")
        temporal_features(prepare_panel(self.arrivals), obs).write.mode("overwrite") \
            .parquet(self.path("features"))
        self.report["complete_cases"] = dict(obs.get)
        # Fails here when fewer than three full years remain.
        holdout_frames(self.table("features")).write.mode("overwrite") \
            .partitionBy("split").parquet(self.path("design"))
        return self

    def train_rows(self) -> DataFrame:
        return self.table("design").filter(F.col("split") == "train")

    def test_rows(self) -> DataFrame:
        return self.table("design").filter(F.col("split") == "test")

    def _fit_one(self, spec, train: DataFrame, test: DataFrame):
        model = spec.fit(train)
        E.score(model, test).drop("model").write.mode("overwrite") \
            .parquet(self.path(f"predictions/model={spec.name}"))
        return model

    def fit(self, names: list[str] | None = None) -> "TrainingRun":
        """Fits the chosen models and writes their test predictions.

        The models are independent, so their Spark jobs are submitted from parallel driver
        threads and share the cluster: a booster's single training task no longer leaves
        the other slots idle while it runs.
        """
        train, test = self.train_rows(), self.test_rows()
        todo = [s for s in self.models
                if (names is None or s.name in names) and s.name not in self.fitted]
        if not todo:
            return self
        with ThreadPoolExecutor(max_workers=max(1, min(self.parallel_fits, len(todo)))) as pool:
            futures = [(s.name, pool.submit(self._fit_one, s, train, test)) for s in todo]
            for name, fut in futures:
                self.fitted[name] = fut.result()
        return self

    def predictions(self) -> DataFrame:
        return self.table("predictions")

    def finish(self) -> "TrainingRun":
        """Writes the importances of the fitted tree models and the metrics table."""
        trees = [self.fitted[n] for n in TREE_MODELS if n in self.fitted]
        if trees:
            self._write_version(E.importance_table(self.spark, trees), "importances")
        self._write_version(E.leaderboard(self.predictions()), "metrics")
        return self

    def run(self) -> "TrainingRun":
        return self.prepare().fit().finish()


_RUNS: dict = {}


def training_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 models: list[str] | None = None) -> TrainingRun:
    """The training run over ``data_dir``, reused within a session until the data change.

    ``models`` limits fitting to those names; a later call can add the others.
    """
    key = (spark.sparkContext.applicationId, data_dir,
           modified_at(spark, table_path(data_dir, "arrival_stats")))
    run = _RUNS.get(key)
    if run is None:
        run = TrainingRun(spark, read_arrivals(spark, data_dir),
                          out_dir or scratch_path(spark, "training-run"))
        run.prepare()
        _RUNS[key] = run
    wanted = models if models is not None else [m.name for m in run.models]
    missing = [m for m in wanted if m not in run.fitted]
    if missing:
        run.fit(missing).finish()
    return run
