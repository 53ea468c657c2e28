"""Studies of the delay models: how to encode places, what to do with 2020, and why a rate was predicted."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.config import FEATURE_COLS, ID_COLS
from tarmac.models import evaluate as E
from tarmac.models.explain import explain_predictions
from tarmac.models.linear import MeanBaseline, RidgeRegression
from tarmac.models.onehot import OneHotRidge
from tarmac.models.registry import gradient_boosting, mean_baseline, ridge
from tarmac.operators.holdout import ENCODED_COLS, code_dictionaries, design_rows
from tarmac.operators.prepare import prepare_panel
from tarmac.operators.temporal import temporal_features
from tarmac.plans.training import training_run
from tarmac.session import scratch_path
from tarmac.sources import read_arrivals

NUMBERS = [c for c in FEATURE_COLS if c not in ("carrier_enc", "airport_enc")]


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def add_target_means(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Adds the mean training label of the row's carrier and airport; unseen values get the mean of all."""
    mean = MeanBaseline().fit(train).value
    for c in ENCODED_COLS:
        known = train.filter(F.col(c).isNotNull()).groupBy(c).agg(F.avg("label").alias("_mean"))
        rows = rows.join(known, c, "left").withColumn(f"{c}_mean", F.coalesce("_mean", F.lit(mean))).drop("_mean")
    return rows


def compare_encodings(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test errors of a ridge regression by how it is told carrier and airport."""
    one_hot = OneHotRidge("one_hot", NUMBERS).fit(train)
    scores = [E.score(RidgeRegression("codes").fit(train), test), E.score(one_hot, test)]
    by_mean = RidgeRegression("target", features=[*NUMBERS, *[f"{c}_mean" for c in ENCODED_COLS]])
    scores.append(E.score(by_mean.fit(add_target_means(train, train)), add_target_means(test, train)))
    widths = {"codes": len(FEATURE_COLS), "target": len(FEATURE_COLS),
              "one_hot": len(NUMBERS) + len(one_hot.carriers) + one_hot.airports.count()}
    width = F.create_map(*[F.lit(x) for kv in widths.items() for x in kv])
    return E.leaderboard(reduce(DataFrame.unionByName, scores)).select(
        F.col("model").alias("encoding"), F.element_at(width, F.col("model")).alias("features"),
        "mae", "rmse", "r2", "rank")


def compare_year_treatments(features: DataFrame, odd_year: int = 2020, first_year: int = 2013, last_year: int = 2023,
                            models: tuple = (mean_baseline, ridge, gradient_boosting)) -> DataFrame:
    """Test errors after ``odd_year`` of models that trained with it, without it, or with it flagged.

    ``models`` are functions that give an untrained model. Years outside the given ones are not used.
    """
    split = F.when(F.col("year") > odd_year, "test").otherwise("train")
    rows = features.filter(F.col("year").between(first_year, last_year)).withColumn("split", split)
    flag = (F.col("year") == odd_year).cast("int")

    def design(own: DataFrame) -> DataFrame:
        coded = design_rows(own, code_dictionaries(own.filter("split = 'train'")))
        return _written(coded.withColumn("is_odd_year", flag), "year-treatment")

    everything, without = design(rows), design(rows.filter(F.col("year") != odd_year))

    def treat(job: tuple) -> DataFrame:
        treatment, own, make = job
        train, test, model = own.filter("split = 'train'"), own.filter("split = 'test'"), make()
        if treatment == "flagged" and hasattr(model, "features"):
            model.features = [*model.features, "is_odd_year"]
        scores = E.metrics(E.score(model.fit(train), test))
        return _written(scores.select("model", F.lit(treatment).alias("treatment"), F.lit(train.count()).cast(
            "long").alias("train_rows"), "test_rows", "mae", "rmse", "r2"), "year-treatment-scores")

    work = [(name, own, make) for make in reversed(models)  # the slowest first
            for name, own in (("kept", everything), ("excluded", without), ("flagged", everything))]
    with ThreadPoolExecutor(max_workers=len(work)) as pool:  # independent fits share the cluster
        scores = reduce(DataFrame.unionByName, pool.map(treat, work))
    best = Window.partitionBy("model").orderBy("rmse", "treatment")  # a row per treatment
    return scores.withColumn("rank", F.row_number().over(best))


def encoding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are carrier and airport worth more as codes, as columns of their own or as mean delay rates?"""
    run = training_run(spark, data_dir, models=[])
    return compare_encodings(run.train_rows(), run.test_rows())


def pandemic_year_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Should models for the years after 2020 learn from that year?"""
    panel = prepare_panel(read_arrivals(spark, data_dir), cutoff=_dt.date(9999, 1, 1))
    return compare_year_treatments(_written(temporal_features(panel), "features"))


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature moved every test prediction of gradient boosting from the average."""
    run = training_run(spark, data_dir, models=["gradient_boosting"])
    found = explain_predictions(run.fitted["gradient_boosting"], run.train_rows(), run.test_rows())
    return found.select(*ID_COLS, "base", "predicted", *[f"{c}_effect" for c in FEATURE_COLS])
