"""Warnings, before a month starts, of airports that will have an unusually high delay rate."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.config import LAGS
from tarmac.operators.holdout import year_holdout
from tarmac.operators.prepare import prepare_panel
from tarmac.operators.quantiles import exact_quantiles
from tarmac.operators.temporal import airport_months, temporal_features
from tarmac.session import scratch_path
from tarmac.sources import read_arrivals

KNOWN = [*[f"lag{k}" for k in LAGS], "own_mean", "own_season", "all_last_month", "all_season",
         "month_sin", "month_cos", "is_peak_season"]


def known_before(months: DataFrame) -> DataFrame:
    """Airport-months with at least three earlier ones, and what is known when they start.

    Known are the airport's latest rates, its mean so far and that of the same month in earlier years, and
    the same for all airports together. Where there is no such month yet, the airport's own mean stands in.
    """
    rate = F.sum("arr_del15") / F.sum("arr_flights")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # One row per month: bounded by the time span.
    network = months.groupBy("flight_date").agg(rate.alias("_all"))
    season = before(Window.partitionBy(F.month("flight_date")).orderBy("flight_date"))
    seasons = network.select("flight_date", F.avg("_all").over(season).alias("all_season"))
    last = network.select(F.add_months("flight_date", 1).alias("flight_date"), F.col("_all").alias("all_last_month"))
    own = Window.partitionBy("airport").orderBy("flight_date")
    own_season = before(Window.partitionBy("airport", F.month("flight_date")).orderBy("flight_date"))
    rows = (months.withColumns({f"lag{k}": F.lag("delay_rate", k).over(own) for k in LAGS})
            .withColumns({"own_mean": F.avg("delay_rate").over(before(own)),
                          "own_season": F.avg("delay_rate").over(own_season),
                          "_earlier": F.row_number().over(own) - 1})
            .filter(F.col("_earlier") >= 3)
            .join(F.broadcast(seasons), "flight_date", "left").join(F.broadcast(last), "flight_date", "left"))
    return rows.withColumns({c: F.coalesce(c, "own_mean") for c in ("own_season", "all_season", "all_last_month")}) \
        .select("airport", "flight_date", "year", "delay_rate", *KNOWN)


def warn(months: DataFrame, years: DataFrame) -> DataFrame:
    """Probability of a high delay rate for every airport-month of the test years.

    High is a rate above the upper quartile of the training months. ``auc`` says how well the probability
    ranks the test months, ``baseline_auc`` how well the airport's latest rate does. ``years`` has the
    columns ``year`` and ``split``.
    """
    spark = months.sparkSession
    path = scratch_path(spark, "airport-warnings")
    known_before(months).join(F.broadcast(years), "year").write.parquet(path)
    rows = spark.read.parquet(path)
    train = rows.filter("split = 'train'")
    threshold = exact_quantiles(train.withColumn("_g", F.lit(0)), ["_g"], "delay_rate", [0.75]).first().q0
    label = (F.col("delay_rate") > threshold).cast("double")
    learn = VectorAssembler(inputCols=KNOWN, outputCol="_x").transform(train.withColumn("_high", label))
    model = LogisticRegression(featuresCol="_x", labelCol="_high").fit(learn)
    total = F.lit(model.intercept) + sum((F.col(c) * float(w) for c, w in zip(KNOWN, model.coefficients)), F.lit(0.0))
    scored = rows.filter("split = 'test'").withColumns({"_high": label, "probability": 1 / (1 + F.exp(-total))})

    def auc(by: str) -> float:  # without bins it is exact, and a tie counts half
        return BinaryClassificationEvaluator(rawPredictionCol=by, labelCol="_high", numBins=0).evaluate(scored)

    return scored.select("airport", "flight_date", "delay_rate", F.lit(threshold).alias("threshold"),
                         (F.col("_high") == 1).alias("high"), "probability", F.lit(auc("probability")).alias("auc"),
                         F.lit(auc("lag1")).alias("baseline_auc"))


def high_delay_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which airports will have an unusually high delay rate, as far as the months before tell?"""
    panel = prepare_panel(read_arrivals(spark, data_dir))
    years = year_holdout(temporal_features(panel)).filter("split IS NOT NULL").select("year", "split").checkpoint()
    return warn(airport_months(panel), years)
