"""Predictive models trained with Spark ML on the crash fact and the segment dimension."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.plans.analytics import crash_hour

SCORE_YEAR = 2025
SEGMENT_CATEGORIES = ["roadway_type", "borough", "bike_lane", "speed_text", "lanes_text", "one_way_text"]


def _segment_features(dim_segments: DataFrame) -> DataFrame:
    return dim_segments.select(
        "segment_id", F.coalesce("roadway_type", F.lit("none")).alias("roadway_type"),
        F.coalesce("borough", F.lit("none")).alias("borough"),
        F.coalesce("bike_lane", F.lit("none")).alias("bike_lane"),
        F.coalesce(F.col("speed_limit").cast("string"), F.lit("none")).alias("speed_text"),
        F.coalesce(F.col("number_of_travel_lanes").cast("string"), F.lit("none")).alias("lanes_text"),
        F.coalesce(F.col("one_way").cast("string"), F.lit("none")).alias("one_way_text"))


def _categorical_stages(columns: list[str]) -> tuple[list, list[str]]:
    indexed, outputs = [f"{c}_ix" for c in columns], [f"{c}_oh" for c in columns]
    return [StringIndexer(inputCols=columns, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=outputs, handleInvalid="keep")], outputs


def injury_risk_model(fct_crashes: DataFrame, fct_factors: DataFrame, dim_segments: DataFrame,
                      score_year: int = SCORE_YEAR) -> DataFrame:
    """Probability that a matched crash injures or kills, learned from earlier years.

    Features are the crash's cited factors, hour, weekday and month, and its segment's
    attributes; casualty counts are only used for the label. A logistic regression is
    trained on crashes before ``score_year`` and scores the crashes of that year. A crash
    reported again in ``score_year`` belongs to it, and is not trained on.
    """
    in_year = F.when(F.year("crash_date") == score_year, F.col("crash_date"))
    per_crash = fct_crashes.groupBy("collision_id").agg(
        F.min("segment_id").alias("segment_id"), F.coalesce(F.min(in_year), F.min("crash_date")).alias("crash_date"),
        F.min("crash_time").alias("crash_time"),
        F.max(((F.col("persons_injured") + F.col("persons_killed")) > 0).cast("double")).alias("label"))
    factors = fct_factors.groupBy("collision_id").agg(F.collect_set("contributing_factor").alias("factors"))
    rows = (per_crash.join(factors, "collision_id", "left")
            .join(_segment_features(dim_segments), "segment_id", "left")
            .withColumn("factors", F.coalesce("factors", F.array().cast("array<string>")))
            .withColumn("hour_text", crash_hour(F.col("crash_time")).cast("string"))
            .withColumn("dow_text", F.dayofweek("crash_date").cast("string"))
            .withColumn("month_text", F.month("crash_date").cast("string"))
            .withColumn("n_factors", F.size("factors").cast("double"))
            .withColumn("year", F.year("crash_date")))
    cats = SEGMENT_CATEGORIES + ["hour_text", "dow_text", "month_text"]
    stages, encoded = _categorical_stages(cats)
    stages.append(CountVectorizer(inputCol="factors", outputCol="factor_vec", binary=True, minDF=1.0))
    stages.append(VectorAssembler(inputCols=encoded + ["factor_vec", "n_factors"], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50))
    train = rows.where((F.col("year") < score_year) & F.col("label").isNotNull()).select(*cats, "factors", "n_factors", "label")
    train = train.persist()  # every stage reads it again
    model = Pipeline(stages=stages).fit(train)
    train.unpersist()
    scored = model.transform(rows.where(F.col("year") == score_year))
    return scored.select("collision_id",
                         vector_to_array("probability")[1].alias("injury_probability"))


def segment_crash_frequency_model(dim_segments: DataFrame, fct_crashes: DataFrame,
                                  first_year: int = 2021, score_year: int = SCORE_YEAR) -> DataFrame:
    """Forecast each driveable segment's crash count in ``score_year`` with a Poisson GLM.

    Each training row is a segment and a target year; its features are the segment's mean
    yearly count over the years before the target (as ``log(1 + mean)``) and its road
    attributes. The forecast uses the mean over all years before ``score_year``.
    """
    yearly = (fct_crashes.select("segment_id", "collision_id", F.year("crash_date").alias("year"))
              .distinct().groupBy("segment_id", "year").agg(F.count("*").alias("y")))
    years = list(range(first_year, score_year + 1))
    grid = dim_segments.select("segment_id").withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
    counts = grid.join(yearly, ["segment_id", "year"], "left").withColumn(
        "y", F.coalesce(F.col("y"), F.lit(0)).cast("double"))
    pivot = counts.groupBy("segment_id").agg(*[F.sum(F.when(F.col("year") == y, F.col("y"))).alias(f"y{y}")
                                              for y in years])

    def history_mean(target: int) -> F.Column:
        prior = [F.col(f"y{y}") for y in years if y < target]
        return sum(prior[1:], prior[0]) / F.lit(float(len(prior)))

    seg = _segment_features(dim_segments)
    rows = []
    for target in years[1:]:
        rows.append(pivot.select("segment_id", F.lit(target).alias("year"),
                                 F.log1p(history_mean(target)).alias("log_hist"),
                                 F.col(f"y{target}").alias("label")))
    data = rows[0]
    for r in rows[1:]:
        data = data.unionByName(r)
    data = data.join(seg, "segment_id")
    stages, encoded = _categorical_stages(SEGMENT_CATEGORIES)
    stages.append(VectorAssembler(inputCols=encoded + ["log_hist"], outputCol="features"))
    stages.append(GeneralizedLinearRegression(family="poisson", link="log", featuresCol="features",
                                              labelCol="label", regParam=0.01, maxIter=50))
    model = Pipeline(stages=stages).fit(data.where(F.col("year") < score_year))
    scored = model.transform(data.where(F.col("year") == score_year))
    return scored.select("segment_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_crashes"))
