"""Estimate dwelling units from the description and floor area with log-linear regression."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.functions.numbers import MAX_PLAUSIBLE_UNITS, first_number
from permitloom.models.features import casefold, distinct_words
from permitloom.sources.outputs import materialize

# Small enough for the normal equation solver, which needs only one pass over the data.
NUM_WORD_FEATURES = 1024

_SIZE_COLUMNS = ["log_units", "log_square_feet", "log_floors"]


def train(permits: DataFrame, units: Column) -> LinearRegressionModel:
    """Fit a regression on log ``units``. A featureless example keeps it defined on any input."""
    weighted_examples = (
        _with_features(permits)
        .groupBy("words", *_SIZE_COLUMNS)
        .agg(F.avg(F.log(units)).alias("label"), F.count("*").alias("count"))
    )
    prior_example = permits.sparkSession.range(0, 1, 1, 1).select(
        F.array(), *(F.lit(0.0) for _ in _SIZE_COLUMNS), F.lit(0.0), F.lit(1)
    )
    estimator = LinearRegression(weightCol="count", regParam=0.001, solver="normal")
    return estimator.fit(
        _vectorize_features(materialize(weighted_examples.union(prior_example)))
    )


def with_estimated_units(permits: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add ``estimated_units``, clamped to the plausible range."""
    predictions = model.transform(_vectorize_features(_with_features(permits)))
    estimate = F.least(
        F.greatest(F.exp("prediction"), F.lit(1)), F.lit(MAX_PLAUSIBLE_UNITS)
    )
    return predictions.select(*permits.columns, estimate.alias("estimated_units"))


def evaluate_log_error(predictions: DataFrame, training_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error against ``actual_units``.

    The ``baseline_error`` is the error of always predicting the training median.
    """
    median = training_df.agg(F.median("actual_units")).scalar()

    def mean_absolute_log_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.log(prediction_col) - F.log("actual_units")))

    return predictions.withColumn("median", median).agg(
        F.count("*").alias("test_rows"),
        mean_absolute_log_error("estimated_units").alias("error"),
        mean_absolute_log_error("median").alias("baseline_error"),
    )


def _with_features(permits: DataFrame) -> DataFrame:
    """Add the first available size (units, square feet, floors) and words prefixed with its type.

    This feature cross lets "row houses" have different weights for square feet and for floors.
    """
    text = F.col("text")
    square_feet = first_number(F.replace("square_feet", F.lit(",")))
    sizes = (
        _extract_number_before(text, "(?:dwelling|unit)"),
        square_feet,
        _extract_number_before(text, "floor"),
    )
    size_type = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in _SIZE_COLUMNS), F.lit("no size")
    )
    prefixed_words = F.transform(
        F.array_append(distinct_words(text), ""), lambda word: F.concat("kind", word)
    )
    size_features = {
        name: F.when(F.col("kind") == name, F.col(name)).otherwise(0.0)
        for name in _SIZE_COLUMNS
    }
    return (
        permits.withColumn("text", casefold(F.col("nature")))
        .withColumns({name: F.log(size) for name, size in zip(_SIZE_COLUMNS, sizes)})
        .withColumn("kind", size_type)
        .withColumns({"words": prefixed_words, **size_features})
    )


def _extract_number_before(text: Column, word_pattern: str) -> Column:
    return F.regexp_extract(text, rf"\b([0-9]{{1,4}})\s+{word_pattern}", 1).try_cast(
        "int"
    )


def _vectorize_features(features_df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=NUM_WORD_FEATURES, binary=True
    )
    assembler = VectorAssembler(
        inputCols=["hashed", *_SIZE_COLUMNS], outputCol="features"
    )
    return assembler.transform(hasher.transform(features_df))
