"""Train, apply and evaluate logistic regression on hashed string features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitloom.sources.outputs import materialize

NUM_HASHED_FEATURES = 2**15
SCORE_DECIMALS = 5


def train(df: DataFrame, features: Column, label: Column) -> LogisticRegressionModel:
    """Fit a classifier that predicts the boolean ``label`` from ``features``, an array of strings.

    Identical examples are first aggregated into one weighted row, so training iterates over
    distinct examples instead of all permits. One featureless example per class keeps the fit
    well-defined on any input.
    """
    weighted_examples = df.groupBy(
        features.alias("names"), label.cast("double").alias("label")
    ).count()
    prior_examples = df.sparkSession.range(0, 2, 1, 1).select(F.array(), "id", F.lit(1))
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.001, maxIter=50, tol=1e-4
    )
    return estimator.fit(
        _build_hasher(NUM_HASHED_FEATURES).transform(
            materialize(weighted_examples.union(prior_examples))
        )
    )


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, features: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the predicted probability of the positive class."""
    hashed = _build_hasher(model.numFeatures).transform(
        df.withColumn("names", features)
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], SCORE_DECIMALS)
    return model.transform(hashed).select(*df.columns, probability.alias(output_col))


def area_under_curve(
    predictions: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Return one row with the ``labelled_rows`` count and exact ROC AUC, counting ties as half.

    Only distinct scores are sorted, and ``SCORE_DECIMALS`` bounds their cardinality.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = F.sum(negatives).over(Window.orderBy(score_col)) - negatives / 2
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        predictions.groupBy(score_col)
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
        .withColumn("pairs_in_order", positives * negatives_below)
        .agg(
            F.coalesce(F.sum(positives + negatives), F.lit(0)).alias("labelled_rows"),
            F.try_divide(F.sum("pairs_in_order"), total_pairs).alias(
                "area_under_curve"
            ),
        )
    )


def _build_hasher(num_features: int) -> HashingTF:
    return HashingTF(
        inputCol="names", outputCol="features", numFeatures=num_features, binary=True
    )
