"""Jobs that train models on historical permits and make predictions for newer ones.

Each model is trained on the permits loaded before ``split_day`` and evaluated on the rest.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.functions.dates import utc_midnight
from permitloom.functions.numbers import parse_dwelling_units
from permitloom.models import classifier, territory_rules, unit_estimator
from permitloom.models.features import casefold, distinct_words
from permitloom.models.rejection import build_field_features
from permitloom.operators.assignment import lookup_territories
from permitloom.operators.leads import get_latest_rejection_status
from permitloom.operators.segments import eligible_permits, has_dwelling, is_eligible
from permitloom.operators.skew import repartition_if_small
from permitloom.plans.common import read_log, read_lookup
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs, materialize, run_concurrently

SPLIT_DAY = "2024-07-01"
# At or above this probability, missing dwelling information is treated as a data error.
REVIEW_SCORE = 0.5


def owner_suggestion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split_day: str = SPLIT_DAY,
) -> DataFrame:
    """Predict a territory for each unmatched permit, training on matched permits' site addresses.

    Writes the model to ``territory_rules``, the predictions to ``territory_suggestions``, and
    their accuracy against a majority-class baseline to ``territory_suggestion_quality``.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    permits = lookup_territories(_read_permits(inputs), read_lookup(inputs))
    is_matched = F.isnotnull("territory")
    is_train = is_matched & _is_loaded_before(split_day)
    rules = outputs.write(
        "territory_rules", territory_rules.learn_rules(permits.filter(is_train))
    )

    evaluation_columns = {
        "role": F.when(is_matched, "test").otherwise("unmatched"),
        "actual_territory": F.col("territory"),
    }
    scoring_df = permits.filter(~is_train).withColumns(evaluation_columns)
    suggestions = territory_rules.suggest_territories(
        scoring_df, rules, keep=list(evaluation_columns)
    )
    written_df = outputs.write("territory_suggestions", suggestions)
    outputs.write(
        "territory_suggestion_quality",
        territory_rules.accuracy(_filter_test_split(written_df), rules),
    )
    return written_df


def lead_rejection_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split_day: str = SPLIT_DAY,
) -> DataFrame:
    """Score the CRM rejection risk of each newer permit's lead, so risky leads can be corrected.

    Writes ``rejection_model``, ``rejection_risks`` and ``rejection_quality``.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    labels = materialize(
        get_latest_rejection_status(read_log(inputs, "lead_responses"))
    )
    features = _read_permits(inputs).select(
        "record_id", "loaded_at", build_field_features().alias("traits")
    )
    train_df = features.filter(_is_loaded_before(split_day)).join(labels, "record_id")
    model = classifier.train(train_df, F.col("traits"), F.col("rejected"))
    outputs.save_model("rejection_model", model)

    scoring_df = features.filter(~_is_loaded_before(split_day))
    risks = classifier.with_probability(scoring_df, model, F.col("traits"), "risk")
    risks_with_labels = risks.join(labels, "record_id", "left").select(
        "record_id", "rejected", "risk"
    )
    written_df = outputs.write("rejection_risks", risks_with_labels)
    outputs.write(
        "rejection_quality", classifier.area_under_curve(written_df, "risk", "rejected")
    )
    return written_df


def missing_dwelling_review(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split_day: str = SPLIT_DAY,
) -> DataFrame:
    """Flag ineligible permits that are likely to have dwelling units, based on their description.

    Writes ``dwelling_model``, ``dwelling_scores`` and ``dwelling_quality``, plus the flagged
    permits with all their columns to ``permits_to_review``.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    permits = _read_permits(inputs)
    is_train = _is_loaded_before(split_day)
    model = classifier.train(
        permits.filter(is_train), _tokenize_description(), has_dwelling()
    )
    outputs.save_model("dwelling_model", model)

    scored_permits = classifier.with_probability(
        permits, model, _tokenize_description(), "score"
    )
    meets_threshold = F.col("score") >= REVIEW_SCORE
    scores = scored_permits.select(
        "record_id",
        F.when(is_train, "train").otherwise("test").alias("role"),
        has_dwelling().alias("has_dwelling"),
        is_eligible().alias("eligible"),
        "score",
    ).withColumn("review", ~F.col("eligible") & meets_threshold)
    written_df = outputs.write("dwelling_scores", scores)
    # Rescoring the ineligible permits is cheaper than shuffling full rows to join them to scores.
    flagged_permits = scored_permits.filter(~is_eligible() & meets_threshold)
    metrics = classifier.area_under_curve(
        _filter_test_split(written_df), "score", "has_dwelling"
    )
    run_concurrently(
        spark,
        lambda: outputs.write("permits_to_review", flagged_permits),
        lambda: outputs.write("dwelling_quality", metrics),
    )
    return written_df


def dwelling_unit_estimate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split_day: str = SPLIT_DAY,
) -> DataFrame:
    """Estimate dwelling units for eligible permits that would reach the CRM without a unit count.

    Writes ``unit_model`` and ``unit_estimates``, plus the estimation error against a median
    baseline to ``unit_estimate_quality``.
    """
    outputs = Outputs(spark, output_dir)
    permits = eligible_permits(_read_permits(Inputs(spark, input_dir))).withColumn(
        "actual_units", parse_dwelling_units(F.col("dwelling_info"))
    )
    has_label = F.isnotnull("actual_units")
    is_train = has_label & _is_loaded_before(split_day)
    train_df = permits.filter(is_train)
    model = unit_estimator.train(train_df, F.col("actual_units"))
    outputs.save_model("unit_model", model)

    role = F.when(has_label, "test").otherwise("missing").alias("role")
    estimates = unit_estimator.with_estimated_units(permits.filter(~is_train), model)
    written_df = outputs.write(
        "unit_estimates",
        estimates.select("record_id", role, "actual_units", "estimated_units"),
    )
    outputs.write(
        "unit_estimate_quality",
        unit_estimator.evaluate_log_error(_filter_test_split(written_df), train_df),
    )
    return written_df


def score_permits(spark: SparkSession, input_dir: str, *, model_dir: str) -> DataFrame:
    """Score new permits with the saved models, without retraining.

    ``model_dir`` is the output directory of the four training jobs. Returns each permit's
    ``risk``, ``dwelling_score``, ``estimated_units``, ``suggested_territory`` and ``confidence``.
    """
    model_store = Outputs(spark, model_dir)
    rejection_model = LogisticRegressionModel.load(
        model_store.latest_model("rejection_model")
    )
    dwelling_model = LogisticRegressionModel.load(
        model_store.latest_model("dwelling_model")
    )
    unit_model = LinearRegressionModel.load(model_store.latest_model("unit_model"))
    permits = _read_permits(Inputs(spark, input_dir))
    permits = classifier.with_probability(
        permits, rejection_model, build_field_features(), "risk"
    )
    permits = classifier.with_probability(
        permits, dwelling_model, _tokenize_description(), "dwelling_score"
    )
    return territory_rules.suggest_territories(
        unit_estimator.with_estimated_units(permits, unit_model),
        model_store.table("territory_rules").read(),
        keep=["risk", "dwelling_score", "estimated_units"],
    )


def _tokenize_description() -> Column:
    return distinct_words(casefold(F.col("nature")))


def _read_permits(inputs: Inputs) -> DataFrame:
    return repartition_if_small(inputs.read("permits"))


def _is_loaded_before(day: str) -> Column:
    return F.col("loaded_at") < utc_midnight(day)


def _filter_test_split(results: DataFrame) -> DataFrame:
    return results.filter(F.col("role") == "test")
