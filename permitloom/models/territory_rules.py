"""Predict a territory from a site address with a decision list (Yarowsky, ACL 1994).

Every word and comma-separated part of an address is a feature (the ``clue`` column). A rule maps
a feature to its most frequent territory, with that territory's share of cases as the confidence.
Each address uses its highest-confidence rule, so one distinctive locality outweighs any number of
plot and road names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.functions.text import or_empty
from permitloom.operators.skew import latest_per_key, lookup_join

# Every address has this feature, so its rule predicts the most frequent territory.
ANY_ADDRESS = ""
# Smoothing term that lowers the confidence of features seen only once or twice.
PRIOR_MISS_COUNT = 2


def learn_rules(labelled_permits: DataFrame) -> DataFrame:
    """Learn a ``territory`` and ``confidence`` per ``clue`` from permits with a known territory."""
    counts = (
        labelled_permits.select(_explode_address_features(), "territory")
        .groupBy("clue", "territory")
        .count()
    )
    top_territories = latest_per_key(
        counts, ["clue"], ["count", "territory"], cases=F.sum("count")
    )
    confidence = F.col("count") / (F.col("cases") + PRIOR_MISS_COUNT)
    return top_territories.select("clue", "territory", confidence.alias("confidence"))


def suggest_territories(
    permits: DataFrame, rules: DataFrame, keep: list[str]
) -> DataFrame:
    """Return ``suggested_territory``, ``confidence`` and the ``keep`` columns per ``record_id``."""
    features = permits.select("record_id", *keep, _explode_address_features())
    renamed_rules = rules.withColumnRenamed("territory", "suggested_territory")
    matched_rules = lookup_join(
        features, renamed_rules, ["clue"], row_id=["record_id"]
    ).drop("clue")
    return latest_per_key(
        matched_rules, ["record_id"], ["confidence", "suggested_territory"]
    )


def accuracy(predictions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row with model and majority-class baseline accuracy on ``actual_territory``."""
    majority_territory = (
        rules.filter(F.col("clue") == ANY_ADDRESS).select("territory").scalar()
    )
    actual = F.col("actual_territory")
    return predictions.withColumn("commonest", majority_territory).agg(
        F.count("*").alias("test_rows"),
        F.avg((F.col("suggested_territory") == actual).cast("int")).alias("accuracy"),
        F.avg((F.col("commonest") == actual).cast("int")).alias("baseline_accuracy"),
    )


def _explode_address_features() -> Column:
    address = F.lower(or_empty(F.col("site_address")))
    parts = F.split(F.trim(address), ", ?")
    words = F.split(address, r"[^\p{L}\p{M}\p{N}]+")
    return F.explode(F.array_union(F.array_append(parts, ANY_ADDRESS), words)).alias(
        "clue"
    )
