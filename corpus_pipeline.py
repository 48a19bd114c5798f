"""Five-stage pipeline that cleans and tokenizes a training corpus, persisting each stage.

Each stage consumes the full output of the previous one. All stages but the last return exactly
``DOCUMENT_COLUMNS``, so any extra input columns are dropped. Every stage accepts an empty
DataFrame and processes each text in full, without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.llm import bpe
from permitloom.llm.decontamination import find_contamination
from permitloom.llm.jaccard import drop_near_duplicates
from permitloom.llm.language_id import fit_language_model, has_letter, identify_language
from permitloom.llm.pii import replace_personal_data, session_key
from permitloom.llm.tables import (
    repartition_small_input,
    read_table,
    configure_arrow_batch_size,
)
from permitloom.sources.outputs import Outputs

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the language predicted by a model fitted on the labelled documents.

    Documents are dropped if their text is null, has no letters or scores below
    ``MIN_LANGUAGE_SCORE``. Duplicate rows get the same result. If no document is labelled, all
    documents containing a letter are returned unchanged.
    """
    docs = _select_document_columns(docs)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter(F.col("text")))
    return (
        identify_language(docs, model)
        .filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .withColumn("lang", F.col("lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null and blank texts never count as duplicates and are kept.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Null and empty texts are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(_select_document_columns(docs), benchmark)
    return flagged_df.filter(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and recompute ``n_chars`` for the affected rows. No rows are dropped."""
    pseudonymised_df = replace_personal_data(
        _select_document_columns(docs), session_key(spark)
    )
    n_chars = F.when(F.size("surrogates") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymised_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``; ``lossless`` is true if they decode to the original text.

    Null text is treated as empty.
    """
    vocabulary = bpe.Vocabulary.load()
    return bpe.round_trip(_select_document_columns(docs), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymise),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is written to a Parquet table of the same name, under ``spark.checkpoint.dir`` by
    default, and read back as the input of the next stage.
    """
    outputs = Outputs(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = outputs.write(name, stage(spark, repartition_small_input(docs), sf_dir))
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(DOCUMENT_COLUMNS)
