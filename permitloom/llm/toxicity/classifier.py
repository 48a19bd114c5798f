"""Training and scoring for a bag-of-words toxicity classifier on deobfuscated text.

A term is a word or a word prefix, which groups inflected forms together. Spark selects the terms
that are significantly more common in toxic examples, and a logistic regression is fitted on those
terms and the text length. Term weights are non-negative, so friendly words cannot be chosen to
offset an insult. The length weight is non-positive, so length alone never raises the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import DenseMatrix, SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.llm.arrays import Ragged, positions_to_row_indices, run_starts
from permitloom.llm.blocks import (
    MIB,
    iter_blocks,
    apply_block_kernel,
    build_struct_array,
    with_struct_fields,
)
from permitloom.llm.texts import Words
from permitloom.llm.toxicity.character_model import NON_LETTER_BYTES, AnyCharacterModel
from permitloom.llm.toxicity.deobfuscation import (
    apply_to_deobfuscated_text,
    restore_texts,
)
from permitloom.sources.outputs import cached, materialize

STEM_LENGTH = 5
# Minimum G-test statistic to select a term. About 1 in 20,000 terms reaches it by chance.
MIN_TERM_SIGNIFICANCE = 15.0

_RIDGE_PENALTY = 0.1
_COORDINATE_DESCENT_PASSES = 60
# Fit the regression on the executors if the term or feature value count exceeds these limits.
_MAX_DRIVER_TERMS = 1_000
_MAX_DRIVER_VALUES = 4_000_000
_FEATURES_SCHEMA = "length double, terms array<bigint>, values array<double>"


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation and a logistic regression on the restored text."""

    characters: AnyCharacterModel
    terms: pa.Array
    term_weights: np.ndarray
    length_weight: float
    intercept: float


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    character_model: AnyCharacterModel,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ID has a ``label`` of 0 or 1 in ``labels_df``.

    At most ``max_examples`` IDs are sampled by hash, which bounds the size of the label broadcast.
    Every term that reaches ``MIN_TERM_SIGNIFICANCE`` in the sample gets a weight. Rows with a null
    ID, label or text are dropped. Examples are deduplicated first by ID, keeping the
    lexicographically greatest text and labeling it toxic if any label is toxic, and then by text,
    labeling it toxic if at least half of the duplicates are. With no training examples, every text
    scores below 0.5.
    """
    sampled_labels_df = materialize(
        labels_df.select(
            F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic")
        )
        .filter(F.col("id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"))
        .limit(max_examples)
    )
    texts_df = docs_df.select(
        F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")
    )
    sample_df = (
        texts_df.dropna()
        .join(F.broadcast(sampled_labels_df), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(
            F.min("id").alias("id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic")
        )
    )
    examples_df = materialize(
        restore_texts(sample_df, character_model).select("id", "toxic", "restored")
    )
    terms, n_values = _select_significant_terms(examples_df)
    features = apply_block_kernel(
        lambda block: _extract_features(block, terms),
        _FEATURES_SCHEMA,
        F.col("restored"),
    )
    if len(terms) <= _MAX_DRIVER_TERMS and n_values <= _MAX_DRIVER_VALUES:
        features_table = (
            with_struct_fields(examples_df, features)
            .drop("restored")
            .toArrow()
            .sort_by("id")
        )
        return ToxicityModel(
            character_model, terms, *_fit_local_regression(features_table, len(terms))
        )
    repartitioned_df = examples_df.repartition(
        docs_df.sparkSession.sparkContext.defaultParallelism
    )
    with cached(
        with_struct_fields(repartitioned_df, features).drop("restored")
    ) as features_df:
        return ToxicityModel(
            character_model,
            terms,
            *_fit_distributed_regression(features_df, len(terms)),
        )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the deobfuscated text is toxic, and ``predicted``.

    ``predicted`` is 1 if the score is at least 0.5, otherwise 0. The score uses the full text and
    no other column, so duplicate texts get identical scores. Null texts and texts with no words
    score 0.
    """
    # Capture only these fields in the task closure, as the character model may hold a DataFrame.
    vocabulary = model.terms
    weights = model.term_weights
    length_weight = model.length_weight
    intercept = model.intercept

    def score_block(restored_texts: pa.Array) -> pa.Array:
        log_length, term_ids, values = _extract_features(
            restored_texts, vocabulary
        ).flatten()
        term_ids = Ragged.of_lists(term_ids)
        log_length = log_length.to_numpy()
        contributions = weights[term_ids.values] * values.flatten().to_numpy()
        margin = (
            np.bincount(term_ids.rows(), contributions, len(term_ids))
            + length_weight * log_length
        )
        scores = np.where(log_length > 0, _sigmoid(margin + intercept), 0).round(6)
        return build_struct_array(
            score=scores, predicted=(scores >= 0.5).astype(np.int32)
        )

    return apply_to_deobfuscated_text(
        docs_df, model.characters, text, score_block, "score double, predicted int"
    )


def _count_terms(
    words: Words, terms: pa.Array | None = None
) -> tuple[pa.Array, Ragged, np.ndarray]:
    """Return the vocabulary (``terms``, or all terms), each text's term IDs, and their counts."""
    encoded = words.to_strings().dictionary_encode()
    prefixes = pc.utf8_slice_codeunits(encoded.dictionary, 0, STEM_LENGTH)
    forms = [encoded.dictionary, pc.binary_join_element_wise(prefixes, "-", "")]
    terms = pa.concat_arrays(forms).unique() if terms is None else terms
    keys = []
    for form in forms:
        term_ids = pc.index_in(form, terms).fill_null(-1).to_numpy()[encoded.indices]
        match_indices = np.flatnonzero(term_ids >= 0)
        keys.append(
            positions_to_row_indices(words.offsets, match_indices) << 32
            | term_ids[match_indices]
        )
    keys = np.sort(np.concatenate(keys))
    group_starts = np.flatnonzero(run_starts(keys))
    doc_term_ids = Ragged.of_rows(
        keys[group_starts] & 0xFFFFFFFF,
        keys[group_starts] >> 32,
        len(words.offsets) - 1,
    )
    return terms, doc_term_ids, np.diff(group_starts, append=len(keys))


def _extract_features(restored_texts: pa.Array, terms: pa.Array) -> pa.StructArray:
    words = Words.split(restored_texts, NON_LETTER_BYTES)
    _, doc_term_ids, counts = _count_terms(words, terms)
    return build_struct_array(
        length=np.log1p(np.diff(words.offsets)),
        terms=doc_term_ids.to_lists(),
        values=Ragged(np.log2(1 + counts), doc_term_ids.offsets).to_lists(),
    )


def _select_significant_terms(examples_df: DataFrame) -> tuple[pa.Array, int]:
    """Return significant terms by descending G statistic, and their nonzero feature value count."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, 4 * MIB):
            terms, doc_term_ids, _ = _count_terms(
                Words.split(block["restored"], NON_LETTER_BYTES)
            )
            is_toxic = block["toxic"].to_numpy()[doc_term_ids.rows()] == 1
            toxic_counts = np.bincount(
                doc_term_ids.values[is_toxic], minlength=len(terms)
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": toxic_counts,
                    "n": np.bincount(doc_term_ids.values),
                }
            )

    n_toxic, n_docs = map(
        F.lit, examples_df.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    )
    n_toxic_with_term = F.col("toxic")
    n_docs_with_term = F.col("n")
    g_statistic = 2 * (
        _log_likelihood(n_toxic_with_term, n_docs_with_term)
        + _log_likelihood(n_toxic - n_toxic_with_term, n_docs - n_docs_with_term)
        - _log_likelihood(n_toxic, n_docs)
    )
    significant_terms = (
        examples_df.select("toxic", "restored")
        .mapInArrow(count_document_frequencies, "term string, toxic bigint, n bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .filter(
            (n_toxic_with_term * n_docs > n_toxic * n_docs_with_term)
            & (g_statistic >= MIN_TERM_SIGNIFICANCE)
        )
        .select("term", "n", g_statistic.alias("evidence"))
        .toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])
    )
    return significant_terms["term"].combine_chunks().cast(pa.string()), int(
        significant_terms["n"].to_numpy().sum()
    )


def _log_likelihood(n_toxic: Column, n_docs: Column) -> Column:
    """Return the maximized Bernoulli log-likelihood of ``n_toxic`` toxic texts in ``n_docs``."""
    return sum(
        F.when(k > 0, k * F.log(F.try_divide(k, n_docs))).otherwise(0)
        for k in (n_toxic, n_docs - n_toxic)
    )


def _fit_local_regression(
    examples: pa.Table, n_terms: int
) -> tuple[np.ndarray, float, float]:
    """Fit the term weights, length weight and intercept by damped Newton coordinate descent."""
    if not examples.num_rows:
        return np.zeros(n_terms), 0.0, -1.0
    labels = examples["toxic"].to_numpy()
    log_length = examples["length"].to_numpy()
    term_ids = Ragged.of_lists(examples["terms"].combine_chunks())
    order = np.argsort(term_ids.values, kind="stable")
    term_offsets = np.searchsorted(term_ids.values[order], np.arange(n_terms))
    rows_by_term = np.split(term_ids.rows()[order], term_offsets)[1:]
    values_by_term = np.split(
        pc.list_flatten(examples["values"]).to_numpy()[order], term_offsets
    )[1:]
    all_rows = slice(None)
    columns = [
        *zip(rows_by_term, values_by_term),
        (all_rows, log_length - log_length.mean()),
        (all_rows, 1.0),
    ]

    weights = np.zeros(len(columns))
    margin = np.zeros(len(labels))
    for _ in range(_COORDINATE_DESCENT_PASSES):
        for index, (rows, column) in enumerate(columns):
            probabilities = _sigmoid(margin[rows])
            gradient = (
                np.sum(column * (labels[rows] - probabilities))
                - _RIDGE_PENALTY * weights[index]
            )
            curvature = (
                np.sum(column**2 * probabilities * (1 - probabilities)) + _RIDGE_PENALTY
            )
            min_step = max(-weights[index], -1) if index < n_terms else -1
            max_step = min(-weights[index], 1) if index == n_terms else 1
            step = min(max(gradient / curvature, min_step), max_step)
            weights[index] += step
            margin[rows] += step * column
    return weights[:n_terms], weights[-2], weights[-1] - weights[-2] * log_length.mean()


def _fit_distributed_regression(
    examples_df: DataFrame, n_terms: int
) -> tuple[np.ndarray, float, float]:
    """Fit the same regression with MLlib, except that the intercept is not regularized."""

    @F.udf(VectorUDT(), useArrow=False)
    def to_sparse_vector(term_ids, values, log_length):
        return SparseVector(n_terms + 1, [*term_ids, n_terms], [*values, log_length])

    model = LogisticRegression(
        labelCol="toxic",
        family="binomial",
        regParam=_RIDGE_PENALTY / examples_df.count(),
        standardization=False,
        maxIter=1_000,
        lowerBoundsOnCoefficients=DenseMatrix(
            1, n_terms + 1, [0] * n_terms + [-np.inf]
        ),
        upperBoundsOnCoefficients=DenseMatrix(1, n_terms + 1, [np.inf] * n_terms + [0]),
    ).fit(
        examples_df.select(
            "toxic", to_sparse_vector("terms", "values", "length").alias("features")
        )
    )
    weights = model.coefficients.toArray()
    return weights[:-1], weights[-1], model.intercept


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
