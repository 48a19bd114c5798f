"""Language identification with a string kernel and kernel ridge regression.

The kernel counts the distinct character n-grams of all lengths up to ``MAX_NGRAM_LENGTH`` that two
texts share, and is normalised so that a text's self-similarity is 1 (Ionescu, Popescu and Cahill,
EMNLP 2014). N-grams are hashed into ``NGRAM_BUCKETS`` buckets, which makes kernel values
products of presence matrices. The Nyström method restricts each one-versus-rest regression to the
span of a few landmark texts, so Spark only has to aggregate a small system of normal equations.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitloom.llm.blocks import (
    MIB,
    iter_blocks,
    apply_block_kernel,
    build_struct_array,
    with_struct_fields,
)
from permitloom.llm.texts import SPACE, CharacterMap, code_points, padded
from permitloom.sources.outputs import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASH_BUCKET_BITS = 15
NGRAM_BUCKETS = 1 << HASH_BUCKET_BITS
# Limits the model size, since there is one weight per bucket and language.
MAX_LANGUAGES = 512

_TEXTS_PER_MATMUL = 64
_HASH_FACTOR = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and weights (the landmark presence matrix times the coefficients)."""

    languages: tuple[str, ...]
    weights: np.ndarray


def has_letter(text: Column) -> Column:
    """Return whether the text contains a Unicode letter, or false if it is null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    max_examples: int = 8_000,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a language classifier on the labelled rows whose text contains a letter.

    Up to ``max_examples`` distinct, untruncated texts are sampled by hash with an equal quota per
    language, and ``landmarks`` are selected from that sample the same way. Every language gets at
    least one of each. If there are no usable rows, the model has no languages.
    """
    examples = labelled_docs.select(
        F.col(text).cast("string").alias("text"),
        F.col(label).cast("string").alias("language"),
    ).filter(F.col("language").isNotNull() & has_letter(F.col("text")))
    counts_df = examples.groupBy("language").agg(F.approx_count_distinct("text"))
    counts = dict(counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"'{label}' has more than {MAX_LANGUAGES} different values")
    if not counts:
        return LanguageModel((), np.zeros((NGRAM_BUCKETS, 0), np.float32))

    languages = tuple(sorted(counts))
    sample = materialize(
        _sample_per_language(examples, counts, max(max_examples // len(counts), 1))
    )
    landmark_bits = _collect_landmark_bits(sample, max(landmarks // len(counts), 1))
    gram, moments = _compute_normal_equations(sample, landmark_bits, languages)
    basis = _normalize_rows(np.unpackbits(landmark_bits, axis=1))
    penalty = ridge * (basis @ basis.T + 1e-3 * np.eye(len(basis)))
    coefficients = np.linalg.solve(gram + penalty, moments)
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add the highest-scoring language as ``lang_pred`` and its regression value as ``score``.

    Scores are clipped to [0, 1] and are low for texts unlike any training language. Ties go to the
    language that sorts first. Null texts and texts without letters get ``und`` and 0, as do all
    texts if the model has no languages. Predictions use the full text and no other columns, so
    duplicate texts get identical results.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        if model.languages and is_valid.any():
            batches = _iter_presence_matrices(texts.drop_null())
            class_scores = np.vstack(
                [_normalized_matmul(batch, model.weights) for batch in batches]
            )
            label_ids[is_valid], scores[is_valid] = class_scores.argmax(
                axis=1
            ), class_scores.max(axis=1)
        return build_struct_array(
            lang_pred=labels.take(label_ids), score=scores.clip(0, 1).round(4)
        )

    content = F.col(text).cast("string")
    valid_text = F.when(has_letter(content), content)
    return with_struct_fields(
        docs, apply_block_kernel(predict, "lang_pred string, score double", valid_text)
    )


def _sample_per_language(
    examples: DataFrame, counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample and ``rank`` each language's texts by hash, filtering first to limit the shuffle."""
    fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([(1.25 * quota + 30) / count for count in counts.values()]),
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(sample_key, "text")
    )
    return (
        examples.filter(sample_key < fractions[F.col("language")])
        .distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= quota)
        .repartition(examples.sparkSession.sparkContext.defaultParallelism)
    )


def _collect_landmark_bits(
    sample: DataFrame, landmarks_per_language: int
) -> np.ndarray:
    """Collect the landmarks' bit-packed presence vectors. Their texts stay on the executors."""

    def pack_presence_bits(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(row).tobytes()
                for presence in _iter_presence_matrices(texts)
                for row in presence
            ]
        )

    landmarks = sample.filter(F.col("rank") <= landmarks_per_language)
    rows = sorted(
        landmarks.select(
            apply_block_kernel(pack_presence_bits, "binary", F.col("text"))
        ).collect()
    )
    return np.array([np.frombuffer(bits, np.uint8) for (bits,) in rows])


def _compute_normal_equations(
    sample: DataFrame, landmark_bits: np.ndarray, languages: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``K'K`` and ``K'Y`` for example-landmark kernel ``K`` and one-hot targets ``Y``."""
    n_landmarks = len(landmark_bits)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis = _normalize_rows(np.unpackbits(landmark_bits, axis=1)).T
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for block in iter_blocks(batches, MIB):
            kernel = np.vstack(
                [
                    _normalized_matmul(presence, basis)
                    for presence in _iter_presence_matrices(block["text"])
                ]
            )
            targets = np.equal.outer(block["language"].to_pylist(), languages)
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["cell", "value"])

    partial_sums = sample.mapInArrow(compute_partial_sums, "cell bigint, value double")
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    sums = totals["value"].to_numpy().reshape(n_landmarks, -1)
    return sums[:, :n_landmarks], sums[:, n_landmarks:]


def _normalize_character(character: str) -> int:
    return ord(character.lower()[0]) if category(character)[0] in "LM" else SPACE


_normalized_characters = CharacterMap(_normalize_character, np.uint32)


def _iter_presence_matrices(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield an n-gram bucket presence matrix per batch of texts, treating non-letters as spaces."""
    for start in range(0, len(texts), _TEXTS_PER_MATMUL):
        points = code_points(padded(texts.slice(start, _TEXTS_PER_MATMUL)))
        letters = _normalized_characters(points.values)
        row_starts = np.repeat(np.arange(len(points)) * NGRAM_BUCKETS, points.lengths)
        sentinel_bucket = len(points) * NGRAM_BUCKETS
        presence = np.zeros(sentinel_bucket + 1, bool)
        hashes = np.zeros_like(letters)
        for offset in range(min(MAX_NGRAM_LENGTH, len(letters))):
            hashes = hashes[: len(letters) - offset]
            hashes = (hashes ^ hashes >> 15 ^ letters[offset:]) * _HASH_FACTOR
            buckets = row_starts[: len(hashes)] + (hashes >> (32 - HASH_BUCKET_BITS))
            cross_boundary_starts = points.offsets[1:-1, None] - np.arange(
                1, offset + 1
            )
            buckets[cross_boundary_starts.clip(0, len(buckets) - 1)] = sentinel_bucket
            presence[buckets] = True
        yield presence[:sentinel_bucket].reshape(-1, NGRAM_BUCKETS)


def _normalized_matmul(presence: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply the L2-normalised presence rows by ``matrix``."""
    rows = presence.astype(np.float32)
    return (rows @ matrix) / np.sqrt(np.vecdot(rows, rows), dtype=np.float64)[:, None]


def _normalize_rows(presence: np.ndarray) -> np.ndarray:
    return presence / np.sqrt(presence.sum(axis=1, keepdims=True), dtype=np.float32)
