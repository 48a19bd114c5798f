"""A character n-gram language model of word spelling, fitted on a whole corpus."""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitloom.llm.arrays import Ragged
from permitloom.llm.blocks import MIB, iter_blocks
from permitloom.llm.texts import SPACE, CharacterMap, Words, code_points, padded
from permitloom.sources.outputs import materialize

ORDER = 4
WORD_BOUNDARY = " "
NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())

# Pseudocount given to the lower-order estimate when smoothing.
_PRIOR_WEIGHT = 5.0


class CharacterModel:
    """An interpolated language model over within-word n-grams of up to ``ORDER`` characters."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts | {
            "": sum(n for ngram, n in counts.items() if len(ngram) == 1)
        }
        self.n_characters = 1 + sum(len(ngram) == 1 for ngram in counts)

    def cost(self, history: str, character: str) -> float:
        """Return the negative log probability of a letter or ``WORD_BOUNDARY`` given a history."""
        probability = 1 / self.n_characters
        for start in range(len(history), -1, -1):
            ngram_count = self.counts.get(history[start:] + character, 0)
            history_count = self.counts.get(history[start:], 0)
            probability = (ngram_count + _PRIOR_WEIGHT * probability) / (
                history_count + _PRIOR_WEIGHT
            )
        return -math.log(probability)


@dataclass(frozen=True)
class StoredCharacterModel:
    """A model too large to send to tasks: unigram counts plus a DataFrame of longer n-grams."""

    alphabet: dict[str, int]
    grams: DataFrame


AnyCharacterModel = CharacterModel | StoredCharacterModel


class NgramRecorder(CharacterModel):
    """A stub model that records the multi-character n-grams that ``cost`` would look up."""

    def __init__(self):
        self.grams: set[str] = set()

    def cost(self, history: str, character: str) -> float:
        """Record the required n-grams and return 0."""
        for window in (history, history + character):
            self.grams.update(window[start:] for start in range(len(window) - 1))
        return 0.0


def fit_character_model(
    docs_df: DataFrame, *, text: str = "text", max_grams: int = 500_000
) -> AnyCharacterModel:
    """Fit a model by counting the character n-grams of every word, ignoring null texts.

    No n-grams are pruned. A model with at most ``max_grams`` n-grams is sent to the tasks. A larger
    one stays in a DataFrame and is joined in, which is slower but restores texts identically.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, 4 * MIB):
            words = Words.split(
                pa.array([code_points_to_text(normalize_texts(block[0]).values)]),
                NON_LETTER_BYTES,
            )
            yield pa.record_batch(
                words.to_strings().value_counts().flatten(), ["word", "n"]
            )

    padded_word = F.concat(F.lit(WORD_BOUNDARY), "word", F.lit(WORD_BOUNDARY))
    # Extract all windows in one pass; a substring per position would be quadratic in word length.
    windows = F.regexp_extract_all(padded_word, F.lit(f"(?=(.{{1,{ORDER}}}))."), 1)
    ngrams_df = materialize(
        docs_df.select(F.col(text).cast("string"))
        .mapInArrow(count_words, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .select("n", F.posexplode(windows).alias("place", "window"))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("window"))))
        .filter(F.col("place") + F.col("length") > len(WORD_BOUNDARY))
        .groupBy(F.left("window", "length").alias("gram"))
        .agg(F.sum("n").alias("n"))
    )
    if ngrams_df.count() <= max_grams:
        return CharacterModel(arrays_to_dict(*ngrams_df.toArrow().columns))
    is_unigram = F.length("gram") == 1
    unigram_counts = arrays_to_dict(*ngrams_df.filter(is_unigram).toArrow().columns)
    return StoredCharacterModel(unigram_counts, ngrams_df.filter(~is_unigram))


def arrays_to_dict(keys: pa.Array, values: pa.Array) -> dict:
    """Build a dictionary from two Arrow arrays of equal length."""
    return dict(zip(keys.to_pylist(), values.to_pylist()))


def normalize_texts(texts: pa.Array) -> Ragged:
    """Pad each text with spaces and normalize it to ASCII and unstyled lowercase letters."""
    points = code_points(padded(texts))
    return Ragged(_normalized_characters(points.values), points.offsets)


def code_points_to_text(points: np.ndarray) -> str:
    """Convert an array of code points to a string."""
    return str(points.data, "utf-32-le")


def _normalize_character(character: str) -> int:
    """Map full-width and styled letters to plain ones, and invisible characters to a separator."""
    normalized = unicodedata.normalize("NFKC", character).lower()[0]
    category = unicodedata.category(normalized)
    if category == "Cf":
        return ord("_")
    return (
        ord(normalized) if category[0] in "LM" or "\0" < normalized < "\x80" else SPACE
    )


_normalized_characters = CharacterMap(_normalize_character, np.dtype("<u4"))
