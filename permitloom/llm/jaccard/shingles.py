"""Word shingling and the set difference bound implied by a Jaccard similarity threshold."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from permitloom.llm.arrays import Ragged, splitmix64, lengths_to_offsets, run_starts
from permitloom.llm.texts import Words

_WHITESPACE_BYTES = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text without words has no shingles.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100"
            )

    def max_difference(self, size, other_size):
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingles of a text, which must contain at least one word."""
        words = text.lower().split()
        return set(zip(*(words[shift:] for shift in range(self.shingle_words)))) or {
            tuple(words)
        }

    def hashed_shingles(self, texts: pa.Array) -> Ragged:
        """Return each text's shingle set as sorted 64-bit hashes."""
        width = self.shingle_words
        words = Words.split(texts, _WHITESPACE_BYTES)
        n_words = np.diff(words.offsets)
        padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
        hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        sums = np.zeros_like(hashes)
        for shift, factor in enumerate(splitmix64(np.arange(width)) | 1):
            sums[: len(sums) - shift] += hashes[shift:] * factor
        text_ends = np.cumsum(n_words + padding)[n_words > 0]
        shingles = splitmix64(
            np.delete(sums, (text_ends[:, None] - np.arange(1, width)).ravel())
        )

        offsets = lengths_to_offsets(np.maximum(n_words + padding - width + 1, 0))
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = run_starts(shingles)
        is_first[offsets[:-1][n_words > 0]] = True
        return Ragged(
            shingles[is_first],
            offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
        )


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each shingle hash, for use where collisions only cost time."""
    return (shingles >> 32).astype(np.int32)
