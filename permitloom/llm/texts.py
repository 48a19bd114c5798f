"""Byte, character and word views of a block of texts. Nulls are treated as empty strings."""

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from permitloom.llm.arrays import Ragged, expand_ranges, splitmix64, lengths_to_offsets

SPACE = ord(" ")


def sanitize_texts(texts: pa.Array) -> pa.Array:
    """Convert to strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.binary()).fill_null(b"")
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in raw.to_pylist()])


def padded(texts: pa.Array) -> pa.Array:
    """Pad each text with a space on both sides so that words cannot span adjacent texts."""
    return pc.binary_join_element_wise(" ", sanitize_texts(texts), " ", "")


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy byte view of a string or binary array that contains no nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    values = np.frombuffer(data or b"", np.uint8)
    return Ragged(values[offsets[0] : offsets[-1]], offsets - offsets[0])


def code_points(texts: pa.Array) -> Ragged:
    """Decode valid UTF-8 texts into Unicode code points."""
    utf32 = str(utf8_bytes(texts).values.data, "utf-8").encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def is_character_start(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return utf8 & 0xC0 != 0x80


class CharacterMap:
    """A lazy lookup table from code points to positive integers that memoizes ``rule``."""

    def __init__(self, rule: Callable[[str], int], dtype: type):
        self.rule = rule
        self.dtype = dtype
        self.known: np.ndarray | None = None

    def __call__(self, points: np.ndarray) -> np.ndarray:
        if self.known is None:
            self.known = np.zeros(sys.maxunicode + 1, self.dtype)
        mapped = self.known[points]
        if mapped.all():
            return mapped
        uncached_points = np.unique(points[mapped == 0])
        self.known[uncached_points] = [
            self.rule(chr(point)) for point in uncached_points
        ]
        return self.known[points]


@dataclass(frozen=True)
class Words:
    """The words in a block of texts, indexed across the block, with ASCII letters lowercased.

    Word ``i`` is ``text[starts[i] : ends[i]]``. ``offsets`` holds each text's first word index.
    """

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split texts into words on spaces and the given ASCII separators."""
        raw = utf8_bytes(padded(texts))
        translation_table = bytes(
            SPACE if byte in separators else byte for byte in range(256)
        ).lower()
        text = raw.values.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(text, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(text, starts, ends, np.searchsorted(starts, raw.offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def to_strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        text = np.frombuffer(self.text, np.uint8)
        packed = Ragged(
            text[text != SPACE], lengths_to_offsets(self.ends - self.starts)
        )
        return packed.to_binary().view(pa.string())

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute a 64-bit hash of each selected word from all its bytes, in 8-byte chunks."""
        starts = self.starts[selection]
        ends = self.ends[selection]
        lengths = ends - starts
        hashes = self._hash_of_eight(starts, ends) + lengths.astype(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        range_indices, chunk_indices = expand_ranges(
            np.ones_like(long_word_indices), (lengths[long_word_indices] + 7) // 8
        )
        word_indices = long_word_indices[range_indices]
        chunk_hashes = self._hash_of_eight(
            starts[word_indices] + 8 * chunk_indices, ends[word_indices]
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(chunk_hashes + chunk_indices.astype(np.uint64)),
        )
        return hashes

    def _hash_of_eight(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(len(self.text) - 7, "<u8", self.text, strides=(1,))
        excess_bits = 8 * np.maximum(starts + 8 - ends, 0).astype(np.uint64)
        return splitmix64(sliding_windows[starts] << excess_bits)
