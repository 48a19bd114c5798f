r"""Pre-tokenization: split texts into pieces whose boundaries BPE merges cannot cross.

This is equivalent to the byte-level pre-tokenizer regex, vectorised over a whole block::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from permitloom.llm.arrays import Ragged, expand_ranges
from permitloom.llm.texts import (
    SPACE,
    CharacterMap,
    code_points,
    is_character_start,
    utf8_bytes,
)

_LETTER = 1
_NUMBER = 2
_OTHER = 3
_WHITE_SPACE = 4
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _WHITE_SPACE


_character_classes = CharacterMap(_classify_character, np.uint8)


def pretokenize(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts into a binary array of pieces, with each text's offset into it.

    A special token is a single piece, and the text on either side of it is split independently.
    """
    raw = utf8_bytes(texts)
    special_starts, special_ends = _find_special_token_spans(raw, special_tokens)
    is_boundary = np.zeros(len(raw.values) + 1, bool)
    is_boundary[np.concatenate([raw.offsets, special_starts, special_ends])] = True
    char_starts = np.append(is_character_start(raw.values), True)
    is_boundary[char_starts] = _find_piece_boundaries(
        code_points(texts).values, is_edge=is_boundary[char_starts]
    )
    is_boundary[expand_ranges(special_starts + 1, special_ends)[1]] = False
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(raw.values, boundaries).to_binary(), np.searchsorted(
        boundaries, raw.offsets
    )


def _find_piece_boundaries(codepoints: np.ndarray, is_edge: np.ndarray) -> np.ndarray:
    """Return a mask of piece start positions. Matching never crosses an ``is_edge`` boundary."""
    char_classes = _character_classes(codepoints)
    is_boundary = is_edge.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a piece; if it is a space, prepend it to it.
    is_whitespace = char_classes == _WHITE_SPACE
    precedes_piece = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_edge[1:-1]
    is_boundary[:-2] |= precedes_piece
    is_boundary[1:-1] &= ~(precedes_piece & (codepoints[:-1] == SPACE))

    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        pos = apostrophes
        for offset, letter in enumerate(suffix, 1):
            pos = pos[~is_edge[pos + offset]]
            pos = pos[codepoints[pos + offset] == ord(letter)]
        is_boundary[pos + 1] = False
        is_boundary[pos + 1 + len(suffix)] = True
    return is_boundary


def _find_special_token_spans(raw: Ragged, tokens: Collection[bytes]) -> np.ndarray:
    token_pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    spans = [
        match.span()
        for start, end in pairwise(raw.offsets.tolist() if tokens else ())
        for match in token_pattern.finditer(raw.values.data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T
