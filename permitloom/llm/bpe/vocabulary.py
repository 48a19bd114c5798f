"""Load the tokens and ranked merges from a byte-level BPE tokenizer file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
NO_RANK = -1

# Bytes that map to their own code point in a tokenizer file. The rest are remapped from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for BPE encoding and decoding, whose size is fixed by the tokenizer file."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merged_ids: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Read a tokenizer's JSON file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

        A tokenizer that would be encoded wrongly, such as one with a normalizer, is refused.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
        spec = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        special_ids = {
            added["content"].encode(): added["id"] for added in spec["added_tokens"]
        }
        unicode_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_token = {
            id_: token.translate(unicode_to_byte) for token, id_ in ids.items()
        }
        id_to_token |= {
            id_: token.decode("latin-1") for token, id_ in special_ids.items()
        }
        tokens = [
            id_to_token.get(id_, "").encode("latin-1")
            for id_ in range(max(id_to_token) + 1)
        ]

        merges = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        triples = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        left, right, merged = np.array(triples, np.int32).reshape(-1, 3).T
        if not _has_monotonic_merge_ranks(left, right, merged, len(tokens)):
            raise ValueError(
                f"{path} must have merges that make each token once, before its use"
            )
        pairs = _pack_pair_keys(left, right)
        ranks = np.argsort(pairs).astype(np.int32)
        byte_ids = np.array([ids[char] for char in alphabet], np.int32)
        return cls(
            pa.array(tokens), byte_ids, merged.copy(), pairs[ranks], ranks, special_ids
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NO_RANK`` if it has no merge."""
        pairs = _pack_pair_keys(left, right)
        indices = self.sorted_pairs[:-1].searchsorted(pairs)
        return np.where(
            self.sorted_pairs[indices] == pairs, self.pair_ranks[indices], NO_RANK
        )


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _build_byte_alphabet() -> list[str]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    remapped = {byte: 0x100 + index for index, byte in enumerate(non_printable)}
    return [chr(remapped.get(byte, byte)) for byte in range(256)]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            added.get(option)
            for added in spec["added_tokens"]
            for option in token_options
        )
    )


def _has_monotonic_merge_ranks(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
) -> bool:
    """Return whether every merge can only create pairs of a higher rank."""
    ranks = np.arange(len(merged))
    rank_by_id = np.full(vocab_size, NO_RANK)
    rank_by_id[merged] = ranks
    is_ordered = (
        (rank_by_id[merged] == ranks)
        & (rank_by_id[left] < ranks)
        & (rank_by_id[right] < ranks)
    )
    return len(merged) > 0 and is_ordered.all()
