"""Shuffle-free BPE encoding and decoding of DataFrame columns.

Instead of merging word by word, each task processes its partition in size-bounded blocks. It
deduplicates the block's pre-tokenized pieces, indexes the positions of each mergeable pair, and
then applies each merge rank present once, vectorised over all of its positions.
"""

import heapq
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitloom.llm.arrays import Ragged, lengths_to_offsets, run_starts
from permitloom.llm.blocks import (
    MIB,
    split_into_blocks,
    apply_block_kernel,
    build_struct_array,
    with_struct_fields,
)
from permitloom.llm.bpe.pieces import pretokenize
from permitloom.llm.bpe.vocabulary import NO_RANK, Vocabulary
from permitloom.llm.texts import utf8_bytes, sanitize_texts

# Text size per pair index. Larger values amortise the fixed cost per rank but use more memory.
MAX_INDEX_BYTES = 8 * MIB
_INDEX_INSERT_BATCH_SIZE = 1 << 18
_NO_SYMBOL = -1


def encode(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Encode each text into a ``token_ids`` column, matching the ``tokenizers`` library.

    No tokens are added, truncated or padded, and a special token in the text maps to its own id.
    Null or empty text yields an empty list. Overlapping identical pairs, as in ``aaa``, are merged
    left to right. Rows are encoded independently, so duplicate rows get identical ids.
    """

    def kernel(texts: pa.Array) -> Iterator[pa.Array]:
        return map(
            Ragged.to_lists, encode_blocks(vocabulary, split_into_blocks(texts, MIB))
        )

    ids = apply_block_kernel(
        kernel, "array<int>", F.col(text).cast("string"), MAX_INDEX_BYTES
    )
    return docs.withColumn("token_ids", ids)


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, including special tokens.

    A null list yields an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    texts = apply_block_kernel(partial(_decode_block, vocabulary), "string", F.col(ids))
    return df.withColumn("decoded", texts)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""

    def kernel(texts: pa.Array) -> Iterator[pa.Array]:
        for ids in map(
            Ragged.to_lists, encode_blocks(vocabulary, split_into_blocks(texts, MIB))
        ):
            yield build_struct_array(
                token_ids=ids, decoded=_decode_block(vocabulary, ids)
            )

    schema = "token_ids array<int>, decoded string"
    return with_struct_fields(
        docs,
        apply_block_kernel(kernel, schema, F.col(text).cast("string"), MAX_INDEX_BYTES),
    )


def encode_blocks(
    vocabulary: Vocabulary, blocks: Iterable[pa.Array]
) -> Iterator[Ragged]:
    """Yield the token ids for each block of texts, sharing one pair index across all blocks."""
    pretokenized = (
        pretokenize(sanitize_texts(texts), vocabulary.special_ids) for texts in blocks
    )
    pieces, text_offsets = zip(*pretokenized)
    dict_array = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
    merged = PairIndex(vocabulary, utf8_bytes(dict_array.dictionary)).merge_all()
    special_indices = pc.index_in(
        dict_array.dictionary, pa.array(vocabulary.special_ids.keys(), pa.binary())
    )
    special_ids = pa.array(
        [[id_] for id_ in vocabulary.special_ids.values()], pa.list_(pa.int32())
    )
    ids_by_piece = pc.coalesce(special_ids.take(special_indices), merged.to_lists())
    for block_start, offsets in zip(
        lengths_to_offsets(list(map(len, pieces))), text_offsets
    ):
        token_ids = ids_by_piece.take(
            dict_array.indices.slice(block_start, offsets[-1])
        )
        yield Ragged(token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[offsets])


class PairIndex:
    """Pieces stored as doubly linked lists of symbols, with mergeable pairs indexed by rank.

    A pair's position is that of its left symbol. Links past either end of a piece point to a
    sentinel position that holds no symbol.
    """

    def __init__(self, vocabulary: Vocabulary, pieces: Ragged):
        self.vocabulary = vocabulary
        self.piece_offsets = pieces.offsets
        sentinel = len(pieces.values)
        self.symbols = np.append(
            vocabulary.byte_ids[pieces.values], np.int32(_NO_SYMBOL)
        )
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after[pieces.offsets[1:] - 1] = self.before[pieces.offsets[:-1]] = sentinel
        self.rank_at = np.full(sentinel + 1, NO_RANK, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, sentinel, _INDEX_INSERT_BATCH_SIZE):
            self._enter(
                np.arange(start, min(start + _INDEX_INSERT_BATCH_SIZE, sentinel))
            )

    def merge_all(self) -> Ragged:
        """Apply all merges in ascending rank order and return the token ids of each piece."""
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            candidates = np.concatenate(self.positions.pop(rank))
            valid_pos = candidates[self.rank_at[candidates] == rank]
            if len(valid_pos):
                self._merge(
                    self._without_overlaps(valid_pos), self.vocabulary.merged_ids[rank]
                )
        remaining = np.flatnonzero(self.symbols != _NO_SYMBOL)
        return Ragged(
            self.symbols[remaining], np.searchsorted(remaining, self.piece_offsets)
        )

    def _without_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Drop overlaps in runs of identical symbols by keeping every other pair from the left."""
        if self.symbols[pos[0]] != self.symbols[self.after[pos[0]]]:
            return pos
        pos, indices = np.sort(pos), np.arange(len(pos))
        is_run_start = np.append(True, self.after[pos[:-1]] != pos[1:])
        return pos[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]

    def _merge(self, pos: np.ndarray, merged_id: int) -> None:
        right_pos = self.after[pos]
        self.symbols[pos], self.symbols[right_pos] = merged_id, _NO_SYMBOL
        self.rank_at[right_pos] = NO_RANK
        self.after[pos] = next_pos = self.after[right_pos]
        self.before[next_pos] = pos
        prev_pos = self.before[pos]
        symbols = self.symbols[prev_pos]
        self._enter(
            np.append(pos, prev_pos[(symbols != _NO_SYMBOL) & (symbols != merged_id)])
        )

    def _enter(self, pos: np.ndarray) -> None:
        """Index the current pairs at these positions, lazily invalidating their old entries."""
        ranks = self.vocabulary.ranks(self.symbols[pos], self.symbols[self.after[pos]])
        self.rank_at[pos] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | pos)[ranks != NO_RANK])
        ranks, pos = entries >> 32, entries & 0xFFFFFFFF
        starts = np.flatnonzero(run_starts(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.positions:
                heapq.heappush(self.active_ranks, rank)
            self.positions.setdefault(rank, []).append(pos[start:end])


def _decode_block(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    tokens = utf8_bytes(vocabulary.tokens.take(valid_ids).fill_null(b""))
    row_offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return sanitize_texts(
        Ragged(tokens.values, tokens.offsets[row_offsets]).to_binary()
    )
