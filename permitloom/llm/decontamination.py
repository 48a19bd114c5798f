"""Detect benchmark contamination in documents with multi-pattern search (Wu and Manber, 1994).

Matching is word-level, and the patterns are all sliding windows of the benchmark items. Spark
extracts and sizes the windows; their search tables are broadcast, so documents are never shuffled.
"""

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitloom.llm.arrays import (
    Ragged,
    expand_ranges,
    splitmix64,
    positions_to_row_indices,
)
from permitloom.llm.blocks import (
    MIB,
    apply_block_kernel,
    build_struct_array,
    unique_column_name,
    with_struct_fields,
)
from permitloom.llm.texts import Words
from permitloom.sources.outputs import materialize

# Words are runs of digits, letters a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 128
_MATCH_SCHEMA = "n_words bigint, hit_words array<bigint>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window_words: int = 10,
    max_table_bytes: int = 32 * MIB,
) -> DataFrame:
    """Annotate each document with its matches against ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case, punctuation and spacing. The added columns are ``n_words``,
    ``hit_words`` (sorted zero-based indices of the words covered by any matched window),
    ``item_ids`` (ids of the matched items, as sorted strings) and ``contaminated``.

    Null or empty texts have no words and never match; long texts are not truncated. Items with
    the same id are reported once. An item with a null id contributes to ``hit_words`` but is
    omitted from ``item_ids``. Duplicate documents get identical results.

    About ``max_table_bytes`` of windows are broadcast at a time. A larger benchmark takes several
    passes over the documents, with the same result.
    """
    matches_col = unique_column_name(docs, "found")
    new_matches_col = unique_column_name(docs, "more")
    merged_matches = F.struct(
        F.col(matches_col).n_words.alias("n_words"),
        *(
            F.array_union(F.col(matches_col)[name], F.col(new_matches_col)[name]).alias(
                name
            )
            for name in ("hit_words", "item_ids")
        ),
    )
    for tables in _iter_tables_by_pass(
        build_benchmark_windows(benchmark, window_words), max_table_bytes
    ):
        matches = apply_block_kernel(
            partial(_find_window_matches, tables),
            _MATCH_SCHEMA,
            F.col(text).cast("string"),
            4 * MIB,
        )
        if matches_col in docs.columns:
            docs = (
                materialize(docs)
                .withColumn(new_matches_col, matches)
                .withColumn(matches_col, merged_matches)
                .drop(new_matches_col)
            )
        else:
            docs = docs.withColumn(matches_col, matches)
    result = F.struct(
        F.col(matches_col).n_words.alias("n_words"),
        F.sort_array(F.col(matches_col).hit_words).alias("hit_words"),
        F.sort_array(F.col(matches_col).item_ids).alias("item_ids"),
        (F.size(F.col(matches_col).hit_words) > 0).alias("contaminated"),
    )
    return with_struct_fields(docs, result).drop(matches_col)


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as ``item_id``, ``window`` and ``length`` (in words)."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    lowercase_text = F.translate(
        F.make_valid_utf8("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    length = F.least(F.size("words"), F.lit(window_words))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1),
        lambda start: F.array_join(F.slice("words", start, length), " "),
    )
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", F.explode(windows).alias("window"), length.alias("length"))
        .distinct()
    )


class WindowTable:
    """Wu-Manber shift table and suffix buckets for windows with the same word count.

    Each length gets its own table, since one short item would otherwise reduce every shift.
    """

    def __init__(self, windows: pa.Table, length: int):
        patterns = windows.group_by("window").aggregate([("item_id", "list")])
        self.patterns = patterns["window"].combine_chunks().cast(pa.binary())
        self.items = patterns["item_id_list"].combine_chunks()
        self.length = length
        self.block = min(_BLOCK_WORDS, (length + 1) // 2)
        self.slot_bits = (32 * len(patterns)).bit_length()

        hashes = Words.split(self.patterns, b"").hashes().reshape(-1, length)
        max_shift = length - self.block + 1
        self.shifts = np.full(
            1 << self.slot_bits, max_shift, np.min_scalar_type(length)
        )
        for end in range(self.block, length + 1):
            self.shifts[self._slots(hashes[:, :end])] = length - end
        keys = self._bucket_keys(hashes)
        self.by_bucket = np.argsort(keys)
        self.bucket_keys = keys[self.by_bucket]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and pattern index of each match within a single text."""
        last_idx = self.possible_ends(words)
        last_idx = last_idx[
            positions_to_row_indices(words.offsets, last_idx)
            == positions_to_row_indices(words.offsets, last_idx - self.length + 1)
        ]
        keys = self._bucket_keys(
            _get_trailing_word_hashes(words, last_idx, self.length)
        )
        candidate_idx, entry_idx = expand_ranges(
            np.searchsorted(self.bucket_keys, keys),
            np.searchsorted(self.bucket_keys, keys, "right"),
        )
        first_idx = last_idx[candidate_idx] - self.length + 1
        pattern_idx = self.by_bucket[entry_idx]
        spans = zip(
            words.starts[first_idx].tolist(),
            words.ends[last_idx[candidate_idx]].tolist(),
        )
        is_match = [
            words.text[start:end].split() == pattern.split()
            for (start, end), pattern in zip(
                spans, self.patterns.take(pattern_idx).to_pylist()
            )
        ]
        return first_idx[is_match], pattern_idx[is_match]

    def possible_ends(self, words: Words) -> np.ndarray:
        """Return word indices with a zero shift. The scan is vectorized, one cursor per chunk."""
        cursors = np.arange(self.length - 1, len(words), _WORDS_PER_CURSOR)
        stops = np.minimum(cursors + _WORDS_PER_CURSOR, len(words))
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(_get_trailing_word_hashes(words, cursors, self.block))
            ]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, stops = cursors[cursors < stops], stops[cursors < stops]
        return np.concatenate(ends)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return _combine_row_hashes(hashes[:, -self.block :]) >> (64 - self.slot_bits)

    def _bucket_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build sort keys from the suffix slot (high bits) and the prefix hash (low bits)."""
        prefix_hashes = _combine_row_hashes(hashes[:, : -self.block])
        return (
            self._slots(hashes) << (64 - self.slot_bits)
            | prefix_hashes >> self.slot_bits
        )


def _iter_tables_by_pass(
    windows: DataFrame, max_bytes: int
) -> Iterator[list[WindowTable]]:
    table_bytes_per_window = 64
    estimated_bytes = (
        F.octet_length(F.concat_ws("", "window", "item_id")) + table_bytes_per_window
    )
    n_passes = math.ceil(
        (windows.agg(F.sum(estimated_bytes)).first()[0] or 1) / max_bytes
    )
    for pass_idx in range(n_passes):
        shard = windows.filter(
            F.pmod(F.xxhash64("window", "item_id"), n_passes) == pass_idx
        ).toArrow()
        yield [
            WindowTable(shard.filter(pc.field("length") == length), length)
            for length in shard["length"].unique().to_pylist()
        ]


def _find_window_matches(tables: list[WindowTable], texts: pa.Array) -> pa.Array:
    words = Words.split(texts, SEPARATORS)
    is_hit = np.zeros(len(words), bool)
    item_ids = [set() for _ in range(len(texts))]
    for table in tables:
        match_starts, pattern_indices = table.occurrences(words)
        is_hit[match_starts[:, None] + np.arange(table.length)] = True
        for row, pattern_idx in set(
            zip(
                positions_to_row_indices(words.offsets, match_starts).tolist(),
                pattern_indices.tolist(),
            )
        ):
            item_ids[row].update(table.items[pattern_idx].as_py())
    hits = np.flatnonzero(is_hit)
    rows = positions_to_row_indices(words.offsets, hits)
    return build_struct_array(
        n_words=np.diff(words.offsets),
        hit_words=Ragged.of_rows(
            hits - words.offsets[rows], rows, len(texts)
        ).to_lists(),
        item_ids=pa.array(
            [list(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
    )


def _get_trailing_word_hashes(
    words: Words, last_idx: np.ndarray, count: int
) -> np.ndarray:
    """Return one row per index in ``last_idx``: the hashes of the ``count`` words ending there."""
    return words.hashes((last_idx[:, None] + np.arange(1 - count, 1)).ravel()).reshape(
        -1, count
    )


def _combine_row_hashes(hashes: np.ndarray) -> np.ndarray:
    return splitmix64(hashes @ (splitmix64(np.arange(hashes.shape[1])) | 1))
