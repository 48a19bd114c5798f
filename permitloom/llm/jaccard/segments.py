"""Partition-based signatures for candidate generation (Deng, Li, Wen and Feng, VLDB 2015).

Any two matching sets share a signature. Sets are grouped into size bands, and each band
hash-partitions the shingle universe into segments. Two matching sets differ in at most ``d``
shingles. Allocate a budget of ``d + 1`` units to the segments, at most two each: by the pigeonhole
principle, some segment has fewer differing shingles than units. With one unit the subsets in that
segment are equal, and with two they are equal after deleting at most one shingle.

Each set is indexed in its own band, by each segment's subset and its one-deletion neighbours. It
probes the bands that may contain matches of equal or greater size, allocating its budget to the
segments with the shortest posting lists.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from permitloom.llm.arrays import (
    Ragged,
    expand_ranges,
    splitmix64,
    lengths_to_offsets,
    run_starts,
)
from permitloom.llm.jaccard.frequencies import VERY_COMMON
from permitloom.llm.jaccard.shingles import Similarity, fingerprints

POSTINGS_SCHEMA = "signature bigint, set_no bigint, size bigint, reach bigint"

# Maximum set size of each band. The bounds grow by a factor of 4/3.
_BAND_UPPER_BOUNDS = np.unique(np.ceil((4 / 3) ** np.arange(96)).astype(np.int64))
# Distinguishes a one-deletion signature from the signature of an identical full subset.
_DELETION_FLAG = np.uint64(1 << 63)
# An empty subset matches a fixed fraction of its band, so it costs more than any shingle.
_EMPTY_LIST_COST = 2 * VERY_COMMON


@dataclass(frozen=True)
class SetBlock:
    """A block of sets, with each shingle's document frequency outside its own set (``others``)."""

    similarity: Similarity
    rows: pa.RecordBatch
    shingles: Ragged
    others: np.ndarray

    @classmethod
    def of(cls, similarity: Similarity, rows: pa.RecordBatch) -> "SetBlock":
        """Build a block from rows with ``text``, ``copies``, ``fingerprints`` and ``holders``."""
        shingles = similarity.hashed_shingles(rows["text"])
        repeated_fps = Ragged.of_lists(rows["fingerprints"])
        copies = rows["copies"].to_numpy()[repeated_fps.rows()]
        other_freqs = np.append(Ragged.of_lists(rows["holders"]).values - copies, 0)
        freq_keys = np.append(
            _keys(repeated_fps.rows(), repeated_fps.values), len(rows) << 32
        )
        lookup_keys = _keys(shingles.rows(), fingerprints(shingles.values))
        order = np.lexsort((-other_freqs, freq_keys))
        entry_idx = order[np.searchsorted(freq_keys[order], lookup_keys)]
        return cls(
            similarity,
            rows,
            shingles,
            np.where(freq_keys[entry_idx] == lookup_keys, other_freqs[entry_idx], 0),
        )

    def index_entries(self) -> pa.RecordBatch:
        """Return postings for the subsets and one-deletion neighbours another set could share."""
        bands = _get_size_band(self.shingles.lengths)
        subsets = _SegmentedSets(self, np.arange(len(bands)), bands)
        full_mask = subsets.can_match
        deletion_mask = subsets.can_match_without
        return self._postings(
            [
                subsets.signatures[full_mask],
                subsets.signatures_without[deletion_mask] ^ _DELETION_FLAG,
            ],
            [subsets.sets[full_mask], subsets.sets[subsets.of_shingle[deletion_mask]]],
        )

    def probes(self) -> pa.RecordBatch:
        """Return the signatures each set probes to find all matches of equal or greater size."""
        sizes = self.shingles.lengths
        reach = self.rows["reach"].to_numpy()
        set_idx, bands = expand_ranges(
            _get_size_band(sizes),
            np.where(reach >= sizes, _get_size_band(reach) + 1, 0),
        )
        max_match_size = np.minimum(reach[set_idx], _BAND_UPPER_BOUNDS[bands])
        subsets = _SegmentedSets(self, set_idx, bands)
        allocation = subsets.allocate(
            self.similarity.max_difference(sizes[set_idx], max_match_size) + 1
        )
        exact_mask = (allocation >= 1) & subsets.can_match
        insertion_mask = (allocation == 2) & subsets.can_match
        deletion_mask = (allocation == 2)[
            subsets.of_shingle
        ] & subsets.can_match_without
        return self._postings(
            [
                subsets.signatures[exact_mask],
                subsets.signatures[insertion_mask] ^ _DELETION_FLAG,
                subsets.signatures_without[deletion_mask],
            ],
            [
                subsets.sets[exact_mask],
                subsets.sets[insertion_mask],
                subsets.sets[subsets.of_shingle[deletion_mask]],
            ],
        )

    def _postings(
        self, signatures: list[np.ndarray], set_idx: list[np.ndarray]
    ) -> pa.RecordBatch:
        metadata = self.rows.select(["set_no", "size", "reach"]).take(
            np.concatenate(set_idx)
        )
        return metadata.add_column(
            0, "signature", pa.array(np.concatenate(signatures).view(np.int64))
        )


class _SegmentedSets:
    """Selected sets of a block, partitioned into segments once per (set, band) pair.

    A signature is a hash of the band and segment plus the sum of the subset's shingle hashes, so
    deleting a shingle only requires subtracting its hash.
    """

    def __init__(self, block: SetBlock, set_idx: np.ndarray, bands: np.ndarray):
        n_segments = (
            block.similarity.max_difference(
                _BAND_UPPER_BOUNDS[bands], _BAND_UPPER_BOUNDS[bands]
            )
            + 1
        )
        self.cut_offsets = lengths_to_offsets(n_segments)
        self.cuts, segments = expand_ranges(np.zeros_like(n_segments), n_segments)
        self.sets = set_idx[self.cuts]

        offsets = block.shingles.offsets
        pair_idx, shingle_idx = expand_ranges(offsets[set_idx], offsets[set_idx + 1])
        hashes = block.shingles.values[shingle_idx]
        self.others = block.others[shingle_idx]
        self.of_shingle = (
            self.cut_offsets[pair_idx]
            + (hashes >> 1).astype(np.int64) % n_segments[pair_idx]
        )
        self.signatures = splitmix64(bands[self.cuts] << 40 | segments)
        np.add.at(self.signatures, self.of_shingle, hashes)
        self.signatures_without = self.signatures[self.of_shingle] - hashes

        is_unique = self.others <= 0
        n_unique = np.bincount(self.of_shingle[is_unique], minlength=len(segments))
        self.can_match = n_unique == 0
        self.can_match_without = n_unique[self.of_shingle] == is_unique

    def allocate(self, budgets: np.ndarray) -> np.ndarray:
        """Allocate each (set, band) pair's budget across its subsets at minimum total cost.

        A posting list's length is bounded by the frequency of its rarest shingle. The first unit
        costs the subset's own list. The second costs one list per deletion plus one for supersets,
        which is never cheaper than the first, so greedy allocation is optimal.
        """
        n_subsets = len(self.cuts)
        order = np.lexsort((self.others, self.of_shingle))
        subset_idx = self.of_shingle[order]
        other_freqs = np.maximum(self.others[order], 0)
        is_rarest = run_starts(subset_idx)
        is_second_rarest = np.roll(is_rarest, 1) & ~is_rarest
        min_freq, second_min_freq = np.full((2, n_subsets), _EMPTY_LIST_COST)
        (
            min_freq[subset_idx[is_rarest]],
            second_min_freq[subset_idx[is_second_rarest]],
        ) = (other_freqs[is_rarest], other_freqs[is_second_rarest])
        costs = np.append(
            min_freq,
            second_min_freq + np.bincount(subset_idx, minlength=n_subsets) * min_freq,
        )

        cost_order = np.lexsort((costs, np.tile(self.cuts, 2)))
        starts = 2 * self.cut_offsets[:-1]
        selected = cost_order[expand_ranges(starts, starts + budgets)[1]]
        return (
            np.bincount(selected, minlength=2 * n_subsets)
            .reshape(2, n_subsets)
            .sum(axis=0)
        )


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(_BAND_UPPER_BOUNDS, sizes)


def _keys(row_idx: np.ndarray, fps: np.ndarray) -> np.ndarray:
    return row_idx << 32 | fps.astype(np.uint32)
