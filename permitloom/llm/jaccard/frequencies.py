"""Compute the document frequency (``holders``) of the shingles in each set.

There are about as many shingles as words, so they are not shuffled as individual rows. Each block
of texts emits one packed row per bucket, with a 32-bit fingerprint per shingle and a short tag for
its set. Fingerprint or tag collisions can overestimate a frequency but never underestimate it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from permitloom.llm.arrays import Ragged, run_lengths, run_starts
from permitloom.llm.blocks import MIB, iter_blocks
from permitloom.llm.jaccard.shingles import Similarity, fingerprints

# Counts below this value are exact. Values at or above it only flag a shingle as very common.
VERY_COMMON = 1 << 30

_SHINGLES_PER_BUCKET = 1_000_000
# Hot key threshold, in sets per block. A hot shingle's entries after the first are salted.
_CROWD = 32


def compute_set_digests(sets: Ragged) -> list[bytes]:
    """Return a 128-bit digest of each set. Identical sets have the same digest."""
    spans = pairwise(sets.offsets.tolist())
    return [
        blake2b(sets.values[start:end], digest_size=16).digest() for start, end in spans
    ]


@dataclass(frozen=True)
class ShingleCounter:
    """Counts shingles in a corpus of known size, using at least ``min_buckets`` hash buckets."""

    similarity: Similarity
    min_buckets: int
    n_texts: int
    n_shingles: int

    def tag(self, digest: Column) -> Column:
        """Return the digest prefix used as the join key between a set and its counts."""
        return F.conv(F.hex(F.substring(digest, 1, self._tag_bytes)), 16, 10).cast(
            "bigint"
        )

    def repeated_shingles(self, texts: DataFrame) -> DataFrame:
        """Return each ``tag``'s repeated ``fingerprints`` and their frequencies (``holders``)."""
        n_buckets = max(self.n_shingles // _SHINGLES_PER_BUCKET, self.min_buckets)
        packed_schema = (
            "bucket int, fingerprints array<int>, holders array<int>, tags binary"
        )

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches, 4 * MIB):
                yield self._deal_block(block["text"], n_buckets)

        def count_shingles(
            bucket: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self._count_bucket(bucket, n_buckets)

        def collect_by_tag(bucket: pa.Table) -> pa.Table:
            fps, holders, tags = self._unpack(bucket)
            order = np.argsort(tags)
            offsets = np.append(np.flatnonzero(run_starts(tags[order])), len(tags))
            list_columns = (
                Ragged(column[order], offsets).to_lists() for column in (fps, holders)
            )
            return pa.table(
                [tags[order[offsets[:-1]]], *list_columns],
                ["tag", "fingerprints", "holders"],
            )

        def group_by_bucket(df: DataFrame) -> GroupedData:
            """Group buckets round-robin, since hashing a few large buckets would cause skew."""
            return df.repartitionById(self.min_buckets, "bucket").groupBy("bucket")

        bucketed = texts.select("text").mapInArrow(assign_buckets, packed_schema)
        counts = group_by_bucket(bucketed).applyInArrow(count_shingles, packed_schema)
        output_schema = "tag bigint, fingerprints array<int>, holders array<int>"
        return group_by_bucket(counts).applyInArrow(collect_by_tag, output_schema)

    @property
    def _tag_bytes(self) -> int:
        """Tag width in bytes, sized to keep collisions between sets rare."""
        return ((16 * self.n_texts).bit_length() + 7) // 8

    def _deal_block(self, texts: pa.Array, n_buckets: int) -> pa.RecordBatch:
        sets = self.similarity.hashed_shingles(texts)
        digests = compute_set_digests(sets)
        _, first_indices, copies = np.unique(
            digests, return_index=True, return_counts=True
        )
        set_tags = [
            int.from_bytes(digests[i][: self._tag_bytes]) for i in first_indices
        ]
        distinct_sets = Ragged.of_lists(sets.to_lists().take(first_indices))
        shingles = distinct_sets.values
        tags = np.repeat(set_tags, distinct_sets.lengths)
        holders = np.repeat(copies, distinct_sets.lengths)

        buckets = (shingles & 0xFFFFFFFF).astype(np.int64) % n_buckets
        order = np.argsort(shingles)
        is_first = run_starts(shingles[order])
        set_counts = run_lengths(is_first)
        is_hot = set_counts >= _CROWD
        holders[order[is_hot]] = VERY_COMMON + set_counts[is_hot]
        salted_idx = order[is_hot & ~is_first]
        buckets[salted_idx] = (buckets[salted_idx] + tags[salted_idx]) % n_buckets
        return self._pack(buckets, fingerprints(shingles), holders, tags)

    def _count_bucket(
        self, batches: Iterator[pa.RecordBatch], n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Count a bucket's shingles. On overflow, flush hot shingles, keeping one entry of each."""
        buffer = []
        n_buffered = 0
        limit = 2 * _SHINGLES_PER_BUCKET
        for block in iter_blocks(batches, 4 * MIB):
            buffer.append(self._unpack(block))
            n_buffered += len(buffer[-1][0])
            if n_buffered > limit:
                fps, holders, tags = map(np.concatenate, zip(*buffer))
                unique_fps = np.unique_all(fps)
                entry_counts = unique_fps.counts[unique_fps.inverse_indices]
                flush_mask = entry_counts >= _CROWD
                holders[flush_mask] = np.maximum(holders[flush_mask], VERY_COMMON)
                flush_mask[unique_fps.indices] = False
                yield self._answers(
                    fps[flush_mask], holders[flush_mask], tags[flush_mask], n_buckets
                )
                buffer = [(fps[~flush_mask], holders[~flush_mask], tags[~flush_mask])]
                n_buffered = np.sum(~flush_mask)
                limit = max(limit, 2 * n_buffered)
        yield self._answers(*map(np.concatenate, zip(*buffer)), n_buckets)

    def _answers(
        self, fps: np.ndarray, holders: np.ndarray, tags: np.ndarray, n_buckets: int
    ) -> pa.RecordBatch:
        order = np.argsort(fps.astype(np.int64) << 32 | tags & 0xFFFFFFFF)
        fps = fps[order]
        holders = holders[order]
        tags = tags[order]
        is_first = run_starts(fps)
        group_starts = np.flatnonzero(is_first)
        sums = np.add.reduceat(holders, group_starts, dtype=np.int64).clip(
            max=VERY_COMMON
        )
        totals = np.maximum(sums, np.maximum.reduceat(holders, group_starts))[
            np.cumsum(is_first) - 1
        ]
        emit_mask = (totals > 1) & run_starts(fps, tags)
        return self._pack(
            tags[emit_mask] % n_buckets,
            fps[emit_mask],
            totals[emit_mask],
            tags[emit_mask],
        )

    def _pack(
        self,
        buckets: np.ndarray,
        fps: np.ndarray,
        holders: np.ndarray,
        tags: np.ndarray,
    ) -> pa.RecordBatch:
        downcast_buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
        order = np.argsort(downcast_buckets, kind="stable")
        offsets = np.append(
            np.flatnonzero(run_starts(downcast_buckets[order])), len(order)
        )
        tag_bytes = (
            tags[order]
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : self._tag_bytes]
        )
        columns = {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int32),
            "fingerprints": Ragged(fps[order], offsets).to_lists(),
            "holders": Ragged(holders[order].astype(np.int32), offsets).to_lists(),
            "tags": Ragged(tag_bytes.flatten(), offsets * self._tag_bytes).to_binary(),
        }
        return pa.record_batch(columns)

    def _unpack(self, bucket: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
        fps = pc.list_flatten(bucket["fingerprints"]).to_numpy()
        holders = pc.list_flatten(bucket["holders"]).to_numpy()
        packed_tags = np.frombuffer(b"".join(bucket["tags"].to_pylist()), np.uint8)
        tag_bytes = np.pad(
            packed_tags.reshape(-1, self._tag_bytes), [(0, 0), (0, 8 - self._tag_bytes)]
        )
        return fps, holders, tag_bytes.ravel().view("<i8")
