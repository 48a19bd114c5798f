"""Jaccard self-join pipeline. Steps are materialized so executor loss recomputes at most one.

1. Deduplicate documents with identical shingle sets into a single set.
2. Count shingles across the corpus. The counts estimate posting list costs and bound the size of
   a set's matches (its ``reach``), since a shingle unique to one set cannot be in an intersection.
3. Index the sets that can still have a match by segment, and probe that index with them.
4. Verify sets that share a posting list against their texts, and compute connected components.

No step truncates a posting list or group. Texts are shuffled only for the sets that reach step 3,
provided their keys are small enough to broadcast; otherwise all texts are shuffled once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom import settings
from permitloom.llm.arrays import positions_to_row_indices, run_starts
from permitloom.llm.blocks import (
    MIB,
    iter_blocks,
    apply_block_kernel,
    build_struct_array,
    unique_column_name,
    with_struct_fields,
)
from permitloom.llm.jaccard.frequencies import (
    VERY_COMMON,
    ShingleCounter,
    compute_set_digests,
)
from permitloom.llm.jaccard.segments import POSTINGS_SCHEMA, SetBlock
from permitloom.llm.jaccard.shingles import Similarity, fingerprints
from permitloom.llm.jaccard.verification import find_verified_components
from permitloom.llm.tables import store_step
from permitloom.operators.skew import broadcast_if_small, lookup_join


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Null
    or blank texts have no shingles and never match. Long texts are not truncated, and the
    threshold is inclusive. Matching uses only the text, so repeated rows are ordinary duplicates
    and sharing an id does not connect rows. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored.
    """
    return _find_component_representatives(docs, similarity, doc_id, text).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Ties on both id and text are broken arbitrarily. Rows without words are always kept.
    """
    key_col = unique_column_name(docs, "row_key")
    keep_col = unique_column_name(docs, "stays")
    duplicate_keys = store_step(
        _find_component_representatives(docs, similarity, doc_id, text)
        .filter(F.col("size") > 0)
        .groupBy("row_key", (F.col("row_key") == F.col("first.row_key")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
        .select(F.col("row_key").alias(key_col), F.col("stays").alias(keep_col))
    )
    keyed_docs = docs.withColumn(key_col, _row_key(doc_id, text))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys), key_col, "left_anti"
    )
    tied_keys = duplicate_keys.filter(F.col(keep_col))
    if not tied_keys.isEmpty():
        representatives = keyed_docs.join(
            broadcast_if_small(tied_keys), key_col, "left_semi"
        ).dropDuplicates([key_col])
        deduplicated = deduplicated.union(representatives)
    return deduplicated.drop(key_col)


def _find_component_representatives(
    docs: DataFrame, similarity: Similarity, doc_id: str, text: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``size`` and representative row (``first``)."""
    docs = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(text).cast("string").alias("text"),
        _row_key(doc_id, text).alias("row_key"),
    )
    summaries = store_step(
        with_struct_fields(docs, _summarize_shingle_set(similarity)).drop("text")
    )
    row_identity = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"
    )
    sets = store_step(
        summaries.filter(F.col("size") > 0)
        .groupBy("digest", "size", "twins")
        .agg(F.min(row_identity).alias("first"), F.count("*").alias("copies"))
        .withColumn("set_no", F.monotonically_increasing_id())
    )
    totals = summaries.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    counter = ShingleCounter(
        similarity, settings.shuffle_partitions(docs.sparkSession), *totals
    )
    candidates = _filter_candidate_sets(docs, sets, counter)
    labels = find_verified_components(
        _find_candidate_neighbours(candidates, similarity), candidates, similarity
    )

    clustered = sets.join(labels, "set_no", "left").filter(
        "label is not null or copies > 1"
    )
    clustered = clustered.select(
        "digest", "first", F.coalesce("label", "set_no").alias("label")
    )
    representatives = clustered.groupBy("label").agg(F.min("first").alias("first"))
    digest_lookup = store_step(
        clustered.drop("first").join(representatives, "label").drop("label")
    )
    return lookup_join(
        summaries, digest_lookup, ["digest"], row_id=["row_key"]
    ).withColumn("first", F.coalesce("first", row_identity))


def _row_key(doc_id: str, text: str) -> Column:
    composite_key = F.concat_ws(
        ":", F.col(doc_id).cast("string"), F.xxhash64(F.col(text).cast("string"))
    )
    return F.unhex(F.md5(composite_key))


def _summarize_shingle_set(similarity: Similarity) -> Column:
    """Compute each shingle set's ``digest``, ``size`` and fingerprint collisions (``twins``)."""

    def summarize(texts: pa.Array) -> pa.Array:
        sets = similarity.hashed_shingles(texts)
        duplicate_idx = np.flatnonzero(~run_starts(fingerprints(sets.values)))
        collision_rows = positions_to_row_indices(
            sets.offsets, np.setdiff1d(duplicate_idx, sets.offsets)
        )
        return build_struct_array(
            digest=pa.array(compute_set_digests(sets)),
            size=sets.lengths,
            twins=np.bincount(collision_rows, minlength=len(sets)),
        )

    return apply_block_kernel(
        summarize, "digest binary, size bigint, twins bigint", F.col("text")
    )


def _filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, counter: ShingleCounter
) -> DataFrame:
    """Return sets that share enough shingles with the rest of the corpus, with one text each."""
    percent = counter.similarity.percent
    n_shared = F.size(
        F.filter("holders", lambda doc_freq: doc_freq > F.col("copies"))
    ) + F.col("twins")
    candidates = store_step(
        sets.withColumn("tag", counter.tag(F.col("digest")))
        .join(counter.repeated_shingles(docs), "tag")
        .withColumn("copies", F.least("copies", F.lit(VERY_COMMON - 1)))
        .withColumn("shared", F.least(n_shared, "size"))
        .filter(100 * F.col("shared") >= percent * F.col("size"))
        .withColumn("reach", F.expr(f"shared * {100 + percent} div {percent} - size"))
        .select(
            "first.row_key",
            "set_no",
            "size",
            "reach",
            "copies",
            "fingerprints",
            "holders",
        )
    )
    candidate_keys = broadcast_if_small(store_step(candidates.select("row_key")))
    texts = docs.join(candidate_keys, "row_key", "left_semi").select("row_key", "text")
    return store_step(
        candidates.join(texts.dropDuplicates(["row_key"]), "row_key").drop("row_key")
    )


def _find_candidate_neighbours(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Join the probes to the index and pair the sets in each posting list with its ``hub``.

    The hub is the probing set with the largest ``reach - size``. Near-duplicates share many
    posting lists but few hubs. Probes are first aggregated to one row per list, so a list of any
    length is an ordinary many-to-one join, which Spark splits if it is skewed.
    """

    def build_postings(block_fn: Callable[[SetBlock], pa.RecordBatch]) -> DataFrame:
        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches, 2 * MIB):
                yield block_fn(SetBlock.of(similarity, block))

        return sets.mapInArrow(map_batches, POSTINGS_SCHEMA)

    probes = store_step(build_postings(SetBlock.probes))
    tie_breaker = F.pmod(F.xxhash64("set_no"), F.lit(1 << 20)) / (1 << 20)
    signature_hubs = probes.groupBy("signature").agg(
        F.max_by("set_no", F.col("reach") - F.col("size") + tie_breaker).alias("hub"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    size_filter = F.col("size").between(F.col("least_size"), F.col("most_reach")) & (
        F.col("reach") >= F.col("least_size")
    )
    return store_step(
        build_postings(SetBlock.index_entries)
        .union(probes)
        .join(store_step(signature_hubs).hint("shuffle_hash"), "signature")
        .filter(size_filter & (F.col("set_no") != F.col("hub")))
        .select("hub", "set_no")
        .distinct()
    )
