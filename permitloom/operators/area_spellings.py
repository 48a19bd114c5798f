"""Find territories for areas that have no exact match in the lookup table.

Each search expresses its similarity condition as equi-join keys, which avoids all-pairs
comparison without missing any matches.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitloom.functions.numbers import int_div
from permitloom.functions.text import area_key, split_area_key
from permitloom.operators.components import connected_components
from permitloom.operators.skew import broadcast_if_small, earliest_per_key, lookup_join
from permitloom.sources.outputs import materialize

EXACT_MATCH = 100
# In shorter names, a one-letter difference too often means a different name rather than a typo.
MIN_CLUSTERED_LENGTH = 5
# Number of characters kept verbatim in a long key's wildcard pattern; the rest is hashed.
PATTERN_BLOCK = 128


def fuzzy_match_area_keys(
    keys: DataFrame, lookup: DataFrame, threshold: float = EXACT_MATCH
) -> DataFrame:
    """Match each distinct ``area_key`` to the most similar lookup key, if any meets the threshold.

    The ``similarity`` of two keys is 100 * (1 - edit ``distance`` / the longer length). The best
    match provides ``matched_key`` and ``territory``, with ties broken by lookup order.
    """
    if not 0 < threshold <= EXACT_MATCH:
        raise ValueError(
            f"The threshold must be above 0 and at most 100, not {threshold}"
        )
    # Each lookup key yields many segments; materialize so the broadcast check sees their real size.
    segments = materialize(_build_segment_index(lookup, Fraction(str(threshold)) / 100))
    segment_positions = segments.select("length", "start", "width").distinct()
    max_length = F.greatest("length", F.length("matched_key"))
    match_cols = ["matched_key", "territory", "distance", "similarity"]
    best_matches = (
        keys.select("area_key", F.length("area_key").alias("length"))
        .join(broadcast_if_small(segment_positions), "length")
        .withColumn("piece", F.substr("area_key", F.col("start") + 1, "width"))
        .join(broadcast_if_small(segments), ["length", "start", "width", "piece"])
        .withColumn("distance", F.levenshtein("area_key", "matched_key"))
        .filter(F.col("distance") <= F.col("edits"))
        .withColumn("similarity", 100 * (1 - F.col("distance") / max_length))
        .groupBy("area_key")
        .agg(
            F.min_by(
                F.struct(*match_cols), F.struct(-F.col("similarity"), "priority")
            ).alias("best")
        )
    )
    return keys.join(best_matches.select("area_key", "best.*"), "area_key", "left")


def _build_segment_index(lookup: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Index the segments of each lookup key by candidate key ``length`` and ``start`` offset.

    When a lookup key is split into ``edits`` + 1 segments, any key within that edit distance
    contains at least one segment unchanged and near its original position (Li, Deng, Wang and
    Feng, "Pass-Join", VLDB 2011).
    """
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    lookup_length, length, max_edits, segment_no = map(
        F.col, ("own_length", "length", "edits", "piece_no")
    )
    candidate_lengths = F.sequence(
        int_div(lookup_length * numerator + denominator - 1, denominator),
        int_div(lookup_length * denominator, numerator),
    )
    segment_start = int_div(lookup_length * segment_no, max_edits + 1)
    width = int_div(lookup_length * (segment_no + 1), max_edits + 1) - segment_start
    shift = F.col("start") - segment_start
    return (
        lookup.select(F.col("area_key").alias("matched_key"), "priority", "territory")
        .withColumn("own_length", F.length("matched_key").cast("bigint"))
        .withColumn("length", F.explode(candidate_lengths))
        .withColumn(
            "edits",
            int_div(
                F.greatest(lookup_length, length) * (denominator - numerator),
                denominator,
            ),
        )
        .withColumn("piece_no", F.explode(F.sequence(F.lit(0), max_edits)))
        .withColumn(
            "start",
            F.explode(
                F.sequence(segment_start - segment_no, segment_start + segment_no)
            ),
        )
        .filter(F.abs(length - lookup_length - shift) <= max_edits - segment_no)
        .filter(F.col("start").between(0, length - width))
        .withColumns(
            {"width": width, "piece": F.substr("matched_key", segment_start + 1, width)}
        )
        .drop("own_length", "piece_no")
    )


def find_area_keys_in_address(permits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count the lookup keys found in each permit's site address and return the longest match.

    Each address is joined only to the keys whose rarest word it contains.
    """
    words = F.array_distinct("words")
    addresses = (
        permits.select(
            "record_id", split_area_key(area_key(F.col("site_address"))).alias("words")
        )
        .withColumn("address", _join_and_pad_words(F.col("words")))
        .select(
            "record_id", "address", F.posexplode_outer(words).alias("word_no", "word")
        )
    )
    is_match = F.col("address").contains(F.col("phrase"))
    candidate = F.struct(-F.length("area_key"), "priority", "area_key", "territory")
    # Keep one row per permit even when nothing matches.
    is_first_row = F.coalesce("word_no", F.lit(0)) == 0
    return (
        addresses.join(
            broadcast_if_small(_index_keys_by_rarest_word(lookup)), "word", "left"
        )
        .filter(is_match | is_first_row)
        .select("record_id", F.when(is_match, candidate).alias("choice"))
        .groupBy("record_id")
        .agg(
            F.count("choice").cast("int").alias("candidates"),
            F.min("choice").alias("best"),
        )
        .select("record_id", "candidates", "best.area_key", "best.territory")
        .withColumnRenamed("area_key", "matched_key")
    )


def _join_and_pad_words(words: Column) -> Column:
    """Join words with spaces and pad both ends, so substring searches match only whole words."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _index_keys_by_rarest_word(lookup: DataFrame) -> DataFrame:
    words = split_area_key(F.col("area_key"))
    key_word_pairs = lookup.select(
        "*", _join_and_pad_words(words).alias("phrase"), F.explode(words).alias("word")
    )
    word_counts = key_word_pairs.groupBy("word").count()
    pairs_with_counts = lookup_join(
        key_word_pairs, word_counts, ["word"], row_id=["area_key"]
    )
    return earliest_per_key(pairs_with_counts, ["area_key"], ["count", "word"]).drop(
        "count"
    )


def cluster_spellings(permits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cluster permit and lookup area keys that are transitively connected by single edits.

    Each key gets its cluster's most frequent key, the cluster size and the number of territories
    mapped to the cluster's keys. If there is exactly one, it becomes the suggested territory.
    """
    area_counts = (
        permits.groupBy("area_name")
        .count()
        .withColumn("area_key", area_key(F.col("area_name")))
    )
    keys = materialize(
        area_counts.unionByName(lookup, allowMissingColumns=True)
        .filter(F.col("area_key") != "")
        .groupBy("area_key")
        .agg(F.sum("count").alias("permits"), F.max("territory").alias("territory"))
        .fillna(0)
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(_build_single_edit_edges(keys))
    members = materialize(
        lookup_join(keys, components, ["node"], row_id=["node"]).withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    cluster_stats = members.groupBy("component").agg(
        F.min(F.struct(-F.col("permits"), "area_key"))["area_key"].alias("main_key"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("territory").alias("territories"),
        F.when(F.count_distinct("territory") == 1, F.max("territory")).alias(
            "suggested_territory"
        ),
    )
    members_with_stats = lookup_join(
        members, cluster_stats, ["component"], row_id=["node"]
    )
    return members_with_stats.drop("component", "node", "territory")


def _build_single_edit_edges(keys: DataFrame) -> DataFrame:
    """Build enough edges between key nodes to connect all keys that are one edit apart.

    Each key generates wildcard patterns by substituting or inserting ``?`` at every position.
    Two keys are one edit apart if and only if they share a pattern. The keys sharing a pattern,
    bounded in number by the alphabet size, are linked to their lowest node instead of pairwise.

    Only the block containing the ``?`` is kept verbatim. All of a block's patterns share one hash
    of the remainder, so a very long key is not copied once per character.
    """
    key, start, is_insertion, position = map(
        F.col, ("area_key", "start", "in_gap", "place")
    )
    width = PATTERN_BLOCK - is_insertion
    block_starts = F.sequence(
        F.lit(0), F.length(key) - 1 + is_insertion, F.lit(PATTERN_BLOCK)
    )
    remainder = F.concat(
        F.left(key, start), F.lit("?"), F.substr(key, start + width + 1)
    )
    blocks = (
        keys.filter(F.length(key) >= MIN_CLUSTERED_LENGTH)
        .withColumn("in_gap", F.explode(F.lit([0, 1])))
        .withColumn("start", F.explode(block_starts))
        .select(
            F.col("node").alias("a"),
            is_insertion,
            F.substr(key, start + 1, width).alias("block"),
            F.when(F.length(key) > width, F.sha2(remainder, 256)).alias("rest"),
        )
    )
    pattern = F.concat(
        F.left("block", position),
        F.lit("?"),
        F.substr("block", position + 2 - is_insertion),
    )
    return (
        blocks.withColumn(
            "place",
            F.explode(F.sequence(F.lit(0), F.length("block") - 1 + is_insertion)),
        )
        .select("a", pattern.alias("pattern"), "rest")
        .select("a", F.min("a").over(Window.partitionBy("pattern", "rest")).alias("b"))
    )
