"""Queries that apply each corpus operator to a full table with its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.llm import bpe
from permitloom.llm.decontamination import find_contamination
from permitloom.llm.jaccard import cluster_near_duplicates
from permitloom.llm.knn_join import quantize, top_k_inner_products
from permitloom.llm.language_id import fit_language_model, identify_language
from permitloom.llm.pii import replace_personal_data, session_key
from permitloom.llm.sharding import Shard, ShardTree, assign_shards
from permitloom.llm.tables import (
    repartition_small_input,
    read_table,
    configure_arrow_batch_size,
)
from permitloom.llm.token_counts import count_tokens
from permitloom.llm.toxicity import (
    fit_character_model,
    fit_toxicity_model,
    score_toxicity,
)
from permitloom.llm.warc import parse_records, read_warc, resolve_revisits


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the matching benchmark items.

    ``items_sha256`` is the hash of those items' ids, sorted as strings and joined by commas.
    """
    benchmark = read_table(spark, input_dir, "benchmark")
    return find_contamination(_read_document_texts(spark, input_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 20% holdout set."""
    model = fit_language_model(
        read_table(spark, input_dir, "documents").filter(~_is_held_out())
    )
    return identify_language(_read_document_texts(spark, input_dir), model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def paragraph_token_counts(
    spark: SparkSession, input_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return one row per paragraph (line) with the number of document tokens assigned to it.

    A null or empty text yields one paragraph with no tokens.
    """
    paragraphs = F.split(F.coalesce("text", F.lit("")), "\n")
    vocabulary = bpe.Vocabulary.load(tokenizer_file)
    return (
        count_tokens(
            _read_document_texts(spark, input_dir),
            paragraphs,
            vocabulary,
            rule="majority",
        )
        .select(
            "doc_id", "n_tokens", F.posexplode("sections").alias("paragraph", "counts")
        )
        .select(
            "doc_id", "paragraph", "counts.*", F.col("n_tokens").alias("doc_tokens")
        )
    )


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to one of eight shards, and report its shard after adding a ninth.

    The topology has two shards per rack and two racks per region. ``size`` is the text's byte
    length plus one, with null treated as empty.
    """
    tree = ShardTree.even(regions=2, racks_per_region=2, shards_per_rack=2)
    expanded_tree = tree.grown(Shard(8, "region-0", "rack-0"))
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(docs, tree).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        expanded_tree.place(F.col("doc_id"))["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest id in its cluster.

    Clusters are the connected components of document pairs with Jaccard similarity >= 0.75.
    """
    return cluster_near_duplicates(_read_document_texts(spark, input_dir))


def pseudonymised_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement spans."""
    return replace_personal_data(
        _read_document_texts(spark, input_dir), session_key(spark)
    ).select(
        "doc_id",
        "text",
        F.size("surrogates").cast("bigint").alias("n_replaced"),
        "surrogates",
    )


def token_round_trip(
    spark: SparkSession, input_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_file)
    ids_as_text = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(_read_document_texts(spark, input_dir), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_as_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 20% holdout set's labels."""
    docs = _read_document_texts(spark, input_dir)
    labels = read_table(spark, input_dir, "labels").filter(~_is_held_out())
    model = fit_toxicity_model(docs, labels, fit_character_model(docs))
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_revisits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each not-modified revisit in a directory of WARC files to its original page."""
    return resolve_revisits(parse_records(read_warc(spark, input_dir)))


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each vector with an id divisible by 50.

    Components are first rounded down to multiples of 1/256, so scores and ties are exact.
    """
    vectors = read_table(spark, input_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("embedding")
    )
    return top_k_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def _read_document_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return repartition_small_input(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
