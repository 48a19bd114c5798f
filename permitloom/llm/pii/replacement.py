"""Assign a unique surrogate to every entity in a corpus and rewrite the texts.

A surrogate is determined by the key, the entity and the attempt number, so any task can compute it
independently. Only collisions have to be resolved across the whole corpus. That step runs on the
distinct entities, and only the few that needed a retry are joined back to the texts.
"""

import warnings
from collections.abc import Mapping
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.llm.blocks import (
    MIB,
    apply_block_kernel,
    unique_column_name,
    with_struct_fields,
)
from permitloom.llm.pii.detection import Mention, find_mentions
from permitloom.llm.pii.names import GENDER_OF_GIVEN_NAME
from permitloom.llm.pii.surrogates import generate_surrogate, match_original_format
from permitloom.llm.tables import store_step
from permitloom.llm.texts import sanitize_texts
from permitloom.operators.skew import lookup_join

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.permitloom.surrogateSecret"
_TRIAL_KEY = "trial"

_ENTITIES_TYPE = pa.list_(pa.struct({"kind": pa.string(), "identity": pa.string()}))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_REWRITE_SCHEMA = (
    "text string, spans array<struct<kind:string, start:bigint, end:bigint>>"
)


def session_key(spark: SparkSession) -> bytes:
    """Return ``spark.permitloom.surrogateSecret``, or warn and fall back to a public trial key."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set, so guesses at the originals can be tested."
        )
    return (key or _TRIAL_KEY).encode()


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    given_names: Mapping[str, str] = GENDER_OF_GIVEN_NAME,
) -> DataFrame:
    """Replace PII in ``text`` and add ``surrogates``: the kind, start and end of each new span.

    Covers email and IP addresses; phone, card, account and social security numbers; labelled or
    prefixed secrets; and personal names introduced by a title or by one of ``given_names``, which
    maps lower-case names to ``female_name`` or ``male_name``. Surrogates preserve the kind,
    gender, script, digit grouping, case and checksum validity of the original.

    Across ``docs``, each entity has one unique surrogate regardless of spelling, and no surrogate
    equals a detected entity. When entities collide on a surrogate, the one that sorts first
    keeps it.

    Texts without entities, including null and empty ones, are unchanged. Long texts are rewritten
    in full and duplicates identically; ``doc_id`` is only used to spread heavily duplicated texts
    across tasks. Detected entities are written to the checkpoint directory, so it needs the same
    protection as the input.
    """
    if not key:
        raise ValueError("The key must not be empty")
    content = F.col(text).cast("string")
    text_hash = F.xxhash64(content).alias("text_hash")
    result_col = unique_column_name(docs, "new")
    entities_schema = "array<struct<kind:string, identity:string>>"
    entities = apply_block_kernel(
        partial(_extract_entities, given_names), entities_schema, content, 4 * MIB
    )
    mentions = store_step(
        docs.select(text_hash, entities.alias("entities"))
        .select("text_hash", F.inline("entities"))
        .distinct()
    )
    retried_entities = _resolve_surrogate_collisions(mentions, key)
    attempts_by_text = store_step(
        lookup_join(
            mentions,
            retried_entities,
            ["kind", "identity"],
            row_id=["text_hash"],
            how="inner",
        )
        .groupBy("text_hash")
        .agg(F.collect_list(F.struct("kind", "identity", "attempt")).alias("attempts"))
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.col(doc_id).alias("id"), text_hash
    )
    rewrite_input = F.struct(
        F.col(f"row.{text}").cast("string").alias("text"), "attempts"
    )
    rewrite_expr = apply_block_kernel(
        partial(_rewrite_block, key, given_names),
        _REWRITE_SCHEMA,
        rewrite_input,
        4 * MIB,
    )
    rewritten = (
        lookup_join(keyed_docs, attempts_by_text, ["text_hash"], row_id=["id"])
        .select("row.*", rewrite_expr.alias(result_col))
        .withColumn(text, F.coalesce(F.col(result_col).text, content))
    )
    spans = F.struct(F.col(result_col).spans.alias("surrogates"))
    return with_struct_fields(rewritten, spans).drop(result_col)


def _resolve_surrogate_collisions(mentions: DataFrame, key: bytes) -> DataFrame:
    """Return the entities whose first surrogate collides, each with its successful ``attempt``."""

    def generate_candidates(attempt: int, entities: pa.Array) -> pa.Array:
        return pa.array(
            [
                generate_surrogate(key, **entity, attempt=attempt)
                for entity in entities.to_pylist()
            ]
        )

    entity_key = F.struct("kind", "identity")
    pending = mentions.select("kind", "identity").distinct()
    reserved = pending.select(F.col("identity").alias("surrogate"))
    retried_entities = pending.limit(0).withColumn("attempt", F.lit(0))
    for attempt in count():
        assigned = store_step(
            pending.withColumn(
                "surrogate",
                apply_block_kernel(
                    partial(generate_candidates, attempt), "string", entity_key
                ),
            )
            .groupBy("surrogate")
            .agg(F.min(entity_key).alias("entity"))
            .join(reserved, "surrogate", "left_anti")
            .select("entity.*", "surrogate")
        )
        if attempt:
            retried_entities = retried_entities.union(
                assigned.select("kind", "identity", F.lit(attempt))
            )
        reserved = reserved.union(assigned.select("surrogate"))
        pending = store_step(pending.join(assigned, ["kind", "identity"], "left_anti"))
        if pending.isEmpty():
            break
    return store_step(retried_entities)


def _extract_entities(given_names: Mapping[str, str], texts: pa.Array) -> pa.Array:
    mentions_by_row = find_mentions(sanitize_texts(texts), given_names)
    distinct_entities = (
        {(m.kind, m.identity) for m in mentions_by_row.get(row, ())}
        for row in range(len(texts))
    )
    return pa.array(map(list, distinct_entities), _ENTITIES_TYPE)


def _rewrite_block(
    key: bytes, given_names: Mapping[str, str], rows: pa.Array
) -> pa.Array:
    """Return the rewritten texts and spans. Unchanged texts are null to avoid sending them back."""
    texts = sanitize_texts(rows.field("text"))
    results = [(None, [])] * len(rows)
    for row, mentions in find_mentions(texts, given_names).items():
        retried_entities = rows.field("attempts")[row].as_py() or ()
        attempts = {
            (entity["kind"], entity["identity"]): entity["attempt"]
            for entity in retried_entities
        }
        results[row] = _rewrite_text(key, texts[row].as_py(), mentions, attempts)
    return pa.array(results, pa.struct({"text": pa.string(), "spans": _SPANS_TYPE}))


def _rewrite_text(
    key: bytes, text: str, mentions: list[Mention], attempts: dict[tuple[str, str], int]
) -> tuple[str, list[tuple[str, int, int]]]:
    entities = {(mention.kind, mention.identity) for mention in mentions}
    surrogates = {
        entity: generate_surrogate(key, *entity, attempts.get(entity, 0))
        for entity in entities
    }
    parts, spans, cursor, offset = [], [], 0, 0
    for start, end, kind, identity in mentions:
        replacement = match_original_format(
            text[start:end], kind, surrogates[kind, identity]
        )
        parts += [text[cursor:start], replacement]
        spans.append((kind, start + offset, start + offset + len(replacement)))
        cursor = end
        offset = offset + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
