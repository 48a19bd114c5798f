"""Token counts per field or section, computed from a single encoding of the whole document.

Encoding sections separately would produce different tokens at their boundaries and a total that
does not match training. Instead, token character spans are joined to section spans. Both are
sorted within a document, so the join runs as a merge inside each task and tokens are never
shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from permitloom.llm.arrays import Ragged, expand_ranges, lengths_to_offsets, run_starts
from permitloom.llm.blocks import (
    MIB,
    split_into_blocks,
    apply_block_kernel,
    build_struct_array,
    with_struct_fields,
)
from permitloom.llm.bpe.codec import MAX_INDEX_BYTES, encode_blocks
from permitloom.llm.bpe.vocabulary import Vocabulary
from permitloom.llm.texts import is_character_start, utf8_bytes, sanitize_texts

# Sort key per rule. A token that crosses a boundary goes to the section with the lowest key.
BOUNDARY_RULES = {
    "majority": lambda section, overlap: -overlap,
    "first": lambda section, overlap: section,
    "last": lambda section, overlap: -section,
}
_COUNTS_SCHEMA = """n_tokens bigint,
    sections array<struct<start:bigint, end:bigint, n_tokens:bigint, n_crossing:bigint>>"""

Spans = tuple[np.ndarray, np.ndarray]


def count_tokens(
    docs_df: DataFrame,
    sections: Column,
    vocabulary: Vocabulary,
    *,
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Add token counts per document (``n_tokens``) and per section (``sections``).

    ``sections`` is a string array, such as ``array(title, body)`` or ``split(text, "\\n")``. Its
    elements are joined with ``separator`` to form the document, and each separator belongs to the
    preceding section. Each output section has ``start`` and ``end`` character offsets,
    ``n_tokens``, and ``n_crossing``, the number of its tokens that overlap another section.
    ``rule`` assigns such a token to the ``first`` or ``last`` section it overlaps, or to the one
    with the ``majority`` of its characters, with ties going to the earlier section. Section counts
    always sum to the document count, regardless of document length.

    A null section is treated as empty, and a null array has no sections or tokens. Duplicate rows
    get identical counts.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"The rule must be one of {', '.join(BOUNDARY_RULES)}")
    kernel = partial(_count_tokens_in_blocks, vocabulary, separator, rule)
    counts = apply_block_kernel(
        kernel, _COUNTS_SCHEMA, sections.cast("array<string>"), MAX_INDEX_BYTES
    )
    return with_struct_fields(docs_df, counts)


def _count_tokens_in_blocks(
    vocabulary: Vocabulary, separator: str, rule: str, lists: pa.Array
) -> Iterator[pa.Array]:
    blocks = list(map(_group_sections_by_document, split_into_blocks(lists, MIB)))
    documents = [pc.binary_join(sections.to_lists(), separator) for sections in blocks]
    for sections, texts, token_ids in zip(
        blocks, documents, encode_blocks(vocabulary, documents)
    ):
        token_spans = _get_token_character_spans(vocabulary, token_ids.values, texts)
        section_counts = _count_section_tokens(sections, token_spans, separator, rule)
        yield build_struct_array(
            n_tokens=token_ids.lengths.astype(np.int64), sections=section_counts
        )


def _group_sections_by_document(lists: pa.Array) -> Ragged:
    sections_per_document = lists.value_lengths().fill_null(0).to_numpy()
    return Ragged(
        sanitize_texts(lists.flatten()), lengths_to_offsets(sections_per_document)
    )


def _count_section_tokens(
    sections: Ragged, token_spans: Spans, separator: str, rule: str
) -> pa.Array:
    lengths = pc.utf8_length(sections.values).to_numpy() + len(separator)
    lengths[sections.offsets[1:][sections.lengths > 0] - 1] -= len(separator)
    boundaries = lengths_to_offsets(lengths)
    n_contained, n_crossing = _allocate_tokens_to_sections(
        token_spans, (boundaries[:-1], boundaries[1:]), rule
    )
    document_starts = np.repeat(boundaries[sections.offsets[:-1]], sections.lengths)
    counts = build_struct_array(
        start=boundaries[:-1] - document_starts,
        end=boundaries[1:] - document_starts,
        n_tokens=n_contained + n_crossing,
        n_crossing=n_crossing,
    )
    return Ragged(counts, sections.offsets).to_lists()


def _get_token_character_spans(
    vocabulary: Vocabulary, token_ids: np.ndarray, texts: pa.Array
) -> Spans:
    """Return each token's character span in the block, including partially covered characters."""
    n_bytes = pc.binary_length(vocabulary.tokens).to_numpy()[token_ids]
    byte_ends = np.cumsum(n_bytes, dtype=np.int32)
    cumulative_chars = np.cumsum(
        is_character_start(utf8_bytes(texts).values), dtype=np.int32
    )
    return cumulative_chars[byte_ends - n_bytes] - 1, cumulative_chars[byte_ends - 1]


def _allocate_tokens_to_sections(
    token_spans: Spans, sections: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Count each section's fully contained tokens and the crossing tokens assigned by ``rule``."""
    (token_starts, token_ends), (section_starts, section_ends) = token_spans, sections
    overlapping_from = np.searchsorted(token_ends, section_starts, "right")
    contained_from = np.searchsorted(token_starts, section_starts)
    contained_to = np.maximum(
        np.searchsorted(token_ends, section_ends, "right"), contained_from
    )
    overlapping_to = np.searchsorted(token_starts, section_ends)
    section_indices, token_indices = np.hstack(
        [
            expand_ranges(overlapping_from, contained_from),
            expand_ranges(contained_to, overlapping_to),
        ]
    )
    overlap_starts = np.maximum(
        section_starts[section_indices], token_starts[token_indices]
    )
    overlap = (
        np.minimum(section_ends[section_indices], token_ends[token_indices])
        - overlap_starts
    )
    order = np.lexsort(
        (
            section_indices,
            BOUNDARY_RULES[rule](section_indices, overlap),
            overlap == 0,
            token_indices,
        )
    )
    assigned_sections = section_indices[order][run_starts(token_indices[order])]
    return contained_to - contained_from, np.bincount(
        assigned_sections, minlength=len(section_starts)
    )
