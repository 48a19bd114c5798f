"""Deobfuscate leetspeak, letter spacing and character repetition with a noisy channel model.

Each character of a suspicious span has a few candidate decodings, each with a cost, which form a
lattice. The Viterbi algorithm finds the decoding that minimizes the sum of the channel cost and
the character model cost. A span is suspicious if it repeats a letter, even once, has a symbol or
separator next to a letter, or is spaced out. All other text is passed through.
"""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.llm.arrays import lengths_to_offsets
from permitloom.llm.blocks import (
    Kernel,
    apply_block_kernel,
    build_struct_array,
    unique_column_name,
    with_struct_fields,
)
from permitloom.llm.toxicity.character_model import (
    ORDER,
    WORD_BOUNDARY,
    AnyCharacterModel,
    CharacterModel,
    NgramRecorder,
    StoredCharacterModel,
    arrays_to_dict,
    code_points_to_text,
    normalize_texts,
)
from permitloom.sources.outputs import materialize

# Maps each digit or symbol to the letters it can substitute for.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
MASK, MASKED_LETTERS = "*", "aeiou"
SEPARATORS = ".-_*"

# Channel costs, as negative log probabilities.
_LOOK_ALIKE_COST = 1.0
_REPEAT_COST = 1.5
_SEPARATOR_COST = 1.0
# Cost of treating a symbol among letters, or a gap in a spaced-out word, as a literal.
_LITERAL_COST = 3.0

_MAX_CACHE_ENTRIES = 200_000
_MAX_CACHED_SPAN_LENGTH = 64
_PLAIN_PREFIX_PATTERN = re.compile(r"(?:([^\W\d_])(?!\1))*+")
_LETTER_SEPARATOR_PATTERN = re.compile(r"([ .*_-])(?=.\1|.$)")
_LETTER, _SIGN, _SEPARATOR, _SPACE = 1, 2, 4, 8


def restore_texts(
    docs: DataFrame, model: AnyCharacterModel, *, text: str = "text"
) -> DataFrame:
    """Add ``restored``: the most likely original of each full text, lowercased; empty for null."""
    return apply_to_deobfuscated_text(
        docs,
        model,
        text,
        lambda texts: build_struct_array(restored=texts),
        "restored string",
    )


def apply_to_deobfuscated_text(
    docs: DataFrame, model: AnyCharacterModel, text: str, kernel: Kernel, fields: str
) -> DataFrame:
    """Apply ``kernel`` to each block of deobfuscated texts and add the resulting ``fields``."""
    text_col = F.col(text).cast("string")
    if isinstance(model, CharacterModel):
        restore = Deobfuscator(model).restore_block
        return with_struct_fields(
            docs,
            apply_block_kernel(lambda texts: kernel(restore(texts)), fields, text_col),
        )

    def restore_and_apply_kernel(block: pa.StructArray) -> pa.Array:
        texts, pairs = block.flatten()
        return kernel(
            _replace_suspicious_spans(
                texts, arrays_to_dict(*pairs.flatten().flatten()).__getitem__
            )
        )

    join_key = unique_column_name(docs, "text_key")
    decodings_col = unique_column_name(docs, "readings")
    decodings_by_text = _decode_spans_by_text(
        docs.select(text_col.alias("text")), model
    ).toDF(join_key, decodings_col)
    joined = docs.join(decodings_by_text, _digest(text_col) == F.col(join_key), "left")
    kernel_output = apply_block_kernel(
        restore_and_apply_kernel,
        fields,
        F.struct(text_col.alias("text"), decodings_col),
    )
    return with_struct_fields(joined, kernel_output).drop(join_key, decodings_col)


class Deobfuscator:
    """Decoder for suspicious spans, with a bounded cache for short spans."""

    def __init__(self, model: CharacterModel):
        self.model = model
        self.readings: dict[tuple[str, str], str] = {}
        self.steps: dict[tuple[str, str], tuple[str, float]] = {}

    def restore_block(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate a block of texts."""
        return _replace_suspicious_spans(texts, self.restore)

    def restore(self, span: str) -> str:
        """Return the most likely decoding. The unambiguous prefix only sets the initial state."""
        prefix = _PLAIN_PREFIX_PATTERN.match(span)[0]
        state_and_suffix = (WORD_BOUNDARY + prefix)[1 - ORDER :], span[len(prefix) :]
        if len(span) > _MAX_CACHED_SPAN_LENGTH:
            return prefix + self._viterbi(*state_and_suffix)
        if state_and_suffix not in self.readings:
            if len(self.readings) + len(self.steps) > _MAX_CACHE_ENTRIES:
                self.readings, self.steps = {}, {}
            self.readings[state_and_suffix] = self._viterbi(*state_and_suffix)
        return prefix + self.readings[state_and_suffix]

    def _viterbi(self, initial_state: str, observed: str) -> str:
        """Return the lowest-cost decoding.

        A state is the model's history; a path is a linked list of (previous path, output).
        """
        best_paths = {initial_state: (0.0, None)}
        for candidates in build_lattice(observed):
            next_paths = {}
            for history, (cost, path) in best_paths.items():
                for output, channel_cost, within_word in candidates:
                    if within_word and history == WORD_BOUNDARY:
                        continue
                    state, model_cost = self.step(history, output)
                    total_cost = cost + channel_cost + model_cost
                    if state not in next_paths or total_cost < next_paths[state][0]:
                        next_paths[state] = total_cost, (path, output)
            best_paths = next_paths
        outputs, path = [], best_paths[WORD_BOUNDARY][1]
        while path := path[0]:
            outputs.append(path[1])
        return "".join(reversed(outputs))

    def step(self, history: str, output: str) -> tuple[str, float]:
        """Return the next history and the model cost. Any non-letter character ends the word."""
        if cached := self.steps.get((history, output)):
            return cached
        if not output:
            transition = history, 0.0
        elif _is_letter(output):
            transition = (history + output)[1 - ORDER :], self.model.cost(
                history, output
            )
        else:
            transition = WORD_BOUNDARY, (
                0.0
                if history == WORD_BOUNDARY
                else self.model.cost(history, WORD_BOUNDARY)
            )
        self.steps[history, output] = transition
        return transition


def build_lattice(observed: str) -> Iterator[list[tuple[str, float, bool]]]:
    """Yield the candidate decodings for each character, then for the end of the input.

    Each candidate is (output, channel cost, whether it is only valid within a word).
    """
    gap_positions = {
        gap.start() for gap in _LETTER_SEPARATOR_PATTERN.finditer(observed)
    }
    for position, (previous, character) in enumerate(zip(" " + observed, observed)):
        is_new_symbol = character in LOOK_ALIKES and character not in ("!", previous)
        candidates = [
            (
                character,
                _LITERAL_COST * (is_new_symbol or position in gap_positions),
                False,
            )
        ]
        candidates += [
            (letter, _LOOK_ALIKE_COST, False)
            for letter in LOOK_ALIKES.get(character, "")
        ]
        if character == MASK:
            candidates += [
                (letter, _LOOK_ALIKE_COST, True) for letter in MASKED_LETTERS
            ]
        if character == " " or character in SEPARATORS:
            candidates.append(
                ("", _SEPARATOR_COST * (position not in gap_positions), True)
            )
        elif character == previous:
            candidates.append(("", _REPEAT_COST, True))
        yield candidates
    yield [(WORD_BOUNDARY, 0.0, False)]


def _replace_suspicious_spans(
    texts: pa.Array, decode: Callable[[str], str]
) -> pa.Array:
    code_points = normalize_texts(texts)
    joined, (starts, ends) = code_points_to_text(
        code_points.values
    ), _find_suspicious_spans(code_points.values)
    boundaries = [0, *np.column_stack([starts, ends]).ravel().tolist(), len(joined)]
    segments = [joined[start:end] for start, end in pairwise(boundaries)]
    segments[1::2] = decodings = list(map(decode, segments[1::2]))
    cumulative_removed = lengths_to_offsets(
        ends - starts - np.fromiter(map(len, decodings), np.int64)
    )
    offsets = (
        code_points.offsets
        - cumulative_removed[np.searchsorted(starts, code_points.offsets)]
    )
    joined = "".join(segments)
    return pa.array(
        [joined[start + 1 : end - 1] for start, end in pairwise(offsets.tolist())]
    )


def _decode_spans_by_text(texts: DataFrame, model: StoredCharacterModel) -> DataFrame:
    """Return the digest and (span, decoding) pairs of each text that has suspicious spans."""
    spans = apply_block_kernel(
        _extract_suspicious_spans, "array<string>", F.col("text")
    )
    text_spans = materialize(
        texts.select(_digest("text").alias("key"), spans.alias("stretches"))
        .select("key", F.explode("stretches").alias("stretch"))
        .distinct()
    )
    return materialize(
        text_spans.join(
            _decode_spans(text_spans.select("stretch").distinct(), model), "stretch"
        )
        .groupBy("key")
        .agg(F.collect_list(F.struct("stretch", "reading")).alias("readings"))
    )


def _decode_spans(stretches: DataFrame, model: StoredCharacterModel) -> DataFrame:
    """Join each distinct span to the n-gram counts its lattice requires, then decode it."""
    alphabet = model.alphabet

    def decode(block: pa.StructArray) -> pa.Array:
        observed, counts = block.flatten()
        deobfuscator = Deobfuscator(
            CharacterModel(alphabet | arrays_to_dict(*counts.flatten().flatten()))
        )
        return pa.array(map(deobfuscator.restore, observed.to_pylist()), pa.string())

    repartitioned = stretches.repartition(
        stretches.sparkSession.sparkContext.defaultParallelism
    )
    keyed_spans = materialize(repartitioned.withColumn("key", _digest("stretch")))
    required_ngrams = apply_block_kernel(
        _list_required_ngrams, "array<string>", F.col("stretch")
    )
    counts = (
        keyed_spans.select("key", required_ngrams.alias("grams"))
        .select("key", F.explode("grams").alias("gram"))
        .join(model.grams, "gram")
        .groupBy("key")
        .agg(F.collect_list(F.struct("gram", "n")).alias("counts"))
    )
    decoding = apply_block_kernel(
        decode, "string", F.struct("stretch", "counts")
    ).alias("reading")
    return materialize(
        keyed_spans.join(counts, "key", "left").select("stretch", decoding)
    )


def _extract_suspicious_spans(texts: pa.Array) -> pa.Array:
    code_points = normalize_texts(texts)
    joined, (starts, ends) = code_points_to_text(
        code_points.values
    ), _find_suspicious_spans(code_points.values)
    spans = [joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    offsets = pa.array(np.searchsorted(starts, code_points.offsets), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(spans, pa.string()))


def _list_required_ngrams(stretches: pa.Array) -> pa.Array:
    """List the n-grams required to decode each span.

    The decoder does not prune states, so it looks up the same n-grams regardless of their costs.
    """

    def collect_ngrams(span: str) -> list[str]:
        recorder = NgramRecorder()
        Deobfuscator(recorder).restore(span)
        return sorted(recorder.grams)

    return pa.array(map(collect_ngrams, stretches.to_pylist()), pa.list_(pa.string()))


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _is_letter(character: str) -> bool:
    return character.isalpha() or not character.isascii()


def _get_character_flags(character: str) -> int:
    return (
        _LETTER * _is_letter(character)
        | _SIGN * (character in LOOK_ALIKES)
        | _SEPARATOR * (character in SEPARATORS)
        | _SPACE * (character == " ")
    )


# Indexed by code point; higher code points use the last entry and count as letters.
_CHARACTER_FLAGS = bytes(
    _get_character_flags(chr(code_point)) for code_point in range(256)
)


def _find_suspicious_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs of letters and symbols that look obfuscated."""
    flags = np.frombuffer(
        code_points.clip(max=255)
        .astype(np.uint8)
        .tobytes()
        .translate(_CHARACTER_FLAGS),
        np.uint8,
    )
    is_letter = flags == _LETTER
    is_symbol = flags == _SIGN
    is_word_char = is_letter | is_symbol
    is_isolated = is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
    is_gap = (flags == _SPACE) & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    is_spaced_out = is_gap & (np.roll(is_gap, 2) | np.roll(is_gap, -2))
    is_inner_separator = (
        (flags == _SEPARATOR) & np.roll(is_word_char, 1) & np.roll(is_word_char, -1)
    )
    is_repeated = is_letter & (code_points == np.roll(code_points, 1))
    is_ambiguous = is_symbol | is_spaced_out | is_inner_separator
    is_next_to_letter = np.roll(is_letter, -1) | np.roll(is_letter, 1) & (
        code_points != ord("!")
    )

    in_run = is_word_char | is_spaced_out | is_inner_separator
    boundaries = np.flatnonzero(in_run[1:] != in_run[:-1]) + 1
    suspicious_positions = np.flatnonzero(
        is_repeated | is_ambiguous & is_next_to_letter
    )
    run_indices = np.unique(
        np.searchsorted(boundaries, suspicious_positions, "right") - 1
    )
    return boundaries[run_indices], boundaries[run_indices + 1]
