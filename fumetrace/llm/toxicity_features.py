"""The lexicon of toxic word stems and the dense text features derived from it.

A stem is the first four to eight bytes of a word plus its trailing space, packed into one integer.
Text is lowercased and leetspeak characters are mapped back to letters, so that inflected, uppercase
and obfuscated forms of a word share the same stems.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fumetrace.llm.batches import (
    ALPHANUMERIC,
    ByteSpans,
    TextBatch,
    to_list_array,
    counts_to_offsets,
    map_text_batches,
)

# Leetspeak characters and the letters they replace.
_LEET_SUBSTITUTIONS = b"013457@$", b"oieastas"
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves u ur du dich dir dein deine deiner euch euer
    tu toi te ton ta tes vous votre vos tú ti tus usted ustedes vosotros
"""
_WORD_BYTE_LOOKUP = bytes(
    ALPHANUMERIC[value] or value in _LEET_SUBSTITUTIONS[0] for value in range(256)
)
_NORMALIZATION_TABLE = bytes(
    value if _WORD_BYTE_LOOKUP[value] else 32 for value in range(256)
).translate(bytes.maketrans(*_LEET_SUBSTITUTIONS))
_STEM_BYTE_LENGTHS = range(4, 9)
_STEM_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
# Minimum weight per tier. A stem's weight is a conservative log ratio of its frequency in toxic versus clean texts.
TIER_THRESHOLDS = {"suspect": 0.5, "likely": 1.5, "strong": 2.5, "certain": 4.0}
_CONTEXT_WINDOW_WORDS = 4
_PASSAGE_WORDS = 100
_PREFILTER_BITS = 20

FEATURES = (
    "log_words",
    *(f"{tier}_density" for tier in TIER_THRESHOLDS),
    "weight_density",
    "top_weight",
    "passage_weight",
    "second_person_rate",
    "aimed_density",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "disguised_rate",
    "disguised_density",
    "stretched_rate",
    "spelled_out_rate",
)


def normalize_and_tokenize(texts: pa.Array) -> tuple[TextBatch, ByteSpans, np.ndarray]:
    """Return the lowercased texts, their word spans, and each word's longest stem."""
    batch = TextBatch(pc.utf8_lower(texts))
    words = batch.words(_WORD_BYTE_LOOKUP)
    byte_windows = np.ndarray(
        len(batch.data),
        "<u8",
        batch.data.translate(_NORMALIZATION_TABLE) + bytes(8),
        strides=(1,),
    )
    return (
        batch,
        words,
        byte_windows[words.starts]
        & _STEM_MASKS[np.minimum(words.ends - words.starts + 1, 8)],
    )


def expand_stems(longest_stems: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each word into its distinct stems, returned as parallel arrays of word indices and stems."""
    word_indices = [
        np.flatnonzero(
            (longest_stems > _STEM_MASKS[n_bytes - 1])
            | (n_bytes == _STEM_BYTE_LENGTHS[0])
        )
        for n_bytes in _STEM_BYTE_LENGTHS
    ]
    stems = [
        longest_stems[indices] & _STEM_MASKS[n_bytes]
        for indices, n_bytes in zip(word_indices, _STEM_BYTE_LENGTHS)
    ]
    return np.concatenate(word_indices), np.concatenate(stems)


def _prefilter_buckets(stems: np.ndarray) -> np.ndarray:
    return ((stems * np.uint64(0x9E3779B97F4A7C15)) >> (64 - _PREFILTER_BITS)).view(
        np.int64
    )


@dataclass(frozen=True)
class Lexicon:
    """Stems sorted in ascending order, with their weights."""

    stems: np.ndarray
    weights: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[_prefilter_buckets(self.stems)] = True
        return prefilter

    def find(self, longest_stems: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and lexicon index of every stem match. A word appears once per matching stem."""
        word_indices, stems = expand_stems(longest_stems)
        candidates = np.flatnonzero(self._sieve[_prefilter_buckets(stems)])
        stem_indices = np.searchsorted(self.stems, stems[candidates], "right") - 1
        is_match = self.stems[stem_indices] == stems[candidates]
        return word_indices[candidates[is_match]], stem_indices[is_match]

    def entries(self) -> dict[str, float]:
        """Return the decoded stems and their weights, highest weight first. A trailing space marks a whole word."""
        stem_bytes = (
            int(stem).to_bytes(8, "little").rstrip(b"\0") for stem in self.stems
        )
        decoded_entries = zip(
            (stem.decode(errors="backslashreplace") for stem in stem_bytes),
            self.weights.tolist(),
        )
        return dict(sorted(decoded_entries, key=lambda entry: -entry[1]))


def _window_sums(
    values: np.ndarray,
    words: ByteSpans,
    word_indices: np.ndarray,
    before: int,
    after: int,
) -> np.ndarray:
    """Sum the integer `values` over a window around each word in `word_indices`, clipped to that word's text."""
    rows = np.searchsorted(words.bounds, word_indices, "right") - 1
    cumulative_sums = counts_to_offsets(values)
    start = np.maximum(word_indices - before, words.bounds[rows])
    end = np.minimum(word_indices + after + 1, words.bounds[rows + 1])
    return cumulative_sums[end] - cumulative_sums[start]


def _marked(batch: TextBatch, chars: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in the batch that are in `chars`."""
    return np.frombuffer(
        batch.data.translate(bytes(value in chars for value in range(256))), bool
    )


def _count_per_text(batch: TextBatch, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), batch.offsets))


def extract_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute `FEATURES` for each text. Densities measure lexicon hits per word; rates do not use the lexicon."""
    batch, words, longest_stems = normalize_and_tokenize(texts)
    n_words = np.maximum(words.counts(), 1)
    n_bytes = np.diff(batch.offsets)
    # Fixed-point weights (thousandths) sum exactly, so a text's features do not depend on the rest of its batch.
    weights = np.zeros(len(longest_stems), np.int64)
    word_indices, stem_indices = lexicon.find(longest_stems)
    np.maximum.at(
        weights,
        word_indices,
        np.rint(1000 * lexicon.weights[stem_indices]).astype(np.int64),
    )
    hits = np.flatnonzero(weights)
    hit_rows = np.searchsorted(words.bounds, hits, "right") - 1

    def density(hit_values: np.ndarray) -> np.ndarray:
        return np.bincount(hit_rows, hit_values, len(texts)) / n_words

    def max_per_text(hit_values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, hit_rows, hit_values / 1000)
        return maxima

    is_second_person = np.isin(
        longest_stems, normalize_and_tokenize(pa.array([_SECOND_PERSON_PRONOUNS]))[2]
    )
    byte_values = np.frombuffer(batch.data, np.uint8)
    is_letter = _marked(batch, b"abcdefghijklmnopqrstuvwxyz")
    obfuscation_offsets = np.flatnonzero(
        is_letter[:-2]
        & _marked(batch, _LEET_SUBSTITUTIONS[0] + b"*")[1:-1]
        & is_letter[2:]
    )
    is_obfuscated = (
        np.bincount(
            np.searchsorted(words.starts, obfuscation_offsets, "right") - 1,
            minlength=len(longest_stems),
        )
        > 0
    )
    is_elongated = (
        is_letter[2:]
        & (byte_values[2:] == byte_values[1:-1])
        & (byte_values[2:] == byte_values[:-2])
    )
    is_single_char = words.ends - words.starts == 1
    single_char_indices = np.flatnonzero(is_single_char)
    spelled_out_indices = single_char_indices[
        _window_sums(is_single_char, words, single_char_indices, 1, 1) == 3
    ]
    original_batch = TextBatch(texts)
    return {
        "log_words": np.log(n_words),
        **{
            f"{tier}_density": density(weights[hits] >= 1000 * threshold)
            for tier, threshold in TIER_THRESHOLDS.items()
        },
        "weight_density": density(weights[hits]) / 1000,
        "top_weight": max_per_text(weights[hits]),
        "passage_weight": max_per_text(
            _window_sums(weights, words, hits, 0, _PASSAGE_WORDS - 1)
        ),
        "second_person_rate": words.totals(is_second_person) / n_words,
        "aimed_density": density(
            _window_sums(
                is_second_person,
                words,
                hits,
                _CONTEXT_WINDOW_WORDS,
                _CONTEXT_WINDOW_WORDS,
            )
            > 0
        ),
        "capital_rate": _count_per_text(
            original_batch, _marked(original_batch, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        )
        / n_bytes,
        "exclamation_rate": _count_per_text(batch, _marked(batch, b"!?")) / n_bytes,
        "punctuation_rate": _count_per_text(batch, _marked(batch, b".,;:#%&*^~|"))
        / n_bytes,
        "disguised_rate": words.totals(is_obfuscated) / n_words,
        "disguised_density": density(is_obfuscated[hits]),
        "stretched_rate": _count_per_text(batch, is_elongated) / n_bytes,
        "spelled_out_rate": np.diff(np.searchsorted(spelled_out_indices, words.bounds))
        / n_words,
    }


def add_features(
    documents: DataFrame, lexicon: Lexicon, text_column: str = "text"
) -> DataFrame:
    """Add or replace `features`, the array of `FEATURES` values for each full text. Null text is treated as empty."""

    def featurize_batch(texts: pa.Array) -> dict[str, pa.Array]:
        features = extract_features(texts, lexicon)
        feature_matrix = np.column_stack([features[name] for name in FEATURES])
        return {
            "features": to_list_array(
                feature_matrix.ravel(), np.full(len(texts), len(FEATURES))
            )
        }

    return map_text_batches(
        documents, text_column, featurize_batch, "features array<double>"
    )
