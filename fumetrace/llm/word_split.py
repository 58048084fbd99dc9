"""Pre-tokenize texts into words for byte pair encoding (BPE)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from fumetrace.llm.batches import to_list_array, counts_to_offsets

# The published split pattern of the 50k byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"
_LETTER, _NUMBER, _SPACE, _SYMBOL = range(4)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class using Arrow's Unicode tables. Each distinct value is looked up once."""
    encoded = pa.array(code_points).dictionary_encode()
    distinct_chars = pa.array(map(chr, encoded.dictionary.to_pylist()), pa.string())
    masks = (
        pc.utf8_is_alpha(distinct_chars),
        pc.utf8_is_numeric(distinct_chars),
        pc.match_substring_regex(distinct_chars, _WHITESPACE_PATTERN),
    )
    classes = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks],
        [_LETTER, _NUMBER, _SPACE],
        _SYMBOL,
    )
    return classes.astype(np.uint8)[encoded.indices.to_numpy()]


def _classify_bytes(data: bytes) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(np.arange(256)).tobytes()),
        np.uint8,
    )
    byte_values = np.frombuffer(data, np.uint8)
    is_non_ascii = byte_values > 0x7F
    code_points = np.frombuffer(
        byte_values[is_non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    classes[is_non_ascii] = np.repeat(
        _classify_code_points(code_points),
        2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
    )
    return classes


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each `SPLIT_PATTERN` match in the concatenated texts, plus the final end offset."""
    byte_values = np.frombuffer(data, np.uint8)
    classes = _classify_bytes(data)
    continues_text = np.ones(len(data) + 1, bool)
    continues_text[text_offsets] = False
    is_boundary = ~continues_text
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is an ASCII space, it becomes part of the word.
    is_space = classes == _SPACE
    last_space_offsets = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & continues_text[1:-1]
    )
    is_boundary[last_space_offsets + 1] = byte_values[last_space_offsets] != ord(" ")
    while (
        is_continuation_byte := byte_values[last_space_offsets] & 0xC0 == 0x80
    ).any():
        last_space_offsets -= is_continuation_byte
    is_boundary[last_space_offsets] = True

    apostrophes = np.flatnonzero((byte_values == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            starts = starts[continues_text[starts + offset]]
            starts = starts[byte_values[starts + offset] == letter]
        is_boundary[starts + 1], is_boundary[starts + len(contraction)] = False, True
    return np.flatnonzero(is_boundary)


def split_words(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Split each text into a list of pattern matches, as bytes. `texts` must not contain nulls.

    Matches of `SPLIT_PATTERN` are runs of a single character class, so they are found in one vectorized
    pass without copying individual matches. Any other pattern is matched one text at a time.
    """
    if pattern != SPLIT_PATTERN:
        find_matches = regex.compile(pattern).finditer
        return pa.array(
            ([match[0] for match in find_matches(text.as_py())] for text in texts),
            pa.list_(pa.binary()),
        )
    data = b"".join(texts.cast(pa.binary()).to_pylist())
    text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    word_offsets = _find_word_boundaries(data, text_offsets)
    buffers = [None, pa.py_buffer(word_offsets.astype(np.int32)), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return to_list_array(words, np.diff(word_offsets.searchsorted(text_offsets)))
