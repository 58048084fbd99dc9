"""Whole texts as NumPy arrays inside a task, a small batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fumetrace.llm.columns import expand_struct, sanitize_text

# The arrays of a batch this small stay in the processor's cache. A longer text is a batch by itself.
BATCH_BYTES = 1 << 18
BATCH_ROWS = 1 << 10

# For each byte value, whether it belongs to a word: anything but white space, or letters, digits and non-ASCII.
NON_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(bytes([value]).isalnum() or value > 127 for value in range(256))

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, by the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def roll(ngrams: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """The hashes of n-grams, each extended by one word."""
    return ngrams * _GOLDEN_RATIO + next_words


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A rolling hash of every `n` consecutive word hashes."""
    ngrams = words
    for length in range(1, n):
        ngrams = roll(ngrams[:-1], words[length:])
    return ngrams


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each start in turn, that many consecutive numbers."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def portions(costs: np.ndarray, limit: int) -> list[np.ndarray]:
    """The numbers of the items in consecutive portions. A portion exceeds `limit` by one item's cost at most."""
    return np.split(
        np.arange(len(costs)), np.flatnonzero(np.diff(np.cumsum(costs) // limit)) + 1
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """The values as consecutive lists of these sizes."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


@dataclass(frozen=True)
class ByteSpans:
    """Byte ranges of a batch, in order. Those of text `i` have the numbers from `bounds[i]` up to `bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """How many spans each text has."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """The text that each span lies in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one whole number for each span."""
        return np.diff(counts_to_offsets(values)[self.bounds])


class TextBatch:
    """Texts as one string of UTF-8 bytes. A line feed follows each, so no word or line reaches into the next."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        ended = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        self.offsets = counts_to_offsets(pc.binary_length(ended).to_numpy())
        data = ended.buffers()[2][: self.offsets[-1]].to_pybytes()
        self.data = data.lower() if lower_ascii else data

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> ByteSpans:
        return ByteSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self, word_bytes: bytes) -> ByteSpans:
        """The longest runs of the bytes that `word_bytes` marks."""
        inside = np.frombuffer(self.data.translate(word_bytes), bool)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        return self._spans(edges[0::2], edges[1::2])

    def strings(self, words: ByteSpans, word_bytes: bytes) -> pa.Array:
        """The `words` that were found with `word_bytes`, as an array of strings."""
        packed = self.data.translate(
            None, bytes(value for value in range(256) if not word_bytes[value])
        )
        offsets = counts_to_offsets(words.ends - words.starts).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(words.starts), pa.py_buffer(offsets), pa.py_buffer(packed)
        )

    def lines(self) -> ByteSpans:
        """The lines, each with the line feed that ends it."""
        ends = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n")) + 1
        return self._spans(np.concatenate(([0], ends[:-1])), ends)

    def lengths(self, spans: ByteSpans) -> np.ndarray:
        """The number of code points in each span."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        extra = np.searchsorted(continuations, spans.ends) - np.searchsorted(
            continuations, spans.starts
        )
        return spans.ends - spans.starts - extra

    def hashes(self, spans: ByteSpans) -> np.ndarray:
        """A 64-bit hash of each span, none of which is empty. The bytes are taken eight at a time."""
        eight_bytes_at = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        n_chunks = (spans.ends - spans.starts + 7) >> 3
        bounds = counts_to_offsets(n_chunks)
        starts = 8 * np.arange(bounds[-1]) + np.repeat(
            spans.starts - 8 * bounds[:-1], n_chunks
        )
        left = np.repeat(spans.ends, n_chunks) - starts
        chunks = eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        sums = np.cumsum(mix64(roll(left.view(np.uint64), chunks)))
        return np.diff(sums[bounds[1:] - 1], prepend=np.uint64(0))

    def characters(self, code: Callable[[str], int]) -> np.ndarray:
        """One number per character, the added line feeds included. `code` is asked once for each distinct one."""
        points = np.frombuffer(
            self.data.decode().encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        present = np.flatnonzero(np.bincount(points))
        codes = np.zeros(present[-1] + 1, np.uint32)
        codes[present] = [code(chr(point)) for point in present]
        return codes[points]


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = BATCH_BYTES, max_rows: int = BATCH_ROWS
) -> Iterator[slice]:
    """Cut an array of texts into batches. No text is ever cut."""
    bounds = counts_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        end = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def map_text_batches(
    rows: DataFrame,
    text_column: str,
    compute: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    columns: str,
    max_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Append `columns`, which `compute` derives from each batch of texts. Only the texts leave the JVM.

    A null text counts as empty. Columns that bear the new names are replaced, and all others pass through.
    """
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_type(schema))

    def over_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            for part in iter_batch_slices(texts, max_bytes, max_rows):
                found = compute(texts[part])
                values = [
                    pa.array(found[field.name]).cast(field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(values, fields=fields)

    return expand_struct(
        rows, F.arrow_udf(over_batches, schema)(F.expr(sanitize_text(text_column)))
    )
