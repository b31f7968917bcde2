"""Arrow and NumPy helpers for vectorized text processing inside Spark tasks, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from labelgrove.llm.columns import text_or_empty

# Word-level arrays use about 20x the memory of the source text, so batches are processed in slices of this size.
SLICE_BYTES = 2 * 2**20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_utf8(column_name: str) -> Column:
    """Make a text column safe to decode in Python: replace nulls with empty strings and invalid bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(column_name))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of at most ``SLICE_BYTES`` of text. An oversized text gets its own slice, unsplit."""
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)]
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def by_slice(
    function: Callable[..., pa.Array], texts: pa.Array, *others: pa.Array
) -> pa.Array:
    """Apply a function that returns one value per text to each slice of a batch, and concatenate the results."""
    return pa.concat_arrays(
        [
            function(*[array[span] for array in (texts, *others)])
            for span in iter_slices(texts)
        ]
    )


def batch_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as an Arrow UDF that returns the DDL type ``return_type``.

    Unless already configured, the session's Arrow batch size is lowered to two slices. Each task holds several
    off-heap copies of a batch, so Spark's default would add on the order of 100 MB per executor.
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, 2 * SLICE_BYTES)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    return arrow_udf(process_batch, return_type)


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_into_lists(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return split_into_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode integer keys as dense, zero-based codes in order of first appearance."""
    return pc.dictionary_encode(pa.array(keys)).indices.to_numpy().astype(np.int64)


def is_first_occurrence(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each integer key."""
    return np.diff(np.maximum.accumulate(factorize(keys)), prepend=-1) > 0


def positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, for consecutive groups of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded words or lines, in text order. Per-value properties are computed once, on ``distinct``.

    Segment ``i`` has the value ``distinct[codes[i]]`` and belongs to text ``owners[i]``; ``counts`` holds the number
    of segments per text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> TextSegments:
        """Split texts into words on ASCII whitespace."""
        return cls._of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> TextSegments:
        """Split texts into lines, dropping blank ones."""
        return cls._of(pc.split_pattern(texts, "\n"))

    @classmethod
    def _of(cls, segments: pa.ListArray) -> TextSegments:
        encoded = pc.dictionary_encode(segments.flatten())
        codes = encoded.indices.to_numpy()
        non_blank = (
            as_numpy(pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)))
            > 0
        )[codes]
        text_ids = np.repeat(
            np.arange(len(segments)), as_numpy(pc.list_value_length(segments))
        )[non_blank]
        return cls(
            encoded.dictionary,
            codes[non_blank].astype(np.int64),
            text_ids,
            np.bincount(text_ids, minlength=len(segments)),
        )

    def each(self, dictionary_values: pa.Array) -> np.ndarray:
        """Expand one value per dictionary entry into one value per segment."""
        return as_numpy(dictionary_values)[self.codes]

    def total(self, segment_values: np.ndarray) -> np.ndarray:
        """Sum the segment values for each text."""
        return np.bincount(self.owners, segment_values, len(self.counts))

    def mean(self, segment_values: np.ndarray) -> np.ndarray:
        """Average the segment values for each text, returning 0 for texts with no segments."""
        return self.total(segment_values) / np.maximum(self.counts, 1)

    def keys(self) -> np.ndarray:
        """Return an integer key per segment that uniquely identifies its (text, value) pair."""
        return self.owners * len(self.distinct) + self.codes
