"""Vectorized word tokenization and hashing of Arrow text batches, with no per-word Python calls."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ripplecast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
)

# Lookup tables of the UTF-8 bytes allowed in a word: anything except ASCII whitespace, or only
# digits, letters and non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

# Process text in slices of about this size to keep a task's working set small and cache-friendly.
SLICE_BYTES = 1 << 19
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges into ``data``, a buffer of space-terminated texts."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return offsets_to_row_indices(self.bounds)

    @property
    def bytes(self) -> np.ndarray:
        """A uint8 array view of ``data``."""
        return np.frombuffer(self.data, np.uint8)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, ignoring ASCII case.

        If ``prefix_length`` is set, only that many leading bytes of each word are hashed.
        """
        lengths = self.ends - self.starts
        if prefix_length:
            lengths = np.minimum(lengths, prefix_length)
        byte_windows = np.ndarray(
            len(self.data), "<u8", self.data.lower() + bytes(8), strides=(1,)
        )

        def load_u64(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return byte_windows[starts] << (64 - 8 * np.minimum(remaining, 8)).view(
                np.uint64
            )

        hashes = (
            load_u64(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_chunk_counts)
        offset = 8 * concat_ranges(1, tail_chunk_counts)
        tail_hashes = mix(
            load_u64(self.starts[word_idx] + offset, lengths[word_idx] - offset)
            ^ mix(offset)
        )
        hashes[long_word_idx] += row_sums(
            tail_hashes, lengths_to_offsets(tail_chunk_counts)
        )
        return mix(hashes)


def split_words(texts: pa.Array, alphabet: bytes = NON_SPACE) -> Words:
    """Tokenize each text into maximal runs of bytes in ``alphabet``. Null texts have no words."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    text_starts = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = padded.buffers()[2][: text_starts[-1]].to_pybytes() if len(texts) else b""
    in_word = np.frombuffer(b"\0" + data.translate(alphabet), bool)
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def hash_terms(terms: Iterable[str]) -> np.ndarray:
    """Hash single-word terms the same way as :meth:`Words.hashes`."""
    return split_words(pa.array([" ".join(terms)])).hashes()


def slice_ranges(row_bytes: np.ndarray) -> Iterator[slice]:
    """Yield slices of whole rows totaling about ``SLICE_BYTES``, given each row's size in bytes."""
    for start, end in pairwise(
        find_run_offsets(np.cumsum(row_bytes + _BYTES_PER_ROW) // SLICE_BYTES)
    ):
        yield slice(start, end)


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for row_slice in slice_ranges(_byte_lengths(batch["text"])):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any other inputs."""

    def evaluate(*columns: pa.Array) -> pa.Array:
        row_slices = list(slice_ranges(_byte_lengths(columns[0]))) or [slice(0, 0)]
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    # Marked nondeterministic only to stop Spark from re-evaluating it for a filter on its result.
    return arrow_udf(evaluate, return_type).asNondeterministic()


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
