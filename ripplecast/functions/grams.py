"""Vectorized counting and hashing of character n-grams for a batch of texts within a Spark task.

A post has about two n-grams per character. Counting them per post in Spark would require shuffling
one row per n-gram or using interpreted array lambdas; operating on the Arrow batch avoids both.
The n-grams match ``text.char_ngrams``. Each is packed into an int64 ``code`` with 21 bits per code
point. Code points are offset by one so that none is encoded as 0.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ripplecast.functions.md5 import md5_prefixes

CHARACTERS_PER_SLICE = 1_000_000
_CODE_POINT_BITS = 21
# Whitespace lookup table indexed by code point. There is no whitespace above U+3000.
_IS_SPACE = np.array([chr(point).isspace() for point in range(0x3002)])


class NgramCounts(NamedTuple):
    """One entry per (text, n-gram) pair: ``codes[gram]`` occurs ``count`` times in ``row``."""

    row: np.ndarray
    gram: np.ndarray
    count: np.ndarray
    codes: np.ndarray


class TextVectors(NamedTuple):
    """Sparse vectors sorted by text, then bucket. Text ``i`` has ``sizes[i]`` nonzero entries."""

    sizes: np.ndarray
    bucket: np.ndarray
    count: np.ndarray
    value: np.ndarray


def text_slices(texts: pa.Array) -> list[slice]:
    """Return row slices of about one million characters each to bound memory usage."""
    slice_ids = (
        np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64)
        // CHARACTERS_PER_SLICE
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`text_slices` to its ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in text_slices(batch["text"]))


def encode_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and code of every bigram and trigram in non-null texts."""
    rows, points = _collapse_spaces(*code_points(texts))
    points = points.astype(np.int64) + 1
    bigrams = points[:-1] << _CODE_POINT_BITS | points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | points[2:]
    is_bigram = rows[:-1] == rows[1:]
    is_trigram = rows[:-2] == rows[2:]
    return (
        np.concatenate([rows[:-1][is_bigram], rows[:-2][is_trigram]]),
        np.concatenate([bigrams[is_bigram], trigrams[is_trigram]]),
    )


def decode_ngrams(codes: np.ndarray) -> pa.StringArray:
    """Decode ``codes`` into n-gram strings."""
    unpacked = (
        codes[:, None] >> np.array([2, 1, 0]) * _CODE_POINT_BITS
        & (1 << _CODE_POINT_BITS) - 1
    )
    utf8 = (
        (unpacked[unpacked > 0] - 1)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
        .encode()
    )
    is_lead_byte = np.frombuffer(utf8 + b" ", np.uint8) & 0xC0 != 0x80
    char_offsets = np.concatenate([[0], np.cumsum(2 + (unpacked[:, 0] > 0))])
    byte_offsets = np.flatnonzero(is_lead_byte)[char_offsets].astype(np.int32)
    return pa.StringArray.from_buffers(
        len(codes), pa.py_buffer(byte_offsets), pa.py_buffer(utf8)
    )


def count_ngrams(texts: pa.Array) -> NgramCounts:
    """Count n-gram occurrences per text, ordered by n-gram and then by text."""
    return count_ngram_codes(*encode_ngrams(texts))


def count_ngram_codes(rows: np.ndarray, codes: np.ndarray) -> NgramCounts:
    """Count n-grams like :func:`count_ngrams`, given the output of :func:`encode_ngrams`."""
    dict_encoded = pc.dictionary_encode(codes)
    ngram_ids = dict_encoded.indices.to_numpy().astype(np.int64)
    keys, counts = np.unique(ngram_ids << 32 | rows, return_counts=True)
    return NgramCounts(
        keys & 0xFFFFFFFF, keys >> 32, counts, dict_encoded.dictionary.to_numpy()
    )


def mixed_buckets(codes: np.ndarray) -> np.ndarray:
    """Bucket by the top 16 bits of the SplitMix64 mixing function (Steele, Lea and Flood, 2014)."""
    hashes = codes.view(np.uint64)
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return (hashes >> 48).astype(np.uint16)


def md5_buckets(codes: np.ndarray) -> np.ndarray:
    """Bucket by the first two bytes of each n-gram's MD5. Slower, but reproducible in any tool."""
    dict_encoded = pc.dictionary_encode(codes)
    return md5_prefixes(decode_ngrams(dict_encoded.dictionary.to_numpy()))[
        dict_encoded.indices.to_numpy()
    ]


GRAM_HASHES = {"mix": mixed_buckets, "md5": md5_buckets}
DEFAULT_GRAM_HASH = "mix"


def hash_texts(texts: pa.Array, gram_hash: str = DEFAULT_GRAM_HASH) -> TextVectors:
    """Return each text's raw and L2-normalized n-gram counts per hash bucket."""
    rows, codes = encode_ngrams(texts)
    return build_normalized_vectors(rows, GRAM_HASHES[gram_hash](codes), len(texts))


def build_normalized_vectors(
    rows: np.ndarray, buckets: np.ndarray, row_count: int
) -> TextVectors:
    """Count the unsigned ``buckets`` per row and L2-normalize the counts."""
    bucket_bits = 8 * buckets.itemsize
    key_dtype = np.uint32 if row_count << bucket_bits < 2**32 else np.int64
    keys, counts = np.unique(
        rows.astype(key_dtype) << bucket_bits | buckets, return_counts=True
    )
    sizes = np.bincount(keys >> bucket_bits, minlength=row_count)
    norms = np.sqrt(row_sums(counts * counts, sizes))
    return TextVectors(
        sizes, keys.astype(buckets.dtype), counts, counts / norms.repeat(sizes)
    )


def row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum a flat array by row, where row ``i`` spans the next ``sizes[i]`` values."""
    sums = np.zeros(len(sizes), values.dtype)
    is_nonempty = sizes > 0
    sums[is_nonempty] = np.add.reduceat(values, (sizes.cumsum() - sizes)[is_nonempty])
    return sums


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and code point of every character in non-null texts."""
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    points = np.frombuffer(joined.encode("utf-32-le"), "<i4").copy()
    return (
        np.arange(len(texts), dtype=np.int32).repeat(pc.utf8_length(texts).to_numpy()),
        points,
    )


def _collapse_spaces(
    rows: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of two or more whitespace characters into a single space."""
    is_space = _IS_SPACE.take(points, mode="clip")
    space_pair_starts = np.flatnonzero(
        is_space[:-1] & is_space[1:] & (rows[:-1] == rows[1:])
    )
    points[space_pair_starts] = ord(" ")
    return np.delete(rows, space_pair_starts + 1), np.delete(
        points, space_pair_starts + 1
    )
