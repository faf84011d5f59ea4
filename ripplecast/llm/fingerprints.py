"""Document fingerprints based on a homomorphic multiset hash (Bellare and Micciancio, 1997).

Each paragraph (non-empty line) is hashed to a wide vector, and a fingerprint is the Base64-encoded
sum of these vectors modulo 2^16. It is therefore order-independent but sensitive to duplicates, and
paragraphs or whole documents can be added or removed without reading the rest of the text.

The vector's first lanes are a uniform hash that distinguishes unequal multisets. The rest are a
count sketch of the paragraph's word shingles (Charikar, Chen and Farach-Colton, 2002), so that
:func:`estimate_cosine_similarity` can estimate how much wording two documents share, even if every
paragraph was edited. The fingerprint is a checksum, not a signature: it is not sized to resist
collision attacks.
"""

import base64
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from ripplecast.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    offsets_to_row_indices,
    row_sums,
)
from ripplecast.llm.frames import join_lookup, temp_column_name
from ripplecast.llm.jaccard import shingle_sets
from ripplecast.llm.words import make_text_udf

CHECKSUM_LANES = 32
SKETCH_LANES = 256
LANES = CHECKSUM_LANES + SKETCH_LANES
SHINGLE_WORDS = 5

_PARAGRAPH_BATCH_SIZE = 1 << 14
_NUM_SALTS = 64


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of the full text. Null and empty texts map to the zero vector."""
    return make_text_udf(
        lambda texts: _encode(_sum_paragraph_vectors(texts)), "string"
    )(text)


def estimate_cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the cosine similarity (0 to 1) of two documents' shingle counts from fingerprints.

    A shingle counts once per paragraph, and a paragraph below the shingle size is one shingle. The
    standard error is about 1/16, unless a shingle occurs in 2^15 or more paragraphs and overflows
    its lane. Equal fingerprints give exactly 1; null is treated as empty.
    """

    def compute_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        vectors = _decode(left_batch), _decode(right_batch)
        a, b = (
            vector[:, CHECKSUM_LANES:].view(np.int16).astype(float)
            for vector in vectors
        )
        norms = np.sqrt(np.vecdot(a, a) * np.vecdot(b, b))
        cosines = np.clip(np.vecdot(a, b) / np.maximum(norms, 1), 0, 1)
        return pa.array(np.where(np.equal(*vectors).all(axis=1), 1.0, cosines))

    return make_text_udf(compute_similarity, "double")(left, right)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from ``text``, without a shuffle.

    All rows are preserved, including duplicates, and no other column is read.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def sum_fingerprints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one ``fingerprint`` per key, covering all paragraphs in that key's rows.

    Two copies of a shard or source have equal sums exactly when they have the same paragraphs,
    however their rows are ordered or split. Null keys form their own group, and a null fingerprint
    is treated as empty. Sums are pre-aggregated per batch, then per salted key, so a hot key sends
    only a few rows to the final task.
    """
    keys = list(keys)
    df = df.select(*keys, "fingerprint")
    salt_col = temp_column_name()

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _sum_by_key(pa.table(batch), keys).to_batches()

    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _sum_by_key(
            pa.Table.from_batches(sum_batches(batches)), keys
        ).to_batches()

    partials = df.mapInArrow(sum_batches, df.schema)
    salted = partials.withColumn(salt_col, spark_partition_id() % _NUM_SALTS).groupBy(
        *keys, salt_col
    )
    merged = salted.applyInArrow(sum_group, df.schema)
    return merged.groupBy(*keys).applyInArrow(sum_group, df.schema)


def apply_edits(fingerprints: DataFrame, edits: DataFrame) -> DataFrame:
    """Incrementally update stored fingerprints without reading the documents.

    ``fingerprints`` has ``doc_id`` and ``fingerprint``. ``edits`` has ``doc_id`` and the paragraphs
    ``inserted`` and ``deleted``, either of which may be null. Every edit row is applied, and order
    does not matter. Edits with a null or unknown ``doc_id`` have no effect.
    """
    subtract_udf = make_text_udf(
        lambda new, old: _encode(
            _sum_paragraph_vectors(new) - _sum_paragraph_vectors(old)
        ),
        "string",
    )
    add_udf = make_text_udf(
        lambda old, delta: _encode(_decode(old) + _decode(delta)), "string"
    )
    deltas = edits.select(
        "doc_id", subtract_udf("inserted", "deleted").alias("fingerprint")
    )
    delta_col = temp_column_name()
    net_deltas = sum_fingerprints(deltas, ["doc_id"]).toDF("key", "value")
    joined = join_lookup(fingerprints, col("doc_id"), net_deltas, delta_col)
    return joined.withColumn("fingerprint", add_udf("fingerprint", delta_col)).drop(
        delta_col
    )


def _sum_paragraph_vectors(texts: pa.Array) -> np.ndarray:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    lines_by_text = [
        list(filter(None, (text or b"").splitlines())) for text in raw_texts
    ]
    paragraphs = [paragraph for lines in lines_by_text for paragraph in lines]
    offsets = lengths_to_offsets(np.array([len(lines) for lines in lines_by_text], int))
    sums = np.zeros((len(texts), LANES), np.uint16)
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        vectors = _paragraph_vectors(paragraphs[start : start + _PARAGRAPH_BATCH_SIZE])
        sums += row_sums(vectors, np.clip(offsets - start, 0, len(vectors)))
    return sums


def _paragraph_vectors(paragraphs: list[bytes]) -> np.ndarray:
    digests = b"".join(
        [hashlib.shake_128(line).digest(2 * CHECKSUM_LANES) for line in paragraphs]
    )
    shingles, offsets = shingle_sets(
        pa.array(paragraphs).view(pa.string()), SHINGLE_WORDS
    )
    buckets = offsets_to_row_indices(offsets) * SKETCH_LANES + (
        shingles % SKETCH_LANES
    ).view(np.int64)
    sketches = np.zeros((len(paragraphs), SKETCH_LANES), np.uint16)
    np.add.at(sketches.reshape(-1), buckets, 2 * (shingles >> 63).astype(np.uint16) - 1)
    return np.hstack(
        [np.frombuffer(digests, "<u2").reshape(-1, CHECKSUM_LANES), sketches]
    )


def _sum_by_key(table: pa.Table, keys: list[str]) -> pa.Table:
    indexed = table.select(keys).append_column(
        "fingerprint", pa.array(np.arange(len(table)))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate(
        [("fingerprint", "list")]
    )
    row_indices, offsets = from_list_array(groups.column(len(keys)))
    sums = row_sums(_decode(table["fingerprint"])[row_indices], offsets)
    return groups.set_column(len(keys), "fingerprint", _encode(sums))


def _encode(vectors: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(vector) for vector in vectors.astype("<u2")], pa.string()
    )


def _decode(fingerprints: pa.Array) -> np.ndarray:
    zero = bytes(2 * LANES)
    raw = [
        base64.b64decode(value) if value else zero for value in fingerprints.to_pylist()
    ]
    return np.frombuffer(b"".join(raw), "<u2").reshape(len(raw), LANES)
