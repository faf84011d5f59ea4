"""Build model inputs: hashed text vectors and a design matrix with the numeric features first."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Normalizer,
    RegexTokenizer,
    VectorAssembler,
)
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    get,
    nvl,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import DataType, StructType

from ripplecast.functions.grams import (
    DEFAULT_GRAM_HASH,
    GRAM_HASHES,
    code_points,
    count_ngram_codes,
    encode_ngrams,
    hash_texts,
    row_sums,
    slice_batches,
    text_slices,
    build_normalized_vectors,
)
from ripplecast.functions.text import text_or_empty
from ripplecast.operators.features import numeric_values
from ripplecast.operators.folds import EmptyFoldError
from ripplecast.schema import MODEL_WIDTH, NUMERIC_FEATURES
from ripplecast.skew import ensure_min_parallelism

Vectorizer = Estimator | Transformer
# Converts a feature table to a design matrix.
Design = Callable[[DataFrame], DataFrame]

_TEXT_FEATURE_OFFSET = len(NUMERIC_FEATURES)
_SPARSE_PARTS = "indices", "values"
_VECTOR_FIELDS = (
    "gram_count int, distinct_grams int, "
    "buckets array<int>, bucket_counts array<int>, bucket_values array<double>"
)


def text_vector(
    text_col: str = "content", gram_hash: str = DEFAULT_GRAM_HASH
) -> Column:
    """Hash the n-grams of a text column into a sparse vector struct.

    The struct has ascending ``buckets``, ``bucket_counts``, L2-normalized ``bucket_values``,
    ``gram_count`` and ``distinct_grams``. Feature hashing needs no vocabulary, so it requires no
    shuffle and gives the same result in every fold.
    """

    def vectorize(texts: pa.Array) -> pa.StructArray:
        row_indices, codes = encode_ngrams(texts)
        vectors = build_normalized_vectors(
            row_indices, GRAM_HASHES[gram_hash](codes), len(texts)
        )
        counts = vectors.count.astype(np.int32)
        distinct_counts = np.bincount(
            count_ngram_codes(row_indices, codes).row, minlength=len(texts)
        )
        return _build_struct_array(
            gram_count=row_sums(counts, vectors.sizes),
            distinct_grams=distinct_counts.astype(np.int32),
            buckets=_lists(vectors.bucket.astype(np.int32), vectors.sizes),
            bucket_counts=_lists(counts, vectors.sizes),
            bucket_values=_lists(vectors.value, vectors.sizes),
        )

    return _make_chunked_udf(vectorize, _VECTOR_FIELDS)(text_or_empty(text_col))


def with_text_vectors(
    posts: DataFrame, gram_hash: str = DEFAULT_GRAM_HASH
) -> DataFrame:
    """Add the fields of :func:`text_vector` as top-level columns."""
    hashed = ensure_min_parallelism(posts).withColumn(
        "vector", text_vector(gram_hash=gram_hash)
    )
    return hashed.select("*", "vector.*").drop("vector")


def design_matrix(features: DataFrame, gram_hash: str = DEFAULT_GRAM_HASH) -> DataFrame:
    """Add a sparse ``features`` vector of size 65,566 to each post in a feature table.

    Entries 0 to 29 are the unscaled numeric features, followed by the text vector. The vector is
    also exposed as plain columns: ``size``, ``numeric_values``, ``text_indices`` and ``text_values``.
    """

    def assemble(texts: pa.Array, numeric_features: pa.Array) -> pa.StructArray:
        vectors = hash_texts(texts, gram_hash)
        insert_positions = (vectors.sizes.cumsum() - vectors.sizes).repeat(
            _TEXT_FEATURE_OFFSET
        )
        numeric_indices = np.tile(np.arange(_TEXT_FEATURE_OFFSET), len(texts))
        indices = np.insert(
            vectors.bucket.astype(np.int32) + _TEXT_FEATURE_OFFSET,
            insert_positions,
            numeric_indices,
        )
        values = np.insert(
            vectors.value, insert_positions, numeric_features.flatten().to_numpy()
        )
        return _build_struct_array(
            gram_count=row_sums(vectors.count, vectors.sizes).astype(np.int32),
            features=_build_sparse_vectors(
                MODEL_WIDTH, vectors.sizes + _TEXT_FEATURE_OFFSET, indices, values
            ),
        )

    schema = StructType().add("gram_count", "integer").add("features", VectorUDT())
    result_struct = _make_chunked_udf(assemble, schema)(
        text_or_empty(), numeric_values()
    )
    assembled = (
        features.withColumn("row", result_struct).select("*", "row.*").drop("row")
    )
    vector_struct = unwrap_udt("features")
    text_parts = (
        F.slice(vector_struct[part], _TEXT_FEATURE_OFFSET + 1, MODEL_WIDTH)
        for part in _SPARSE_PARTS
    )
    return _with_plain_columns(assembled, vector_struct["size"], *text_parts)


def fit_vectorizer(vectorizer: Vectorizer, fit_posts: DataFrame) -> Transformer:
    """Fit the vectorizer on ``fit_posts`` only, or return it unchanged if it is a transformer."""
    if isinstance(vectorizer, Transformer):
        return vectorizer
    if fit_posts.isEmpty():
        raise EmptyFoldError("There are no posts for the vectorizer to learn from")
    return vectorizer.fit(
        ensure_min_parallelism(fit_posts.select(text_or_empty().alias("content")))
    )


def custom_design_matrix(features: DataFrame, vectorizer: Transformer) -> DataFrame:
    """Build a matrix like :func:`design_matrix`, using a custom ML transformer for text features.

    ``vectorizer`` reads ``content``, which is never null, and adds a ``text_vector`` vector column.
    """
    vectorized = vectorizer.transform(features.withColumn("content", text_or_empty()))
    vector_struct = unwrap_udt("text_vector")
    # A dense vector stores neither its size nor indices.
    size = coalesce(vector_struct["size"], F.size(vector_struct["values"]))
    sample_output = vectorizer.transform(
        features.sparkSession.sql("SELECT '' AS content")
    )
    size_metadata = {"ml_attr": {"num_attrs": sample_output.select(size).first()[0]}}
    with_metadata = vectorized.select(*features.columns, "text_vector").withMetadata(
        "text_vector", size_metadata
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, "text_vector"], outputCol="features"
    )
    assembled = assembler.transform(with_metadata).withColumn("text", vector_struct)
    indices = transform(
        "text.values",
        lambda _, i: nvl(get("text.indices", i), i) + _TEXT_FEATURE_OFFSET,
    )
    matrix = _with_plain_columns(
        assembled, size + _TEXT_FEATURE_OFFSET, indices, col("text.values")
    )
    return matrix.drop("text", "text_vector")


class CharacterCountVectorizer(Estimator):
    """Estimator that learns a code point vocabulary for L2-normalized character count vectors."""

    def _fit(self, dataset: DataFrame) -> "CharacterCounter":
        def extract_distinct_points(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                yield pa.record_batch(
                    {"point": np.unique(code_points(batch["text"])[1])}
                )

        observed_points = dataset.selectExpr("content AS text").mapInArrow(
            extract_distinct_points, "point int"
        )
        return CharacterCounter(
            np.sort(observed_points.distinct().toArrow()["point"].to_numpy())
        )


class CharacterCounter(Transformer):
    """Fitted character vectorizer where entry ``i`` of ``text_vector`` corresponds to ``points[i]``.

    The vocabulary size is bounded by the number of Unicode code points.
    """

    def __init__(self, points: np.ndarray):
        super().__init__()
        self.points = points

    def index_by_code_point(self, weights: DataFrame) -> DataFrame:
        """Remap each text feature index in a weight table to 30 plus its code point."""
        indices = np.append(
            np.arange(-1, _TEXT_FEATURE_OFFSET), _TEXT_FEATURE_OFFSET + self.points
        )
        remap_udf = arrow_udf(
            lambda old_indices: pa.array(indices[old_indices.to_numpy() + 1]), "bigint"
        )
        return weights.withColumn("feature_index", remap_udf("feature_index"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vocabulary = self.points

        def vectorize(texts: pa.Array) -> pa.StructArray:
            row_indices, points = code_points(texts)
            in_vocabulary = np.isin(points, vocabulary)
            feature_indices = vocabulary.searchsorted(points[in_vocabulary]).astype(
                np.uint32
            )
            vectors = build_normalized_vectors(
                row_indices[in_vocabulary], feature_indices, len(texts)
            )
            return _build_sparse_vectors(
                len(vocabulary), vectors.sizes, vectors.bucket, vectors.value
            )

        return dataset.withColumn(
            "text_vector", _make_chunked_udf(vectorize, VectorUDT())("content")
        )


def token_tfidf(num_buckets: int = 2**14) -> Pipeline:
    """Build an L2-normalized TF-IDF vectorizer over emoticons, tags, words and single ideographs."""
    token_pattern = r"\[[^\[\]]++\]|#[^#]++#|\p{Lo}|[\p{Ll}\p{Nd}]++"
    return Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="content",
                outputCol="tokens",
                pattern=token_pattern,
                gaps=False,
            ),
            HashingTF(
                inputCol="tokens", outputCol="token_counts", numFeatures=num_buckets
            ),
            IDF(inputCol="token_counts", outputCol="token_weights"),
            Normalizer(inputCol="token_weights", outputCol="text_vector"),
        ]
    )


def _with_plain_columns(
    assembled: DataFrame, size: Column, text_indices: Column, text_values: Column
) -> DataFrame:
    columns = {
        "size": size,
        "numeric_values": numeric_values(),
        "text_indices": text_indices,
        "text_values": text_values,
    }
    return assembled.withColumns(columns).drop(*NUMERIC_FEATURES)


def _make_chunked_udf(
    func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in bounded chunks. The first column must be text."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(apply_in_chunks, return_type)


def _build_sparse_vectors(
    num_features: int, row_sizes: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """Build an Arrow struct array of sparse vectors in Spark's ``VectorUDT`` storage format."""
    return _build_struct_array(
        type=np.zeros(len(row_sizes), np.int8),
        size=np.full(len(row_sizes), num_features, np.int32),
        indices=_lists(indices.astype(np.int32), row_sizes),
        values=_lists(values, row_sizes),
    )


def _lists(values: np.ndarray, row_sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, row_sizes).cumsum(dtype=np.int32), values
    )


def _build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
