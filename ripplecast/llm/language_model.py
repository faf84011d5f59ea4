"""Document scoring with a log-bilinear language model trained on the corpus itself.

Text is split on ASCII whitespace, with A-Z lowercased and one end token appended per text.
The network predicts *symbols*: each frequent word has a dedicated symbol, and other words share one
per prefix bucket. Within a bucket, words are weighted by their discounted counts, and the freed
probability mass goes to unseen words. Probabilities therefore sum to 1 over the vocabulary plus
"unseen", while the network size stays fixed. Exact counts for all words are kept in a DataFrame.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ripplecast.llm.arrays import (
    KeyIndex,
    lengths_to_offsets,
    distinct_by_row,
    offsets_to_row_indices,
    row_sums,
    to_list_array,
    to_struct_array,
)
from ripplecast.llm.counting import count_keys
from ripplecast.llm.frames import settle
from ripplecast.llm.log_bilinear import END, Network, NetworkSettings
from ripplecast.llm.words import split_words, make_text_udf
from ripplecast.skew import task_count

# A word's ID is its hash, with the low bits replaced by a hash of its prefix.
SPELLING_BUCKETS = 1024
END_TOKEN = 0

_SPELLING_BYTES = 3
_DISCOUNT = 0.7
_BASE_SMOOTHING = 0.5
# Weight deltas are quantized to multiples of this, so their sum is independent of order.
_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class LanguageModelSettings:
    """Training settings. The result depends on these and the data, not on the cluster.

    The ``own_symbols`` most frequent words get dedicated symbols. Each of the ``epochs`` covers all
    training texts in ``merges`` steps. In each step, shards of about ``shard_tokens`` tokens train
    in parallel and their weights are averaged. Counts for up to ``shipped_words`` of the most
    frequent words are sent to every task and the rest are joined, which does not affect scores.
    """

    network: NetworkSettings = NetworkSettings()
    own_symbols: int = 3071
    epochs: int = 1
    merges: int = 4
    shard_tokens: int = 1_000_000
    shipped_words: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if 1 + self.own_symbols + SPELLING_BUCKETS > 1 << 16:
            raise ValueError("Symbols must fit in 16 bits")


@dataclass(frozen=True)
class Lexicon:
    """A bounded subset of the vocabulary. Per-word arrays end with a fallback for other words."""

    index: KeyIndex
    word_counts: np.ndarray
    word_symbols: np.ndarray
    spelling_symbols: np.ndarray
    unseen_counts: np.ndarray
    symbol_counts: np.ndarray

    def encode(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index (-1 if absent) and its symbol."""
        indices = self.index.find(words)
        dedicated = self.word_symbols[indices]
        shared = self.spelling_symbols[words & (SPELLING_BUCKETS - 1)]
        return indices, np.where(dedicated >= 0, dedicated, shared).astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and a DataFrame with the ``word`` and ``count`` of all training tokens."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    network: Network
    weights: np.ndarray


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hashed tokens, including the end token, and their row offsets."""
    words = split_words(texts)
    prefix_buckets = words.hashes(_SPELLING_BYTES).view(np.int64) & (
        SPELLING_BUCKETS - 1
    )
    tokens = words.hashes().view(np.int64) & -SPELLING_BUCKETS | prefix_buckets
    return np.insert(tokens, words.bounds[1:], END_TOKEN), lengths_to_offsets(
        words.counts + 1
    )


def fit_language_model(
    docs: DataFrame,
    is_training: Column | None = None,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> LanguageModel:
    """Train on the full ``text`` of all rows, or only those where ``is_training`` is true.

    Other rows only affect which counts are sent to every task. Null text is treated as empty.
    Duplicate rows are all counted, but the network's input is deduplicated by ``doc_id`` and text.
    With no training rows, all symbols are equally likely.
    """
    train_filter = lit(True) if is_training is None else is_training.eqNullSafe(True)
    word_counts = settle(
        count_keys(docs, tokenize, train_filter).toDF("word", "count", "seen")
    )
    vocabulary = word_counts.filter("count > 0").drop("seen")
    n_tokens, n_distinct = vocabulary.agg(F.sum("count"), count("*")).first()
    lexicon = _build_lexicon(word_counts, settings)
    network = Network(lexicon.symbol_counts, settings.network)
    weights = _train(
        docs.filter(train_filter), n_tokens or 0, lexicon, network, settings
    )
    return LanguageModel(
        vocabulary, n_tokens or 0, n_distinct, lexicon, network, weights
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score the full ``text`` of every row and return the results alongside ``keep_cols``.

    ``score`` is the text's log10 probability. ``base_score`` is a unigram baseline with add-0.5
    smoothing. ``n_known`` counts how many of its ``n_tokens`` appeared among the ``train_tokens``.
    A null or empty text has only the end token. Duplicate rows are all scored, and result columns
    replace any ``keep_cols`` of the same name.
    """
    lexicon = model.lexicon
    network = model.network
    weights = model.weights

    def score_with_lexicon(texts: pa.Array) -> pa.Array:
        """Score texts, treating out-of-lexicon words as unseen and listing them for correction."""
        words, offsets = tokenize(texts)
        indices, symbols = lexicon.encode(words)
        counts = lexicon.word_counts[indices]
        unseen = lexicon.unseen_counts[words & (SPELLING_BUCKETS - 1)]
        word_probs = (
            np.where(counts > 0, counts - _DISCOUNT, unseen)
            / lexicon.symbol_counts[symbols]
        )
        word_probs[lexicon.word_symbols[indices] >= 0] = 1
        log_probs = network.log_probabilities(
            weights, network.contexts(symbols, offsets), symbols
        )
        is_missing = indices < 0
        row_indices = offsets_to_row_indices(offsets)[is_missing]
        rare_words, rare_counts, rare_offsets = distinct_by_row(
            row_indices, words[is_missing], len(texts)
        )
        return to_struct_array(
            n_tokens=np.diff(offsets),
            n_known=row_sums(counts > 0, offsets, np.int64),
            base_score=row_sums(np.log10(counts + _BASE_SMOOTHING), offsets),
            score=row_sums(log_probs + np.log(word_probs), offsets) / math.log(10),
            rare=to_list_array(
                to_struct_array(word=rare_words, times=rare_counts), rare_offsets
            ),
        )

    sums_ddl = "n_tokens bigint, n_known bigint, base_score double, score double"
    score_udf = make_text_udf(
        score_with_lexicon, f"{sums_ddl}, rare array<struct<word bigint, times bigint>>"
    )
    scored = docs.select(
        struct(*keep_cols).alias("kept"), score_udf("text").alias("sums")
    )
    # Materialize the row IDs before joining on them, since they could change on a retry.
    scored = settle(
        scored.select(monotonically_increasing_id().alias("row"), "kept", "sums.*")
    )

    # All frequent words are in the lexicon, so this join has no hot keys.
    known_words = scored.select("row", inline("rare")).join(model.vocabulary, "word")
    term_freq = col("times")
    train_count = col("count")
    unseen = lit(lexicon.unseen_counts)[pmod("word", lit(SPELLING_BUCKETS)).cast("int")]
    corrections = known_words.groupBy("row").agg(
        F.sum(term_freq).alias("more_known"),
        F.sum(term_freq * log10(train_count / _BASE_SMOOTHING + 1)).alias("more_base"),
        F.sum(term_freq * log10((train_count - _DISCOUNT) / unseen)).alias(
            "more_score"
        ),
    )
    log_normalizer = math.log10(
        model.train_tokens + _BASE_SMOOTHING * (model.distinct_tokens + 1)
    )
    result_cols = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_known") + col("more_known"),
        "train_tokens": lit(model.train_tokens).cast("long"),
        "base_score": col("base_score")
        + col("more_base")
        - col("n_tokens") * log_normalizer,
        "score": col("score") + col("more_score"),
    }
    columns = {**{name: col("kept")[name] for name in keep_cols}, **result_cols}
    corrected = scored.join(corrections, "row", "left").fillna(0, corrections.columns)
    return corrected.select(*(column.alias(name) for name, column in columns.items()))


def _build_lexicon(word_counts: DataFrame, settings: LanguageModelSettings) -> Lexicon:
    def collect_columns(df: DataFrame) -> list[np.ndarray]:
        return [column.to_numpy() for column in df.toArrow().columns]

    words = word_counts.filter(col("word") != END_TOKEN)
    train_words = words.filter("count > 0")
    top_df = train_words.orderBy(desc("count"), "word").limit(settings.own_symbols)
    top_words, top_counts = collect_columns(top_df.select("word", "count"))
    common_df = words.filter(
        col("seen") > _get_frequency_cutoff(words, settings.shipped_words)
    )
    common_words, common_counts = collect_columns(common_df.select("word", "count"))
    end_count = (
        word_counts.filter(col("word") == END_TOKEN).agg(F.sum("count")).first()[0] or 0
    )
    by_bucket = train_words.groupBy(pmod("word", lit(SPELLING_BUCKETS)))
    buckets, n_tokens, n_distinct = collect_columns(
        by_bucket.agg(F.sum("count"), count("*"))
    )

    def subtract_top_words(
        totals: np.ndarray, top_weights: np.ndarray | None
    ) -> np.ndarray:
        top_totals = np.bincount(
            top_words % SPELLING_BUCKETS, top_weights, SPELLING_BUCKETS
        )
        return np.bincount(buckets, totals, SPELLING_BUCKETS) - top_totals

    # Add one pseudocount per bucket so unseen words get probability mass even in empty buckets.
    counts = np.concatenate(
        [top_counts, subtract_top_words(n_tokens, top_counts) + 1.0]
    )
    order = np.argsort(-counts, kind="stable")
    symbols = 1 + np.argsort(order)
    is_bucketed = ~np.isin(common_words, top_words)
    return Lexicon(
        index=KeyIndex(
            np.concatenate([[END_TOKEN], top_words, common_words[is_bucketed]])
        ),
        word_counts=np.concatenate(
            [[end_count], top_counts, common_counts[is_bucketed], [0]]
        ),
        word_symbols=np.concatenate(
            [[END], symbols[: len(top_words)], np.full(is_bucketed.sum() + 1, -1)]
        ),
        spelling_symbols=symbols[len(top_words) :],
        unseen_counts=_DISCOUNT * subtract_top_words(n_distinct, None) + 1.0,
        symbol_counts=np.append(max(end_count, 1), counts[order]),
    )


def _get_frequency_cutoff(words: DataFrame, rank: int) -> int:
    """Return the ``seen`` count of the most frequent word outside the top ``rank``, or 0 if none.

    Uses a histogram of the counts, because sorting the words would send ``rank`` rows from every
    partition to a single task.
    """
    histogram = (
        words.groupBy("seen").count().orderBy(desc("seen")).limit(rank + 1).toArrow()
    )
    tail_freqs = histogram["seen"].to_numpy()[
        histogram["count"].to_numpy().cumsum() > rank
    ]
    return int(tail_freqs.max(initial=0))


def _train(
    docs: DataFrame,
    n_tokens: int,
    lexicon: Lexicon,
    network: Network,
    settings: LanguageModelSettings,
) -> np.ndarray:
    """Train on hash-based shards by iterative parameter mixing (McDonald, Hall and Mann, 2010)."""

    def encode_texts(texts: pa.Array) -> pa.Array:
        words, offsets = tokenize(texts)
        sequences = np.split(lexicon.encode(words)[1], offsets[1:])[:-1]
        return pa.array([sequence.tobytes() for sequence in sequences], pa.binary())

    doc_hash = shiftrightunsigned(xxhash64("doc_id", "text", lit(settings.seed)), 1)
    symbols = make_text_udf(encode_texts, "binary")("text")
    encoded = settle(
        docs.select(doc_hash.alias("lot"), symbols.alias("symbols")).distinct()
    )
    n_shards = max(math.ceil(n_tokens / settings.merges / settings.shard_tokens), 1)
    shard_id = expr(f"cast(lot div {settings.merges} % {n_shards} AS int)")
    n_tasks = min(n_shards, task_count(docs.sparkSession))

    weights = network.initial_weights(settings.seed)
    for step in range(settings.epochs * settings.merges):
        step_docs = encoded.filter(
            col("lot") % settings.merges == step % settings.merges
        )
        sharded = step_docs.withColumn("shard", shard_id).repartitionById(
            n_tasks, "shard"
        )
        weights = _train_and_merge_shards(
            sharded, network, weights, [settings.seed, step]
        )
    return weights


def _train_and_merge_shards(
    texts: DataFrame, network: Network, weights: np.ndarray, seed: list[int]
) -> np.ndarray:
    def train_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        packed = rows.sort_by("lot")["symbols"].to_pylist()
        symbols = np.frombuffer(b"".join(packed), np.uint16)
        offsets = lengths_to_offsets(
            np.array([len(text) // symbols.itemsize for text in packed])
        )
        shard_weights = network.train(
            weights, symbols, offsets, [*seed, key[0].as_py()]
        )
        deltas = np.rint((shard_weights - weights).ravel() / _WEIGHT_UNIT).astype(
            np.int64
        )
        return pa.table(
            {"cell": np.arange(len(deltas), dtype=np.int32), "change": deltas}
        )

    deltas = texts.groupBy("shard").applyInArrow(train_shard, "cell int, change bigint")
    mean = (
        deltas.groupBy("cell")
        .agg((F.sum("change") / count("*")).alias("change"))
        .toArrow()
    )
    merged = weights.flatten()
    merged[mean["cell"].to_numpy()] += mean["change"].to_numpy() * _WEIGHT_UNIT
    return merged.reshape(weights.shape)
