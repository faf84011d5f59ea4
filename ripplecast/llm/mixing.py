"""Sample a corpus to match target token shares using iterative proportional fitting.

Targets are specified per dimension, such as source, language and topic, not per combination. The
first pass sums the tokens in each cell (combination of levels). Raking (Deming and Stephan, 1940)
then fits one factor per level, such that sampling a document with probability equal to the product
of its factors meets all targets in expectation. The second pass joins the factors to the documents
and samples them. No text is shuffled unless a dimension has too many levels to broadcast.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ripplecast.llm.arrays import KeyIndex, to_struct_array
from ripplecast.llm.frames import (
    join_lookup,
    settle,
    temp_column_name,
    with_struct_fields,
)
from ripplecast.llm.words import split_words, make_text_udf
from ripplecast.skew import LookupTable
from ripplecast.storage import create_local_df

# Maximum number of non-empty cells to rake on the driver. Larger tables are raked in Spark.
LOCAL_CELLS = 1 << 19

Shares = Mapping[str | None, float]

_TOPICAL_WORD_BYTES = 6
_MAX_SWEEPS = 500
# Targets are considered conflicting if the residual is unchanged after this many sweeps.
_PATIENCE = 20
_TOLERANCE = 1e-9
_FACTOR_RANGE = 1e-30, 1e30


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to each level's token count raised to ``exponent``.

    An exponent of 1 preserves the corpus distribution and 0 makes it uniform. Every level,
    including null, gets a target. A level with too few tokens to meet its target is fully sampled,
    and the shortfall is redistributed across the other levels.

    To pool small levels with null instead, set ``levels`` to the number of levels to keep separate.
    The largest are kept, with ties broken by name in ascending order.
    """

    exponent: float = 0.7
    levels: int | None = None


@dataclass(frozen=True)
class Mixture:
    """Per-dimension tables holding the ``key``, ``target`` and fitted ``factor`` of each ``level``.

    The null level is also the fallback for unlisted levels. ``error`` is the maximum absolute
    difference between a level's expected and target share. It is close to zero unless the targets
    conflict or the corpus has too few tokens to meet them.
    """

    levels: Mapping[str, DataFrame]
    expected_tokens: float
    error: float

    @property
    def factors(self) -> dict[str, Shares]:
        """The sampling factor of every level, collected to the driver."""
        return self._collect("factor")

    @property
    def targets(self) -> dict[str, Shares]:
        """The target share of every level, collected to the driver."""
        return self._collect("target")

    def _collect(self, column: str) -> dict[str, Shares]:
        tables = self.levels.items()
        return {
            name: dict(table.select("level", column).collect())
            for name, table in tables
        }


def add_token_counts_and_topics(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add or replace ``n_tokens`` and ``topic``, for corpora that lack this metadata.

    Each word counts as one token. Words are hashed into ``topics`` buckets, and a text's topic is
    the bucket containing the most of its long words, with ties going to the lowest index. This is a
    rough proxy for a topic label: texts that frequently use the same terms tend to share a topic.
    Null and empty texts get 0 in both columns.
    """

    def compute_text_features(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        is_topical = words.ends - words.starts >= _TOPICAL_WORD_BYTES
        bins = words.rows * topics + (words.hashes(_TOPICAL_WORD_BYTES) % topics).view(
            np.int64
        )
        topic_counts = np.bincount(
            bins[is_topical], minlength=len(texts) * topics
        ).reshape(-1, topics)
        return to_struct_array(
            n_tokens=words.counts, topic=topic_counts.argmax(axis=1).astype(np.int32)
        )

    return with_struct_fields(
        docs, make_text_udf(compute_text_features, "n_tokens bigint, topic int")("text")
    )


def calibrate(
    docs: DataFrame,
    targets: Mapping[str, Shares | TemperedTarget],
    token_share: float = 0.5,
) -> Mixture:
    """Fit sampling factors by raking the ``n_tokens`` of ``docs`` to ``targets``, keyed by column.

    Levels are compared as strings, and shares need not sum to 1. The None level covers null and all
    unlisted levels, which are excluded if it is absent. The share of a level with no tokens is
    redistributed across the others. The mixture contains ``token_share`` of the corpus. Sampling is
    without replacement, so with explicit shares the scarcest level limits the mixture size;
    :class:`TemperedTarget` shares never limit it. Null and negative ``n_tokens`` count as 0.
    """
    columns = [f"dimension_{i}" for i in range(len(targets))]
    keys = [
        col(name).cast("string").alias(column) for name, column in zip(targets, columns)
    ]
    tokens = F.sum(greatest("n_tokens", lit(0))).alias("tokens")
    token_counts = settle(docs.groupBy(*keys).agg(tokens))
    pooled_keys = [
        _pool_levels(token_counts, *pair) for pair in zip(columns, targets.values())
    ]
    pooled_counts = token_counts.select(
        *map(Column.alias, pooled_keys, columns), "tokens"
    )
    hashed_keys = [xxhash64(column).alias(column) for column in columns]
    cells = settle(
        pooled_counts.groupBy(*hashed_keys).agg(
            F.sum("tokens").cast("double").alias("tokens")
        )
    )
    cell_count, total_tokens = cells.agg(count("*"), _sum_or_zero("tokens")).first()

    levels = [_levels(pooled_counts, *pair) for pair in zip(columns, targets.values())]
    is_tempered = [isinstance(target, TemperedTarget) for target in targets.values()]
    explicit_levels = [df for df, tempered in zip(levels, is_tempered) if not tempered]
    budget = min(
        [
            min(token_share, 1) * total_tokens,
            *map(_max_feasible_budget, explicit_levels),
        ]
    )
    levels = [
        _clip_targets(df, budget) if tempered else df
        for df, tempered in zip(levels, is_tempered)
    ]
    fit = _rake_in_memory if cell_count <= LOCAL_CELLS else _rake_in_spark
    levels = fit(cells, levels, budget)

    weighted_cells = settle(
        _with_kept_tokens(cells, [_build_factor_lookup(df) for df in levels])
    )
    expected_tokens = weighted_cells.agg(_sum_or_zero("kept")).first()[0]
    max_residual = zeroifnull(
        F.max(F.abs(col("kept") / (expected_tokens or 1) - col("target")))
    )
    error = max(
        _compute_marginals(weighted_cells, *pair).agg(max_residual).first()[0]
        for pair in zip(columns, levels)
    )
    return Mixture(dict(zip(targets, levels)), expected_tokens, error)


def sample_documents(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add or replace each row's sampling ``probability`` and ``selected`` flag.

    Sampling uses a hash of ``doc_id``, ``text`` and ``seed``, including nulls, so it is
    deterministic across retries and partitionings, and duplicate rows get the same result. Rows
    with no tokens are sampled like any other row with the same levels.
    """
    uniform_draw = shiftrightunsigned(
        xxhash64("doc_id", "text", lit(seed)), 11
    ) / float(1 << 53)
    factor_columns = [temp_column_name() for _ in mixture.levels]
    product = lit(1.0)
    for factor_column, (dimension, levels) in zip(
        factor_columns, mixture.levels.items()
    ):
        join_key = xxhash64(col(dimension).cast("string"))
        docs = join_lookup(
            docs, join_key, levels.withColumnRenamed("factor", "value"), factor_column
        )
        default_factor = (
            levels.filter("level IS NULL").agg(_sum_or_zero("factor")).first()[0]
        )
        product = product * coalesce(factor_column, lit(default_factor))
    weighted_docs = docs.withColumn("probability", least(product, lit(1.0))).drop(
        *factor_columns
    )
    return weighted_docs.withColumn("selected", uniform_draw < col("probability"))


def mix_corpus(docs: DataFrame, token_share: float = 0.5, seed: int = 0) -> DataFrame:
    """Sample ``docs`` to downweight large sources, languages and topics.

    Adds the columns from :func:`add_token_counts_and_topics` and :func:`sample_documents` to every
    row. Empty input produces empty output, and no rows are selected if the corpus has no tokens.
    """
    annotated_docs = add_token_counts_and_topics(docs)
    targets = dict.fromkeys(["source", "lang", "topic"], TemperedTarget())
    return sample_documents(
        annotated_docs, calibrate(annotated_docs, targets, token_share), seed
    )


def rake(
    table: np.ndarray, shares: Sequence[np.ndarray], budget: float
) -> list[np.ndarray]:
    """Fit per-axis factors whose products, capped at 1, scale ``table`` to marginal ``shares``."""
    for axis, axis_shares in enumerate(shares):
        budget = np.min(
            _margin(table, axis)[axis_shares > 0] / axis_shares[axis_shares > 0],
            initial=budget,
        )
    cell_indices = table.nonzero()
    return _rake_cells(cell_indices, table[cell_indices], shares, budget)


def _pool_levels(
    token_counts: DataFrame, column: str, target: Shares | TemperedTarget
) -> Column:
    """Return ``column`` with the levels that ``target`` pools together replaced by null."""
    if not isinstance(target, TemperedTarget):
        retained_levels = [str(level) for level in target if level is not None]
    elif target.levels is None:
        return col(column)
    else:
        level_counts = (
            token_counts.groupBy(column).agg(F.sum("tokens").alias("tokens")).dropna()
        )
        retained_levels = [
            row[0]
            for row in level_counts.orderBy(desc("tokens"), column).take(target.levels)
        ]
    return when(col(column).isin(retained_levels), col(column))


def _levels(
    pooled_counts: DataFrame, column: str, target: Shares | TemperedTarget
) -> DataFrame:
    """Return each ``level`` of a dimension with its ``key``, ``tokens`` and ``target`` share."""
    levels = pooled_counts.select(
        col(column).alias("level"), "tokens", lit(0.0).alias("weight")
    )
    if isinstance(target, TemperedTarget):
        weight = F.sum("tokens") ** target.exponent
    else:
        explicit_shares = {None: 0, **target}.items()
        rows = [
            (None if level is None else str(level), 0, float(share))
            for level, share in explicit_shares
        ]
        schema = "level string, tokens bigint, weight double"
        levels = levels.union(create_local_df(pooled_counts.sparkSession, rows, schema))
        weight = F.sum("weight")
    weight = when(F.sum("tokens") > 0, weight).otherwise(0.0).alias("weight")
    levels = settle(
        levels.groupBy("level").agg(F.sum("tokens").alias("tokens"), weight)
    )
    share = col("weight") / (levels.agg(_sum_or_zero("weight")).first()[0] or 1)
    return levels.select(
        xxhash64("level").alias("key"), "level", "tokens", share.alias("target")
    )


def _max_feasible_budget(levels: DataFrame) -> float:
    """Return the largest token budget at which every level can meet its target share."""
    return levels.agg(F.min(try_divide("tokens", "target"))).first()[0] or 0.0


def _clip_targets(levels: DataFrame, budget: float) -> DataFrame:
    """Cap each ``target`` at its level's available share and rescale the rest so all sum to 1."""
    if not budget:
        return levels
    max_share = col("tokens") / budget
    scale = 1.0
    prev_capped_count = 0
    while True:
        is_capped = max_share <= scale * col("target")
        sums = _sum_or_zero(when(is_capped, max_share)), _sum_or_zero(
            when(~is_capped, col("target"))
        )
        capped_count, capped_share, uncapped_share = levels.agg(
            count_if(is_capped), *sums
        ).first()
        if capped_count <= prev_capped_count or not uncapped_share:
            return levels.withColumn("target", least(max_share, scale * col("target")))
        scale = (1 - capped_share) / uncapped_share
        prev_capped_count = capped_count


def _rake_in_memory(
    cells: DataFrame, levels: list[DataFrame], budget: float
) -> list[DataFrame]:
    """Add each level's ``factor``, fitted on the driver. Collects only numbers, not level names."""

    def collect_as_numpy(df: DataFrame) -> list[np.ndarray]:
        return [column.to_numpy() for column in df.toArrow().columns]

    *cell_keys, tokens = collect_as_numpy(cells)
    level_keys, shares = zip(
        *(collect_as_numpy(df.select("key", "target")) for df in levels)
    )
    cell_indices = [
        KeyIndex(keys).find(lookup_keys)
        for keys, lookup_keys in zip(level_keys, cell_keys)
    ]
    factors = _rake_cells(cell_indices, tokens, shares, budget)
    factor_tables = (
        pa.table({"key": keys, "factor": factor})
        for keys, factor in zip(level_keys, factors)
    )
    factor_dfs = map(cells.sparkSession.createDataFrame, factor_tables)
    return [
        settle(df.join(factor_df, "key")) for df, factor_df in zip(levels, factor_dfs)
    ]


def _rake_cells(
    places: Sequence[np.ndarray],
    tokens: np.ndarray,
    shares: Sequence[np.ndarray],
    budget: float,
) -> list[np.ndarray]:
    factors = [(axis_shares > 0).astype(float) for axis_shares in shares]

    def update_factors(axis: int) -> float:
        probability = np.minimum(
            math.prod(axis_factors[idx] for axis_factors, idx in zip(factors, places)),
            1,
        )
        expected_tokens, uncapped_tokens = (
            np.bincount(places[axis], tokens * weights, len(shares[axis]))
            for weights in (probability, probability * (probability < 1))
        )
        residual = budget * shares[axis] - expected_tokens
        # Only cells with a sampling probability below 1 can make up for a shortfall.
        adjustable_tokens = np.where(residual > 0, uncapped_tokens, expected_tokens)
        is_active = adjustable_tokens > 0
        scaled = factors[axis][is_active] * (
            1 + residual[is_active] / adjustable_tokens[is_active]
        )
        factors[axis][is_active] = np.clip(scaled, *_FACTOR_RANGE)
        return np.abs(residual).sum()

    _iterate_until_converged(update_factors, range(len(shares)), budget)
    return factors


def _rake_in_spark(
    cells: DataFrame, levels: list[DataFrame], budget: float
) -> list[DataFrame]:
    """Run the :func:`_rake_cells` algorithm as joins and aggregations, for any number of cells."""
    levels = [
        df.withColumn("factor", (col("target") > 0).cast("double")) for df in levels
    ]
    factor_lookups = [_build_factor_lookup(df) for df in levels]
    residual = budget * col("target") - col("kept")
    adjustable_tokens = when(residual > 0, col("free")).otherwise(col("kept"))
    min_factor, max_factor = map(lit, _FACTOR_RANGE)
    scaled = least(
        greatest(col("factor") * (1 + residual / adjustable_tokens), min_factor),
        max_factor,
    )
    factor = when(adjustable_tokens > 0, scaled).otherwise(col("factor"))

    def update_factors(axis: int) -> float:
        marginals = _compute_marginals(
            _with_kept_tokens(cells, factor_lookups), cells.columns[axis], levels[axis]
        )
        updated = settle(marginals.withColumn("factor", factor))
        levels[axis], factor_lookups[axis] = updated.drop(
            "kept", "free"
        ), _build_factor_lookup(updated)
        return updated.agg(_sum_or_zero(F.abs(residual))).first()[0]

    _iterate_until_converged(update_factors, range(len(levels)), budget)
    return levels


def _iterate_until_converged(
    update_factors: Callable[[int], float], axes: Sequence[int], budget: float
) -> None:
    """Update each axis in turn until the total residual is within tolerance or stops changing."""
    residuals = [math.inf] * _PATIENCE
    for _ in range(_MAX_SWEEPS):
        residuals.append(sum(map(update_factors, axes)))
        if residuals[-1] <= _TOLERANCE * budget:
            return
        if abs(residuals[-1] - residuals[-1 - _PATIENCE]) <= _TOLERANCE * budget:
            break
    # The targets cannot all be met. Fit only the last axis, which still meets the token budget.
    if len(axes) > 1:
        _iterate_until_converged(update_factors, axes[-1:], budget)


def _build_factor_lookup(levels: DataFrame) -> LookupTable:
    return LookupTable(levels.select("key", "factor"), ["key"])


def _with_kept_tokens(
    cells: DataFrame, factor_lookups: Sequence[LookupTable]
) -> DataFrame:
    df = cells.withColumn("chance", lit(1.0))
    for column, lookup in zip(cells.columns, factor_lookups):
        df = lookup.attach(df.withColumn("key", col(column)), "inner")
        df = df.withColumn("chance", col("chance") * col("factor")).drop(
            "key", "factor"
        )
    return df.withColumn("kept", col("tokens") * least("chance", lit(1.0)))


def _compute_marginals(
    weighted_cells: DataFrame, column: str, levels: DataFrame
) -> DataFrame:
    """Add each level's expected tokens (``kept``) and the portion in uncapped cells (``free``)."""
    uncapped_tokens = _sum_or_zero(when(col("chance") < 1, col("kept"))).alias("free")
    sums = weighted_cells.groupBy(col(column).alias("key")).agg(
        _sum_or_zero("kept").alias("kept"), uncapped_tokens
    )
    return levels.join(sums, "key", "left").fillna(0.0, ["kept", "free"])


def _sum_or_zero(values: Column | str) -> Column:
    return coalesce(F.sum(values), lit(0.0))


def _margin(table: np.ndarray, axis: int) -> np.ndarray:
    return table.sum(
        axis=tuple(other_axis for other_axis in range(table.ndim) if other_axis != axis)
    )
