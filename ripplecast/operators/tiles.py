"""Split author histories into bounded chunks for evaluating many candidate predictions.

A *tile* is a chunk of about ``tile_size`` distinct count triplets from one author. An author is
*narrow* if their triplets fit in one tile and *wide* otherwise. A *box* is a range of predictions
with one representative prediction.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    pmod,
    sort_array,
    xxhash64,
)

from ripplecast.functions.metric import Metric
from ripplecast.functions.outcomes import WeightedOutcomes
from ripplecast.schema import COUNTS, PREDICTIONS, per_target
from ripplecast.skew import LookupTable, task_count
from ripplecast.storage import checkpoint

BOX_LOW = per_target("{}_low")
BOX_HIGH = per_target("{}_high")
TRIPLET_SCHEMA = ", ".join(per_target("{}_pred bigint"))


@dataclass(frozen=True)
class AuthorTiles:
    """Each author's distinct triplets with their total ``weight`` and frequency (``copies``)."""

    triplets: DataFrame
    wide_authors: LookupTable
    metric: Metric
    tile_size: int

    @classmethod
    def of(cls, posts: DataFrame, metric: Metric, tile_size: int) -> "AuthorTiles":
        """Aggregate labeled posts into distinct triplets and identify the wide authors."""
        if not metric.absolute:
            raise ValueError(
                "Under signed deviations the best prediction is always 0, 0, 0"
            )
        triplets = checkpoint(
            posts.filter("uid IS NOT NULL")
            .withColumns(
                {count_col: col(count_col).cast("bigint") for count_col in COUNTS}
            )
            .groupBy("uid", *COUNTS)
            .agg(F.sum(metric.weight()).alias("weight"), count("*").alias("copies"))
        )
        author_sizes = triplets.groupBy("uid").agg(
            count("*").alias("candidates"),
            F.sum("weight").alias("total_weight"),
            expr(f"ceil(count(*) / {tile_size}) AS tiles"),
        )
        return cls(
            triplets, LookupTable(author_sizes.filter("tiles > 1")), metric, tile_size
        )

    def wide_triplets(self) -> DataFrame:
        """Return the wide authors' triplets, checkpointed for reuse across passes."""
        return checkpoint(self.wide_authors.attach(self.triplets, "left_semi"))

    def solve_narrow(
        self, solve: Callable[[np.ndarray], list[int]], stat_cols: Sequence[str]
    ) -> DataFrame:
        """Apply ``solve`` to each narrow author's sorted tile to get a triplet and ``stat_cols``."""
        output_cols = [*PREDICTIONS, *stat_cols]
        input_cols = [*COUNTS, "weight", "copies"]

        def solve_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = (
                    batch["tile"]
                    .flatten()
                    .flatten()
                    .to_numpy()
                    .reshape(-1, len(input_cols))
                )
                end_offsets = np.cumsum(batch["tile"].value_lengths().to_numpy())
                results = np.array(
                    [solve(tile) for tile in np.split(rows, end_offsets[:-1])], np.int64
                )
                yield pa.record_batch(
                    [batch["uid"], *map(pa.array, results.T)], ["uid", *output_cols]
                )

        schema = ", ".join(["uid string", *(f"{name} bigint" for name in output_cols)])
        return (
            self.wide_authors.attach(self.triplets, "left_anti")
            .repartition(task_count(self.triplets.sparkSession), "uid")
            .groupBy("uid")
            .agg(sort_array(collect_list(array(*input_cols))).alias("tile"))
            .mapInArrow(solve_batches, schema)
        )

    def weigh(self, actuals: DataFrame, boxes: DataFrame) -> DataFrame:
        """Compute each box representative's ``passed_weight`` and an upper ``bound`` for the box.

        Each cogroup pairs one tile of an author's triplets with one tile of that author's boxes.
        """
        metric = self.metric

        def score_tile_pair(actuals_tile: pa.Table, box_tile: pa.Table) -> pa.Table:
            outcomes = WeightedOutcomes(
                as_matrix(actuals_tile, COUNTS),
                actuals_tile["weight"].to_numpy(),
                metric,
            )
            passed_weights = upper_bounds = outcomes.passed_weight(
                as_matrix(box_tile, PREDICTIONS)
            )
            low = as_matrix(box_tile, BOX_LOW)
            high = as_matrix(box_tile, BOX_HIGH)
            if (low != high).any():
                upper_bounds = outcomes.passable_weight(low, high)
            keys = {name: box_tile[name] for name in ["uid", *PREDICTIONS]}
            return pa.table(
                {**keys, "passed_weight": passed_weights, "bound": upper_bounds}
            )

        def hash_to_tile(hash_cols: Sequence[str], tile_count_col: str) -> Column:
            return pmod(xxhash64(*hash_cols), tile_count_col)

        def explode_tile_ids(tile_count_col: str) -> Column:
            return expr(f"explode(sequence(0L, {tile_count_col} - 1))")

        tile_counts = LookupTable(
            boxes.groupBy("uid")
            .agg(expr(f"ceil(count(*) / {self.tile_size}) AS box_tiles"))
            .join(self.wide_authors.table.select("uid", "tiles"), "uid")
        )
        left = tile_counts.attach(actuals, "inner").withColumns(
            {
                "tile": hash_to_tile(COUNTS, "tiles"),
                "box_tile": explode_tile_ids("box_tiles"),
            }
        )
        right = tile_counts.attach(boxes, "inner").withColumns(
            {
                "tile": explode_tile_ids("tiles"),
                "box_tile": hash_to_tile(PREDICTIONS, "box_tiles"),
            }
        )
        num_partitions = task_count(boxes.sparkSession)
        keys = ["uid", "tile", "box_tile"]
        # Both sides share lineage, so re-alias the columns to avoid ambiguity in the cogroup.
        right = right.toDF(*right.columns)
        left, right = (
            side.repartition(num_partitions, *keys).groupBy(*keys)
            for side in (left, right)
        )
        schema = f"uid string, {TRIPLET_SCHEMA}, passed_weight bigint, bound bigint"
        return (
            left.cogroup(right)
            .applyInArrow(score_tile_pair, schema)
            .groupBy("uid", *PREDICTIONS)
            .agg(
                F.sum("passed_weight").alias("passed_weight"),
                F.sum("bound").alias("bound"),
            )
        )


def points_to_boxes(points: DataFrame) -> DataFrame:
    """Convert each prediction to a box whose lower and upper bounds equal the prediction."""
    column_pairs = zip(BOX_LOW + BOX_HIGH, 2 * PREDICTIONS)
    return points.withColumns(
        {bound_col: col(pred_col) for bound_col, pred_col in column_pairs}
    )


def as_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack the given Arrow columns into a 2D NumPy array."""
    return np.column_stack([table[name].to_numpy() for name in columns])
