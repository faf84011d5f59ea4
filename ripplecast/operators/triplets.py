"""Optimize the metric directly by finding the triplet with the highest passed weight per author.

Posts are first aggregated into each author's distinct triplets and their weights. Nearly all authors
then fit in one *tile* of ``tile_size`` triplets and are solved in a single row. The few remaining
*wide* authors are split into tiles and searched over multiple Spark passes, with the same result.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, struct

from ripplecast.functions.counts import double_literal
from ripplecast.functions.metric import DEFAULT_METRIC, Metric
from ripplecast.functions.outcomes import WeightedOutcomes, hill_climb, floored_medians
from ripplecast.operators import histograms as H
from ripplecast.operators.tiles import (
    BOX_HIGH,
    BOX_LOW,
    TRIPLET_SCHEMA,
    AuthorTiles,
    points_to_boxes,
    as_matrix,
)
from ripplecast.schema import COUNTS, PREDICTIONS, per_target
from ripplecast.skew import LookupTable
from ripplecast.storage import checkpoint, stage

TILE_SIZE = 16_384
# Search radius per pass for a wide author, in moves. Covers up to 6,017 triplets.
CLIMB_RADIUS = 16


def best_observed_triplets(
    posts: DataFrame, metric: Metric = DEFAULT_METRIC, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find each author's best observed triplet by passed weight; ties go to the smallest triplet."""

    def solve(tile: np.ndarray) -> list[int]:
        triplets, weights = tile[:, :3], tile[:, 3]
        passed_weights = WeightedOutcomes(triplets, weights, metric).passed_weight(
            triplets
        )
        return [
            *triplets[passed_weights.argmax()],
            len(tile),
            passed_weights.max(),
            weights.sum(),
        ]

    author_tiles = AuthorTiles.of(posts, metric, tile_size)
    stat_cols = ["candidates", "passed_weight", "total_weight"]
    results = author_tiles.solve_narrow(solve, stat_cols)
    if author_tiles.wide_authors.row_count:
        wide_results = _branch_and_bound(author_tiles).join(
            author_tiles.wide_authors.table, "uid"
        )
        results = results.unionByName(wide_results.select(*results.columns))
    return results.withColumns({name: col(name).cast("int") for name in PREDICTIONS})


def climb_triplets(
    posts: DataFrame,
    metric: Metric = DEFAULT_METRIC,
    tile_size: int = TILE_SIZE,
    radius: int = CLIMB_RADIUS,
) -> DataFrame:
    """Run steepest-ascent hill climbing for each author, starting from the floored medians.

    Each move changes one count by 1. The search stops when no neighbour has a strictly higher
    passed weight; ties go to the smallest triplet.
    """

    def solve(tile: np.ndarray) -> list[int]:
        triplets = tile[:, :3]
        weights = tile[:, 3]
        frequencies = tile[:, 4]
        objective = WeightedOutcomes(triplets, weights, metric).passed_weight
        best_triplet, *search_stats = hill_climb(
            floored_medians(triplets, frequencies), objective
        )
        return [*best_triplet, *search_stats, weights.sum()]

    author_tiles = AuthorTiles.of(posts, metric, tile_size)
    stat_cols = ["moves", "start_weight", "passed_weight", "total_weight"]
    results = author_tiles.solve_narrow(solve, stat_cols)
    if author_tiles.wide_authors.row_count:
        wide_results = _hill_climb_in_passes(author_tiles, radius).join(
            author_tiles.wide_authors.table, "uid"
        )
        results = results.unionByName(wide_results.select(*results.columns))
    return results.withColumns(
        {name: col(name).cast("int") for name in [*PREDICTIONS, "moves"]}
    )


def _branch_and_bound(author_tiles: AuthorTiles) -> DataFrame:
    """Find each wide author's best observed triplet without an all-pairs comparison.

    Candidates are grouped into boxes on a logarithmic grid, each represented by its smallest
    triplet. Boxes whose upper bound cannot beat the best representative are pruned. The cell width
    is halved on each iteration until few enough candidates remain to evaluate exhaustively.
    """
    actuals = author_tiles.wide_triplets()
    candidates = actuals.select("uid", *COUNTS).toDF("uid", *PREDICTIONS)
    cell_cols, cell_width = per_target("{}_cell"), 0.25
    offset = double_literal(author_tiles.metric.offset)
    while (
        not candidates.groupBy("uid")
        .count()
        .filter(col("count") > 2 * author_tiles.tile_size)
        .isEmpty()
    ):
        cell_exprs = {
            name: expr(
                f"floor(ln({pred_col} + {offset}) / {double_literal(cell_width)})"
            )
            for name, pred_col in zip(cell_cols, PREDICTIONS)
        }
        min_triplet = F.min(struct(*PREDICTIONS))
        boxes = (
            candidates.withColumns(cell_exprs)
            .groupBy("uid", *cell_cols)
            .agg(
                *[min_triplet[name].alias(name) for name in PREDICTIONS],
                *[
                    F.min(pred_col).alias(name)
                    for pred_col, name in zip(PREDICTIONS, BOX_LOW)
                ],
                *[
                    F.max(pred_col).alias(name)
                    for pred_col, name in zip(PREDICTIONS, BOX_HIGH)
                ],
            )
        )
        scored_boxes = checkpoint(author_tiles.weigh(actuals, boxes.drop(*cell_cols)))
        boxes_with_best = LookupTable(_select_best_triplets(scored_boxes)).attach(
            scored_boxes
        )
        viable_boxes = boxes_with_best.filter(
            _triplet_sort_key("bound") <= col("leader")
        )
        remaining = candidates.withColumns(cell_exprs).join(
            viable_boxes.withColumns(cell_exprs), ["uid", *cell_cols], "left_semi"
        )
        candidates, cell_width = stage(remaining.drop(*cell_cols)), cell_width / 2
    best_triplets = _select_best_triplets(
        author_tiles.weigh(actuals, points_to_boxes(candidates))
    ).select("uid", "leader.*")
    return best_triplets.withColumn("passed_weight", -col("minus_weight"))


def _hill_climb_in_passes(author_tiles: AuthorTiles, radius: int) -> DataFrame:
    """Run hill climbing for wide authors over multiple Spark passes.

    Each pass scores all triplets within ``radius`` moves, then climbs using those scores.
    """

    def climb_neighbourhood(neighbours: pa.Table) -> pa.Table:
        state = neighbours.slice(0, 1).to_pylist()[0]
        triplets = map(tuple, as_matrix(neighbours, PREDICTIONS))
        weight_by_triplet = dict(zip(triplets, neighbours["passed_weight"].to_numpy()))
        best_triplet, moves, start_weight, end_weight = hill_climb(
            np.array(state["origin"]),
            lambda points: np.array(
                [weight_by_triplet[tuple(point)] for point in points]
            ),
            radius,
        )
        next_state = {"uid": state["uid"], **dict(zip(PREDICTIONS, best_triplet))}
        next_state["moves"] = state["moves"] + moves
        next_state["start_weight"] = (
            state["start_weight"] if state["moves"] else start_weight
        )
        return pa.Table.from_pylist(
            [{**next_state, "passed_weight": end_weight, "goes_on": moves == radius}]
        )

    schema = (
        f"uid string, {TRIPLET_SCHEMA}, moves bigint, start_weight bigint, passed_weight bigint, "
        "goes_on boolean"
    )
    actuals = author_tiles.wide_triplets()
    median_aggs = [
        floor(H.median(count_col)).alias(name)
        for count_col, name in zip(COUNTS, PREDICTIONS)
    ]
    active_states = checkpoint(
        H.ranked_histogram(actuals, ["uid"], COUNTS, "copies")
        .groupBy("uid")
        .agg(*median_aggs, expr("0L AS moves"), expr("0L AS start_weight"))
    )
    converged_states = []
    while not active_states.isEmpty():
        origins = active_states.withColumn("origin", array(*PREDICTIONS))
        neighbours = origins
        for axis, name in enumerate(PREDICTIONS):
            bounds_sql = (
                f"greatest(origin[{axis}] - {radius}, 0), origin[{axis}] + {radius}"
            )
            neighbours = neighbours.withColumn(
                name, expr(f"explode(sequence({bounds_sql}))")
            )
        distance_sql = " + ".join(
            f"abs({name} - origin[{i}])" for i, name in enumerate(PREDICTIONS)
        )
        neighbours = neighbours.filter(f"{distance_sql} <= {radius}").select(
            "uid", *PREDICTIONS
        )
        updated_states = stage(
            author_tiles.weigh(actuals, points_to_boxes(neighbours))
            .join(origins.select("uid", "origin", "moves", "start_weight"), "uid")
            .groupBy("uid")
            .applyInArrow(climb_neighbourhood, schema)
        )
        converged_states.append(updated_states.filter("NOT goes_on"))
        active_states = updated_states.filter("goes_on")
    return reduce(DataFrame.unionByName, converged_states)


def _triplet_sort_key(weight_col: str) -> Column:
    """Build a sort key that orders by weight descending, then by triplet ascending."""
    return struct((-col(weight_col)).alias("minus_weight"), *PREDICTIONS)


def _select_best_triplets(scored_triplets: DataFrame) -> DataFrame:
    return scored_triplets.groupBy("uid").agg(
        F.min(_triplet_sort_key("passed_weight")).alias("leader")
    )
