"""PageRank of stops, with edges weighted by the number of scheduled trip legs.

Dangling nodes (stops with no outgoing edges) distribute their score uniformly, just like the random
jump. That only rescales the solution, so it is enough to propagate scores along the edges from a
base score of 1 per stop, then normalise by the feed's total at the end.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.operators.calls import trip_calls
from routebook.operators.graphs import encode_nodes, apply_per_network
from routebook.operators.skew import lookup, split_by_group_size
from routebook.schemas import FEED_KEY, STOP_KEY
from routebook.workspace import ScratchFolder, materialize, scratch

DAMPING_FACTOR = 0.85

# Iteration stops once no stop's score changes by more than this fraction between checks.
TOLERANCE = 1e-10

_STEPS_PER_CHECK = 8
_SCORES_SCHEMA = "stop_id string, in_weight bigint, out_weight bigint, score double"


def stop_importance(stop_times: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return each linked stop's weighted in/out degree and PageRank ``score``, summing to 1 per feed."""
    links = (
        trip_calls(stop_times)
        .legs()
        .rows.filter("from_stop_id != to_stop_id")
        .groupBy("feed_id", "from_stop_id", "to_stop_id")
        .agg(*aliased_columns(weight="count(*)"))
    )
    with scratch(stop_times.sparkSession) as scratch_dir:
        small_df, large_df = split_by_group_size(
            scratch_dir.save(links), FEED_KEY, scratch_dir
        )
        scores = apply_per_network(
            small_df,
            FEED_KEY,
            partial(_pagerank_local, tolerance=tolerance),
            _SCORES_SCHEMA,
        )
        if large_df is not None:
            scores = scores.unionByName(
                _pagerank_distributed(large_df, tolerance, scratch_dir)
            )
        return materialize(scores)


def _pagerank_local(links: pa.Table, tolerance: float) -> dict:
    stops, (src, dst) = encode_nodes(links["from_stop_id"], links["to_stop_id"])
    weight = links["weight"].to_numpy()
    in_weight, out_weight = (
        np.bincount(nodes, weight, len(stops)) for nodes in (dst, src)
    )
    transition_weight = DAMPING_FACTOR * weight / out_weight[src]
    prev_ranks = 0
    ranks = np.full(len(stops), 1 / (1 - DAMPING_FACTOR))
    while (abs(ranks - prev_ranks) > tolerance * ranks).any():
        prev_ranks = ranks
        for _ in range(_STEPS_PER_CHECK):
            ranks = 1 + np.bincount(dst, ranks[src] * transition_weight, len(stops))
    return {
        "stop_id": stops,
        "in_weight": in_weight.astype(np.int64),
        "out_weight": out_weight.astype(np.int64),
        "score": ranks / ranks.sum(),
    }


def _pagerank_distributed(
    links: DataFrame, tolerance: float, scratch_dir: ScratchFolder
) -> DataFrame:
    endpoints_expr = "stack(2, from_stop_id, 0L, weight, to_stop_id, weight, 0L) AS (stop_id, ins, outs)"
    stops = scratch_dir.save(
        links.selectExpr("feed_id", endpoints_expr)
        .groupBy(*STOP_KEY)
        .agg(*aliased_columns(in_weight="sum(ins)", out_weight="sum(outs)"))
    )
    # Zero-weight self-loops keep stops with no incoming edges from dropping out of the result.
    transitions = scratch_dir.save(
        lookup(links.withColumnRenamed("from_stop_id", "stop_id"), stops, STOP_KEY)
        .select(
            *STOP_KEY,
            "to_stop_id",
            *aliased_columns(share=f"{DAMPING_FACTOR}D * weight / out_weight"),
        )
        .union(
            stops.filter("in_weight = 0").selectExpr(
                *STOP_KEY, "stop_id AS to_stop_id", "0D"
            )
        )
    )
    ranks = unconverged = stops.selectExpr(
        *STOP_KEY, f"{1 / (1 - DAMPING_FACTOR)}D AS total"
    )
    while not unconverged.isEmpty():
        prev_ranks = ranks.withColumnRenamed("total", "earlier").hint("shuffle_hash")
        for _ in range(_STEPS_PER_CHECK):
            ranks = _propagate_scores(transitions, ranks)
        ranks = scratch_dir.save(ranks)
        unconverged = ranks.join(prev_ranks, STOP_KEY).filter(
            f"abs(total - earlier) > {tolerance}D * total"
        )
    feed_totals = ranks.groupBy(*FEED_KEY).agg(
        *aliased_columns(feed_total="sum(total)")
    )
    scores = lookup(ranks, feed_totals, FEED_KEY).select(
        *STOP_KEY, *aliased_columns(score="total / feed_total")
    )
    return stops.join(scores, STOP_KEY)


def _propagate_scores(transitions: DataFrame, ranks: DataFrame) -> DataFrame:
    """Run one PageRank iteration.

    Uses a shuffle hash join because ``ranks`` is already partitioned by stop, and a broadcast
    would send it through the driver on every iteration.
    """
    return (
        transitions.join(ranks.hint("shuffle_hash"), STOP_KEY)
        .groupBy("feed_id", *aliased_columns(stop_id="to_stop_id"))
        .agg(*aliased_columns(total="1 + sum(share * total)"))
    )
