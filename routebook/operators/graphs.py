"""Graph algorithms over many independent networks of very different sizes.

Most networks cover a single city and are processed in parallel, each in one task after one
shuffle. A network's size is always checked before it is assigned to a task. Oversized networks,
such as nationwide feeds, are processed with iterative distributed joins.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.operators.skew import has_hot_key, lookup
from routebook.workspace import ScratchFolder, materialize, scratch


def encode_nodes(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Dictionary-encode ``columns``, returning the distinct values and each column's indices."""
    nodes = pc.unique(
        pa.chunked_array([chunk for column in columns for chunk in column.chunks])
    )
    return nodes, [pc.index_in(column, nodes).to_numpy() for column in columns]


def apply_per_network(
    edges: DataFrame,
    scope: Sequence[str],
    func: Callable[[pa.Table], Mapping],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the edges of each network. It must return the columns of ``schema``.

    The caller must ensure that every network fits in a single task. If ``scope`` is empty, all
    edges are treated as one network.
    """
    if not scope:
        return (
            edges.coalesce(1)
            .groupBy()
            .applyInArrow(lambda table: pa.table(func(table)), schema)
        )

    def process_group(key, table):
        result = pa.table(func(table))
        for name, value in zip(scope, key):
            result = result.append_column(name, pa.repeat(value, result.num_rows))
        return result

    scope_schema = edges.select(*scope).schema.toNullable().toDDL()
    return edges.groupBy(*scope).applyInArrow(
        process_group, f"{scope_schema}, {schema}"
    )


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label every ``node`` of the undirected edges ``a``-``b`` with its connected ``component``.

    While any network is too large for a task, each node is contracted into its lowest-hash
    neighbour. This shrinks even a long path by a constant factor per iteration (Bögeholz et al.,
    ICDE 2020). The label is an arbitrary node of the component.
    """
    with scratch(edges.sparkSession) as scratch_dir:
        edges = scratch_dir.save(edges.select(*scope, "a", "b"))
        leader_maps = []
        while has_hot_key(edges, scope):
            leader_maps.append(
                scratch_dir.save(_select_leaders(edges, scope, seed=len(leader_maps)))
            )
            edges = scratch_dir.save(_contract_edges(edges, leader_maps[-1], scope))
        dtype = edges.schema["a"].dataType.simpleString()
        labels = apply_per_network(
            edges, scope, _label_components_local, f"node {dtype}, component {dtype}"
        )
        for leaders in reversed(leader_maps):
            labels = scratch_dir.save(
                lookup(
                    leaders,
                    labels.withColumnRenamed("node", "leader"),
                    [*scope, "leader"],
                    "left",
                ).select(
                    *scope,
                    "node",
                    *aliased_columns(component="coalesce(component, leader)"),
                )
            )
        return materialize(labels)


def attach_components(
    df: DataFrame, node_col: str, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``. An isolated node is its own component."""
    labels = (
        connected_components(edges, scope)
        .withColumnRenamed("node", node_col)
        .hint("merge")
    )
    return lookup(df, labels, [*scope, node_col], "left").select(
        *df.columns, *aliased_columns(component=f"coalesce(component, {node_col})")
    )


def _select_leaders(edges: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    priority = (
        f"least(struct(xxhash64({seed}, a) h, a n), struct(xxhash64({seed}, b) h, b n))"
    )
    return (
        edges.select(
            *scope, *aliased_columns(node="explode(array(a, b))", priority=priority)
        )
        .groupBy(*scope, "node")
        .agg(*aliased_columns(leader="min(priority).n"))
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, scope: Sequence[str]
) -> DataFrame:
    for endpoint in "ab":
        endpoint_leaders = leaders.selectExpr(
            *scope, f"node AS {endpoint}", f"leader AS leader_{endpoint}"
        )
        edges = lookup(edges, endpoint_leaders, [*scope, endpoint])
    return (
        edges.filter("leader_a != leader_b")
        .select(
            *scope,
            *aliased_columns(
                a="least(leader_a, leader_b)", b="greatest(leader_a, leader_b)"
            ),
        )
        .distinct()
    )


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index reachable from each node via the undirected edges ``a``-``b``."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _label_components_local(edges: pa.Table) -> dict:
    nodes, (a, b) = encode_nodes(edges["a"], edges["b"])
    return {
        "node": nodes,
        "component": nodes.take(min_reachable_nodes(a, b, len(nodes))),
    }


def shortest_path_costs(
    sources: DataFrame,
    node_key: Sequence[str],
    expand: Callable[[DataFrame], DataFrame],
    scratch_dir: ScratchFolder,
) -> DataFrame:
    """Return the minimum ``cost`` of every node reachable from ``sources``.

    ``expand`` takes nodes with their costs and returns candidate costs for their neighbours. Each
    iteration expands only the frontier, the nodes whose cost just improved, until it is empty.
    """
    best_costs = frontier = scratch_dir.save(sources.select(*node_key, "cost"))
    while not frontier.isEmpty():
        best_costs = scratch_dir.save(
            best_costs.selectExpr(*node_key, "cost", "cost AS known")
            .unionByName(
                expand(frontier).select(*node_key, "cost"), allowMissingColumns=True
            )
            .groupBy(*node_key)
            .agg(*aliased_columns(cost="min(cost)", known="min(known)"))
        )
        frontier = best_costs.filter("NOT cost <=> known").drop("known")
    return best_costs.drop("known")
