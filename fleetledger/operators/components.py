"""Connected components by randomised contraction.

Each iteration merges every node into a neighbour and shrinks the graph by a constant factor on average,
so a chain of any length takes a logarithmic number of iterations and the total work is linear
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import aggregate_by
from fleetledger.operators.skew import salted_join
from fleetledger.sources.scratch import materialize, materialize_as_table

# Each iteration triples the number of digits in Spark's size estimate; writing the edges to a table resets it.
_ITERATIONS_PER_TABLE = 4


def find_components_by_link(memberships: DataFrame) -> DataFrame:
    """Group nodes that are connected by shared links, directly or transitively.

    `memberships` must have non-null `node` and `link` columns and is read several times. The result has
    one row for each node that shares a link with another: `node` and `component`, an arbitrary
    representative node. Each link is expanded into a star graph rather than all pairs of its nodes.
    """
    hubs = (
        aggregate_by(memberships, ["link"], hub="min(node)", rim="max(node)")
        .filter("hub <> rim")
        .drop("rim")
    )
    return connected_components(salted_join(memberships, hubs, ["link"]), "hub", "node")


def connected_components(
    pairs: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each `node` with an edge to another node to `component`, an arbitrary representative of its component."""
    edges = _distinct_edges(pairs, src_column, dst_column)
    merge_history = []
    while not merge_history or edges.count():
        merge_history.append(_select_merge_targets(edges, len(merge_history)))
        edges = _contract_edges(edges, merge_history[-1])
        if len(merge_history) % _ITERATIONS_PER_TABLE == 0:
            edges = materialize_as_table(edges)

    components = merge_history.pop().withColumnRenamed("target", "component")
    for merge_targets in reversed(merge_history):
        target_components = components.withColumnRenamed("node", "target")
        resolved = salted_join(merge_targets, target_components, ["target"], "left")
        components = resolved.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return components


def _distinct_edges(pairs: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    edges = pairs.filter(f"{src_column} <> {dst_column}").selectExpr(
        f"least({src_column}, {dst_column}) AS a",
        f"greatest({src_column}, {dst_column}) AS b",
    )
    return materialize(edges.distinct())


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a merge `target`: the minimum of itself and its neighbours.

    The first iteration uses the nodes' natural order, which collapses every simple star. Later iterations
    use a pseudorandom order, because a chain of ascending nodes would lose only one node per iteration.
    """
    priority = f"xxhash64(neighbour, {iteration})" if iteration else "0"
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    return materialize(
        aggregate_by(
            neighbours, ["node"], target=f"min(struct({priority}, neighbour)).neighbour"
        )
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    relabelled = salted_join(
        edges, merge_targets.selectExpr("node AS a", "target AS new_a"), ["a"]
    )
    relabelled = salted_join(
        relabelled,
        merge_targets.selectExpr("node AS b", "target AS new_b"),
        ["b"],
        like=edges,
    )
    return _distinct_edges(relabelled, "new_a", "new_b")
