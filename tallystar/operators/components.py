"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import skew_aware_join
from tallystar.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a``-``b``, label each non-isolated ``node`` with a representative node as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration maps every node to the
    node with the lowest hash among itself and its neighbours, then drops self-loops. The graph shrinks by a
    constant factor on average, so even long chains converge in a few iterations. The neighbours of a
    high-degree node are only aggregated and joined, never collected into a list.
    """
    symmetric_edges = edges.filter("a <> b").selectExpr(
        "inline(array((a, b), (b AS a, a AS b)))"
    )
    remaining = materialize(symmetric_edges.distinct(), "edges")
    mappings = []
    while not remaining.isEmpty():
        mappings.append(_find_min_neighbours(remaining, seed=len(mappings)))
        relabelled = skew_aware_join(remaining, mappings[-1].toDF("a", "new_a"), ["a"])
        relabelled = skew_aware_join(
            relabelled, mappings[-1].toDF("b", "new_b"), ["b"], like=remaining
        )
        remaining = materialize(
            relabelled.selectExpr("new_a AS a", "new_b AS b")
            .filter("a <> b")
            .distinct(),
            "edges",
        )

    # Compose the mappings in reverse order, so that each join is only as large as that iteration's graph.
    components = remaining.toDF("node", "component").limit(0)
    for mapping in reversed(mappings):
        joined = skew_aware_join(
            mapping, components.toDF("target", "component"), ["target"]
        )
        components = joined.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    node, neighbour = (
        f"(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS node)"
        for endpoint in "ab"
    )
    return edges.groupBy(F.expr("a AS node")).agg(
        F.expr(f"min(least({node}, {neighbour})).node AS target")
    )
