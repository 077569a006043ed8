"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.operators.joins import join_per_key
from primaledger.storage import staged


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    endpoints = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return staged(edges.filter("a != b").select(*endpoints).distinct())


def rank(node_col: str, iteration: int) -> Column:
    """Return the hash used to choose representatives in an iteration. It is collision-free for long node ids."""
    return F.xxhash64(F.lit(iteration), node_col)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hashing of itself and its neighbours, so task retries are deterministic."""
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    return staged(
        candidates.groupBy("node").agg(
            F.min_by("choice", rank("choice", seed)).alias("component")
        )
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_per_key(
            edges, leaders.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    return _to_simple_graph(edges.selectExpr("new_a AS a", "new_b AS b"))


def connected_components(
    edges: DataFrame, rewrite_edges: Callable[[DataFrame, int], DataFrame] | None = None
) -> DataFrame:
    """Label each ``node`` that has an edge ``(a, b)`` to another node with a representative of its ``component``.

    Each iteration merges nodes into a neighbour and shrinks the graph by a constant factor, so even a long chain
    converges in a logarithmic number of iterations. Adjacency lists are never collected, whatever a node's degree.
    ``rewrite_edges`` receives each iteration's edges and index, and must preserve connectivity. It speeds up
    convergence if the edges it returns point directly to nodes of low ``rank``.

    Iterations are staged rather than checkpointed. A checkpoint retains its plan's size estimate, which every join
    multiplies, so the estimate's digit count would triple per iteration until the driver ran out of time or memory.
    """
    edges = _to_simple_graph(edges)
    mappings = []
    while not edges.isEmpty():
        if rewrite_edges:
            edges = rewrite_edges(edges, len(mappings))
        mappings.append(_choose_representatives(edges, seed=len(mappings)))
        edges = _contract(edges, mappings[-1])

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for representatives in reversed(mappings):
        resolved = join_per_key(
            representatives, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels
