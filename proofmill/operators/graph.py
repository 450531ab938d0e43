"""Connected components by iterative graph contraction.

See Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from functools import partial

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs
from proofmill.kernels.components import label_components
from proofmill.operators.distribution import skew_safe_join
from proofmill.scratch import materialize, materialize_with_metric

EDGES_PER_TASK = 1_000_000
"""Maximum number of edges a task labels in one batch (tens of megabytes)."""


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `vertex` of a two-column edge table with its `component`, identified by a representative vertex.

    Each task first contracts its local edges, which collapses dense subgraphs without a shuffle.
    Each later iteration merges every vertex into the neighbour with the smallest hash, removing a
    constant fraction of the vertices even on a long chain. Fully contracted components drop out,
    so the graph shrinks geometrically until the remaining edge count fits in one task. High-degree
    vertices need no special handling: their minimum is pre-aggregated and the join splits their edges.
    """
    local_labels = materialize(
        _label_local_components(edges.toDF("source", "target"), edges_per_task),
        "pieces",
    )
    merges = [
        local_labels.groupBy("vertex").agg(*exprs("min(component) AS merged_into"))
    ]
    component_edges = skew_safe_join(
        local_labels, merges[0], "vertex", "inner"
    ).selectExpr("component AS source", "merged_into AS target")
    edges, edge_count = materialize_with_metric(
        component_edges.filter("source != target").distinct(), "edges", "count(*)"
    )
    while edge_count > edges_per_task:
        merges.append(
            materialize(_find_min_neighbours(edges, seed=len(merges)), "merges")
        )
        edges, edge_count = materialize_with_metric(
            _contract_edges(edges, merges[-1]), "edges", "count(*)"
        )

    labels = _label_local_components(edges.coalesce(1), edges_per_task)
    for merge in reversed(merges):
        joined = skew_safe_join(
            merge,
            materialize(labels, "labels").toDF("merged_into", "component"),
            "merged_into",
        )
        labels = joined.selectExpr(
            "vertex", "coalesce(component, merged_into) AS component"
        )
    return labels


def _label_local_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    vertex_type = edges.schema["source"].dataType.simpleString()
    return edges.mapInArrow(
        partial(label_components, run_edges=edges_per_task),
        f"vertex {vertex_type}, component {vertex_type}",
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(vertex: str) -> str:
        return f"struct(xxhash64({seed}, {vertex}) AS rank, {vertex} AS vertex)"

    candidates = edges.selectExpr(
        "explode(array(source, target)) AS vertex",
        f"least({build_sort_key('source')}, {build_sort_key('target')}) AS offer",
    )
    return candidates.groupBy("vertex").agg(*exprs("min(offer).vertex AS merged_into"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = skew_safe_join(
            edges, merges.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
        )
    return (
        edges.filter("new_source != new_target")
        .selectExpr(
            "least(new_source, new_target) AS source",
            "greatest(new_source, new_target) AS target",
        )
        .distinct()
    )
