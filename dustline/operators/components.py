"""Connected components by randomized contraction.

Each iteration maps every node to the member of its neighborhood with the lowest hash and relabels
the edges. The graph shrinks by a constant factor, so even a long chain takes a logarithmic number
of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from dustline.operators.joins import disable_broadcast
from dustline.session import checkpoint_dataframe, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the undirected edges (``a``, ``b``) with a representative node of its component.

    Returns ``node`` and ``component``. Nodes linked only to themselves or to null are excluded.
    """
    # Use scratch tables because checkpoints preserve Spark's size estimates, which are cubed in every iteration.
    with scratch_tables(edges.sparkSession) as materialize:
        edges = materialize(_normalize_edges(edges))
        mappings = []
        while not edges.isEmpty():
            mapping = materialize(
                _compute_contraction_labels(edges, seed=len(mappings))
            )
            mappings.append(mapping)
            edges = materialize(
                _normalize_edges(
                    _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
                )
            )
        labels = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            labels = _relabel_nodes(mapping, "component", labels)
        return checkpoint_dataframe(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS target)"
        for endpoint in "ab"
    ]
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(ranked)}) AS offer"
    )
    return candidates.groupBy("node").agg(expr("min(offer).target AS component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labels = disable_broadcast(
        labels.selectExpr(f"node AS {column}", "component AS _label")
    )
    joined = df.join(labels, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
