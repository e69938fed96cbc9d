"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each node picks the minimum of itself and its neighbours as its representative, and the graph is
contracted until no edges remain. Iterations alternate between ordering nodes by value and by hash.
By value, a star centred on its minimum node contracts in one step. By hash, any graph shrinks by a
constant factor on average, so even a long chain takes a logarithmic number of steps. Only min
aggregations and many-to-one joins are used, so adjacency lists are never collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from bouncebook.operators.joins import lookup
from bouncebook.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component``, given a two-column edge list.

    A component's ID is its minimum node. Self-loops and edges with a null endpoint are ignored.
    """
    graph = _simplify_edges(edges.toDF("node", "other"))
    contractions = []
    while not graph.isEmpty():
        contractions.append(_choose_representatives(graph, step=len(contractions)))
        graph = _contract(graph, contractions[-1])
    if not contractions:
        return graph.toDF("node", "component")

    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.toDF("representative", "final")
        labels = contraction.join(final_labels, "representative", "left").select(
            "node", coalesce("final", "representative").alias("representative")
        )
    labels = materialize(labels)
    component_ids = labels.groupBy("representative").agg(
        F.min("node").alias("component")
    )
    return lookup(labels, component_ids, ["representative"]).select("node", "component")


def _simplify_edges(graph: DataFrame) -> DataFrame:
    """Deduplicate edges and drop self-loops, materialising the result to truncate lineage."""
    canonical_edges = graph.filter("node <> other").select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return materialize(canonical_edges.distinct())


def _choose_representatives(graph: DataFrame, step: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        rank = xxhash64(lit(step), endpoint) if step % 2 else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("id"))

    endpoint_keys = sort_key("node"), sort_key("other")
    candidates = graph.select(
        least(*endpoint_keys).alias("offer"), explode(array("node", "other"))
    )
    return materialize(
        candidates.toDF("offer", "node")
        .groupBy("node")
        .agg(F.min("offer")["id"].alias("representative"))
    )


def _contract(graph: DataFrame, representatives: DataFrame) -> DataFrame:
    relabelled = (
        graph.join(representatives, "node")
        .join(representatives.toDF("other", "other_representative"), "other")
        .select("representative", "other_representative")
    )
    return _simplify_edges(relabelled.toDF("node", "other"))
