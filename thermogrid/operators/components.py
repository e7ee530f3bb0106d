"""Connected components of a graph given as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.sources.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges `(a, b)` to a `component`, identified by one of its nodes. Self-loops are ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node picks as its representative the first of itself and its neighbours in a
    pseudo-random order. This shrinks any graph by a constant factor, so even a long chain needs few iterations.
    """
    edges = checkpoint(_deduplicate_edges(edges))
    contractions = []
    while not edges.isEmpty():
        a, b = F.col("a"), F.col("b")
        min_endpoint = F.least(
            *[
                F.struct(F.xxhash64(node, F.lit(len(contractions))), node.alias("end"))
                for node in (a, b)
            ]
        )
        candidates = edges.select(
            F.explode(F.array(a, b)).alias("node"), min_endpoint.alias("first")
        )
        representatives = candidates.groupBy("node").agg(
            F.min("first")["end"].alias("component")
        )
        contractions.append(representatives)
        edges = checkpoint(
            _deduplicate_edges(
                relabel(relabel(edges, "a", representatives), "b", representatives)
            )
        )

    components = edges.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    for representatives in reversed(contractions):
        components = relabel(representatives, "component", components)
    return components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, leaving unmapped nodes unchanged."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("new_name", column))
        .select(*df.columns)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()
