"""Connected components for graphs of any size, using iterative graph contraction on DataFrames."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.workspace import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each ``node`` connected by ``raw_edges`` (``a``, ``b``) and its ``component``, a representative node.

    Each iteration relabels every node with its lowest-hash neighbour and contracts nodes that share a label. On
    odd iterations a node may also select itself, which resolves the remaining pairs; even iterations collapse a
    star of any size in one step. The graph shrinks by a constant factor, so the iteration count is logarithmic
    even for chains.
    """
    edges = materialize(_normalize_edges(raw_edges), "edges")
    mappings = []
    for iteration in count():
        if edges.isEmpty():
            break
        mappings.append(
            materialize(_choose_representatives(edges, iteration), "contraction")
        )
        edges = materialize(
            _normalize_edges(
                map_to_components(
                    map_to_components(edges, "a", mappings[-1]), "b", mappings[-1]
                )
            ),
            "edges",
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = map_to_components(mapping, "component", components)
    return materialize(components, "components") if mappings else components


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    lookup = components.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("new_name", column))
        .select(df.columns)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter("a != b").distinct()


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    column_pairs = ["ab", "ba", "aa", "bb"] if iteration % 2 else ["ab", "ba"]
    directed_edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("option"))
        for src, dst in column_pairs
    ]
    representative = F.min_by("option", F.xxhash64("option", F.lit(iteration)))
    return (
        edges.select(F.inline(F.array(*directed_edges)))
        .groupBy("node")
        .agg(representative.alias("component"))
    )
