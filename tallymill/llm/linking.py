"""Cluster candidate buckets into near-duplicate components without enumerating all pairs in a bucket.

Documents are sets of 64-bit items, and two are linked if their Jaccard similarity meets a threshold.

1. Identical sets are deduplicated into one node, so exact copies add no comparisons.
2. Each bucket member is compared only with the bucket's hub. This star graph is linear in the bucket size.
3. A star misses links between members that are both dissimilar to the hub. If a bucket still spans multiple
   components, members that share too few items with other components are pruned, and the rest are compared
   in tiles of bounded size.

No link between two members of a bucket is lost. Joins that may be skewed have their small side materialized,
so Spark can broadcast it based on its actual size, or else split the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.components import connected_components, map_to_components
from tallymill.llm.tables import select_keyed_rows
from tallymill.operators.broadcasting import split_by_key_bitmap
from tallymill.session import get_shuffle_partitions, temporary_settings
from tallymill.workspace import materialize, materialize_and_clean_up

# Approximate maximum number of items on one side of a tile. Each set adds a fixed overhead of _SET_WEIGHT,
# which also bounds the number of sets.
TILE_ITEMS = 500_000
_MIN_TILE_ITEMS = 20_000
_SET_WEIGHT = 500

# Whole-stage codegen does not speed up an array intersection fused with a join, and compiling it costs over
# 100 MB of off-heap memory per executor JVM.
_NO_CODEGEN_SETTINGS = {"spark.sql.codegen.wholeStage": "false"}

SetLoader = Callable[[DataFrame], DataFrame]
TileLinker = Callable[[DataFrame, Fraction], DataFrame]


def as_threshold(similarity: float) -> Fraction:
    """Convert a similarity to the exact fraction given by its decimal representation."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, not {similarity}"
        )
    return Fraction(similarity).limit_denominator(1_000_000)


def meets_threshold(overlap, size, other_size, threshold: Fraction):
    """Check the Jaccard threshold using integer arithmetic. Accepts Spark columns or NumPy arrays."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= (size + other_size) * threshold.numerator
    )


def are_similar(left: Column, right: Column, threshold: Fraction) -> Column:
    """Check whether two sets meet the threshold, skipping the intersection if their sizes rule out a match."""
    sizes = [F.size(items).cast("long") for items in (left, right)]
    overlap = F.size(F.array_intersect(left, right)).cast("long")
    return meets_threshold(F.least(*sizes), *sizes, threshold) & meets_threshold(
        overlap, *sizes, threshold
    )


def link_sets(
    sketches: DataFrame,
    load_sets: SetLoader,
    link_tiles: TileLinker,
    threshold: Fraction,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return ``key``, ``size``, ``component_id`` (the component's minimum ``doc_id``) and ``kept`` for each sketch.

    A sketch contains a row's ``key``, the ``size`` and ``digest`` of its set, and its ``buckets``.
    ``load_sets`` replaces a DataFrame's column of distinct keys with the ``items`` of their sets. ``link_tiles`` takes
    rows of ``tile``, ``component``, ``items`` and ``probe``, compares each probe with the other rows in its tile,
    and returns edges (``a``, ``b``) between components. Empty sets and rows with a null id are never linked.
    """
    return materialize_and_clean_up(
        sketches.sparkSession,
        partial(_classes, sketches, load_sets, link_tiles, threshold, tile_items),
        "classes",
    )


def rows_of_nodes(frame: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each node to one row of ``frame`` and drop ``key``. Most unmatched rows are filtered before the shuffle."""
    candidates, _ = split_by_key_bitmap(frame, nodes, ["key"])
    return candidates.dropDuplicates(["key"]).join(nodes, "key").drop("key")


def keep_representatives(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`link_sets` marks as kept, deduplicated by id and text."""
    duplicate_keys = materialize(
        components.groupBy("key", "kept").count().filter("NOT kept OR count > 1"),
        "surplus",
    )
    candidates, unaffected = split_by_key_bitmap(
        select_keyed_rows(docs), duplicate_keys, ["key"]
    )
    deduplicated = candidates.dropDuplicates(["key"]).join(
        duplicate_keys.filter("NOT kept"), "key", "left_anti"
    )
    return unaffected.unionByName(deduplicated).select("row.*")


def _classes(
    sketches: DataFrame,
    load_sets: SetLoader,
    link_tiles: TileLinker,
    threshold: Fraction,
    tile_items: int,
) -> DataFrame:
    rows = materialize(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )
    is_linkable = (F.col("size") > 0) & F.col("key.doc_id").isNotNull()
    nodes = materialize(_deduplicate_sets(rows.filter(is_linkable)), "nodes")
    members = materialize(_find_bucket_collisions(nodes), "members")
    candidates = materialize(
        _assign_hubs(members).join(nodes.select("node", "key"), "node"), "candidates"
    )
    sets = materialize(load_sets(candidates), "sets")

    hub_components = connected_components(_link_to_hubs(sets, threshold))
    members = map_to_components(
        members.withColumn("component", F.col("node")), "component", hub_components
    )
    # Skip buckets of two: the hub comparison already covered their only pair.
    members = materialize(
        _filter_groups(
            members, "bucket", _has_multiple_components() & (F.count("*") > 2)
        ),
        "members",
    )
    sets, _ = split_by_key_bitmap(sets.select("node", "items"), members, ["node"])
    sets = materialize(
        sets.join(members.select("node", "component").distinct(), "node"), "sets"
    )
    tile_components = connected_components(
        link_tiles(
            _assign_tiles(
                _find_unresolved_members(members, sets, threshold), sets, tile_items
            ),
            threshold,
        )
    )

    assignments = nodes.select("digest", "first_id", F.col("node").alias("component"))
    assignments = materialize(
        map_to_components(
            map_to_components(assignments, "component", hub_components),
            "component",
            tile_components,
        ),
        "placed",
    )
    min_doc_ids = materialize(
        assignments.groupBy("component").agg(F.min("first_id").alias("smallest")),
        "firsts",
    )
    components = rows.join(
        assignments.join(min_doc_ids, "component").select("digest", "smallest"),
        "digest",
        "left",
    )
    component_id = F.when(is_linkable, F.col("smallest")).otherwise(F.col("key.doc_id"))
    is_representative = component_id.eqNullSafe(F.col("key.doc_id"))
    return components.select(
        "key",
        "size",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def _has_multiple_components() -> Column:
    return F.min("component") != F.max("component")


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    first_values = [F.first(name).alias(name) for name in ("key", "size", "buckets")]
    return sketches.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.min("key.doc_id").alias("first_id"),
        *first_values,
    )


def _filter_groups(frame: DataFrame, key: str, condition: Column) -> DataFrame:
    """Keep rows whose group meets an aggregate ``condition``. A window would send each whole group to one task."""
    groups = (
        frame.groupBy(key).agg(condition.alias("wanted")).filter("wanted").select(key)
    )
    return frame.join(materialize(groups, "groups"), key, "left_semi")


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes. ``company`` is the total size of a node's shared buckets."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    candidates, _ = split_by_key_bitmap(members, shared_buckets, ["bucket"])
    return candidates.join(shared_buckets, "bucket").select(
        "bucket", "node", "size", total_bucket_size.alias("company")
    )


def _select_hub() -> Column:
    """Aggregate to the member with the largest total bucket size, likely the original that the others derive from."""
    return F.max(F.struct("company", "node"))["node"].alias("hub")


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``hubs`` of its buckets and ``is_hub``, true if it is another node's hub."""
    edges = members.join(
        materialize(members.groupBy("bucket").agg(_select_hub()), "hubs"), "bucket"
    ).filter("node != hub")
    endpoints = edges.selectExpr("stack(2, node, hub, hub, NULL) AS (node, hub)")
    return endpoints.groupBy("node").agg(
        F.collect_set("hub").alias("hubs"), F.bool_or(F.isnull("hub")).alias("is_hub")
    )


def _link_to_hubs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    members = sets.select(
        F.col("node").alias("a"), "items", F.explode("hubs").alias("b")
    )
    hubs = sets.filter("is_hub").select(
        F.col("node").alias("b"), F.col("items").alias("others")
    )
    pairs = members.join(materialize(hubs, "hub-sets"), "b")
    edges = pairs.filter(
        are_similar(F.col("items"), F.col("others"), threshold)
    ).select("a", "b")
    with temporary_settings(sets.sparkSession, _NO_CODEGEN_SETTINGS):
        return materialize(edges, "links")


def _find_unresolved_members(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the members that may still link to another component, keyed by the ``hub`` of their buckets.

    Such a link requires items that occur in both components. Counting those items prunes, in linear time, the many
    documents that collide only because of a shared passage. Buckets with the same hub have mostly the same
    members, so keying by hub avoids repeating their comparisons in every bucket.
    """
    items = sets.select("node", "component", F.explode("items").alias("item"))
    shared_item_counts = (
        _filter_groups(items, "item", _has_multiple_components())
        .groupBy("node")
        .count()
    )
    n_shared, size = F.col("count"), F.col("size")
    members = materialize(
        members.join(shared_item_counts, "node").filter(
            meets_threshold(n_shared, size, n_shared, threshold)
        ),
        "members",
    )
    # Tighten the bound: even a match containing every shared item is no smaller than the bucket's smallest set.
    bucket_stats = members.groupBy("bucket").agg(
        F.min("size").alias("smallest"),
        _select_hub(),
        _has_multiple_components().alias("is_mixed"),
    )
    members = members.join(
        materialize(bucket_stats.filter("is_mixed"), "buckets"), "bucket"
    )
    candidates = members.filter(
        meets_threshold(n_shared, size, F.greatest(n_shared, "smallest"), threshold)
    )
    return materialize(
        candidates.select("hub", "node", "size", "component").distinct(), "undecided"
    )


def _assign_tiles(members: DataFrame, sets: DataFrame, tile_items: int) -> DataFrame:
    """Tile each hub's members so every probe (a member outside the largest component) is paired with all others."""
    component_weights = members.groupBy("hub", "component").agg(
        F.sum(F.col("size") + _SET_WEIGHT).alias("weight")
    )
    total_weight = F.sum("weight").cast("double")
    probe_weight = F.sum("weight") - F.max("weight")
    # Larger tiles reduce set replication, but a grid should have a tile for every shuffle partition.
    balanced_side = F.sqrt(
        total_weight * probe_weight / get_shuffle_partitions(members.sparkSession)
    )
    tile_side = F.least(
        F.greatest(balanced_side, F.lit(_MIN_TILE_ITEMS)), F.lit(tile_items)
    )
    grids = component_weights.groupBy("hub").agg(
        F.max_by("component", "weight").alias("largest"),
        F.ceil(probe_weight / tile_side).alias("rows"),
        F.ceil(total_weight / tile_side).alias("columns"),
    )
    n_rows = F.col("rows")
    n_columns = F.col("columns")
    row_index, column_index = (
        F.pmod(F.xxhash64("node"), count) for count in (n_rows, n_columns)
    )
    column_cells = F.sequence(
        column_index, column_index + (n_rows - 1) * n_columns, n_columns
    )
    row_cells = F.sequence(row_index * n_columns, (row_index + 1) * n_columns - 1)
    is_probe = F.col("component") != F.col("largest")
    cell = F.explode(
        F.when(is_probe, F.array_union(column_cells, row_cells)).otherwise(column_cells)
    )

    grid_members = members.join(
        materialize(grids.filter(n_rows > 0), "grids"), "hub"
    ).join(sets, ["node", "component"])
    cells = grid_members.select(
        "hub", cell.alias("cell"), "component", "items", is_probe.alias("probe")
    )
    return cells.select(
        F.xxhash64("hub", "cell").alias("tile"), "component", "items", "probe"
    )
