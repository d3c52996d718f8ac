"""Connected components of graphs and of occupied grid cells, with no limit on path length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.kernels.labels import STRIDE, label_nodes, label_tiles
from doorplate.operators.joins import join_lookup
from doorplate.settings import max_task_rows
from doorplate.sources.scratch import materialize

_TILE_SIDE = 512


def connected_components(
    edges: DataFrame, max_local_edges: int | None = None, seed: int = 0
) -> DataFrame:
    """Label each ``node`` of a ``src``/``dst`` edge list with its ``component`` representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the
    neighbour with the lowest hash, which on average removes a constant fraction of the nodes per
    iteration, regardless of topology. A single task finishes once at most ``max_local_edges`` edges
    remain; this threshold defaults to, and is capped at, the per-task row limit.
    """
    edges = materialize(
        edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    )
    row_limit = max_task_rows(edges.sparkSession)
    if edges.count() <= min(max_local_edges or row_limit, row_limit):
        node_type = edges.schema["src"].dataType.simpleString()
        return edges.groupBy().applyInArrow(
            label_nodes, f"node {node_type}, component {node_type}"
        )

    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_hash_node = F.when(hash_node("src") < hash_node("dst"), F.col("src")).otherwise(
        F.col("dst")
    )
    leaders = materialize(
        edges.select(
            F.explode(F.array("src", "dst")).alias("node"),
            min_hash_node.alias("winner"),
        )
        .groupBy("node")
        .agg(F.min_by("winner", hash_node("winner")).alias("leader"))
    )
    for endpoint in ("src", "dst"):
        endpoint_leaders = leaders.toDF(endpoint, f"{endpoint}_leader")
        edges = join_lookup(
            edges, endpoint_leaders, [endpoint], spread_by=["src", "dst"]
        )
    leader_cols = ("src_leader", "dst_leader")
    contracted = edges.select(
        F.least(*leader_cols).alias("src"), F.greatest(*leader_cols).alias("dst")
    )
    components = connected_components(contracted, max_local_edges, seed + 1).toDF(
        "leader", "component"
    )
    return join_lookup(
        leaders, components, ["leader"], "left", spread_by=["node"]
    ).select("node", F.coalesce("component", "leader").alias("component"))


def grid_clusters(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign a ``cluster`` label to each distinct (``cell_x``, ``cell_y``) within a group.

    Cells share a label if they are 8-connected (by side or corner). Fixed-size tiles are labelled
    independently, and only the components that meet in tile overlaps are merged as a graph.
    """
    cell_keys = [*keys, "cell_x", "cell_y"]
    tile_labels = materialize(_label_tile_components(cells, keys))
    tile_labels = tile_labels.withColumn(
        "node", F.to_json(F.struct(*keys, "tile_x", "tile_y", "patch"))
    )
    edges = (
        tile_labels.filter(
            (F.col("cell_x") % _TILE_SIDE == 0) | (F.col("cell_y") % _TILE_SIDE == 0)
        )
        .groupBy(*cell_keys)
        .agg(F.collect_list("node").alias("nodes"))
        .select(F.array_min("nodes").alias("src"), F.explode("nodes").alias("dst"))
    )
    components = connected_components(edges)
    return join_lookup(
        tile_labels.filter("is_own"), components, ["node"], "left", spread_by=cell_keys
    ).select(*cell_keys, F.coalesce("component", "node").alias("cluster"))


def _label_tile_components(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each tile's cells with their local connected component, ``patch``.

    Each tile also includes a halo: the first row and column of the next tiles.
    """
    for axis in "xy":
        position = F.col(f"cell_{axis}")
        tiles = F.sequence(
            F.floor((position - 1) / _TILE_SIDE), F.floor(position / _TILE_SIDE)
        )
        cells = cells.withColumn(f"tile_{axis}", F.explode(tiles))
    origin_x = F.col("tile_x") * _TILE_SIDE
    origin_y = F.col("tile_y") * _TILE_SIDE
    cell_index = (F.col("cell_x") - origin_x) * STRIDE + F.col("cell_y") - origin_y
    x = F.floor(F.col("number") / STRIDE)
    y = F.col("number") % STRIDE
    return (
        cells.groupBy(*keys, "tile_x", "tile_y")
        .agg(F.collect_set(cell_index).alias("numbers"))
        .withColumn("patches", F.arrow_udf(label_tiles, "array<bigint>")("numbers"))
        .select(
            "*", F.inline(F.arrays_zip("numbers", "patches")).alias("number", "patch")
        )
        .withColumns(
            {"cell_x": (origin_x + x).cast("int"), "cell_y": (origin_y + y).cast("int")}
        )
        .withColumn("is_own", F.greatest(x, y) < _TILE_SIDE)
        .drop("numbers", "patches", "number")
    )
