"""Graph operators whose iteration count is logarithmic in the path length."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, zeroifnull

from milepost.functions.kernels import follow_links
from milepost.sources.parallel import in_parallel
from milepost.sources.scratch import ScratchTable, materialize, scratch_scope


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` in the acyclic `edges` (node, parent).

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own
    ancestor, doubling the distance covered.
    """
    scratch_table = ScratchTable()
    ancestors = scratch_table.store(
        edges.select("node", col("parent").alias("root"), lit(1).alias("depth"))
    )
    while True:
        next_ancestors = ancestors.toDF("root", "next_root", "next_depth")
        if ancestors.join(next_ancestors, "root", "semi").isEmpty():
            return ancestors
        ancestors = scratch_table.store(
            ancestors.join(next_ancestors, "root", "left").select(
                "node",
                coalesce("next_root", "root").alias("root"),
                (col("depth") + zeroifnull("next_depth")).alias("depth"),
            )
        )


def find_chain_roots(edges: DataFrame, partition_col: str) -> DataFrame:
    """Return each node's `root`, for `edges` (node, parent) that mostly stay within a partition.

    Each `partition_col` group must fit in one task, which resolves its edges locally. Only the
    nodes where a chain enters another partition go through the iterative `find_forest_roots`.
    """
    schema = edges.select("node", col("parent").alias("root")).schema
    grouped_edges = edges.select(partition_col, "node", "parent").groupBy(partition_col)
    local_roots = materialize(grouped_edges.applyInPandas(follow_links, schema))
    boundary_edges = local_roots.join(
        local_roots.select(col("root").alias("node")).distinct(), "node", "semi"
    )
    global_roots = find_forest_roots(boundary_edges.withColumnRenamed("root", "parent"))
    return _replace_with_root(local_roots, "root", global_roots.select("node", "root"))


def with_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, the smallest node in the connected component of `node_col` under `edges` (a, b).

    Nodes can be of any orderable type. Each iteration links every node to its smallest neighbour and
    contracts the resulting trees, so the graph shrinks and no component is collected in one place.
    """
    df = df.withColumn(output_col, col(node_col))
    components = None
    components_table = ScratchTable()
    edges_table = ScratchTable()
    edges = edges_table.store(_normalise_edges(edges))
    while not edges.isEmpty():
        with scratch_scope():
            parents = edges.groupBy(col("b").alias("node")).agg(
                F.min("a").alias("parent")
            )
            roots = find_forest_roots(parents).select("node", "root")
            contracted_edges = _replace_with_root(
                _replace_with_root(edges, "a", roots), "b", roots
            )
            updated_components = (
                roots
                if components is None
                else _replace_with_root(components, "root", roots).union(roots)
            )
            edges, components = in_parallel(
                df.sparkSession,
                partial(edges_table.store, _normalise_edges(contracted_edges)),
                partial(components_table.store, updated_components),
            )
    edges_table.free()
    return df if components is None else _replace_with_root(df, output_col, components)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that a < b, dropping self-loops and duplicates."""
    oriented_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return oriented_edges.where(col("a") != col("b")).distinct()


def _replace_with_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots.toDF(node_col, "_root"), node_col, "left")
        .withColumn(node_col, coalesce("_root", node_col))
        .select(*df.columns)
    )
