"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Inputs need `vec_id` and `embedding`; other columns are ignored. A row is dropped if its id is null,
or its vector is null, all zeros or has a null or non-finite component. Rows are deduplicated by id,
keeping the lexicographically smallest vector. Only vectors of the same dimension are compared.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from milepost.llm.tasks import make_table_builder
from milepost.llm.vantage_tree import (
    BatchTreeSearch,
    VantagePointTree,
    build_tree,
    tune_factor_for_recall,
)
from milepost.operators.ranking import top_n_per_key
from milepost.sources.scratch import materialize

_INDEX_SCHEMA = "dimensions INT, shard LONG, leaf_size INT, ids BINARY, vectors BINARY, shells BINARY"
_RESULT_SCHEMA = "query_id LONG, vec_id LONG, score DOUBLE"

# Smaller shards do not justify a dedicated core.
_MIN_SHARD_ROWS = 4096


def build_index(
    embeddings: DataFrame, shard_values: int = 1 << 21, leaf_size: int = 64
) -> DataFrame:
    """Build an index with one serialized tree per shard, hash-partitioning valid vectors by id.

    Each shard holds at most about `shard_values` vector components in total. The index is a regular
    DataFrame, so it can be saved and searched again later.
    """
    if leaf_size < 2:
        raise ValueError("a leaf must have room for at least two vectors")
    vectors = _prepare_valid_vectors(embeddings)
    n_rows, n_values = vectors.agg(count("*"), zeroifnull(F.sum("dimensions"))).first()
    parallelism = min(
        embeddings.sparkSession.sparkContext.defaultParallelism,
        n_rows // _MIN_SHARD_ROWS,
    )
    n_shards = max(1, parallelism, math.ceil(n_values / shard_values))
    make_table = make_table_builder(_INDEX_SCHEMA)

    def build_shard(key: tuple, shard: pa.Table) -> pa.Table:
        tree = build_tree(*_to_sorted_matrix(shard), leaf_size)
        buffers = (array.tobytes() for array in (tree.ids, tree.vectors, tree.shells))
        return make_table(*([value] for value in (*key, leaf_size, *buffers)))

    sharded = vectors.withColumn("shard", _hash_bucket(n_shards))
    return materialize(
        sharded.groupBy("dimensions", "shard").applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = 1.0,
    min_recall: float = 0.0,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    A `factor` of 1 gives exact results; larger values prune more and may miss neighbours. If
    `min_recall` is set, each task measures recall on 64 of its queries and lowers the factor as
    needed. Scores are always exact, in double precision. Ties are broken by the smaller id, and a
    query never matches its own id. Queries are replicated to every shard in blocks of about
    `block_values` vector components.
    """
    if factor < 1 or k < 1:
        raise ValueError("the factor and k must be at least 1")
    queries = _prepare_valid_vectors(queries)
    n_values = queries.agg(zeroifnull(F.sum("dimensions"))).first()[0]
    n_blocks = max(1, math.ceil(n_values / block_values))
    n_shards = index.agg(zeroifnull(F.max("shard")) + 1).first()[0]
    make_table = make_table_builder(_RESULT_SCHEMA)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return make_table([], [], [])
        query_ids, vectors = _to_sorted_matrix(query_block)
        args = _deserialize_tree(shard.to_pylist()[0]), query_ids, vectors, k
        result = BatchTreeSearch(
            *args,
            tune_factor_for_recall(*args, factor, min_recall) if min_recall else factor
        )
        rows, ranks = np.nonzero(result.scores > -np.inf)
        return make_table(
            query_ids[rows], result.ids[rows, ranks], result.scores[rows, ranks]
        )

    # The search is CPU-heavy for its input size, so set the partition count explicitly.
    group_keys = ["dimensions", "shard", "block"]
    n_partitions = min(2 * n_shards * n_blocks, 1 << 16)
    trees = index.withColumn("block", _explode_range(n_blocks))
    blocks = queries.withColumn("block", _hash_bucket(n_blocks)).withColumn(
        "shard", _explode_range(n_shards)
    )
    trees, blocks = (
        df.repartition(n_partitions, *group_keys) for df in (trees, blocks)
    )
    cogrouped = trees.groupBy(*group_keys).cogroup(blocks.groupBy(*group_keys))
    candidates = cogrouped.applyInArrow(search_shard, _RESULT_SCHEMA)
    top_k = top_n_per_key(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, rank="rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    hit_rate = exact.join(hits, ["query_id", "vec_id"], "left").agg(
        avg(zeroifnull("hit"))
    )
    return hit_rate.fillna(1.0).first()[0]


def _prepare_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return materialize(
        embeddings.filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("vector"))
        .withColumn("dimensions", size("vector"))
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets))


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n - 1)))


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by id, so that a retried task builds the same tree."""
    table = table.sort_by("vec_id")
    values = table["vector"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _deserialize_tree(row: dict) -> VantagePointTree:
    return VantagePointTree(
        np.frombuffer(row["ids"], np.int64),
        np.frombuffer(row["vectors"]).reshape(-1, row["dimensions"]),
        np.frombuffer(row["shells"]).reshape(-1, 2, 4),
        row["leaf_size"],
    )
