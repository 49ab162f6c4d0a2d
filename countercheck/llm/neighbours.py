"""Cosine nearest-neighbour search using one vantage-point tree per shard (see `vantage_tree`).

Input tables need the columns `vec_id` and `embedding`; any others are ignored. Rows are dropped if
their id is null, or their vector is null, zero or has a null or non-finite component. Duplicate
rows count once, and only vectors of the same dimension are compared.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countercheck.llm.vantage_tree import KnnSearch, VantageTree
from countercheck.scale import skew
from countercheck.scale.scratch import materialize

# Shards may be made smaller than requested to keep all tasks busy, but only down to this size.
_MIN_SHARD_ROWS = 2048
_VALID_VECTOR_FILTER = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def build_index(
    vectors: DataFrame, shard_rows: int = 65_536, leaf_size: int = 128
) -> DataFrame:
    """Build a materialized index (shard, dimensions, tree) over all valid rows.

    Rows are sharded by id, so identical vectors cannot skew a shard beyond about `shard_rows`
    rows. The index can be written to any storage and searched later.
    """

    def build_tree(rows: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_deduplicate_vectors(rows), leaf_size)
        return rows.select(["shard", "dimensions"])[:1].append_column(
            "tree", [[tree.to_bytes()]]
        )

    n_rows = vectors.count()
    n_tasks = skew.get_shuffle_partitions(vectors.sparkSession)
    n_shards = max(-(-n_rows // shard_rows), min(n_tasks, n_rows // _MIN_SHARD_ROWS), 1)
    by_shard = _hash_partition_vectors(vectors, "shard", n_shards).groupBy(
        "shard", "dimensions"
    )
    return materialize(
        by_shard.applyInArrow(build_tree, "shard long, dimensions int, tree binary")
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 1.5,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to `k` nearest neighbours of each query.

    A query is never its own neighbour. `score` is the cosine similarity in double precision, and
    ties go to the smaller id. A `relaxation` of 1 gives an exact search. Larger values prune more,
    and the neighbour at each rank is at most `relaxation` times as far away as the true one. Each
    task searches one shard for one block of about `block_rows` queries. Either table may be empty.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")

    def search_shard(trees: pa.Table, query_block: pa.Table) -> pa.Table:
        query_ids = np.zeros(0, np.int64)
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        if len(trees) and len(query_block):
            tree = VantageTree.from_bytes(trees["tree"][0].as_py())
            knn = KnnSearch(tree, *_deduplicate_vectors(query_block), k, relaxation)
            hits = np.nonzero(np.isfinite(knn.scores))
            query_ids = knn.query_ids[hits[0]]
            ids = knn.ids[hits]
            scores = knn.scores[hits]
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})

    max_shard = index.agg(F.max("shard")).first()[0] or 0
    n_blocks = max(-(-queries.count() // block_rows), 1)
    keys = "shard", "block", "dimensions"
    trees = index.withColumn("block", F.expr(f"explode(sequence(0L, {n_blocks - 1}))"))
    probes = _hash_partition_vectors(queries, "block", n_blocks).withColumn(
        "shard", F.expr(f"explode(sequence(0L, {max_shard}))")
    )
    trees, probes = (
        skew.repartition_evenly(df, *keys).groupBy(*keys) for df in (trees, probes)
    )
    matches = trees.cogroup(probes).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _hash_partition_vectors(
    vectors: DataFrame, partition_col: str, n_partitions: int
) -> DataFrame:
    return vectors.filter(_VALID_VECTOR_FILTER).selectExpr(
        f"pmod(xxhash64(vec_id), {n_partitions}L) AS {partition_col}",
        "size(embedding) AS dimensions",
        "bigint(vec_id) AS vec_id",
        "embedding",
    )


def _deduplicate_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = rows["vec_id"].to_numpy()
    vectors = pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(ids), -1)
    _, vector_codes = np.unique(vectors, axis=0, return_inverse=True)
    _, unique_indices = np.unique(
        np.column_stack([ids, vector_codes]), axis=0, return_index=True
    )
    return ids[unique_indices], vectors[unique_indices]
