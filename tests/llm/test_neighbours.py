"""Tests for vantage-point tree k-NN search, checked against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from countercheck.llm import neighbours, queries
from countercheck.llm.vantage_tree import KnnSearch, VantageTree
from tests.llm.support import read_column_by_id, add_conflicting_columns
from tests.support import assert_rows_equal


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force(vectors, query_ids, k=5):
    def cosine_similarity(left, right):
        return math.sumprod(left, right) / (math.hypot(*left) * math.hypot(*right))

    for query_id in query_ids:
        scored = (
            (-cosine_similarity(vectors[query_id], other), i)
            for i, other in vectors.items()
            if i != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.fixture(scope="module")
def searches():
    points = np.random.default_rng(0).normal(size=(6000, 6))
    tree = VantageTree.from_bytes(
        VantageTree.build(np.arange(6000), points, 16).to_bytes()
    )
    exact = np.reshape(
        list(brute_force(dict(enumerate(points.tolist())), range(50))), (50, 5, 4)
    )
    return exact, {
        relaxation: KnnSearch(tree, np.arange(50), points[:50], 5, relaxation)
        for relaxation in (1, 1.5, 4)
    }


def test_relaxation_of_one_is_exact_and_still_prunes(searches):
    exact, by_relaxation = searches
    assert (by_relaxation[1].ids == exact[..., 2]).all()
    assert by_relaxation[1].comparisons < 50 * 6000 / 5


def test_higher_relaxation_reduces_comparisons_with_bounded_error(searches):
    exact, by_relaxation = searches
    assert (
        by_relaxation[4].comparisons
        < by_relaxation[1.5].comparisons
        < by_relaxation[1].comparisons
    )
    for relaxation, search in by_relaxation.items():
        assert (1 - search.scores <= relaxation**2 * (1 - exact[..., 3]) + 1e-9).all()
    assert (
        np.mean([np.isin(*pair) for pair in zip(exact[..., 2], by_relaxation[1.5].ids)])
        >= 0.9
    )


def test_sharded_block_search_handles_heavily_duplicated_vector(spark):
    points = np.random.default_rng(1).normal(size=(600, 8))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = table(spark, vectors.items())
    index = neighbours.build_index(embeddings_df, shard_rows=100, leaf_size=4)
    actual = neighbours.search(
        index, embeddings_df.filter("vec_id % 10 = 0"), relaxation=1, block_rows=25
    )
    assert index.count() == 6
    assert_rows_equal(actual, brute_force(vectors, range(0, 600, 10)))


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [0.0, 1e300]),
        (3, [-1e-300, 0.0]),
        (4, [1.0]),
    ]
    embeddings_df = add_conflicting_columns(
        table(spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 5)])
    )
    expected = [(1, 1, 2, 0.0), (1, 2, 3, -1.0), (2, 1, 1, 0.0), (2, 2, 3, 0.0)]
    index = neighbours.build_index(embeddings_df)
    assert_rows_equal(
        neighbours.search(index, embeddings_df),
        [*expected, (3, 1, 2, 0.0), (3, 2, 1, -1.0)],
    )
    assert neighbours.search(index, embeddings_df.limit(0)).count() == 0
    assert (
        neighbours.search(
            neighbours.build_index(embeddings_df.limit(0)), embeddings_df
        ).count()
        == 0
    )


def test_matches_brute_force_on_sample_embeddings(spark, larger_corpus):
    vectors = read_column_by_id(larger_corpus, "embeddings", "embedding")
    expected = brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0])
    assert_rows_equal(queries.nearest_embeddings(spark, larger_corpus), expected)
