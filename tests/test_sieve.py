"""Tests that the Bloom filter has no false negatives, and few false positives within capacity."""

from pyspark.sql import functions as F

from countercheck.scale import sieve
from tests.support import assert_rows_equal


def get_passing_ids(spark, num_keys: int) -> set[int]:
    with sieve.Sieve(spark.range(num_keys).select(F.xxhash64("id"))) as bloom_filter:
        filtered_df = spark.range(20_000).filter(bloom_filter.passes(F.xxhash64("id")))
        return {row.id for row in filtered_df.collect()}


def test_no_false_negatives_and_few_false_positives(spark):
    passing_ids = get_passing_ids(spark, 1000)
    assert passing_ids >= set(range(1000)) and len(passing_ids) < 1100
    assert get_passing_ids(spark, 0) == set()


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_MAX_WORDS", 16)
    assert get_passing_ids(spark, 1000) >= set(range(1000))


def test_matching_indices_are_relative_to_each_array(spark):
    df = spark.range(4).selectExpr(
        "id", "slice(array(9L, 0L, 1L), 1, int(id)) AS numbers"
    )
    with sieve.Sieve(spark.range(2).select(F.xxhash64("id"))) as bloom_filter:
        indices = bloom_filter.places(
            F.expr("transform(numbers, number -> xxhash64(number))")
        )
        assert_rows_equal(
            df.select("id", indices), [(0, []), (1, []), (2, [1]), (3, [1, 2])]
        )
