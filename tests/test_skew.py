"""Tests that salting distributes hot keys across partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from countercheck.operators.reconciliation import Reconciliation
from countercheck.operators.renames import reconcile_renamed
from countercheck.operators.same_date import reconcile_by_date
from countercheck.scale import skew
from tests.support import assert_rows_equal, make_df

NON_SKEWED_ROWS = [(f"quiet {n}", n) for n in range(60)]


def make_rows(*keys: str | None, count: int) -> list[tuple]:
    return [(key, n // 2) for key in keys for n in range(count)]


@pytest.fixture(scope="module")
def left(large):
    hot_rows = make_rows("both", "left", "left only", None, count=24)
    return make_df(
        large,
        "kpi string, a bigint",
        [*hot_rows, *NON_SKEWED_ROWS[:40], ("right", 0), ("left", None)],
    )


@pytest.fixture(scope="module")
def right(large):
    hot_rows = make_rows("both", "right", "right only", None, count=20)
    return make_df(
        large, "kpi string, b bigint", [*hot_rows, *NON_SKEWED_ROWS[20:], ("left", 0)]
    )


@pytest.fixture(scope="module")
def grid(left, right):
    return skew.Grid.measure(left, right, ["kpi"])


def test_detects_hot_keys_on_each_side(left, right, grid):
    hot_keys = {row.kpi for row in left.filter(grid.left_load.is_hot()).collect()}
    assert {"both", "left", "left only", None} <= hot_keys
    assert len(hot_keys) < 8
    assert (grid.left_load.rows, grid.left_load.null_key_rows) == (138, 24)
    assert len(grid.left_load.slices.keys() & grid.right_load.slices.keys()) == 2
    high_fanout_keys = {
        row.kpi for row in left.filter(grid.crowded_keys().is_hot()).collect()
    }
    assert high_fanout_keys & {"both", "left", "left only", "right", None} == {"both"}


def test_salted_inner_join_matches_plain_join(left, right, grid):
    assert_rows_equal(grid.join(left, right), left.join(right, "kpi").collect())


def test_salted_full_join_matches_plain_join(left, right, grid):
    joined_df = grid.full_join_distinct(left, right).select("kpi", "a", "b")
    assert_rows_equal(
        joined_df, left.distinct().join(right.distinct(), "kpi", "full").collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(left, right, grid, how):
    lookup_df = right.groupBy("kpi").count()
    expected = left.join(lookup_df, "kpi", how).collect()
    assert_rows_equal(
        skew.salted_lookup_join(left, lookup_df, grid.left_load, how), expected
    )


def test_rejects_join_type_that_would_duplicate_rows(left, right, grid):
    with pytest.raises(ValueError, match="left_anti"):
        grid.join(left, right, "left_anti")


def test_dominant_key_is_split_into_small_salt_buckets(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id) AS kpi", "id")
    grid = skew.Grid.measure(df, spark.range(1).toDF("kpi"), ["kpi"])
    max_bucket_size = (
        grid.left(df).groupBy(grid.cell).count().agg(F.max("count")).first()[0]
    )
    assert max_bucket_size < 600_000 / skew.get_shuffle_partitions(spark) / 3


def test_detects_high_fanout_key_with_small_share_of_rows(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 500 = 0, -1, id) AS kpi")
    high_fanout_keys = skew.Grid.measure(df, df, ["kpi"]).crowded_keys()
    assert not skew.measure(df, ["kpi"]).has_hot_keys
    assert len(high_fanout_keys.slices) == 1
    assert df.filter(high_fanout_keys.is_hot()).filter("kpi = -1").count() == 6000


def test_number_of_hot_keys_is_not_capped(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    skew_stats = skew.measure(
        session.range(300 * 50_000).selectExpr("id % 300 AS kpi"), ["kpi"]
    )
    assert session.range(300).toDF("kpi").filter(skew_stats.is_hot()).count() == 300


@pytest.mark.parametrize("result", ["pairs", "ledger", "by date", "renamed"])
def test_join_output_of_high_fanout_kpi_is_spread_across_partitions(spark, result):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")

    def make_fact_df(fact_col: str, hot_key: str = "busy"):
        kpi_expr = f"if(id < 4000, '{hot_key}', string(id)) AS kpi"
        return session.range(1_000_000).selectExpr(
            "'d' AS kpi_date", kpi_expr, f"string(id) AS {fact_col}"
        )

    tables = (
        make_fact_df("fact1"),
        make_fact_df("fact2"),
        make_df(session, "report_kpis", [("busy",)]),
    )
    renames_df = make_df(session, "kpi_renames", [(1, "former", "busy")])
    result_df = {
        "pairs": lambda: Reconciliation(*tables).pairs(),
        "ledger": lambda: Reconciliation(*tables).ledger().filter("paired"),
        "by date": lambda: reconcile_by_date(*tables),
        "renamed": lambda: reconcile_renamed(
            make_fact_df("fact1", "former"), tables[1], renames_df
        ),
    }[result]()
    counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("kpi").isin("busy", "former"))
    )
    pairs_per_partition = [pair_count for _, pair_count in counts_df.collect()]
    assert sum(pairs_per_partition) == 4000 * 4000
    assert max(pairs_per_partition) < 0.3 * sum(pairs_per_partition)


def test_uniformly_distributed_keys_are_not_salted(spark):
    df = spark.range(600_000).toDF("kpi")
    assert skew.Grid.measure(df, df, ["kpi"]).cell == ["kpi"]


def test_hot_key_rows_are_deduplicated_before_salting(spark):
    df = spark.range(150_000).selectExpr("if(id % 3 = 0, -1, id) AS kpi")
    assert skew.measure(df, ["kpi"]).without_hot_copies(df).count() == 100_001


def test_reconciliation_shuffles_each_fact_table_once(large, capsys):
    def make_fact_df(kpi_expr: str, fact_col: str):
        columns = "'d' AS kpi_date", f"{kpi_expr} AS kpi", f"string(id) AS {fact_col}"
        return large.range(9000).selectExpr(*columns)

    baseline_df = make_fact_df("if(id % 3 = 0, '0', string(id))", "fact1")
    candidate_df = make_fact_df("string(id)", "fact2")
    Reconciliation(
        baseline_df, candidate_df, candidate_df.select("kpi")
    ).ledger().explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    fact_shuffles = [line for line in shuffles if "REPARTITION_BY_COL" in line]
    assert len(fact_shuffles) == 2
    assert all("left_salt" in line for line in fact_shuffles)
    # The report KPI list is deduplicated and salted for each side; Spark reuses these exchanges at runtime.
    assert len(shuffles) == 6
