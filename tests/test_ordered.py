"""Tests for window functions over skewed groups, checked against plain Python results."""

import itertools

import pytest
from pyspark.sql import functions as F

from countercheck.scale import ordered, skew
from tests.support import assert_rows_equal, make_df

SCHEMA = "family string, amount bigint"
GROUPS = {"huge": range(300), "large": range(-50, 50), "pair": [3, 9], "single": [1]}
ROWS = [(family, amount) for family, amounts in GROUPS.items() for amount in amounts]


def test_running_columns_continue_across_splits_of_hot_keys(large):
    df = make_df(large, SCHEMA, ROWS)
    skew_stats = skew.measure(df, ["family"])
    assert skew_stats.has_hot_keys
    expected = [
        (family, amount, position, running_total, sum(amounts), next_amount)
        for family, amounts in GROUPS.items()
        for position, amount, running_total, next_amount in zip(
            itertools.count(1),
            amounts,
            itertools.accumulate(amounts),
            [*amounts[1:], None],
        )
    ]
    assert_rows_equal(
        ordered.add_running_columns(df, skew_stats, ["amount"], ["amount"], ["amount"]),
        expected,
    )


@pytest.mark.parametrize("tier", ["-amount", "-floor(amount / 7)", "0"])
def test_top_n_per_group_is_independent_of_tier_size(spark, tier):
    df = make_df(spark, SCHEMA, ROWS)
    top_n_df = ordered.top_n_per_group(
        df, ["family"], [F.desc("amount")], 5, F.expr(tier)
    )
    expected = [
        (family, amount, position)
        for family, amounts in GROUPS.items()
        for position, amount in enumerate(sorted(amounts, reverse=True)[:5], 1)
    ]
    assert_rows_equal(top_n_df, expected)
