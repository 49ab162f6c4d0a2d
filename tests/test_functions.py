"""Tests for the column functions that parse facts, dates, KPI names and CSV lines."""

import datetime
import itertools
import math

import pytest
from pyspark.sql import Column

from countercheck.functions import csv_fields, days, facts, names
from tests.support import assert_rows_equal, make_df, utc_timestamp


def assert_column_mapping(
    spark, data_type: str, result_col: Column, expected: dict
) -> None:
    df = make_df(spark, f"x {data_type}", [(value,) for value in expected])
    assert_rows_equal(df.select("x", result_col), expected.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_returns_double_or_null(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    parsed = {
        "100": 100.0,
        " 1.2E+03\t": 1200.0,
        "-.5": -0.5,
        "NaN": math.nan,
        "1e999": math.inf,
    }
    # These malformed values are synthetic test data.
    malformed = [
        None,
        "",
        " ",
        "N/A",
        "-",
        "1,234.50",
        "12%",
        "1.2.3",
        "1 000",
        "#DIV/0!",
    ]
    assert_column_mapping(
        session, "string", facts.parse_number("x"), parsed | dict.fromkeys(malformed)
    )


def test_severity_band_upper_bound_is_inclusive(spark):
    upper_bounds = [0.0, 0.01, 0.05, 0.1, 1.0, 5.0]
    bands = ["ok", "y1", "y2", "y3", "r1", "r2", "r3"]
    just_above = [math.nextafter(bound, math.inf) for bound in upper_bounds]
    expected = dict(zip(upper_bounds, bands)) | dict(zip(just_above, bands[1:]))
    expected |= {None: "none", -math.inf: "ok", math.nan: "r3"}
    assert_column_mapping(spark, "double", facts.severity_band("x"), expected)


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-3-31",
        "20250331",
        "2025-03-31 00:00:00",
        "2025-03-31\n",
        None,
    ]
    expected = {
        "2024-02-29": datetime.date(2024, 2, 29),
        **dict.fromkeys(invalid_dates),
    }
    assert_column_mapping(spark, "string", days.parse_date("x"), expected)


def test_to_utc_date_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    expected = {
        utc_timestamp("2025-03-01 23:30"): datetime.date(2025, 3, 1),
        utc_timestamp("1969-12-31 23:59"): datetime.date(1969, 12, 31),
    }
    assert_column_mapping(session, "timestamp", days.to_utc_date("x"), expected)


def test_kpi_family_requires_at_least_five_segments(spark):
    expected = {
        "a.b.c.d.e": "a.b",
        "a.b.c.d.e.f": "a.b",
        "....": ".",
        "a.b.c.d": "(other)",
    }
    assert_column_mapping(spark, "string", names.kpi_family("x"), expected)


def test_dimensions_are_first_four_segments_even_if_empty(spark):
    kpi_names = [
        "".join(chars)
        for length in range(9)
        for chars in itertools.product(".é", repeat=length)
    ]
    df = make_df(spark, "x string", [(name,) for name in kpi_names])
    expected = [
        (x, *(x.split(".")[:4] if x.count(".") > 3 else ["(other)"] * 4))
        for x in kpi_names
    ]
    assert_rows_equal(df.withColumns(names.parse_dimensions("x")), expected)


def test_normalize_name_changes_only_ascii_characters(spark):
    assert_column_mapping(
        spark,
        "string",
        names.normalize_name("x"),
        {"Net_Sales - ÉU.x\t": "netsalesÉu.x\t"},
    )


def test_splits_csv_lines_into_unquoted_fields(spark):
    long_field = 'a\\"' * 20_000
    expected = {
        "a, b,,": ["a", " b", "", ""],
        '"a,b","",c': ["a,b", "", "c"],
        '"27\\" wide",back\\slash': ['27" wide', "back\\slash"],
        'a,"cut, off': ["a", "cut, off"],
        f'"{long_field}",b': ['a"' * 20_000, "b"],
    }
    assert_column_mapping(spark, "string", csv_fields.split_fields("x"), expected)
