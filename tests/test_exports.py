"""Tests for reading CSV exports from the source systems."""

import gzip

import pytest

from countercheck.sources.exports import MissingColumnError, read_export
from tests.support import assert_rows_equal


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(text: str, kind: str = "baseline", multiline: bool = False):
        path = tmp_path / "old system 1.0.txt"
        path.write_bytes(text.encode())
        return read_export(spark, str(path), kind, multiline)

    return write_and_read


def test_preserves_raw_strings_and_keeps_ragged_rows(read):
    lines = [
        "date,kpi,1dotFact",
        '01/02," a, \\"b\\" ",007.50',
        "",
        "short",
        ',k,"",surplus',
    ]
    df = read("\r\n".join(lines))
    assert_rows_equal(
        df, [("01/02", ' a, "b" ', "007.50"), ("short", None, None), (None, "k", None)]
    )


def test_resolves_columns_regardless_of_case_and_order(read):
    df = read('note,"2DOTFACT",Kpi,date\nx,5,k,d\n', "candidate")
    assert df.columns == ["kpi_date", "kpi", "fact2"]
    assert_rows_equal(df, [("d", "k", "5")])


def test_uses_first_of_duplicate_columns(read):
    assert_rows_equal(read("report,kpi,KPI\nr,first,second\n", "reports"), [("first",)])


def test_multiline_option_reads_quoted_line_breaks(read):
    assert_rows_equal(
        read('kpi\n"two\nlines"\n', "reports", multiline=True), [("two\nlines",)]
    )


@pytest.mark.parametrize("text", ["date,kpi,2dotFact\nd,k,1\n", ""])
def test_missing_column_error_includes_column_name(read, text):
    with pytest.raises(MissingColumnError, match="1dotFact"):
        read(text)


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "header",
    [
        "date,kpi,1dotFact,",
        "date,kpi,1dotFact,x,x",
        "date,kpi,1dotFact,KPI",
        "\ufeffDATE,kpi,1dotFact",
    ],
)
def test_ignores_extra_columns_and_line_ending_style(read, header, line_end, multiline):
    df = read(line_end.join([header, "d,k,1,2,3", "d,k,1", ""]), multiline=multiline)
    assert_rows_equal(df, [("d", "k", "1")] * 2)


@pytest.mark.parametrize("multiline", [False, True])
def test_reads_each_file_in_directory_with_its_own_header(spark, tmp_path, multiline):
    (tmp_path / "a [1] 5%.csv").write_text("date,kpi,1dotFact,KPI\nd,k,1,x\n")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"\r\nkpi,date,1dotFact\r\nk,d,2\r\n")
    )
    (tmp_path / "blank.csv").write_text("\n")
    df = read_export(spark, str(tmp_path), "baseline", multiline)
    assert_rows_equal(df, [("d", "k", "1"), ("d", "k", "2")])

    (tmp_path / "c.csv").write_text("kpi,date,other\nk,d,3\n")
    with pytest.raises(MissingColumnError, match="c.csv has no column 1dotFact"):
        read_export(spark, str(tmp_path), "baseline", multiline)
