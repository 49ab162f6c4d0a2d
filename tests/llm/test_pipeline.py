"""Corpus pipeline tests on synthetic cases. The toxic words and the password are fake test data."""

import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from countercheck.scale.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    random_text,
    add_conflicting_columns,
)
from tests.support import make_arrow_table, assert_rows_equal

CLEAN_ROWS = [
    (n, random_text(n, 80, 400), "xx", f"source {n % 4}", 1) for n in range(120)
]
TOXIC_ROWS = [
    (n, f"grobble {random_text(n, 80, 400)} snarf", "xx", "source 0", 1)
    for n in range(200, 240)
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (300, CLEAN_ROWS[1][1].upper()),
    (301, CLEAN_ROWS[2][1] + " and more"),
]
CONTAMINATED_ROWS = [(400, f"{random_text(400, 80, 400)} {random_text(999, 15)}")]
EDGE_CASE_ROWS = [
    (None, random_text(500, 50_000, 400), None, None, None),
    (501, None, None, None, None),
]
SECRET_ROW = (600, "a password=made-up b", "xx", None, 20)
REDACTED_ROW = (600, "a password=[REDACTED] b", "xx", None, 23)
ROWS = [
    *CLEAN_ROWS,
    *TOXIC_ROWS,
    *DUPLICATE_ROWS,
    *CONTAMINATED_ROWS,
    *EDGE_CASE_ROWS,
    SECRET_ROW,
]


def write_corpus(corpus_dir, doc_rows):
    labels = [(row[0], 0) for row in CLEAN_ROWS[:100]] + [
        (row[0], 1) for row in TOXIC_ROWS[:30]
    ]
    tables = {
        "documents": make_arrow_table(DOCUMENTS_SCHEMA, doc_rows),
        "labels": make_arrow_table("doc_id bigint, toxic bigint", labels),
        "benchmark": make_arrow_table(
            "item_id bigint, text string", [(1, random_text(999, 30))]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [])
    docs_df = add_conflicting_columns(make_documents_df(spark, ROWS))
    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_rows in zip(
        cleaning_stages,
        (TOXIC_ROWS, DUPLICATE_ROWS, CONTAMINATED_ROWS, []),
        strict=True,
    ):
        cleaned_df = materialize(stage(spark, docs_df, corpus_dir))
        assert cleaned_df.dtypes == docs_df.dtypes
        assert_rows_equal(
            docs_df.select("doc_id").exceptAll(cleaned_df.select("doc_id")),
            [row[:1] for row in removed_rows],
        )
        docs_df = cleaned_df
    assert_rows_equal(
        docs_df.select(docs_df.columns[:5]),
        [*CLEAN_ROWS, *EDGE_CASE_ROWS, REDACTED_ROW],
    )

    mixed_rows = mix_stage(spark, docs_df, corpus_dir).collect()
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    assert sum(row.words for row in mixed_rows) == pytest.approx(
        120 * 80 + 50_003, abs=3
    )


def test_cli_writes_in_training_order_without_library_installed_on_executors(tmp_path):
    corpus_dir = write_corpus(tmp_path, [*CLEAN_ROWS, *TOXIC_ROWS, *DUPLICATE_ROWS])
    conf_args = f"--conf spark.sql.shuffle.partitions=2 --conf spark.checkpoint.dir={corpus_dir}/shared"
    env = os.environ | {
        "PYTHONPATH": "",
        "PYSPARK_SUBMIT_ARGS": f"--master local[2] {conf_args} pyspark-shell",
    }
    command = [
        sys.executable,
        corpus_pipeline.__file__,
        corpus_dir,
        f"{corpus_dir}/mix",
    ]
    subprocess.run(command, cwd=corpus_dir, env=env, check=True, timeout=600)
    part_files = sorted((tmp_path / "mix").glob("part-*"))
    rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    assert [row["position"] for row in rows] == sorted(row["position"] for row in rows)
    assert sum(row["words"] for row in rows) == pytest.approx(120 * 80, abs=2)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
