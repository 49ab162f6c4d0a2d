"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import hashlib
import re
from collections import defaultdict

import pytest

from countercheck.llm import decontamination, queries
from countercheck.llm.decontamination import Decontaminator
from tests.llm.support import (
    read_column_by_id,
    make_documents_df,
    get_executed_plan,
    random_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

BENCHMARK_ITEMS = [
    (10, random_text(1, 20)),
    (9, random_text(1, 14)),
    (9, random_text(1, 14)),
    (2, "Größe, zwei!"),
    (3, "solo"),
    (4, "?!"),
    (5, None),
    (None, "nameless item here"),
]
ROWS = [
    (1, None),
    (2, ""),
    (3, random_text(1, 13).upper().replace(" ", "_\n")),
    (4, random_text(1, 12)),
    (5, f"{random_text(2, 247)} {random_text(1, 13)}"),
    (6, f"{random_text(2, 248)} {random_text(1, 13)}"),
    (7, "(größe zwei) GRÖßE zwei"),
    (7, "(größe zwei) GRÖßE zwei"),
    (7, "solos"),
    (None, "solo solo, a nameless item here"),
    (8, f"{random_text(3, 1020)} {random_text(1, 20)} {random_text(4, 100_000)} solo"),
]


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(tokens) - 12, 1) if tokens else 0):
            ngram_index[tokens[start : start + 13]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tokens[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(tokens), len(matched_positions), sorted(matched_ids), 0 < len(
            tokens
        ) <= 20 * len(matched_positions)


@pytest.fixture(scope="module")
def items(spark):
    return make_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


@pytest.fixture(scope="module")
def docs(spark):
    return add_conflicting_columns(make_documents_df(spark, ROWS))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 800])
def test_report_handles_edge_cases_in_single_and_multiple_passes(
    items, docs, broadcast_bytes
):
    report = Decontaminator(items, broadcast_bytes=broadcast_bytes).report(docs)
    assert_rows_equal(report.drop("spans"), brute_force(ROWS, BENCHMARK_ITEMS))


def test_removes_documents_with_at_least_five_percent_overlap(items, docs):
    clean_df = Decontaminator(items).remove_documents(docs)
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [ROWS[i] for i in (0, 1, 3, 5, 8, 10)]
    )


def test_remove_spans_preserves_surrounding_text(spark, items):
    rows = [
        (1, f"-- Keep, {random_text(1, 20).upper()}! Also  THIS: solo"),
        (2, None),
        (3, "As is. "),
    ]
    clean_df = Decontaminator(items).remove_spans(
        add_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [(1, "-- Keep, Also  THIS: "), *rows[1:]]
    )


def test_empty_tables(items, docs):
    assert Decontaminator(items).report(docs.limit(0)).count() == 0
    assert_rows_equal(
        Decontaminator(items.limit(0)).report(docs).drop("spans"), brute_force(ROWS, [])
    )


def test_plans_have_no_python_udfs_or_cross_joins(items, docs, monkeypatch):
    original_materialize = decontamination.materialize
    plans = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    plans.append(get_executed_plan(Decontaminator(items).report(docs)))
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))


def test_matches_brute_force_on_sample_corpus(spark, corpus):
    rows, items = (
        read_column_by_id(corpus, name, "text").items()
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in brute_force(rows, items)
    ]
    assert any(is_contaminated for *_, is_contaminated in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, corpus), expected)
