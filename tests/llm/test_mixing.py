"""Tests for curriculum mixing: per-source targets, sampled word counts and training order."""

import itertools
import re
from collections import Counter

import pytest

from countercheck.llm import mixing, queries
from tests.llm.support import (
    read_column_by_id,
    make_documents_df,
    get_executed_plan,
    random_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def make_schedules_df(spark, schedules):
    return spark.createDataFrame(
        list(schedules.items()), "source string, schedule array<double>"
    )


def redistribute_excess(sizes):
    """Allocate all words by cyclic weights 1, 2, 3, redistributing any excess over 3x a source's size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sources, itertools.cycle([1, 2, 3]))), {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3.0 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_handles_edge_cases_and_cascading_caps(spark):
    rows = [(i, random_text(i, 50), None, "hot") for i in range(40)] + [
        (None, random_text(1, 100_000), None, "é"),
        (41, "one  two\tthree", None, "B"),
        (41, "one  two\tthree", None, "B"),
        (42, None, None, "a"),
        (43, "", None, "a"),
        (44, random_text(2, 9000), None, None),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    schedules_df = mixing.assign_schedules_round_robin(docs, queries.CURRICULUM)
    positioned_rows = mixing.assign_positions(docs, schedules_df).collect()
    sizes = {"hot": 2000, "é": 100_000, "B": 6, "a": 0, None: 9000}
    sampled_words = Counter()
    targets = redistribute_excess(sizes)
    assert len(positioned_rows) == len(rows) and targets[None] == 27_000
    for row in positioned_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert len(row.draws) <= 3 and all(
            0 < draw.words <= row.size for draw in row.draws
        )
        sampled_words[row.source] += sum(draw.words for draw in row.draws)
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }


def test_training_order_follows_schedules_regardless_of_partitioning(spark):
    schedules = {"fading": [4.0, 2.0, 0.0], "late": [0.0, 0.0, 8.0]}
    rows = [
        (i, random_text(i, 10), None, source)
        for source in (*schedules, "unplanned")
        for i in range(400)
    ]
    docs = make_documents_df(spark, rows)
    schedules_df = make_schedules_df(spark, schedules)
    ordered_df = mixing.build_training_order(
        mixing.assign_positions(docs, schedules_df, budget=0.5)
    )
    ordered_rows = ordered_df.collect()
    assert "rangepartitioning" in get_executed_plan(
        ordered_df
    ) and "Python" not in get_executed_plan(ordered_df)
    assert all(
        abs(row.position - (10 * i + 5)) <= 10 for i, row in enumerate(ordered_rows)
    )
    for progress, fading, late in [
        (0.25, 131, 0),
        (0.5, 225, 0),
        (0.75, 281, 75),
        (1, 300, 300),
    ]:
        cumulative_counts = Counter(
            row.source for row in ordered_rows if row.progress <= progress
        )
        assert cumulative_counts == Counter(fading=fading, late=late)
    repartitioned_df = mixing.assign_positions(
        docs.repartition(7), schedules_df, budget=0.5
    )
    assert mixing.build_training_order(repartitioned_df).collect() == ordered_rows


def test_empty_table(spark):
    docs = make_documents_df(spark, [])
    positioned_df = mixing.assign_positions(
        docs, mixing.assign_schedules_round_robin(docs, queries.CURRICULUM)
    )
    assert mixing.build_training_order(positioned_df).collect() == []


@pytest.mark.parametrize(
    "schedule", [[1.0], [1.0, 1.0, 1.0], [1.0, -1.0], [1.0, None], None]
)
def test_rejects_invalid_schedules(spark, schedule):
    with pytest.raises(ValueError, match="schedule"):
        mixing.assign_positions(
            make_documents_df(spark, []),
            make_schedules_df(spark, {"a": [1.0, 1.0], "b": schedule}),
        )


def test_meets_source_targets_on_sample_corpus(spark, corpus):
    texts, sources = (
        read_column_by_id(corpus, "documents", name) for name in ("text", "source")
    )
    doc_sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text))
        for doc_id, text in texts.items()
    }
    source_sizes, sampled_words = Counter(), Counter()
    rows = queries.curriculum_mix(spark, corpus).collect()
    for row in rows:
        source_sizes[sources[row.doc_id]] += doc_sizes[row.doc_id]
        sampled_words[sources[row.doc_id]] += row.taken
    targets = redistribute_excess(source_sizes)
    expected = [
        (doc_id, doc_sizes[doc_id], source_sizes[source], targets[source])
        for doc_id, source in sources.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert sampled_words == pytest.approx(targets, abs=0.5)
