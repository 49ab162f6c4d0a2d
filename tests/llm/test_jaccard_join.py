"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from countercheck.llm import jaccard_join, queries
from countercheck.llm.set_relations import JoinCell
from tests.llm.support import (
    read_column_by_id,
    make_documents_df,
    get_executed_plan,
    random_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def is_similar(left, right, percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force(rows, width, percent):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for left, right in itertools.combinations(range(len(rows)), 2):
        if is_similar(shingle_sets[left], shingle_sets[right], percent):
            degrees.update((left, right))
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    for i, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[member][0] for member in components[i] if rows[member][0] is not None
        ]
        yield doc_id, len(shingle_sets[i]), min(member_ids, default=None), degrees[i]


def make_chained_near_duplicates(seed, count):
    """Generate texts by slightly editing earlier ones, so that near-duplicates form chains."""
    rng = random.Random(seed)
    texts = [words(seed + i, rng.randrange(3, 80), vocabulary=30) for i in range(6)]
    while len(texts) < count:
        tokens = list(rng.choice(texts))
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randrange(3)] = words(
            len(texts), rng.randrange(3), 30
        )
        texts.append(tokens)
    return list(zip(rng.sample(range(10_000), count), map(" ".join, texts)))


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1), st.integers(1, 100)
)
def test_join_cell_finds_exactly_the_similar_sets(sets, percent):
    sizes = np.array(list(map(len, sets)))
    is_indexed = np.arange(len(sets)) % 4 != 1
    tokens = np.concatenate([sorted(token_set) for token_set in sets])
    cell = JoinCell(tokens, sizes, sizes, is_indexed, Fraction(percent, 100))
    actual = {
        probe: set(matches) for probe, matches in cell.answers(np.ones(len(sets), bool))
    }
    assert actual == {
        probe: {
            other
            for other in np.flatnonzero(is_indexed)
            if is_similar(probe_set, sets[other], percent)
        }
        for probe, probe_set in enumerate(sets)
    }


def test_near_duplicates_share_a_single_index_lookup(monkeypatch):
    sets = [np.delete(np.arange(100), omitted) for omitted in range(50)]
    sizes = np.full(50, 99)
    all_mask = np.ones(50, bool)
    cell = JoinCell(np.concatenate(sets), sizes, sizes, all_mask, Fraction(4, 5))
    lookup_calls = []
    original_lookup = cell._look_up
    monkeypatch.setattr(
        cell,
        "_look_up",
        lambda probe: lookup_calls.append(probe) or original_lookup(probe),
    )
    assert [len(matches) for _, matches in cell.answers(all_mask)] == [50] * 50
    assert lookup_calls == [0]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 60)])
def test_groups_chained_near_duplicates_with_small_cells(
    large, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "_SAMPLED_ONE_IN", 4)
    monkeypatch.setattr(jaccard_join, "_COMMON_IN_SAMPLE", 6)
    rows = make_chained_near_duplicates(width, 200)
    groups = jaccard_join.find_near_duplicate_groups(
        make_documents_df(large, rows), width, percent / 100, 3000
    )
    assert_rows_equal(groups, brute_force(rows, width, percent))


def make_edited_copies(count, most_edits):
    """Yield copies of a 200-word text, each with up to `most_edits` substitutions from a small vocabulary."""
    rng = random.Random(most_edits)
    for doc_id in range(count):
        tokens = words(0, 200)
        for _ in range(rng.randint(1, most_edits)):
            tokens[rng.randrange(200)] = f"edit{rng.randrange(50)}"
        yield doc_id, " ".join(tokens)


@pytest.fixture
def seats(monkeypatch):
    """Record the number of input rows (set-to-cell assignments) in each `_join_cells` call."""
    counts = []
    original_join_cells = jaccard_join._join_cells

    def join_cells_spy(cells, threshold):
        counts.append(cells.count())
        return original_join_cells(cells, threshold)

    monkeypatch.setattr(jaccard_join, "_join_cells", join_cells_spy)
    return counts


def test_edges_within_and_adjacent_to_clique_are_counted_once(large):
    rows = list(make_edited_copies(300, most_edits=5))
    rows += [(1000 + doc_id, text) for doc_id, text in rows[:40]]
    groups = jaccard_join.find_near_duplicate_groups(
        make_documents_df(large, rows), 4, 0.85, lot_weight=10_000
    )
    assert_rows_equal(groups, brute_force(rows, 4, 85))


def test_large_clique_avoids_pairwise_comparison(spark, seats):
    docs = make_documents_df(spark, make_edited_copies(3000, most_edits=1))
    groups = jaccard_join.find_near_duplicate_groups(docs, lot_weight=10_000)
    assert_rows_equal(
        groups.groupBy("component_id", "n_links").count(), [(0, 2999, 3000)]
    )
    assert seats[0] < 3000


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two words"),
    (5, "two\vWORDS "),
    (6, "two words\0"),
    (7, "É"),
    (8, "é"),
    (9, random_text(1, 24)),
    (10, random_text(1, 20)),
    (11, random_text(1, 16)),
    (12, random_text(2, 50)),
    (12, random_text(2, 50)),
    (12, random_text(3, 50)),
    (None, random_text(3, 51)),
    (None, random_text(4, 50)),
    (14, random_text(5, 150_000)),
    (13, random_text(5, 149_000)),
]


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    docs = add_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    expected = list(brute_force(EDGE_CASE_ROWS, 5, 80))
    assert (10, 16, 9, 1) in expected and (11, 12, 11, 0) in expected
    assert_rows_equal(jaccard_join.find_near_duplicate_groups(docs), expected)


def test_keeps_one_document_per_group_and_shuffles_text_once(large):
    docs = add_conflicting_columns(make_documents_df(large, EDGE_CASE_ROWS))
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert (
        "Exchange"
        not in get_executed_plan(deduplicated_df).partition("SortMergeJoin")[0]
    )
    expected = [EDGE_CASE_ROWS[i] for i in (0, 1, 2, 3, 5, 6, 7, 8, 10, 11, 13, 15, 17)]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert (
        jaccard_join.find_near_duplicate_groups(make_documents_df(spark, [])).count()
        == 0
    )


def test_matches_brute_force_on_sample_corpus(spark, corpus):
    rows = list(read_column_by_id(corpus, "documents", "text").items())
    assert_rows_equal(
        queries.near_duplicate_groups(spark, corpus), brute_force(rows, 4, 85)
    )
