"""Quality classifier tests: text statistics, flattened boosted trees and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countercheck.llm import quality, queries
from countercheck.llm.boosted_trees import fit_boosted_trees
from countercheck.llm.text_statistics import feature_matrix, compute_text_statistics
from countercheck.llm.texts import TextBlock
from tests.llm.support import (
    read_column_by_id,
    make_documents_df,
    get_executed_plan,
    random_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

LABELS_SCHEMA = "doc_id bigint, quality bigint"


def test_statistics_match_hand_computed_values():
    actual = compute_text_statistics(
        TextBlock.of(pa.array(["Buy buy now!\nBuy buy now!\n- 42"]))
    )
    expected = {
        "bytes": 30,
        "words": 8,
        "digit_share": 2 / 30,
        "doubled_word_share": 2 / 8,
        "distinct_word_share": 4 / 8,
        "top_word_share": 4 / 8,
        "distinct_pair_share": 6 / 8,
        "finished_line_share": 2 / 3,
        "bullet_line_share": 1 / 3,
        "distinct_line_share": 2 / 3,
    }
    assert {name: actual[name][0] for name in expected} == pytest.approx(expected)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abÉ .\n"), min_size=1, max_size=6))
def test_statistics_do_not_depend_on_other_texts_in_batch(texts):
    unbatched_features = [feature_matrix(pa.array([text or ""]))[0] for text in texts]
    assert (
        feature_matrix(pa.array(texts, pa.string())).tolist()
        == np.array(unbatched_features).tolist()
    )


def test_flattened_trees_learn_xor_and_match_recursive_traversal():
    features = np.random.default_rng(0).random((3000, 3), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    model = fit_boosted_trees(
        features[:2500], labels[:2500], n_trees=20, depth=3, rate=0.3
    )

    def traverse(row, tree, node=0):
        if node >= 7:
            return model.leaves[tree, node - 7]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + 1 + goes_right)

    margins = [
        model.base + sum(traverse(row, tree) for tree in range(20))
        for row in features[2500:]
    ]
    scores = model.probabilities(features[2500:])
    assert scores == pytest.approx([1 / (1 + math.exp(-margin)) for margin in margins])
    assert np.mean((scores > 0.5) == labels[2500:]) > 0.97


def test_handles_edge_case_rows(spark):
    doc_rows = [
        (n, random_text(n, 40 + n) if n % 2 else f"w{n}00 " * (40 + n))
        for n in range(80)
    ]
    edge_case_rows = [
        (80, None),
        (81, ""),
        (None, random_text(1, 200_000, 10**9)),
        doc_rows[1],
    ]
    labels = [(n, n % 2) for n in range(81)] + [(1, 1), (81, None), (None, 1)]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, doc_rows + edge_case_rows)
    )
    model = quality.fit(docs_df, make_df(spark, LABELS_SCHEMA, labels), max_examples=60)
    rows = quality.score(docs_df, model).select("doc_id", "score").collect()
    scores = dict(rows)
    assert len(rows) == 84 and len(set(rows)) == 83
    assert [round(scores[n]) for n in range(80)] == [n % 2 for n in range(80)]
    assert scores[80] == scores[81] and 0 < scores[None] < 1


def test_handles_empty_tables_and_scores_without_shuffle(spark):
    untrained_model = quality.fit(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    scored_df = quality.score(make_df(spark, "text string", [("a",)]), untrained_model)
    assert_rows_equal(scored_df, [("a", 0.5)])
    assert "Exchange" not in get_executed_plan(scored_df)
    assert quality.score(make_documents_df(spark, []), untrained_model).collect() == []


def test_held_out_accuracy_on_test_corpus(spark, larger_corpus):
    labels = read_column_by_id(larger_corpus, "labels", "quality")
    rows = queries.quality_scores(spark, larger_corpus).filter("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.98
