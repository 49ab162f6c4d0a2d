"""Nearest-neighbour toxicity classifier tests: exact search, evidence and held-out accuracy."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countercheck.llm import queries, toxicity
from countercheck.llm.block_max import BlockMaxIndex, SparseVectors
from countercheck.llm.terms import iter_term_bags
from tests.llm.support import (
    read_column_by_id,
    make_documents_df,
    random_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

# Made-up placeholders for real insults.
TOXIC_WORDS = ["grobble", "snarf", "zückel", "plonk"]
LABELS_SCHEMA = "doc_id bigint, toxic bigint"


def count_terms(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(
        words + [word[:n] + "*" for n in (4, 6) for word in words if len(word) >= n]
    )


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        terms, matrix[rows, terms], np.searchsorted(rows, range(len(matrix) + 1))
    )


@pytest.fixture(scope="module")
def texts():
    def make_text(n):
        toxic_words = random.Random(n).choices(TOXIC_WORDS, k=3 if n % 4 == 0 else 0)
        return " ".join([random_text(n, 60, 300), *toxic_words])

    return {n: make_text(n) for n in range(240)}


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (201, None),
        (999, 1),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*texts.items(), (None, None)])
    )
    return toxicity.fit(docs_df, make_df(spark, LABELS_SCHEMA, labels), neighbours=5)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abÄéß9_ .—«"), min_size=1))
def test_terms_are_words_and_their_stems(texts):
    terms_per_doc = [set() for _ in texts]
    for terms, doc_indices, term_ids in iter_term_bags(pa.array(texts, pa.string())):
        for doc_index, term_id in zip(doc_indices, term_ids):
            terms_per_doc[doc_index].add(terms[term_id].as_py())
    assert terms_per_doc == [set(count_terms(text)) for text in texts]


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_index_matches_brute_force_search_including_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.choice([0, 0.25, 0.5, 1.0], (400, 30), p=[0.85, 0.05, 0.05, 0.05])
    index = BlockMaxIndex(to_sparse_vectors(matrix), 30, block_size=8)
    for query in matrix[:60]:
        scores = matrix @ query
        expected = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        actual, similarities = index.nearest(*to_sparse_vectors(query[None]).row(0), k)
        assert (actual.tolist(), similarities.tolist()) == (
            list(expected),
            list(scores[expected]),
        )


def test_prunes_blocks_with_low_upper_bounds(monkeypatch):
    index = BlockMaxIndex(to_sparse_vectors(np.linspace(0.1, 1, 3200)[:, None]), 1)
    scored_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda blocks, *args: scored_blocks.extend(blocks)
        or original_score(blocks, *args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        3199,
        3198,
        3197,
    ]
    assert len(scored_blocks) <= 4


def test_evidence_lists_nearest_neighbours_by_corpus_wide_tf_idf(spark, texts, model):
    vocabulary = model.vocabulary.terms.to_pylist()
    doc_freq = Counter(term for text in texts.values() for term in count_terms(text))
    idf = {
        term: 1 + math.log((len(texts) + 2) / (1 + doc_freq[term]))
        for term in vocabulary
    }

    def vectorize(text):
        counts = count_terms(text)
        weights = np.array(
            [counts[t] and (1 + math.log(counts[t])) * idf[t] for t in vocabulary]
        )
        return weights / (np.linalg.norm(weights) or 1)

    train_vectors = np.array([vectorize(texts[n]) for n in range(200)])
    for row in toxicity.score(
        make_documents_df(spark, list(texts.items())[200:]), model
    ).collect():
        cosines = train_vectors @ vectorize(row.text)
        similarities = [neighbour.similarity for neighbour in row.evidence]
        assert similarities == pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[:5]
        )
        assert similarities == pytest.approx(
            [cosines[neighbour.doc_id] for neighbour in row.evidence]
        )
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)


def test_handles_edge_case_rows(spark, model):
    long_text = random_text(1, 200_000, 300)
    clean_rows = [(1, None), (2, ""), (None, "?!"), (3, long_text), (3, long_text)]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*clean_rows, (4, long_text + " «ZÜCKELN», snarfs!")])
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)
    assert toxicity.score(docs_df, model).filter("score > 0 AND score < 1").count() == 6
    assert toxicity.score(docs_df.limit(0), model).count() == 0


def test_untrained_model_scores_documents_as_non_toxic(spark):
    untrained_model = toxicity.fit(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert_rows_equal(
        toxicity.score(make_documents_df(spark, [(1, "a")]), untrained_model).select(
            "score"
        ),
        [(1 / 3,)],
    )


def test_held_out_accuracy_on_test_corpus(spark, larger_corpus):
    labels = read_column_by_id(larger_corpus, "labels", "toxic")
    rows = queries.toxicity_scores(spark, larger_corpus).filter("held_out").collect()
    labelled_rows = [(labels[row.doc_id], row) for row in rows if row.doc_id in labels]
    confusion_matrix = Counter((label, row.predicted) for label, row in labelled_rows)
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.02 * confusion_matrix[0, 0]
    assert np.mean([(label - row.score) ** 2 for label, row in labelled_rows]) < 0.02
