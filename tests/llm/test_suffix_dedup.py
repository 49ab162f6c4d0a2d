"""Substring deduplication tests, checked against a brute-force count of every sliding window."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from countercheck.llm import queries, sorted_runs
from countercheck.llm.suffix_anchors import Anchoring
from countercheck.llm.suffix_dedup import remove_duplicate_substrings
from countercheck.llm.texts import TextBlock
from tests.llm.support import (
    read_column_by_id,
    make_documents_df,
    random_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

STRINGS = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=6).map(bytes)
SORTED_RUNS = st.lists(
    st.lists(STRINGS, min_size=1, max_size=8).map(sorted), min_size=1, max_size=7
)


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    offsets_per_doc = [range(len(text) - window + 1) for text in texts]
    window_counts = Counter(
        text[i : i + window]
        for text, offsets in zip(texts, offsets_per_doc)
        for i in offsets
    )
    for (doc_id, _), text, offsets in zip(rows, texts, offsets_per_doc):
        spans = []
        for i in (i for i in offsets if window_counts[text[i : i + window]] > 1):
            span_start = spans.pop()[0] if spans and spans[-1][1] >= i else i
            spans.append((span_start, i + window))
        boundaries = [0, *itertools.chain(*spans), len(text)]
        deduplicated = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield doc_id, len(text), spans, deduplicated


def assert_matches_brute_force(docs_df, window, **options):
    rows = remove_duplicate_substrings(docs_df, window, **options).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(deduplicated))
        for doc_id, size, spans, deduplicated in rows
    ]
    assert_rows_equal(
        actual, brute_force(docs_df.select("doc_id", "text").collect(), window)
    )


def compute_lcp_array(strings):
    return [0] + [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise(strings)
    ]


@given(SORTED_RUNS)
def test_loser_tree_merge_returns_sort_order_and_lcp_array(runs):
    strings = list(itertools.chain(*runs))
    lcps = np.concatenate([sorted_runs.common_prefix_lengths(run) for run in runs])
    order, merged_lcps = sorted_runs.merge_runs(
        strings, lcps, [len(run) for run in runs]
    )
    assert [strings[i] for i in order] == sorted(strings)
    assert merged_lcps.tolist() == compute_lcp_array(sorted(strings))


@given(st.lists(STRINGS, min_size=1).map(sorted))
def test_front_coding_round_trip(strings):
    lcps = sorted_runs.common_prefix_lengths(strings)
    lengths = sorted_runs.string_lengths(strings)
    encoded = sorted_runs.front_code(strings, lcps)
    assert len(encoded) == sum(lengths) - sum(compute_lcp_array(strings))
    assert sorted_runs.front_decode(encoded, lcps, lengths) == strings


def test_known_prefixes_are_not_compared_again(monkeypatch):
    original_compare = sorted_runs.compare_from
    equal_bytes_read = []

    def spy_compare(first, second, known_lcp):
        sorts_before, lcp = original_compare(first, second, known_lcp)
        equal_bytes_read.append(lcp - known_lcp)
        return sorts_before, lcp

    monkeypatch.setattr(sorted_runs, "compare_from", spy_compare)
    runs = [[b"x" * 100 + b"%03d" % n for n in range(run, 800, 8)] for run in range(8)]
    lcps = np.concatenate([compute_lcp_array(run) for run in runs])
    _, merged_lcps = sorted_runs.merge_runs(
        list(itertools.chain(*runs)), lcps, [100] * 8
    )
    assert sum(equal_bytes_read) == merged_lcps.sum() - lcps.sum()


def test_removes_only_duplicates_spanning_a_full_window(spark):
    passage = random_text(0, 60)
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        "a" + passage[::-1][:199],
        passage[::-1],
    ]
    deduplicated_by_id = {
        row.doc_id: row.kept
        for row in remove_duplicate_substrings(
            make_documents_df(spark, enumerate(texts))
        ).collect()
    }
    assert deduplicated_by_id == {
        0: b"<>",
        1: b"[]",
        2: texts[2].encode(),
        3: texts[3].encode(),
    }


@pytest.mark.parametrize(("window", "fan_out"), [(5, 4096), (24, 2), (200, 3)])
def test_random_shared_substrings_match_brute_force(spark, window, fan_out):
    rng = random.Random(window)
    shared_text = "".join(rng.choices("abcdefé\0 ", k=12 * window))

    def make_fragment():
        start = rng.randrange(len(shared_text))
        filler = "".join(rng.choices("abcdefgh", k=rng.randrange(window)))
        return shared_text[start : start + rng.randrange(3 * window // 2)] + filler

    rows = [
        (n, "".join(make_fragment() for _ in range(rng.randrange(5))))
        for n in range(60)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, rows),
        window,
        bucket_bytes=10 * window,
        fan_out=fan_out,
    )


def test_handles_edge_case_rows(spark):
    short_text = random_text(1, 25)
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 200),
        (4, "b" * 201),
        (5, "né " * 30_000),
        (6, random_text(2, 40_000) + random_text(2, 50)),
        (7, random_text(3, 50)),
        (7, random_text(3, 50)),
        (7, random_text(4, 50)),
        (None, random_text(4, 60)),
        (None, random_text(5, 60)),
        (8, short_text),
        (9, short_text),
        (10, short_text + short_text),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows)).coalesce(1)
    assert_matches_brute_force(docs_df, 200, bucket_bytes=100_000)
    assert remove_duplicate_substrings(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize("line_words", [25, 60])
def test_boilerplate_line_does_not_skew_buckets(spark, line_words):
    texts = [
        f"{random_text(n, 8)} {random_text(0, line_words)} {random_text(n + 900, 8)}"
        for n in range(1, 800)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, enumerate(texts)), 200, bucket_bytes=4000
    )

    corpus_bytes = "".join(texts).encode()
    sample = [
        text.encode()[n % (len(text) - 199) :][:200] for n, text in enumerate(texts)
    ]
    anchoring = Anchoring.fit(sample, 200, ranges=20, slots=1)
    block = TextBlock(
        np.frombuffer(corpus_bytes, np.uint8), np.cumsum([0, *map(len, texts)])
    )
    placements = (
        placement
        for segment in anchoring.stretches(block, 0, len(corpus_bytes))
        for placement in anchoring.place(corpus_bytes, segment)
    )
    bucket_counts = Counter(anchoring.bucket(core) for core, _ in placements if core)
    assert max(bucket_counts.values()) < 0.2 * bucket_counts.total()


def test_matches_brute_force_on_test_corpus(spark, corpus):
    rows = list(read_column_by_id(corpus, "documents", "text").items())
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(rows, 200)
    ]
    assert_rows_equal(queries.repeated_passages(spark, corpus), expected)
