"""Tests for matching missing KPIs to new names, checked against a brute-force comparison."""

import itertools
import random
import string

import pytest

from countercheck.operators import name_matching
from tests.support import assert_rows_equal, make_df, work_done


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def add_typos(rng: random.Random, name: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(name) + 1)
        inserted = rng.choice(["", "a", "B", " ", "\U0001f4c8"])
        name = name[:position] + inserted + name[position + rng.randrange(2) :]
    return name


def find_typo_matches(spark, lost_names, new_names):
    rows = [
        *((name, True) for name in lost_names),
        *((name, False) for name in new_names),
    ]
    return name_matching.match_by_edit_distance(
        make_df(spark, "kpi string, lost boolean", rows)
    )


def test_finds_all_names_within_edit_distance_two(large):
    # The names and typos are synthetic.
    rng = random.Random(0)
    short_names = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product("ab", repeat=size)
    ]
    long_names = [
        "".join(rng.choices("ab.é", k=size)) for size in (12, 20, 30, 63, 64, 65, 128)
    ]
    lost_names = {*rng.sample(short_names, 30), *long_names}
    typos = (
        add_typos(rng, name, num_edits)
        for name in long_names
        for num_edits in (1, 1, 2, 2, 2, 3, 4)
    )
    new_names = {*rng.sample(short_names, 40), *typos} - lost_names
    distances = [(a, b, edit_distance(a, b)) for a in lost_names for b in new_names]
    assert_rows_equal(
        find_typo_matches(large, lost_names, new_names),
        [row for row in distances if row[2] <= 2],
    )


def test_finds_two_edits_regardless_of_gap_between_them(large):
    # The names and typos are synthetic. `é` and `è` share their first UTF-8 byte.
    rng = random.Random(1)
    lost_names = []
    new_names = []
    edits = [("", 1), ("è", 0), ("è", 1)]
    for prefix_len, gap, suffix_len, edit1, edit2 in itertools.product(
        (0, 9), range(10), (0, 9), edits, edits
    ):
        sizes = prefix_len, edit1[1], gap, edit2[1], suffix_len
        segments = ["".join(rng.choices("abcdefgé", k=size)) for size in sizes]
        lost_names.append("".join(segments))
        new_names.append(segments[0] + edit1[0] + segments[2] + edit2[0] + segments[4])
    lost_names, new_names = set(lost_names), set(new_names) - set(lost_names)
    lost_df = make_df(large, "a string", zip(lost_names))
    all_pairs_df = lost_df.crossJoin(make_df(large, "b string", zip(new_names)))
    expected_df = all_pairs_df.selectExpr(
        "a", "b", "levenshtein(a, b) AS edits"
    ).filter("edits <= 2")
    assert_rows_equal(
        find_typo_matches(large, lost_names, new_names), expected_df.collect()
    )


@pytest.mark.parametrize("run_names", [1, 7, 60])
def test_matches_are_independent_of_sorted_run_size(large, monkeypatch, run_names):
    # The names and typos are synthetic.
    monkeypatch.setattr("countercheck.operators.name_runs._RUN_NAMES", run_names)
    rng = random.Random(run_names)
    templates = ("{}", "sales.net.web.{}", "{}.net.web.total", "sales.net.{}.web.total")
    lost_names = {
        template.format("".join(rng.choices(alphabet, k=rng.randrange(14))))
        for template, alphabet, _ in itertools.product(
            templates, ("ab", "abcdefgé\0"), range(40)
        )
    }
    typos = (
        add_typos(rng, name, num_edits)
        for name in sorted(lost_names)
        for num_edits in (1, 2, 2, 2, 3)
    )
    new_names = set(typos) - lost_names
    all_pairs_df = make_df(large, "a string", zip(lost_names)).crossJoin(
        make_df(large, "b string", zip(new_names))
    )
    expected_df = all_pairs_df.selectExpr(
        "a", "b", "levenshtein(a, b) AS edits"
    ).filter("edits <= 2")
    assert_rows_equal(
        find_typo_matches(large, lost_names, new_names), expected_df.collect()
    )


def test_shuffle_is_bounded_for_names_with_common_prefix(spark, tmp_path):
    # The names are synthetic, with random suffixes long enough to avoid accidental matches.
    rng = random.Random(4)
    suffixes = (
        "".join(rng.choices(string.ascii_lowercase, k=14)) for _ in range(20_000)
    )
    names = [f"sales.net.north.web.{suffix}" for suffix in suffixes]
    typos = [f"X{names[0][1:-1]}", f"{names[0][:-2]}XX", f"X{names[0][2:]}"]
    with work_done(spark, tmp_path / "events") as metrics:
        matches_df = find_typo_matches(spark, names[::2], [*names[1::2], *typos])
        assert_rows_equal(matches_df, [(names[0], typo, 2) for typo in typos])
    assert metrics["shuffled"] < 10 * len(names)


def test_shuffle_is_bounded_for_names_with_common_prefix_and_suffix(spark, tmp_path):
    # The names are synthetic. Together, the typos cover every character position.
    rng = random.Random(5)
    infixes = ("".join(rng.choices(string.ascii_lowercase, k=14)) for _ in range(2000))
    names = [f"billing.net_revenue.{infix}.north.web.total" for infix in infixes]
    typos = {name: f"{name[:i]}#{name[i + 1 :]}" for i, name in enumerate(names[:50])}
    with work_done(spark, tmp_path / "events") as metrics:
        matches_df = find_typo_matches(
            spark, names[:1000], [*names[1000:], *typos.values()]
        )
        assert_rows_equal(matches_df, [(*pair, 1) for pair in typos.items()])
    assert metrics["shuffled"] < 120 * len(names)


def test_counts_edits_at_any_position_in_long_name(spark):
    name = "revenue." * 600
    edited_ends = f"R{name[1:-1]}"
    edited_middle = name[:2400] + name[2401:]
    too_many_edits = f"{name[:-3]}xyz"
    matches_df = find_typo_matches(
        spark, [name], [edited_ends, edited_middle, too_many_edits]
    )
    assert_rows_equal(matches_df, [(name, edited_ends, 2), (name, edited_middle, 1)])


def test_shuffle_is_bounded_for_names_diverging_at_every_position(spark, tmp_path):
    # The names are synthetic. Each new name shares only a prefix or suffix with a missing one.
    rng = random.Random(3)
    lost_names = ["".join(rng.choices(string.ascii_lowercase, k=60)) for _ in range(40)]
    new_names = [
        name[:offset] + "#" * 3 + name[offset + 3 :]
        for name in lost_names
        for offset in range(3, 55)
    ]
    with work_done(spark, tmp_path / "events") as metrics:
        assert_rows_equal(
            find_typo_matches(spark, lost_names, [*new_names, lost_names[0][1:]]),
            [(lost_names[0], lost_names[0][1:], 1)],
        )
    assert metrics["shuffled"] < 200 * len(new_names)


def test_explain_lost_kpis_shuffles_fewer_rows_than_total_name_length(spark, tmp_path):
    # The names are synthetic.
    rng = random.Random(2)
    names = ["".join(rng.choices(string.ascii_lowercase, k=60)) for _ in range(4000)]
    typo = f"X{names[0][1:-1]}"
    baseline_df = make_df(spark, "kpi_baseline", [("d", name) for name in names[:2000]])
    candidate_df = make_df(
        spark, "kpi_candidate", [("d", name) for name in (*names[2000:], typo)]
    )
    with work_done(spark, tmp_path / "events") as metrics:
        explained_df = name_matching.explain_lost_kpis(
            baseline_df, candidate_df, make_df(spark, "kpi_renames", [])
        )
        assert_rows_equal(
            explained_df.filter("lead_count > 0"), [(names[0], "mistyped", typo, 1)]
        )
    assert metrics["shuffled"] < sum(map(len, names))


def test_explain_lost_kpis_selects_best_match_per_kpi(spark):
    baseline_names = ["margin", "net_sales", "refunds", "visits", "kept", None]
    candidate_names = [
        "profit",
        "margins",
        "Net Sales",
        "refnds",
        "rfnds",
        "kept",
        None,
    ]
    renames = {"margin": "gain", "gain": "profit", "visits": "dropped", "kept": "rfnds"}
    explained_df = name_matching.explain_lost_kpis(
        make_df(spark, "kpi_baseline", [("d", name) for name in baseline_names]),
        make_df(spark, "kpi_candidate", [("d", name) for name in candidate_names]),
        make_df(
            spark,
            "kpi_renames",
            [(n, *names) for n, names in enumerate(renames.items())],
        ),
    )
    assert_rows_equal(
        explained_df,
        [
            ("margin", "renamed", "profit", 2),
            ("net_sales", "respelled", "Net Sales", 1),
            ("refunds", "mistyped", "refnds", 2),
            ("visits", "unexplained", None, 0),
        ],
    )
