"""Test reports against hand-calculated results on small datasets that cover edge cases."""

import datetime
import itertools
import math

import pytest

from countercheck.plans.catalog import REPORTS
from tests.support import (
    assert_rows_equal,
    utc_timestamp,
    submit_parametrized_runs,
    write_tables,
)

CRIT, OPT = "Critical", "Optional"
EARLY = utc_timestamp("2025-02-01")
LATE = utc_timestamp("2025-03-05")
ABSENT_MARKERS = "Not Present in 2.0", "not determined"

PERIOD_END_TABLES = {
    "kpi_baseline": [
        *[("d1", "crit", "100")] * 2,
        ("d1", "crit", "100.0"),
        ("d1", "opt", "-50"),
        ("d1", "lost", "7"),
        ("d1", "Crit", "0"),
        (None, None, "1"),
    ],
    "kpi_candidate": [
        ("d2", "crit", "98"),
        ("d3", "crit", "98"),
        ("d2", "opt", "-60"),
        ("d3", "opt", "-50"),
        ("d2", "Crit", "5"),
        ("d2", "fresh", "1"),
    ],
    "report_kpis": [
        *[("crit", 1)] * 2,
        ("crit", 2),
        ("lost", 2),
        ("lost",),
        ("none", 3),
        (None, 3),
    ],
}


def day(day_of_month: int) -> datetime.date:
    return datetime.date(2025, 3, day_of_month)


def make_period_end_tables(facts_by_kpi: dict[str, tuple]) -> dict[str, list]:
    """Build period-end tables from a mapping of KPI name to (baseline fact, *candidate facts)."""
    return {
        "kpi_baseline": [
            ("d", kpi, baseline) for kpi, (baseline, *_) in facts_by_kpi.items()
        ],
        "kpi_candidate": [
            ("d", kpi, fact)
            for kpi, (_, *candidates) in facts_by_kpi.items()
            for fact in candidates
        ],
    }


def with_march_dates(*rows: tuple) -> list[tuple]:
    return [(str(day(day_of_month)), *rest) for day_of_month, *rest in rows]


CASES = {}

CASES["classify_baseline"] = PERIOD_END_TABLES, [
    ("d1", "crit", "100", CRIT),
    ("d1", "crit", "100.0", CRIT),
    ("d1", "opt", "-50", OPT),
    ("d1", "lost", "7", CRIT),
    ("d1", "Crit", "0", OPT),
    (None, None, "1", OPT),
]

CASES["listed_kpis_in_baseline"] = PERIOD_END_TABLES, [("crit",)] * 9 + [("lost",)] * 2

CASES["sign_split"] = PERIOD_END_TABLES, [
    (CRIT, 2, 0, 0, 2, 0, 2, 0.0, 100.0),
    (OPT, 3, 2, 1, 0, 1, 1, 200 / 3, 0.0),
]

CASES["detail_report"] = PERIOD_END_TABLES, [
    ("d1", "crit", "100", "98", "2.0", CRIT, "2.0"),
    ("d1", "crit", "100.0", "98", "2.0", CRIT, "2.0"),
    ("d2", "opt", "-50", "-60", "-20.0", OPT, "10.0"),
    ("d3", "opt", "-50", "-50", "-0.0", OPT, "0.0"),
    ("d2", "Crit", "0", "5", None, OPT, "-5.0"),
    ("d1", "lost", "7", *ABSENT_MARKERS, CRIT, "not determined"),
]

CASES["match_fanout_audit"] = PERIOD_END_TABLES, [("opt", OPT, 1, 2, 2)]

CASES["kpi_coverage_gaps"] = PERIOD_END_TABLES, [
    ("lost", "lost", CRIT, 1, 1),
    ("fresh", "new", OPT, 1, 0),
    ("none", "listed_only", CRIT, 0, 1),
]

CASES["report_readiness"] = PERIOD_END_TABLES, [
    (1, 1, 0, 0, 1, False),
    (2, 2, 1, 0, 1, False),
    (3, 1, 0, 1, 0, True),
]

CASES["report_blockers"] = PERIOD_END_TABLES, [
    ("crit", "red", 2, 1),
    ("lost", "lost", 1, 0),
]

CASES["sql_over_views"] = {
    "kpi_baseline": [
        *[("d", "a", "1")] * 2,
        ("d", "b", "1"),
        (None, "a", "1"),
        ("d", None, "1"),
    ],
    "kpi_candidate": [*[("d", "a", "2")] * 2, (None, "a", "2"), ("e", None, "2")],
    "report_kpis": [("a",), ("a",), ("b",), (None,)],
}, [("d", 4, 2, 2, 1, 2, 1), (None, 1, 1, 1, 0, 1, 1), ("e", 0, 1, 0, 0, 0, 0)]

CASES["input_profile"] = {
    "kpi_baseline": [
        *[("2025-02-28", "a", " -1 ")] * 2,
        ("2025-02-29", "a", "-0.0"),
        ("2025-2-28", "A", "-Infinity"),
        (None, None, "1,234.50"),
        ("2025-02-28", "a", ""),
        ("2025-02-28", "a", None),
    ],
    "daily_candidate": [
        ("2025-02-28", "a", "NaN", EARLY),
        ("2025-02-28", "a", "NaN", LATE),
    ],
}, [
    ("kpi_baseline", 7, 6, 2, 1, 3, 1, 2, 1, 1, 2),
    ("daily_candidate", 2, 1, 1, 0, 0, 0, 0, 2, 0, 0),
    ("kpi_candidate", *[0] * 10),
    ("daily_baseline", *[0] * 10),
]

CASES["conflicting_facts"] = {
    "kpi_baseline": [
        ("d", "same", fact) for fact in ("100", " 100", "100.0", "NaN", "N/A")
    ],
    "kpi_candidate": [
        *(("d", "zero", fact) for fact in ("0", "-0.0")),
        *((None, "k", fact) for fact in ("1", "2")),
        *(("d", "k", fact) for fact in ("3", "3.0", "-1", "Infinity")),
    ],
}, [("kpi_candidate", "k", "d", 2, 3, -1.0, 3.0)]

CASES["undetermined_deviations"] = make_period_end_tables(
    {
        "a": (None, "x"),
        "b": ("", None),
        "c": ("0", None, "x", "-0.0", " 1 "),
        "d": ("NaN", "1"),
    }
), [
    ("d", "a", None, "x", OPT, "baseline_null"),
    ("d", "b", "", None, OPT, "baseline_unparsable"),
    ("d", "c", "0", None, OPT, "candidate_null"),
    ("d", "c", "0", "x", OPT, "candidate_unparsable"),
    ("d", "c", "0", "-0.0", OPT, "both_zero"),
    ("d", "c", "0", " 1 ", OPT, "baseline_zero"),
]

CASES["overlooked_deviations"] = make_period_end_tables(
    {
        "a": ("100", "101", "102", "90", "Infinity"),
        "b": ("-100", "-110", "-90"),
        "c": ("2000", "2002"),
    }
), [
    ("d", "a", "100", "102", -2.0, OPT, -2.0, "overstated"),
    ("d", "b", "-100", "-110", -10.0, OPT, 10.0, "negative_baseline"),
    ("d", "b", "-100", "-90", 10.0, OPT, -10.0, "overstated"),
]

THRESHOLD_SWEEP_COUNTS = {
    (OPT, "r1", 0): (1, 1),
    (OPT, "r3", 0): (2, 1),
    (OPT, "r3", 1): (2, 1),
    (OPT, "r3", 10): (1, 1),
}
CASES["threshold_sweep"] = make_period_end_tables({"k": ("100", "99", "90", "0")}), [
    (*key, *THRESHOLD_SWEEP_COUNTS.get(key, (0, 0)))
    for key in itertools.product((CRIT, OPT), ("r1", "r2", "r3"), (0, 1, 10, 100, 1000))
]

CASES["name_variant_matches"] = {
    "kpi_baseline": [("d", name) for name in ("net_sales", "a.B", "Ä", "_", "kept")],
    "kpi_candidate": [
        ("d", name)
        for name in ("Net Sales", "net-sales", "A.b", "ä", "-", "kept", "KEPT")
    ],
}, [
    ("net_sales", "Net Sales", "netsales", True),
    ("net_sales", "net-sales", "netsales", True),
    ("a.B", "A.b", "a.b", False),
]

CASES["same_value_successors"] = {
    "kpi_baseline": [
        *(("d", "lost", fact) for fact in ("1", "1.0", "2", "0", "NaN")),
        (None, "lost", "3"),
        ("d", "part", "1"),
        ("d", "kept", "1"),
        ("d", "blank", "0"),
    ],
    "kpi_candidate": [
        *itertools.product(["d"], ["b", "B"], ["1.0000", "2e0"]),
        ("d", "kept", "1"),
        ("e", "later", "1"),
        ("d", "void", "0"),
    ],
}, [("lost", "B", 2, 1, 2)]

CASES["migration_rollup"] = {
    **make_period_end_tables(
        {
            "s.m.de.web.eur": ("100", "90"),
            "s.m.fr.web.eur": ("1",),
            "s.m.de.web": ("9", "1"),
        }
    ),
    "report_kpis": [("s.m.de.web.eur",)],
}, [
    (0, None, None, None, 3, 1, 2, 1),
    (1, "s", None, None, 2, 1, 1, 1),
    (2, "s", "m", None, 2, 1, 1, 1),
    (3, "s", "m", "de", 1, 0, 1, 1),
    (3, "s", "m", "fr", 1, 1, 0, 0),
    (1, "(other)", None, None, 1, 0, 1, 0),
    (2, "(other)", "(other)", None, 1, 0, 1, 0),
    (3, "(other)", "(other)", "(other)", 1, 0, 1, 0),
]

# One third of all KPIs are red: half of domain a, just under half of b, and all of c, which is
# below the minimum segment size.
CASES["red_segments"] = make_period_end_tables(
    {
        f"{domain}.m.de.web.{i}": ("100", "90" if i < red_count else "100")
        for domain, kpi_count, red_count in [
            ("a", 20, 10),
            ("b", 21, 10),
            ("c", 19, 19),
            ("d", 57, 0),
        ]
        for i in range(kpi_count)
    }
), [
    ("a", *dimension_values, 20, 10, 1.5)
    for dimension_values in itertools.product(("m", None), ("de", None), ("web", None))
]

CASES["shortfall_pareto"] = make_period_end_tables(
    {
        "s.m.b.c.u": ("100", "95", "90"),
        "s.m.B.c.u": ("50", "40"),
        "s.m.x.c.u": ("30", "10"),
        "s.m.edge.c.u": ("100", "99"),
        "s.m.nan.c.u": ("NaN", "1"),
        "short": ("5", "1"),
    }
), [
    ("s.m.x.c.u", "s.m", 20.0, 1, 50.0),
    ("s.m.B.c.u", "s.m", 10.0, 2, 75.0),
    ("s.m.b.c.u", "s.m", 10.0, 3, 100.0),
    ("short", "(other)", 4.0, 1, 100.0),
]

CASES["reconcile_renamed_kpis"] = {
    "kpi_baseline": [
        *[("d", "old", "100")] * 2,
        ("d", "still", "1"),
        ("d", "loop", "1"),
    ],
    "kpi_candidate": [
        ("e", "new", "90"),
        ("f", "new", "90"),
        ("d", "mid", "1"),
        ("d", "still", "1"),
    ],
    "kpi_renames": [
        (1, "old", "mid", EARLY),
        (2, "mid", "new", EARLY),
        (3, "still", "new", EARLY),
        (4, "loop", "x", EARLY),
        (5, "x", "loop", EARLY),
    ],
}, [("d", "old", "new", "100", "90", 10.0, 10.0)]

CASES["daily_reconcile"] = {
    "daily_baseline": [
        ("d", "k", "100"),
        ("d", "k", "0"),
        (None, "k", "1"),
        ("d", None, "1"),
    ],
    "daily_candidate": [
        ("d", "k", "NaN", EARLY),
        ("d", "k", "NaN", LATE),
        (None, "k", "1"),
    ],
    "report_kpis": [("k",), (None,)],
}, [
    ("d", "k", "100", "NaN", math.nan, CRIT, math.nan, "both"),
    ("d", "k", "0", "NaN", None, CRIT, math.nan, "both"),
    (None, "k", "1", None, None, CRIT, None, "baseline_only"),
    (None, "k", None, "1", None, CRIT, None, "candidate_only"),
    ("d", None, "1", None, None, OPT, None, "baseline_only"),
]

CASES["band_transitions"] = {
    "daily_baseline": with_march_dates(
        *((n, "k", "100") for n in (1, 2, 3, 9)), (10, "k", "0")
    ),
    "daily_candidate": with_march_dates(
        *zip(
            [1, 2, 3, 3, 9, 10],
            itertools.repeat("k"),
            ["99", "99.5", "1", "2", "95", "1"],
        )
    ),
}, [(day(2), "r1", "r1", 1), (day(9), "r1", "r2", 1), (day(10), "r2", "none", 1)]

RESTATEMENT_TABLES = {
    "restatements": [
        *[(1, "d", "k", "5", "upsert", EARLY)] * 2,
        (2, "d", "k", "100", "upsert", LATE),
        (3, "d", "k", "5", "upsert", EARLY),
        (4, "d", "k", "1", "note", LATE),
        (5, "d", "gone", "7", "upsert", EARLY),
        (6, "d", "gone", None, "delete", LATE),
    ],
    "daily_baseline": [
        ("d", "k", "100"),
        ("d", "k", "0"),
        ("d", "gone", "7"),
        ("d", "other", "1"),
    ],
    "daily_candidate": [
        ("d", "k", "100", LATE),
        ("d", "k", "90", LATE),
        ("d", "gone", "6"),
    ],
}

CASES["restatement_history"] = RESTATEMENT_TABLES, [
    (1, "k", "d", "5", 1, EARLY, EARLY),
    (3, "k", "d", "5", 2, EARLY, LATE),
    (2, "k", "d", "100", 3, LATE, None),
    (5, "gone", "d", "7", 1, EARLY, LATE),
]

CASES["restatement_effect"] = RESTATEMENT_TABLES, [
    ("k", "d", "100", "90", "100", "red", "clear"),
    ("k", "d", "0", "90", "100", "undetermined", "undetermined"),
    ("gone", "d", "7", "6", None, "clear", "undetermined"),
]

BUILD_TABLES = {
    **make_period_end_tables(
        {"a": ("100", "90"), "b": ("100", "100"), "c": ("100", "50"), "d": ("100",)}
    ),
    "candidate_builds": [
        *(
            ("d", *row, 2)
            for row in [
                ("a", "100"),
                ("b", "N/A"),
                ("c", "50"),
                ("c", "50"),
                ("e", "1"),
            ]
        ),
        *(("d", *row, 7) for row in [("a", "100"), ("c", "50.0"), (None, "1")]),
    ],
    "report_kpis": [("a",)],
}

CASES["build_comparison"] = BUILD_TABLES, [
    (2, "a", CRIT, "red", "clear", "fixed"),
    (2, "b", OPT, "clear", "undetermined", "broke"),
    (2, "c", OPT, "red", "red", "stayed_red"),
    (7, "b", OPT, "undetermined", "lost", "unresolved"),
    (7, "c", OPT, "red", "red", "stayed_red"),
]

CASES["incremental_build_reconcile"] = BUILD_TABLES, [
    (2, CRIT, 1, 1, 1, 1, 0, 0),
    (2, OPT, 2, 1, 1, 2, 1, 1),
    (7, CRIT, 0, 0, 0, 1, 0, 0),
    (7, OPT, 3, 1, 2, 1, 1, 0),
]

CASES["publish_cutover_history"] = {
    "daily_baseline": with_march_dates(
        (23, "old", "1"),
        (23, "new", "2"),
        (24, "old", "0"),
        (24, "new", "-0.0"),
        (25, "old", "9"),
    ),
    "daily_candidate": with_march_dates(
        (22, "new", "9"), (25, "new", "3"), (26, "new", "4")
    ),
    "restatements": [
        (1, str(day(25)), "new", "30", "upsert", EARLY),
        (2, str(day(26)), "new", None, "delete", EARLY),
    ],
    "kpi_renames": [(1, "old", "new", EARLY)],
}, [("new", day(24), 0.0, "baseline"), ("new", day(25), 30.0, "candidate")]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), CASES[name][0])
        for name in CASES
    }
    return submit_parametrized_runs(
        request, lambda name: REPORTS[name](spark, input_dirs[name]).collect()
    )


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(results, name):
    assert_rows_equal(results[name,].result(), CASES[name][1])
