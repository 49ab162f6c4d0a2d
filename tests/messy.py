"""Generate small tables covering every known data quality issue in the source systems' exports.

All rows are synthetic, including the malformed facts, dates and CSV lines.
"""

import datetime
import random

GAUGE_KPI = "platform.backlog.all.all.total"

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "adhoc",
    "Adhoc",
    "ad-hoc",
    "ad_hoc ",
    "....",
    "a.b.c.d",
    "a..c.d.e.f",
    "(other).(other).(other).web.eur",
    'sales.net.de.web.eur "gross", net',
    "back\\slash\\",
    "two\nlines",
    "#hash",
    "café",
    "café",
    "￿",
    "\U0001f4c8",
]
EDGE_CASE_DATES = [
    None,
    "",
    "31/03/2025",
    "2025-3-31",
    "20250331",
    "2025-03-31 00:00:00",
    "2025-02-30",
    " 2025-03-31",
    "2025-03-31\n",
    "unknown",
]
EDGE_CASE_FACTS = [
    None,
    "",
    " ",
    "-",
    ".",
    "N/A",
    "null",
    "1,234.50",
    "12%",
    "1e",
    "0",
    "-0.0",
    "NaN",
    "Infinity",
    "-Infinity",
    " 100",
    "100\t",
    "100.0",
    "+1.0E+02",
    "-100",
    "-90",
    ".5",
]
MALFORMED_LINES = [
    "",
    "   ",
    "(57 rows)",
    ",,",
    "x",
    "a,b,c,d,e,f",
    '2025-01-31,"cut, off',
    '"","",""',
]
HEADERS = {
    "baseline": [
        "date,kpi,1dotFact",
        '"KPI",note,1DOTFACT,Date,kpi',
        "date,kpi,1dotFact",
        "kpi",
    ],
    "candidate": ["date,kpi,2dotFact", "2dotfact,date,kpi", "date,kpi,2dotFact,note"],
    "reports": ["kpi", "report,KPI", "kpi"],
}

_MONTH_ENDS = ["2025-01-31", "2025-02-28", "2025-03-31"]
_BASE_VALUES = [2, 100, 10_000, 2_000_000, -500]
# Candidate-to-baseline ratios: exact matches, each tolerance band and its boundaries, and unit errors.
_ERROR_FACTORS = [1] * 6 + [
    0.99995,
    0.9999,
    0.9995,
    0.999,
    0.995,
    0.99,
    0.97,
    0.95,
    1.02,
    100,
    0.001,
    -1,
]
# Simulate late bookings for one KPI: a shortfall on Saturdays that is offset on Sundays.
_LATE_BOOKING_OFFSETS = {0: -50, 1: 50}
_START_TIME = datetime.datetime(2025, 2, 15, tzinfo=datetime.UTC)


def generate_messy_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all known tables. Candidates have no null KPI name, so some KPIs are absent."""
    rng = random.Random(seed)
    kpi_names = [
        f"{domain}.{metric}.{market}.web.unit{unit}"
        for domain in ("sales", "stock")
        for metric in ("net", "gross")
        for market in ("de", "fr")
        for unit in range(16)
    ]
    kpi_names += [GAUGE_KPI, *EDGE_CASE_NAMES]
    tables = {
        **_generate_period_end_tables(rng, kpi_names),
        **_generate_daily_tables(
            rng, [*kpi_names[:14], GAUGE_KPI, *EDGE_CASE_NAMES[:4]]
        ),
        **_generate_metadata_tables(rng, kpi_names),
        "export_lines": _generate_export_lines(rng, kpi_names[:8]),
    }
    for table_name, rows in tables.items():
        if table_name not in ("export_lines", "kpi_renames", "review_verdicts"):
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    tables["kpi_baseline"].append((_MONTH_ENDS[0], "renamed without a trace", "12.5"))
    tables["kpi_candidate"].append((_MONTH_ENDS[0], "known by its value", "12.5000"))
    tables["candidate_builds"] = [
        (date, kpi, _maybe_edge_case(rng, fact, EDGE_CASE_FACTS), build_no)
        for build_no in (2, 5)
        for date, kpi, fact in tables["kpi_candidate"]
        if rng.random() < 0.9
    ]
    return tables


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    return _START_TIME + datetime.timedelta(days=rng.randrange(4))


def _generate_period_end_tables(
    rng: random.Random, kpi_names: list
) -> dict[str, list[tuple]]:
    def make_row(date: str, kpi: str, value: float) -> tuple:
        return (
            _maybe_edge_case(rng, date, EDGE_CASE_DATES),
            kpi,
            _maybe_edge_case(rng, f"{value:.4f}", EDGE_CASE_FACTS),
        )

    baseline, candidate = [], []
    for kpi in kpi_names:
        in_failing_segment = (kpi or "").startswith("stock.net")
        error_factor = 0.4 if in_failing_segment else rng.choice(_ERROR_FACTORS)
        base_value = 500 if in_failing_segment else rng.choice(_BASE_VALUES)
        candidate_kpi = kpi and _maybe_edge_case(
            rng, kpi, [None, kpi.upper(), kpi[1:], f"{kpi}xy"], 0.2
        )
        for date in rng.sample(_MONTH_ENDS, rng.randint(1, 3)):
            value = _maybe_edge_case(rng, base_value, _BASE_VALUES, 0.2)
            baseline.append(make_row(date, kpi, value))
            if candidate_kpi is not None:
                candidate.append(make_row(date, candidate_kpi, value * error_factor))
    baseline += [
        make_row(rng.choice(_MONTH_ENDS), GAUGE_KPI, 9950 + n) for n in range(100)
    ]
    candidate += [
        make_row(rng.choice(_MONTH_ENDS), GAUGE_KPI, 9900 + 3 * n) for n in range(50)
    ]
    for kpi in ("listed.oddities", "unlisted.oddities"):
        baseline += [(rng.choice(_MONTH_ENDS), kpi, fact) for fact in EDGE_CASE_FACTS]
        candidate += [(rng.choice(_MONTH_ENDS), kpi, fact) for fact in EDGE_CASE_FACTS]
    return {"kpi_baseline": baseline, "kpi_candidate": candidate}


def _generate_daily_tables(
    rng: random.Random, kpi_names: list
) -> dict[str, list[tuple]]:
    def make_row(day: int, kpi: str, value: float) -> tuple:
        date = _maybe_edge_case(
            rng,
            f"{_START_TIME + datetime.timedelta(days=day):%Y-%m-%d}",
            EDGE_CASE_DATES,
            0.03,
        )
        return date, kpi, _maybe_edge_case(rng, f"{value:.4f}", EDGE_CASE_FACTS, 0.03)

    baseline, candidate = [], []
    for kpi in kpi_names:
        shift_days = rng.choice([0, 0, 0, 2, -1])
        change_day = rng.randrange(45)
        error_factors = [rng.choice([1, 1, 0.9993, 0.97, 0.8]) for _ in range(2)]
        for day in [*range(45), *[7] * (300 if kpi == GAUGE_KPI else 0)]:
            value = 1000 + 5 * day + 100 * (day % 7) + rng.randrange(20)
            if rng.random() < 0.95:
                baseline.append(make_row(day, kpi, value))
            if rng.random() < 0.9 and kpi not in (None, "", kpi_names[0]):
                loaded_at = _START_TIME + datetime.timedelta(
                    days=day, minutes=rng.randrange(-99, 5000)
                )
                candidate_row = make_row(
                    day + shift_days, kpi, value * error_factors[day >= change_day]
                )
                if kpi == kpi_names[1]:
                    candidate_row = make_row(
                        day, kpi, value + _LATE_BOOKING_OFFSETS.get(day % 7, 0)
                    )
                candidate.append(
                    (
                        *candidate_row,
                        _maybe_edge_case(rng, loaded_at, [None, _START_TIME]),
                    )
                )

    keys = [row[:2] for row in rng.sample(baseline, 60)] + [
        ("2025-06-01", "never.loaded")
    ]
    operations = ["upsert", "upsert", "upsert", "delete", "note", "UPSERT"]
    change_log = [
        (
            change_id,
            *rng.choice(keys),
            fact,
            rng.choice(operations),
            _random_timestamp(rng),
        )
        for change_id, fact in enumerate(
            rng.choices(["900", "2000"] * 9 + EDGE_CASE_FACTS, k=150)
        )
    ]
    return {
        "daily_baseline": baseline,
        "daily_candidate": candidate,
        "restatements": change_log,
    }


def _generate_metadata_tables(
    rng: random.Random, kpi_names: list
) -> dict[str, list[tuple]]:
    def random_kpi() -> str | None:
        return _maybe_edge_case(
            rng, rng.choice(kpi_names), [GAUGE_KPI, "nowhere"], 0.15
        )

    verdicts = ["defect", "defect", "accepted", "accepted", "unsure", "Defect", None]
    report_kpis = [
        (random_kpi(), _maybe_edge_case(rng, rng.randrange(25), [None]))
        for _ in range(50)
    ]
    return {
        "report_kpis": [
            *report_kpis,
            ("listed.oddities", 1),
            (kpi_names[0], 2),
            (" ", 2),
            (None, 2),
        ],
        "kpi_renames": [
            (n, random_kpi(), random_kpi(), _random_timestamp(rng)) for n in range(170)
        ],
        "kpi_lineage": [(random_kpi(), random_kpi()) for _ in range(330)],
        "review_verdicts": [
            (n, random_kpi(), rng.choice(verdicts), _random_timestamp(rng))
            for n in range(-10, 110)
        ],
    }


def _generate_export_lines(rng: random.Random, kpi_names: list[str]) -> list[tuple]:
    def random_field(column_name: str) -> str:
        if "kpi" in column_name:
            return _maybe_edge_case(
                rng, rng.choice(kpi_names), ['"a, \\"b\\""', " spaced "]
            )
        if "date" in column_name:
            return rng.choice(_MONTH_ENDS)
        return rng.choice(["100", "100.0", "99.99", "97", "0", "NaN", '"1,234.50"', ""])

    rows = [(0, "notes", 1, "kpi")]
    for feed_id in range(1, 13):
        for file_type, headers in HEADERS.items():
            header = rng.choice(headers)
            num_lines = 60 if feed_id == 1 else rng.choice([0, 6, 6, 12])
            lines = [
                ",".join(map(random_field, header.lower().split(",")))
                for _ in range(num_lines)
            ]
            lines = [
                "  ",
                header,
                *(_maybe_edge_case(rng, line, MALFORMED_LINES) for line in lines),
            ]
            if rng.random() < 0.92:
                rows += [
                    (feed_id, file_type, line_no, line)
                    for line_no, line in enumerate(lines, 1)
                ]
    return rows
