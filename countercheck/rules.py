"""Reconciliation constants: statuses, severity bands, placeholder values and file names."""

# A KPI is critical if any report uses it, and optional otherwise.
CRITICAL = "Critical"
OPTIONAL = "Optional"
STATUSES = (CRITICAL, OPTIONAL)

# Severity bands, mapped to their inclusive upper bound on deviation in percent.
BAND_EDGES = {"ok": 0.0, "y1": 0.01, "y2": 0.05, "y3": 0.1, "r1": 1.0, "r2": 5.0}
TOP_BAND = "r3"
NO_BAND = "none"

YELLOW_BANDS = ("y1", "y2", "y3")
RED_BANDS = ("r1", "r2", "r3")
BANDS = (*BAND_EDGES, TOP_BAND, NO_BAND)

# A pair is red if its deviation exceeds this percentage and its difference exceeds the ignore threshold.
RED_THRESHOLD = BAND_EDGES["y3"]
DEFAULT_IGNORE_THRESHOLD = 1.0

# Placeholder values for the candidate fact, deviation and difference of an absent row.
ABSENT_MARKERS = {
    "fact2": "Not Present in 2.0",
    "deviation": "not determined",
    "difference": "not determined",
}

# The columns of a result record, in order.
RESULT_COLUMNS = (
    "kpi_date",
    "kpi",
    "fact1",
    "fact2",
    "deviation",
    "status",
    "difference",
)

# Required headers for each export type, keyed by target column name.
EXPORT_HEADERS = {
    "baseline": {"kpi_date": "date", "kpi": "kpi", "fact1": "1dotFact"},
    "candidate": {"kpi_date": "date", "kpi": "kpi", "fact2": "2dotFact"},
    "reports": {"kpi": "kpi"},
}

# The view names that analysts' SQL relies on, mapped to their source export and status filter.
VIEWS = {
    "firsttable": ("baseline", None),
    "secondtable": ("candidate", None),
    "reportskpitable": ("reports", None),
    "reportkpi": ("baseline", CRITICAL),
    "optionalkpifor1dot0": ("baseline", OPTIONAL),
}

# The ten result folders, mapped to their status and section. Downstream consumers rely on these
# exact names, including the missing underscore in the last one.
PRESENT = "present"
ABSENT = "absent"
RESULT_FOLDERS = {
    "critical_absent": (CRITICAL, ABSENT),
    "critical_present": (CRITICAL, PRESENT),
    "critical_dev_lessthan_1": (CRITICAL, "r1"),
    "critical_dev_between_1to5": (CRITICAL, "r2"),
    "critical_dev_greaterthan_5": (CRITICAL, "r3"),
    "optional_absent": (OPTIONAL, ABSENT),
    "optional_present": (OPTIONAL, PRESENT),
    "optional_dev_lessthan_1": (OPTIONAL, "r1"),
    "optional_dev_between_1to5": (OPTIONAL, "r2"),
    "optional_dev_greaterthan5": (OPTIONAL, "r3"),
}
