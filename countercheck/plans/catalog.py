"""Registry of built-in reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from countercheck.plans import (
    corrections,
    diagnostics,
    feeds,
    fitted,
    formulas,
    names,
    outputs,
    parallel_run,
    period_end,
    progress,
    quick_looks,
    releases,
    views,
)

_REPORT_MODULES = (
    period_end,
    outputs,
    views,
    feeds,
    diagnostics,
    progress,
    names,
    formulas,
    parallel_run,
    corrections,
    releases,
    quick_looks,
    fitted,
)

# Every public function defined in a report module is registered as a report.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: report
    for module in _REPORT_MODULES
    for name, report in vars(module).items()
    if inspect.isfunction(report)
    and report.__module__ == module.__name__
    and name[0] != "_"
}
