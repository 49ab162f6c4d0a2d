"""Column expressions for facts, dates, KPI names and CSV lines, using only Spark built-ins."""
