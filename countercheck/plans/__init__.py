"""Built-in reports. Each takes a SparkSession and the directory containing the migration tables.

Where a report's result can be specified exactly, the adjacent `*_SQL` constant is a reference
implementation in plain DuckDB SQL, not optimized for scale. Tests compare the report against it.
"""
