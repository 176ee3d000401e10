"""Job definitions. Each job reads tables, applies operators, writes its output tables and returns a DataFrame.

Every job takes `(spark, data_dir, lake_dir=None)` followed by its own keyword parameters. `data_dir` holds the
read-only input tables. Output tables are written to `lake_dir` and take precedence over the inputs in later jobs.
Without `lake_dir`, the job is a dry run that writes to a temporary directory.

Each module has a companion `<module>_sql.py` with equivalent DuckDB queries that the tests use as a reference.
"""
