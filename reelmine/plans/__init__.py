"""Named queries over a data folder, each a function of ``(spark, data_dir)`` that returns a DataFrame.

A plan only selects the input tables and default parameters; the logic lives in the operators and jobs.
Intermediate job output is written to scratch storage. Each module has a companion ``*_sql`` module with
equivalent DuckDB queries, and the tests compare their results.
"""
