"""The study's standard queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They use fixed dates and parameters from the 2024 campaigns, and also serve as usage examples
for the jobs and operators. Each module has a matching ``*_sql.py`` with equivalent DuckDB SQL,
which the tests use as a reference.
"""
