"""Predefined queries: functions of `(spark, data_dir)` that each compute a result from a directory of input tables.

A job-backed query runs its job against a new warehouse under the shared directory and returns the stored
output. Most queries have an accompanying `.sql` file with the equivalent query in plain DuckDB SQL.
"""
