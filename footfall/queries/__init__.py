"""Predefined queries: functions that take ``(spark, data_dir)`` and run one job on a directory of tables.

Jobs that persist data write to a new scratch directory and return the result read back from it. Most
queries have a matching ``*_SQL`` constant, a reference implementation in plain DuckDB SQL that is not
designed to scale. The tests compare each query's output with its reference SQL.
"""
