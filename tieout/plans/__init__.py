"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Most modules have a companion ``*_sql`` module with reference implementations in plain DuckDB SQL, not optimized for
scale. The tests compare each query's output with its reference SQL.
"""
