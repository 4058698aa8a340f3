"""Batch jobs. Each is a function that takes a SparkSession and the source table directory.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the matching job module. The tests
compare their results.
"""
