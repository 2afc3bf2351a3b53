"""Predefined jobs that run on a study's input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; all other parameters are keyword
options. Scoring jobs replay replies from the study's call log unless documented otherwise. Each
job module has a companion ``*_sql`` module with DuckDB reference queries that independently
verify its results.
"""
