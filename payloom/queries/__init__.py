"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write tables or models use a new workspace inside the shared checkpoint directory;
the jobs in ``payloom.plans`` and ``payloom.streaming`` take persistent paths instead.
Each module has a matching ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""
