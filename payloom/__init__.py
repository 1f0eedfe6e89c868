"""Payloom: Spark pipelines that turn raw pay surveys into clean tables, features and a pay model."""

__version__ = "0.1.0"
