"""Helpers for map and array literals."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit, try_element_at


def collection_literal(value: Any, data_type: str) -> Column:
    """Encode a list or dict as a single literal, keeping the query plan small at any size."""
    return from_json(lit(json.dumps(value)), data_type)


def map_lookup(key: Column, mapping: Mapping[str, Any], value_type: str) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is not found."""
    return try_element_at(
        collection_literal(dict(mapping), f"map<string, {value_type}>"), key
    )


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the projected expression everywhere
    the filter references it. A generator blocks this predicate pushdown.
    """
    return explode(array(expression))
