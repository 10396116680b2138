"""Helpers for literals that would be slow to build element by element."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def numeric_array_literal(
    values: Iterable[float], element_type: str = "double"
) -> Column:
    """Build an array literal of any length by passing it to Spark as a single JSON string."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
