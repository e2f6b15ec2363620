"""Deterministic aggregate functions that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Return the value with the highest weight, breaking ties by the smallest value."""
    return F.min_by(value_col, F.struct(-F.col(weight_col), value_col))
