"""Arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the divisor is 0 or NULL."""
    return F.when(denominator != F.lit(0), numerator / denominator)
