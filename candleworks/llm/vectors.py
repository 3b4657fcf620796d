"""Vectors of whole numbers, shared by the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.sources.tables import table_path

#: Components stay within this distance of zero, so that products of vectors fit a long integer.
LARGEST = 2**24
#: Whole numbers below this are exact as doubles.
_EXACT = 2.0**53


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "embeddings"))


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down and kept within ``LARGEST`` of zero."""
    limit = F.lit(float(LARGEST))
    return F.transform(
        vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, limit), -limit)).cast("int")
    )


def of_equal_length(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """``rows`` with shorter vectors filled up with zeros, and the common length."""
    width = rows.agg(F.max(F.size(column))).first()[0] or 0
    missing = F.array_repeat(F.lit(0), F.lit(width) - F.size(column))
    return rows.withColumn(column, F.concat(column, missing)), width


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width).astype(np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    largest = [max(float(np.abs(x).max(initial=0)), 1.0) for x in (a, b)]
    if a.shape[1] * largest[0] * largest[1] < _EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T
