"""Table scans with declared schemas, and the symbol dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.session import configure


class ConflictingDimensionRows(ValueError):
    """Two different dimension rows share a symbol; a join would inflate."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a folder of Parquet tables with its declared schema."""
    configure(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def load_symbols(symbols: DataFrame) -> DataFrame:
    """The symbol dimension with declared types.

    Exact repeated rows collapse to one and rows with a NULL symbol are
    dropped; values are kept as they are.  Two different rows for one symbol
    raise :class:`ConflictingDimensionRows`, since they would duplicate every
    candle in a join.
    """
    dim = (
        symbols.select(
            F.col("symbol").cast("string"),
            F.col("full_name").cast("string"),
            F.col("category").cast("string"),
            F.col("launch_year").cast("bigint"),
        )
        .where(F.col("symbol").isNotNull())
        .distinct()
    )
    conflicts = dim.groupBy("symbol").count().where(F.col("count") > 1).limit(5).collect()
    if conflicts:
        names = ", ".join(repr(r["symbol"]) for r in conflicts)
        raise ConflictingDimensionRows(f"conflicting dimension rows for symbol(s) {names}")
    return dim


def read_symbols_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a dimension CSV with a header, typed by the declared schema."""
    raw = spark.read.csv(path, schema=schemas.SYMBOLS, header=True)
    return load_symbols(raw)
