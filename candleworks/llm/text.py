"""Words, keys and table access shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from candleworks.session import run_dir
from candleworks.sources.tables import table_path

# Everything in ASCII that is neither letter nor digit separates words; all
# other characters, accented letters included, belong to them.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def words(text: Column) -> Column:
    """The words of a text in order, as written; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def text_key(text: Column) -> Column:
    """Tells apart rows that share an id but not their text."""
    return F.xxhash64(text)


def join_by_document(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on (doc_id, text_key), where null ids match each other; keys come from ``left``."""
    keys = right.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    match = left.doc_id.eqNullSafe(keys._doc_id) & (left.text_key == keys._text_key)
    return left.join(keys, match, how).drop("_doc_id", "_text_key")


def map_texts(docs: DataFrame, function, schema: str, *columns: str) -> DataFrame:
    """``function(table)`` on Arrow batches of ``columns`` and ``text``, returning a dict of columns.

    Batches hold at most a thousand documents, so even long texts fit into a
    worker's memory.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict(function(batch), schema=target)

    return docs.select(*columns, "text").mapInArrow(run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, so later steps neither recompute nor lose it."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
