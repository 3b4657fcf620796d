"""Replacing whole partitions of a Parquet table so that a crash at any step loses no row.

Spark's own partition overwrite removes a folder before the new one is in
its place, so it can lose the only copy.  Here the new partitions are
written to a folder inside the table whose name starts with ``_``, which
readers skip.  Renaming it to ``_replacing`` decides the replacement: before
that the table is untouched, after it the next writer finishes what is left.

Nothing is deleted.  Superseded partitions move to ``_replaced-*`` folders,
which a retention rule of the storage can remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from candleworks.session import for_each, list_names, make_dirs, move_path, path_exists, write_marker

PENDING = "_replacing"
MARKER = "_SUCCESS"
NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(column: str, value: str | None) -> str:
    """Folder name of a partition, as Spark writes it for dates and times."""
    return f"{column}={NULL_VALUE if value is None else value.replace(':', '%3A')}"


def finish_replacement(spark: SparkSession, table: str) -> None:
    """Move decided partitions into place; an empty one only retires its predecessor."""
    pending = f"{table}/{PENDING}"
    if not path_exists(spark, pending):
        return
    replaced = f"{table}/_replaced-{uuid.uuid4().hex[:12]}"
    current = set(list_names(spark, table))

    def finish(name: str) -> None:
        if name in current:
            move_path(spark, f"{table}/{name}", f"{replaced}/{name}")
        if list_names(spark, f"{pending}/{name}"):
            move_path(spark, f"{pending}/{name}", f"{table}/{name}")

    for_each(finish, [n for n in list_names(spark, pending) if "=" in n])
    move_path(spark, pending, f"{replaced}/{PENDING}")


def replace_partitions(
    spark: SparkSession, rows: DataFrame, table: str, column: str, values: list[str | None], marked: bool = False
) -> None:
    """Make ``rows`` the whole content of the partitions ``values`` of ``table``.

    ``rows`` may read the table itself.  With ``marked``, every partition
    comes with a ``_SUCCESS`` marker of its own.
    """
    fresh = f"{table}/_writing-{uuid.uuid4().hex[:12]}"
    # Nobody reads the new folder before it is moved, so each task may put its own files in place.
    rows.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy(column).parquet(fresh)
    written = set(list_names(spark, fresh))

    def complete(folder: str) -> None:
        if folder not in written:
            make_dirs(spark, f"{fresh}/{folder}")
        elif marked:
            write_marker(spark, f"{fresh}/{folder}/{MARKER}")

    for_each(complete, {partition_folder(column, v) for v in values})
    move_path(spark, fresh, f"{table}/{PENDING}")
    finish_replacement(spark, table)
