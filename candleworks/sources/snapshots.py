"""Parquet tables whose readers always see one whole version.

A table is a folder of small numbered files, its snapshots.  Each names the
partitions that make up the table at that moment, and what they hold: rows,
range of open times, newest receipt and a digest.  The data lie beside the
tables in folders that are never changed once written, one for each load:

    staging/00000007.json
    fact/00000004.json
    data/load=<id>/close_hour=<hour>/part-*.parquet

A write first stores its partitions as a new load and then adds the next
snapshot by one rename, so a reader meets the old table or the new one, at
every step and after every failure.  Loads that no snapshot names are ignored.
Earlier snapshots stay readable, and tables of one folder can share data: a
table takes over another's snapshot without copying a row.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleworks import schemas
from candleworks.session import create_file, list_names, read_text

PARTITION = "close_hour"
LOAD = "load"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
#: Partitions up to which a read names each folder instead of filtering whole loads.
NAMED_FOLDERS = 200


class Part(NamedTuple):
    """One partition of a snapshot; times in epoch microseconds, None where no row has one."""

    hour: str | None
    load: str
    rows: int
    first_open: int | None
    last_open: int | None
    newest: int | None
    digest: str


class Snapshot(NamedTuple):
    parts: list[Part]
    #: Newest receipt among rows of the table that are kept elsewhere.
    elsewhere: int | None = None

    @property
    def newest(self) -> int | None:
        """The high-water mark: newest receipt in epoch microseconds."""
        marks = [m for m in (self.elsewhere, *(p.newest for p in self.parts)) if m is not None]
        return max(marks, default=None)


def row_digest(columns: list[str] = schemas.STAGING_COLUMNS):
    """Aggregate that is equal for equal multisets of rows, whatever their order."""
    return F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(38,0)")), F.lit(0)).cast("string")


class SnapshotTable:
    """A table of candles partitioned by the hour of ``close_time``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = schemas.STAGING):
        self.spark, self.path = spark, path.rstrip("/")
        self.data = f"{self.path.rpartition('/')[0]}/data"
        self.schema = schema

    # Snapshots ----------------------------------------------------------------

    def versions(self) -> list[int]:
        names = (n.removesuffix(".json") for n in list_names(self.spark, self.path) if n.endswith(".json"))
        return sorted(int(n) for n in names if n.isdigit())

    def snapshot(self, version: int | None = None) -> Snapshot:
        """The given snapshot or else the newest; a table without one is empty."""
        if version is None:
            versions = self.versions()
            if not versions:
                return Snapshot([])
            version = versions[-1]
        found = json.loads(read_text(self.spark, self._file(version)))
        return Snapshot([Part(*p) for p in found["parts"]], found["elsewhere"])

    def _file(self, version: int) -> str:
        return f"{self.path}/{version:08d}.json"

    def publish(self, snapshot: Snapshot, after: int | None) -> int:
        """Make ``snapshot`` the table's newest, if ``after`` still is; returns its number."""
        version = 0 if after is None else after + 1
        create_file(self.spark, self._file(version), json.dumps(snapshot._asdict()))
        return version

    def current(self) -> int | None:
        return max(self.versions(), default=None)

    # Reading --------------------------------------------------------------------

    def read(
        self,
        version: int | None = None,
        hours: list[str | None] | None = None,
        opened_since: int | None = None,
        received_since: int | None = None,
    ) -> DataFrame:
        """Rows of a snapshot with their ``close_hour``, from only the partitions that can hold what is asked for.

        ``hours`` chooses partitions.  ``opened_since`` and ``received_since``
        (epoch microseconds) leave out partitions whose rows all opened, or were
        received, earlier; the others are read whole.
        """
        snapshot = self.snapshot(version)
        parts = snapshot.parts
        if hours is not None:
            wanted = set(hours)
            parts = [p for p in parts if p.hour in wanted]
        if opened_since is not None:
            parts = [p for p in parts if p.last_open is not None and p.last_open >= opened_since]
        if received_since is not None:
            parts = [p for p in parts if p.newest is not None and p.newest >= received_since]
        return self.read_parts(parts).drop(LOAD)

    def read_parts(self, parts: list[Part]) -> DataFrame:
        """Rows of the given partitions, of any snapshots, with their ``load`` and ``close_hour``."""
        fields = [f for f in self.schema.fields if f.name != PARTITION]
        schema = T.StructType([*fields, T.StructField(LOAD, T.StringType()), T.StructField(PARTITION, T.StringType())])
        if not parts:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.data)
        if len(parts) <= NAMED_FOLDERS:
            return reader.parquet(*(f"{self.data}/{LOAD}={p.load}/{PARTITION}={p.hour or NULL_FOLDER}" for p in parts))
        wanted: dict[str, set[str]] = {}
        for part in parts:
            wanted.setdefault(part.load, set()).add(f"{PARTITION}={part.hour or NULL_FOLDER}")
        rows = reader.parquet(*(f"{self.data}/{LOAD}={load}" for load in wanted))
        for load, folders in wanted.items():
            # A condition on folders alone, so the scan leaves the others out.
            if others := [n for n in list_names(self.spark, f"{self.data}/{LOAD}={load}") if "=" in n and n not in folders]:
                hours = [n.partition("=")[2] for n in others]
                rows = rows.where((F.col(LOAD) != load) | ~F.coalesce(F.col(PARTITION), F.lit(NULL_FOLDER)).isin(hours))
        return rows

    # Writing --------------------------------------------------------------------

    def _store(self, rows: DataFrame) -> list[Part]:
        """Write ``rows`` (with their hour) as a new load, clustered by symbol; returns its partitions."""
        load = uuid.uuid4().hex[:12]
        folder = f"{self.data}/{LOAD}={load}"
        order = (PARTITION, "symbol", "close_time")
        # Adaptive execution splits large hours and joins small ones, by sizes it has measured.
        spread = rows.hint("rebalance", F.col(PARTITION)).sortWithinPartitions(*order)
        spread.write.partitionBy(PARTITION).parquet(folder)
        fields = [f for f in self.schema.fields if f.name != PARTITION] + [T.StructField(PARTITION, T.StringType())]
        written = self.spark.read.schema(T.StructType(fields)).parquet(folder)
        found = written.groupBy(PARTITION).agg(
            F.count("*"),
            F.unix_micros(F.min("open_time")),
            F.unix_micros(F.max("open_time")),
            F.unix_micros(F.max("ingested_at")),
            row_digest(),
        )
        return sorted((Part(r[0], load, *r[1:]) for r in found.collect()), key=lambda p: p.hour or "")

    def overwrite(self, rows: DataFrame, elsewhere: int | None = None) -> int:
        """Make ``rows`` the whole table; returns the new snapshot's number."""
        after = self.current()
        return self.publish(Snapshot(self._store(rows), elsewhere), after)

    def replace_hours(self, rows: DataFrame, hours: list[str | None], after: int | None) -> int:
        """Make ``rows`` the whole content of the given hours, in the table as it was at snapshot ``after``."""
        old = self.snapshot(after) if after is not None else Snapshot([])
        fresh = self._store(rows)
        kept = [p for p in old.parts if p.hour not in set(hours)]
        return self.publish(Snapshot(kept + fresh, old.elsewhere), after)

    def take_over(self, other: SnapshotTable) -> int:
        """Become what ``other``, a table of the same folder, is now, without copying data."""
        return self.publish(other.snapshot(), self.current())

    def unused_loads(self, tables: list[SnapshotTable], keep: int) -> list[str]:
        """Folders of loads that none of the last ``keep`` snapshots of this table and ``tables`` name.

        A write in progress has not named its load yet, so remove only folders
        older than any write takes.
        """
        used = {p.load for t in [self, *tables] for v in t.versions()[-keep:] for p in t.snapshot(v).parts}
        names = (n for n in list_names(self.spark, self.data) if n.startswith(f"{LOAD}="))
        return [f"{self.data}/{n}" for n in names if n.removeprefix(f"{LOAD}=") not in used]
