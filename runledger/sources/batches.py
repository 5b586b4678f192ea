"""Partitioned Parquet tables that a single writer appends to in atomic batches.

::

    <root>/<table>/batch=<number>-<attempt>/open=false/   closed rows, appended to the history
    <root>/<table>/batch=<number>-<attempt>/open=true/    full set of open (in-progress) rows
    <root>/_done/<number>                                 commit marker, written last

A batch without a commit marker is never read, so it is safe to retry. Open rows are carried
forward between batches, which lets a job process them without scanning the history.
"""

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger import schemas
from runledger.operators.dedup import first_per_key
from runledger.operators.joins import lookup_by_keys
from runledger.sources import files

# Serialize writes to the same root across the threads of one application.
_WRITE_LOCKS: dict[str, threading.RLock] = defaultdict(threading.RLock)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key, sort order and pre-existing data.

    With a ``key``, writes are upserts: reads return each key's row from the latest batch. Files are
    sorted by ``key``, or else by ``sorted_by``, to enable data skipping on lookups. ``earlier``
    reads external rows that are always included. ``initial`` reads seed rows that are used only
    until a batch first writes the table.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    earlier: Callable[[], DataFrame] | None = None
    initial: Callable[[], DataFrame] | None = None


class WriteResult(NamedTuple):
    """The written rows, read back from storage, with the metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]


@dataclass
class Snapshot:
    """Table state after ``version`` batches, with consumed ``inputs`` and metadata ``notes``."""

    folder: "BatchFolder"
    version: int = 0
    inputs: frozenset[str] = frozenset()
    notes: dict[str, Any] = field(default_factory=dict)
    open_paths: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    closed_paths: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def has(self, table: str) -> bool:
        """Return whether any committed batch has written the table."""
        return table in self.open_paths

    def read(self, table: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the table's rows as of this snapshot.

        ``keys_df`` filters the scan to rows that match one of its rows on all of its columns. If
        the table has a key, those columns must be part of it.
        """
        spec = self.folder.tables[table]
        paths = self.closed_paths.get(table, ()) + self.open_paths.get(table, ())
        read_external = spec.earlier or (None if self.has(table) else spec.initial)
        return self._rows(table, paths, keys_df, read_external)

    def open_rows(self, table: str) -> DataFrame:
        """Return the open rows from the latest batch that wrote the table."""
        return self._rows(table, self.open_paths.get(table, ()))

    def closed_rows(self, table: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the rows that batches appended to the table's history."""
        return self._rows(table, self.closed_paths.get(table, ()), keys_df)

    def _rows(
        self,
        table: str,
        paths: tuple[str, ...],
        keys_df: DataFrame | None = None,
        read_external: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        spark = self.folder.spark
        spec = self.folder.tables[table]
        schema = StructType(
            spec.schema.fields + schemas.columns(batch=schemas.STRING).fields
        )
        reader = spark.read.schema(schema).option(
            "basePath", f"{self.folder.root}/{table}"
        )
        df = (
            reader.parquet(*paths)
            if paths
            else spark.range(0).select().to(schema).limit(0)
        )
        if read_external:
            df = df.unionByName(read_external(), allowMissingColumns=True)
        if keys_df is not None and (paths or read_external):
            df = lookup_by_keys(df, keys_df)
        if spec.key and len({path.rpartition("/")[0] for path in paths}) > 1:
            df = first_per_key(df, spec.key, F.desc("batch"))
        return df.select(*spec.schema.names)


def _write_with_metrics(
    df: DataFrame, metrics: tuple[Column, ...], save: Callable
) -> WriteResult:
    observation = Observation()
    saved_df = save(df.observe(observation, F.count("*").alias("rows"), *metrics))
    metric_values = observation.get
    return WriteResult(saved_df, metric_values.pop("rows"), metric_values)


@dataclass
class Batch(Snapshot):
    """A transaction that can write each table once. Reads see the state before the batch."""

    name: str = ""
    scratch: ExitStack = field(default_factory=ExitStack)
    used_up: list[str] = field(default_factory=list)
    tables_written: list[str] = field(default_factory=list)

    def keep(self, df: DataFrame, *metrics: Column) -> WriteResult:
        """Materialize a DataFrame to scratch files that are deleted when the batch ends."""

        def save(observed_df: DataFrame) -> DataFrame:
            return self.scratch.enter_context(files.computed_once(observed_df))

        return _write_with_metrics(df, metrics, save)

    def write(self, table: str, df: DataFrame, *metrics: Column) -> WriteResult:
        """Append rows to the history. Rows where ``open`` is true replace all open rows instead.

        Different tables may be written from different threads.
        """
        spec = self.folder.tables[table]
        path = self.folder.path(table, self.name)
        sort_cols = spec.key or spec.sorted_by
        partition_cols = [name for name in df.columns if name == "open"]
        schema = StructType(
            spec.schema.fields + [df.schema[name] for name in partition_cols]
        )

        def save(observed_df: DataFrame) -> DataFrame:
            writer = (
                observed_df.sortWithinPartitions(*partition_cols, *sort_cols)
                if sort_cols
                else observed_df
            ).write
            writer = writer.option("compression", files.COMPRESSION)
            writer.partitionBy(partition_cols).parquet(
                path if partition_cols else f"{path}/open=false"
            )
            return self.folder.spark.read.schema(spec.schema).parquet(path).drop("open")

        self.tables_written.append(table)
        return _write_with_metrics(df.select(*schema.names).to(schema), metrics, save)


class BatchFolder:
    """A store for one job's tables under a single root directory."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, TableSpec]):
        self.spark = spark
        self.root = root
        self.tables = tables
        self._latest = Snapshot(self)

    def path(self, table: str, batch_name: str) -> str:
        """Return the table's partition directory for the given batch."""
        return f"{self.root}/{table}/batch={batch_name}"

    def _marker(self, version: int) -> str:
        return f"{self.root}/_done/{version:012d}"

    def _following(self, previous: Snapshot, commit: dict) -> Snapshot:
        open_paths = dict(previous.open_paths)
        closed_paths = dict(previous.closed_paths)
        for table in commit["tables"]:
            path = self.path(table, commit["batch"])
            partitions = files.list_directory(self.spark, path)
            open_paths[table] = (
                (f"{path}/open=true",) if "open=true" in partitions else ()
            )
            if "open=false" in partitions:
                closed_paths[table] = (
                    *closed_paths.get(table, ()),
                    f"{path}/open=false",
                )
        inputs = previous.inputs.union(commit["inputs"])
        return Snapshot(
            self,
            previous.version + 1,
            inputs,
            commit["notes"],
            open_paths,
            closed_paths,
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest committed batch."""
        latest = self._latest
        while files.exists(self.spark, marker := self._marker(latest.version + 1)):
            latest = self._following(
                latest, json.loads(files.read_text(self.spark, marker))
            )
        self._latest = latest
        return latest

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table)

    @contextmanager
    def batch(self) -> Iterator[Batch]:
        """Start the next batch, and commit it if the block exits without an error.

        The commit raises ``FileExistsError`` if another application committed to the root first.
        """
        with _WRITE_LOCKS[self.root], ExitStack() as scratch:
            previous = self.snapshot()
            name = f"{previous.version + 1:012d}-{uuid.uuid4().hex}"
            batch = Batch(**vars(previous), name=name, scratch=scratch)
            batch.notes = dict(previous.notes)
            yield batch
            if batch.tables_written or batch.used_up or batch.notes != previous.notes:
                commit = {
                    "batch": name,
                    "tables": batch.tables_written,
                    "inputs": batch.used_up,
                }
                content = json.dumps(commit | {"notes": batch.notes}).encode()
                files.create_file_atomically(
                    self.spark, self._marker(batch.version + 1), content
                )
