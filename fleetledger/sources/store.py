"""Parquet tables with atomic, idempotent writes.

Spark writes each change to a new directory, `<table>/_write=<n>`. The change becomes visible only
once a commit file in `<table>/_commits` references it, so readers never see partial output from a
failed job. Each commit records the label of the step that made it, which is all a restarted job
needs to resume. Nothing is overwritten or deleted. Concurrent writers to a table are not supported.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count, groupby
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.sources.files import Folder
from fleetledger.sources.schemas import (
    TABLES,
    Columns,
    conform_to_schema,
    to_ddl,
    create_empty_df,
    read_table,
)
from fleetledger.sources.scratch import new_scratch_path

Mode = Literal["replace", "append", "upsert"]

# Upserts are merged on read; the table is compacted after this many to keep reads cheap.
UPSERTS_PER_COMPACTION = 32


@dataclass(frozen=True)
class Write:
    """Metadata for one write: which directory holds its rows and how they apply to the table."""

    number: int
    label: str | None
    mode: Mode
    columns: Columns
    partition_by: str | None
    key: list[str]
    nulls_match: bool

    def shape(self) -> tuple:
        """Return the grouping key used to read consecutive compatible writes in one scan."""
        return self.mode, self.columns, self.partition_by, self.key, self.nulls_match


class Table:
    """A Parquet table backed by a commit log. `initial` provides the base rows until the first replace."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path
        self._initial = initial
        self._folder = Folder(spark, path)
        self._committed: list[Write] = []

    def history(self) -> list[Write]:
        """Return the committed writes, oldest first."""
        while self._folder.exists(self._next_note()):
            self._committed.append(
                Write(**json.loads(self._folder.read_text(self._next_note())))
            )
        return list(self._committed)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(write.label == label for write in self.history())

    def exists(self) -> bool:
        """Return whether the table has initial data or a committed write."""
        return self._initial is not None or bool(self.history())

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every commit."""
        return max((write.number for write in self.history()), default=0)

    def read(self, empty_as: Columns | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        If the table does not exist, raise `FileNotFoundError` unless `empty_as` gives a schema for an empty result.
        """
        df, history = self._initial, self.history()
        last_replace = max(
            (i for i, write in enumerate(history) if write.mode == "replace"), default=0
        )
        for _, group in groupby(history[last_replace:], Write.shape):
            writes = list(group)
            if writes[0].mode == "replace":
                df = self._scan(writes).drop("_write")
            elif writes[0].mode == "append":
                df = _union_by_name(df, self._scan(writes).drop("_write"))
            else:
                df = self._merge(df, writes)
        if df is None and empty_as is None:
            raise FileNotFoundError(f"no input and no committed write for {self.path}")
        return create_empty_df(self.spark, empty_as) if df is None else df

    def written_by(self, label: str) -> DataFrame:
        """Return only the rows committed under this label."""
        writes = [write for write in self.history() if write.label == label]
        if not writes:
            raise KeyError(f"{self.path} has no write labelled {label!r}")
        return self._scan(writes).drop("_write")

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Replace the table's contents with `df`."""
        self._write_once(
            df, "replace", label, partition_by=partition_by, rebalance=rebalance
        )

    def append(
        self, df: DataFrame, label: str | None = None, partition_by: str | None = None
    ) -> None:
        """Append rows. New columns are allowed and are read as null for existing rows."""
        self._write_once(df, "append", label, partition_by=partition_by)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        label: str | None = None,
        nulls_match: bool = True,
    ) -> None:
        """Upsert `df`, replacing all stored rows with matching keys. Only `df` is written, apart from compaction."""
        self._write_once(df, "upsert", label, key=key, nulls_match=nulls_match)
        recent_modes = [
            write.mode for write in self.history()[-UPSERTS_PER_COMPACTION:]
        ]
        if (
            len(recent_modes) == UPSERTS_PER_COMPACTION
            and "replace" not in recent_modes
        ):
            self.replace(self.read())

    def prepare(
        self,
        df: DataFrame,
        mode: Mode,
        label: str | None = None,
        partition_by: str | None = None,
        key: Sequence[str] = (),
        nulls_match: bool = True,
        rebalance: bool = True,
    ) -> Write:
        """Write the data files for a change, which stays invisible to readers until `commit`.

        Without `rebalance`, a partitioned write skips the shuffle, and each task writes a file per partition value.
        """
        columns = dict(df.dtypes)
        if mode != "replace":
            self._require_stored_types(columns)
        next_version = next(
            n
            for n in count(self.version() + 1)
            if not self._folder.exists(f"_write={n}")
        )
        write = Write(
            next_version, label, mode, columns, partition_by, list(key), nulls_match
        )
        if partition_by and rebalance:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            df = df.hint("rebalance", partition_by)
        df.write.parquet(self._location(write), partitionBy=partition_by)
        return write

    def commit(self, write: Write) -> None:
        """Commit a prepared write, making it visible to readers."""
        if write.number <= self.version():
            raise RuntimeError(f"{self.path} has changed since this write was prepared")
        self._folder.create_text(self._next_note(), json.dumps(asdict(write)))

    def _next_note(self) -> str:
        return f"_commits/{len(self._committed) + 1}.json"

    def _write_once(
        self, df: DataFrame, mode: Mode, label: str | None, **options
    ) -> None:
        if label is None or not self.has(label):
            self.commit(self.prepare(df, mode, label, **options))

    def _require_stored_types(self, columns: Columns) -> None:
        for last_write in self.history()[-1:]:
            mismatched = [
                name
                for name, dtype in columns.items()
                if last_write.columns.get(name, dtype) != dtype
            ]
            if mismatched:
                raise TypeError(
                    f"{self.path} stores {mismatched} in another type; migrate the table first"
                )

    def _location(self, write: Write) -> str:
        return f"{self.path}/_write={write.number}"

    def _scan(self, writes: list[Write]) -> DataFrame:
        columns = {**writes[0].columns, "_write": "int"}
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        df = reader.parquet(*map(self._location, writes))
        return df.selectExpr(*columns) if writes[0].partition_by else df

    def _merge(self, base_df: DataFrame | None, upserts: list[Write]) -> DataFrame:
        """Apply the upserts to `base_df`, dropping every row whose key appears in a later upsert.

        This uses a plain anti join and relies on adaptive query execution to handle skewed keys.
        """
        latest = upserts[-1]
        older_df = None if base_df is None else base_df.withColumn("_write", F.lit(0))
        if len(upserts) > 1:
            older_df = _union_by_name(older_df, self._scan(upserts[:-1]))
        if older_df is not None:
            keys = self._scan(upserts).selectExpr(
                *(f"{name} AS _later_{name}" for name in [*latest.key, "_write"])
            )
            equality_op = "<=>" if latest.nulls_match else "="
            conditions = [
                f"{name} {equality_op} _later_{name}" for name in latest.key
            ] + ["_write < _later__write"]
            older_df = older_df.join(
                keys.distinct(), F.expr(" AND ".join(conditions)), "left_anti"
            )
        return _union_by_name(older_df, self._scan([latest])).drop("_write")


def _union_by_name(left: DataFrame | None, right: DataFrame) -> DataFrame:
    return right if left is None else left.unionByName(right, allowMissingColumns=True)


class Store:
    """A catalog of the tables that a job reads and writes.

    Tables are initialized from `<name>.parquet` in the optional, read-only `input_dir`.
    Writes go to `output_dir`, so jobs that share it see each other's results.
    """

    def __init__(self, spark: SparkSession, input_dir: str | None, output_dir: str):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, input_dir: str | None) -> "Store":
        """Create a store that writes to a new directory in the session's shared scratch storage."""
        return cls(spark, input_dir, new_scratch_path(spark))

    def reopened(self) -> "Store":
        """Return a new store over the same directories with no cached state, as after a restart."""
        return Store(self.spark, self.input_dir, self.output_dir)

    def path(self, name: str) -> str:
        """Return the path under `output_dir` for a table or other named output."""
        return f"{self.output_dir}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        if name not in self._tables:
            initial = (
                read_table(self.spark, self.input_dir, name)
                if self._has_input(name)
                else None
            )
            self._tables[name] = Table(self.spark, self.path(name), initial)
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def export(self, export_dir: str, names: Sequence[str] | None = None) -> None:
        """Export each table's current snapshot to a new `<export_dir>/<name>.parquet` directory.

        Defaults to the existing input tables. Input tables are conformed to their declared schemas,
        so that a new store can be initialized from the export.
        """
        for name in names or [name for name in TABLES if self.table(name).exists()]:
            df = (
                conform_to_schema(self.read(name), TABLES[name])
                if name in TABLES
                else self.read(name)
            )
            df.write.parquet(f"{export_dir}/{name}.parquet")

    def table_as_stored(self, name: str) -> Table:
        """Return the table with its input files read in their stored schema, which may predate the declared one."""
        initial = (
            self.spark.read.parquet(f"{self.input_dir}/{name}.parquet")
            if self._has_input(name)
            else None
        )
        return Table(self.spark, self.path(name), initial)

    def _has_input(self, name: str) -> bool:
        return bool(
            name in TABLES
            and self.input_dir
            and Folder(self.spark, self.input_dir).exists(f"{name}.parquet")
        )
