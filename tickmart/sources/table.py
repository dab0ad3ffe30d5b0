"""Write-audit-publish (WAP) tables on plain Parquet.

Every write goes to a new folder. Once it is complete and has passed its audit, it is committed by
a small versioned pointer file that lists the folders in the new snapshot::

    <table>/write_id=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/_published/0000000007.json

A job that fails mid-write therefore leaves readers on the previous snapshot, and a job can read the
table that it is about to overwrite. Concurrent writers are not supported.
"""

import json
from collections import Counter, deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tickmart.operators.ordering import sort_by_range
from tickmart.session import configure
from tickmart.sources import files
from tickmart.sources.scratch import short_lived_tables

Audit = Callable[[DataFrame], object]

# Spark's folder name for rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
NUMBERED_RUNS_WRITER_ID = "runs"
MAX_FOLDERS_PER_PARTITION = 100
# Retention for tables updated every micro-batch: a reader must finish within this many subsequent commits.
RETAINED_SNAPSHOTS = 20


class Batch(NamedTuple):
    """A batch ID that increases monotonically per ``writer`` (a streaming query ID or a job with numbered runs)."""

    number: int
    writer: str = NUMBERED_RUNS_WRITER_ID
    part: int = 0

    @classmethod
    def of(cls, batch: "Batch | int") -> "Batch":
        """Coerce the value to a ``Batch``, treating an integer as a run number."""
        return batch if isinstance(batch, cls) else cls(batch)


@dataclass(frozen=True)
class _SnapshotPointer:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, list[int]] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"_published/{self.number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def collect_partition_values(rows: DataFrame, column: str) -> list[str]:
    """Collect the distinct values of a partition column, formatted as in partition folder names."""
    value = coalesce(col(column).cast("string"), lit(NULL_PARTITION))
    return [row[0] for row in rows.select(value).distinct().collect()]


@dataclass(frozen=True)
class Table:
    """A Parquet table with atomic commits.

    ``partition_by`` names a date or integer column. Each file is sorted by ``sort_by``; with
    ``clustered`` the files of one write also hold disjoint ranges, at the cost of a range shuffle.

    Writes take two options. ``audit`` receives the staged snapshot and can raise to abort the
    commit. ``batch`` is committed with the rows, so that a replay can be detected.

    With ``kept_states``, only that many previous snapshots are retained: this instance deletes the
    expired folders and pointers that it wrote itself. It never deletes anything else.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    clustered: bool = False
    kept_states: int | None = None
    _made: set[str] = field(default_factory=set, init=False, repr=False, compare=False)
    _superseded: deque[set[str]] = field(
        default_factory=deque, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether any snapshot has been committed, even an empty one."""
        return self._pointer().number > 0

    def writers(self) -> set[str]:
        """Return the IDs of all writers that have committed a batch."""
        return set(self._pointer().batches)

    def last_batch(self, writer: str = NUMBERED_RUNS_WRITER_ID) -> int | None:
        """Return the latest batch number committed by ``writer``."""
        return self._pointer().batches.get(writer, [None])[0]

    def has_batch(self, batch: Batch | int) -> bool:
        """Return whether ``batch`` is a replay, i.e. at or before its writer's last committed batch."""
        number, writer, part = Batch.of(batch)
        return [number, part] <= self._pointer().batches.get(writer, [])

    def folders(self) -> list[str]:
        """Return the folders in the current snapshot, relative to the table path."""
        return self._pointer().folders

    def partitions(self) -> set[str]:
        """Return the ``partition_by`` values of the non-empty partitions."""
        return set(map(_parse_partition_value, self.folders()))

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Later writes do not affect the result."""
        pointer = self._pointer()
        if pointer.number == 0:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        folders = pointer.folders
        if partitions is not None:
            partition_values = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        return self._scan(folders, pointer.schema)

    def as_sql(self) -> str:
        """Return a SQL query that reads the current snapshot without this library, for use in a view."""
        pointer = self._pointer()
        fields = StructType.fromJson(pointer.schema).fields
        if not pointer.folders:
            nulls = ", ".join(
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in fields
            )
            return f"SELECT {nulls} WHERE false"
        path_segments = ", ".join(
            f"'{column}=' || {column}"
            for column in ("write_id", self.partition_by)
            if column
        )
        return f"""
            SELECT {", ".join(column.name for column in fields)} FROM parquet.`{files.qualify_path(self.spark, self.path)}`
            WHERE concat_ws('/', {path_segments}) IN ({", ".join(map(repr, pointer.folders))})
        """

    def create(self, schema: str) -> None:
        """Create an empty table from a DDL schema if the table does not exist."""
        if not self.exists():
            self._publish(
                _SnapshotPointer(),
                _SnapshotPointer(1, StructType.fromDDL(schema).jsonValue()),
            )

    def append(
        self,
        rows: DataFrame,
        *,
        audit: Audit | None = None,
        batch: Batch | int | None = None,
    ) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, lambda folder: True, audit, batch)

    def replace(
        self,
        rows: DataFrame,
        *,
        audit: Audit | None = None,
        batch: Batch | int | None = None,
    ) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, lambda folder: False, audit, batch)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[object],
        *,
        audit: Audit | None = None,
        batch: Batch | int | None = None,
    ) -> None:
        """Atomically drop ``partitions`` and append ``rows``."""
        dropped_partitions = set(map(str, partitions))
        self._write(
            rows,
            lambda folder: _parse_partition_value(folder) not in dropped_partitions,
            audit,
            batch,
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: list[str],
        batch: Batch | int,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``rows``, matching on non-null ``keys``. Replayed batches are skipped.

        With ``combine``, incoming and matching existing rows are unioned and reduced by it. Only the partitions
        present in ``rows`` are read and rewritten, and their unmatched rows are copied unchanged.
        """
        if self.has_batch(batch):
            return
        if not self.folders():
            self.replace(rows, batch=batch)
            return

        def merge_into(existing: DataFrame) -> DataFrame:
            updates = (
                combine(rows.unionByName(existing.join(rows, keys, "left_semi")))
                if combine
                else rows
            )
            return updates.unionByName(existing.join(rows, keys, "left_anti"))

        with short_lived_tables(self.spark) as materialize_temp:
            rows = materialize_temp(rows)
            if self.partition_by is None:
                self.replace(merge_into(self.read()), batch=batch)
            else:
                affected_partitions = collect_partition_values(rows, self.partition_by)
                self.replace_partitions(
                    merge_into(self.read(affected_partitions)),
                    affected_partitions,
                    batch=batch,
                )

    def consolidate(self, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> None:
        """Compact each partition that appends have fragmented across more than ``max_folders`` folders."""
        fragmented = [
            name
            for name, count in Counter(
                map(_parse_partition_value, self.folders())
            ).items()
            if count > max_folders
        ]
        if fragmented:
            self.replace_partitions(self.read(fragmented), fragmented)

    def unused_paths(self) -> list[str]:
        """List superseded, rejected or incomplete folders, then old pointers, for an external retention job."""
        pointers = [
            f"_published/{name}"
            for name in files.list_matching_names(
                self.spark, f"{self.path}/_published/*.json"
            )
        ]
        write_dirs = files.list_matching_names(self.spark, f"{self.path}/write_id=*")
        folders = [
            folder
            for write_dir in write_dirs
            for folder in self._partition_folders(write_dir) or [write_dir]
        ]
        current_folders = set(self.folders())
        return [
            f"{self.path}/{name}"
            for name in folders + pointers[:-1]
            if name not in current_folders
        ]

    def _write(
        self,
        rows: DataFrame,
        should_retain: Callable[[str], bool],
        audit: Audit | None,
        batch: Batch | int | None,
    ) -> None:
        configure(rows.sparkSession)
        base = self._pointer()
        write_dir = f"write_id={base.number + 1}_{uuid4().hex[:8]}"
        self._arrange(rows).write.parquet(
            f"{self.path}/{write_dir}", partitionBy=self.partition_by
        )
        new_folders = (
            self._partition_folders(write_dir) if self.partition_by else [write_dir]
        )
        batches = dict(base.batches)
        if batch is not None:
            number, writer, part = Batch.of(batch)
            batches[writer] = [number, part]
        staged = _SnapshotPointer(
            base.number + 1,
            rows.schema.jsonValue(),
            [*filter(should_retain, base.folders), *new_folders],
            batches,
        )
        if audit is not None:
            audit(self._scan(staged.folders, staged.schema))
        self._publish(base, staged, new_folders or [write_dir])

    def _arrange(self, rows: DataFrame) -> DataFrame:
        sort_columns = (
            [self.partition_by, *self.sort_by] if self.partition_by else self.sort_by
        )
        if self.clustered:
            return sort_by_range(rows, *sort_columns)
        if self.partition_by:
            # Unlike a plain repartition, this also splits a partition that is too large for one task.
            rows = rows.hint("rebalance", self.partition_by)
        return rows.sortWithinPartitions(*sort_columns) if sort_columns else rows

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in files.list_matching_names(
                self.spark, f"{self.path}/{write_dir}/*=*"
            )
        ]

    def _scan(self, folders: Sequence[str], schema: dict) -> DataFrame:
        table_schema = StructType.fromJson(schema)
        reader = configure(self.spark).read.schema(
            StructType(list(table_schema)).add("write_id", "string")
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .select(table_schema.names)
        )

    def _pointer(self) -> _SnapshotPointer:
        name = files.get_max_matching_name(self.spark, f"{self.path}/_published/*.json")
        if name is None:
            return _SnapshotPointer()
        return _SnapshotPointer(
            **json.loads(files.read_text(self.spark, f"{self.path}/_published/{name}"))
        )

    def _publish(
        self,
        base: _SnapshotPointer,
        staged: _SnapshotPointer,
        new_folders: Sequence[str] = (),
    ) -> None:
        if self._pointer().number != base.number:
            raise FileExistsError(f"another writer has changed {self.path}")
        files.create_text_atomically(
            self.spark, f"{self.path}/{staged.name}", json.dumps(asdict(staged))
        )
        if self.kept_states is None:
            return
        self._made.update([staged.name, *new_folders])
        self._superseded.append(
            self._made.difference([staged.name], staged.folders, *self._superseded)
        )
        if len(self._superseded) > self.kept_states:
            self._remove_own(self._superseded.popleft())

    def _remove_own(self, paths: set[str]) -> None:
        self._made.difference_update(paths)
        unused_write_dirs = {path.partition("/")[0] for path in paths} - {
            path.partition("/")[0] for path in self._made
        }
        for path in paths | unused_write_dirs:
            files.delete_created_path(self.spark, f"{self.path}/{path}")
