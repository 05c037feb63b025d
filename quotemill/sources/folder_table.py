"""A `Table` backed by plain Parquet files, for clusters that have neither a database nor a table format.

Each write adds a new folder to the partitions that it touches, and becomes visible when a numbered manifest in
`_versions/` lists it. A failed write therefore leaves existing rows readable, and a DataFrame keeps reading the
snapshot it was created from. The manifest also stores the table's schema, key and partitioning.

Upserts are merge-on-read: only the incoming rows are written, regardless of table size, and readers resolve them
against older rows with the same key. Compaction later merges those changes into the base files.
"""

import hashlib
import math
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.errors import BadInputError, ConcurrentWriteError, MissingDataError
from quotemill.functions.times import SECONDS_PER_HOUR
from quotemill.schemas import LONG, build_schema
from quotemill.sources import files
from quotemill.sources.datasets import observe_row_count, regrouped
from quotemill.sources.tables import Batch, KeyFilter, TableSpec

WRITES_PER_COMPACTION = 64
# Target file size for compaction. Files of at least half this size are not treated as small files.
TARGET_FILE_BYTES = 128 << 20
# How long a superseded version remains readable.
GRACE_SECONDS = 6 * SECONDS_PER_HOUR

PARTITION = "part"
VERSION_COLUMN = "_version"

# Only rows in a "changes" file group can share a key with rows in another file group.
FileGroupKind = Literal["added", "changes"]


class FileGroup(NamedTuple):
    """The files that one write added to one partition."""

    write: str
    partition: int
    kind: FileGroupKind
    n_files: int
    n_bytes: int


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its file groups and the last committed batch number of each stream."""

    number: int = 0
    last_batches: Mapping[str, int] = field(default_factory=dict)
    pieces: Sequence[FileGroup] = ()

    def includes(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same stream, has been committed."""
        return batch is not None and batch.number <= self.last_batches.get(
            batch.stream, -1
        )


class FolderTable:
    """A `Table` stored in a folder. Supports one writer at a time. Using a mismatched spec raises BadInputError.

    A long-running writer, such as a stream, deletes its own superseded files after a grace period. Files from
    earlier runs are never deleted; see `unused_folders`.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.spec = spec
        self._view = (
            f"default.table_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        )
        self._number = 0
        self._own_folders_last_needed: dict[str, float] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "FolderTable":
        """Open the table at `path` with its stored spec. Raises MissingDataError if it does not exist."""
        if not is_table(spark, path):
            raise MissingDataError(f"There is no table at {path}.")
        return cls(
            spark,
            path,
            TableSpec.from_json(files.read_json(spark, _version_path(path, 1))["spec"]),
        )

    def version(self) -> TableVersion:
        """Return the current table version."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing them all.
        stride = 1
        while stride:
            if files.exists(
                self.spark, _version_path(self.path, self._number + stride)
            ):
                self._number, stride = self._number + stride, stride * 2
            else:
                stride //= 2
        if not self._number:
            return TableVersion()
        manifest = files.read_json(self.spark, _version_path(self.path, self._number))
        if manifest["spec"] != self.spec.to_json():
            raise BadInputError(
                f"The table at {self.path} has other columns, another key or another partitioning."
            )
        return TableVersion(
            self._number,
            manifest["last_batches"],
            [FileGroup(*entry) for entry in manifest["pieces"]],
        )

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct partitions of `rows`. The result size does not depend on the row count."""
        return {
            row[0]
            for row in rows.select(self.spec.partitioning.number()).distinct().collect()
        }

    def has_taken(self, batch: Batch) -> bool:
        """Return whether this batch has already been committed, so that writing it would be a replay."""
        return self.version().includes(batch)

    def n_files(self) -> int:
        """Return the number of data files in the current version."""
        return sum(group.n_files for group in self.version().pieces)

    def read(
        self, partitions: Container[int] | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """See `Table`."""
        groups = [
            group
            for group in self.version().pieces
            if partitions is None or group.partition in partitions
        ]
        return self._rows_of(groups, only)

    def written_since(self, base_version: TableVersion) -> DataFrame:
        """Return the current rows written after `base_version`, including rows rewritten by compaction."""
        return self._rows_of(
            sorted(set(self.version().pieces).difference(base_version.pieces))
        )

    def count(self) -> int:
        """See `Table`."""
        return self.read().count()

    def maximum(self, column: str, per: str) -> DataFrame:
        """See `Table`."""
        return (
            self.read()
            .groupBy(per)
            .agg(F.max(column).alias(column), F.count("*").alias("n_rows"))
        )

    def view_name(self) -> str:
        """See `Table`. The view is persisted in the catalog and updated by every writer that shares the catalog."""
        self._point_view_at(self.version().pieces)
        return self._view

    def append(self, rows: DataFrame, batch: Batch | None = None) -> int:
        """See `Table`."""
        return self._commit(self.version(), self._placed(rows), "added", batch)

    def upsert(
        self, rows: DataFrame, batch: Batch | None = None, all_new: bool = False
    ) -> int:
        """See `Table`."""
        return self._commit(
            self.version(), self._placed(rows), "added" if all_new else "changes", batch
        )

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> int:
        """Atomically overwrite the table with `rows`."""
        base = self.version()
        return self._commit(
            base, self._placed(rows), "added", batch, dropped=base.pieces
        )

    def compact(self) -> None:
        """Merge changes into their partitions and combine small files. Runs automatically on every 64th write."""
        base = self.version()
        groups_by_partition = defaultdict(list)
        changed_partitions = _changed_partitions(base.pieces)
        for group in base.pieces:
            if (
                group.partition in changed_partitions
                or 2 * group.n_bytes < group.n_files * TARGET_FILE_BYTES
            ):
                groups_by_partition[group.partition].append(group)
        target_file_counts = {}
        for partition, groups in groups_by_partition.items():
            n_files = sum(g.n_files for g in groups)
            n_required = math.ceil(sum(g.n_bytes for g in groups) / TARGET_FILE_BYTES)
            if partition in changed_partitions or n_required < n_files:
                target_file_counts[partition] = min(n_required, n_files)
        if not target_file_counts:
            return

        groups_to_compact = [
            group
            for partition in target_file_counts
            for group in groups_by_partition[partition]
        ]
        file_count_map = F.map_from_arrays(
            F.lit(list(target_file_counts)).cast("array<long>"),
            F.lit(list(target_file_counts.values())),
        )
        file_bucket = F.pmod(
            F.xxhash64(*self.spec.key or self.spec.schema.names),
            file_count_map[F.col(PARTITION)],
        )
        rows = self._rows_of(groups_to_compact).withColumn(
            PARTITION, self.spec.partitioning.number()
        )
        self._commit(
            base,
            rows.repartition(
                sum(target_file_counts.values()), F.col(PARTITION), file_bucket
            ),
            "added",
            dropped=groups_to_compact,
        )

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current version. They can be deleted once no job uses them."""
        parents = [
            name
            for name in files.list_names(self.spark, self.path)
            if "=" in name or name == "_staging"
        ]
        existing_folders = {
            f"{self.path}/{parent}/{write_id}"
            for parent in parents
            for write_id in files.list_names(self.spark, f"{self.path}/{parent}")
        }
        return sorted(
            existing_folders - {self._folder(group) for group in self.version().pieces}
        )

    def _folder(self, piece: FileGroup) -> str:
        return f"{self.path}/{self.spec.partitioning.folder(piece.partition)}/{piece.write}"

    def _scan(self, pieces: Sequence[FileGroup]) -> DataFrame:
        schema = build_schema(self.spec.schema, **{VERSION_COLUMN: LONG})
        if not pieces:
            # The filter tells the optimizer that the relation is empty, so it can prune joins and unions with it.
            return self.spark.createDataFrame([], schema).filter(F.lit(False))
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*map(self._folder, pieces))
        )

    def _rows_of(
        self, pieces: Sequence[FileGroup], only: KeyFilter | None = None
    ) -> DataFrame:
        scans = {}

        def register_scan(groups: Sequence[FileGroup]) -> str:
            name = f"scan_{len(scans)}"
            scans[name] = only(self._scan(groups)) if only else self._scan(groups)
            return f"{{{name}}}"

        return self.spark.sql(
            _latest_rows_sql(self.spec, pieces, register_scan), **scans
        )

    def _point_view_at(self, pieces: Sequence[FileGroup]) -> None:
        def build_scan_sql(groups: Sequence[FileGroup]) -> str:
            if not groups:
                null_columns = ", ".join(
                    f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                    for f in self.spec.schema
                )
                return f"(SELECT {null_columns} WHERE false)"
            folders = ",".join(
                self._folder(group).removeprefix(f"{self.path}/") for group in groups
            )
            return f"parquet.`{self.path}/{{{folders}}}`"

        ddl_command = (
            "ALTER" if self.spark.catalog.tableExists(self._view) else "CREATE"
        )
        self.spark.sql(
            f"{ddl_command} VIEW {self._view} AS {_latest_rows_sql(self.spec, pieces, build_scan_sql)}"
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        columns = self.spec.schema.names
        partitioning = self.spec.partitioning
        partitioned_rows = rows.select(*columns, partitioning.number().alias(PARTITION))
        return (
            regrouped(partitioned_rows, PARTITION, self.spec.key or columns)
            if partitioning.sorted_by
            else partitioned_rows
        )

    def _commit(
        self,
        base: TableVersion,
        partitioned_rows: DataFrame,
        kind: FileGroupKind,
        batch: Batch | None = None,
        dropped: Sequence[FileGroup] = (),
    ) -> int:
        version_number = base.number + 1
        retained_groups = sorted(set(base.pieces).difference(dropped))
        if base.includes(batch):
            # A replayed batch must still be evaluated, because that advances the stream's state.
            partitioned_rows.write.format("noop").mode("append").save()
            return 0
        new_groups, n_rows = self._write(partitioned_rows, version_number)
        if not (new_groups or dropped):
            return 0

        existing_partitions = {group.partition for group in retained_groups}
        groups = retained_groups + [
            (
                group._replace(kind=kind)
                if group.partition in existing_partitions
                else group
            )
            for group in new_groups
        ]
        last_batches = (
            {**base.last_batches, batch.stream: batch.number}
            if batch
            else base.last_batches
        )
        manifest = {
            "spec": self.spec.to_json(),
            "last_batches": last_batches,
            "pieces": groups,
        }
        try:
            files.create_json(
                self.spark, _version_path(self.path, version_number), manifest
            )
        except FileExistsError:
            raise ConcurrentWriteError(
                f"Another writer changed {self.path} first."
            ) from None

        if self.spark.catalog.tableExists(self._view):
            self._point_view_at(groups)
        self._expire_own_folders(
            needed={self._folder(group) for group in [*base.pieces, *groups]}
        )
        if version_number % WRITES_PER_COMPACTION == 0:
            self.compact()
        return n_rows

    def _write(
        self, partitioned_rows: DataFrame, version_number: int
    ) -> tuple[list[FileGroup], int]:
        write_id, groups = uuid.uuid4().hex, []
        staging_dir = f"{self.path}/_staging/{write_id}"
        partitioned_rows, observation = observe_row_count(
            partitioned_rows.withColumn(
                VERSION_COLUMN, F.lit(version_number).cast("long")
            )
        )
        if sort_column := self.spec.partitioning.sorted_by:
            partitioned_rows = partitioned_rows.sortWithinPartitions(
                PARTITION, sort_column
            )
        partitioned_rows.write.partitionBy(PARTITION).parquet(staging_dir)
        for partition in files.list_entry_numbers(
            self.spark, staging_dir, f"{PARTITION}="
        ):
            source_dir = f"{staging_dir}/{PARTITION}={partition}"
            groups.append(
                FileGroup(
                    write_id,
                    partition,
                    "added",
                    *files.get_folder_stats(self.spark, source_dir),
                )
            )
            target_dir = self._folder(groups[-1])
            files.make_folder(self.spark, target_dir.rpartition("/")[0])
            files.move(self.spark, source_dir, target_dir)
            self._own_folders_last_needed[target_dir] = time.monotonic()
        files.remove_owned_path(self.spark, staging_dir)
        return groups, observation.get["rows"]

    def _expire_own_folders(self, needed: set[str]) -> None:
        now = time.monotonic()
        for folder, last_referenced_at in list(self._own_folders_last_needed.items()):
            if folder in needed:
                self._own_folders_last_needed[folder] = now
            elif now - last_referenced_at > GRACE_SECONDS:
                files.remove_owned_path(self.spark, folder)
                del self._own_folders_last_needed[folder]


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether a folder table has ever been written at `path`."""
    return files.exists(spark, _version_path(path, 1))


def _version_path(path: str, version_number: int) -> str:
    return f"{path}/_versions/{version_number}.json"


def _changed_partitions(pieces: Sequence[FileGroup]) -> set[int]:
    return {group.partition for group in pieces if group.kind == "changes"}


def _latest_rows_sql(
    spec: TableSpec,
    pieces: Sequence[FileGroup],
    scan: Callable[[Sequence[FileGroup]], str],
) -> str:
    """Build SQL for the latest row per key, usable in a catalog view. Partitions without changes use a plain scan."""
    changed_partitions = _changed_partitions(pieces)
    columns = ", ".join(spec.schema.names)
    key = ", ".join(spec.key)
    union_sources = [
        scan([group for group in pieces if group.partition not in changed_partitions])
    ]
    if changed_partitions:
        base_rows = scan(
            [
                group
                for group in pieces
                if group.partition in changed_partitions and group.kind == "added"
            ]
        )
        change_groups = [group for group in pieces if group.kind == "changes"]
        candidates = changes = scan(change_groups)
        order_by = f"{VERSION_COLUMN} DESC"
        if spec.newest_by:
            matched_base_rows = f"SELECT {columns}, {VERSION_COLUMN} FROM {base_rows} SEMI JOIN {changes} USING ({key})"
            candidates = f"(SELECT {columns}, {VERSION_COLUMN} FROM {changes} UNION ALL {matched_base_rows})"
            order_by = f"{spec.newest_by} DESC, {VERSION_COLUMN}"
        # Each key has at most one row per write since the last compaction, so the window is not skewed.
        ranked = f"(SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS _rank FROM {candidates})"
        union_sources.append(f"{base_rows} ANTI JOIN {changes} USING ({key})")
        union_sources.append(
            f"{ranked} WHERE _rank = 1"
            if spec.newest_by or len(change_groups) > len(changed_partitions)
            else changes
        )
    query = " UNION ALL ".join(
        f"SELECT {columns} FROM {source}" for source in union_sources
    )
    return (
        f"SELECT * FROM ({query}) WHERE NOT ({spec.deleted_if})"
        if spec.deleted_if
        else query
    )
