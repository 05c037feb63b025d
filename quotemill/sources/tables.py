"""Mutable tables, used for the warehouse and as streaming sinks.

Jobs write to the `Table` interface, regardless of whether it is backed by a folder (`sources.folder_table`) or a
database (`sources.jdbc`).
"""

from collections.abc import Callable, Container, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple, Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Filters a table's rows using only their key columns.
KeyFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Partitioning:
    """The partitioning of a folder table, defined by an integer-valued SQL `expression`.

    With `sorted_by`, rows are repartitioned before a write so that each task does not open a file per partition,
    and files are sorted by that column to enable data skipping. With `day_column`, the partition number is days
    since the epoch, and partition folders are named by date.
    """

    expression: str = "0"
    sorted_by: str | None = None
    day_column: str | None = None

    def number(self) -> Column:
        """Return each row's partition number, or 0 where the expression is null."""
        return F.coalesce(F.expr(self.expression), F.lit(0)).cast("long")

    def folder(self, partition: int) -> str:
        """Return the folder name for a partition."""
        return (
            f"{self.day_column}={np.datetime64(partition, 'D')}"
            if self.day_column
            else f"part={partition}"
        )


def partition_by_year(date_column: str) -> Partitioning:
    """Partition by the calendar year of a date column."""
    return Partitioning(f"year({date_column})")


def partition_by_day(date_column: str, sorted_by: str) -> Partitioning:
    """Partition by a date column."""
    return Partitioning(f"unix_date({date_column})", sorted_by, date_column)


def partition_by_period(timestamp_column: str, period_seconds: int) -> Partitioning:
    """Partition by a timestamp column into intervals of `period_seconds`, numbered from the epoch."""
    return Partitioning(
        f"floor(unix_seconds({timestamp_column}) / {period_seconds})", timestamp_column
    )


def partition_by_hash(column: str, n_buckets: int) -> Partitioning:
    """Partition into buckets by the hash of a column."""
    return Partitioning(f"pmod(hash({column}), {n_buckets})", column)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key (empty if append-only) and partitioning. Equal keys must map to the same partition.

    With `newest_by`, an existing row is replaced only by one with a greater value in that column; nulls sort lowest.
    In a folder table, an upserted row matching the SQL condition `deleted_if` is a tombstone that deletes its key.
    """

    schema: StructType
    key: Sequence[str] = ()
    partitioning: Partitioning = Partitioning()
    newest_by: str | None = None
    deleted_if: str | None = None

    def to_json(self) -> dict[str, Any]:
        """Return the spec as a JSON-serializable dict."""
        serialized_fields = {
            "schema": self.schema.jsonValue(),
            "key": list(self.key),
            "partitioning": asdict(self.partitioning),
        }
        return vars(self) | serialized_fields

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> "TableSpec":
        """Build a spec from the output of `to_json`."""
        parsed_fields = {
            "schema": StructType.fromJson(data["schema"]),
            "partitioning": Partitioning(**data["partitioning"]),
        }
        return cls(**data | parsed_fields)


class Batch(NamedTuple):
    """Identifies a micro-batch. `stream` is the Spark query id, which is stable for the lifetime of its checkpoint."""

    stream: str
    number: int


class Table(Protocol):
    """A table whose writes are atomic, evaluate their input once and return its row count.

    Streams pass `batch` for idempotent writes: a batch that is already committed changes nothing and returns 0.
    """

    spec: TableSpec

    def read(
        self, partitions: Container[int] | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """Read the table, applying the key filter `only` if given. `partitions` is a partition pruning hint."""

    def count(self) -> int:
        """Return the row count, computed by the storage backend."""

    def maximum(self, column: str, per: str) -> DataFrame:
        """Group by `per` and return the maximum of `column` and the count `n_rows`, computed by the storage backend."""

    def view_name(self) -> str:
        """Return the name of a view that stays up to date with the table."""

    def append(self, rows: DataFrame, batch: Batch | None = None) -> int:
        """Append rows without checking for existing keys."""

    def upsert(
        self, rows: DataFrame, batch: Batch | None = None, all_new: bool = False
    ) -> int:
        """Insert rows, replacing existing rows with the same key. The input must be unique by key.

        With `all_new`, the caller guarantees that none of the keys exist yet, so the table can skip matching them.
        """
