"""A `Table` stored in a relational database.

Executors write changes to a staging table in parallel. The database then applies them in a single transaction
using standard SQL, so the write is atomic and no rows pass through the driver.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotemill.sources.tables import Batch, KeyFilter, TableSpec
from quotemill.workspace import materialize, temporary_folders

log = logging.getLogger(__name__)

SQL_TYPES = {
    "string": "VARCHAR(4000)",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}
SPLITTABLE_TYPES = ("date", "timestamp", "bigint")
JDBC_BATCH_SIZE = 10_000
# A longer string would not fit in a primary key index entry.
MAX_TEXT_BYTES = 2_000
ROW_ID_COLUMN = "staged_row"
BATCH_LEDGER_DDL = (
    "stream_id VARCHAR(36), batch_number BIGINT, PRIMARY KEY (stream_id, batch_number)"
)


@dataclass(frozen=True)
class Database:
    """Database connection settings. `properties` are JDBC connection properties, such as user and password."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


class JdbcTable:
    """A `Table` accessed over JDBC. It is created if it does not exist.

    Rows with a string over MAX_TEXT_BYTES are quarantined as JSON in `<name>_rejected` and do not fail the write.
    """

    def __init__(
        self, spark: SparkSession, database: Database, name: str, spec: TableSpec
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.spec = spec
        self._columns = _column_list(spec.schema.names)
        self._definition = ", ".join(
            f'"{f.name}" {SQL_TYPES[f.dataType.simpleString()]}' for f in spec.schema
        )
        primary_key = f", PRIMARY KEY ({_column_list(spec.key)})" if spec.key else ""
        self._create_if_missing(name, self._definition + primary_key)

    def read(
        self, partitions: Container[int] | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """See `Table`. The scan is range-partitioned across connections on a date, timestamp or id column."""
        partition_column = next(
            f.name
            for f in self.spec.schema
            if f.dataType.simpleString() in SPLITTABLE_TYPES
        )
        bounds = self._load(
            query=f'SELECT MIN("{partition_column}") AS "low", MAX("{partition_column}") AS "high" FROM {self.name}'
        )
        low, high = bounds.select(
            F.col("low").cast("string"), F.col("high").cast("string")
        ).first()
        partition_options = (
            {"partitionColumn": partition_column, "lowerBound": low, "upperBound": high}
            if low is not None
            else {}
        )
        rows = self._load(dbtable=self.name, **partition_options)
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.spec.schema])
        return only(rows) if only else rows

    def count(self) -> int:
        """See `Table`."""
        return self._count(self.name)

    def maximum(self, column: str, per: str) -> DataFrame:
        """See `Table`."""
        aggregates = f'MAX("{column}") AS "{column}", COUNT(*) AS "n_rows"'
        return self._load(
            query=f'SELECT "{per}", {aggregates} FROM {self.name} GROUP BY "{per}"'
        )

    def view_name(self) -> str:
        """See `Table`. Uses a temporary view so that credentials are never stored in the catalog."""
        table_id = f"{self.database.url} {self.name}"
        name = f"table_{hashlib.sha256(table_id.encode()).hexdigest()[:16]}"
        self.read().createOrReplaceTempView(name)
        return name

    def append(self, rows: DataFrame, batch: Batch | None = None) -> int:
        """See `Table`."""
        return self._apply(
            rows, batch, lambda staging_table: [self._insert_from(staging_table)]
        )

    def upsert(
        self, rows: DataFrame, batch: Batch | None = None, all_new: bool = False
    ) -> int:
        """See `Table`. The database looks up existing keys through its index, so `all_new` is ignored."""
        replace_condition = key_condition = " AND ".join(
            f'incoming."{name}" = kept."{name}"' for name in self.spec.key
        )
        if newest_by := self.spec.newest_by:
            replace_condition += f' AND (kept."{newest_by}" IS NULL OR kept."{newest_by}" < incoming."{newest_by}")'

        def build_statements(staging_table: str) -> list[str]:
            return [
                f"DELETE FROM {self.name} kept WHERE EXISTS (SELECT 1 FROM {staging_table} incoming WHERE {replace_condition})",
                f"{self._insert_from(staging_table)} WHERE NOT EXISTS (SELECT 1 FROM {self.name} kept WHERE {key_condition})",
            ]

        return self._apply(rows, batch, build_statements)

    def replace_views(self, views: Mapping[str, Sequence[str]]) -> None:
        """Create or replace a chain of views in the table's schema, each selecting columns from the previous one."""
        schema, dot, _ = self.name.rpartition(".")
        view_names = [f"{schema}{dot}{view}" for view in views]
        drop_statements = [
            f"DROP VIEW {name}" for name in reversed(view_names) if self._exists(name)
        ]
        create_statements = [
            f"CREATE VIEW {name} AS SELECT {_column_list(columns)} FROM {source}"
            for name, columns, source in zip(
                view_names, views.values(), [self.name, *view_names[:-1]], strict=True
            )
        ]
        self._execute(*drop_statements, *create_statements)

    def _options(self, **options: str) -> dict[str, Any]:
        database = self.database
        return {
            "url": database.url,
            "numPartitions": database.connections,
            **database.properties,
            **options,
        }

    def _load(self, **options: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(**options), fetchsize=JDBC_BATCH_SIZE)
            .load()
        )

    def _insert_from(self, staging_table: str) -> str:
        # Deduplicate by row id: a task lost just after its commit is retried and stages its rows twice.
        deduplicated = (
            f'(SELECT DISTINCT "{ROW_ID_COLUMN}", {self._columns} FROM {staging_table})'
        )
        return f"INSERT INTO {self.name} ({self._columns}) SELECT {self._columns} FROM {deduplicated} incoming"

    def _save(self, rows: DataFrame, table: str) -> None:
        rows.write.format("jdbc").mode("append").options(
            **self._options(dbtable=table), batchsize=JDBC_BATCH_SIZE
        ).save()

    def _numbered(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return the rows with a retry-stable id and a `fits` size flag, plus the number of oversized rows."""
        string_sizes = [
            F.octet_length(f.name)
            for f in self.spec.schema
            if f.dataType.simpleString() == "string"
        ]
        within_limit = F.array_max(F.array(F.lit(0), *string_sizes)) <= MAX_TEXT_BYTES
        observation = Observation()
        rows = rows.select(
            *self.spec.schema.names,
            F.monotonically_increasing_id().alias(ROW_ID_COLUMN),
            within_limit.alias("fits"),
        )
        return (
            materialize(
                rows.observe(observation, F.count_if(~F.col("fits")).alias("n")),
                "staged",
            ),
            observation.get["n"],
        )

    def _apply(
        self,
        rows: DataFrame,
        batch: Batch | None,
        build_statements: Callable[[str], list[str]],
    ) -> int:
        """Stage the rows, then run the statements and record the batch in a single transaction."""
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        ledger_table = f"{self.name}_batches"
        self._execute(
            f'CREATE TABLE {staging_table} ({self._definition}, "{ROW_ID_COLUMN}" BIGINT)'
        )
        try:
            with temporary_folders(self.spark):
                (rows, n_oversized), ledger_statements = self._numbered(rows), []
                if batch is not None:
                    self._create_if_missing(ledger_table, BATCH_LEDGER_DDL)
                    if self._count(
                        f"{ledger_table} WHERE stream_id = '{batch.stream}' AND batch_number >= {batch.number}"
                    ):
                        return 0
                    ledger_statements = [
                        f"INSERT INTO {ledger_table} VALUES ('{batch.stream}', {batch.number})"
                    ]
                if n_oversized:
                    row_json = F.to_json(F.struct(*self.spec.schema.names)).alias(
                        "content"
                    )
                    self._save(
                        rows.filter("NOT fits").select(row_json),
                        f"{self.name}_rejected",
                    )
                    log.warning(
                        "%d rows have too long a text; see the table %s_rejected",
                        n_oversized,
                        self.name,
                    )
                self._save(rows.filter("fits").drop("fits"), staging_table)
            if n_rows := self._count(
                f'(SELECT DISTINCT "{ROW_ID_COLUMN}" FROM {staging_table}) staged'
            ):
                self._execute(*ledger_statements, *build_statements(staging_table))
            return n_rows
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _exists(self, name: str) -> bool:
        try:
            self._execute(f"SELECT 1 FROM {name} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def _create_if_missing(self, name: str, definition: str) -> None:
        if not self._exists(name):
            self._execute(f"CREATE TABLE {name} ({definition})")

    def _count(self, source: str) -> int:
        with self._transaction() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {source}")
            result.next()
            return result.getLong(1)

    def _execute(self, *statements: str) -> None:
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.database.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _column_list(names: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
