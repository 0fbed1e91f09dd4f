"""JDBC source and sink for a relational database.

Executors write to a staging table, and the database then copies the rows to the target in bounded slices, one
transaction per slice. A row count check on the staging table detects duplicate task attempts and triggers a retry.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import TypeVar
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.json_text import to_json_record
from clickmill.functions.numbers import finite_or_null
from clickmill.model import EventKind
from clickmill.session import cached
from clickmill.sources.dataset import EventTables
from clickmill.sources.folders import work_folder
from clickmill.sources.tables import EVENT_TABLES, SITES, Table, TableStore

URL_SETTING = "spark.clickmill.jdbc.url"

Result = TypeVar("Result")

_JDBC_ERRORS = (Py4JJavaError, PySparkException)
_KEY_COLUMN_OPTIONS = {"createTableColumnTypes": "row_key VARCHAR(64)"}

_log = logging.getLogger(__name__)


class RowCountMismatchError(Exception):
    """The staged row count differs from the expected count, e.g. because a task ran twice."""


def is_in_sql_timestamp_range(column: str) -> Column:
    """Check that a timestamp is within SQL's years 1 to 9999, with a one-day margin for time zone offsets."""
    return F.expr(
        f"{column} BETWEEN TIMESTAMP '0001-01-02 00:00:00Z' AND TIMESTAMP '9999-12-30 23:59:59Z'"
    )


@dataclass(frozen=True)
class Database(EventTables, TableStore):
    """A database at a JDBC ``url``. ``properties`` holds the user, password and other JDBC options.

    Keyed tables are named ``<namespace>_<name>``. Their unique ``row_key`` is the SHA-256 of the key values, so
    matching is null-safe and sensitive to case and trailing spaces under any collation. NaN and infinity are
    stored as null. Connecting is tried up to ``connection_attempts`` times, and a failed write is retried up to
    ``retries`` times.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    parallel_slices: int = 4
    slice_rows: int = 100_000
    connection_attempts: int = 5
    retries: int = 3
    retry_seconds: float = 1.0

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.clickmill.jdbc.url``."""
        return cls(spark, spark.conf.get(URL_SETTING))

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an empty Derby database that is local to this process and deleted on exit."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {URL_SETTING}: executors in other processes cannot reach an embedded database"
            )
        db_dir = work_folder(spark, "database").path.removeprefix("file:")
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_dir}/derby.log"
        )
        # Derby cannot compare the type Spark uses for string columns, and concurrent writers block each other.
        url = f"jdbc:derby:{db_dir}/events;create=true"
        database = cls(spark, url, {"pushDownPredicate": "false"}, parallel_slices=1)
        with database._transaction():
            return database

    @classmethod
    def configured_or_embedded(cls, spark: SparkSession) -> Database:
        return (
            cls.configured(spark)
            if spark.conf.get(URL_SETTING, None)
            else cls.embedded(spark)
        )

    def _persist(
        self, max_attempts: int, description: str, action: Callable[[], Result]
    ) -> Result:
        for attempt in range(max_attempts - 1):
            try:
                return action()
            except (RowCountMismatchError, *_JDBC_ERRORS):
                _log.warning("%s failed and is tried again", description, exc_info=True)
                time.sleep(self.retry_seconds * 2**attempt)
        return action()

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        try:
            connection = self._persist(
                self.connection_attempts, "connecting", self._connect
            )
        except _JDBC_ERRORS as exc:
            raise ConnectionError(
                f"no connection to the database in {self.connection_attempts} attempts"
            ) from exc
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _reader(self, table: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, dbtable=table, fetchsize=10_000, **self.properties
        )

    def _write(self, df: DataFrame, table: str, mode: str, **options: object) -> None:
        options |= _KEY_COLUMN_OPTIONS if "row_key" in df.columns else {}
        writer = df.write.format("jdbc").options(
            url=self.url, dbtable=table, **self.properties
        )
        writer.options(numPartitions=self.connections, **options).mode(mode).save()

    def read(self, table: str, split_by: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on the ``split_by`` column."""
        low, high = (
            self._reader(table)
            .load()
            .agg(*(agg(split_by).cast("string") for agg in (F.min, F.max)))
            .first()
        )
        if low == high:
            return self._reader(table).load()
        options = {
            "partitionColumn": split_by,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return self._reader(table).options(**options).load()

    def rows_of(self, table: Table) -> DataFrame:
        """Read a keyed table, creating it if it does not exist."""
        split_by = table.time if table.time in table.columns else table.key[0]
        return self.read(self._create_keyed(table), split_by).select(*table.columns)

    def events(self, kind: EventKind) -> DataFrame:
        return self.rows_of(EVENT_TABLES[kind])

    @property
    def sites(self) -> DataFrame:
        return self.rows_of(SITES)

    def create(self, table: str, schema: str) -> None:
        """Create an unkeyed table and its delivery log table if they do not exist."""
        empty_df = self.spark.read.schema(schema).parquet()
        with self._transaction():
            self._write(empty_df, table, "ignore")
        deliveries = empty_df.select(F.lit("").alias("delivery"))
        self._write(
            deliveries,
            f"{table}_deliveries",
            "ignore",
            createTableColumnTypes="delivery VARCHAR(255)",
        )
        self._make_unique(f"{table}_deliveries", "delivery")

    def _create_keyed(self, table: Table) -> str:
        name = f"{table.namespace}_{table.name}"
        with self._transaction():
            self._write(
                self.spark.read.schema(f"{table.schema}, row_key string").parquet(),
                name,
                "ignore",
            )
        self._make_unique(name, "row_key")
        return name

    def _make_unique(self, table: str, column: str) -> None:
        with self._transaction() as statement:
            metadata = statement.getConnection().getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            if not metadata.getIndexInfo(None, None, stored_name, True, True).next():
                _execute(
                    statement,
                    f"CREATE UNIQUE INDEX {table}_key ON {table} (`{column}`)",
                )

    def append_once(
        self, df: DataFrame, table: str, delivery_id: str, batch_size: int
    ) -> None:
        """Append ``df`` to a table made by :meth:`create`, skipping slices already committed for ``delivery_id``."""

        def append_slice(statement: JavaObject, source_sql: str, slice_no: int) -> None:
            key = "'" + f"{delivery_id}/{slice_no}".replace("'", "''") + "'"
            if not _execute(
                statement,
                f"UPDATE {table}_deliveries SET `delivery` = {key} WHERE `delivery` = {key}",
            ):
                _insert(statement, table, df.columns, source_sql)
                _execute(statement, f"INSERT INTO {table}_deliveries VALUES ({key})")

        self._send(df, table, df.columns, batch_size, append_slice)

    def insert_new(self, table: Table, df: DataFrame, batch_size: int = 1000) -> None:
        self.upsert(table, df, [], batch_size)

    def upsert(
        self, table: Table, df: DataFrame, update: Sequence[str], batch_size: int = 1000
    ) -> None:
        name = self._create_keyed(table)
        keyed_df = table.conform(df).withColumn(
            "row_key", F.sha2(to_json_record(*table.key), 256)
        )

        def upsert_slice(statement: JavaObject, source_sql: str, _: int) -> None:
            join_condition = f"sent.`row_key` = {name}.`row_key`"
            if update:
                matched_sql = f"{source_sql} AND {join_condition}"
                values = ", ".join(
                    f"`{column}` = (SELECT sent.`{column}` {matched_sql})"
                    for column in update
                )
                _execute(
                    statement,
                    f"UPDATE {name} SET {values} WHERE `row_key` IN (SELECT sent.`row_key` {source_sql})",
                )
            unmatched_sql = f"{source_sql} AND NOT EXISTS (SELECT 1 FROM {name} WHERE {join_condition})"
            _insert(statement, name, keyed_df.columns, unmatched_sql)

        self._send(keyed_df, name, ["row_key"], batch_size, upsert_slice)

    def _send(
        self,
        df: DataFrame,
        table: str,
        slice_by: Sequence[str],
        batch_size: int,
        load_slice: Callable,
    ) -> None:
        clean_df = df.withColumns(
            {
                name: finite_or_null(name)
                for name, data_type in df.dtypes
                if data_type == "double"
            }
        )
        with cached(clean_df):
            if row_count := clean_df.count():
                num_slices = math.ceil(row_count / self.slice_rows)
                sliced_df = clean_df.withColumn(
                    "slice_no", F.pmod(F.hash(*slice_by), F.lit(num_slices))
                )
                write = partial(
                    self._deliver,
                    sliced_df,
                    row_count,
                    num_slices,
                    batch_size,
                    load_slice,
                )
                self._persist(self.retries + 1, f"writing to {table}", write)

    def _deliver(
        self,
        df: DataFrame,
        row_count: int,
        num_slices: int,
        batch_size: int,
        load_slice: Callable,
    ) -> None:
        staging = f"staging_{uuid4().hex[:16]}"

        def commit_slice(slice_no: int) -> None:
            with self._transaction() as statement:
                load_slice(
                    statement,
                    f"FROM {staging} sent WHERE sent.`slice_no` = {slice_no}",
                    slice_no,
                )

        self._write(df.limit(0), staging, "error")
        try:
            self._write(df, staging, "append", batchsize=batch_size)
            with self._transaction() as statement:
                result_set = statement.executeQuery(f"SELECT count(*) FROM {staging}")
                result_set.next()
                if (staged_count := result_set.getLong(1)) != row_count:
                    raise RowCountMismatchError(
                        f"{row_count} rows were sent, but {staged_count} arrived"
                    )
                index_cols = _format_column_list(
                    [
                        column
                        for column in ("slice_no", "row_key")
                        if column in df.columns
                    ]
                )
                _execute(
                    statement,
                    f"CREATE INDEX {staging}_slices ON {staging} ({index_cols})",
                )
            with ThreadPoolExecutor(self.parallel_slices) as pool:
                list(pool.map(commit_slice, range(num_slices)))
        finally:
            with self._transaction() as statement:
                _execute(statement, f"DROP TABLE {staging}")


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)


def _insert(
    statement: JavaObject, table: str, columns: Sequence[str], source_sql: str
) -> None:
    _execute(
        statement,
        f"INSERT INTO {table} ({_format_column_list(columns)}) SELECT {_format_column_list(columns)} {source_sql}",
    )


def _execute(statement: JavaObject, sql: str) -> int:
    """Execute SQL with backticks replaced by the database's identifier quotes, and return the affected row count."""
    quote = statement.getConnection().getMetaData().getIdentifierQuoteString()
    return statement.executeLargeUpdate(sql.replace("`", quote))
