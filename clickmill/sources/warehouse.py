"""Warehouse of external Parquet tables registered in the Spark catalog.

Updates are copy-on-write: a new version of the table or partition is written to a new directory, and its
catalog location is then updated. Readers never see a partial rewrite, and an interrupted job loses no data.
Partition locations are updated one at a time, and each table supports only one writer at a time. A run
deletes only the versions that it wrote itself and has since replaced.
"""

from __future__ import annotations

import atexit
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.times import utc_date, utc_month
from clickmill.model import EventKind
from clickmill.operators.joins import anti_join_stored, upsert_rows
from clickmill.session import cached, default_settings, create_local_dataframe
from clickmill.sources.dataset import EventTables
from clickmill.sources.folders import Folder, WorkFolder, work_folder
from clickmill.sources.tables import (
    ANALYTICS,
    EVENT_TABLES,
    NAMESPACES,
    SITES,
    Table,
    TableStore,
)

# Minimum file count for compacting a directory of small files; also the number of appends between checks.
COMPACTION_MIN_FILES = 64
_SMALL_FILE_BYTES = 8 * 1024**2

# Number of superseded versions to retain for in-flight readers.
_RETAINED_VERSIONS = 2

_WRITER_PROPERTY = "clickmill.writer"
_MIN_TASK_ROWS = 10_000
_PARTITION_TYPES = {"event_date": "date", "event_month": "string"}
_PARTITION_VALUES = {"event_date": utc_date, "event_month": utc_month}


class Warehouse(EventTables, TableStore):
    """Tables stored under ``root``. A namespace ``prefix`` lets multiple warehouses share a catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root)
        self.prefix = prefix
        self._created: set[Table] = set()
        self._creating = Lock()
        self._appends: Counter[Table] = Counter()
        self._own_versions: dict[Table, dict[WorkFolder, set[str]]] = defaultdict(dict)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that lasts for the current run."""
        prefix = f"tmp_{uuid4().hex[:12]}_"
        sc = spark.sparkContext

        def drop_namespaces() -> None:
            if sc._jsc is not None:
                for namespace in NAMESPACES:
                    spark.sql(f"DROP NAMESPACE IF EXISTS {prefix}{namespace} CASCADE")

        if spark.conf.get("spark.sql.catalogImplementation") == "hive":
            atexit.register(drop_namespaces)
        return cls(spark, work_folder(spark, "warehouse").path, prefix)

    def name_of(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return f"{self.prefix}{table.namespace}.{table.name}"

    def _folder(self, table: Table) -> Folder:
        return self.root.child(f"{table.namespace}/{table.name}")

    def create(self, table: Table) -> str:
        """Create the table and its namespace if they do not exist, and return its qualified name."""
        table_name = self.name_of(table)
        with self._creating:
            if table not in self._created and not self.spark.catalog.tableExists(
                table_name
            ):
                self._define(table)
            self._created.add(table)
        return table_name

    def _define(self, table: Table) -> None:
        table_name = self.name_of(table)
        table_dir = self._folder(table)
        if table_dir.exists() and table_dir.size():
            raise ValueError(
                f"{table_dir.path} holds data, but the catalog has no {table_name}; use a persistent catalog"
            )
        namespace_location = _quote_path(self.root.child(table.namespace))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}{table.namespace} LOCATION {namespace_location}"
        )
        clauses = f"LOCATION {_quote_path(table_dir.child('initial').create())}"
        if table.partition:
            clauses += f" PARTITIONED BY ({table.partition} {_PARTITION_TYPES[table.partition]})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({table.schema}) USING parquet {clauses}"
        )

    def read(self, table: Table) -> DataFrame:
        """Refresh and read the table, so that writes from streams and other sessions are visible."""
        table_name = self.create(table)
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def events(self, kind: EventKind) -> DataFrame:
        return self.read(EVENT_TABLES[kind])

    @property
    def sites(self) -> DataFrame:
        return self.read(SITES)

    def partitions(self, table: Table) -> list[str]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.create(table)}"
        ).collect()
        return [
            row.partition.removeprefix(f"{table.partition}=") for row in partition_rows
        ]

    def take_over(self, table: Table, writer_id: str) -> str:
        """Register the table's writer and return an ownership token that changes whenever the writer does."""
        table_name = self.create(table)
        token = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()).get(
            _WRITER_PROPERTY, ""
        )
        if not token.startswith(f"{writer_id}-"):
            token = f"{writer_id}-{uuid4().hex}"
            self.spark.sql(
                f"ALTER TABLE {table_name} SET TBLPROPERTIES ('{_WRITER_PROPERTY}' = '{token}')"
            )
        return token

    def append(
        self, table: Table, rows: DataFrame, batch_size: int | None = None
    ) -> None:
        """Append rows. The table's key and time columns are required; other missing columns are set to null.

        Historical loads are rebalanced by day. A micro-batch spans only a day or two, so rebalancing would
        cause skew. It is instead coalesced to a task count based on ``batch_size``, the number of input rows.
        """
        if batch_size == 0:
            return
        rows = _conform_to_schema(table, rows)
        output_df = (
            _rebalance_by_day(table, rows)
            if batch_size is None
            else rows.coalesce(1 + batch_size // _MIN_TASK_ROWS)
        )
        with _configured_writer(table, output_df) as writer:
            writer.insertInto(self.create(table))
        self._appends[table] += 1
        if self._appends[table] % COMPACTION_MIN_FILES == 0:
            self.compact(table)

    def compact(self, table: Table, from_files: int = COMPACTION_MIN_FILES) -> None:
        """Compact the table, or individual partitions, where micro-batches have left many small files.

        Compaction gets rarer as a directory grows, because it takes more small files to lower the mean file size.
        """
        file_counts = Counter(
            unquote(file).rpartition("/")[0] for file in self.read(table).inputFiles()
        )
        dirs_to_compact = [
            directory
            for directory, count in file_counts.items()
            if count >= from_files
            and Folder(self.spark, directory).size() < count * _SMALL_FILE_BYTES
        ]
        if dirs_to_compact and table.partition:
            partitions = [directory.rpartition("=")[2] for directory in dirs_to_compact]
            self.replace(
                table,
                self.read(table).filter(F.col(table.partition).isin(partitions)),
                partitions,
            )
        elif dirs_to_compact:
            self.replace(table, self.read(table).orderBy(next(iter(table.columns))))

    def insert_new(self, table: Table, rows: DataFrame) -> None:
        """Idempotently insert one row for each non-null key that is not already in the table."""
        # Prune the scan: matching keys can only be in the incoming rows' partitions and offset or time range.
        partition_col = (
            F.col(table.partition)
            if table.partition and table.time in table.key
            else F.lit("everywhere")
        )
        leading_key = F.col(table.key[0])
        key_type = table.columns[table.key[0]]
        range_col = {
            "bigint": leading_key,
            "timestamp": F.unix_micros(leading_key),
        }.get(key_type, F.lit(None))
        with cached(_conform_to_schema(table, rows)) as incoming_df:
            row_count, affected_partitions, *bounds = incoming_df.agg(
                F.count("*"),
                F.collect_set(partition_col.cast("string")),
                F.min(range_col),
                F.max(range_col),
            ).first()
            if not row_count:
                return
            existing_df = self.read(table).filter(
                partition_col.isin(affected_partitions)
            )
            if None not in bounds:
                bounds = [
                    (
                        F.timestamp_micros(F.lit(bound))
                        if key_type == "timestamp"
                        else bound
                    )
                    for bound in bounds
                ]
                existing_df = existing_df.filter(leading_key.between(*bounds))
            self.append(
                table,
                anti_join_stored(incoming_df, existing_df, table.key, row_count),
                batch_size=row_count,
            )

    def insert_row(self, table: Table, row: Mapping[str, object]) -> None:
        """Append one row to a log table, unless the table is keyed and already contains the row's key."""
        key_matches = F.lit(bool(table.key))
        for column in table.key:
            key_matches &= F.col(column) == row[column]
        if self.read(table).filter(key_matches).isEmpty():
            self.append(
                table,
                create_local_dataframe(
                    self.spark,
                    [{name: row[name] for name in table.columns}],
                    table.schema,
                ),
            )

    def upsert(self, table: Table, rows: DataFrame, update: Sequence[str]) -> None:
        """Insert new keys and overwrite the ``update`` columns of existing ones. Keys must not change partition."""
        changes_df = _conform_to_schema(table, rows)
        if not table.partition:
            self.replace(
                table, upsert_rows(self.read(table), changes_df, table.key, update)
            )
            return
        with cached(changes_df):
            affected_partitions = get_affected_partitions(table, changes_df)
            if affected_partitions:
                existing_df = self.read(table).filter(
                    F.col(table.partition).isin(affected_partitions)
                )
                self.replace(
                    table,
                    upsert_rows(existing_df, changes_df, table.key, update),
                    affected_partitions,
                )

    def replace(
        self, table: Table, rows: DataFrame, partitions: Sequence[str] | None = None
    ) -> None:
        """Overwrite the table, or only the given partitions, with ``rows``."""
        table_name = self.create(table)
        version = WorkFolder(self.spark, self._folder(table).path, "draft")
        with _configured_writer(
            table, _rebalance_by_day(table, _conform_to_schema(table, rows))
        ) as writer:
            writer.parquet(version.path, mode="append", partitionBy=table.partition)
        version.keep_as(self._folder(table).child(f"version-{uuid4().hex}"))
        if not table.partition:
            self.spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {_quote_path(version)}"
            )
            self._supersede(table, version, {"all"})
            return

        existing = set(self.partitions(table))
        written = {
            directory.removeprefix(f"{table.partition}=")
            for directory in version.names()
        }
        emptied = (
            existing if partitions is None else existing & set(partitions)
        ) - written
        # Keep emptied partitions. If one were dropped, a late row would re-register its old directory.
        for value in emptied:
            version.child(f"{table.partition}={value}").create()

        def build_clause(value: str, keyword: str) -> str:
            return f"PARTITION ({table.partition} = '{value}') {keyword} {_quote_path(version, f'{table.partition}={value}')}"

        for value in sorted(existing & written | emptied):
            self.spark.sql(
                f"ALTER TABLE {table_name} {build_clause(value, 'SET LOCATION')}"
            )
        if added := sorted(written - existing):
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD {' '.join(build_clause(value, 'LOCATION') for value in added)}"
            )
        self._supersede(table, version, written | emptied)

    def _supersede(
        self, table: Table, version: WorkFolder, partitions: set[str]
    ) -> None:
        """Record a new version's partitions and delete this run's superseded versions beyond the retention limit."""
        partitions_by_version = self._own_versions[table]
        for active in partitions_by_version.values():
            active -= partitions
        partitions_by_version[version] = partitions
        for expired in [
            directory
            for directory, active in partitions_by_version.items()
            if not active
        ][:-_RETAINED_VERSIONS]:
            expired.discard()
            del partitions_by_version[expired]

    def snapshot(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the report snapshot ``analytics.<name>`` and read it back."""
        schema = ", ".join(f"{column} {data_type}" for column, data_type in rows.dtypes)
        table = Table(ANALYTICS, name, schema)
        self.replace(table, rows)
        return self.read(table)

    def retired_folders(self) -> list[str]:
        """List orphaned directories that no table references. Do not call while a table is being replaced.

        Cleanup is left to the warehouse operator, since only they know when all readers have finished.
        """
        namespaces = (
            namespace for namespace in NAMESPACES if self.root.child(namespace).exists()
        )
        tables = [
            (namespace, name)
            for namespace in namespaces
            for name in self.root.child(namespace).names()
        ]
        return [
            directory
            for namespace, name in tables
            for directory in self._retired_from(namespace, name)
        ]

    def _retired_from(self, namespace: str, name: str) -> list[str]:
        table_dir = self.root.child(f"{namespace}/{name}")
        table_name = f"{self.prefix}{namespace}.{name}"
        non_empty_dirs = []
        for version in table_dir.names():
            partitions = [
                f"{version}/{entry}"
                for entry in table_dir.child(version).names()
                if "=" in entry
            ]
            non_empty_dirs += [
                directory
                for directory in partitions or [version]
                if table_dir.child(directory).names()
            ]
        self.spark.catalog.refreshTable(table_name)
        files = self.spark.table(table_name).inputFiles()
        active_dirs = {
            file.rpartition(f"/{namespace}/{name}/")[2].rpartition("/")[0]
            for file in files
        }
        return [
            f"{table_dir.path}/{directory}"
            for directory in non_empty_dirs
            if directory not in active_dirs
        ]


def get_affected_partitions(table: Table, rows: DataFrame) -> list[str]:
    """Return the distinct partition values of ``rows`` as strings, since Python dates cannot exceed year 9999."""
    return [
        value
        for (value,) in rows.select(_partition_value(table).cast("string"))
        .distinct()
        .collect()
    ]


def _partition_value(table: Table) -> Column:
    return _PARTITION_VALUES[table.partition](table.time).alias(table.partition)


def _quote_path(directory: Folder, *subpaths: str) -> str:
    path = "/".join([directory.path, *subpaths])
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _conform_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    rows = table.conform(rows)
    return rows.select("*", _partition_value(table)) if table.partition else rows


def _rebalance_by_day(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance rows by day to reduce the output file count. Spark splits skewed days across tasks."""
    if not table.partition:
        return rows
    return (
        rows.withColumn("_day", utc_date(table.time))
        .hint("rebalance", "_day")
        .drop("_day")
    )


@contextmanager
def _configured_writer(table: Table, rows: DataFrame) -> Iterator[DataFrameWriter]:
    # A unique attempt ID prevents this write from committing task files left by a crashed write.
    settings = {"mapreduce.job.application.attempt.id": str(uuid4().int % 2**31)}
    if table.partition:
        # Opening each day's file has a fixed cost, so avoid coalescing all small days into one task.
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "32KB"
        rows = rows.sortWithinPartitions(table.partition, table.time)
    with default_settings(rows.sparkSession, settings):
        yield rows.write
