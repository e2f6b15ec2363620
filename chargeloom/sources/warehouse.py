"""Parquet tables in a Spark catalog schema, modified only through atomic commits.

Commit markers are the source of truth for a table's contents. The catalog is kept in sync by adding
partitions or updating the table location, so that ``SELECT * FROM schema.table`` returns the same
rows and tables can be recovered in a session without a persistent metastore.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargeloom.columns import quoted
from chargeloom.scaling.joins import join_unique
from chargeloom.session import create_local_df, run_concurrently, new_scratch_path
from chargeloom.sources.commits import CommitLog, commit_folder
from chargeloom.sources.hadoop import HadoopPath


class Warehouse:
    """A catalog schema, created at ``location`` if it does not exist."""

    def __init__(
        self, spark: SparkSession, schema: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.schema = validate_identifier(schema)
        location_clause = (
            f"LOCATION {_to_sql_literal(str(HadoopPath(spark, location)))}"
            if location
            else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} {location_clause}")
        details = dict(spark.sql(f"DESCRIBE SCHEMA {quoted(schema)}").collect())
        self.location = details["Location"]

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def folder(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.location}/{validate_identifier(table)}"

    def read(self, table: str) -> DataFrame:
        """Refresh and read a catalog table that has been opened in this session."""
        self.spark.catalog.refreshTable(self.full_name(table))
        return self.spark.table(self.full_name(table))

    def create_view(self, name: str, query: str) -> None:
        """Create or replace the view ``name``, defined by ``query``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")

    def full_name(self, table: str) -> str:
        """Return the quoted, schema-qualified name of ``table``."""
        return f"{quoted(self.schema)}.{quoted(table)}"


class _Table:
    """Base class that holds a table's storage path and catalog identifier.

    ``columns`` is a DDL schema. Set ``registered_name`` if a view uses ``name`` in the catalog.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: str,
        registered_name: str | None = None,
    ) -> None:
        self.spark = warehouse.spark
        self.folder = warehouse.folder(name)
        self.name = warehouse.full_name(registered_name or name)
        self.columns = columns
        self.column_names = StructType.fromDDL(columns).fieldNames()

    def _create(self, location: str, partition_clause: str = "") -> None:
        HadoopPath(self.spark, location).create_folder()
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({self.columns})
                USING parquet {partition_clause} LOCATION {_to_sql_literal(location)}"""
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.selectExpr(*self.column_names).write.parquet(path)

    def _read(self, columns: str, paths: Sequence[str], **options: str) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], columns)
        return self.spark.read.schema(columns).options(**options).parquet(*paths)


class AppendTable(_Table):
    """An append-only table with one partition per commit, created if it does not exist.

    Tables that share a commit log are published atomically by a single commit marker.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: str,
        commit_log: CommitLog | None = None,
        registered_name: str | None = None,
    ) -> None:
        super().__init__(warehouse, name, columns, registered_name)
        self.commits = commit_log or CommitLog(self.spark, self.folder)
        self._create(self.folder, "PARTITIONED BY (commit STRING)")
        self.add_partitions(self.commits.published())

    def read(self) -> DataFrame:
        """Read the rows from all published commits."""
        return self.read_with_commit().drop("commit")

    def read_with_commit(self, commits: Sequence[str] | None = None) -> DataFrame:
        """Read the given commits (default: all published), including the ``commit`` column."""
        commit_names = self.commits.published() if commits is None else commits
        paths = [commit_folder(self.folder, name) for name in commit_names]
        return self._read(f"{self.columns}, commit STRING", paths, basePath=self.folder)

    def stage(self, rows: DataFrame, commit: str) -> None:
        """Write ``rows`` under a commit that is not yet published."""
        self._write(rows, commit_folder(self.folder, commit))

    def unseen(self, rows: DataFrame, keys: Sequence[str] = ("file_id",)) -> DataFrame:
        """Return the ``rows`` not already in this table, using an anti join on unique ``keys``."""
        if not self.commits.published():
            return rows
        return join_unique(rows, self.read().select(*keys), keys, "left_anti")

    def add_partitions(self, commits: Sequence[str]) -> None:
        """Register published commits as partitions in the catalog."""
        if commits:
            partitions = " ".join(
                f"PARTITION (commit = {_to_sql_literal(name)})" for name in commits
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")


class SnapshotTable(_Table):
    """A table that is fully replaced on each write, created if it does not exist."""

    def __init__(self, warehouse: Warehouse, name: str, columns: str) -> None:
        super().__init__(warehouse, name, columns)
        self._commits = CommitLog(self.spark, self.folder)
        self._create(commit_folder(self.folder, "none"))
        self._update_catalog()

    def read(self) -> DataFrame:
        """Read the current snapshot. The result is unaffected if the table is replaced later."""
        return self._read(self.columns, self._current_folders())

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, which may be derived from this table."""
        self._commits.refresh()
        commit = self._commits.begin()
        self._write(rows, commit_folder(self.folder, commit))
        self._commits.publish(commit)
        self._update_catalog()

    def _current_folders(self) -> list[str]:
        return [
            commit_folder(self.folder, name) for name in self._commits.published()[-1:]
        ]

    def _update_catalog(self) -> None:
        for folder in self._current_folders():
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_to_sql_literal(folder)}"
            )


class KeyedTable:
    """A merge-on-read table, exposed as the view ``name`` of the latest rows written for each key.

    ``keys`` must be non-null. Upserts are appended to ``<name>_changes``, so their cost depends
    only on their own size. Superseded rows are filtered out at read time.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, columns: str, keys: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._changes = AppendTable(
            warehouse, f"{name}_changes", f"{columns}, is_row BOOLEAN"
        )
        self.folder = self._changes.folder
        keys_sql = ", ".join(keys)
        changes_table = self._changes.name
        warehouse.create_view(
            name,
            f"""SELECT {", ".join(self._changes.column_names[:-1])} FROM {changes_table}
                SEMI JOIN (SELECT {keys_sql}, max(commit) AS commit FROM {changes_table} GROUP BY {keys_sql})
                USING ({keys_sql}, commit) WHERE is_row""",
        )

    def update(self, rows: DataFrame, emptied: DataFrame | None = None) -> None:
        """Upsert ``rows``, replacing all rows for their keys; delete keys only in ``emptied``."""
        changes = rows.withColumn("is_row", F.lit(True))
        if emptied is not None:
            changes = changes.unionByName(
                emptied.select(self._keys), allowMissingColumns=True
            )
        append_atomically({self._changes: changes})


def stage_tables(commit: str, rows_by_table: Mapping[AppendTable, DataFrame]) -> None:
    """Stage rows in multiple tables using concurrent Spark jobs."""
    spark = next(iter(rows_by_table)).spark
    run_concurrently(
        spark,
        [partial(table.stage, rows, commit) for table, rows in rows_by_table.items()],
    )


def publish_tables(commit: str, tables: Sequence[AppendTable]) -> None:
    """Publish the data staged under ``commit`` in ``tables``, which must share a commit log."""
    for table in tables:
        HadoopPath(table.spark, commit_folder(table.folder, commit)).create_folder()
    tables[0].commits.publish(commit)
    for table in tables:
        table.add_partitions([commit])


def append_atomically(
    rows_by_table: Mapping[AppendTable, DataFrame], label: str = "write"
) -> str:
    """Atomically append rows to tables that share a commit log, and return the commit name."""
    tables = list(rows_by_table)
    commit = tables[0].commits.begin(label)
    stage_tables(commit, rows_by_table)
    publish_tables(commit, tables)
    return commit


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe as a folder name and an unquoted SQL identifier, else raise."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name or ""):
        raise ValueError(f"{name!r} is not a usable schema or table name.")
    return name


def _to_sql_literal(text: str) -> str:
    """Escape ``text`` as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + re.sub(r"[\\']", r"\\\g<0>", text) + "'"
