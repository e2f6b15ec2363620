"""Exactly-once loading of text tables into a relational database over JDBC.

In addition to its text columns, each table has ``row_no`` (an indexed key for partitioned reads),
``load_id`` and ``loaded_in_run``. Completed loads are recorded in ``<table>_loads``.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from chargeloom.columns import string_schema
from chargeloom.scaling.checkpoints import checkpoint
from chargeloom.session import create_local_df
from chargeloom.sources.hadoop import jvm_class
from chargeloom.sources.warehouse import validate_identifier

SETTINGS_PREFIX = "spark.chargeloom.jdbc"
PASSWORD_VARIABLE = "CHARGELOOM_JDBC_PASSWORD"

DEFAULT_SCHEMA = "staging"
DEFAULT_CONNECTIONS = 8
ROWS_PER_BATCH = 10_000

_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC client for one database schema, limited to ``connections`` concurrent tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    schema: str
    connections: int
    properties: dict[str, str] = field(repr=False)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, default_url: str | None = None
    ) -> "Database":
        """Create a client from the ``spark.chargeloom.jdbc`` settings.

        Supported keys are ``url``, ``schema``, ``connections``, ``user`` and ``password``. The
        password falls back to the ``CHARGELOOM_JDBC_PASSWORD`` environment variable.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)

        url = get_setting("url") or default_url
        if not url:
            raise ValueError(
                f"Set {SETTINGS_PREFIX}.url to the JDBC address of the database."
            )
        credentials = {
            "user": get_setting("user"),
            "password": get_setting("password") or os.environ.get(PASSWORD_VARIABLE),
        }
        return cls(
            spark,
            url,
            get_setting("schema") or DEFAULT_SCHEMA,
            int(get_setting("connections") or DEFAULT_CONNECTIONS),
            {name: value for name, value in credentials.items() if value},
        )

    def create_table(self, table: str, columns: Sequence[str]) -> None:
        """Create the schema and ``table`` if missing, using the database's unbounded text type."""
        full_name = self._table(table)
        loads_table = f"{table}_loads"
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            if (self.schema.lower(),) not in _names(metadata.getSchemas(), 1):
                connection.createStatement().executeUpdate(
                    f"CREATE SCHEMA {self.schema}"
                )
            existing_tables = _names(metadata.getTables(None, None, "%", None), 2, 3)
        if (self.schema.lower(), loads_table.lower()) in existing_tables:
            return
        schema = f"{string_schema(columns)}, load_id BIGINT, loaded_in_run INT, row_no BIGINT"
        self._insert(create_local_df(self.spark, [], schema), table)
        self._execute(
            f'CREATE INDEX {table}_row_no ON {full_name} ("row_no")',
            f'CREATE TABLE {full_name}_loads ("load_id" BIGINT PRIMARY KEY, "loaded_in_run" INT)',
        )

    def finished_loads(self, table: str) -> DataFrame:
        """Return ``load_id`` and ``loaded_in_run`` for each completed load in ``table``."""
        return self._reader(f"{table}_loads").load()

    def last_run(self, table: str) -> int:
        """Return the maximum ``loaded_in_run`` for ``table``, or 0 if it has no loads."""
        return self._number('MAX("loaded_in_run")', f"{table}_loads")

    def append_loads(self, df: DataFrame, table: str, run_no: int) -> None:
        """Atomically append ``df``, which must contain complete loads identified by ``load_id``.

        Tasks write to a staging table, then a single transaction copies the rows and records their
        loads. If a task is retried after committing, a row count check detects the duplicates and
        staging is retried.
        """
        numbered_df, expected_count = self._numbered(
            df, self._number('MAX("row_no")', table) + 1
        )
        numbered_df = numbered_df.withColumn("loaded_in_run", F.lit(run_no))
        columns = ", ".join(f'"{name}"' for name in numbered_df.columns)
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"incoming_{uuid.uuid4().hex}"
            self._insert(numbered_df.limit(0), staging_table)
            try:
                self._insert(numbered_df, staging_table)
                if self._number("COUNT(*)", staging_table) == expected_count:
                    source = f"FROM {self._table(staging_table)}"
                    self._execute(
                        f"INSERT INTO {self._table(table)} ({columns}) SELECT {columns} {source}",
                        f"INSERT INTO {self._table(table)}_loads"
                        f' SELECT DISTINCT "load_id", "loaded_in_run" {source}',
                    )
                    return
            finally:
                self._execute(f"DROP TABLE {self._table(staging_table)}")
        raise RuntimeError(
            f"Retried tasks kept repeating rows for {table}; nothing was added."
        )

    def read(self, table: str) -> DataFrame:
        """Read ``table`` partitioned by ``row_no``, with column pruning and predicate pushdown."""
        end = self._number('MAX("row_no")', table) + 1
        options = {
            "lowerBound": 0,
            "upperBound": end,
            "numPartitions": min(self.connections, end),
        }
        # Derby cannot compare unbounded text, so its rows are filtered in Spark.
        supports_pushdown = not self.url.startswith("jdbc:derby:")
        reader = self._reader(table).option("pushDownPredicate", supports_pushdown)
        return reader.load(partitionColumn="row_no", **options).drop("row_no")

    def _numbered(self, df: DataFrame, start: int) -> tuple[DataFrame, int]:
        """Checkpoint ``df`` and return it with a consecutive ``row_no``, plus its row count."""
        partitioned_df = checkpoint(
            df.repartition(self.connections).withColumns(
                {
                    "part": F.spark_partition_id(),
                    "row_no": F.monotonically_increasing_id(),
                }
            )
        )
        offset, total = F.lit(0), 0
        partition_stats = partitioned_df.groupBy("part").agg(
            F.min("row_no"), F.count("*")
        )
        for partition_id, min_id, count in partition_stats.collect():
            offset = F.when(
                F.col("part") == partition_id, start + total - min_id
            ).otherwise(offset)
            total += count
        return (
            partitioned_df.withColumn("row_no", F.col("row_no") + offset).drop("part"),
            total,
        )

    def _reader(self, table: str) -> DataFrameReader:
        options = {
            "url": self.url,
            "dbtable": self._table(table),
            "fetchsize": ROWS_PER_BATCH,
        }
        return self.spark.read.format("jdbc").options(**options, **self.properties)

    def _insert(self, df: DataFrame, table: str) -> None:
        options = {
            "batchsize": str(ROWS_PER_BATCH),
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(
            self.url, self._table(table), "append", {**self.properties, **options}
        )

    def _number(self, aggregate: str, table: str) -> int:
        with self._transaction() as connection:
            query = f"SELECT {aggregate} FROM {self._table(table)}"
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getLong(1)

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        properties = jvm_class(self.spark, "java.util.Properties")()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        driver_manager = jvm_class(self.spark, "java.sql.DriverManager")
        with closing(driver_manager.getConnection(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()

    def _table(self, table: str) -> str:
        return f"{validate_identifier(self.schema)}.{validate_identifier(table)}"


def _names(result_set: JavaObject, *column_indexes: int) -> set[tuple[str, ...]]:
    """Collect the given columns of a JDBC result set as tuples of lowercase strings."""
    names = set()
    while result_set.next():
        names.add(
            tuple(
                (result_set.getString(index) or "").lower() for index in column_indexes
            )
        )
    return names
