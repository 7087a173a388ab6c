"""Parallel JDBC reads and writes for relational database tables."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.errors import ConfigurationError, RowCountError
from feedmart.sources.scratch import is_local_mode

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.feedmart.jdbc."
DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}

# Ids are strings, but a parallel JDBC read needs a numeric partition column. It is stored in
# `<table>_sharded`; users query a view named `<table>` that omits it.
SHARD_COLUMN = "read_shard"
SHARDS = 1024

SHARDED_SUFFIX = "_sharded"
STAGING_SUFFIX = "_incoming"
MAX_WRITE_ATTEMPTS = 2


@dataclass(frozen=True)
class Database:
    """A JDBC database. `options` are Spark JDBC data source options, such as `url` and `user`."""

    spark: SparkSession
    options: Mapping[str, str]

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Create a `Database` from the session's `spark.feedmart.jdbc.*` settings."""
        options = _get_jdbc_options(spark)
        if "url" not in options:
            raise ConfigurationError(
                f"set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        return cls(spark, options)

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Atomically replace the given tables and return their row counts.

        Data is written to staging tables and their row counts are verified. A single transaction
        then swaps them in, so readers still see the old data if the export fails.
        """
        row_counts = {
            table: self._write(table + STAGING_SUFFIX, df)
            for table, df in tables.items()
        }
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            # Index the shard column so each parallel reader's range query avoids a full table scan.
            quote = connection.getMetaData().getIdentifierQuoteString()
            for table in tables:
                index_target = f"{table}{STAGING_SUFFIX} ({quote}{SHARD_COLUMN}{quote})"
                statement.execute(
                    f"CREATE INDEX shards_{uuid4().hex} ON {index_target}"
                )
            for table, df in tables.items():
                for name in (table, table + SHARDED_SUFFIX):
                    if table_type := _get_table_type(connection, name):
                        statement.execute(f"DROP {table_type} {name}")
                statement.execute(
                    rename_sql.format(table + STAGING_SUFFIX, table + SHARDED_SUFFIX)
                )
                columns = ", ".join(f"{quote}{column}{quote}" for column in df.columns)
                statement.execute(
                    f"CREATE VIEW {table} AS SELECT {columns} FROM {table}{SHARDED_SUFFIX}"
                )
        return row_counts

    def read(self, table: str) -> DataFrame:
        """Read a table written by `replace` over parallel connections."""
        partition_options = {
            "partitionColumn": SHARD_COLUMN,
            "lowerBound": 0,
            "upperBound": SHARDS,
        }
        sharded = self.spark.read.load(
            format="jdbc",
            dbtable=table + SHARDED_SUFFIX,
            **partition_options,
            **self.options,
        )
        return sharded.drop(SHARD_COLUMN)

    def count(self, table: str) -> int:
        """Return a table's row count, pushing the count down to the database."""
        query = f"SELECT COUNT(*) AS row_count FROM {table}"
        return int(
            self.spark.read.load(format="jdbc", query=query, **self.options).first()[0]
        )

    @property
    def _is_derby(self) -> bool:
        return self.options["url"].startswith("jdbc:derby:")

    def _write(self, table: str, df: DataFrame) -> int:
        """Overwrite a table with `df`, then verify and return its row count.

        Each task inserts in one transaction. If an executor is lost just after committing, Spark retries
        the task and inserts duplicates. The row count check detects this and the write is retried.
        """
        expected_count = df.count()
        sharded = df.withColumn(
            SHARD_COLUMN, F.pmod(F.hash(*df.columns), F.lit(SHARDS))
        )
        writer = sharded.repartition(
            int(self.options["numPartitions"]), SHARD_COLUMN
        ).write.format("jdbc")
        for _ in range(MAX_WRITE_ATTEMPTS):
            writer.save(mode="overwrite", dbtable=table, **self.options)
            actual_count = self.count(table)
            if actual_count == expected_count:
                return actual_count
            log.warning(
                "%s holds %d rows instead of %d", table, actual_count, expected_count
            )
        raise RowCountError(
            f"{table}: {expected_count} rows were written, the database holds {actual_count}"
        )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC connection that commits on success and rolls back on an exception."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name in self.options.keys() - {"url", "driver", *DEFAULT_OPTIONS}:
            properties.setProperty(name, self.options[name])
        with closing(
            java.sql.DriverManager.getConnection(self.options["url"], properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


@contextmanager
def configured_or_embedded(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, or fall back to an in-memory Derby database that is dropped on exit.

    The embedded database is visible only to its own process, so a cluster must configure a database.
    """
    options = _get_jdbc_options(spark)
    if "url" in options or not is_local_mode(spark):
        yield Database.from_session(spark)
        return
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    try:
        yield Database(spark, options | {"url": f"{url};create=true"})
    finally:
        # Derby reports a successful drop with an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def _get_table_type(connection: JavaObject, table: str) -> str | None:
    """Return 'TABLE' or 'VIEW', or None if no such table or view exists."""
    metadata = connection.getMetaData()
    name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    with closing(
        metadata.getTables(connection.getCatalog(), connection.getSchema(), name, None)
    ) as result_set:
        return result_set.getString("TABLE_TYPE") if result_set.next() else None


def _get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    return DEFAULT_OPTIONS | {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
