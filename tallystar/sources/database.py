"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tallystar.session import is_local
from tallystar.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A client for the database at a JDBC URL. The driver JAR must be on Spark's classpath.

    Table names may be schema-qualified. Externally created tables are also supported: their columns are
    matched by name, case-insensitively, and no columns are added.
    """

    spark: SparkSession
    url: str = field(repr=False)
    #: Connection properties such as user and password, passed to JDBC unchanged.
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    #: Maximum number of concurrent connections per read or write.
    connections: int = 8

    def exists(self, table: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = table.lower() if metadata.storesLowerCaseIdentifiers() else table
            schema, _, name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else name
            ).rpartition(".")
            with closing(
                metadata.getTables(None, schema or connection.getSchema(), name, None)
            ) as result_set:
                return result_set.next()

    def create(
        self,
        table: str,
        template_df: DataFrame,
        primary_key: str | None = None,
        foreign_keys: Mapping[str, str] | None = None,
        max_lengths: Mapping[str, int] | None = None,
        not_null_columns: Collection[str] = (),
    ) -> None:
        """Create a table with the schema of ``template_df`` if it does not exist.

        ``primary_key`` names the key column, and ``foreign_keys`` maps columns to the tables they reference.
        ``max_lengths`` (in code points) and ``not_null_columns`` apply only to string columns.
        """
        if self.exists(table):
            return
        string_columns = [
            name for name, type_name in template_df.dtypes if type_name == "string"
        ]
        # Literals are non-nullable, so Spark declares these columns NOT NULL, which a primary key also requires.
        placeholders = {
            name: F.lit("") for name in string_columns if name in not_null_columns
        } | ({primary_key: F.expr("0L")} if primary_key else {})
        # Derby measures string length in UTF-16 code units, and a code point can take two.
        units_per_char = 2 if self.url.startswith("jdbc:derby:") else 1
        column_types = ", ".join(
            f"{name} VARCHAR({units_per_char * length})"
            for name, length in (max_lengths or {}).items()
            if name in string_columns
        )
        self._write(
            table,
            template_df.limit(0).withColumns(placeholders),
            {"createTableColumnTypes": column_types} if column_types else {},
        )
        constraints = [f'PRIMARY KEY ("{primary_key}")'] if primary_key else []
        constraints += [
            f'FOREIGN KEY ("{name}") REFERENCES {parent_table}'
            for name, parent_table in (foreign_keys or {}).items()
        ]
        for constraint in constraints:
            self.execute(f"ALTER TABLE {table} ADD {constraint}")

    def append(self, table: str, df: DataFrame) -> int:
        """Append all rows atomically and exactly once, creating the table if needed. Returns the row count."""
        return self.commit(table, self.prepare(table, df))

    def prepare(self, table: str, df: DataFrame, max_attempts: int = 3) -> str:
        """Write the rows to a new staging table for ``table`` and return its name (phase one of :meth:`append`).

        Spark tasks commit independently, so a task retried after its commit writes duplicates.
        The row count is therefore validated, and the staging table is dropped and rewritten on a mismatch.
        NaN and infinite values, which many databases reject, are stored as null.
        """
        self.create(table, df)
        if unknown_columns := sorted(
            {name.lower() for name in df.columns}.difference(self._columns(table))
        ):
            raise ValueError(f"{table} has no columns {unknown_columns}")
        expected_count = df.count()
        for _ in range(max_attempts):
            staging_table = f"{table}_new_{secrets.token_hex(6)}"
            actual_count = None
            self.create(staging_table, df)
            try:
                self._write(staging_table, df, {"batchsize": "10000"})
                actual_count = self.execute(f"SELECT COUNT(*) FROM {staging_table}")
            finally:
                if actual_count != expected_count:
                    self.execute(f"DROP TABLE {staging_table}")
            if actual_count == expected_count:
                return staging_table
            log.warning(
                "%s received %d rows instead of %d; writing them again",
                staging_table,
                actual_count,
                expected_count,
            )
        raise RuntimeError(
            f"could not write exactly {expected_count} rows for {table} in {max_attempts} attempts"
        )

    def commit(self, table: str, staging_table: str) -> int:
        """Move the staged rows into ``table`` in one transaction (phase two of :meth:`append`). Idempotent."""
        if not self.exists(staging_table):
            return 0
        source_columns = self._columns(staging_table)
        target_columns = self._columns(table)
        select_list, insert_list = (
            ", ".join(f'"{columns[name].name}"' for name in source_columns)
            for columns in (source_columns, target_columns)
        )
        insert_sql = f"INSERT INTO {table} ({insert_list}) SELECT {select_list} FROM {staging_table}"
        inserted_count = self.execute(insert_sql, f"DELETE FROM {staging_table}")
        self.execute(f"DROP TABLE {staging_table}")
        return inserted_count

    def catch_up(self, table: str, source_df: DataFrame, key: str) -> int:
        """Incrementally append the source rows missing from the table. ``key`` must increase across calls.

        Normally these are the rows above the table's high-water mark. If there are also gaps below it, an anti join
        against the existing keys finds them. It is an error for the table to have keys that are not in ``source_df``.
        """
        self.create(table, source_df, key)
        max_key = self.execute(
            f'SELECT MAX("{self._columns(table)[key].name}") FROM {table}'
        )
        if (
            self.execute(f"SELECT COUNT(*) FROM {table}")
            == source_df.filter(f"{key} <= {max_key}").count()
        ):
            return self.append(table, source_df.filter(f"{key} > {max_key}"))
        existing_keys_df = materialize(self.read(table, key).select(key), "held-keys")
        if not existing_keys_df.join(source_df, key, "left_anti").isEmpty():
            raise ValueError(
                f"{table} holds rows that its source no longer has; copy to a new table"
            )
        return self.append(
            table,
            materialize(
                source_df.join(existing_keys_df, key, "left_anti"), "missing-rows"
            ),
        )

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table with the types reported by the database and lowercase column names.

        The read is range-partitioned on ``partition_column`` (default: the first column) if that column is numeric.
        """
        columns = self._columns(table)
        properties = {"fetchsize": "10000", **self.properties}
        partition_field = columns[partition_column or next(iter(columns))]
        partition_args = []
        if isinstance(partition_field.dataType, NumericType):
            bounds = [
                self.execute(f'SELECT {agg}("{partition_field.name}") FROM {table}')
                for agg in ("MIN", "MAX")
            ]
            partition_args = [partition_field.name, *bounds, self.connections]
        return self.spark.read.jdbc(
            self.url, table, *partition_args, properties=properties
        ).toDF(*columns)

    def execute(self, *statements: str) -> int:
        """Execute statements in one transaction. Column names must be double-quoted.

        Returns the first statement's integer result if it is a query, or its affected row count otherwise.
        """
        with self._connect() as connection:
            identifier_quote = connection.getMetaData().getIdentifierQuoteString()
            jdbc_statement = connection.createStatement()
            results = []
            for statement in statements:
                if jdbc_statement.execute(statement.replace('"', identifier_quote)):
                    with closing(jdbc_statement.getResultSet()) as result_set:
                        result_set.next()
                        results.append(result_set.getLong(1))
                else:
                    results.append(jdbc_statement.getUpdateCount())
            connection.commit()
        return results[0]

    def _columns(self, table: str) -> dict[str, StructField]:
        schema = self.spark.read.jdbc(
            self.url, table, properties=dict(self.properties)
        ).schema
        return {column.name.lower(): column for column in schema}

    def _write(self, table: str, df: DataFrame, options: Mapping[str, str]) -> None:
        double_columns = [
            name for name, type_name in df.dtypes if type_name == "double"
        ]
        sanitized_df = df.withColumns(
            {
                name: F.expr(f"IF(abs({name}) < double('inf'), {name}, NULL)")
                for name in double_columns
            }
        )
        properties = {
            **options,
            "numPartitions": str(self.connections),
            **self.properties,
        }
        sanitized_df.write.jdbc(self.url, table, mode="append", properties=properties)

    @contextmanager
    def _connect(self) -> Iterator:
        """Yield a JDBC connection, rolling back any uncommitted changes on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()


def in_process_database(spark: SparkSession) -> Database:
    """Create an embedded in-memory Derby database. It has no server, so it only works in local mode."""
    if not is_local(spark):
        raise ValueError(
            "executors cannot share an in-memory database; name one that all of them reach"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(
        spark, f"jdbc:derby:memory:tallystar_{secrets.token_hex(6)};create=true"
    )
