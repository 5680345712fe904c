"""JDBC storage for output tables.

Spark tasks commit independently and may be retried, so they never write directly to the target
table. They load a staging table in parallel, and a single database transaction then applies its
rows to the target. Each write is therefore atomic, and readers never see partial results.
"""

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from playtrail.errors import InputError
from playtrail.functions.clock import DateRange
from playtrail.schemas import Table, to_ddl
from playtrail.session import create_small_dataframe
from playtrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Tracks the batches loaded into each table so that replayed batches can be skipped.
BATCH_LEDGER = "playtrail_batches"

_LEDGER_COLUMNS = "table_name VARCHAR(128) NOT NULL, batch VARCHAR(128) NOT NULL, PRIMARY KEY (table_name, batch)"
_MAX_LOAD_ATTEMPTS = 3
_READ_CONNECTIONS = 8
# Some databases cannot compare or index Spark's default column type for strings.
_TEXT_KEY_TYPE = "VARCHAR(4000)"


class _Transaction:
    """Executes SQL on a single JDBC connection. Table data never passes through the driver."""

    def __init__(self, connection):
        self._connection = connection

    def run(self, sql: str, *params: str) -> bool:
        """Execute `sql`, binding a string to each `?`, and return whether it produced any rows."""
        statement = self._connection.prepareStatement(sql)
        for index, param in enumerate(params, start=1):
            statement.setString(index, param)
        return statement.execute() and statement.getResultSet().next()

    def has_table(self, table_name: str) -> bool:
        """Return whether a table with this unquoted name exists in the connection's schema."""
        metadata = self._connection.getMetaData()
        stored_name = (
            table_name.upper() if metadata.storesUpperCaseIdentifiers() else table_name
        )
        return metadata.getTables(
            None, self._connection.getSchema(), stored_name, None
        ).next()

    def quoted(self, column: str) -> str:
        """Quote a column name for this database, as Spark does when creating the column."""
        quote = self._connection.getMetaData().getIdentifierQuoteString()
        return f"{quote}{column}{quote}"

    def copy(self, staging: str, table: Table) -> None:
        """Insert all rows from a staging table into `table`."""
        columns = self._listed(table.columns)
        self.run(
            f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging}"
        )

    def merge(self, staging: str, table: Table) -> None:
        """Merge a staging table into `table`: update matched rows in place and insert the rest."""
        names = {column: self.quoted(column) for column in table.columns}
        condition = " AND ".join(
            f"t.{names[column]} = w.{names[column]}" for column in table.key
        )
        non_key_columns = (
            name for column, name in names.items() if column not in table.key
        )
        assignments = ", ".join(f"{name} = w.{name}" for name in non_key_columns)
        values = ", ".join(f"w.{name}" for name in names.values())
        self.run(
            f"MERGE INTO {table.name} t USING {staging} w ON {condition} "
            f"WHEN MATCHED THEN UPDATE SET {assignments} "
            f"WHEN NOT MATCHED THEN INSERT ({self._listed(table.columns)}) VALUES ({values})"
        )

    def create_like(self, template: str, table: Table) -> None:
        """Create `table` with the schema of `template`, then add its constraints and indexes."""
        self.run(f"CREATE TABLE {table.name} AS SELECT * FROM {template} WITH NO DATA")
        for column in map(self.quoted, table.required):
            self.run(f"ALTER TABLE {table.name} ALTER COLUMN {column} SET NOT NULL")
        primary_key = (table.id_column,) if table.id_column else table.key
        if primary_key and set(primary_key) <= set(table.required):
            self.run(
                f"ALTER TABLE {table.name} ADD PRIMARY KEY ({self._listed(primary_key)})"
            )
        for columns in table.indexes:
            index_name = "_".join([table.name, "by", *columns])
            self.run(
                f"CREATE INDEX {index_name} ON {table.name} ({self._listed(columns)})"
            )

    def _listed(self, columns: Iterable[str]) -> str:
        return ", ".join(map(self.quoted, columns))


class Database:
    """Reads and writes tables at a JDBC URL. Requires privileges to create and drop tables.

    `options` are Spark JDBC options, such as `driver`, `user`, `password`, `batchsize` and
    `numPartitions`, which limits the number of connections. Missing tables are created with
    their keys and indexes. Upserts require `MERGE`, available in PostgreSQL 15 and later.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._options = {"url": url, "batchsize": "10000", **(options or {})}

    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""
        with self._transaction() as transaction:
            if transaction.has_table(table.name):
                return
        # Let Spark map the column types, then create the table and its constraints atomically.
        with self._empty_table(table) as template, self._transaction() as transaction:
            transaction.create_like(template, table)

    def read(self, table: Table) -> DataFrame:
        """Read the table in parallel over multiple connections.

        Unless `partitionColumn` is set, the read is range-partitioned on the first bigint column.
        The outer ranges are unbounded, so nulls and values outside the current bounds are included.
        """
        partition_options = (
            {} if "partitionColumn" in self._options else self._ranges(table)
        )
        options = partition_options | self._options
        df = (
            self.spark.read.format("jdbc").options(**options, dbtable=table.name).load()
        )
        return table.conform(df)

    def count(self, table: Table) -> int:
        """Return the table's row count, computed in the database."""
        return self._count(table.name)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Truncate and reload the table, preserving its indexes and grants.

        This is atomic where `TRUNCATE` is transactional, as in PostgreSQL. Referenced tables are
        upserted instead, so foreign keys neither block the load nor cause cascading deletes.
        """
        if table.is_referenced:
            self.upsert(table, df)
            return
        cascade = " CASCADE" if self._options.get("cascadeTruncate") == "true" else ""
        with self._work_table(table, df) as staging, self._transaction() as transaction:
            transaction.run(f"TRUNCATE TABLE {table.name}{cascade}")
            transaction.copy(staging, table)

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read it back."""
        self.replace(table, df)
        return self.read(table)

    def replace_dates(self, table: Table, df: DataFrame, date_range: DateRange) -> None:
        """Overwrite only `date_range` in a table partitioned by one of its date columns."""
        column = table.partitioning.column
        if table.columns.get(column) != "date":
            raise InputError(f"{table.name} has no date column to be replaced by")
        in_range = f"BETWEEN {{d '{date_range.first}'}} AND {{d '{date_range.last}'}}"
        df = df.filter(date_range.holds_date(column))
        with self._work_table(table, df) as staging, self._transaction() as transaction:
            transaction.run(
                f"DELETE FROM {table.name} WHERE {transaction.quoted(column)} {in_range}"
            )
            transaction.copy(staging, table)

    def append_batch(self, table: Table, df: DataFrame, batch_id: str) -> None:
        """Append a batch idempotently, skipping it if `batch_id` is already loaded."""
        with self._work_table(table, df) as staging, self._transaction() as transaction:
            if not transaction.has_table(BATCH_LEDGER):
                transaction.run(f"CREATE TABLE {BATCH_LEDGER} ({_LEDGER_COLUMNS})")
            exists_query = (
                f"SELECT 1 FROM {BATCH_LEDGER} WHERE table_name = ? AND batch = ?"
            )
            if not transaction.run(exists_query, table.name, batch_id):
                transaction.run(
                    f"INSERT INTO {BATCH_LEDGER} VALUES (?, ?)", table.name, batch_id
                )
                transaction.copy(staging, table)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert `df` into the table by key. Keys must not be null."""
        with self._work_table(table, df) as staging, self._transaction() as transaction:
            transaction.merge(staging, table)

    @contextmanager
    def _work_table(self, table: Table, df: DataFrame) -> Iterator[str]:
        """Load `df` into a new staging table, yield its name, and drop it on exit."""
        self.create(table)
        with self._empty_table(table) as staging:
            self._fill(staging, table.conform(df))
            yield staging

    @contextmanager
    def _empty_table(self, table: Table) -> Iterator[str]:
        """Create an empty table with the schema of `table`, yield its name, and drop it on exit."""
        staging = f"{table.name}_{uuid.uuid4().hex[:12]}"
        self._create(staging, table)
        try:
            yield staging
        finally:
            with self._transaction() as transaction:
                transaction.run(f"DROP TABLE {staging}")

    def _fill(self, staging: str, df: DataFrame) -> None:
        """Load the staging table, retrying on a row count mismatch.

        If an executor is lost just after committing, its task is rerun and writes duplicates.
        """
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._write(staging, df, "overwrite")
            if (actual_count := self._count(staging)) == expected_count:
                return
            log.warning(
                "%s got %d rows instead of %d", staging, actual_count, expected_count
            )
        raise OSError(f"could not write exactly {expected_count} rows to {staging}")

    @contextmanager
    def _transaction(self) -> Iterator[_Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, str(value))
        connection = java.sql.DriverManager.getConnection(
            self._options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            yield _Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _ranges(self, table: Table) -> dict[str, str | int]:
        """Return JDBC partitioning options, or {} if there are no bigint values to partition on."""
        bigint_cols = [
            name for name, data_type in table.columns.items() if data_type == "bigint"
        ]
        if not bigint_cols:
            return {}
        with self._transaction() as transaction:
            column = transaction.quoted(bigint_cols[0])
        low, high = self._ask(
            f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table.name}"
        )
        if low is None:
            return {}
        bounds = {"lowerBound": low, "upperBound": high}
        return {
            "partitionColumn": bigint_cols[0],
            "numPartitions": _READ_CONNECTIONS,
            **bounds,
        }

    def _count(self, table_name: str) -> int:
        return self._ask(f"SELECT COUNT(*) AS row_count FROM {table_name}")[0]

    def _ask(self, query: str) -> Row:
        """Push a query down to the database and return its first row."""
        options = {
            option: value
            for option, value in self._options.items()
            if option not in ("partitionColumn", "lowerBound", "upperBound")
        }
        return (
            self.spark.read.format("jdbc").options(**options, query=query).load().head()
        )

    def _create(self, table_name: str, table: Table) -> None:
        writer = create_small_dataframe(self.spark, table.columns).write.format("jdbc")
        if text_keys := [
            column for column in table.key if table.columns[column] == "string"
        ]:
            key_types = to_ddl(dict.fromkeys(text_keys, _TEXT_KEY_TYPE))
            writer = writer.option("createTableColumnTypes", key_types)
        writer.options(**self._options, dbtable=table_name).save()

    def _write(self, table_name: str, df: DataFrame, mode: str) -> None:
        writer = df.write.format("jdbc").mode(mode)
        writer.options(**self._options, dbtable=table_name, truncate="true").save()


# Supported destinations for jobs that only replace, append or upsert.
Target = Warehouse | Database
