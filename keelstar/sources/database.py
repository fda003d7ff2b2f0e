"""Read from and publish to a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from keelstar.operators.frames import derive
from keelstar.tables import Columns

URL_SETTING = "spark.keelstar.database.url"


@dataclass(frozen=True)
class Database:
    """A database accessed over JDBC. Table and column names are quoted, so they are case-sensitive.

    Attributes:
        options: Additional options for Spark's JDBC source, such as ``user`` and ``password``.
        connections: Maximum number of tasks that connect to the database concurrently.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Return the database at ``url``, falling back to the session's ``URL_SETTING``, then to an in-process one."""
        url = url or spark.conf.get(URL_SETTING, None)
        return cls(spark, url) if url else cls.in_process(spark)

    @classmethod
    def in_process(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database. It is visible only to this JVM, so it requires local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Executors cannot see an in-process database. Name one that they can all reach."
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:keelstar{uuid.uuid4().hex};create=true")

    def create_table(self, table: str, columns: Columns, primary_key: str) -> None:
        """Create a table from SQL column definitions, such as ``VARCHAR(20) NOT NULL``, if it does not exist."""
        with self._transaction() as connection:
            if not _has_table(connection, table):
                _create_table(connection, table, columns, primary_key)

    def replace_by_key(
        self, table: str, columns: Columns, key: str, df: DataFrame
    ) -> None:
        """Upsert ``df`` by deleting rows with matching keys and inserting the new rows in one transaction."""
        with self._work_table(table, columns, df) as (
            staging_table,
            insert_sql,
        ), self._transaction() as connection:
            _execute(
                connection,
                f'CREATE INDEX "{staging_table}_key" ON "{staging_table}" ("{key}")',
            )
            _execute(
                connection,
                f'DELETE FROM "{table}" WHERE "{key}" IN (SELECT "{key}" FROM "{staging_table}")',
            )
            _execute(connection, insert_sql)

    def replace_table(
        self, table: str, columns: Columns, primary_key: str, df: DataFrame
    ) -> None:
        """Drop and recreate a table from ``df``. This is atomic on databases with transactional DDL."""
        with self._work_table(table, columns, df) as (
            _,
            insert_sql,
        ), self._transaction() as connection:
            if _has_table(connection, table):
                _execute(connection, f'DROP TABLE "{table}"')
            _create_table(connection, table, columns, primary_key)
            _execute(connection, insert_sql)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, in parallel over ranges of the numeric or date column ``split_by`` if given."""
        reader = self._reader().option("dbtable", f'"{table}"')
        if split_by:
            bounds_query = f'SELECT MIN("{split_by}") AS "least", MAX("{split_by}") AS "greatest" FROM "{table}"'
            lower_bound, upper_bound = self._reader().load(query=bounds_query).first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        # Drop the CHAR(n) metadata added by the JDBC source, which would pad values in comparisons.
        df = reader.load()
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in df.dtypes
            )
        )

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(
            fetchsize=10_000, preferTimestampNTZ=True
        )
        return reader.options(url=self.url, **self.options)

    @contextmanager
    def _work_table(
        self, table: str, columns: Columns, df: DataFrame
    ) -> Iterator[tuple[str, str]]:
        """Load a temporary staging table in parallel and yield its name and the INSERT that copies it to ``table``.

        Task retries may write duplicates, so the INSERT uses SELECT DISTINCT. Spark sends null strings as
        CLOBs, which some databases reject, so these nulls are encoded in flag columns.
        """
        staging_table = f"{table}_load_{uuid.uuid4().hex[:12]}"
        nullable_text_cols = [
            name
            for name, definition in columns.items()
            if "CHAR" in definition and not definition.endswith("NOT NULL")
        ]
        not_null_flags = {
            f"{name}_given": f"int({name} IS NOT NULL)" for name in nullable_text_cols
        }
        quoted_cols = {name: f'"{name}"' for name in columns}
        select_exprs = quoted_cols | {
            name: f'CASE WHEN "{name}_given" = 1 THEN "{name}" END'
            for name in nullable_text_cols
        }
        column_list = ", ".join(quoted_cols.values())
        select_list = ", ".join(select_exprs.values())
        with self._transaction() as connection:
            _create_table(
                connection,
                staging_table,
                {**columns, **dict.fromkeys(not_null_flags, "INTEGER")},
            )
        try:
            flagged_df = derive(
                df.select(*columns),
                **not_null_flags,
                **{name: f"coalesce({name}, '')" for name in nullable_text_cols},
            )
            writer = flagged_df.write.format("jdbc").options(**self.options)
            writer.save(
                mode="append",
                url=self.url,
                dbtable=f'"{staging_table}"',
                numPartitions=self.connections,
            )
            yield staging_table, f'INSERT INTO "{table}" ({column_list}) SELECT DISTINCT {select_list} FROM "{staging_table}"'
        finally:
            with self._transaction() as connection:
                _execute(connection, f'DROP TABLE "{staging_table}"')

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Open a transaction using Spark's connection factory, so that drivers passed with ``--jars`` are found."""
        jvm = self.spark._jvm
        jdbc_options_cls = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        options = jdbc_options_cls(
            self.url, "unused", jvm.PythonUtils.toScalaMap(dict(self.options))
        )
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _create_table(
    connection: JavaObject, table: str, columns: Columns, primary_key: str | None = None
) -> None:
    definitions = [f'"{name}" {definition}' for name, definition in columns.items()]
    constraints = [f'PRIMARY KEY ("{primary_key}")'] if primary_key else []
    _execute(
        connection, f'CREATE TABLE "{table}" ({", ".join(definitions + constraints)})'
    )


def _has_table(connection: JavaObject, table: str) -> bool:
    # getTables treats the name as a pattern in which '_' is a wildcard, so check for an exact match.
    result_set = connection.getMetaData().getTables(
        None, connection.getSchema(), table, None
    )
    try:
        while result_set.next():
            if result_set.getString("TABLE_NAME") == table:
                return True
        return False
    finally:
        result_set.close()


def _execute(connection: JavaObject, sql: str) -> None:
    statement = connection.createStatement()
    try:
        statement.executeUpdate(sql)
    finally:
        statement.close()
