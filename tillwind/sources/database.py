"""JDBC database access with atomic loads."""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwind.sources.catalog import SCHEMAS, bounded_text_types
from tillwind.sources.workspace import create_small_dataframe

URL_SETTING = "spark.tillwind.database.url"
USER_SETTING = "spark.tillwind.database.user"
PASSWORD_SETTING = "spark.tillwind.database.password"

_STAGING_ATTEMPTS = 3
_TABLE_NAME = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from every executor. Its repr omits the URL and credentials.

    ``properties`` are Spark's JDBC options, such as ``user`` and ``password``. Column names are
    double-quoted, as PostgreSQL and standard SQL expect.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def read(self, query: str, split_by: str | None = None) -> DataFrame:
        """Read a query result, optionally range-partitioned on ``split_by`` for parallel reads.

        ``split_by`` must be an integer, date or timestamp column, and should be indexed.
        """
        if split_by is None:
            return self._read(query)
        column = _quote_identifiers([split_by])
        # Query MIN and MAX separately so that each is a single index lookup.
        low = self._value(f"SELECT MIN({column}) AS low FROM ({query}) q")
        high = self._value(f"SELECT MAX({column}) AS high FROM ({query}) q")
        if low == high:
            return self._read(query)
        num_partitions = self.max_connections
        bounds = sorted(
            {low + (high - low) * i // num_partitions for i in range(num_partitions)}
        )
        literals = list(map(_sql_literal, bounds))
        ranges = (
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(literals)
        )
        return self._read(
            query, [f"{column} IS NULL", *ranges, f"{column} >= {literals[-1]}"]
        )

    def read_scattered(self, query: str, partition_expr: str) -> DataFrame:
        """Read a query result in parallel, partitioned by ``partition_expr % max_connections``."""
        bucket_expr = f"ABS(MOD(COALESCE({partition_expr}, 0), {self.max_connections}))"
        return self._read(
            query, [f"{bucket_expr} = {i}" for i in range(self.max_connections)]
        )

    def create_if_absent(
        self,
        table: str,
        template_df: DataFrame,
        column_types: str | None = None,
        primary_key: str | None = None,
        indexed: str | None = None,
    ) -> None:
        """Create a table with the schema of ``template_df`` if it does not exist.

        ``column_types`` overrides individual types. Setting ``primary_key`` makes every column
        NOT NULL. The table, primary key and index are created in one transaction.
        """
        with suppress(Py4JJavaError):
            return self.execute(
                f"SELECT 1 FROM {validate_table_name(table)} WHERE 1 = 0"
            )
        ddl = []
        if primary_key:
            columns = (_quote_identifiers([name]) for name in template_df.columns)
            ddl += [
                f"ALTER TABLE {table} ALTER COLUMN {name} SET NOT NULL"
                for name in columns
            ]
            ddl.append(
                f"ALTER TABLE {table} ADD PRIMARY KEY ({_quote_identifiers([primary_key])})"
            )
        if indexed:
            index_name = _quote_identifiers([f"{table.rpartition('.')[2]}_{indexed}"])
            ddl.append(
                f"CREATE INDEX {index_name} ON {table} ({_quote_identifiers([indexed])})"
            )
        with self._scratch_table(template_df.limit(0), table, column_types) as template:
            self.execute(
                f"CREATE TABLE {table} AS SELECT * FROM {template} WITH NO DATA", *ddl
            )

    def load(
        self,
        df: DataFrame,
        table: str,
        replacing: str | None = None,
        column_types: str | None = None,
        continuing: str | None = None,
    ) -> None:
        """Atomically delete rows matching the SQL predicate ``replacing`` and insert ``df``.

        Executors write to a staging table, then one transaction updates the target, so readers
        never see a partial load. Columns are matched by name, case-insensitively. The column
        ``continuing`` is offset by its maximum in the target within the same transaction.
        ``df`` is evaluated more than once, so checkpoint it if it is expensive to compute.
        """
        self.create_if_absent(table, df, column_types)
        column_map = {
            name.lower(): name for name in self._read(f"SELECT * FROM {table}").columns
        }
        target_cols = _quote_identifiers(
            column_map.get(name.lower(), name) for name in df.columns
        )
        delete = [f"DELETE FROM {table} WHERE {replacing}"] if replacing else []
        exprs = {name: _quote_identifiers([name]) for name in df.columns}
        if continuing:
            offset_col = _quote_identifiers([column_map[continuing]])
            exprs[
                continuing
            ] += f" + (SELECT COALESCE(MAX({offset_col}), 0) FROM {table})"
        insert = f"INSERT INTO {table} ({target_cols}) SELECT {', '.join(exprs.values())} FROM"
        with self._staged(df, table, column_types) as staging_table:
            self.execute(*delete, f"{insert} {staging_table}")

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with closing(_connect(self.spark, self.url, self.properties)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _staged(
        self, df: DataFrame, table: str, column_types: str | None
    ) -> Iterator[str]:
        """Yield a staging table containing each row exactly once, and drop it on exit.

        Each task commits its partition independently. If its executor is lost just after the
        commit, the task retry writes duplicates. A row count check detects this and restages.
        """
        expected_count = df.count()
        for _ in range(_STAGING_ATTEMPTS):
            with self._scratch_table(df, table, column_types) as staging_table:
                if (
                    self._value(f"SELECT COUNT(*) AS staged FROM {staging_table}")
                    == expected_count
                ):
                    yield staging_table
                    return
        raise RuntimeError(f"could not stage exactly {expected_count} rows for {table}")

    @contextmanager
    def _scratch_table(
        self, df: DataFrame, target: str, column_types: str | None
    ) -> Iterator[str]:
        """Write ``df`` to a new scratch table, yield its name, and drop it on exit."""
        table = validate_table_name(f"{target}_stage_{uuid.uuid4().hex[:12]}")
        try:
            self._write(df, table, column_types)
            yield table
        finally:
            with suppress(Py4JJavaError):
                self.execute(f"DROP TABLE {table}")

    def _options(self) -> dict[str, str]:
        defaults = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        # Disable predicate pushdown: the database's collation may ignore case or trailing spaces.
        overrides = {
            "numPartitions": str(self.max_connections),
            "pushDownPredicate": "false",
        }
        return {**defaults, **self.properties, **overrides}

    def _read(self, query: str, predicates: list[str] | None = None) -> DataFrame:
        table = f"({query}) answer"
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )

    def _value(self, query: str):
        return self._read(query).collect()[0][0]

    def _write(self, df: DataFrame, table: str, column_types: str | None) -> None:
        type_options = {"createTableColumnTypes": column_types} if column_types else {}
        df.write.jdbc(self.url, table, properties={**self._options(), **type_options})


@dataclass(frozen=True)
class DatabaseTable:
    """A rate or weather table in a database, usable as a load target like an AppendTable.

    It has the schema of the catalog table ``like`` with every column NOT NULL, ``id`` as its
    primary key and an index on its timestamp column.
    """

    database: Database
    name: str
    like: str

    def __post_init__(self):
        validate_table_name(self.name)

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to access the database."""
        return self.database.spark

    @property
    def _model(self) -> DataFrame:
        return create_small_dataframe(self.spark, [], SCHEMAS[self.like])

    def create_if_absent(self) -> None:
        """Create an empty table if it does not exist."""
        df = self._model
        timestamp_col = next(
            name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
        )
        self.database.create_if_absent(
            self.name, df, bounded_text_types(df), "id", timestamp_col
        )

    def append(self, df: DataFrame) -> None:
        """Append rows atomically, preserving their ids."""
        self._load(df, continuing=None)

    def append_with_ids(self, numbered_df: DataFrame) -> None:
        """Append rows, assigning ids as the maximum stored id plus their 1-based ``position``."""
        self._load(numbered_df.withColumn("id", col("position")), continuing="id")

    def highest_id(self) -> int | None:
        """Return the maximum stored id."""
        return self.database.read(f'SELECT MAX("id") AS id FROM {self.name}').first()[0]

    def read(self, after_id: int | None = None) -> DataFrame:
        """Read all rows, or those with an id above ``after_id``, as of evaluation time."""
        where_clause = "" if after_id is None else f' WHERE "id" > {after_id:d}'
        return self.database.read(
            f"SELECT * FROM {self.name}{where_clause}", split_by="id"
        )

    def _load(self, df: DataFrame, continuing: str | None) -> None:
        self.create_if_absent()
        df = df.select(*self._model.columns)
        self.database.load(df, self.name, None, bounded_text_types(df), continuing)


def validate_table_name(table: str) -> str:
    """Validate and return a table name, guarding against SQL injection."""
    if not _TABLE_NAME.fullmatch(table):
        raise ValueError(f"{table!r} is not a plain table name")
    return table


def generate_table_prefix() -> str:
    """Generate a unique table name prefix to avoid collisions with existing tables."""
    return f"copy_{uuid.uuid4().hex[:12]}_"


def _sql_literal(value: int | date) -> str:
    if isinstance(value, date):
        return f"CAST('{value}' AS {'TIMESTAMP' if isinstance(value, datetime) else 'DATE'})"
    return f"{value:d}"


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join('"{}"'.format(name.replace('"', '""')) for name in names)


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jdbc_properties = getattr(spark._jvm, "java.util.Properties")()
    for name, value in properties.items():
        jdbc_properties.setProperty(name, str(value))
    return getattr(spark._jvm, "java.sql.DriverManager").getConnection(
        url, jdbc_properties
    )


def configured_database(spark: SparkSession) -> Database | None:
    """Return the database set in the session config, if any."""
    url = spark.conf.get(URL_SETTING, None)
    settings = {"user": USER_SETTING, "password": PASSWORD_SETTING}
    auth = {
        name: value
        for name, key in settings.items()
        if (value := spark.conf.get(key, None))
    }
    return Database(spark, url, auth) if url else None


def session_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Provide the configured database, falling back to a temporary one in local mode."""
    if database := configured_database(spark):
        return nullcontext(database)
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    return _temporary_database(spark)


@contextmanager
def _temporary_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory database using Spark's bundled Derby, and drop it on exit.

    It runs in the driver JVM, so executors in other processes cannot access it.
    """
    url = f"jdbc:derby:memory:tillwind_{uuid.uuid4().hex}"
    system = getattr(spark._jvm, "java.lang.System")
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    # A large insert may escalate to a table lock, so other tasks need a long lock wait timeout.
    Database(spark, url, {"create": "true"}).execute(
        "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '1200')"
    )
    try:
        yield Database(spark, url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            _connect(spark, url, {"drop": "true"})
