"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwind.sources.catalog import SCHEMAS
from tillwind.sources.tables import AppendTable


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows. `schema` is a DDL string or a catalog table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or a catalog table name."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def land(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a table in `data_dir` as one new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, table_name), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


@contextmanager
def stopping_at(table_name: str) -> Iterator[None]:
    """Interrupt the wrapped job just before it appends to `table_name`, and assert that it raises."""
    original_append = AppendTable.append

    def append_or_interrupt(table, *args):
        if table.path.endswith(table_name):
            raise InterruptedError
        return original_append(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "append", append_or_interrupt)
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Return rows as a multiset for order-insensitive comparison, treating NaNs as equal."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each catalog table in `data_dir`."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
            )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result.

    Doubles are compared with a tolerance because summation order can differ.
    """
    with connect_duckdb(data_dir) as connection:
        actual, expected = result_df.toArrow(), connection.sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.column_names:
        if actual[column].equals(expected[column]):
            continue
        value_pairs = zip(
            actual[column].to_pylist(), expected[column].to_pylist(), strict=True
        )
        for index, (actual_value, expected_value) in enumerate(value_pairs):
            assert _values_match(actual_value, expected_value), (
                column,
                actual_value,
                expected_value,
                actual.slice(index, 1).to_pylist(),
            )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1.5e-9)
    return actual == expected
