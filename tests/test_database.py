"""Tests for database loads, run against Derby embedded in the Spark process."""

import math

import pytest

from tests.odd_tables import DST_TRANSITION_TIME
from tests.support import to_multiset, create_df, get_physical_plan
from tillwind.sources.database import Database, DatabaseTable, session_database

# Dummy credential for tests.
PASSWORD = "not-a-real-password"


@pytest.fixture
def database(spark):
    with session_database(spark) as temp_db:
        yield temp_db


@pytest.fixture
def rate_table(database):
    return DatabaseTable(database, "rates", "currency_data")


def list_table_names(database):
    tables_df = database.read(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    return [row[0] for row in tables_df.collect()]


def test_task_retry_does_not_load_duplicate_rows(spark, database, monkeypatch):
    original_write = Database._write
    pending_duplicates = [spark.range(2)]

    def write_with_retry(self, df, table, *args, **kwargs):
        if "_stage_" in table and pending_duplicates:
            df = df.union(pending_duplicates.pop())
        original_write(self, df, table, *args, **kwargs)

    monkeypatch.setattr(Database, "_write", write_with_retry)
    database.load(spark.range(5), "numbers")
    assert not pending_duplicates
    assert to_multiset(database.read("SELECT * FROM numbers")) == to_multiset(
        spark.range(5)
    )
    assert list_table_names(database) == ["NUMBERS"]


def test_failed_insert_rolls_back_delete(spark, database):
    database.execute('CREATE TABLE numbers ("note" INT, "id" BIGINT CHECK ("id" < 5))')
    database.load(spark.range(3), "numbers")
    with pytest.raises(Exception, match="constraint"):
        database.load(spark.range(9), "numbers", replacing="1 = 1")
    assert to_multiset(database.read('SELECT "id" FROM numbers')) == to_multiset(
        spark.range(3)
    )
    assert list_table_names(database) == ["NUMBERS"]


@pytest.mark.parametrize(
    "refused",
    [(1, DST_TRANSITION_TIME, "EUR", 1.0), (3, DST_TRANSITION_TIME, "", None)],
)
def test_database_constraints_reject_duplicate_id_or_null(spark, rate_table, refused):
    existing_rows = [(1, DST_TRANSITION_TIME, "RUB", 90.0)]
    rate_table.append(create_df(spark, existing_rows, "currency_data"))
    with pytest.raises(Exception, match="duplicate key|NULL value"):
        rate_table.append(
            create_df(
                spark, [(2, DST_TRANSITION_TIME, "RUB", 9.0), refused], "currency_data"
            )
        )
    assert rate_table.read().collect() == existing_rows


def test_created_table_has_timestamp_index(database, rate_table):
    rate_table.create_if_absent()
    index_names_df = database.read(
        "SELECT conglomeratename FROM sys.sysconglomerates WHERE isindex"
    )
    assert ("rates_currency_date",) in index_names_df.collect()


def test_password_is_not_exposed_in_repr_or_plan(spark, database):
    db_with_password = Database(
        spark, f"{database.url};password={PASSWORD}", {"password": PASSWORD}
    )
    db_with_password.load(spark.range(1), "numbers")
    assert PASSWORD not in repr(db_with_password) + get_physical_plan(
        db_with_password.read("SELECT * FROM numbers")
    )


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError, match="plain table name"):
        database.load(spark.range(1), "numbers; DROP TABLE rates")
