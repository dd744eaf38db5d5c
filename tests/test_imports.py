"""Tests comparing file imports with Python's CSV, JSON and YAML parsers. Malformed files are synthetic."""

import csv
import io
import json
from datetime import date, datetime
from random import Random

import pytest
import yaml

from tests.support import to_multiset, connect_duckdb, create_df
from tillwind.plans.exchange import imports, queries
from tillwind.sources import csv_files, yaml_files
from tillwind.sources.files import read_folder, store_import


def read_file_texts(data_dir, dataset, file_format):
    query = "SELECT file_id, coalesce(file_text, '') FROM exchange_files"
    query += " WHERE dataset = ? AND file_format = ?"
    return connect_duckdb(data_dir).execute(query, [dataset, file_format]).fetchall()


def parse_csv_records(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def or_none(convert, text):
    try:
        return convert(text) if text else None
    except (ValueError, yaml.YAMLError):
        return None


def create_exchange_files_df(spark, texts, file_format="csv"):
    rows = [
        (index, f"{index}", "any", file_format, text)
        for index, text in enumerate(texts)
    ]
    return create_df(spark, rows, "exchange_files")


def test_weather_csv_import(spark, any_data_dir):
    converters = [
        str,
        str,
        datetime.fromisoformat,
        float,
        date.fromisoformat,
        float,
        float,
        str,
    ]
    expected = [
        (file_id, *map(or_none, converters, record))
        for file_id, text in read_file_texts(any_data_dir, "weather", "csv")
        for record in parse_csv_records(text)[1:]
        if len(record) == 8
    ]
    assert to_multiset(queries.weather_csv_import(spark, any_data_dir)) == to_multiset(
        expected
    )


def test_rates_csv_import(spark, any_data_dir):
    converters = {"date": date.fromisoformat, "currency": str, "rate_to_USD": float}
    expected = []
    for file_id, text in read_file_texts(any_data_dir, "rates", "csv"):
        header, *records = parse_csv_records(text) or [[]]
        for record in records:
            if len(record) == len(header):
                fields = dict(zip(header, record, strict=True))
                expected.append(
                    (
                        file_id,
                        *(
                            or_none(converters[name], fields.get(name))
                            for name in converters
                        ),
                    )
                )
    assert to_multiset(queries.rates_csv_import(spark, any_data_dir)) == to_multiset(
        expected
    )


def test_city_lists_import(spark, any_data_dir):
    expected = [
        (file_id, index, item)
        for file_format, load in (("yaml", yaml.safe_load), ("json", json.loads))
        for file_id, text in read_file_texts(any_data_dir, "cities", file_format)
        if isinstance(items := or_none(load, text), list)
        for index, item in enumerate(items)
        if isinstance(item, str)
    ]
    assert to_multiset(queries.city_lists_import(spark, any_data_dir)) == to_multiset(
        expected
    )


def test_exchange_file_rejections(spark, any_data_dir):
    expected = []
    for dataset in ("weather", "rates"):
        for file_id, text in read_file_texts(any_data_dir, dataset, "csv"):
            header, *records = parse_csv_records(text) or [[]]
            invalid_indices = (
                index
                for index, record in enumerate(records)
                if len(record) != len(header)
            )
            expected += [(file_id, index, "field_count") for index in invalid_indices]
    for dataset, file_format, load, expected_type, reason in (
        ("weather", "json", json.loads, dict, "not_an_object"),
        ("cities", "json", json.loads, str, "not_a_string"),
        ("cities", "yaml", yaml.safe_load, str, "not_a_string"),
    ):
        for file_id, text in read_file_texts(any_data_dir, dataset, file_format):
            if isinstance(items := or_none(load, text), list):
                invalid_indices = (
                    index
                    for index, item in enumerate(items)
                    if not isinstance(item, expected_type)
                )
                expected += [(file_id, index, reason) for index in invalid_indices]
            else:
                expected.append((file_id, None, "not_a_list"))
    rejections_df = queries.exchange_file_rejections(spark, any_data_dir).drop(
        "file_name"
    )
    assert to_multiset(rejections_df) == to_multiset(expected)


def test_split_records_matches_python_csv_on_random_input(spark):
    fragments = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", " ", "\\", "é"]
    texts = [
        "h\n" + "".join(Random(seed).choices(fragments, k=seed % 25))
        for seed in range(3000)
    ]
    expected = [
        (file_id, index, record)
        for file_id, text in enumerate(texts)
        for index, record in enumerate(parse_csv_records(text)[1:])
    ]
    rows = csv_files.split_records(create_exchange_files_df(spark, texts)).collect()
    assert sorted((row.file_id, row.item_index, row.fields) for row in rows) == expected


def test_reads_long_fields_and_flags_unterminated_field_as_suspect(spark, tmp_path):
    long_field = 'a"",\n' * 200_000
    records_df = csv_files.split_records(
        create_exchange_files_df(spark, [f'x,y\n1,"{long_field}"\n2,"{long_field}'])
    )
    imported = store_import(records_df, str(tmp_path / "table"))
    unescaped = long_field.replace('""', '"')
    assert sorted(row.fields for row in imported.rows.collect()) == [
        ["1", unescaped],
        ["2", unescaped],
    ]
    assert imported.suspect.collect() == [(0, "0", 1)] and imported.rejected.isEmpty()


def test_rates_import_handles_thousands_of_distinct_headers(spark):
    texts = [
        f"extra_{n},currency,date,rate_to_USD\nx,RUB,2024-10-06,{n}"
        for n in range(2000)
    ]
    rates_df = imports.rates_csv(create_exchange_files_df(spark, texts)).select(
        "rate_date", "currency", "rate_usd"
    )
    assert to_multiset(rates_df) == to_multiset(
        [(date(2024, 10, 6), "RUB", n) for n in range(2000)]
    )


def test_infers_schema_across_files(spark):
    texts = [
        "\ufeffn,x,day,at,yes,code,blank\n1,2,2024-01-01,2024-01-01 10:00,true,7,\nshort",
        "x,n,code\n2.5,,NA",
    ]
    parsed_df = csv_files.parse_columns_by_header(
        csv_files.split_records(create_exchange_files_df(spark, texts))
    )
    assert dict(parsed_df.dtypes[5:]) == {
        "n": "bigint",
        "x": "double",
        "day": "date",
        "at": "timestamp_ntz",
        "yes": "boolean",
        "code": "string",
        "blank": "string",
    }


@pytest.mark.parametrize(
    ("parser", "dataset", "file_format"),
    [
        (imports.weather_csv, "weather", "csv"),
        (imports.weather_json, "weather", "json"),
        (imports.rates_csv, "rates", "csv"),
        (imports.city_lists, "cities", "yaml"),
    ],
)
def test_folder_import_matches_table_import(
    spark, tmp_path, odd_dir, parser, dataset, file_format
):
    texts = [text for _, text in read_file_texts(odd_dir, dataset, file_format)]
    (tmp_path / "inbox").mkdir()
    for index, text in enumerate(texts):
        (tmp_path / "inbox" / f"{index}.{file_format}").write_bytes(text.encode())
    imported = store_import(
        parser(read_folder(spark, f"{tmp_path}/inbox")), f"{tmp_path}/table"
    )
    expected_df = parser(create_exchange_files_df(spark, texts, file_format)).drop(
        "file_id", "file_name"
    )
    accepted_df = expected_df.where("rejection IS NULL").drop("rejection", "suspect")
    assert to_multiset(imported.rows.drop("file_id")) == to_multiset(accepted_df)
    assert imported.rejected.count() == expected_df.count() - accepted_df.count() > 0
    assert imported.rejected.first().file_name.endswith(f".{file_format}")


def test_every_file_in_folder_is_imported_or_rejected(spark, tmp_path):
    texts = {
        "a b.yml": "- Ash",
        "empty.json": "",
        "_old.yaml": "- Elm",
        "list.txt": "- Oak",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    rows = imports.city_lists(read_folder(spark, str(tmp_path))).collect()
    assert [row.city_name for row in rows if not row.rejection] == ["Ash"]
    assert {row.file_name: row.rejection for row in rows if row.rejection} == {
        "empty.json": "not_a_list",
        "_old.yaml": "hidden_name",
        "list.txt": "wrong_format",
    }
    explicit_format_rows = imports.city_lists(
        read_folder(spark, str(tmp_path), "yaml")
    ).collect()
    assert {row.city_name for row in explicit_format_rows} == {"Ash", "Oak", None}


def test_exported_yaml_list_can_be_reimported(spark, tmp_path):
    yaml_files.write_yaml(
        create_df(spark, [("No",), ("Ash",)], "name string"), str(tmp_path)
    )
    cities_df = imports.city_lists(read_folder(spark, str(tmp_path)))
    assert to_multiset(cities_df.select("rejection", "city_name")) == to_multiset(
        [(None, "No"), (None, "Ash")]
    )


def test_malicious_yaml_does_not_execute_code_or_abort_import(spark, tmp_path):
    alias_bomb = "".join(f"- &a{n + 1} [*a{n}, *a{n}]\n" for n in range(60))
    texts = [
        f"- !!python/object/apply:os.mkdir ['{tmp_path}/ran']\n- Ash\n",
        f"- &a0 Elm\n{alias_bomb}- &loop [*loop]\n- *a0\n",
        "[" * 200_000,
        "- " * 200_000,
        "- One\n---\n- Two\n",
        '- "\\ud83c"\n',
    ]
    cities_df = imports.city_lists(
        create_exchange_files_df(spark, texts, "yaml")
    ).where("rejection IS NULL")
    assert to_multiset(cities_df.select("city_name")) == to_multiset(
        [("Ash",), ("Elm",), ("Elm",)]
    )
    assert not (tmp_path / "ran").exists()
