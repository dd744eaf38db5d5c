"""Lossless round-trip tests for exports, using our readers and external ones. Test strings are synthetic."""

import csv
import json
import math
from datetime import date
from random import Random

import pytest
import yaml

from tests.odd_tables import DST_TRANSITION_TIME, CONDITIONS, NAMES
from tests.support import to_multiset, create_df
from tillwind.plans.exchange import queries
from tillwind.sources import csv_files, json_files, yaml_files
from tillwind.sources.catalog import read_table

FORMATS = {
    "csv": (csv_files.write_csv, csv_files.read_csv),
    "json": (json_files.write_json, json_files.read_json),
    "yaml": (yaml_files.write_yaml, yaml_files.read_yaml),
}

_TEXT_FRAGMENTS = [
    *"\"',\\ \t\r\n#:-[]{}aé🌧\x00\x1b\x7f\x85\xa0\u2028\ufeff\uffff",
    "\r\n",
    '""',
    "\\N",
]
TEXTS = [
    *NAMES,
    *CONDITIONS,
    *_TEXT_FRAGMENTS,
    *("~", "y", "null", "1207", "1e3", "2024-01-01", "x" * 10_000),
    *(
        "".join(Random(seed).choices(_TEXT_FRAGMENTS, k=2 + seed % 5))
        for seed in range(1500)
    ),
]


def list_part_files(directory):
    return sorted(directory.glob("part-*"))


@pytest.mark.parametrize(("write", "read"), FORMATS.values(), ids=FORMATS.keys())
def test_export_overwrites_previous_export_and_round_trips(
    spark, tmp_path, write, read
):
    schema = "first string, at timestamp_ntz, day date, number double, last string"
    timestamp = DST_TRANSITION_TIME.replace(microsecond=123_456)
    numbers = [0.1, -1e21, 5e-324, 1 / 3, None]
    rows = [
        (text, timestamp, date(2024, 2, 29), numbers[len(text) % 5], text)
        for text in TEXTS
    ]
    rows.append((None,) * 5)
    write(create_df(spark, rows[:3], schema), str(tmp_path))
    write(create_df(spark, rows, schema), str(tmp_path))
    assert to_multiset(read(spark, str(tmp_path), schema)) == to_multiset(rows)


@pytest.mark.parametrize("name", ["notes.txt", "part-00000.parquet"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            csv_files.write_csv(spark.range(1), str(path))
    assert (tmp_path / name).read_text() == "keep"


def test_csv_export_uses_standard_dialect(spark, tmp_path):
    csv_files.write_csv(
        create_df(spark, list(enumerate(TEXTS)), "n int, text string"), str(tmp_path)
    )
    records = []
    for part in list_part_files(tmp_path):
        with part.open(newline="", encoding="utf-8") as file:
            header, *part_records = csv.reader(file, strict=True)
        assert header == ["n", "text"]
        records += [(int(number), text) for number, text in part_records]
    assert sorted(records) == list(enumerate(TEXTS))


def test_each_json_file_is_strict_array_of_bounded_size(spark, tmp_path):
    df = spark.range(25_000, numPartitions=1).selectExpr(
        "id", "double('NaN') AS number"
    )
    json_files.write_json(df, str(tmp_path), bytes_per_file=1000)
    arrays = [
        json.loads(part.read_text(), parse_constant=pytest.fail)
        for part in list_part_files(tmp_path)
    ]
    assert len(arrays) > 1
    assert sum(arrays, []) == [{"id": index, "number": None} for index in range(25_000)]


@pytest.mark.parametrize("count", [0, 1, 2])
@pytest.mark.parametrize(
    ("name", "load"), [("json", json.loads), ("yaml", yaml.safe_load)]
)
def test_empty_or_small_export_files_parse_as_lists(spark, tmp_path, name, load, count):
    write, read = FORMATS[name]
    write(
        spark.range(count, numPartitions=8).selectExpr("id", "1 AS one"), str(tmp_path)
    )
    parsed_parts = [load(part.read_text()) for part in list_part_files(tmp_path)]
    assert parsed_parts and sum(parsed_parts, []) == [
        {"id": index, "one": 1} for index in range(count)
    ]
    assert read(spark, str(tmp_path), "id bigint, one int").count() == count


def test_yaml_export_preserves_types_when_read_by_pyyaml(spark, tmp_path):
    def write_and_load(rows, schema):
        yaml_files.write_yaml(create_df(spark, rows, schema), str(tmp_path))
        return [
            item
            for part in list_part_files(tmp_path)
            for item in yaml.safe_load(part.read_bytes())
        ]

    assert sorted(write_and_load([(text,) for text in TEXTS], "name string")) == sorted(
        TEXTS
    )
    record = {
        "no": 1,
        "big": 1e21,
        "low": -math.inf,
        "day": date(2024, 1, 1),
        "none": None,
    }
    schema = "no bigint, big double, low double, day date, none string"
    assert write_and_load([tuple(record.values())], schema) == [record]


def test_sorted_export_splits_skewed_key_across_files(spark, tmp_path, many_partitions):
    skewed_value_expr = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 5 END AS value"
    df = spark.range(6000, numPartitions=24).selectExpr(
        skewed_value_expr, "'same' AS other"
    )
    csv_files.write_sorted_csv(df, str(tmp_path), ["value"])
    lines_per_file = [
        part.read_text().splitlines()[1:] for part in list_part_files(tmp_path)
    ]
    written_values = [
        float(line.split(",")[0] or "inf") for lines in lines_per_file for line in lines
    ]
    assert len(written_values) == 6000 and written_values == sorted(written_values)
    assert max(map(len, lines_per_file)) < 1500


def test_rejects_unknown_sort_column_before_writing(spark, tmp_path, odd_dir):
    with pytest.raises(ValueError, match="cannot sort by"):
        queries.orders_sorted_export(spark, odd_dir, "price", str(tmp_path / "export"))
    assert not (tmp_path / "export").exists()


def test_sort_position_follows_export_file_order(spark, any_data_dir, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 3000)
    rows = (
        queries.orders_sorted_export(spark, any_data_dir)
        .orderBy("sort_position")
        .collect()
    )
    costs = [math.inf if row.costs is None else row.costs for row in rows]
    assert [row.sort_position for row in rows] == list(range(1, len(rows) + 1))
    assert costs == sorted(costs)
    assert to_multiset([row[1:] for row in rows]) == to_multiset(
        read_table(spark, any_data_dir, "f_orders")
    )
