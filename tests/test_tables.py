"""Test target tables and the shared work folder, including recovery from interrupted writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import to_multiset, create_df
from tillwind.sources.tables import AppendTable, PartitionedTable
from tillwind.sources.workspace import create_work_folder

COUNTS_SCHEMA = "total bigint, part int"


def add_up(existing_df, updates_df):
    return (
        existing_df.unionByName(updates_df)
        .groupBy("part")
        .sum("total")
        .toDF("part", "total")
    )


@pytest.fixture
def counts(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "counts"), COUNTS_SCHEMA, "part")
    table.replace(create_df(spark, [(10, 1), (20, 2), (30, None)], COUNTS_SCHEMA))
    return table


def test_missing_tables_read_as_empty(spark, tmp_path):
    path = str(tmp_path / "absent")
    for table in (
        AppendTable(spark, path, COUNTS_SCHEMA),
        PartitionedTable(spark, path, COUNTS_SCHEMA, "part"),
    ):
        assert table.read().dtypes == [("total", "bigint"), ("part", "int")]
        assert table.read().count() == 0


def test_uncommitted_load_is_ignored_and_repeated_load_overwrites(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
    for load_id, total in [("a", 1), ("b", 2), ("b", 3), ("c", 4)]:
        table.append(create_df(spark, [(total, 0)], COUNTS_SCHEMA), load_id)
    (tmp_path / "load=c" / "_SUCCESS").unlink()
    assert to_multiset(table.read()) == to_multiset([(1, 0), (3, 0)])


def test_ids_increment_without_rereading_old_loads(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    single_row_df = spark.sql("SELECT 1 AS position")
    table.append(create_df(spark, [(-9,), (-5,)], "id bigint"), "old")
    assert table.append_with_ids(single_row_df).collect() == [(-4,)]
    for file in (tmp_path / "load=old").glob("*.parquet"):
        # Corrupt the file so that any attempt to reread this load fails.
        file.write_bytes(b"unreadable")
    assert table.append_with_ids(single_row_df).collect() == [(-3,)]


def test_highest_id_scans_only_new_and_replaced_loads(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    checked_loads, has_load = [], AppendTable.has_load
    for load_id in "abc":
        table.append(spark.range(3), load_id)
    assert table.highest_id() == 2
    table.append(spark.range(8), "b")
    monkeypatch.setattr(
        AppendTable,
        "has_load",
        lambda self, load_id: checked_loads.append(load_id) or has_load(self, load_id),
    )
    assert (table.highest_id(), checked_loads) == (7, ["b"])
    # Simulate a partially written metadata file.
    (tmp_path / "_highest_ids.json").write_text('{"a": 9')
    assert table.highest_id() == 7


def test_read_raises_on_data_outside_load_partitions(spark, tmp_path):
    create_df(spark, [(1, 1)], COUNTS_SCHEMA).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="no table of loads"):
        AppendTable(spark, str(tmp_path / "plain"), COUNTS_SCHEMA).read()


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, counts):
    unaffected_files = set(Path(counts.path, "part=2").iterdir())
    for _ in range(2):
        counts.merge(
            create_df(spark, [(1, 1), (3, None), (4, 4)], COUNTS_SCHEMA),
            add_up,
            "first",
        )
    assert to_multiset(counts.read()) == to_multiset(
        [(11, 1), (20, 2), (33, None), (4, 4)]
    )
    assert set(Path(counts.path, "part=2").iterdir()) == unaffected_files
    assert to_multiset(spark.read.parquet(counts.path)) == to_multiset(counts.read())


@pytest.mark.parametrize(("next_label", "total"), [("first", 11), ("second", 12)])
def test_merge_recovers_from_interrupted_overwrite_without_data_loss(
    spark, counts, monkeypatch, next_label, total
):
    def delete_partition_and_interrupt(*_):
        shutil.rmtree(Path(counts.path, "part=1"))
        raise KeyboardInterrupt

    updates_df = create_df(spark, [(1, 1)], COUNTS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "replace", delete_partition_and_interrupt)
        counts.merge(updates_df, add_up, "first")
    counts.merge(updates_df, add_up, next_label)
    assert to_multiset(counts.read()) == to_multiset([(total, 1), (20, 2), (30, None)])


def test_appended_files_are_sorted_for_data_skipping(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), f"{COUNTS_SCHEMA}, load string", "part"
    )
    table.append(
        spark.range(500).selectExpr("hash(id) AS total", "id % 2 AS part"), "a", "total"
    )
    totals_by_file = [
        pq.ParquetFile(file).read()["total"].to_pylist()
        for file in tmp_path.rglob("part-*")
    ]
    assert sum(map(len, totals_by_file)) == 500
    assert all(totals == sorted(totals) for totals in totals_by_file)


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_work_folder(spark)
    second = create_work_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert second.startswith(checkpoint_dir)


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_work_folder(SimpleNamespace(sparkContext=context, conf={}))
