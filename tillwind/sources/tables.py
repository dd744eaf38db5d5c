"""Parquet target tables with idempotent writes that are safe to retry after a failure.

Both table types are plain Parquet folders that any reader can open, and all overwrites go through
Spark's own writer. Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillwind.sources.catalog import SCHEMAS, read_table
from tillwind.sources.folders import Folder, is_hidden
from tillwind.sources.workspace import checkpointed

COPIED_LOAD = "copied"

_MAX_IDS_FILE = "_highest_ids.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _writer_with_commit_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that forces static overwrite and a commit marker, regardless of config."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


@dataclass(frozen=True)
class _Table:
    spark: SparkSession
    path: str
    schema: str

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        """The column names in the table schema."""
        return self._fields.names

    def create_if_absent(self) -> None:
        """Create an empty table if it does not exist."""
        self._folder.create()

    def is_empty(self) -> bool:
        """Return True if nothing has been written to the table yet."""
        return all(map(is_hidden, self._folder.names()))

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in self._fields)
        )

    def _empty(self) -> DataFrame:
        null_exprs = (f"NULL AS `{name}`" for name in self.columns)
        return self._conform(self.spark.range(0).selectExpr(*null_exprs)).limit(0)

    def _scan(self, folders: list[Folder], **options: str) -> DataFrame:
        if not folders:
            return self._empty()
        reader = self.spark.read.schema(self._fields).options(**options)
        return reader.parquet(*(folder.path for folder in folders)).select(
            *self.columns
        )


@dataclass(frozen=True)
class AppendTable(_Table):
    """A table built by appending named loads, each in its own ``load=<name>`` folder.

    Loads are atomic: each becomes visible only once Spark commits it. Reusing a name overwrites
    that load, so a restarted job can retry its last step without creating duplicates.
    """

    id_column: str = "id"

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, name: str, folder: str
    ) -> "AppendTable":
        """Copy table ``name`` from ``data_dir`` into ``folder``, unless it was already copied."""
        table = cls(spark, f"{folder}/{name}", SCHEMAS[name])
        if COPIED_LOAD not in table.loads():
            table.append(read_table(spark, data_dir, name), COPIED_LOAD)
        return table

    def loads(self) -> list[str]:
        """Return the names of the committed loads."""
        committed = set(self._folder.committed_names())
        return [load for load in self._attempts() if f"load={load}" in committed]

    def has_load(self, load: str) -> bool:
        """Return whether the named load is committed."""
        return self._load_folder(load).is_committed()

    def last_load(self) -> str | None:
        """Return the last committed load in name order, without checking earlier loads."""
        return next(filter(self.has_load, reversed(self._attempts())), None)

    def next_load(self, prefix: str) -> str:
        """Return the next load name, numbered from 1. All loads must be named ``<prefix>-<n>``."""
        sequence_number = int((self.last_load() or "0").removeprefix(f"{prefix}-")) + 1
        return f"{prefix}-{sequence_number:08d}"

    def _attempts(self) -> list[str]:
        names = [name for name in self._folder.names() if not is_hidden(name)]
        if unexpected_names := [name for name in names if not name.startswith("load=")]:
            raise ValueError(
                f"{self.path} is no table of loads: it holds {unexpected_names[0]}"
            )
        return [name.removeprefix("load=") for name in names]

    def read(self, without: str | None = None) -> DataFrame:
        """Read all committed loads, excluding the one named ``without``."""
        return self._scan(
            [self._load_folder(load) for load in self.loads() if load != without]
        )

    def read_load(self, load: str) -> DataFrame:
        """Read a single load."""
        return self._scan([self._load_folder(load)])

    def append(self, df: DataFrame, load: str | None = None) -> DataFrame:
        """Write one load, creating the table if needed, and read it back."""
        load = load or uuid.uuid4().hex
        if self._load_folder(load).exists() and load in (max_ids := self._id_notes()):
            del max_ids[load]
            (self._folder / _MAX_IDS_FILE).write_text(json.dumps(max_ids))
        _writer_with_commit_marker(self._conform(df)).parquet(
            self._load_folder(load).path
        )
        return self.read_load(load)

    def append_with_ids(
        self, numbered_df: DataFrame, load: str | None = None
    ) -> DataFrame:
        """Append rows, assigning ids as the maximum stored id plus their 1-based ``position``."""
        id_expr = col("position") + (self.highest_id(without=load) or 0)
        return self.append(numbered_df.withColumn(self.id_column, id_expr), load)

    def highest_id(self, without: str | None = None) -> int | None:
        """Return the maximum stored id, scanning only loads not cached by an earlier call."""
        max_ids = self._id_notes()
        loads = [load for load in self._attempts() if load != without]
        if uncached := [
            load for load in loads if load not in max_ids and self.has_load(load)
        ]:
            df = self._scan([self._load_folder(load) for load in uncached])
            max_ids |= dict.fromkeys(uncached, df.agg(F.max(self.id_column)).first()[0])
            (self._folder / _MAX_IDS_FILE).write_text(json.dumps(max_ids))
        return max(
            (max_ids[load] for load in loads if max_ids.get(load) is not None),
            default=None,
        )

    def _id_notes(self) -> dict[str, int | None]:
        """Read each load's cached id high-water mark. A partially written cache counts as empty."""
        cache_file = self._folder / _MAX_IDS_FILE
        try:
            return json.loads(cache_file.read_text()) if cache_file.exists() else {}
        except (ValueError, Py4JJavaError):
            return {}

    def _load_folder(self, load: str) -> Folder:
        return self._folder / f"load={load}"


@dataclass(frozen=True)
class PartitionedTable(_Table):
    """A table partitioned by a date or numeric column and updated at the partition level.

    The column must have low cardinality, such as days or months, because its values are collected
    to the driver.
    """

    partition: str

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        if partitions is not None:
            return self._scan(self._stored(partitions), basePath=self.path)
        return self._scan([self._folder] if self._folder.exists() else [])

    def replace(
        self, df: DataFrame, partitions: Sequence = (), clustered: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``.

        Existing rows stay readable until all new rows are computed. Unless ``df`` is already
        ``clustered`` by the partition column, it is rebalanced to avoid small files, with large
        partitions split across several tasks.
        """
        self.create_if_absent()
        old_files = [
            (folder, folder.any_data_file()) for folder in self._stored(partitions)
        ]
        df = self._conform(df)
        if len(partitions) != 1 and not clustered:
            df = df.hint("rebalance", self.partition)
        self._overwrite(df, self.partition)
        # Dynamic partition overwrite skips partitions with no new rows. File names are unique to
        # each write, so the skipped partitions are those that still contain an old file.
        for folder, old_file in old_files:
            if old_file and old_file.exists():
                self._empty().drop(self.partition).write.mode("overwrite").parquet(
                    folder.path
                )

    def append(self, df: DataFrame, load: str, sort_by: str) -> None:
        """Append rows to their partitions as sorted files under ``load=<name>``.

        Rerunning a load overwrites it. A table written this way must declare a ``load`` column
        and must not be used with ``replace`` or ``merge``.
        """
        df = self._conform(df.withColumn("load", lit(load)))
        partition_cols = (self.partition, "load")
        self._overwrite(
            df.sortWithinPartitions(*partition_cols, sort_by), *partition_cols
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        merge_id: str | None = None,
    ) -> None:
        """Rewrite the affected partitions as ``merge_fn(existing_df, changes_df)``.

        The result is staged inside the table before any overwrite, so a failure mid-write loses
        no data: the next merge publishes the staged result first. Retrying the latest merge with
        the same ``merge_id`` is idempotent.
        """
        # Always materialize first: a stateful stream saves its state only when its batch is read.
        changes_df = checkpointed(changes_df)
        staging = self._folder / "_staged"
        self._publish(staging)
        merge_id = merge_id or uuid.uuid4().hex
        if staging.is_committed() and (staging / f"merge={merge_id}").exists():
            return
        partitions = [
            row[0] for row in changes_df.select(self.partition).distinct().collect()
        ]
        if not partitions:
            return
        merged_df = self._conform(merge_fn(self.read(partitions), changes_df))
        staged_df = merged_df.withColumn("merge", lit(merge_id))
        _writer_with_commit_marker(staged_df).partitionBy("merge").parquet(staging.path)
        self._publish(staging)

    def last_merge(self) -> str | None:
        """Return the latest merge id, available once published and until the next merge starts."""
        names = (self._folder / "_staged").names()
        merge_ids = [
            name.removeprefix("merge=") for name in names if name.startswith("merge=")
        ]
        return merge_ids[0] if merge_ids and "_published" in names else None

    def _overwrite(self, df: DataFrame, *partition_cols: str) -> None:
        writer = df.write.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)

    def _publish(self, staging: Folder) -> None:
        published_marker = staging / "_published"
        if staging.is_committed() and not published_marker.exists():
            folders = [
                staging / name for name in staging.names() if name.startswith("merge=")
            ]
            self.replace(self._scan(folders))
            published_marker.create()

    def _stored(self, partitions: Iterable) -> list[Folder]:
        """Return the existing folders for the given ``partitions``."""
        values = (_NULL_PARTITION if value is None else value for value in partitions)
        requested_names = {f"{self.partition}={value}" for value in values}
        names = self._folder.names() if requested_names else []
        return [self._folder / name for name in names if name in requested_names]
