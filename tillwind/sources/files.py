"""Shared import and export helpers for CSV, JSON and YAML.

Parsers take a DataFrame of whole files (``file_id``, ``file_name``, ``file_text``) and return one
row per record with RECORD_COLUMNS and the data columns. ``rejection`` holds the rejection reason,
or null for an accepted record. A file-level rejection is a single row with a null ``item_index``.
A parser may also flag accepted records as ``suspect``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    substring_index,
    when,
    xxhash64,
)

from tillwind.sources.folders import COMMIT_MARKER, Folder, is_hidden
from tillwind.sources.workspace import create_small_dataframe

RECORD_COLUMNS = ("file_id", "file_name", "item_index", "rejection")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# The ``file_format`` of files that Spark skips because their names start with "_" or ".".
HIDDEN = "hidden"

# Spark names all text files ``*.txt``, so an export records its format in a marker file's name.
_FORMAT_MARKER = "_format_"
_MARKERS = (COMMIT_MARKER, _FORMAT_MARKER, "_temporary")


class ImportResult(NamedTuple):
    """An import's accepted ``rows``, plus the file and index of rejected and suspect records."""

    rows: DataFrame
    rejected: DataFrame
    suspect: DataFrame


def read_folder(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a folder into a DataFrame with one row per file.

    ``file_format`` defaults to the folder's export format marker, then to each file's extension.
    Empty and HIDDEN files, which Spark skips, are included with a null ``file_text``.
    """
    folder = Folder(spark, path)
    names = folder.names()
    marker = next((name for name in names if name.startswith(_FORMAT_MARKER)), "")
    file_format = file_format or marker.removeprefix(_FORMAT_MARKER)

    raw_df = spark.read.text(path, wholetext=True)
    text_df = raw_df.select(
        _strip_scheme(col("_metadata.file_path")), col("value").alias("file_text")
    )
    hidden_names = [
        name for name in names if is_hidden(name) and not name.startswith(_MARKERS)
    ]
    paths = [*raw_df.inputFiles(), *((folder / name).path for name in hidden_names)]
    paths_df = create_small_dataframe(
        spark, [(file_path,) for file_path in paths], "path string"
    )
    skipped_df = paths_df.select(_strip_scheme(col("path"))).subtract(
        text_df.select("location")
    )

    name = substring_index("location", "/", -1)
    ext = lower(substring_index(name, ".", -1))
    format_col = (
        lit(file_format) if file_format else regexp_replace(ext, "^yml$", "yaml")
    )
    return text_df.unionByName(skipped_df, allowMissingColumns=True).select(
        xxhash64("location").alias("file_id"),
        name.alias("file_name"),
        when(name.rlike("^[_.]"), HIDDEN).otherwise(format_col).alias("file_format"),
        "file_text",
    )


def _strip_scheme(path: Column) -> Column:
    """Strip the URI scheme, which file listings and scans format differently."""
    return regexp_replace(path, r"^\w+:/+", "/").alias("location")


def store_import(df: DataFrame, path: str) -> ImportResult:
    """Write parsed records to a new Parquet table in one pass, partitioned by ``verdict``."""
    is_suspect = col("suspect") if "suspect" in df.columns else lit(False)
    verdict = when(isnotnull("rejection"), "rejected").when(is_suspect, "suspect")
    df = df.withColumn("verdict", verdict.otherwise("accepted")).drop("suspect")
    df.write.partitionBy("verdict").parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return ImportResult(
        stored_df.where("verdict <> 'rejected'").drop(
            "file_name", "rejection", "verdict"
        ),
        stored_df.where("verdict = 'rejected'").select(*RECORD_COLUMNS),
        stored_df.where("verdict = 'suspect'")
        .select(*RECORD_COLUMNS)
        .drop("rejection"),
    )


def export_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` holds anything but a previous export."""
    folder = Folder(df.sparkSession, path)
    if folder.is_file():
        raise FileExistsError(f"{path} is a file, not the folder of an earlier export")
    for name in folder.names():
        if not name.startswith(("part-", *_MARKERS)) or name.endswith(".parquet"):
            raise FileExistsError(f"{path} is not an earlier export: it holds {name}")
    return df.write.mode("overwrite")


def export_lists(
    lines_df: DataFrame, path: str, file_format: str, lines_per_file: int
) -> None:
    """Export text files. Any ``lines_per_file`` consecutive rows must form a JSON or YAML list."""
    export_writer(lines_df, path).option("maxRecordsPerFile", lines_per_file).text(path)
    folder = Folder(lines_df.sparkSession, path)
    # Spark writes a file for the first partition even if it is empty.
    if (first_file := folder.any_data_file()) and not first_file.size():
        first_file.write_text("[]\n")
    (folder / f"{_FORMAT_MARKER}{file_format}").write_text("")
