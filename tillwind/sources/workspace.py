"""Working data in the shared folder that ``spark.checkpoint.dir`` names.

Whatever a job must not compute twice is written there, never kept on an executor, so losing
executors costs only the tasks that were running.
"""

import tempfile
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwind.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _ensure_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, setting the checkpoint directory if it is unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillwind-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_work_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the Spark application exits."""
    folder = (
        Folder(spark, _ensure_shared_folder(spark)) / f"tillwind-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    return folder.path


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, without using Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that later reads see the same data, partitions and order."""
    _ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def tabled(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table to give the optimizer accurate size statistics.

    A checkpoint inherits the size estimate of its source plan, which multiplies with every join.
    """
    return write_and_read(rows, f"{create_work_folder(rows.sparkSession)}/rows")


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. The path must not exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
