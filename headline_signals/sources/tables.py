"""Read input tables from ``<data_dir>/<name>.parquet``, either a single Parquet file or a directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headline_signals.sources.files import FileSystemClient, list_data_files
from headline_signals.sources.schemas import INPUT_TABLES, require_columns

BATCH_BYTES_PER_CORE = 2**28


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def compute_fingerprint(spark: SparkSession, path: str) -> dict[str, str | int]:
    """Fingerprint an input so that a restarted job can detect whether it changed since an output was built.

    Covers each file's name, size and modification time. Directory timestamps are excluded: object stores have none.
    """
    fs = FileSystemClient(spark, path)
    if fs.is_file(path):
        return {"path": path, "bytes": fs.size(path), "modified": fs.modified(path)}
    n_files, digest = (
        list_data_files(spark, path).agg(count("*"), bit_xor(xxhash64("*"))).first()
    )
    return {"path": path, "files": n_files, "digest": digest}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, failing fast if a column is missing from the files."""
    path = table_path(data_dir, name)
    schema = INPUT_TABLES[name]
    require_columns(spark.read.parquet(path), schema, name)
    return spark.read.schema(schema).parquet(path)


def read_table_balanced(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, distributing them across all cores.

    A table with at most one partition per core may have all its rows in one row group, and is cheap to repartition.
    Larger tables keep their input partitioning.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() <= n_cores else df


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    Micro-batches are limited to ``files_per_batch`` files, or by default to a byte size scaled to the core count.
    """
    path = table_path(data_dir, name)
    if FileSystemClient(spark, path).is_file(path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}.parquet}}"
    if files_per_batch is None:
        rate_limit = {
            "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }
    else:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    return (
        spark.readStream.schema(INPUT_TABLES[name]).options(**rate_limit).parquet(path)
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids running a Python worker on every evaluation."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
