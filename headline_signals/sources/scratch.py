"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from headline_signals.sources.files import FileSystemClient


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="headline-signals-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/headline-signals/{prefix}-{uuid.uuid4().hex}"


def _write(rows: DataFrame) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    FileSystemClient(spark, path).remove_at_exit(path)
    return spark.read.schema(rows.schema).parquet(path), path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table that is deleted when the application exits, and read it back.

    This avoids recomputation downstream and survives executor loss. It also enables column pruning and gives
    the planner accurate size statistics for choosing between a broadcast and a shuffle join.
    """
    return _write(rows)[0]


def materialize_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Materialize a table's parts sequentially. With a union, a single task could receive data from every part."""
    paths = [_write(part)[1] for part in parts]
    return parts[0].sparkSession.read.schema(parts[0].schema).parquet(*paths)


class IterationMaterializer:
    """Materializes each loop iteration and deletes the previous result, which must not be read afterwards."""

    def __init__(self):
        self._folder = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_path, (materialized, self._folder) = self._folder, _write(rows)
        if previous_path:
            FileSystemClient(rows.sparkSession, previous_path).remove(previous_path)
        return materialized


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost blocks are recomputed from the stored inputs."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()
