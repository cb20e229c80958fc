"""Versioned job outputs with atomic commits.

Every write goes to a new version directory (``<output>/v000001``, ``v000002`` and so on) and is committed by
creating its marker file. Readers use the latest committed version. A new run therefore supersedes the
previous output, an interrupted run leaves the last committed version in place, and a mistyped output
path never overwrites data. Each output supports only one writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headline_signals.concurrency import run_concurrently
from headline_signals.sources.files import FileSystemClient
from headline_signals.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_finished.json"
_VERSION_PATTERN = re.compile(r"v([0-9]{6,})")


def _json_round_trip(value: Any) -> Any:
    """Round-trip a value through JSON so that it can be compared with one read from a commit marker."""
    return json.loads(json.dumps(value, default=str))


@dataclass(frozen=True)
class OutputVersion:
    """A committed version, with the metadata from its commit marker in ``note``.

    Version numbers restart when an output is deleted, so downstream steps identify a version by its ``uid``.
    """

    number: int
    path: str
    uid: str
    note: dict[str, Any]


class VersionedOutput:
    """A versioned table, CSV export, model or report."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.files = FileSystemClient(spark, path)

    def folder(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def _started(self) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, self.files.names_in(self.path))
        return [int(match[1]) for match in matches if match]

    def next_number(self) -> int:
        """Return the next version number after all existing versions, committed or not."""
        return max(self._started(), default=0) + 1

    def version(self, number: int) -> OutputVersion | None:
        """Return the version with the given number, or None if it is not committed."""
        marker_path = f"{self.folder(number)}/{COMMIT_MARKER}"
        if not self.files.exists(marker_path):
            return None
        return OutputVersion(
            number, self.folder(number), **json.loads(self.files.read(marker_path))
        )

    def latest(self) -> OutputVersion | None:
        """Return the latest committed version, if any. Partial writes have no commit marker and are skipped."""
        return next(
            filter(None, map(self.version, sorted(self._started(), reverse=True))), None
        )

    def current(self) -> OutputVersion:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.path} has no finished version")
        return version

    def finish(self, number: int, **note: Any) -> OutputVersion:
        """Commit a fully written version by creating its marker file."""
        marker = {"uid": uuid.uuid4().hex, "note": _json_round_trip(note)}
        self.files.create(
            f"{self.folder(number)}/{COMMIT_MARKER}",
            json.dumps(marker, indent=1).encode(),
        )
        return OutputVersion(number, self.folder(number), **marker)

    def publish(self, write_fn: Callable[[str], None], **note: Any) -> OutputVersion:
        """Call ``write_fn`` with the path of a new version directory, then commit that version."""
        number = self.next_number()
        write_fn(self.folder(number))
        return self.finish(number, **note)

    def made_from(self, inputs: Any) -> OutputVersion | None:
        """Return the current version if it was published with these ``inputs``, so that a restart can reuse it."""
        version = self.latest()
        return (
            version
            if version and version.note.get("inputs") == _json_round_trip(inputs)
            else None
        )

    def save(self, df: DataFrame, **note: Any) -> OutputVersion:
        """Publish a Parquet table."""
        return self.publish(df.write.parquet, schema=df.schema.jsonValue(), **note)

    def read(self, version: OutputVersion | None = None) -> DataFrame:
        """Read a saved table, defaulting to its current version."""
        version = version or self.current()
        return self.spark.read.schema(
            StructType.fromJson(version.note["schema"])
        ).parquet(version.path)

    def current_path(self) -> str:
        """Return the current version's path. An unversioned path, such as an external file, is returned unchanged."""
        return self.current().path if self._started() else self.path


def count_by(df: DataFrame, category_col: str) -> dict[str, int]:
    """Collect row counts by a low-cardinality column, for reporting."""
    return dict(sorted(df.groupBy(category_col).count().collect()))


class JobFolder:
    """A job's output directory. Defaults to a new scratch directory on shared storage."""

    def __init__(self, spark: SparkSession, out_dir: str | None, job_name: str):
        self.spark = spark
        self.job = job_name
        self.path = out_dir or new_scratch_path(spark, job_name)

    def output(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.path}/{name}")

    def within(self, name: str) -> "JobFolder":
        """Return a nested ``JobFolder`` for one part of the job."""
        return JobFolder(self.spark, f"{self.path}/{name}", f"{self.job}/{name}")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Save a new version of the table ``name`` and read it back."""
        output = self.output(name)
        return output.read(output.save(df))

    def save_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Save several independent tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.save, name, df) for name, df in tables.items()]
        )

    def report(self, topic: str, **metrics: Any) -> None:
        """Log a step's metrics and save them under ``reports/<topic>``."""
        output = self.output(f"reports/{topic}")
        version = output.finish(output.next_number(), **metrics)
        logger.info(
            "%s, %s: %s", self.job, topic, json.dumps(version.note, ensure_ascii=False)
        )

    def reported(self, topic: str) -> dict[str, Any] | None:
        """Return the latest metrics reported for a topic, or None if there is no report."""
        version = self.output(f"reports/{topic}").latest()
        return version.note if version else None
