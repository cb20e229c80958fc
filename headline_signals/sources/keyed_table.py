"""Parquet tables with upserts and deletes by key, whose cost scales with the change set rather than the table."""

from collections.abc import Sequence
from copy import copy
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from headline_signals.sources.lookups import semi_join
from headline_signals.sources.outputs import VersionedOutput
from headline_signals.sources.tables import create_dataframe

MAX_PARTS = 8

_VERSION = "_version"
_DELETED = "_deleted"


class KeyedTable:
    """A merge-on-read table that stores each merge as an output version containing only the changed rows.

    Merges are atomic, and their cost depends on the number of changes, not on the table size. Reads apply the
    later parts (deltas) to the first (the base). Once there are ``max_parts`` parts, the deltas are compacted
    into one. They are compacted into the base only when they total at least half its size.
    """

    def __init__(
        self,
        output: VersionedOutput,
        schema: str,
        key: Sequence[str],
        max_parts: int = MAX_PARTS,
    ):
        self.output = output
        self.schema = schema
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self._max_parts = max_parts
        self._written: set[int] = set()
        self._folded: set[int] = set()
        self._fixed_parts: list[int] | None = None

    def progress(self) -> dict[str, Any] | None:
        """Return the input progress recorded by the last merge, or None before the first merge."""
        version = self.output.latest()
        return version.note["progress"] if version else None

    def is_new(self) -> bool:
        """Return whether the table has no committed merges."""
        return not self._parts()

    def before_last_merge(self) -> "KeyedTable":
        """Return a snapshot of the table before the last merge. Use only for reading rows."""
        snapshot = copy(self)
        snapshot._fixed_parts = self._parts()[:-1]
        return snapshot

    def read(self, filter_keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``filter_keys``, which must contain only key columns."""
        parts = self._parts()
        if not parts:
            return create_dataframe(self.output.spark, [], self.schema)
        df = self._scan(parts)
        if filter_keys is not None:
            df = self._restrict(df, filter_keys)
        if len(parts) > 1:
            df = self._resolve(df, parts[0])
        return df.filter(~col(_DELETED)).select(*self.columns)

    def merge(
        self, upserts: DataFrame, deletes: DataFrame | None = None, **progress: Any
    ) -> DataFrame:
        """Apply ``upserts`` and delete the keys in ``deletes``. Keys must be unique across both inputs.

        ``progress`` is committed atomically with the rows. Returns the upserts read back from storage, so that
        callers can reuse them without recomputation.
        """
        if len(self._parts()) >= self._max_parts:
            self._fold()
        changes = upserts.select(*self.columns, lit(False).alias(_DELETED))
        if deletes is not None:
            tombstones = deletes.select(*self.key, lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        version_number = self._write(changes, self._parts(), progress)
        return self._scan([version_number]).filter(~col(_DELETED)).select(*self.columns)

    def _parts(self) -> list[int]:
        if self._fixed_parts is not None:
            return self._fixed_parts
        version = self.output.latest()
        return version.note["parts"] if version else []

    def _scan(self, parts: Sequence[int]) -> DataFrame:
        reader = self.output.spark.read.schema(
            f"{self.schema}, {_DELETED} boolean, {_VERSION} int"
        )
        return reader.parquet(*map(self.output.folder, parts))

    def _restrict(self, df: DataFrame, filter_keys: DataFrame) -> DataFrame:
        leading_key = self.key[0]
        if leading_key in filter_keys.columns:
            # Files are sorted by key. If the key starts with a time column, this bound lets the scan skip older data.
            df = df.filter(
                col(leading_key) >= filter_keys.agg(F.min(leading_key)).scalar()
            )
        return semi_join(df, filter_keys, self.key)

    def _resolve(self, df: DataFrame, base_part: int) -> DataFrame:
        """Return the latest row per key. The base is not shuffled as long as Spark can broadcast the delta keys."""
        changes = self._one_per_key(df.filter(col(_VERSION) > base_part))
        return (
            df.filter(col(_VERSION) == base_part)
            .join(changes, self.key, "left_anti")
            .unionByName(changes)
        )

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        values = struct(*(column for column in df.columns if column not in self.key))
        return (
            df.groupBy(*self.key)
            .agg(max_by(values, _VERSION).alias("row"))
            .select(*self.key, "row.*")
        )

    def _write(
        self, df: DataFrame, previous_parts: list[int], progress: dict[str, Any]
    ) -> int:
        version_number = self.output.next_number()
        versioned_df = df.withColumn(_VERSION, lit(version_number))
        versioned_df.sortWithinPartitions(*self.key).write.parquet(
            self.output.folder(version_number)
        )
        self.output.finish(
            version_number, parts=[*previous_parts, version_number], progress=progress
        )
        self._written.add(version_number)
        return version_number

    def _fold(self) -> None:
        base_part, *delta_parts = parts = self._parts()
        base_size, *delta_sizes = (
            self.output.files.size(self.output.folder(part)) for part in parts
        )
        if 2 * sum(delta_sizes) >= base_size:
            self._write(
                self.read().withColumn(_DELETED, lit(False)), [], self.progress()
            )
        else:
            self._write(
                self._one_per_key(self._scan(delta_parts)), [base_part], self.progress()
            )
        # Retain compacted parts until the next compaction for in-flight readers. Never delete parts from other runs.
        for version_number in self._folded:
            self.output.files.remove(self.output.folder(version_number))
        self._folded = self._written - set(self._parts())
        self._written -= self._folded


class AggregatingTable(KeyedTable):
    """A keyed table that aggregates rows with the same key instead of overwriting them.

    Adding rows does not require reading existing ones. The aggregates must be insensitive to row order and
    duplicates, like ``min`` and ``max``, which makes adding a batch idempotent.
    """

    def __init__(
        self,
        output: VersionedOutput,
        schema: str,
        key: Sequence[str],
        aggregates: dict[str, Column],
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(output, schema, key, max_parts)
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]

    def add(self, df: DataFrame) -> DataFrame:
        """Add a batch, which may contain duplicate keys, and return the aggregates for that batch only."""
        return self.merge(self._one_per_key(df))

    def add_to_groups(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Add a batch and return all current rows in the affected groups."""
        added = self.add(df)
        return (
            added if len(self._parts()) == 1 else self.read(added.select(*group_cols))
        )

    def _resolve(self, df: DataFrame, base_part: int) -> DataFrame:
        return self._one_per_key(df)

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self.key)
            .agg(*self._aggregates)
            .withColumn(_DELETED, lit(False))
        )
