"""Shared setup for streaming jobs: sources, output tables, checkpointing and triggers."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from headline_signals.sources.keyed_table import AggregatingTable, KeyedTable
from headline_signals.sources.outputs import JobFolder
from headline_signals.sources.scratch import cached
from headline_signals.sources.tables import read_stream

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured."""
    configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if configured_provider is None:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


class StreamJob:
    """A single run of a streaming job.

    Without ``interval``, it processes all available data and stops. With an interval such as "1 minute", it polls
    for new files until stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        out_dir: str | None,
        files_per_batch: int | None,
        interval: str | None,
    ):
        self.folder = JobFolder(spark, out_dir, name)
        self._data_dir = data_dir
        self._files_per_batch = files_per_batch
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def source(self, table_name: str) -> DataFrame:
        return read_stream(
            self.folder.spark, self._data_dir, table_name, self._files_per_batch
        )

    def table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.folder.output(name), schema, key)

    def aggregate(
        self, name: str, schema: str, key: Sequence[str], **aggregates: Column
    ) -> AggregatingTable:
        return AggregatingTable(self.folder.output(name), schema, key, aggregates)

    def run(self, writer: DataStreamWriter) -> None:
        """Start a query from the job's checkpoint and block until it terminates."""
        writer = writer.option(
            "checkpointLocation", f"{self.folder.path}/checkpoint"
        ).trigger(**self._trigger)
        with _use_rocksdb_state_store(self.folder.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self,
        stream: DataFrame,
        func: Callable[[DataFrame], object],
        cache: bool = False,
    ) -> None:
        """Run the job, calling ``func`` on each micro-batch. For aggregations, it receives only the updated rows.

        Spark replays the same batch after a failure, so ``func`` must be idempotent. Set ``cache`` if ``func``
        reads the batch more than once.
        """

        def process_batch(batch: DataFrame, _: int) -> None:
            with cached(batch) if cache else nullcontext():
                func(batch)

        self.run(stream.writeStream.outputMode("update").foreachBatch(process_batch))
