"""Read corpus tables, and sample, filter and deduplicate documents while avoiding shuffles of their text."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    desc,
    floor,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from headline_signals.sources.lookups import MAX_BROADCAST_ROWS, broadcast_if_small
from headline_signals.sources.scratch import materialize
from headline_signals.sources.tables import table_path

ARROW_BATCH_BYTES = 2**22

_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLE_BUCKETS_PER_DOUBLING = 64


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Each task holds several off-heap copies of a batch, which add up to hundreds of MB at Spark's default size.
    """
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations``, using small Arrow batches."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the fixed 25% holdout set excluded from all classifier training."""
    return coalesce(crc32(doc_id.cast("string")) % 4 == 2, lit(False))


def bounded_sample(
    df: DataFrame, key: str, weight: Column, budget: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Draw a deterministic sample with a total weight of at most ``budget``, split evenly across strata.

    Rows are selected in key hash order, in buckets that each grow the sample by about one percent. A stratum that fits
    its share of the budget is kept in full, and every stratum keeps its first bucket even if that exceeds its share.
    Rows with a null stratum are excluded.
    """
    key_hash = shiftrightunsigned(xxhash64(key), 11) + 1
    bucketed = df.withColumn(
        "_step", floor(log2(key_hash) * _SAMPLE_BUCKETS_PER_DOUBLING)
    )
    buckets = (
        bucketed.groupBy(*strata, "_step").agg(F.sum(weight).alias("_weight")).dropna()
    )
    window = Window.partitionBy(lit(0), *strata).orderBy("_step")
    buckets = buckets.withColumns(
        {"_so_far": F.sum("_weight").over(window), "_first": F.rank().over(window) == 1}
    )
    n_strata = count_if("_first").over(Window.partitionBy(lit(0)))
    selected = buckets.withColumn("_fits", col("_so_far") * n_strata <= budget).filter(
        "_fits OR _first"
    )
    selected = broadcast_if_small(selected.select(*strata, "_step"))
    return bucketed.join(selected, selected.columns, "left_semi").select(*df.columns)


def is_most_frequent(df: DataFrame, weight: Column, budget: int) -> Column:
    """Build a filter for the highest-``count`` rows with total weight within ``budget``, without sorting ``df``."""
    rarity_bucket = floor(-4 * log2("count"))
    # Safe to collect: there are at most four rows per doubling of the count.
    histogram = sorted(df.groupBy(rarity_bucket).agg(F.sum(weight)).collect())
    running_totals = accumulate(bucket_weight for _, bucket_weight in histogram)
    return rarity_bucket < next(
        (
            bucket
            for (bucket, _), total in zip(histogram, running_totals)
            if total > budget
        ),
        1,
    )


def filter_by_ids(
    docs: DataFrame,
    ids: DataFrame,
    how: str,
    max_broadcast_ids: int = MAX_BROADCAST_ROWS,
    key: str = "doc_id",
) -> DataFrame:
    """Filter ``docs`` with a null-safe semi or anti join on ``key``.

    Up to ``max_broadcast_ids`` ids are broadcast, so the documents are only shuffled above that limit.
    """
    keys = materialize(ids.select(key))
    lookup = broadcast(keys) if keys.count() <= max_broadcast_ids else keys
    return docs.join(lookup, docs[key].eqNullSafe(keys[key]), how)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each ``doc_id``, treating null as one id.

    The duplicate check scans only the ids, so no text is read if there are no duplicates.
    """
    duplicate_ids = (
        docs.groupBy("doc_id").agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )
    if duplicate_ids.count() == 0:
        return docs
    duplicates = filter_by_ids(docs, duplicate_ids, "left_semi").select(
        struct("*").alias("row")
    )
    rank = row_number().over(Window.partitionBy("row.doc_id").orderBy(desc("row.text")))
    deduplicated = (
        duplicates.withColumn("rank", rank).filter("rank = 1").select("row.*")
    )
    return filter_by_ids(docs, duplicate_ids, "left_anti").union(deduplicated)
