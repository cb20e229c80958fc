"""Join helpers that broadcast the lookup side when it is small enough and fall back to a shuffle otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from headline_signals.sources.scratch import materialize

# Limits for inlining into a query plan and broadcasting from storage. Both assume rows of a few keys and numbers.
MAX_INLINE_ROWS = 100_000
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = MAX_INLINE_ROWS) -> DataFrame:
    """Compute a lookup table once, and mark it for broadcast if it has at most ``max_rows`` rows.

    A larger table is materialized instead. Both sides of a join are then plain shuffles, which is the plan shape
    adaptive query execution (AQE) needs to split skewed partitions on the other side.
    """
    head = lookup.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return materialize(lookup)
    return broadcast(lookup.sparkSession.createDataFrame(head, lookup.schema))


def semi_join(
    df: DataFrame,
    keys: DataFrame,
    partition_cols: Sequence[str],
    max_keys: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left semi join ``df`` with ``keys`` on all columns of ``keys``.

    Too many keys to broadcast require a shuffle join, and a downstream aggregation would inherit its skewed
    partitions. In that case the result is repartitioned by ``partition_cols``, which also allows AQE to apply
    its skew join optimisation.
    """
    distinct_keys = keys.distinct()
    if keys.count() <= max_keys or distinct_keys.count() <= max_keys:
        return df.join(broadcast(distinct_keys), keys.columns, "left_semi").select(
            *df.columns
        )
    return (
        df.join(keys, keys.columns, "left_semi")
        .select(*df.columns)
        .repartition(*partition_cols)
    )


def join_by_frequency(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    freq_col: str,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join with a stored lookup table that has one row per key and each key's frequency in ``freq_col``.

    If the table is too large to broadcast, only its most frequent keys are broadcast. Rows with the remaining
    keys go through a shuffle join, which is then free of hot keys.
    """
    key = list(key)
    if lookup.count() <= max_rows:
        return df.join(broadcast(lookup), key)
    hot_lookup = broadcast(
        materialize(
            lookup.orderBy(desc(freq_col), *key).limit(min(max_rows, MAX_INLINE_ROWS))
        )
    )
    return df.join(hot_lookup, key).unionByName(
        df.join(hot_lookup, key, "left_anti").join(lookup, key)
    )
