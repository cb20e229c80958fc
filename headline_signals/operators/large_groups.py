"""Window-like operations for skewed groups that are too large for one task.

A regular window sends a whole group to one task, and one ticker, label or story can account for a third of all
rows. These operators split each group into blocks, aggregate the blocks map-side, run the window over the
block aggregates only, and join the result back by block.

Ordered operators take a ``block_expr`` that must be non-decreasing in the sort order, such as the leading digits
of the sort key. Group and block values must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

NUM_SALT_BUCKETS = 256

_BLOCK_COL = "_block"
_OFFSET_COL = "_offset"
_SIZE_COL = "_size"


def exclusive_running_sum(
    value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Sum ``value`` over the preceding rows of a window partition. Use only on partitions of bounded size."""
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_window), lit(0))


def _compute_block_offsets(blocked: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each block's row count and offset, the number of rows in its group's preceding blocks."""
    block_sizes = blocked.groupBy(*group_cols, _BLOCK_COL).agg(
        count("*").alias(_SIZE_COL)
    )
    return block_sizes.withColumn(
        _OFFSET_COL, exclusive_running_sum(col(_SIZE_COL), group_cols, [_BLOCK_COL])
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block_expr: Column,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_cols``."""
    blocked = df.withColumn(_BLOCK_COL, block_expr)
    with_offsets = blocked.join(
        _compute_block_offsets(blocked, group_cols), [*group_cols, _BLOCK_COL]
    )
    block_row_number = row_number().over(
        Window.partitionBy(*group_cols, _BLOCK_COL).orderBy(*order_cols)
    )
    return with_offsets.select(
        *df.columns, (col(_OFFSET_COL) + block_row_number).cast("int").alias(output_col)
    )


def with_previous_row(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block_expr: Column,
) -> DataFrame:
    """Add the previous row's ``order_cols`` as a struct; null for the first row of a group."""
    sort_key = struct(*order_cols)
    blocked = df.withColumn(_BLOCK_COL, block_expr)
    block_ends = blocked.groupBy(*group_cols, _BLOCK_COL).agg(
        F.max(sort_key).alias("_end")
    )
    previous_block_ends = block_ends.withColumn(
        "_end", lag("_end").over(Window.partitionBy(*group_cols).orderBy(_BLOCK_COL))
    )
    previous_in_block = lag(sort_key).over(
        Window.partitionBy(*group_cols, _BLOCK_COL).orderBy(*order_cols)
    )
    return blocked.join(previous_block_ends, [*group_cols, _BLOCK_COL]).select(
        *df.columns, coalesce(previous_in_block, "_end").alias(output_col)
    )


def with_group_aggregate(
    df: DataFrame,
    output_col: str,
    agg_fn: Callable[[Column], Column],
    value: Column,
    group_cols: Sequence[str],
    spread: str,
) -> DataFrame:
    """Add the group's aggregate of ``value`` to each row. ``agg_fn`` must be ``F.sum``, ``F.min`` or ``F.max``.

    Rows are salted by a hash of ``spread``, a column that varies within a group.
    """
    salted = df.withColumn(_BLOCK_COL, salt(spread))
    partial_aggs = salted.groupBy(*group_cols, _BLOCK_COL).agg(
        agg_fn(value).alias(output_col)
    )
    group_aggs = partial_aggs.withColumn(
        output_col, agg_fn(col(output_col)).over(Window.partitionBy(*group_cols))
    )
    return salted.join(group_aggs, [*group_cols, _BLOCK_COL]).select(
        *df.columns, output_col
    )


def salt(column: str) -> Column:
    """Return a salt that distributes a hot key over ``NUM_SALT_BUCKETS`` buckets. Deterministic across retries."""
    return pmod(xxhash64(column), lit(NUM_SALT_BUCKETS))


def compute_exact_median(
    df: DataFrame,
    output_col: str,
    value_col: str,
    group_cols: Sequence[str],
    block_expr: Column,
) -> DataFrame:
    """Compute the exact median of ``value_col`` per group, averaging the two middle values for an even count.

    Spark's ``median`` holds all of a group's values in one task's memory. This uses block counts to locate the
    one or two blocks containing the median, and sorts only their distinct values.
    """
    blocked = df.select(*group_cols, value_col, block_expr.alias(_BLOCK_COL))
    group_size = F.sum(_SIZE_COL).over(Window.partitionBy(*group_cols))
    median_blocks = (
        _compute_block_offsets(blocked, group_cols)
        .withColumns(
            {
                "_lower": shiftright(group_size - 1, 1),
                "_upper": shiftright(group_size, 1),
            }
        )
        .filter(
            (col(_OFFSET_COL) <= col("_upper"))
            & (col("_lower") < col(_OFFSET_COL) + col(_SIZE_COL))
        )
    )
    value_counts = (
        blocked.groupBy(*group_cols, _BLOCK_COL, value_col)
        .count()
        .join(median_blocks, [*group_cols, _BLOCK_COL])
    )
    ranked = value_counts.withColumn(
        "_rank",
        col(_OFFSET_COL)
        + exclusive_running_sum(col("count"), [*group_cols, _BLOCK_COL], [value_col]),
    )
    lower, upper = (
        F.max(when(col("_rank") <= col(index_col), col(value_col)))
        for index_col in ("_lower", "_upper")
    )
    return ranked.groupBy(*group_cols).agg((lower / 2 + upper / 2).alias(output_col))
