"""Labelled samples and their stratified random assignment to splits or folds of exact sizes."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    md5,
    row_number,
    substring,
    when,
)

from headline_signals.defaults import SEED, TEST_RATIO, VAL_RATIO
from headline_signals.functions.labels import CLASSES, LABELS, class_to_label
from headline_signals.sources.tables import create_dataframe

SPLIT_NAMES = ("train", "val", "test")

# Maps per-label sample counts to per-label bucket sizes.
SplitSizesFn = Callable[[list[int]], list[Sequence[int]]]

_BLOCK_DIGITS = 3
_HASH_UPPER_BOUND = "g"


def select_labelled_samples(days: DataFrame) -> DataFrame:
    """Filter to rows with non-empty text and a known class, and add the class index as ``label``."""
    valid_days = days.filter((col("titles") != "") & col("var_class").isin(*CLASSES))
    return valid_days.withColumn("label", class_to_label(col("var_class")))


def apportion(total: int, counts: Sequence[int]) -> list[int]:
    """Allocate ``total`` in proportion to ``counts`` by the largest remainder method. Ties go to the lower index."""
    quotas = [divmod(total * count, sum(counts) or 1) for count in counts]
    n_remaining = total - sum(base for base, _ in quotas)
    round_up_indices = sorted(range(len(counts)), key=lambda i: -quotas[i][1])[
        :n_remaining
    ]
    return [base + (i in round_up_indices) for i, (base, _) in enumerate(quotas)]


def compute_split_sizes(
    counts: Sequence[int], val_ratio: float = VAL_RATIO, test_ratio: float = TEST_RATIO
) -> list[tuple[int, int, int]]:
    """Return the train, validation and test sizes for each label.

    The holdout and test totals are rounded up. Ratios are parsed as exact decimals; with floats, 0.1 + 0.2 of ten
    samples would round up to four.
    """
    val = Fraction(str(val_ratio))
    test = Fraction(str(test_ratio))
    if min(val, test) < 0 or not 0 < val + test < 1:
        raise ValueError(
            "the validation and test ratios must not be negative, and must sum to between 0 and 1"
        )
    n_holdout = math.ceil(sum(counts) * (val + test))
    train_sizes = apportion(sum(counts) - n_holdout, counts)
    holdout_sizes = [
        count - n_train for count, n_train in zip(counts, train_sizes, strict=True)
    ]
    val_sizes = apportion(
        n_holdout - math.ceil(n_holdout * test / (val + test)), holdout_sizes
    )
    return [
        (n_train, n_val, holdout - n_val)
        for n_train, n_val, holdout in zip(
            train_sizes, val_sizes, holdout_sizes, strict=True
        )
    ]


def _locate_rank(rank: int, block_counts: Counter) -> tuple[str, int]:
    """Return the block containing the row at ``rank`` and the row's rank within that block."""
    for block in sorted(block_counts):
        if rank < block_counts[block]:
            return block, rank
        rank -= block_counts[block]
    return _HASH_UPPER_BOUND, 0


def _find_cut_points(hashed: DataFrame, sizes_fn: SplitSizesFn) -> dict[int, list[str]]:
    """Return, per stratum, the hash value at which each bucket after the first begins.

    A histogram of hash prefixes (at most 4,096 blocks per stratum) identifies the block containing each cut point,
    so only those few blocks need to be sorted.
    """
    with_blocks = hashed.withColumn("block", substring("draw", 1, _BLOCK_DIGITS))
    histograms: dict[int, Counter] = defaultdict(Counter)
    for row in with_blocks.groupBy("stratum", "block").count().toArrow().to_pylist():
        histograms[row["stratum"]][row["block"]] = row["count"]

    cuts_by_stratum = {}
    for group in {stratum // len(LABELS) for stratum in histograms}:
        strata = [group * len(LABELS) + label for label in LABELS]
        for stratum, sizes in zip(
            strata,
            sizes_fn([histograms[stratum].total() for stratum in strata]),
            strict=True,
        ):
            cuts_by_stratum[stratum] = [
                (stratum, *_locate_rank(rank, histograms[stratum]))
                for rank in accumulate(sizes[:-1])
            ]

    cuts = {cut for stratum_cuts in cuts_by_stratum.values() for cut in stratum_cuts}
    cut_positions = broadcast(
        create_dataframe(
            hashed.sparkSession, cuts, "stratum bigint, block string, rank bigint"
        )
    )
    rank = row_number().over(Window.partitionBy("stratum", "block").orderBy("draw")) - 1
    ranked = with_blocks.join(
        cut_positions, ["stratum", "block"], "left_semi"
    ).withColumn("rank", rank)
    cut_rows = ranked.join(
        cut_positions, ["stratum", "block", "rank"], "left_semi"
    ).collect()
    cut_hashes = {(row.stratum, row.block, row.rank): row.draw for row in cut_rows}
    return {
        stratum: [
            cut_hashes.get(cut, _HASH_UPPER_BOUND) for cut in cuts_by_stratum[stratum]
        ]
        for stratum in cuts_by_stratum
    }


def _assign_stratified_bucket(
    samples: DataFrame,
    key: Sequence[str],
    seed: int,
    sizes_fn: SplitSizesFn,
    within: str | None,
) -> Column:
    """Return a column expression for each sample's zero-based bucket index.

    Assignment uses a hash of the seed and the sample key, so it is independent of input order and partitioning.
    The hash is compared with a few literal cut points, so the samples themselves are never shuffled or sorted.
    """
    sample_hash = md5(concat_ws("|", lit(seed), *key))
    stratum = (col(within) if within else lit(0)).cast("long") * len(LABELS) + col(
        "label"
    )
    cut_points = _find_cut_points(
        samples.select(stratum.alias("stratum"), sample_hash.alias("draw")), sizes_fn
    )
    bucket_exprs = [
        when(
            stratum == stratum_id,
            sum(((sample_hash >= cut).cast("int") for cut in cuts), lit(0)),
        )
        for stratum_id, cuts in cut_points.items()
    ]
    return coalesce(*bucket_exprs, lit(0))


def with_split(
    samples: DataFrame,
    key: Sequence[str],
    val_ratio: float = VAL_RATIO,
    test_ratio: float = TEST_RATIO,
    seed: int = SEED,
    within: str | None = None,
) -> DataFrame:
    """Add ``split_name``, a random train/val/test assignment with exact split sizes, stratified by class.

    ``key`` must uniquely identify a sample. If ``within`` names a low-cardinality integer column, the samples for
    each of its values are split independently.
    """
    bucket = _assign_stratified_bucket(
        samples,
        key,
        seed,
        lambda counts: compute_split_sizes(counts, val_ratio, test_ratio),
        within,
    )
    return samples.withColumn("split_name", get(lit(list(SPLIT_NAMES)), bucket))


def with_fold(
    samples: DataFrame, key: Sequence[str], n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a random, zero-based ``fold`` index. Within each class, fold sizes differ by at most one."""
    bucket = _assign_stratified_bucket(
        samples,
        key,
        seed,
        lambda counts: [apportion(count, [1] * n_folds) for count in counts],
        None,
    )
    return samples.withColumn("fold", bucket)


def count_by_split(samples: DataFrame) -> dict[str, list[int]]:
    """Return the per-label sample counts for each split."""
    counts = {
        (name, label): count
        for name, label, count in samples.groupBy("split_name", "label")
        .count()
        .collect()
    }
    return {
        name: [counts.get((name, label), 0) for label in LABELS] for name in SPLIT_NAMES
    }
