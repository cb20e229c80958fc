"""Jobs that profile, split and encode the labelled samples."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from headline_signals.defaults import MAX_LEN, SEED, TEST_RATIO, VAL_RATIO
from headline_signals.operators import encoding, estimates, keywords
from headline_signals.operators.class_balance import compute_class_distribution
from headline_signals.operators.news import TICKER_DAY_KEY
from headline_signals.operators.samples import (
    SPLIT_NAMES,
    select_labelled_samples,
    with_split,
)
from headline_signals.plans.dataset import build_training_dataset
from headline_signals.sources.csv_files import DATASET_CSV, read_csv
from headline_signals.sources.outputs import JobFolder, count_by
from headline_signals.sources.scratch import materialize
from headline_signals.sources.tables import read_table, read_table_balanced

SAMPLE_KEY = ["sample_id"]


def load_archive_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid samples from the labelled archive, partitioned across cores for text processing."""
    return select_labelled_samples(
        read_table_balanced(spark, data_dir, "labelled_days")
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label encoding and the class balance of the labelled archive."""
    return compute_class_distribution(
        select_labelled_samples(read_table(spark, data_dir, "labelled_days"))
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    val_ratio: float = VAL_RATIO,
    test_ratio: float = TEST_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign samples to train, validation and test sets of exact sizes, and write them to ``split``."""
    folder = JobFolder(spark, out_dir, "stratified_split")
    samples = select_labelled_samples(read_table(spark, data_dir, "labelled_days"))
    split_samples = with_split(samples, SAMPLE_KEY, val_ratio, test_ratio, seed)
    assignments = folder.save(
        "split", split_samples.select(*SAMPLE_KEY, "label", "split_name")
    )
    folder.report("split", **count_by(assignments, "split_name"))
    return assignments


def token_encoding(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    pad_id: int = encoding.PAD_ID,
    max_len: int = MAX_LEN,
    special_tokens: bool = False,
) -> DataFrame:
    """Encode each sample as fixed-length token ids with an attention mask and label, for neural network training."""
    vocab = encoding.Vocabulary(spark, vocabulary)
    encoded = encoding.with_encoding(
        load_archive_samples(spark, data_dir), vocab, max_len, pad_id, special_tokens
    )
    return encoded.select(*SAMPLE_KEY, "input_ids", "attention_mask", "label")


def split_and_encode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dataset_csv: str | None = None,
    val_ratio: float = VAL_RATIO,
    test_ratio: float = TEST_RATIO,
    seed: int = SEED,
    vocabulary: str | None = None,
    pad_id: int = encoding.PAD_ID,
    max_len: int = MAX_LEN,
) -> DataFrame:
    """Split and encode an exported training set into ``encoded_train``, ``encoded_val`` and ``encoded_test``.

    ``dataset_csv`` is the export of ``build_training_dataset`` or ``raw_to_dataset``. If omitted, the training set
    is first built from the feed.
    """
    folder = JobFolder(spark, out_dir, "split_and_encode")
    if dataset_csv is None:
        build_training_dataset(spark, data_dir, folder.path)
        dataset_csv = folder.output("dataset_csv").path
    samples = materialize(
        select_labelled_samples(read_csv(spark, dataset_csv, DATASET_CSV)).drop("seq")
    )
    split_samples = with_split(samples, TICKER_DAY_KEY, val_ratio, test_ratio, seed)
    class_stats = {
        row.class_name: {"n": row.n, "pct": row.pct}
        for row in compute_class_distribution(samples).collect()
    }
    folder.report(
        "split",
        classes=class_stats,
        **(dict.fromkeys(SPLIT_NAMES, 0) | count_by(split_samples, "split_name")),
    )
    encoded = encoding.with_encoding(
        split_samples.drop("var_class"),
        encoding.Vocabulary(spark, vocabulary),
        max_len,
        pad_id,
    )
    encoded_splits = {
        f"encoded_{name}": encoded.filter(col("split_name") == name)
        for name in SPLIT_NAMES
    }
    return reduce(lambda acc, df: acc.union(df), folder.save_all(**encoded_splits))


def token_truncation_profile(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    budgets: Sequence[int] = encoding.PROFILE_BUDGETS,
) -> DataFrame:
    """Measure truncation and padding per class for each token budget."""
    vocab = encoding.Vocabulary(spark, vocabulary)
    return encoding.profile_truncation(
        load_archive_samples(spark, data_dir), vocab, budgets
    )


def class_keywords(
    spark: SparkSession, data_dir: str, places: int = keywords.TOP_KEYWORDS
) -> DataFrame:
    """Rank the words most strongly associated with DOWN, FLAT and UP days."""
    return keywords.rank_class_keywords(load_archive_samples(spark, data_dir), places)


def approx_frequent_phrases(
    spark: SparkSession, data_dir: str, share: float = estimates.MIN_PHRASE_SHARE
) -> DataFrame:
    """Estimate the most frequent bigrams in each class's headlines, without keeping a count for every bigram."""
    return estimates.estimate_frequent_phrases(
        load_archive_samples(spark, data_dir), share
    )
