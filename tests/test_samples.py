"""Tests for splitting and encoding the labelled samples."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, repeat
from tokenizers import Tokenizer

from headline_signals.operators.encoding import Vocabulary, get_default_vocabulary_path
from headline_signals.operators.samples import (
    count_by_split,
    compute_split_sizes,
    with_fold,
    with_split,
)
from headline_signals.plans.samples import (
    stratified_split,
    token_encoding,
    token_truncation_profile,
)
from headline_signals.plans.shared_sql import SAMPLES
from tests.helpers import assert_rows_equal, run_duckdb, get_executed_plan, reported


@pytest.fixture(scope="module")
def samples(spark):
    return spark.range(5324).selectExpr(
        "id", "int(id >= 1713) + int(id >= 1713 + 1791) AS label"
    )


@pytest.fixture(scope="module")
def encoded(odd_dir):
    """Return each sample's ID, class and untruncated token IDs, using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(
        get_default_vocabulary_path().removeprefix("file://")
    )
    tokenizer.encode_special_tokens = True
    rows = run_duckdb(
        odd_dir, f"SELECT sample_id, var_class, titles FROM {SAMPLES}"
    ).fetchall()
    return [
        (sample_id, var_class, tokenizer.encode(text, add_special_tokens=False).ids)
        for sample_id, var_class, text in rows
    ]


def test_split_has_exact_sizes_per_class(samples):
    expected = {
        "train": [1199, 1253, 1274],
        "val": [257, 269, 273],
        "test": [257, 269, 273],
    }
    assert count_by_split(with_split(samples, ["id"])) == expected


@given(st.lists(st.integers(0, 10**12), min_size=3, max_size=3))
@settings(database=None)
def test_split_sizes_are_complete_and_proportional(counts):
    sizes = compute_split_sizes(counts)
    n_train, n_val, n_test = map(sum, zip(*sizes, strict=True))
    assert [sum(by_split) for by_split in sizes] == counts
    assert min(map(min, sizes)) >= 0
    assert n_val + n_test == -(-3 * sum(counts) // 10) and n_test - n_val in (0, 1)
    for count, (train_size, _, _) in zip(counts, sizes, strict=True):
        assert abs(train_size * sum(counts) - count * n_train) <= sum(counts)


def test_split_sizes_break_ties_by_lowest_label_and_use_exact_ratios():
    assert compute_split_sizes([2, 2, 2]) == [(2, 0, 0), (1, 1, 0), (1, 0, 1)]
    assert compute_split_sizes([10, 0, 0], 0.1, 0.2)[0] == (7, 1, 2)
    with pytest.raises(ValueError):
        compute_split_sizes([1, 1, 1], 0.5, 0.5)


def test_split_depends_on_seed_but_not_on_order_or_partitioning(samples):
    split_df = with_split(samples, ["id"])
    assert_rows_equal(
        with_split(samples.orderBy(desc("id")).repartition(3), ["id"]),
        split_df.collect(),
    )
    matching_rows = set(split_df.collect()) & set(
        with_split(samples, ["id"], seed=7).collect()
    )
    assert len(matching_rows) / 5324 == pytest.approx(0.7**2 + 2 * 0.15**2, abs=0.03)
    assert "Exchange" not in get_executed_plan(split_df)


def test_fold_sizes_differ_by_at_most_one_within_class(samples):
    sizes = Counter(
        (row.label, row.fold) for row in with_fold(samples, ["id"], 3).collect()
    )
    assert [sizes[key] for key in sorted(sizes)] == [
        571,
        571,
        571,
        597,
        597,
        597,
        607,
        607,
        606,
    ]


def test_split_job_assigns_every_valid_sample_and_reports_sizes(
    spark, odd_dir, out_dir
):
    split_df = stratified_split(spark, odd_dir, out_dir)
    assert_rows_equal(
        split_df.drop("split_name"),
        run_duckdb(odd_dir, f"SELECT sample_id, label FROM {SAMPLES}").fetchall(),
    )
    assert reported(spark, out_dir, "split") == Counter(
        row.split_name for row in split_df.collect()
    )


def test_encoding_truncates_and_pads_to_max_length(spark, odd_dir, encoded):
    expected = [
        (
            sample_id,
            (ids + [50256] * 128)[:128],
            ([1] * len(ids) + [0] * 128)[:128],
            var_class + 1,
        )
        for sample_id, var_class, ids in encoded
    ]
    assert_rows_equal(token_encoding(spark, odd_dir), expected)


def test_truncation_profile_counts_tokens_before_truncation(spark, odd_dir, encoded):
    expected = []
    for max_len in (64, 128, 256, 512):
        for target_class in (-1, 0, 1):
            lengths = [
                len(ids) for _, var_class, ids in encoded if var_class == target_class
            ]
            retained_tokens = sum(min(length, max_len) for length in lengths)
            n_truncated = sum(length > max_len for length in lengths)
            expected.append(
                (
                    max_len,
                    target_class,
                    len(lengths),
                    n_truncated,
                    sum(lengths),
                    retained_tokens,
                    len(lengths) * max_len - retained_tokens,
                )
            )
    assert_rows_equal(token_truncation_profile(spark, odd_dir), expected)


def test_token_ids_and_count_are_exact_for_10mb_text(spark):
    tokenizer = Tokenizer.from_file(
        get_default_vocabulary_path().removeprefix("file://")
    )
    # The run of dashes encodes to few tokens, so the first 128 token IDs span a long prefix of the text.
    headline = " Shares  don't fall\t 12% at Café " + "-" * 640 + " 漢字."
    n_copies = 10**7 // len(headline)
    text = repeat(lit(headline), col("id").cast("int"))
    vocabulary = Vocabulary(spark)
    result_df = spark.range(n_copies, n_copies + 1).select(
        vocabulary.token_ids(text, 128), vocabulary.token_count(text)
    )
    assert result_df.first() == (
        tokenizer.encode(headline * 9).ids[:128],
        n_copies * len(tokenizer.encode(headline)),
    )
