"""Tests that estimates stay within their stated error bounds of the exact or brute-force result."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from headline_signals.plans import dataset_sql, news_sql, samples_sql
from headline_signals.plans.dataset import approx_return_cutoffs
from headline_signals.plans.evaluation import (
    bootstrap_macro_f1,
    temperature_calibration,
)
from headline_signals.plans.evaluation_sql import SCORES
from headline_signals.plans.news import approx_distinct_headlines, approx_feed_delays
from headline_signals.plans.samples import approx_frequent_phrases
from tests.helpers import assert_rows_equal, run_duckdb, append_input_file, macro_f1


def assert_is_quantile(value, sorted_values, quantile, rank_error):
    assert value in sorted_values
    assert (
        bisect_left(sorted_values, value)
        <= (quantile + rank_error) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, value)
        >= (quantile - rank_error) * len(sorted_values) - 1
    )


def test_distinct_counts_are_within_tolerance(spark, medium_dir):
    exact = {
        day: counts
        for day, *counts in run_duckdb(
            medium_dir, news_sql.EXACT_DISTINCT_HEADLINES
        ).fetchall()
    }
    estimated = {
        day: counts
        for day, *counts in approx_distinct_headlines(spark, medium_dir).collect()
    }
    assert estimated == {
        day: pytest.approx(counts, rel=0.03, abs=1) for day, counts in exact.items()
    }


def test_delay_quantiles_are_within_tolerance_with_exact_count_and_max(spark, odd_dir):
    exact = dict(run_duckdb(odd_dir, news_sql.SORTED_FEED_DELAYS).fetchall())
    rows = approx_feed_delays(spark, odd_dir).collect()
    assert {row.publisher for row in rows} == set(exact)
    for row in rows:
        delays = exact[row.publisher]
        assert (row.n, row.max_delay) == (len(delays), delays[-1])
        for percentile in (50, 90, 99):
            assert_is_quantile(row[f"p{percentile}"], delays, percentile / 100, 0.002)


def test_return_cutoffs_are_within_tolerance(spark, medium_dir):
    exact = dict(
        run_duckdb(medium_dir, dataset_sql.SORTED_RETURNS_BY_THRESHOLD).fetchall()
    )
    rows = approx_return_cutoffs(spark, medium_dir).collect()
    assert {row.min_articles: row.n for row in rows} == {
        min_articles: len(returns) for min_articles, returns in exact.items()
    }
    for row in rows:
        assert_is_quantile(row.lower_cut, exact[row.min_articles], 1 / 3, 0.005)
        assert_is_quantile(row.upper_cut, exact[row.min_articles], 2 / 3, 0.005)


def test_finds_frequent_phrases_when_cardinality_exceeds_sketch_capacity(
    spark, odd_dir, data_dir
):
    base_rows = run_duckdb(odd_dir, "FROM labelled_days").fetchall()
    rare_phrase_rows = [
        (
            -i,
            *base_rows[0][1:3],
            " ".join(f"w{i}x{j}" for j in range(999)) + " a b" * 3,
            0,
        )
        for i in range(60)
    ]
    append_input_file(data_dir, "labelled_days", base_rows + rare_phrase_rows)
    exact = {
        row[:2]: row[2:]
        for row in run_duckdb(data_dir, samples_sql.PHRASE_COUNTS).fetchall()
    }
    estimated = {
        row[:2]: row[2:] for row in approx_frequent_phrases(spark, data_dir).collect()
    }
    assert {key for key, (n, total) in exact.items() if n >= 0.002 * total} <= set(
        estimated
    )
    for key, (estimate, total) in estimated.items():
        assert exact[key][1] == total
        assert exact[key][0] >= 0.001 * total >= abs(estimate - exact[key][0])


def test_bootstrap_interval_matches_direct_resampling(spark, data_dir):
    rng = np.random.default_rng(0)
    labels = rng.choice(3, 150, p=[0.6, 0.38, 0.02])
    logits = rng.normal(size=(150, 3)) + np.eye(3)[labels] - [0, 0, 2]
    rows = [
        (i, 1, 1, "test", int(label), logits[i].tolist())
        for i, label in enumerate(labels)
    ]
    append_input_file(
        data_dir,
        "eval_logits",
        [
            *rows,
            *(
                (999, candidate_id, 1, "val", 0, [1.0, 0.0, 0.0])
                for candidate_id in (1, 2)
            ),
        ],
    )
    label_pred_pairs = np.column_stack([labels, logits.argmax(axis=1)])
    resampled_f1 = [
        macro_f1(map(tuple, rng.choice(label_pred_pairs, 150).tolist()))
        for _ in range(5000)
    ]

    (row,) = bootstrap_macro_f1(spark, data_dir).collect()
    assert (row.candidate_id, row.n, row.test_f1) == (
        1,
        150,
        pytest.approx(macro_f1(map(tuple, label_pred_pairs))),
    )
    assert [row.f1_low, row.f1_high] == pytest.approx(
        np.quantile(resampled_f1, [0.025, 0.975]), abs=0.01
    )
    assert_rows_equal(bootstrap_macro_f1(spark, data_dir), [row])


def test_temperature_calibration_is_no_worse_than_grid_search(spark, odd_dir):
    margins_sql = f"""{SCORES} SELECT candidate_id, list([x - z[true_label + 1] FOR x IN z])
        FROM scores SEMI JOIN best USING (candidate_id, epoch_no) WHERE split_name = 'val' GROUP BY ALL"""
    margins = {
        candidate_id: np.array(values)
        for candidate_id, values in run_duckdb(odd_dir, margins_sql).fetchall()
    }

    def compute_log_loss(candidate_id, temperatures):
        return np.logaddexp.reduce(
            margins[candidate_id] / np.reshape(temperatures, (-1, 1, 1)), axis=2
        ).mean(axis=1)

    rows = temperature_calibration(spark, odd_dir).collect()
    assert {row.candidate_id: row.n_val for row in rows} == {
        key: len(values) for key, values in margins.items()
    }
    for row in rows:
        assert 0.05 <= row.temperature <= 20
        assert [row.loss_before, row.loss_after] == pytest.approx(
            compute_log_loss(row.candidate_id, [1, row.temperature])
        )
        assert (
            row.loss_after
            <= compute_log_loss(row.candidate_id, np.geomspace(0.05, 20, 20_000)).min()
            + 1e-6
        )
