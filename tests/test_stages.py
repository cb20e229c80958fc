"""Tests for pipeline stage outputs, reports, CSV exchange between stages and restart behaviour."""

import os
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from headline_signals.cli import build_parser, main
from headline_signals.jobs import JOBS
from headline_signals.operators.encoding import get_default_vocabulary_path
from headline_signals.operators.samples import SPLIT_NAMES, compute_split_sizes
from headline_signals.plans import end_to_end
from headline_signals.plans.collection import collect_news
from headline_signals.plans.dataset import (
    build_training_dataset,
    class_balance_by_threshold,
)
from headline_signals.plans.dataset_sql import TRAINING_DATASET
from headline_signals.plans.end_to_end_sql import DATASET_FROM_REPLIES
from headline_signals.plans.enrichment import enrich_news_files
from headline_signals.plans.evaluation import classification_report, model_summary
from headline_signals.plans.maintenance import dataset_backfill, dataset_refresh
from headline_signals.plans.news import article_rejects, news_store_merge
from headline_signals.plans.prices import bars_upsert, daily_returns
from headline_signals.plans.samples import split_and_encode
from headline_signals.plans.training import train_and_select_model
from tests import odd_rows
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    read_csv_export,
    append_input_file,
    reported,
    read_output,
    get_output_version,
)
from tests.odd_rows import epoch_seconds

MONDAY_TEXT = 'Zeta wins Alpha beats zeta wins CEO says "up", again Café opens'


def make_bar(bar_id, day, close, loaded=datetime(2024, 1, 10)):
    return (bar_id, "AAA", date(2024, 1, day), None, None, None, close, None, loaded)


def rewrite_close(path, old_close, new_close):
    """Replace a closing price in a bars file without changing the file size."""
    original_size = os.path.getsize(path)
    bars = pq.read_table(path)
    closes = [
        new_close if close == old_close else close
        for close in bars["close_px"].to_pylist()
    ]
    pq.write_table(
        bars.set_column(bars.schema.get_field_index("close_px"), "close_px", [closes]),
        path,
    )
    assert os.path.getsize(path) == original_size


@pytest.fixture
def market_dir(spark, data_dir):
    """Write one week of articles and bars for a single ticker, small enough to verify by hand."""
    monday_titles = [
        " Zeta wins\t",
        "Alpha beats",
        "Zeta wins",
        "zeta wins",
        'CEO says "up", again',
        "\xa0Café opens",
        " ",
    ]
    headlines = [
        *((8, title) for title in monday_titles),
        (6, "weekend story"),
        (5, "Alpha beats"),
        (4, "first day"),
    ]
    received = datetime(2024, 1, 9)
    rows = [
        (seq, "AAA", seq, epoch_seconds(2024, 1, day, 20 - seq), text, None, received)
        for seq, (day, text) in enumerate(headlines)
    ]
    append_input_file(data_dir, "articles", rows)
    closes = {3: 100.0, 4: 101.0, 5: 96.0, 8: 108.0, 9: 108.0}
    return append_input_file(
        data_dir,
        "daily_bars",
        [make_bar(day, day, close) for day, close in closes.items()],
    )


def test_one_percent_return_is_flat_and_monday_return_uses_friday_close(
    spark, market_dir
):
    expected = [(1.0, 0.01, 0), (-5.0, -5 / 101, -1), (12.0, 0.125, 1), (0.0, 0.0, 0)]
    assert_rows_equal(
        daily_returns(spark, market_dir).drop("ticker", "trade_date"), expected
    )


def test_dataset_is_exported_reported_and_replaced(spark, market_dir, out_dir):
    assert (
        build_training_dataset(spark, market_dir, out_dir, min_articles=1).count() == 3
    )
    main(
        [
            "build_training_dataset",
            "--data-dir",
            market_dir,
            "--out-dir",
            out_dir,
            "--result",
            f"{out_dir}/result",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/result"),
        [(date(2024, 1, 8), "AAA", MONDAY_TEXT, 12.0, 0.125, 1)],
    )
    assert read_csv_export(spark, out_dir, "dataset_csv") == (
        "Date,Ticker,titles,price_var,prc_var,var_class",
        [["2024-01-08", "AAA", MONDAY_TEXT, "12.0", "0.125", "1"]],
    )
    report = reported(spark, out_dir, "dataset")
    assert [
        report[step] for step in ("news", "labelled_news", "ticker_days", "samples")
    ] == [8, 7, 3, 1]
    assert report["classes"] == {"UP": {"n": 1, "pct": 100.0}}


def test_rejected_articles_are_quarantined_unchanged(spark, market_dir, out_dir):
    article_rejects(spark, market_dir, out_dir)
    quarantined_df = read_output(spark, out_dir, "quarantine").select(
        "seq", "headline", "reason", "kept_seq"
    )
    assert_rows_equal(
        quarantined_df, [(2, "Zeta wins", "duplicate", 0), (6, " ", "no_title", None)]
    )


def test_stages_consume_upstream_csv_exports(spark, odd_dir, out_dir):
    news = collect_news(spark, odd_dir, out_dir).collect()
    records = [[str(row.news_date), row.ticker, row.title] for row in sorted(news)]
    assert read_csv_export(spark, out_dir, "news_csv") == ("Date,Ticker,Title", records)
    assert (
        Counter(
            row.ticker
            for row in read_output(spark, out_dir, "failed_replies").collect()
        )["ODD"]
        == 8
    )
    assert reported(spark, out_dir, "news")["rows"] == len(news)

    enrich_news_files(spark, odd_dir, out_dir, news_csv=f"{out_dir}/news_csv")
    header, enriched = read_csv_export(spark, out_dir, "enriched_csv")
    assert (header, [fields[:3] for fields in enriched]) == (
        "Date,Ticker,Title,price_var,prc_var,var_class",
        records,
    )
    class_counts = Counter(fields[-1] for fields in enriched)
    assert set(class_counts) == {"", "-1.0", "0.0", "1.0"}
    assert (
        reported(spark, out_dir, "enrichment")["rows_without_price"] == class_counts[""]
    )

    dataset_df = build_training_dataset(
        spark, odd_dir, out_dir, enriched_csv=f"{out_dir}/enriched_csv"
    )
    n_samples = assert_matches_sql(dataset_df, odd_dir, DATASET_FROM_REPLIES)
    balance_df = class_balance_by_threshold(
        spark, odd_dir, out_dir, [5], enriched_csv=f"{out_dir}/enriched_csv"
    )
    assert_rows_equal(balance_df.select("total"), [(n_samples,)] * 3)
    metrics_df = train_and_select_model(
        spark, odd_dir, out_dir, ["naive_bayes"], dataset_csv=f"{out_dir}/dataset_csv"
    )
    assert_rows_equal(metrics_df.selectExpr("n_train + n_val + n_test"), [(n_samples,)])


def test_pipeline_resumes_at_failed_stage_and_reruns_only_changed_stages(
    spark, odd_dir, out_dir, monkeypatch
):
    def get_versions():
        names = (
            "news",
            "enriched",
            "dataset",
            "split",
            "checkpoints/naive_bayes/epoch_1",
        )
        return [get_output_version(spark, out_dir, name) for name in names]

    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(end_to_end, "report_enrichment")
        end_to_end.raw_to_dataset(spark, odd_dir, out_dir)
    for _ in range(2):
        predictions_df = end_to_end.raw_to_best_model(
            spark, odd_dir, out_dir, candidates=["naive_bayes"]
        )
        assert get_versions() == [1, 2, 1, 1, 1]
    labels_sql = f"SELECT news_date, ticker, var_class FROM ({DATASET_FROM_REPLIES})"
    n_samples = assert_matches_sql(
        predictions_df.select("news_date", "ticker", "var_class"), odd_dir, labels_sql
    )
    assert reported(spark, out_dir, "dataset") == {"rows": n_samples}
    assert (
        end_to_end.raw_to_dataset(spark, odd_dir, out_dir, min_articles=1).count()
        > n_samples
    )
    assert get_versions() == [1, 2, 2, 1, 1]


def test_incremental_refresh_matches_full_rebuild_after_each_batch(
    spark, market_dir, out_dir
):
    def refresh_and_verify():
        refreshed_df = dataset_refresh(spark, market_dir, out_dir)
        assert_matches_sql(
            refreshed_df.filter("outcome != 'deleted'").drop("outcome"),
            market_dir,
            TRAINING_DATASET,
        )
        return [row.outcome for row in refreshed_df.collect()]

    assert refresh_and_verify() == ["unchanged"]
    # This article arrives late, with a received timestamp exactly equal to the articles' high-water mark.
    append_input_file(
        market_dir,
        "articles",
        [
            (
                -1,
                "AAA",
                None,
                epoch_seconds(2024, 1, 8),
                "Café opens",
                None,
                datetime(2024, 1, 9),
            )
        ],
    )
    assert refresh_and_verify() == ["updated"]
    append_input_file(
        market_dir, "daily_bars", [make_bar(20, 5, None, datetime(2024, 6, 1))]
    )
    assert refresh_and_verify() == ["deleted"]
    assert (
        reported(spark, out_dir, "refresh")["loaded_through"] == "2024-06-01 00:00:00"
    )


def test_refresh_applies_late_arriving_rows_and_rewritten_files(
    spark, market_dir, out_dir
):
    def refresh_and_verify():
        refreshed_df = dataset_refresh(spark, market_dir, out_dir)
        assert_matches_sql(
            refreshed_df.filter("outcome != 'deleted'").drop("outcome"),
            market_dir,
            TRAINING_DATASET,
        )
        return sorted(
            (row.news_date.day, row.var_class, row.outcome)
            for row in refreshed_df.collect()
        )

    assert refresh_and_verify() == [(8, 1, "unchanged")]
    # Both batches have timestamps from before the last refresh, and each affects a day that the other does not.
    backdated_ts = datetime(2024, 1, 4, 23)
    append_input_file(
        market_dir,
        "articles",
        [
            (
                50 + n,
                "AAA",
                None,
                epoch_seconds(2024, 1, 4),
                f"late {n}",
                None,
                backdated_ts,
            )
            for n in range(4)
        ],
    )
    append_input_file(
        market_dir, "daily_bars", [make_bar(20, 8, 90.0, datetime(2024, 1, 9))]
    )
    assert refresh_and_verify() == [(4, 0, "inserted"), (8, -1, "updated")]
    rewrite_close(f"{market_dir}/daily_bars.parquet/part-001.parquet", 90.0, 96.0)
    assert refresh_and_verify() == [(4, 0, "unchanged"), (8, 0, "updated")]


def test_stage_reruns_after_same_size_rewrite_and_skips_unchanged_input(
    spark, data_dir, out_dir
):
    fetched = datetime(2024, 1, 9)
    append_input_file(
        data_dir,
        "universe_pages",
        [(1, "list", fetched, "<table><tr><th>Symbol<tr><td>AAA")],
    )
    append_input_file(
        data_dir,
        "news_responses",
        [
            (
                1,
                "AAA",
                fetched,
                f'[{{"datetime": {epoch_seconds(2024, 1, 4)}, "headline": "x"}}]',
            )
        ],
    )
    append_input_file(
        data_dir, "daily_bars", [make_bar(1, 3, 100.0), make_bar(2, 4, 110.0)]
    )

    def run_pipeline():
        dataset_df = end_to_end.raw_to_dataset(spark, data_dir, out_dir, min_articles=1)
        return dataset_df.first().var_class, *(
            get_output_version(spark, out_dir, name)
            for name in ("news_csv", "dataset_csv")
        )

    assert run_pipeline() == run_pipeline() == (1, 1, 1)
    rewrite_close(f"{data_dir}/daily_bars.parquet/part-000.parquet", 110.0, 90.0)
    assert run_pipeline() == (-1, 1, 2)


def test_pipeline_exports_three_csv_files_and_encodes_dataset(spark, odd_dir, out_dir):
    encoded_df = end_to_end.raw_to_encoded_splits(
        spark, odd_dir, out_dir, max_len=16, pad_id=0
    )
    n_samples = assert_matches_sql(
        encoded_df.selectExpr(*encoded_df.columns[:5], "label - 1 AS var_class"),
        odd_dir,
        DATASET_FROM_REPLIES,
    )
    news_csv, enriched_csv, dataset_csv = (
        read_csv_export(spark, out_dir, f"{name}_csv")
        for name in ("news", "enriched", "dataset")
    )
    sorted_news = sorted(read_output(spark, out_dir, "news").collect())
    assert news_csv == (
        "Date,Ticker,Title",
        [[str(row.news_date), row.ticker, row.title] for row in sorted_news],
    )
    assert [fields[:3] for fields in enriched_csv[1]] == news_csv[1] and len(
        dataset_csv[1]
    ) == n_samples

    tokenizer = Tokenizer.from_file(
        get_default_vocabulary_path().removeprefix("file://")
    )
    assert all(
        row.input_ids == (tokenizer.encode(row.titles).ids + [0] * 16)[:16]
        for row in encoded_df.collect()
    )
    report = reported(spark, out_dir, "split")
    sizes = list(
        map(
            sum,
            zip(
                *compute_split_sizes(
                    [stats["n"] for stats in report["classes"].values()]
                ),
                strict=True,
            ),
        )
    )
    assert [
        read_output(spark, out_dir, f"encoded_{name}").count() for name in SPLIT_NAMES
    ] == sizes
    assert [report[name] for name in SPLIT_NAMES] == sizes


def test_split_and_encode_runs_standalone_on_feed_dataset(spark, market_dir, empty_dir):
    assert_rows_equal(
        split_and_encode(spark, market_dir).select("titles", "label", "split_name"),
        [(MONDAY_TEXT, 2, "test")],
    )
    assert split_and_encode(spark, empty_dir).isEmpty()


def test_backfill_skips_completed_dates_and_rebuilds_only_requested_dates(
    spark, market_dir, out_dir
):
    dates = ["2024-01-09", "2024-01-10"]
    assert_rows_equal(
        dataset_backfill(spark, market_dir, out_dir, dates).select("as_of"),
        [(date(2024, 1, 10),)],
    )
    dataset_backfill(spark, market_dir, out_dir, dates)
    dataset_backfill(spark, market_dir, out_dir, dates[:1], rebuild=True)
    assert [get_output_version(spark, out_dir, f"as_of={day}") for day in dates] == [
        2,
        1,
    ]


def test_bars_upsert_is_idempotent(spark, market_dir, out_dir):
    csv_text = "Date,Close\n2024-01-08,108\n2024-01-09,109\n2024-01-10,110"
    append_input_file(
        market_dir, "price_downloads", [(1, "AAA", datetime(2024, 1, 11), csv_text)]
    )
    closes = bars_upsert(spark, market_dir, out_dir).drop("outcome").collect()
    assert reported(spark, out_dir, "outcomes") == {
        "inserted": 1,
        "updated": 1,
        "unchanged": 4,
    }
    assert_rows_equal(
        bars_upsert(spark, market_dir, out_dir), [(*row, "unchanged") for row in closes]
    )


def test_news_store_merge_is_idempotent(spark, market_dir, out_dir):
    append_input_file(market_dir, "news_responses", odd_rows.news_responses())
    append_input_file(market_dir, "news_files", odd_rows.news_files())
    merged = news_store_merge(spark, market_dir, out_dir).collect()
    assert reported(spark, out_dir, "feed") == {"inserted": 8, "already_known": 0}
    assert_rows_equal(news_store_merge(spark, market_dir, out_dir), merged)
    assert reported(spark, out_dir, "feed") == {"inserted": 0, "already_known": 8}


def make_score_rows(candidate_id, split, confusion_matrix):
    label_pairs = [
        (actual, predicted)
        for actual in range(3)
        for predicted in range(3)
        for _ in range(confusion_matrix[actual][predicted])
    ]
    first_id = 10_000 * (split == "test")
    return [
        (
            first_id + i,
            candidate_id,
            1,
            split,
            actual,
            [float(label == predicted) for label in range(3)],
        )
        for i, (actual, predicted) in enumerate(label_pairs)
    ]


def test_report_and_leaderboard_match_known_confusion_matrices(
    spark, data_dir, out_dir
):
    no_up_predictions = [[3, 1, 0], [1, 4, 0], [0, 1, 0]]
    test_rows = make_score_rows(
        1, "test", [[123, 111, 23], [10, 211, 48], [28, 98, 147]]
    )
    append_input_file(
        data_dir,
        "eval_logits",
        make_score_rows(1, "val", no_up_predictions)
        + make_score_rows(2, "val", no_up_predictions)
        + test_rows,
    )
    append_input_file(
        data_dir, "candidates", [(1, 7, "declared, second", 2), (2, 7, "first", 1)]
    )

    report = {
        row.row_name: row[2:]
        for row in classification_report(spark, data_dir).collect()
    }
    assert report["DOWN"] == pytest.approx(
        (0.763975, 0.478599, 0.588517, 257), abs=1e-6
    )
    assert report["accuracy"] == pytest.approx((None, None, 0.602003, 799), abs=1e-6)
    assert report["macro avg"] == pytest.approx(
        (0.646889, 0.600482, 0.599926, 799), abs=1e-6
    )
    assert report["weighted avg"] == pytest.approx(
        (0.645268, 0.602003, 0.600091, 799), abs=1e-6
    )

    model_summary(spark, data_dir, out_dir)
    records = [["first", "0.4924", "✓"], ["declared, second", "0.4924", ""]]
    assert read_csv_export(spark, out_dir, "model_summary_csv", "run_id=7") == (
        "Model,Val F1,Best",
        records,
    )


def test_cli_exposes_every_job_with_its_parameters():
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    args = parser.parse_args(
        "dataset_backfill --data-dir in --dates 2024-01-31 2024-02-29 --rebuild".split()
    )
    assert (args.dates, args.rebuild, args.out_dir) == (
        ["2024-01-31", "2024-02-29"],
        True,
        None,
    )
    args = parser.parse_args(
        "raw_to_dataset --data-dir in --threshold 0.02 --thresholds 2 4".split()
    )
    assert (args.threshold, args.thresholds, args.min_articles) == (0.02, [2, 4], 5)
