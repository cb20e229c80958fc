"""Tests that backfill dates share input scans while each snapshot stays point-in-time correct.

All articles and prices are synthetic.
"""

from datetime import date, datetime

from headline_signals.plans import maintenance_sql
from headline_signals.plans.maintenance import dataset_backfill
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    counted_passes,
    append_input_file,
)
from tests.odd_rows import epoch_seconds

DATES = ["2024-04-20", "2024-04-21", "2024-04-22"]
NOON = epoch_seconds(2024, 4, 15, 12)


def make_article(seq, title, received=20, ticker="AAA", published=NOON):
    return (
        seq,
        ticker,
        None,
        published,
        title,
        None,
        received and datetime(2024, 4, received),
    )


def make_bar(bar_id, day, close, loaded=20, ticker="AAA"):
    return (
        bar_id,
        ticker,
        day and date(2024, 4, day),
        None,
        None,
        None,
        close,
        None,
        datetime(2024, 4, loaded),
    )


def make_ready_day_articles(ticker="AAA"):
    return [
        make_article(seq, title, ticker=ticker) for seq, title in enumerate("abcde", 10)
    ]


def test_dates_share_scans_and_rerun_skips_completed_dates(spark, small_dir, out_dir):
    for expected in ([2, 1], [0, 0]):
        with counted_passes(spark) as count_scans:
            dataset_backfill(spark, small_dir, out_dir)
        assert [
            count_scans("articles.parquet"),
            count_scans("daily_bars.parquet"),
        ] == expected


def test_multi_date_backfill_matches_individual_snapshots(spark, odd_dir):
    dates = [
        "2024-06-30",
        "2020-01-01",
        "2024-04-02",
        "2024-04-03",
        "2024-04-20",
        "2024-04-03",
        "2024-08-15",
    ]
    reference_sql = " UNION ALL ".join(map(maintenance_sql._snapshot_sql, set(dates)))
    assert (
        assert_matches_sql(
            dataset_backfill(spark, odd_dir, dates=dates), odd_dir, reference_sql
        )
        > 0
    )


def test_late_duplicate_and_restated_close_affect_only_later_snapshots(spark, data_dir):
    append_input_file(
        data_dir,
        "articles",
        [
            *make_ready_day_articles(),
            make_article(1, "e", received=21),
            make_article(2, "f", received=22),
        ],
    )
    append_input_file(
        data_dir,
        "daily_bars",
        [
            make_bar(1, 12, 100.0),
            make_bar(2, 15, 150.0),
            make_bar(3, 15, 50.0, loaded=22),
        ],
    )
    # The news date is 93 days old on July 17 and falls outside the lookback window after that.
    result_df = dataset_backfill(
        spark, data_dir, dates=[*DATES[:2], "2024-07-17", "2024-07-18"]
    )
    expected = [(20, "a b c d e", 1), (21, "e a b c d", 1), (17, "e f a b c d", -1)]
    assert_rows_equal(
        result_df.selectExpr("day(as_of)", "titles", "var_class"), expected
    )


def test_single_late_headline_for_another_ticker_extends_price_range(spark, data_dir):
    earlier_ts = epoch_seconds(2024, 4, 6, 12)
    append_input_file(
        data_dir,
        "articles",
        [
            *make_ready_day_articles(),
            make_article(1, " ", 21, "BBB", earlier_ts),
            make_article(2, "x", 22, "BBB", earlier_ts),
        ],
    )
    append_input_file(
        data_dir, "daily_bars", [make_bar(1, 1, 100.0), make_bar(2, 15, 150.0)]
    )
    assert_rows_equal(
        dataset_backfill(spark, data_dir, dates=DATES).select("as_of", "prc_var"),
        [(date(2024, 4, 22), 0.5)],
    )


def test_handles_nulls_and_duplicates(spark, data_dir):
    invalid_articles = [
        make_article(1, None),
        make_article(2, "no time", published=None),
        make_article(3, "no arrival", received=None),
    ]
    null_seq_cases = [
        make_article(None, "z", received=21),
        make_article(None, "e"),
        make_article(99, "z", received=22),
    ]
    append_input_file(
        data_dir,
        "articles",
        [
            *make_ready_day_articles(),
            *make_ready_day_articles(),
            *make_ready_day_articles(None),
            *invalid_articles,
            *null_seq_cases,
        ],
    )
    null_key_bars = [
        make_bar(3, 12, 1.0, ticker=None),
        make_bar(4, 15, 2.0, ticker=None),
        make_bar(5, None, 3.0),
    ]
    append_input_file(
        data_dir,
        "daily_bars",
        [
            make_bar(1, 12, 100.0),
            make_bar(2, 15, 150.0),
            make_bar(2, 15, 150.0),
            *null_key_bars,
        ],
    )
    result_df = dataset_backfill(spark, data_dir, dates=DATES).selectExpr(
        "day(as_of)", "titles", "prc_var"
    )
    assert_rows_equal(
        result_df,
        [(20, "a b c d e", 0.5), (21, "z a b c d e", 0.5), (22, "a b c d e z", 0.5)],
    )


def test_empty_inputs_produce_empty_snapshots(spark, empty_dir):
    assert (
        assert_matches_sql(
            dataset_backfill(spark, empty_dir),
            empty_dir,
            maintenance_sql.DATASET_SNAPSHOTS,
        )
        == 0
    )
