"""Tests that the CSV round trip avoids redundant scans and shuffles and reports exact row counts.

All articles and prices are synthetic.
"""

from datetime import date, datetime

from headline_signals.plans.enrichment import enriched_csv_roundtrip
from headline_signals.sources.csv_files import NEWS_CSV, read_csv
from tests.helpers import (
    assert_rows_equal,
    counted_passes,
    read_csv_export,
    get_executed_plan,
    append_input_file,
    reported,
)
from tests.odd_rows import epoch_seconds


def make_article(seq, title, ticker="AAA", day=2):
    return (
        seq,
        ticker,
        None,
        epoch_seconds(2024, 4, day, 12),
        title,
        None,
        datetime(2024, 4, 20),
    )


def make_bar(bar_id, day, close):
    return (
        bar_id,
        "AAA",
        date(2024, 4, day),
        None,
        None,
        None,
        close,
        None,
        datetime(2024, 4, 20),
    )


def test_roundtrip_scans_intermediate_table_once(spark, small_dir):
    with counted_passes(spark) as count_scans:
        assert enriched_csv_roundtrip(spark, small_dir).collect()
    assert count_scans("/scratch-") == 1


def test_file_index_lookup_does_not_shuffle_records(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    (tmp_path / "news.csv").write_text("Date,Ticker,Title\n2024-04-02,AAA,only\n")
    assert "hashpartitioning" not in get_executed_plan(
        read_csv(spark, str(tmp_path), NEWS_CSV)
    )


def test_export_and_row_counts_handle_nulls_duplicates_and_missing_prices(
    spark, data_dir, out_dir
):
    priced_articles = [
        make_article(3, "null"),
        make_article(3, "null"),
        make_article(2, 'two\n"lines"'),
        make_article(1, None),
    ]
    append_input_file(
        data_dir,
        "articles",
        [
            *priced_articles,
            make_article(4, "no ticker", ticker=None),
            make_article(5, "no close", day=3),
        ],
    )
    append_input_file(
        data_dir,
        "daily_bars",
        [make_bar(1, 1, 100.0), make_bar(2, 2, 150.0), make_bar(3, 3, None)],
    )
    result_df = enriched_csv_roundtrip(spark, data_dir, out_dir).select(
        "item_order", "title", "var_class"
    )
    assert_rows_equal(result_df, [(1, 'two\n"lines"', 1), (2, "null", 1)])
    assert reported(spark, out_dir, "rows") == {"read": 4, "labelled": 2}
    _, records = read_csv_export(spark, out_dir, "enriched_csv")
    assert [record[2] for record in records] == [
        "no ticker",
        'two\n"lines"',
        "null",
        "no close",
    ]


def test_empty_export_reports_no_rows(spark, empty_dir, out_dir):
    assert enriched_csv_roundtrip(spark, empty_dir, out_dir).isEmpty()
    assert reported(spark, out_dir, "rows") == {"read": 0, "labelled": 0}
