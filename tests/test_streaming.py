"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and failures."""

from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from headline_signals.jobs import JOBS
from headline_signals.sources.keyed_table import AggregatingTable, KeyedTable
from headline_signals.sources.outputs import VersionedOutput
from headline_signals.sources.tables import create_dataframe
from headline_signals.streaming import prices
from headline_signals.streaming.news import (
    stream_feed_news,
    stream_news_bursts,
    stream_ready_ticker_days,
    stream_response_ingest,
)
from headline_signals.streaming.prices import (
    read_closes_with_lookback,
    stream_daily_returns,
    stream_news_price_join,
)
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    count_scans,
    get_executed_plan,
    append_input_file,
)
from tests.odd_rows import epoch_seconds
from tests.statements import STATEMENTS

STREAMED_TABLES = {
    "stream_feed_news": ["articles"],
    "stream_response_ingest": ["news_responses"],
    "stream_ready_ticker_days": ["articles"],
    "stream_news_bursts": ["articles"],
    "stream_daily_returns": ["daily_bars"],
    "stream_news_price_join": ["articles", "daily_bars"],
    "stream_training_dataset": ["articles"],
    "stream_evaluation_monitor": ["eval_logits"],
}
NOON = epoch_seconds(2024, 4, 2, 12)


def make_article(seq, title, published=NOON, received=datetime(2024, 4, 20)):
    return (seq, "AAA", None, published, title, None, received)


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


@pytest.mark.parametrize(("name", "tables"), STREAMED_TABLES.items())
def test_stream_matches_batch_result_with_out_of_order_input_and_restart(
    spark, odd_dir, data_dir, out_dir, name, tables
):
    if "daily_bars" not in tables:
        append_input_file(
            data_dir, "daily_bars", pq.read_table(f"{odd_dir}/daily_bars.parquet")
        )
    for batch_ids in ([0], [1, 2]):
        for table in tables:
            rows = pq.read_table(f"{odd_dir}/{table}.parquet")
            indices_by_batch = np.array_split(
                np.random.default_rng(3).permutation(rows.num_rows), 3
            )
            for batch_id in batch_ids:
                append_input_file(
                    data_dir, table, rows.take(indices_by_batch[batch_id])
                )
        result_df = JOBS[name](spark, data_dir, out_dir, files_per_batch=1)
    assert assert_matches_sql(result_df, data_dir, STATEMENTS[name]) > 0


def test_batch_retry_is_idempotent_after_failure_between_table_writes(
    spark, data_dir, out_dir, monkeypatch
):
    append_input_file(
        data_dir,
        "daily_bars",
        [
            make_bar(5, 1, 100.0),
            make_bar(6, 2, 110.0),
            make_bar(7, 3, 110.0),
            make_bar(8, 4, 55.0),
        ],
    )
    stream_daily_returns(spark, data_dir, out_dir)
    append_input_file(
        data_dir, "daily_bars", [make_bar(9, 2, None), make_bar(1, 4, 999.0)]
    )
    original_merge = KeyedTable.merge

    def fail_on_returns(table, *changes):
        if table.output.path.endswith("returns"):
            raise OSError("storage went away")
        return original_merge(table, *changes)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", fail_on_returns)
        stream_daily_returns(spark, data_dir, out_dir)
    assert_rows_equal(
        stream_daily_returns(spark, data_dir, out_dir),
        [("AAA", date(2024, 4, 4), -55.0, -0.5, -1)],
    )


def test_headline_is_emitted_unlabelled_and_updated_when_price_arrives(
    spark, data_dir, out_dir
):
    append_input_file(data_dir, "articles", [make_article(1, "early")])
    append_input_file(data_dir, "daily_bars", [make_bar(1, 1, 100.0)])
    assert_rows_equal(
        stream_news_price_join(spark, data_dir, out_dir),
        [(date(2024, 4, 2), "AAA", "early", None, None)],
    )
    append_input_file(data_dir, "daily_bars", [make_bar(2, 2, 150.0)])
    assert_rows_equal(
        stream_news_price_join(spark, data_dir, out_dir),
        [(date(2024, 4, 2), "AAA", "early", 0.5, 1)],
    )


def test_batch_closes_are_scanned_once(spark, data_dir, out_dir):
    # The headlines and prices are synthetic.
    for batch_number in (1, 2):
        append_input_file(
            data_dir, "articles", [make_article(batch_number, f"title {batch_number}")]
        )
        append_input_file(
            data_dir,
            "daily_bars",
            [make_bar(batch_number, batch_number, 100.0 * batch_number)],
        )
        with mock.patch.object(
            prices, "attach_returns", wraps=prices.attach_returns
        ) as attach_returns_spy:
            result_df = stream_news_price_join(spark, data_dir, out_dir)
        _, returns_df = attach_returns_spy.call_args.args
        assert count_scans(returns_df, f"/closes/v{batch_number:06d}/") == 1
    assert_rows_equal(
        result_df.select("title", "prc_var"), [("title 1", 1.0), ("title 2", 1.0)]
    )


def test_labels_use_highest_bar_id_with_stale_duplicate_and_null_bars(
    spark, data_dir, out_dir
):
    # The headlines and prices are synthetic.
    def ingest_and_get_returns(bars):
        append_input_file(data_dir, "daily_bars", bars)
        return [
            row.prc_var
            for row in stream_news_price_join(spark, data_dir, out_dir)
            .orderBy("title")
            .collect()
        ]

    def with_null_ticker(row):
        return (row[0], None, *row[2:])

    news = [
        make_article(1, "a"),
        make_article(1, "a"),
        make_article(2, "b", epoch_seconds(2024, 4, 3, 12)),
        make_article(3, None),
    ]
    append_input_file(
        data_dir, "articles", [*news, with_null_ticker(make_article(4, "c"))]
    )
    null_key_bars = [
        with_null_ticker(make_bar(20, 1, 1.0)),
        with_null_ticker(make_bar(21, 2, 2.0)),
        (22, "AAA", None, *make_bar(0, 1, 3.0)[3:]),
    ]
    assert ingest_and_get_returns(
        [make_bar(5, 2, 200.0), make_bar(6, 3, 100.0), *null_key_bars]
    ) == [None, -0.5, None]
    assert ingest_and_get_returns(
        [make_bar(4, 1, 100.0), make_bar(1, 2, 999.0), make_bar(6, 3, 100.0)]
    ) == [1.0, -0.5, None]
    assert ingest_and_get_returns([make_bar(7, 2, None)]) == [None, None, None]


def test_late_article_merges_two_bursts(spark, data_dir, out_dir):
    append_input_file(
        data_dir,
        "articles",
        [make_article(i, f"title {i % 6}", NOON + 3600 * (i // 5)) for i in range(10)],
    )
    assert stream_news_bursts(spark, data_dir, out_dir).count() == 2
    append_input_file(data_dir, "articles", [make_article(10, "title 0", NOON + 1800)])
    assert_rows_equal(
        stream_news_bursts(spark, data_dir, out_dir), [("AAA", NOON, NOON + 3600, 6)]
    )


def test_ticker_day_is_emitted_when_fifth_distinct_headline_arrives(
    spark, data_dir, out_dir
):
    append_input_file(
        data_dir,
        "articles",
        [
            make_article(i, f"title {i % 4}", received=datetime(2024, 4, 3, i))
            for i in range(8)
        ],
    )
    assert stream_ready_ticker_days(spark, data_dir, out_dir).isEmpty()
    append_input_file(
        data_dir,
        "articles",
        [make_article(8, "title 4", received=datetime(2024, 4, 2, 13))],
    )
    ready_df = stream_ready_ticker_days(spark, data_dir, out_dir)
    assert_rows_equal(ready_df, [(date(2024, 4, 2), "AAA", 5, datetime(2024, 4, 3, 3))])


def test_lookback_adds_only_previous_close_per_ticker_regardless_of_age(
    spark, out_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "500"})
    schema = "ticker string, trade_date date, close_px double"
    closes_table = AggregatingTable(
        VersionedOutput(spark, out_dir),
        schema,
        ["trade_date", "ticker"],
        {"close_px": F.max("close_px")},
    )
    history = {"AAA": range(100), "HALTED": [0, 1, 99], "NEW": [99], "IDLE": range(99)}
    rows = [
        (ticker, date(2024, 1, 1) + timedelta(n), float(n))
        for ticker, days in history.items()
        for n in days
    ]
    latest_df = closes_table.add(create_dataframe(spark, rows, schema)).filter(
        "close_px = 99"
    )
    result_df = read_closes_with_lookback(
        closes_table, latest_df.selectExpr("ticker", "trade_date AS first_day")
    ).select("ticker", "close_px")
    assert_rows_equal(
        result_df,
        [
            ("AAA", 98.0),
            ("AAA", 99.0),
            ("HALTED", 1.0),
            ("HALTED", 99.0),
            ("NEW", 99.0),
        ],
    )
    assert "GreaterThanOrEqual(trade_date,2024-04-02)" in get_executed_plan(result_df)


def test_feed_is_partitioned_by_date_and_accepts_late_data(spark, data_dir, out_dir):
    ten_days_later = NOON + int(timedelta(days=10).total_seconds())
    append_input_file(
        data_dir,
        "articles",
        [
            make_article(1, "first"),
            make_article(2, "second", ten_days_later, datetime(2024, 4, 12, 13)),
        ],
    )
    stream_feed_news(spark, data_dir, out_dir)
    append_input_file(
        data_dir,
        "articles",
        [make_article(3, "on an old day"), make_article(4, "second", ten_days_later)],
    )
    news_df = stream_feed_news(spark, data_dir, out_dir)
    assert_rows_equal(
        news_df.select("title"), [("first",), ("second",), ("on an old day",)]
    )
    partitions = sorted(path.name for path in Path(out_dir, "news").glob("news_date=*"))
    assert partitions == ["news_date=2024-04-02", "news_date=2024-04-12"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_malformed_response_is_quarantined(spark, data_dir, out_dir):
    fetched = datetime(2024, 4, 3)
    valid_json = f'[{{"datetime": {NOON}, "headline": "kept"}}]'
    append_input_file(
        data_dir,
        "news_responses",
        [(1, "AAA", fetched, valid_json), (2, "BBB", fetched, valid_json[:-2])],
    )
    assert stream_response_ingest(spark, data_dir, out_dir).count() == 1
    quarantine = VersionedOutput(spark, f"{out_dir}/failed_replies")
    failed_responses = KeyedTable(
        quarantine, "response_id bigint, ticker string", ["response_id"]
    )
    assert_rows_equal(failed_responses.read(), [(2, "BBB")])
