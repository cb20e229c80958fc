"""Tests for prediction explanations, backtesting, vocabulary drift and model promotion, using synthetic headlines."""

import math
from datetime import date, datetime

import pytest
from pyspark.ml import PipelineModel

from headline_signals.models.scoring import score, stored_model
from headline_signals.plans import serving
from headline_signals.plans.samples import load_archive_samples
from headline_signals.sources.outputs import VersionedOutput
from headline_signals.sources.tables import create_dataframe
from tests.helpers import (
    assert_rows_equal,
    append_input_file,
    reported,
    read_output,
    get_output_version,
)
from tests.odd_rows import epoch_seconds

VERBS = {-1: "falls", 0: "holds", 1: "rises"}
ARCHIVE = [
    (i, date(2024, 3, 8), "AAA", f"stock {VERBS[i % 3 - 1]}", i % 3 - 1)
    for i in range(30)
]


def make_articles(first_seq, ticker, day, titles, received=None):
    received = received or datetime(day.year, day.month, day.day, 9)
    published = epoch_seconds(day.year, day.month, day.day, 8)
    return [
        (seq, ticker, None, published, title, None, received)
        for seq, title in enumerate(titles, start=first_seq)
    ]


def make_five_titles(verb):
    return [f"{verb} {n}" for n in range(5)]


def make_bars(closes):
    return [
        (bar_id, *key, None, None, None, close, None, datetime(2024, 7, 1))
        for bar_id, (*key, close) in enumerate(closes)
    ]


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory):
    archive_dir = append_input_file(
        tmp_path_factory.mktemp("archive"), "labelled_days", ARCHIVE
    )
    stored_model(
        VersionedOutput(spark, f"{archive_dir}/model"),
        load_archive_samples(spark, archive_dir),
        "logistic_regression",
        archive_dir,
    )
    return f"{archive_dir}/model"


def test_headline_influence_matches_leave_one_out_scoring_of_full_text(
    spark, data_dir, model_dir
):
    titles_by_ticker = {
        "AAA": ["stock rises", "?!", "other", "more", "last"],
        "HOT": [
            *(f"w{n}" for n in range(128)),
            "falls",
            "rises",
            *(f"x{n}" for n in range(70)),
        ],
        "LONG": ["w " * 200 + "end", "holds", "a", "b", "c"],
    }
    for i, (ticker, titles) in enumerate(
        {**titles_by_ticker, "QUIET": ["rises"]}.items()
    ):
        append_input_file(
            data_dir,
            "articles",
            make_articles(1000 * i, ticker, date(2024, 4, 2), titles),
        )
    texts = [
        (
            t,
            omitted,
            " ".join(title for title in titles_by_ticker[t] if title != omitted),
        )
        for t in titles_by_ticker
        for omitted in [None, *titles_by_ticker[t]]
    ]
    model = PipelineModel.load(VersionedOutput(spark, model_dir).current_path())
    ablations_df = create_dataframe(
        spark, texts, "ticker string, left_out string, titles string"
    )
    predictions = {row[:2]: row for row in score(model, ablations_df).collect()}

    rows = serving.headline_influence(spark, data_dir, model_dir=model_dir).collect()
    assert len(rows) == sum(map(len, titles_by_ticker.values()))
    for row in rows:
        baseline = predictions[row.ticker, None]
        ablated = predictions[row.ticker, row.title]
        ablated_prob = ablated[3 + baseline.prediction]
        expected = (
            baseline.predicted_class,
            baseline.confidence,
            ablated.predicted_class,
            ablated_prob,
            baseline.confidence - ablated_prob,
        )
        assert row[4:] == pytest.approx(expected, abs=1e-12)
    assert {row.class_without for row in rows if row.title == "w7"} == {-1}


def test_backtest_uses_only_articles_received_before_market_close(
    spark, data_dir, out_dir, model_dir, caplog
):
    # Daylight saving time begins between Friday and Monday, moving the market close from 21:00 to 20:00 UTC.
    friday = date(2024, 3, 8)
    monday = date(2024, 3, 11)
    later_day = date(2024, 3, 20)
    feed = [
        (
            "AAA",
            friday,
            make_five_titles("rises"),
            datetime(2024, 3, 8, 20, 59, 59, 999_999),
        ),
        ("AAA", friday, ["falls"], datetime(2024, 3, 8, 21)),
        ("BBB", friday, make_five_titles("falls")),
        ("CCC", friday, make_five_titles("holds")),
        ("UNPRICED", friday, make_five_titles("rises")),
        ("AAA", monday, make_five_titles("falls"), datetime(2024, 3, 11, 19, 59)),
        ("BBB", monday, make_five_titles("rises"), datetime(2024, 3, 11, 20)),
        ("CCC", monday, make_five_titles("rises")),
    ]
    append_input_file(
        data_dir,
        "articles",
        [row for i, batch in enumerate(feed) for row in make_articles(10 * i, *batch)],
    )
    closes = {"AAA": [100.0, 150.0, 300.0], "BBB": [100.0, 75.0], "CCC": [100.0, None]}
    append_input_file(
        data_dir,
        "daily_bars",
        make_bars(
            (t, *bar)
            for t in closes
            for bar in zip((friday, monday, later_day), closes[t])
        ),
    )
    assert_rows_equal(
        serving.backtest_calls(spark, data_dir, out_dir, model_dir),
        [
            (friday, "AAA", 5, 1, monday, 0.5, 0.5, 0.25, 0.375),
            (friday, "BBB", 5, -1, monday, -0.25, -0.5, 0.125, 0.375),
            (friday, "CCC", 5, 0, monday, None, 0.0, 0.0, 0.375),
            (monday, "AAA", 5, -1, later_day, 1.0, -0.5, -0.5, -0.125),
            (monday, "CCC", 5, 1, None, None, 0.5, 0.0, -0.125),
        ],
    )
    expected_daily_pnl = [
        (friday, 1, 1, 0, 0.375, 0.375),
        (monday, 1, 1, 1, -0.5, -0.125),
    ]
    assert_rows_equal(read_output(spark, out_dir, "daily_results"), expected_daily_pnl)
    assert reported(spark, out_dir, "backtest")["calls_without_next_return"] == 1
    assert "learned days through 2024-03-08" in caplog.text


def test_drift_is_zero_for_identical_vocabulary_and_one_for_disjoint_vocabulary(
    spark, data_dir
):
    archive = [
        (1, date(2023, 1, 2), "AAA", "Up, down", 0),
        (2, date(2023, 1, 2), "AAA", "new", 7),
    ]
    append_input_file(data_dir, "labelled_days", archive)
    punctuation = ["!", "?", "-", "+"]
    feed = {
        7: ["DOWN up", *punctuation],
        8: ["new", *punctuation],
        15: ["up new", *punctuation],
        22: ["=", *punctuation],
        29: punctuation,
    }
    append_input_file(
        data_dir,
        "articles",
        [
            row
            for day in feed
            for row in make_articles(10 * day, "AAA", date(2024, 4, day), feed[day])
        ],
    )
    expected_weeks = [
        (1, 1, 2, 0, 0.0, "down"),
        (8, 1, 1, 1, 1.0, "new"),
        (15, 1, 2, 1, 0.5, "new"),
        (22, 1, 0, 0, None, None),
    ]
    assert_rows_equal(
        serving.feed_wording_drift(spark, data_dir),
        [(date(2024, 4, day), *rest) for day, *rest in expected_weeks],
    )


def write_market_data(data_dir, verbs):
    """Write the archive, plus the same three signals and price moves for the cutoff date and the day before."""
    days = [
        (date(2024, 4, 29), date(2024, 4, 30), "OLD"),
        (date(2024, 4, 30), date(2024, 5, 1), "NEW"),
    ]
    cases = [
        (prev_day, day, f"{prefix}{move}", move)
        for prev_day, day, prefix in days
        for move in verbs
    ]
    append_input_file(data_dir, "labelled_days", ARCHIVE)
    for i, (_, day, ticker, move) in enumerate(cases):
        append_input_file(
            data_dir,
            "articles",
            make_articles(10 * i, ticker, day, make_five_titles(verbs[move])),
        )
    closes = [
        bar
        for prev_day, day, ticker, move in cases
        for bar in ((ticker, prev_day, 10.0), (ticker, day, 10.0 + move))
    ]
    append_input_file(data_dir, "daily_bars", make_bars(closes))


def test_better_model_is_promoted_exactly_once_after_interruption(
    spark, data_dir, out_dir, monkeypatch
):
    write_market_data(data_dir, {-1: "tanks", 0: "idles", 1: "moons"})
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(serving, "_serve")
        serving.retrain_and_promote(spark, data_dir, out_dir, candidate="naive_bayes")
    initial_version = VersionedOutput(spark, f"{out_dir}/model").current()
    for _ in range(2):
        result_df = serving.retrain_and_promote(
            spark, data_dir, out_dir, candidate="naive_bayes"
        )
        assert_rows_equal(
            result_df,
            [
                (
                    date(2024, 5, 1),
                    f"NEW{move}",
                    move,
                    -1,
                    move,
                    30,
                    3,
                    1 / 6,
                    1.0,
                    True,
                )
                for move in VERBS
            ],
        )
        assert [
            get_output_version(spark, out_dir, name)
            for name in ("model", "retrained_model")
        ] == [2, 1]
    unseen_word_prediction = score(
        PipelineModel.load(initial_version.path),
        create_dataframe(spark, [("moons",)], "titles string"),
    ).first()
    assert math.isclose(unseen_word_prediction.confidence, 1 / 3)


def test_model_with_equal_f1_is_not_promoted(spark, data_dir, out_dir):
    write_market_data(data_dir, VERBS)
    serving.retrain_and_promote(spark, data_dir, out_dir)
    assert reported(spark, out_dir, "promotion") == {
        "serving_f1": 1.0,
        "retrained_f1": 1.0,
        "promoted": False,
    }
    assert get_output_version(spark, out_dir, "model") == 1
