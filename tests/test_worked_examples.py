"""Test report jobs against hand-computed results on small synthetic tables, including ties and edge cases."""

import math
from datetime import date, datetime

import pytest

from headline_signals.jobs import JOBS
from tests.helpers import assert_rows_equal, append_input_file
from tests.odd_rows import epoch_seconds


def april_date(day):
    """Return the given day of April 2024. April 1 is a Monday."""
    return date(2024, 4, day)


def fetch_time(day):
    return datetime(2024, 4, day)


def titles(n):
    return " ".join(f"t{i}" for i in range(n))


# Daily returns: AAA +1% on the 2nd, +100% on the 3rd, -50% on the 5th. BBB +100% on the 3rd, none on the 5th. No ticker
# has a bar on the 4th, and BBB has none on the 2nd. AAA's close on the 3rd was loaded as 101, then restated as 202.
CLOSES = [
    *(
        ("AAA", day, close)
        for day, close in ((1, 100.0), (2, 101.0), (3, 101.0), (3, 202.0), (5, 101.0))
    ),
    *(("BBB", day, close) for day, close in ((1, 10.0), (3, 20.0), (5, None))),
]
# Headline counts per ticker and day, published at one-minute intervals from 19:58 UTC. The exchange closes at 20:00 UTC.
HEADLINES = {
    **{("AAA", day): n for day, n in ((2, 5), (3, 7), (4, 1), (5, 5), (6, 2), (30, 5))},
    **{("BBB", day): n for day, n in ((2, 3), (3, 5), (5, 1))},
    ("CCC", 29): 5,
}

PAGES = [
    (
        1,
        "list",
        fetch_time(1),
        "<table><tr><th>Symbol<th>Sector<tr><td>AAA<td>Old<tr><td>B.B<td>Banks",
    ),
    (2, "list", fetch_time(2), "<h1>Error"),
    (
        4,
        "list",
        fetch_time(3),
        "<table><tr><th>Sector<th>Symbol<tr><td>Tech<td>AAA<tr><td><td>DDD<tr><td>x<td>AAA",
    ),
    (3, "list", fetch_time(3), "<table><tr><th>Symbol<tr><td>AAA<tr><td>EEE"),
]
ITEM = f'{{"datetime": {epoch_seconds(2024, 4, 1)}, "headline": "a"}}'
RESPONSES = [
    (
        1,
        "AAA",
        fetch_time(2),
        f'[{ITEM}, {ITEM}, {{"datetime": 5, "headline": "too old"}}]',
    ),
    (2, "AAA", fetch_time(1), "[]"),
    (3, "B-B", fetch_time(1), "[]"),
    (4, "B-B", fetch_time(1), '{"error": "limit"}'),
    (5, "DDD", fetch_time(9), "[]"),
]
DOWNLOAD = "Price,Close,Volume\nTicker,A,A\nDate,,\n2024-04-01,1,7\n2024-04-01 23:00-04:00,2,8\n2024-04-02,NaN,0.5\nbye"

TEXTS = [("Gain gain stock", 1)] * 4 + [
    ("gain stock rare", -1),
    ("stock", -1),
    ("gain", 7),
    ("", 0),
]

CONFIDENT_LOGITS = {0: [800.0, 0.0, 0.0], 1: [0.0, 800.0, 0.0], 2: [0.0, 0.0, 800.0]}
TIED_LOGITS = [800.0, 0.0, 800.0]
# Rows are (sample, candidate, epoch, split, true label, logits). Candidate 1 scores highest, with epochs 2 and 3 tied.
SCORES = [
    (0, 1, 1, "val", 0, CONFIDENT_LOGITS[1]),
    (0, 1, 2, "val", 0, CONFIDENT_LOGITS[0]),
    (0, 1, 3, "val", 0, CONFIDENT_LOGITS[0]),
    (1, 1, 2, "test", 2, TIED_LOGITS),
    (2, 1, 2, "test", 2, CONFIDENT_LOGITS[2]),
    (2, 1, 2, "test", 2, CONFIDENT_LOGITS[2]),
    (3, 1, 2, "test", 0, TIED_LOGITS),
    (4, 1, 2, "test", 0, [1.0, math.nan, 0.0]),
    (1, 1, 3, "test", 2, CONFIDENT_LOGITS[2]),
    (0, 2, 1, "val", 0, CONFIDENT_LOGITS[2]),
    (1, 2, 1, "test", 2, CONFIDENT_LOGITS[2]),
    (2, 2, 1, "test", 2, CONFIDENT_LOGITS[1]),
]
STEPS = [
    (1, 1, 1, 16, 1.0),
    (1, 1, 1, 16, 1.0),
    (2, 1, 1, 1, 2.0),
    (3, 1, 1, 16, math.inf),
    (4, 1, 4, 16, None),
]

# Maps each job name to (filter condition, expected rows).
EXAMPLES = {
    "ticker_universe": (
        "true",
        [
            ("AAA", "Tech", 3, fetch_time(3)),
            ("B-B", "Banks", 1, fetch_time(1)),
            ("DDD", None, 1, fetch_time(3)),
            ("EEE", None, 1, fetch_time(3)),
        ],
    ),
    "universe_changes": (
        "true",
        [
            (1, "AAA", "list", fetch_time(1), "added"),
            (1, "B-B", "list", fetch_time(1), "added"),
            (3, "B-B", "list", fetch_time(3), "removed"),
            (3, "EEE", "list", fetch_time(3), "added"),
            (4, "EEE", "list", fetch_time(3), "removed"),
            (4, "DDD", "list", fetch_time(3), "added"),
        ],
    ),
    "source_coverage": (
        "true",
        [
            ("AAA", "ok", 2, 3),
            ("B-B", "error", 0, 0),
            ("DDD", "empty", 0, 0),
            ("EEE", "not_requested", 0, 0),
        ],
    ),
    "collect_news": ("true", [(april_date(1), "AAA", 1, "a")]),
    "price_download_bars": (
        "true",
        [
            (1, april_date(1), "AAA", None, None, None, 2.0, 8),
            (1, april_date(2), "AAA", None, None, None, None, None),
        ],
    ),
    "bar_validation": (
        "true",
        [
            (2, "superseded", "AAA", april_date(3)),
            (7, "missing_close", "BBB", april_date(5)),
            (20, "nonpositive_close", "X", april_date(1)),
            (20, "close_outside_range", "X", april_date(1)),
            (20, "negative_volume", "X", april_date(1)),
            (21, "inverted_range", "Y", april_date(1)),
        ],
    ),
    "bar_gaps": ("true", [("BBB", april_date(3), april_date(1), 1)]),
    "restated_labels": (
        "true",
        [("AAA", april_date(3), 0, 1), ("AAA", april_date(5), 0, -1)],
    ),
    "missing_price_reasons": (
        "true",
        [
            ("weekend", 2, 1),
            ("holiday", 11, 3),
            ("no_ticker", 0, 0),
            ("no_bar", 3, 1),
            ("no_return", 1, 1),
        ],
    ),
    "next_session_labels": (
        "seq IN (11, 12, 32, 60, 72)",
        [
            (11, april_date(3), "AAA", april_date(3), 1.0, 1),
            (12, april_date(3), "AAA", april_date(5), -0.5, -1),
            (32, april_date(5), "AAA", None, None, None),
            (60, april_date(2), "BBB", april_date(3), 1.0, 1),
            (72, april_date(3), "BBB", april_date(5), None, None),
        ],
    ),
    "price_request_ranges": (
        "true",
        [
            (
                ticker,
                n_news,
                "2024-03-28",
                "2024-05-01",
                1711584000,
                1714521600,
                n_bar_days,
            )
            for ticker, n_news, n_bar_days in (
                ("AAA", 25, 4),
                ("BBB", 9, 3),
                ("CCC", 5, 0),
            )
        ],
    ),
    "news_with_prices": (
        "seq IN (0, 20)",
        [
            (0, april_date(2), "AAA", "t0", 1.0, 0.01, 0),
            (20, april_date(4), "AAA", "t0", None, None, None),
        ],
    ),
    "stage_row_counts": (
        "true",
        [
            (1, "raw", 41),
            (2, "clean", 40),
            (3, "distinct", 39),
            (4, "labelled", 22),
            (5, "ticker_days", 4),
            (6, "dataset", 4),
        ],
    ),
    "ticker_days": (
        "ticker = 'BBB'",
        [(april_date(3), "BBB", 5, titles(5), 10.0, 1.0, 1)],
    ),
    "dataset_preview": (
        "row_no > 2",
        [
            (3, april_date(3), "BBB", titles(5), 10.0, 1.0, 1),
            (4, april_date(5), "AAA", titles(5), -101.0, -0.5, -1),
        ],
    ),
    "class_balance_by_threshold": (
        "min_articles >= 5 AND var_class = 1",
        [(5, 1, "UP", 2, 4, 50.0), (7, 1, "UP", 1, 1, 100.0), (10, 1, "UP", 0, 0, 0.0)],
    ),
    "label_band_sweep": (
        "band_bp <= 100 AND min_articles IN (5, 10)",
        [(50, 5, 1, 0, 3), (100, 5, 1, 1, 2), (50, 10, 0, 0, 0), (100, 10, 0, 0, 0)],
    ),
    "sector_class_balance": (
        "true",
        [("Tech", 1, 1, 1, 1, "AAA", 1.0), ("unknown", 1, 0, 0, 1, "BBB", 1.0)],
    ),
    "top_movers_with_headlines": (
        "true",
        [
            (april_date(3), 1, 1, "AAA", 1.0, titles(7)),
            (april_date(3), 1, 2, "BBB", 1.0, titles(5)),
            (april_date(5), -1, 1, "AAA", -0.5, titles(5)),
        ],
    ),
    "news_volume_vs_move": (
        "true",
        [(5, 3, 1.51 / 3, 0.5, 2 / 3), (7, 1, 1.0, 1.0, 1.0)],
    ),
    "news_volume_spikes": ("true", [(april_date(30), "AAA", 5, 20, None)]),
    "returns_around_busy_days": (
        "event_class = 1",
        [(1, -1, 1, 0.01, 0.01), (1, 0, 2, 1.0, 1.0), (1, 1, 1, -0.5, 0.5)],
    ),
    "previous_class_baseline": (
        "n > 0 OR previous_class = -1",
        [
            (0, 1, 1, 1.0),
            (1, -1, 1, 1.0),
            (-1, -1, 0, 0.0),
            (-1, 0, 0, 0.0),
            (-1, 1, 0, 0.0),
        ],
    ),
    "class_keywords": (
        "true",
        [
            (1, 1, "gain", 4, 1, math.log(5)),
            (1, 2, "stock", 4, 2, math.log(5 / 3)),
            (-1, 1, "stock", 2, 4, math.log(3 / 5)),
            (-1, 2, "gain", 1, 4, math.log(1 / 5)),
        ],
    ),
    "argmax_predictions": (
        "sample_id >= 2 AND candidate_id = 1",
        [
            (1, 2, 2, "test", 2, 1, "UP", 1.0),
            (1, 2, 3, "test", 0, -1, "DOWN", 0.5),
            (1, 2, 4, "test", *[None] * 4),
        ],
    ),
    "training_history": (
        "true",
        [
            (1, 1, 2, 1, 1.5, 0.0, False),
            (1, 2, 0, 0, None, 1.0, True),
            (1, 3, 0, 0, None, 1.0, False),
            (1, 4, 0, 1, None, None, False),
            (2, 1, 0, 0, None, 0.0, False),
        ],
    ),
    "best_checkpoints": ("true", [(1, 2, 1, 1.0, 3, 2 / 3), (2, 1, 1, 0.0, 2, 1 / 3)]),
    "confusion_matrices": (
        "candidate_id = 1 AND split_name = 'test' AND actual = 'UP'",
        [
            (1, "test", "UP", "DOWN", 1),
            (1, "test", "UP", "FLAT", 0),
            (1, "test", "UP", "UP", 1),
        ],
    ),
    "scores_by_slice": (
        "candidate_id = 1",
        [
            (1, "ticker", "T0", 1, 1.0, 1.0),
            (1, "ticker", "T1", 2, 0.5, 1 / 3),
            (1, "month", "2023-01", 2, 0.5, 1 / 3),
            (1, "month", "2023-02", 1, 1.0, 1.0),
        ],
    ),
    "candidate_agreement": ("true", [(1, 2, 9, 2, 0, 1, 1, 0.0)]),
    "ensemble_predictions": (
        "true",
        [
            (9, 1, 2, 0.25, 0.0, 0.75, 2),
            (9, 2, 2, 0.0, 0.5, 0.5, 1),
            (9, 3, 1, 0.5, 0.0, 0.5, 0),
        ],
    ),
    "directional_precision_by_confidence": (
        "candidate_id = 1 AND min_confidence_pct IN (50, 60)",
        [
            (1, "DOWN", 50, 2, 1, 0.5, 1.0),
            (1, "DOWN", 60, 0, 0, 0.0, 0.0),
            (1, "UP", 50, 1, 1, 1.0, 0.5),
            (1, "UP", 60, 1, 1, 1.0, 0.5),
        ],
    ),
    "class_auc": (
        "epoch_no = 2 AND split_name = 'test'",
        [
            (1, 2, "test", 0, 1, 2, 0.75),
            (1, 2, "test", 1, 0, 3, None),
            (1, 2, "test", 2, 2, 1, 0.75),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    ingested_at = datetime(2024, 5, 1)
    articles = [
        (
            10 * i + j,
            ticker,
            None,
            epoch_seconds(2024, 4, day, 19) + 60 * (58 + j),
            f"t{j}",
            None,
            ingested_at,
        )
        for i, ((ticker, day), count) in enumerate(HEADLINES.items())
        for j in range(count)
    ]
    append_input_file(
        input_dir,
        "articles",
        [
            *articles,
            articles[0],
            (999, "AAA", None, None, "no time", None, ingested_at),
        ],
    )
    bars = [
        (i, ticker, april_date(day), None, None, None, close, None, ingested_at)
        for i, (ticker, day, close) in enumerate(CLOSES)
    ]
    hlcv_by_ticker = {
        "X": (2.0, 1.0, 0.0, -1),
        "Y": (1.0, 2.0, 9.0, 0),
        "Z": (1.0, 1.0, 1.0, 0),
    }
    append_input_file(
        input_dir,
        "daily_bars",
        bars
        + [
            (i, ticker, april_date(1), None, *hlcv_by_ticker[ticker], ingested_at)
            for i, ticker in enumerate(hlcv_by_ticker, 20)
        ],
    )
    append_input_file(input_dir, "universe_pages", PAGES)
    append_input_file(input_dir, "news_responses", RESPONSES)
    append_input_file(input_dir, "price_downloads", [(1, "AAA", ingested_at, DOWNLOAD)])
    append_input_file(
        input_dir,
        "labelled_days",
        [
            (i, date(2023, 1 + i // 3, 1), f"T{i % 2}", *row)
            for i, row in enumerate(TEXTS)
        ],
    )
    append_input_file(input_dir, "candidates", [(1, 9, "one", 1), (2, 9, "two", 2)])
    append_input_file(input_dir, "eval_logits", SCORES)
    return append_input_file(input_dir, "train_steps", STEPS)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_computed_rows(spark, worked_dir, name):
    condition, expected = EXAMPLES[name]
    assert_rows_equal(JOBS[name](spark, worked_dir).filter(condition), expected)


def test_class_distribution_omits_absent_classes(spark, worked_dir):
    distribution_df = JOBS["class_distribution"](spark, worked_dir)
    assert_rows_equal(
        distribution_df.drop("display"),
        [(-1, 0, "DOWN", 2, 100 / 3), (1, 2, "UP", 4, 200 / 3)],
    )
    assert distribution_df.collect()[-1].display.split() == [
        "UP",
        "(+1)",
        ":",
        "4",
        "(66.7%)",
    ]


def test_request_windows_resume_from_last_response_or_use_full_lookback(
    spark, worked_dir, data_dir
):
    full_lookback = (None, date(2024, 1, 3))
    windows = {
        "AAA": (april_date(2), april_date(2)),
        "B-B": (april_date(1), april_date(1)),
        "DDD": full_lookback,
        "EEE": full_lookback,
    }
    expected = [(ticker, *window, april_date(5)) for ticker, window in windows.items()]
    assert_rows_equal(
        JOBS["news_request_windows"](spark, worked_dir, as_of="2024-04-05"), expected
    )

    append_input_file(data_dir, "universe_pages", PAGES)
    initial_windows = JOBS["news_request_windows"](
        spark, append_input_file(data_dir, "news_responses", [])
    ).collect()
    assert [(row.request_to - row.request_from).days for row in initial_windows] == [
        93
    ] * 4
    assert abs((initial_windows[0].request_to - date.today()).days) <= 1
