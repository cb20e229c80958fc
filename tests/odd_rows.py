"""Edge-case rows for every input table. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from itertools import count, product

FIRST_ID = 1_000_000

TITLES = [
    'Chief says "up", again',
    '""',
    '"',
    "back\\slash\\",
    '\\"quoted\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "N/A",
    "null",
    "#1 in sales",
    "nul\x00inside",
    "​",
    "﻿marked",
    "Café opens",
    "Café opens",
    "CAFÉ OPENS",
    "📈 ?!",
    "　\x1f padded \xa0\x85",
    "padded",
]


def epoch_seconds(*datetime_args):
    """Return epoch seconds for a UTC time given as ``datetime`` positional arguments."""
    return int(datetime(*datetime_args, tzinfo=timezone.utc).timestamp())


def articles():
    ids = count(FIRST_ID, 50_000)
    rows = []

    def add_article(
        ticker, published, headline, received=datetime(2024, 4, 20, 9), article_id=None
    ):
        rows.append(
            (next(ids), ticker, article_id, published, headline, None, received)
        )

    for title in [*TITLES, None, "", " \t "]:
        add_article("ODD", epoch_seconds(2024, 4, 2, 12), title)
    # Both boundaries of the lookback window, plus invalid timestamps.
    for published in (
        epoch_seconds(2024, 4, 21),
        epoch_seconds(2024, 4, 21) - 1,
        None,
        0,
        -1,
        2**63 - 1,
        -(2**63),
        1712059200000,
    ):
        add_article("ODD", published, "edge")
    for published in (epoch_seconds(2024, 3, 1), epoch_seconds(2024, 3, 1) - 1):
        add_article(
            "ODD", published, "old edge", datetime(2024, 6, 2, 23, 59, 59, 999999)
        )
    # At market close and one second earlier: before and after the DST change, and after the last bar.
    for market_close in (
        epoch_seconds(2024, 3, 8, 21),
        epoch_seconds(2024, 3, 11, 20),
        epoch_seconds(2024, 4, 19, 20),
    ):
        add_article("ODD", market_close - 1, "before the bell")
        add_article("ODD", market_close, "at the bell")
    for day, i in product(range(3, 13), range(5)):
        add_article(
            "ODD",
            epoch_seconds(2024, 4, day, 23) + 1800 * i + (day == 7) * i,
            f"story {i}",
        )
        add_article("odd", epoch_seconds(2024, 4, day, 12), f"story {i}")
        add_article("", epoch_seconds(2024, 4, day, 12), f"?{'!' * i}")
    # A late-arriving article that predates all others moves the start of the price range earlier.
    for i in range(5):
        add_article(
            "HALT",
            epoch_seconds(2024, 2, 27, 12),
            f"resumes {i}",
            datetime(2024, 2, 27, 13),
        )
    add_article(
        "HALT", epoch_seconds(2024, 2, 3, 12), "long overlooked", datetime(2024, 5, 2)
    )
    add_article(
        "ODD", epoch_seconds(2024, 4, 2, 12), "late addition", datetime(2024, 5, 1)
    )
    # A chain of co-mentioned tickers, plus an article that mentions all of them.
    chain = ["￮", "😀", "L3", "L1", "L4", "L0", "L2"]
    for edge_idx, article_idx in product(range(len(chain) - 1), range(3)):
        for ticker in chain[edge_idx : edge_idx + 2]:
            add_article(
                ticker,
                None,
                None,
                article_id=FIRST_ID
                + 10 * edge_idx
                + article_idx // (1 + (edge_idx == 3)),
            )
    for ticker in [*chain, "ODD", "ZQVEX"]:
        add_article(ticker, None, None, article_id=2 * FIRST_ID)
    return rows + rows[::3]


def daily_bars():
    ids = count(FIRST_ID)
    rows = []

    def add_bar(ticker, day, close, high=None, low=None, volume=None, loaded=None):
        loaded = loaded or datetime(day.year, day.month, day.day, 22)
        rows.append((next(ids), ticker, day, None, high, low, close, volume, loaded))

    closes = [
        100.0,
        101.0,
        100.0,
        99.0,
        None,
        50.0,
        math.nan,
        0.0,
        5.0,
        -5.0,
        -5.0,
        math.inf,
        7.0,
        8.0,
    ]
    for offset, close in enumerate(closes):
        add_bar(
            "ODD", date(2024, 4, 1) + timedelta(offset), close, 100.0, 5.0, offset - 1
        )
        add_bar("", date(2024, 4, 1) + timedelta(offset), 1.0 + offset)
        add_bar(
            "odd",
            date(2024, 4, 1) + timedelta(offset),
            10.0 + offset % 3,
            9.0,
            [11.0, math.nan, None][offset % 3],
        )
    for day in (
        date(2024, 3, 7),
        date(2024, 3, 8),
        date(2024, 3, 11),
        date(2024, 3, 12),
    ):
        add_bar("ODD", day, float(day.day))
    for day, close in ((4, None), (8, 30.0), (8, 31.0), (11, 11.0)):
        add_bar("odd", date(2024, 4, day), close, loaded=datetime(2024, 5, 20))
    add_bar("HALT", date(2024, 1, 28), 1.0)
    add_bar("HALT", date(2024, 1, 30), 10.0)
    add_bar("HALT", date(2024, 2, 27), 20.0)
    add_bar("LONE", date(2024, 4, 2), 1.0)
    return rows


def news_responses():
    noon = epoch_seconds(2024, 4, 2, 12)
    items = [{"datetime": noon, "headline": title} for title in TITLES]
    mistyped_items = [
        {"datetime": str(noon), "headline": 5},
        {"datetime": float(noon), "headline": ["a"]},
        {"datetime": 2**63, "headline": {"headline": "nested"}},
        {"datetime": -(2**63), "headline": True},
        {"datetime": {"é": 1, "è": 2}, "headline": {"é": 1, "è": 2}},
        {"datetime": noon, "headline": "5"},
        {"datetime": noon, "headline": "[vidéo]"},
        {"Datetime": noon, "Headline": "other case"},
        {"datetime": None, "headline": None},
        {},
    ]
    payloads = [
        json.dumps(items[5:]),
        json.dumps(items[::-1], ensure_ascii=False),
        json.dumps(mistyped_items),
        json.dumps(
            [3, None, json.dumps(items[0]), [items[0]], items[1], *mistyped_items]
        ),
        f" \n{json.dumps(items[:1])}\n",
        json.dumps(items)[:-30],
        f"{json.dumps(items)} trailing",
        f"{json.dumps(items)}}}",
        "[{'datetime': 1, 'headline': 'single quotes'}]",
        json.dumps(items[0]),
        "null",
        "",
        None,
        "[]",
    ]
    tickers = ("ODD", "UNLISTED")
    ids = count(FIRST_ID, 40)
    return [
        (next(ids), ticker, datetime(2024, 4, 20), payload)
        for payload in payloads
        for ticker in tickers
    ]


def universe_pages():
    pages = [
        "<table><tr><th>Sector<th>Symbol<tr><td>Oil &amp; Gas<td>&nbsp;<b>ODD</b><tr><td>Other<td>ODD<tr><td><td>odd",
        "<TABLE><TR><TH>Symbol</TH></TR><TR><TD>A&#46;B.C</TD></TR><TR><TD> </TD></TR><TR><TD>ODD</TD></TR></TABLE>",
        "<table><tr><td>Notice</td></tr></table><table><tr><th>Symbol<tr><td>HIDDEN</table>",
        "<!-- <table><tr><th>Symbol<tr><td>OLD</table> -->"
        "<table><tr><th>Name<th>Symbol<tr><td>x<td>odd<tr><td>y</table>",
        "",
        None,
    ]
    return [
        (FIRST_ID + i, "odd list", datetime(2024, 4, 1 + i // 2), html)
        for i, html in enumerate(pages)
    ]


def news_files():
    header = "Date,Ticker,Title"
    quoted_records = "".join(
        '2024-04-02,ODD,"{}"\r\n'.format(title.replace('"', '""')) for title in TITLES
    )
    invalid_records = [
        "2024-02-30,ODD,x",
        "2024-4-2,ODD,x",
        " 2024-04-02,ODD,x",
        "2024-04-02,,",
        '2024-04-02,ODD,""',
        '""',
        " ",
    ]
    csv_texts = [
        f"﻿{header}\r\n{quoted_records}",
        "\n\n".join(
            [
                "",
                '"Date","Ticker","Title"',
                *invalid_records,
                "a,b",
                "a,b,c,d",
                "2024-04-06,NA, padded ",
            ]
        ),
        f'{header}\n2024-04-02,ODD,"cut ""off',
        f"{header},More\n2024-04-02,ODD,x,y",
        header,
        "",
        None,
    ]
    return [(FIRST_ID + i, f"odd_{i}.csv", text) for i, text in enumerate(csv_texts)]


def price_downloads():
    csv_texts = [
        "Date,Close,Close,Volume\r\n2024-04-01,100.0,1,5\r\n2024-04-05,1e2,1,1.5\r\n"
        "2024-04-02,7,1,\r\n2024-04-02,8,1,-3",
        "Price,Low,Close\nTicker,ODD,ODD\nDate,,\n2024-04-02 23:00:00-04:00,NaN,9\n"
        "2024-04-31,1,1\n2024-05-01,inf,2d\nend",
        "Date,close\n2024-04-03,1\n2024-04-04,1,1",
        "Date,Close",
        "",
        None,
    ]
    return [
        (FIRST_ID + i, "ODD", datetime(2024, 6, 14), text)
        for i, text in enumerate(csv_texts)
    ]


def labelled_days():
    texts = [
        *TITLES,
        " ",
        "",
        None,
        "<|endoftext|> x² 市況 don't",
        "long " * 400 + "tail",
    ]
    days = (date(2023, 2, 1), date(2023, 9, 30), date(2023, 10, 1))
    rows = product(texts, days, (-1, 1, 7, None))
    return [
        (FIRST_ID + i, day, "ODD", text, var_class)
        for i, (text, day, var_class) in enumerate(rows)
    ]


def candidates():
    return [
        (901, 9, "twin, late", 2),
        (902, 9, "twin", 1),
        (903, 9, "always wrong", 3),
        (904, 9, "never validated", 4),
    ]


def eval_logits():
    rng = random.Random(5)
    rows = []
    for sample_id in range(FIRST_ID, FIRST_ID + 40):
        split, label = rng.choice(["val", "test", "train"]), rng.choice([0, 0, 2, 5])
        logits = [800.0 + rng.choice([0, 0, 1, 40]) for _ in range(3)]
        rows += [
            (sample_id, candidate_id, epoch_no, split, label, logits)
            for candidate_id in (901, 902, 999)
            for epoch_no in (1, 2)
        ]
        rows.append((sample_id, 903, 1, "val", 0, [0.0, 0.0, 1.0]))
        rows.append((sample_id, 904, 1, "test", label, logits))
    invalid_logits = [
        None,
        [],
        [1.0, 2.0],
        [1.0, 2.0, 3.0, 4.0],
        [1.0, None, 0.0],
        [math.nan] * 3,
        [-math.inf, 0.0, 0.0],
    ]
    rows += [
        (FIRST_ID + i, 901, 3, "val", 0, logits)
        for i, logits in enumerate(invalid_logits)
    ]
    return rows + rows[::4]


def train_steps():
    losses = [
        (901, 1, 0.5),
        (901, 1, 1.5),
        (901, 1, None),
        (901, 4, math.nan),
        (904, 1, -math.inf),
    ]
    rows = [
        (FIRST_ID + i, candidate_id, epoch_no, 1 + i, loss)
        for i, (candidate_id, epoch_no, loss) in enumerate(losses)
    ]
    return rows + rows[:1]


TABLES = (
    articles,
    daily_bars,
    news_responses,
    universe_pages,
    news_files,
    price_downloads,
    labelled_days,
    candidates,
    eval_logits,
    train_steps,
)
