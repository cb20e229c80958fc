"""Parsing tests for HTML pages, API responses, CSV files and downloads, covering cases SQL cannot express."""

import csv
import io
import json
import random
import sys
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, length

from headline_signals.functions.text import SEPARATORS, WHITESPACE
from headline_signals.operators.news import number_by_seq
from headline_signals.sources.csv_files import NEWS_CSV, read_csv
from headline_signals.sources.news_files import parse_news_files
from headline_signals.sources.pages import parse_pages
from headline_signals.sources.responses import parse_payload_items
from headline_signals.sources.schemas import INPUT_TABLES
from headline_signals.sources.tables import create_dataframe
from tests.helpers import assert_rows_equal

# Synthetic HTML pages mapped to the tickers a browser would render.
PAGES = {
    "<table><tr><th>Note<th>Symbol<tr><td><table><tr><td>INNER<td>MOST</table><td>A</table>": [
        "A"
    ],
    "<script>'<table><tr><th>Symbol<tr><td>CODE'</script><table><th>Symbol<tr><td>B<style>td {}</style>": [
        "B"
    ],
    "<template><table><tr><td>x</table></template><table><thead><td>Symbol<tbody><td>C": [
        "C"
    ],
    "<table><caption>Symbol</caption><tr><th title='a>b'>Sym<i>bol</i><tr><td>&Auml;&#x2E;&lt;": [
        "Ä-<"
    ],
    "<table><tr><th>Symbol</th></tr><tr><td/>D</td>stray</tr><table><tr><td>NEXT": [
        "D"
    ],
    "<table><tr><th>Symbol<tr><td>A<![foo[x]]><tr><td>B</table>": ["A", "B"],
    "<![ x]><table><tr><th>Symbol<tr><td><![CDATA[unseen>F</table>": ["F"],
    "<textarea><table><tr><th>Symbol<tr><td>TEXT<!--</textarea><table><tr><th>Symbol<tr><td>G": [
        "G"
    ],
    "<title><table><tr><th>Symbol<tr><td>TEXT</TITLE><table><tr><th>Symbol<tr><td>H": [
        "H"
    ],
    "<table><tr><th>symbol<tr><td>E</table>": [],
    "</table><td>Symbol<table></table>": [],
}


def parse_files(spark, csv_texts):
    return parse_news_files(
        create_dataframe(spark, enumerate(csv_texts), "file_id bigint, csv_text string")
    )


def test_trimmed_characters_match_python_whitespace():
    assert sorted(WHITESPACE + SEPARATORS) == [
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    ]


def test_first_table_parsing_matches_browser_rendering(spark):
    rows = [
        (page_id, "list", datetime(2024, 1, 1), html)
        for page_id, html in enumerate(PAGES)
    ]
    parsed_df = parse_pages(
        create_dataframe(spark, rows, INPUT_TABLES["universe_pages"])
    )
    assert_rows_equal(
        parsed_df.select("page_id", "members.ticker"), enumerate(PAGES.values())
    )


def test_json_parsing_is_strict_and_duplicate_key_uses_last_value(spark):
    # Intentionally malformed payloads.
    malformed_payloads = [
        '[{"datetime": NaN}]',
        '[{"datetime": 1},]',
        '[{"headline": "raw\ttab"}]',
        "[01]",
        "[][]",
        "[]]",
    ]
    duplicate_key_payload = '[{"datetime": 1, "datetime": 2, "headline": 1e999}]'
    payloads_df = create_dataframe(
        spark, zip([*malformed_payloads, duplicate_key_payload]), "payload string"
    )
    assert [
        row[0]
        for row in payloads_df.select(parse_payload_items(col("payload"))).collect()
    ] == [None] * 6 + [[(2, "")]]


def test_payload_must_be_single_json_array(spark):
    # Synthetic payloads; the first five are intentionally malformed.
    item = '{"datetime":1,"headline":"a"}'
    expected = {
        f'[{item}],"error":"rate limit"': None,
        f'[{item}],"whole":true}} junk': None,
        f'null,"items":[{item}]': None,
        f"[{item}],[{item}]": None,
        f"[{item}]] junk": None,
        f'[3,{item},{{"id":1,"id":2,"datetime":5,"headline":"x"}}]': [
            (0, ""),
            (1, "a"),
            (5, "x"),
        ],
        f'[{json.dumps(item)},[{item}],{{"id":1,"id":2,"headline":"{{é"}}]': [
            (0, ""),
            (0, ""),
            (0, "{é"),
        ],
        '[{"datetime":{"a":1,"a":2},"headline":"y"},{"datetime":7,"headline":{"a":1,"a":2}}]': [
            (0, "y"),
            (7, ""),
        ],
    }
    payloads_df = create_dataframe(spark, zip(expected), "payload string")
    assert (
        dict(
            payloads_df.select("payload", parse_payload_items(col("payload"))).collect()
        )
        == expected
    )


def test_record_splitting_matches_python_csv_reader(spark):
    rng = random.Random(4)
    fragments = [
        "2024-04-02,AAA,",
        "2024-04-02,",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "é",
        " ",
    ]
    # Randomly generated CSV text. The END sentinel detects files that end inside a quoted field.
    csv_texts = [
        f"Date,Ticker,Title\n{''.join(rng.choices(fragments, k=9))}\nEND"
        for _ in range(4000)
    ]
    expected = []
    for file_id, text in enumerate(csv_texts):
        _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        if records[-1] != ["END"]:
            expected.append((file_id, 0, None, None))
            continue
        for record_no, fields in enumerate(records, start=1):
            is_valid = len(fields) == 3 and fields[0] == "2024-04-02" and all(fields)
            expected.append(
                (file_id, record_no, *(fields[1:] if is_valid else (None, None)))
            )
    assert sum(title is not None for *_, title in expected) > 100
    assert_rows_equal(
        parse_files(spark, csv_texts).select("file_id", "record_no", "ticker", "title"),
        expected,
    )


def test_large_fields_and_files_do_not_overflow_stack(spark):
    title = 'a"",\n' * 100_000
    text = (
        f'Date,Ticker,Title\n2024-04-02,AAA,"{title}"\n' + "2024-04-02,AAA,b\n" * 30_000
    )
    length_counts_df = parse_files(spark, [text]).groupBy(length("title")).count()
    assert_rows_equal(length_counts_df, [(400_000, 1), (1, 30_000)])


def test_external_csv_preserves_row_order_across_files(spark, tmp_path):
    for name, titles in (
        ("part-100000.csv", ["c", "NA"]),
        ("part-99999.csv", ["z", 'two\n"lines"']),
    ):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [
                    ("Date", "Ticker", "Title"),
                    *(("2024-04-02", "AAA", t) for t in titles),
                ]
            )
    expected = [
        (date(2024, 4, 2), "AAA", title, i)
        for i, title in enumerate(["z", 'two\n"lines"', "c", "NA"], 1)
    ]
    assert_rows_equal(number_by_seq(read_csv(spark, str(tmp_path), NEWS_CSV)), expected)


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "news.csv").write_text("Date,Title,Ticker\n2024-04-02,swapped,AAA\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path / "news.csv"), NEWS_CSV).collect()
