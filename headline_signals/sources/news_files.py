"""Parse headline CSV files whose full contents are stored in a table column.

Spark's CSV reader accepts files or single lines, not a column of file contents, and it silently repairs malformed
quoting. Records and fields are therefore extracted with regexes based on RFC 4180. All quantifiers are possessive,
so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from headline_signals.functions.dates import parse_iso_date

HEADER = ["Date", "Ticker", "Title"]

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?>"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_FIELDS = rf"{_FIELD}(?:,{_FIELD})*+"
_NEXT_RECORD = rf"\G({_FIELDS})(?:\r?\n|\z)"
_WHOLE_FILE = rf"\A{_FIELDS}(?:\r?\n{_FIELDS})*+\z"


def _unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field. Text after the closing quote is preserved, as in lenient parsers."""
    quoted, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT})"(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def _split_fields(record: Column) -> Column:
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1),
        _unquote,
    )


def _split_records(files: DataFrame) -> DataFrame:
    """Explode each valid file into one row per data record. An invalid file yields one row with ``record_no`` 0."""
    text = col("text")
    texts = files.select(
        "file_id", regexp_replace("csv_text", "\\A\ufeff", "").alias("text")
    )
    records = array_remove(regexp_extract_all(text, lit(_NEXT_RECORD), 1), "")
    with_records = texts.select(
        "file_id", when(text.rlike(_WHOLE_FILE), records).alias("records")
    )
    has_header = _split_fields(get("records", 0)) == lit(HEADER)
    exploded = with_records.select(
        "file_id", posexplode_outer(when(has_header, col("records")))
    )
    return exploded.filter(~col("pos").eqNullSafe(0)).select(
        "file_id",
        coalesce("pos", lit(0)).alias("record_no"),
        _split_fields(col("col")).alias("fields"),
    )


def parse_news_files(files: DataFrame) -> DataFrame:
    """Return one row per record with its ``status``. Only 'ok' rows have ``news_date``, ``ticker`` and ``title``.

    A file that is null, has an unterminated quote or has an unexpected header yields one 'bad_file' row. A record's
    status is the first of 'bad_shape', 'bad_date', 'no_ticker' or 'no_title' that applies, otherwise 'ok'.
    """
    records = _split_records(files).withColumns(
        {
            "news_date": parse_iso_date(get("fields", 0)),
            "ticker": get("fields", 1),
            "title": get("fields", 2),
        }
    )
    status = (
        when(col("record_no") == 0, "bad_file")
        .when(size("fields") != len(HEADER), "bad_shape")
        .when(col("news_date").isNull(), "bad_date")
        .when(col("ticker") == "", "no_ticker")
        .when(col("title") == "", "no_title")
        .otherwise("ok")
    )
    values = [
        when(col("status") == "ok", col(name)).alias(name)
        for name in ("news_date", "ticker", "title")
    ]
    return records.withColumn("status", status).select(
        "file_id", "record_no", "status", *values
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records with status 'ok', dropping the ``status`` column."""
    return records.filter(col("status") == "ok").drop("status")
