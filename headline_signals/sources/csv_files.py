"""Read and write the CSV files that pipeline stages export for users and external tools.

Files are UTF-8 with a header, quotes escaped by doubling and empty fields for nulls. An export is a directory of
part files that are globally sorted when read in file name order.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    shiftleft,
)

from headline_signals.sources.lookups import broadcast_if_small
from headline_signals.sources.outputs import VersionedOutput, OutputVersion


class CsvField(NamedTuple):
    """A CSV field's header name, DataFrame column name and data type in the file."""

    header: str
    column: str
    kind: str


_TICKER_DAY_FIELDS = (
    CsvField("Date", "news_date", "date"),
    CsvField("Ticker", "ticker", "string"),
)
_PRICE_MOVE_FIELDS = (
    CsvField("price_var", "price_var", "double"),
    CsvField("prc_var", "prc_var", "double"),
)

NEWS_CSV = (*_TICKER_DAY_FIELDS, CsvField("Title", "title", "string"))
# In the enriched file the class is nullable and is written as -1.0, 0.0 or 1.0.
ENRICHED_CSV = (
    *NEWS_CSV,
    *_PRICE_MOVE_FIELDS,
    CsvField("var_class", "var_class", "double"),
)
DATASET_CSV = (
    *_TICKER_DAY_FIELDS,
    CsvField("titles", "titles", "string"),
    *_PRICE_MOVE_FIELDS,
    CsvField("var_class", "var_class", "int"),
)
SUMMARY_CSV = (
    CsvField("Model", "model_name", "string"),
    CsvField("Val F1", "val_f1", "double"),
    CsvField("Best", "best", "string"),
)

# The low bits of monotonically_increasing_id() hold the row number within a partition.
_ROW_BITS = 33
# By default NUL escapes the escape character, and the reader drops it from a quoted field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}
_PRESERVE_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}


def _to_csv_columns(layout: Sequence[CsvField]) -> list[Column]:
    return [col(field.column).cast(field.kind).alias(field.header) for field in layout]


def export_csv(
    rows: DataFrame,
    output: VersionedOutput,
    layout: Sequence[CsvField],
    order: Sequence[str],
    **note: Any,
) -> OutputVersion:
    """Publish the sorted rows as a new CSV version of ``output``. Each task sorts and writes one range partition."""
    writer = (
        rows.orderBy(*order)
        .select(*_to_csv_columns(layout))
        .write.options(**_CSV_OPTIONS, **_PRESERVE_TEXT_OPTIONS)
    )
    return output.publish(writer.csv, **note)


def export_csv_per_group(
    rows: DataFrame,
    output: VersionedOutput,
    layout: Sequence[CsvField],
    group: str,
    order: Sequence[str],
) -> OutputVersion:
    """Publish one sorted CSV file per ``group`` value to ``output``. For small reports, such as a leaderboard."""
    sorted_df = (
        rows.repartition(group)
        .sortWithinPartitions(group, *order)
        .select(group, *_to_csv_columns(layout))
    )
    return output.publish(
        sorted_df.write.partitionBy(group)
        .options(**_CSV_OPTIONS, **_PRESERVE_TEXT_OPTIONS)
        .csv
    )


def _list_numbered_files(spark: SparkSession, path: str) -> DataFrame:
    """Number the files under a path in natural sort order (part 100000 after part 99999), without reading them."""
    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    padded_path = regexp_replace(
        regexp_replace("file_path", "[0-9]+", "0" * 20 + "$0"), "0*([0-9]{20,})", "$1"
    )
    window = Window.partitionBy(lit(0)).orderBy(padded_path, "file_path")
    return files.withColumn("file_no", row_number().over(window).cast("bigint"))


def read_csv(spark: SparkSession, path: str, layout: Sequence[CsvField]) -> DataFrame:
    """Read an export, or any file or directory in the same format. Fail on a header mismatch or malformed value.

    Row order is significant in these files, so each row gets a ``seq`` that increases in file order. In multiline
    mode each file is read sequentially by a single task, so the numbering is stable across task retries.
    """
    path = VersionedOutput(spark, path).current_path()
    schema = ", ".join(f"`{field.header}` {field.kind}" for field in layout)
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    row_in_partition = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    records = reader.csv(path).select(
        "*", "_metadata.file_path", row_in_partition.alias("row_no")
    )
    # Spark estimates the file list's size from the file sizes, so without a broadcast hint it would shuffle the records.
    rows = records.join(
        broadcast_if_small(_list_numbered_files(spark, path)), "file_path"
    ).select(
        (shiftleft("file_no", _ROW_BITS) + col("row_no")).alias("seq"),
        *(col(f"`{field.header}`").alias(field.column) for field in layout),
    )
    # An empty field is read as null, and downstream joins would drop rows with a null join key.
    return rows.fillna({"ticker": ""})
