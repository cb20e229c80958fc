"""Parse raw price downloads: unquoted CSV with a flat or a two-level header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    inline_outer,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
)

from headline_signals.functions.dates import parse_iso_date
from headline_signals.functions.numbers import parse_number

# Maps output column names to source header names.
PRICE_COLUMNS = {
    "open_px": "Open",
    "high_px": "High",
    "low_px": "Low",
    "close_px": "Close",
}
VOLUME_COLUMN = "Volume"


def _parse_line(text: Column, position: Column) -> Column:
    day = parse_iso_date(substring(text, 1, len("yyyy-MM-dd")))
    return struct(
        day.alias("day"), position.alias("position"), split(text, ",").alias("cells")
    )


def _parse_bar(line: Column) -> Column:
    def get_cell(name: str) -> Column:
        return get(line["cells"], (array_position("header", name) - 1).cast("int"))

    return struct(
        line["day"].alias("trade_date"),
        *(
            parse_number(get_cell(name)).alias(column)
            for column, name in PRICE_COLUMNS.items()
        ),
        get_cell(VOLUME_COLUMN).try_cast("bigint").alias("volume"),
    )


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse each download's text into ``bars``: one typed struct per day, keeping the last line for that day.

    A valid line starts with a date and has as many fields as the header, which also excludes the extra
    lines of a two-level header. Parsing and deduplication happen within each row, so there is no shuffle.
    """
    with_lines = downloads.withColumn("lines", split("csv_text", r"\r?\n"))
    with_header = with_lines.withColumn("header", split(get("lines", 0), ","))
    valid_lines = F.filter(
        transform("lines", _parse_line),
        lambda line: (line["position"] > 0)
        & line["day"].isNotNull()
        & (size(line["cells"]) == size("header")),
    )
    parsed = with_header.withColumn("dated", sort_array(valid_lines))
    last_per_day = F.filter(
        "dated", lambda line, i: ~line["day"].eqNullSafe(get("dated", i + 1)["day"])
    )
    return parsed.select(
        "download_id",
        "ticker",
        "fetched_at",
        transform(last_per_day, _parse_bar).alias("bars"),
    )


def explode_download_bars(parsed: DataFrame) -> DataFrame:
    """Explode parsed downloads into one row per download and trading day."""
    # inline_outer prevents the optimiser from adding a size filter that would parse every download a second time.
    bars = parsed.select("download_id", "ticker", "fetched_at", inline_outer("bars"))
    return bars.filter(col("trade_date").isNotNull())


def find_empty_downloads(parsed: DataFrame) -> DataFrame:
    """Return the parsed downloads that contain no bars."""
    return parsed.filter(get("bars.trade_date", 0).isNull()).select(
        "download_id", "ticker", "fetched_at"
    )
