"""Parse stored web pages that list the members of a stock index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, struct, transform

from headline_signals.functions.text import normalize_ticker, trim_whitespace
from headline_signals.sources.html_table import parse_first_table


def _parse_member(row: Column) -> Column:
    return struct(
        normalize_ticker(trim_whitespace(row["Symbol"])).alias("ticker"),
        nullif(trim_whitespace(row["Sector"]), lit("")).alias("sector"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's HTML into ``members``: the tickers and sectors in its first table, in row order.

    Error pages, and pages whose first table has no Symbol column, yield an empty array.
    """
    parsed_rows = transform(
        parse_first_table(col("html"), ("Symbol", "Sector")), _parse_member
    )
    members = F.filter(parsed_rows, lambda member: member["ticker"] != "")
    return pages.select("page_id", "url", "fetched_at", members.alias("members"))
