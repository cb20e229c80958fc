"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

INPUT_TABLES = {
    "universe_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "news_responses": "response_id bigint, ticker string, fetched_at timestamp_ntz, payload string",
    "articles": (
        "seq bigint, ticker string, article_id bigint, datetime bigint, headline string, publisher string, "
        "received_at timestamp_ntz"
    ),
    "news_files": "file_id bigint, file_name string, csv_text string",
    "daily_bars": (
        "bar_id bigint, ticker string, trade_date date, open_px double, high_px double, low_px double, "
        "close_px double, volume bigint, loaded_at timestamp_ntz"
    ),
    "price_downloads": "download_id bigint, ticker string, fetched_at timestamp_ntz, csv_text string",
    "labelled_days": "sample_id bigint, news_date date, ticker string, titles string, var_class int",
    "candidates": "candidate_id bigint, run_id bigint, model_name string, model_order int",
    "eval_logits": (
        "sample_id bigint, candidate_id bigint, epoch_no int, split_name string, true_label int, "
        "logits array<float>"
    ),
    "train_steps": "step_id bigint, candidate_id bigint, epoch_no int, batch_size int, loss double",
}


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, schema: str, table_name: str) -> None:
    """Raise if ``df`` is missing a column declared in ``schema``.

    The Parquet reader already rejects type mismatches, but reads a missing column as nulls, which the cleaning
    steps would then silently drop.
    """
    missing = [
        column
        for column in StructType.fromDDL(schema).names
        if column not in df.columns
    ]
    if missing:
        raise SchemaMismatchError(f"{table_name} lacks {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: str, table_name: str) -> DataFrame:
    """Select the columns declared in ``schema``, raising if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
    return df.select(*expected_types)
