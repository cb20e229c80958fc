"""Parse stored news API responses, each a JSON array of items.

Variants are used to check JSON types but never to extract strings: Spark decodes them with the JVM's default
charset, which corrupts non-ASCII text on machines without a UTF-8 locale.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    json_array_length,
    lit,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)

ITEM_SCHEMA = "struct<datetime: variant, headline: string>"

_HEADLINE_TYPE = "struct<headline: variant>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark coerces a headline of 5 or [] to "5" or "[]". Only matching text can come from a non-string JSON value.
_MAYBE_NON_STRING_PATTERN = (
    r"(?s)\A(?:true|false|-?[0-9][0-9.eE+-]*|\[.*\]|\{.*\}|.?-?Infinity.?)\z"
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, regardless of repeated references in ``func`` or optimiser inlining."""
    return transform(array(value), func)[0]


def _parse_json_array(payload: Column, element_type: str) -> Column:
    """Parse the payload as an array; return null for non-arrays or trailing content other than object fields.

    ``from_json`` ignores anything after the first value, so the payload is wrapped in an object that ends with a
    sentinel field the parser must reach.
    """
    wrapped = concat(lit('{"items":'), payload, lit(',"whole":true}'))
    parsed = from_json(
        wrapped, f"items array<{element_type}>, whole boolean", _STRICT_JSON
    )
    return _evaluate_once(
        parsed, lambda wrapper: when(wrapper["whole"], wrapper["items"])
    )


def _is_single_json_value(payload: Column) -> Column:
    """Reject the trailing object fields that ``_parse_json_array`` accepts; they are invalid inside an array."""
    return json_array_length(concat(lit("["), payload, lit("]"))) == 1


def _has_type(value: Column, scalar_type: str) -> Column:
    """Check a variant's scalar type. Containers are excluded first, as inferring their schema decodes their keys."""
    return ~substring(to_json(value), 1, 1).isin("[", "{") & (
        schema_of_variant(value) == scalar_type
    )


def _headline_types_with_duplicate_keys(payload: Column) -> Column:
    """Return each object element's headline type when duplicate keys prevent parsing the array as a variant.

    When read as text, a string containing a JSON object looks like a real object, so such strings are marked first.
    In valid JSON, only an opening quote or a quote inside a string can be followed by a brace or a backslash.
    """
    marked_elements = _parse_json_array(
        regexp_replace(payload, r'"(?=[{\\])', '"_'), "string"
    )
    return zip_with(
        marked_elements,
        _parse_json_array(payload, "string"),
        lambda marked, element: when(
            marked.startswith("{"), from_json(element, _HEADLINE_TYPE)
        ),
    )


def _parse_items_individually(payload: Column) -> Column:
    """Parse items one by one: the slow path for rare arrays with non-objects or possibly non-string headlines."""
    headline_types = coalesce(
        _parse_json_array(payload, _HEADLINE_TYPE),
        _parse_json_array(payload, "variant").try_cast(f"array<{_HEADLINE_TYPE}>"),
        _headline_types_with_duplicate_keys(payload),
    )

    def parse_item(element: Column, typed: Column) -> Column:
        published = when(
            typed.isNotNull(), from_json(element, "datetime variant")["datetime"]
        )
        headline = when(
            _has_type(typed["headline"], "STRING"),
            from_json(element, "headline string")["headline"],
        )
        return struct(published.alias("datetime"), headline.alias("headline"))

    return zip_with(_parse_json_array(payload, "string"), headline_types, parse_item)


def _with_defaults(item: Column) -> Column:
    published = when(
        _has_type(item["datetime"], "BIGINT"), item["datetime"].try_cast("bigint")
    ).otherwise(0)
    return struct(
        published.alias("datetime"),
        coalesce(item["headline"], lit("")).alias("headline"),
    )


def parse_payload_items(payload: Column) -> Column:
    """Parse a payload into structs of ``datetime`` and ``headline``; return null unless it is a valid JSON array.

    Fields that are missing or have the wrong JSON type default to 0 or an empty string.
    """

    def reparse_if_ambiguous(items: Column) -> Column:
        is_ambiguous = exists(
            items,
            lambda item: item["headline"]
            .rlike(_MAYBE_NON_STRING_PATTERN)
            .eqNullSafe(True),
        )
        return when(~is_ambiguous, items).otherwise(_parse_items_individually(payload))

    items = transform(
        _evaluate_once(_parse_json_array(payload, ITEM_SCHEMA), reparse_if_ambiguous),
        _with_defaults,
    )
    return when(_is_single_json_value(payload), items)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's payload with its parsed ``items`` and a ``status``: ok, empty or error."""
    parsed = responses.withColumn("items", parse_payload_items(col("payload"))).drop(
        "payload"
    )
    status = (
        when(col("items").isNull(), "error")
        .when(size("items") == 0, "empty")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status)


def explode_response_items(responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per item, with its array index in ``item_pos``."""
    # A plain explode would make the optimiser add a size filter that parses every payload a second time.
    items = responses.select(
        "response_id",
        "ticker",
        "fetched_at",
        posexplode_outer("items").alias("item_pos", "item"),
    )
    return items.filter("item_pos IS NOT NULL").select(
        "response_id", "item_pos", "ticker", "fetched_at", "item.*"
    )


def failed_replies(responses: DataFrame) -> DataFrame:
    """Return the responses that failed to parse."""
    return responses.filter(col("status") == "error").select(
        "response_id", "ticker", "fetched_at"
    )
