"""URL allowlist and blocklist filtering by host and path, using Bloom filter cascades instead of joins.

A URL's lookup keys are all the rules that could match it: each parent domain combined with each path prefix. One
cascade identifies which keys in the corpus are rules, and a second identifies the block rules. Both use a few bytes per
rule, so even rule lists too large to broadcast as a table need no shuffle of the pages, avoiding skew from hot hosts.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    every,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    transform,
    translate,
)

from headline_signals.llm.batches import list_lengths, parent_indices
from headline_signals.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    cascade_contains,
    build_cascade,
)

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host and the path, without query or fragment. Both are empty for null or no ``://``."""
    host, path = (
        coalesce(regexp_extract(url, _URL_PATTERN, group), lit("")) for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _lookup_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build a URL's lookup key for each rule shape (host label count, path length), most specific host first."""
    host, path = col("host"), col("path")
    all_shapes = lit([list(shape) for shape in sorted(shapes, reverse=True)]).cast(
        "array<array<int>>"
    )
    applicable_shapes = F.filter(
        all_shapes,
        lambda shape: (shape[0] <= col("n_labels")) & (shape[1] <= length(path)),
    )
    return transform(
        applicable_shapes,
        lambda shape: concat(
            call_function("substring_index", host, lit("."), -shape[0]),
            left(path, shape[1]),
        ),
    )


def _match_rules(
    cascades: Broadcast, default: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rule_cascade, block_cascade = cascades.value
    for batch in batches:
        keys = batch["keys"].flatten()
        is_match = cascade_contains(rule_cascade, keys)
        rules = keys.filter(is_match)
        page_indices = parent_indices(list_lengths(batch["keys"]))[is_match]
        longest_first = np.lexsort((-pc.utf8_length(rules).to_numpy(), page_indices))
        matched_pages, first_indices = np.unique(
            page_indices[longest_first], return_index=True
        )
        best_matches = np.full(len(batch), -1)
        best_matches[matched_pages] = longest_first[first_indices]
        best_matches = pa.array(best_matches, mask=best_matches < 0)
        verdicts = (
            pc.if_else(pa.array(cascade_contains(block_cascade, rules)), BLOCK, ALLOW)
            .take(best_matches)
            .fill_null(default)
        )
        yield batch.drop_columns("keys").append_column(
            "rule", rules.take(best_matches)
        ).append_column("verdict", verdicts)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``, keeping duplicates.

    ``rules`` has a ``host``, a ``path`` (starting with a slash, or empty or null to match any path) and an ``action``
    (allow or block). A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match takes precedence, with ties broken by the more specific host. A rule listed as both allow and block
    is treated as block. Rules without a host or action are ignored. If no rule matches, as with a null or malformed
    URL, ``rule`` is null and the verdict is ``default``.

    The cascades are valid only for these pages, which are scanned three times and must not change between scans.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rules = rules.filter((host != "") & col("action").isNotNull())
    is_valid = (
        col("action").isin(ALLOW, BLOCK) & ~host.contains("/") & path.rlike("^(/|$)")
    )
    # The collect is bounded: one row per (host label count, path length).
    shapes = (
        rules.groupBy(_count_host_labels(host), length(path))
        .agg(every(is_valid))
        .collect()
    )
    if not all(valid for *_, valid in shapes):
        raise ValueError(
            "a rule needs a host without a slash, a path that starts with one, and to allow or block"
        )

    parsed = pages.select("page_id", *parse_host_and_path(col("url"))).withColumn(
        "n_labels", _count_host_labels(col("host"))
    )
    keyed_pages = parsed.withColumn(
        "keys", _lookup_keys([shape[:2] for shape in shapes])
    ).drop("n_labels")
    keyed_rules = rules.select(concat(host, path).alias("key"), "action")
    rule_cascade = build_cascade(
        keyed_rules, keyed_pages.select(explode("keys").alias("key")), max_bytes
    )
    block_cascade = build_cascade(
        keyed_rules.filter(col("action") == BLOCK), keyed_rules, max_bytes
    )
    cascades = pages.sparkSession.sparkContext.broadcast((rule_cascade, block_cascade))
    schema = (
        keyed_pages.drop("keys").schema.add("rule", "string").add("verdict", "string")
    )
    return keyed_pages.mapInArrow(partial(_match_rules, cascades, default), schema)
