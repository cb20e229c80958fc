"""Test the array helpers against pure Python, plus document sampling, filtering and deduplication."""

import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from headline_signals.llm.corpus import bounded_sample, filter_by_ids, deduplicate_by_id
from headline_signals.llm.hashing import SortedHashIndex, hash_spans
from headline_signals.llm.texts import LETTER, OTHER, TextBuffer
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.helpers import make_documents

HASH_STRATEGY = st.integers(0, 2**64 - 1)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=30))
def test_span_hashes_are_equal_iff_bytes_are_equal(data):
    spans = [(start, end) for end in range(len(data) + 1) for start in range(end + 1)]
    hashes = hash_spans(np.array(data, np.uint8), *np.array(spans).T).tolist()
    contents = [bytes(data[start:end]) for start, end in spans]
    assert len(set(hashes)) == len(set(contents)) == len(set(zip(hashes, contents)))


@settings(deadline=None, database=None)
@given(st.sets(HASH_STRATEGY), st.lists(HASH_STRATEGY))
def test_sorted_hash_index_finds_only_indexed_hashes(indexed, probes):
    sorted_hashes = sorted(indexed)
    positions = SortedHashIndex(np.array(sorted_hashes, np.uint64)).find(
        np.array(sorted_hashes + probes, np.uint64)
    )
    assert positions.tolist() == [
        sorted_hashes.index(value) if value in indexed else -1
        for value in sorted_hashes + probes
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text(), min_size=1))
def test_classifies_letter_bytes_in_any_script(texts):
    expected = [
        unicodedata.category(c)[0] == "L"
        for text in texts
        for c in text + "\n"
        for _ in c.encode()
    ]
    assert (
        TextBuffer(pa.array(["", *texts])[1:]).classes() == LETTER
    ).tolist() == expected


def test_invalid_utf8_bytes_are_not_letters():
    # The input is intentionally invalid UTF-8.
    assert TextBuffer(
        pa.array([b"\xc3a\x80\xf7\xbf\xbf\xbf\xe2"])
    ).classes().tolist() == [OTHER, LETTER, *[OTHER] * 7]


def test_bounded_sample_splits_budget_across_strata_and_keeps_small_strata_whole(spark):
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 30 THEN 'rare' WHEN id > 40 THEN 'hot' END AS kind"
    )
    sizes = Counter(
        row.kind for row in bounded_sample(df, "id", lit(2), 4000, ["kind"]).collect()
    )
    assert sizes["rare"] == 30 and 950 < sizes["hot"] <= 1000 and sizes[None] == 0


def test_filter_by_ids_broadcasts_only_within_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = make_documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    for max_ids, is_broadcast in ((2, True), (1, False)):
        filtered = filter_by_ids(
            docs, docs.filter("text > 'a'"), "left_anti", max_ids
        ).select("doc_id")
        assert_rows_equal(filtered, [(1,)])
        assert ("Broadcast" in get_executed_plan(filtered)) == is_broadcast


def test_deduplicate_by_id_keeps_max_text(spark):
    docs = make_documents(
        spark,
        [
            (1, "a"),
            (1, "b"),
            (1, None),
            (2, "c"),
            (2, "c"),
            (3, None),
            (None, "d"),
            (None, "e"),
        ],
    )
    deduplicated = deduplicate_by_id(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [(1, "b"), (2, "c"), (3, None), (None, "e")],
    )
