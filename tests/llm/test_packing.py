"""Test Sum-of-Squares sequence packing: placement, packing efficiency and token preservation."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from headline_signals.llm.packing import (
    pack_sequences,
    assign_sequences,
    pack_sum_of_squares,
)
from headline_signals.llm.queries import WORD_VOCABULARY, packing_manifest
from headline_signals.llm.tokenizing import vocabulary_path
from tests.helpers import assert_rows_equal
from tests.llm.helpers import (
    make_edge_case_rows,
    make_documents,
    generate_text,
    random_texts,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        vocabulary_path(WORD_VOCABULARY).removeprefix("file://")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def count_contiguous_sequences(pieces, max_length):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= max_length
    return len(sequences)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    gaps = {}
    for length, sequence, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths), 10)
    ):
        candidates = [
            gaps | {n: gap - length}
            for n, gap in (gaps | {len(gaps): 10}).items()
            if gap >= length
        ]
        assert offset == 10 - gaps.get(sequence, 10)
        gaps = gaps | {sequence: 10 - offset - length}
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )


def test_pieces_match_reference_tokenizer_and_are_contiguous(spark, ids_of):
    rows = [
        *make_edge_case_rows(),
        (50, "a " * 4095),
        (51, "a " * 4096),
        *enumerate(random_texts(1500), start=100),
    ]
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
        )
        for doc_id, ids in (
            (doc_id, np.array(ids_of(text), "<u4")) for doc_id, text in rows
        )
        for start in range(0, len(ids), 4096)
    ]
    manifest = packing_manifest(make_documents(spark, rows))
    assert_rows_equal(manifest.drop("sequence_id", "offset"), expected)
    assert (
        count_contiguous_sequences(manifest.collect(), 4096)
        <= sum(piece[3] for piece in expected) / 4096 + 2
    )


def test_pooled_packing_is_efficient_and_independent_of_partitioning(spark):
    pieces = spark.range(20_000).selectExpr(
        "id AS doc_id", "0 AS piece", "pmod(xxhash64(id), 300) + 1 AS length"
    )
    assigned = assign_sequences(
        pieces.selectExpr("*", "'other' AS offset", "'other' AS pool"), 512, 5000
    ).drop("pool")
    rows = assigned.collect()
    assert (
        count_contiguous_sequences(rows, 512)
        < 1.005 * sum(row.length for row in rows) / 512
    )
    assert_rows_equal(assign_sequences(pieces.repartition(3), 512, 5000), rows)


def test_sequences_contain_every_token_exactly_once(spark, ids_of):
    rows = [*((n, generate_text(n, 3 * n)) for n in range(30)), (None, "no id")]
    pieces_by_doc = defaultdict(dict)
    for sequence in pack_sequences(
        make_documents(spark, rows + rows[:2]), vocabulary_path(WORD_VOCABULARY), 64
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sum(piece.length for piece in sequence.pieces) <= 64
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.piece] = ids[
                piece.offset : piece.offset + piece.length
            ]
    restored = {
        doc_id: [n for _, ids in sorted(pieces.items()) for n in ids]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert restored == {doc_id: ids_of(text) for doc_id, text in rows}


def test_empty_input_returns_no_rows(spark):
    assert packing_manifest(make_documents(spark, [])).isEmpty()
