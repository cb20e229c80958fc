"""Test BPE encoding (word table) and decoding (piece table) against the tokenizers library."""

import random

import pytest
from tokenizers import Tokenizer, pre_tokenizers

from headline_signals.llm.bpe import BytePairCodec
from headline_signals.llm.queries import BYTE_VOCABULARY, token_round_trip
from headline_signals.llm.tokenizing import vocabulary_path
from headline_signals.sources.tables import create_dataframe
from tests.helpers import assert_rows_equal, run_duckdb, get_executed_plan
from tests.llm.helpers import (
    make_edge_case_rows,
    make_documents,
    random_texts,
    sha256,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY).removeprefix("file://"))


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, vocabulary_path(BYTE_VOCABULARY))


@pytest.mark.parametrize(
    ("broadcast_bytes", "is_shuffled"), [(2**27, False), (2000, True), (0, True)]
)
def test_encode_matches_library_for_any_broadcast_limit(
    spark, codec, library, broadcast_bytes, is_shuffled
):
    rows = [*make_edge_case_rows(), *enumerate(random_texts(1500), start=100)]
    encoded = codec.encode(make_documents(spark, rows), broadcast_bytes)
    assert_rows_equal(
        encoded,
        [
            (doc_id, library.encode(text or "", add_special_tokens=False).ids)
            for doc_id, text in rows
        ],
    )
    assert ("Exchange" in get_executed_plan(encoded)) == is_shuffled


def test_word_table_has_one_row_per_distinct_word(spark, codec):
    table = codec.word_table(
        make_documents(spark, [(1, "to be, to be."), (2, "to be")])
    )
    assert_rows_equal(
        table.select("word", "count"),
        [("to", 2), (" be", 3), (",", 1), (" to", 1), (".", 1)],
    )


def test_decode_matches_library_across_batch_boundaries(
    spark, codec, library, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(5)
    id_lists = [
        rng.choices([*range(300), 50256, 60000], k=rng.randrange(40)) for _ in range(60)
    ]
    df = with_conflicting_columns(
        create_dataframe(
            spark, enumerate([*id_lists, None, [None, 64]]), "n int, ids array<int>"
        )
    )
    decoded = codec.decode(df.coalesce(2))
    assert decoded.columns == [*df.drop("ids").columns, "text"]
    expected_texts = [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert_rows_equal(
        decoded.select("n", "text"), enumerate([*expected_texts, "", "a"])
    )
    assert (
        "BroadcastHashJoin" in (plan := get_executed_plan(decoded))
        and "hashpartitioning" not in plan
    )


def test_empty_input_returns_no_rows(spark, codec):
    assert codec.decode(codec.encode(make_documents(spark, []))).isEmpty()


def test_rejects_vocabulary_incompatible_with_per_word_encoding(
    spark, library, tmp_path
):
    prefix_space_tokenizer = Tokenizer.from_str(library.to_str())
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_space_tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="word by word"):
        BytePairCodec(spark, str(tmp_path / "prefixing.json"))


def test_token_round_trip_hashes_ids_and_preserves_text(spark, small_dir, library):
    rows = run_duckdb(small_dir, "SELECT doc_id, text FROM documents").fetchall()
    encoded = [(doc_id, library.encode(text).ids, text) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert_rows_equal(token_round_trip(spark, small_dir), expected)
