"""Format conversations of typed content parts as training text, and parse that text into digests.

Each turn is serialized as ``<|turn|>role<|content|>parts<|end|>``. A visitor flattens the parts in order: text is
escaped, and each image, audio clip or document is replaced by a numbered placeholder such as ``<|image:1|>``. The
attachment's URI and expanded token count are stored alongside the text.
"""

import hashlib
import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, floor, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headline_signals.llm.batches import list_lengths, segment_sums
from headline_signals.llm.corpus import filter_by_ids
from headline_signals.llm.tokenizing import WordEncoder, broadcast_vocabulary
from headline_signals.sources.scratch import materialize

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED_SCHEMA = """
    conv_id bigint, turn_block bigint, segment int, text string, n_tokens bigint,
    loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<type: string, uri: string, start: bigint, n_tokens: bigint>>
"""
DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    n_tokens bigint, n_attachments bigint
"""

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>"
TRAINED_ROLE = "assistant"
TURNS_PER_BLOCK = 1024
SEGMENT_CHARS = 2**22

# Matches a backslash, or the first character of a special token from this or another common chat template.
_NEEDS_ESCAPE = re.compile(r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST])")
_ESCAPE_SEQUENCE = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN)}(.*?){re.escape(CONTENT)}(.*?){re.escape(END)}", re.DOTALL
)
_ROWS_PER_BATCH = 32
_CHARS_PER_BATCH = 2**23


def escape(text: str) -> str:
    """Insert a backslash after the first character of each special token, and double existing backslashes."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE.sub(r"\1", text)


@dataclass(frozen=True)
class AttachmentTokenConfig:
    """Token expansion rates of the model's attachment encoders, with defaults for missing attachment sizes."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    default_pixels: int = 448
    default_seconds: float = 30.0


def _size_or_default(part: dict, field: str, default: float) -> float:
    value = part.get(field)
    return value if value is not None and 0 < value < 2**31 else default


class _TurnFormatter:
    """Visitor that serializes turns into a single segment of formatted text."""

    def __init__(self, expansion: AttachmentTokenConfig):
        self._expansion = expansion
        self._chunks = []
        self._plain = []
        self._pending = []
        self._loss_spans = []
        self._attachments = []
        self._is_trained = False
        self.n_chars = self._n_marker_tokens = 0

    def add_turn(self, role: str, parts: Iterable[dict]) -> None:
        self._write_marker(TURN)
        self._pending.append(role)
        self._write_marker(CONTENT)
        self._is_trained = role == TRAINED_ROLE
        for part in filter(None, parts):
            getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_other)(part)
        self._write_marker(END)
        self._is_trained = False

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, since a special token may span several parts.
        self._pending.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        dimensions = (
            _size_or_default(part, field, self._expansion.default_pixels)
            for field in ("width", "height")
        )
        self._attach(
            "image",
            part,
            math.prod(
                math.ceil(pixels / self._expansion.patch_pixels)
                for pixels in dimensions
            ),
        )

    def visit_audio(self, part: dict) -> None:
        seconds = _size_or_default(part, "seconds", self._expansion.default_seconds)
        self._attach(
            "audio", part, math.ceil(seconds * self._expansion.tokens_per_second)
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document",
            part,
            _size_or_default(part, "pages", 1) * self._expansion.tokens_per_page,
        )

    def visit_other(self, part: dict) -> None:
        self._attach("other", part, 1)

    def _attach(self, attachment_type: str, part: dict, n_tokens: int) -> None:
        start = self._write_marker(
            f"<|{attachment_type}:{len(self._attachments) + 1}|>", n_tokens
        )
        self._attachments.append(
            {
                "type": attachment_type,
                "uri": part.get("uri"),
                "start": start,
                "n_tokens": n_tokens,
            }
        )

    def _write_marker(self, marker: str, n_tokens: int = 1) -> int:
        """Flush the buffered text, append ``marker`` and return the marker's start offset."""
        text, self._pending = escape("".join(self._pending)), []
        start = self.n_chars + len(text)
        if text and self._is_trained:
            self._loss_spans.append({"start": self.n_chars, "end": start})
        self._plain.append(text)
        self._chunks += text, marker
        self.n_chars, self._n_marker_tokens = (
            start + len(marker),
            self._n_marker_tokens + n_tokens,
        )
        return start

    def result(self) -> dict:
        """Return the segment. ``n_tokens`` does not yet include the ``plain`` text between markers."""
        return {
            "text": "".join(self._chunks),
            "plain": self._plain,
            "n_tokens": self._n_marker_tokens,
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _build_segments(
    expansion: AttachmentTokenConfig, segment_chars: int, rows: Iterator[dict]
) -> Iterator[dict]:
    for (conv_id, turn_block), turns in groupby(
        rows, itemgetter("conv_id", "turn_block")
    ):
        key = {"conv_id": conv_id, "turn_block": turn_block, "segment": 0}
        formatter = _TurnFormatter(expansion)
        for turn in turns:
            if formatter.n_chars >= segment_chars:
                yield key | formatter.result()
                key = key | {"segment": key["segment"] + 1}
                formatter = _TurnFormatter(expansion)
            formatter.add_turn(turn["role"] or "", turn["parts"] or ())
        yield key | formatter.result()


def _add_text_token_counts(
    definition: Broadcast, segments: Iterator[dict]
) -> Iterator[dict]:
    """Add text token counts to ``n_tokens``. Segments are encoded in batches because they share most words."""
    encoder = WordEncoder(definition.value)
    for first_segment in segments:
        batch, n_chars = [first_segment], len(first_segment["text"])
        while n_chars < _CHARS_PER_BATCH and (segment := next(segments, None)):
            batch.append(segment)
            n_chars += len(segment["text"])
        texts = pa.array([segment["plain"] for segment in batch])
        counts = np.concatenate(
            [
                n_ids
                for *_, n_ids in encoder.encode_texts(
                    pa.chunked_array([texts.flatten()])
                )
            ]
        )
        for segment, n_tokens in zip(
            batch, segment_sums(counts, list_lengths(texts)).tolist()
        ):
            yield segment | {"n_tokens": segment["n_tokens"] + n_tokens}


def _compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "n_attachments"), 0
        )
        for segment in segments:
            for role, content in _TURN_PATTERN.findall(segment["text"]):
                turns_hash.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
                counts["n_turns"] += 1
            loss_text = "".join(
                unescape(segment["text"][span["start"] : span["end"]])
                for span in segment["loss_spans"]
            )
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
            counts["formatted_chars"] += len(segment["text"])
            counts["n_tokens"] += segment["n_tokens"]
            counts["n_attachments"] += len(segment["attachments"])
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }


def _map_rows(
    rows: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return rows.mapInArrow(
        lambda batches: _to_batches(transform(_iter_rows(batches)), schema), ddl
    )


def _with_turn_block(turns: DataFrame) -> DataFrame:
    turn_block = floor(col("turn") / TURNS_PER_BLOCK).alias("turn_block")
    return turns.select(
        col("conv_id").cast("bigint"), turn_block, "turn", "role", "parts"
    )


def _partition_by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("conv_id", "turn_block").sortWithinPartitions(
        *map(asc_nulls_last, rows.columns)
    )


def _format_rows(
    definition: Broadcast,
    expansion: AttachmentTokenConfig,
    segment_chars: int,
    rows: Iterator[dict],
) -> Iterator[dict]:
    return _add_text_token_counts(
        definition, _build_segments(expansion, segment_chars, rows)
    )


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return array(struct(lit("text").alias("type"), text.alias("text")))


def format_conversations(
    turns: DataFrame,
    vocabulary: str,
    expansion: AttachmentTokenConfig = AttachmentTokenConfig(),
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format conversation turns as training text with ``FORMATTED_SCHEMA``.

    The input columns are ``conv_id``, ``turn``, ``role`` and ``parts``. Parts have a subset of the ``PART_TYPE`` fields.

    Most conversations produce one row. Long ones are partitioned into blocks of 1,024 turn numbers, and a new segment
    starts after the turn that reaches ``segment_chars``. ``loss_spans`` holds the code point ranges of assistant text.
    ``n_tokens`` counts text tokens, one token per marker, and expanded attachment tokens.

    Each input row is one turn, and duplicates are kept. Null turn numbers sort last, and ties are broken by role and
    content. A null role, text or parts list is treated as empty, and null parts are skipped. A null type defaults to
    text, and an unknown type becomes an ``other`` attachment. Rows with a null ``conv_id`` form one conversation.
    Empty input produces empty output.
    """
    format_rows = partial(
        _format_rows,
        broadcast_vocabulary(turns.sparkSession, vocabulary),
        expansion,
        segment_chars,
    )
    return _map_rows(
        _partition_by_block(_with_turn_block(turns)), format_rows, FORMATTED_SCHEMA
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted text into one ``DIGEST_SCHEMA`` row per conversation, to verify that formatting is lossless.

    ``turns_sha256`` hashes each turn's unescaped role and content, each followed by a newline. ``loss_sha256`` hashes
    the unescaped text in the loss spans. Each conversation is streamed in order, one segment at a time.
    """
    sort_cols = map(asc_nulls_last, ("conv_id", "turn_block", "segment"))
    return _map_rows(
        formatted.repartition("conv_id").sortWithinPartitions(*sort_cols),
        _compute_digests,
        DIGEST_SCHEMA,
    )


def format_and_digest(
    turns: DataFrame,
    vocabulary: str,
    expansion: AttachmentTokenConfig = AttachmentTokenConfig(),
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Combine ``format_conversations`` and ``digest_conversations``, shuffling most text once instead of twice.

    A single-block conversation is formatted in order and digested in the same task. Only multi-block conversations,
    which are detected from the turn numbers alone, need a second shuffle.
    """
    format_rows = partial(
        _format_rows,
        broadcast_vocabulary(turns.sparkSession, vocabulary),
        expansion,
        segment_chars,
    )

    def digest_single_block(rows: DataFrame) -> DataFrame:
        return _map_rows(
            _partition_by_block(rows),
            lambda turns: _compute_digests(format_rows(turns)),
            DIGEST_SCHEMA,
        )

    rows = _with_turn_block(turns)
    multi_block_ids = materialize(
        rows.select("conv_id", "turn_block")
        .distinct()
        .groupBy("conv_id")
        .count()
        .where("count > 1")
    )
    if multi_block_ids.isEmpty():
        return digest_single_block(rows)
    single_block, multi_block = (
        filter_by_ids(rows, multi_block_ids, how, key="conv_id")
        for how in ("left_anti", "left_semi")
    )
    return digest_single_block(single_block).union(
        digest_conversations(
            _map_rows(_partition_by_block(multi_block), format_rows, FORMATTED_SCHEMA)
        )
    )
