"""A batch of texts stored as a single byte array for vectorized word and line splitting."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headline_signals.llm.batches import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from headline_signals.llm.hashing import hash_spans

# Character classes and their corresponding Unicode general categories.
OTHER, DIGIT, MARK, LETTER = range(4)
_CATEGORIES = {"N": DIGIT, "M": MARK, "L": LETTER}


class Spans(NamedTuple):
    """Sorted byte ranges and the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    return np.array(
        [
            _CATEGORIES.get(unicodedata.category(chr(code))[0], OTHER)
            for code in code_points
        ],
        np.uint8,
    )


class TextBuffer:
    """Concatenated UTF-8 texts, each with prefix ``before`` and suffix ``after``. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array, before: bytes = b"", after: bytes = b"\n"):
        delimited = pc.binary_join_element_wise(
            before, texts.cast(pa.binary()).fill_null(b""), after, b""
        )
        self.data, self.lengths = from_binary_array(delimited)
        self.offsets = lengths_to_offsets(self.lengths)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return segment_sums(mask, self.lengths)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of selected bytes. ``mask`` must exclude the delimiters between texts."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.offsets)))

    def hashes(self, spans: Spans) -> np.ndarray:
        return hash_spans(self.data, spans.starts, spans.ends)

    def is_solid(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def classes(self) -> np.ndarray:
        """Return the character class of each byte's code point. Malformed UTF-8 is classified as ``OTHER``."""
        table = _classify_code_points(np.arange(128)).tobytes() + bytes([OTHER] * 128)
        classes = np.frombuffer(bytearray(self.data).translate(table), np.uint8)
        starts = np.flatnonzero(self.data >= 0xC2)
        lead_bytes = self.data[starts].astype(np.int64)
        widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
        code_points = lead_bytes & (0x7F >> widths)
        valid = lead_bytes < 0xF5
        for offset in (1, 2, 3):
            next_bytes = self.data.take(starts + offset, mode="clip")
            expects_continuation = offset < widths
            code_points = np.where(
                expects_continuation, code_points << 6 | next_bytes & 0x3F, code_points
            )
            valid &= ~(expects_continuation & is_code_point_start(next_bytes))
        valid &= code_points <= 0x10FFFF
        distinct, index = np.unique(code_points[valid], return_inverse=True)
        classes[concat_ranges(starts[valid], widths[valid])] = np.repeat(
            _classify_code_points(distinct)[index], widths[valid]
        )
        return classes
