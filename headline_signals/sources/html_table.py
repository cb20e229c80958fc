"""Extract columns from a page's first HTML table. This is the only parsing step that needs Python on the executors."""

import sys
from collections.abc import Sequence
from contextlib import suppress
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from headline_signals.functions.text import WHITESPACE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELL_TAGS = ("td", "th")
_ROW_BOUNDARY_TAGS = ("tr", "thead", "tbody", "tfoot", "caption")
# Elements whose content is parsed as raw text rather than markup.
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "textarea",
    "title",
    "iframe",
    "noembed",
    "noframes",
    "xmp",
)
_HIDDEN_TAGS = (*_RAW_TEXT_TAGS, "template")


class _StopParsing(Exception):
    """Raised to stop parsing at the end of the first table."""


class _FirstTableParser(HTMLParser):
    """Collects the cell text of the first table, implicitly closing cells and rows as a browser would."""

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self):
        super().__init__()
        self.rows: list[list[str]] = []
        self._tables = 0
        self._unseen = 0
        self._in_row = self._in_cell = False

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...`` up to the next ``>``, as a browser does. The standard parser fails on most such sections."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if tag in _HIDDEN_TAGS:
            self._unseen += 1
        elif self._unseen:
            return
        elif tag == "table":
            if self._tables and not self._in_cell:
                raise _StopParsing
            self._tables += 1
        elif self._tables == 1 and tag in _ROW_BOUNDARY_TAGS:
            self._in_row, self._in_cell = tag == "tr", False
            if self._in_row:
                self.rows.append([])
        elif self._tables == 1 and tag in _CELL_TAGS:
            if not self._in_row:
                self.rows.append([])
            self.rows[-1].append("")
            self._in_row = self._in_cell = True

    def handle_startendtag(self, tag, attrs):
        if tag not in _HIDDEN_TAGS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self._unseen:
            self._unseen -= tag in _HIDDEN_TAGS
        elif tag == "table" and self._tables:
            self._tables -= 1
            if not self._tables:
                raise _StopParsing
        elif self._tables == 1 and tag in _ROW_BOUNDARY_TAGS:
            self._in_row = self._in_cell = False
        elif self._tables == 1 and tag in _CELL_TAGS:
            self._in_cell = False

    def handle_data(self, data):
        if self._in_cell and not self._unseen:
            self.rows[-1][-1] += data


def _select_columns(
    html: str | None, column_names: Sequence[str]
) -> list[dict[str, str]]:
    parser = _FirstTableParser()
    with suppress(_StopParsing):
        parser.feed(html or "")
        parser.close()
    if not parser.rows:
        return []
    header = [text.strip(WHITESPACE) for text in parser.rows[0]]
    indices = {name: header.index(name) for name in column_names if name in header}
    return [
        {name: row[index] for name, index in indices.items() if index < len(row)}
        for row in parser.rows[1:]
    ]


def parse_first_table(html: Column, column_names: Sequence[str]) -> Column:
    """Parse the data rows of the page's first table into an array of structs with the requested columns as strings.

    Markup is removed and entities are decoded. A column missing from the header or from a row is null.
    """
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in column_names]))
    fields = ", ".join(f"`{name}`: string" for name in column_names)

    @arrow_udf(f"array<struct<{fields}>>")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_select_columns(page.as_py(), column_names) for page in pages], arrow_type
        )

    return extract(html)
