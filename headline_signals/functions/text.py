"""Whitespace trimming, ticker normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    translate,
    zip_with,
)

# The characters with Unicode's White_Space property, and the four ASCII information separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SEPARATORS = "\x1c\x1d\x1e\x1f"

WORD_PATTERN = r"[\p{L}\p{N}]+"


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def trim_headline(text: Column) -> Column:
    """Trim exactly the same characters as Python's ``str.strip``."""
    return btrim(text, lit(WHITESPACE + SEPARATORS))


def has_text(headline: Column) -> Column:
    """Check whether the headline is non-empty after ``trim_headline``. Usually scans only the first character."""
    return headline.rlike(f"[^{WHITESPACE}{SEPARATORS}]")


def normalize_ticker(symbol: Column) -> Column:
    """Normalize a ticker to the format of the news and price feeds: share classes use a dash instead of a dot."""
    return translate(symbol, ".", "-")


def tokenize(text: Column, max_len: int | None = None) -> Column:
    """Split text into lowercase alphanumeric tokens, optionally truncating to ``max_len`` tokens."""
    tokens = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    return tokens if max_len is None else F.slice(tokens, 1, max_len)


def bigrams(tokens: Column) -> Column:
    """Return each pair of consecutive tokens, joined by a space."""
    n_pairs = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, n_pairs),
        F.slice(tokens, 2, n_pairs),
        lambda first, second: concat(first, lit(" "), second),
    )
