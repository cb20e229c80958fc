"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random

from pyspark.sql.functions import lit

from headline_signals.sources.tables import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 ... !?",
    "It's  they'll\n\nwe'RE  \n \tdone.,. 'tis 3.14,15%%%. ",
    "İstanbul. ΟΔΟΣ, Straße e\u0301. \u0301 ǅ",
    "no\xa0break\u2003 \u2028\x85wide\x1c \x1f\u180e a\x00b \ufeff\ufffd",
    "漢字かな交じり文。😀👩\u200d👩\u200d👧 \U00031350.\U00011f50 \u0870x",
    "a <|endoftext|> b<|endoftext|>. <|startoftext|>  <|endoftext",
    "z" * 3000 + " " * 500,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key keys count rank score predicted ids words word position piece length cell node label class_id n_shingles "
    "component_id kept n_words language gain host path rule verdict lang_pred toxic id pool _step turn_block segment"
).split()


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("other")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang]) tuples, with extra columns that must not affect results."""
    padded = [(*row, "en")[:3] for row in rows]
    return with_conflicting_columns(
        create_dataframe(
            spark, padded, "doc_id bigint, text string, lang string"
        ).coalesce(2)
    )


def make_edge_case_rows(long_text_words=30_000):
    """Return rows covering the edge-case texts, a very long text, a duplicate row, an ID with two texts and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, long_text_words)]))
    return [
        *rows,
        rows[5],
        (3, "another text, the same id"),
        (None, "a text without an id"),
    ]


def generate_text(
    seed,
    n_words,
    syllables=("th", "er", "on", "an", "re", "ed", "ing", "st", "ou", "ly"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def random_texts(n_texts):
    """Generate short random strings that exercise potential token boundaries."""
    rng = random.Random(9)
    fragments = [
        *"aAsté1..,,'%   \n\t\xa0\u2003\u0301İΣ漢😀\x1c",
        "'ll",
        "the",
        "<|endoftext|>",
        "\U00031350",
    ]
    return ["".join(rng.choices(fragments, k=12)) for _ in range(n_texts)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
