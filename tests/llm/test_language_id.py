"""Test language identification against a per-word reference implementation and on held-out documents."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from headline_signals.llm.language_id import fit_language_profiles, identify_languages
from headline_signals.llm.queries import document_languages
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.helpers import make_edge_case_rows, make_documents

# Synthetic languages for testing.
TRAINING_ROWS = [
    (1, "Mira mira, lomé sanu 42 mirasanu", "aa"),
    (2, "Brok straß brok MIRA köt", "bb"),
    (3, "ζωή ζωή", "cc"),
]


def extract_features(word, n):
    return [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)] if n else [word]


def tokenize(text):
    return regex.findall(r"[\p{L}\p{M}]+", text.lower())


def reference_predict(text):
    counts = {
        n: {
            lang: Counter(
                f for word in tokenize(train_text) for f in extract_features(word, n)
            )
            for _, train_text, lang in TRAINING_ROWS
        }
        for n in range(5)
    }
    log_scores = defaultdict(float)
    for word in tokenize(text):
        for n in (0, 4, 3, 2, 1):
            if known_features := [
                f
                for f in extract_features(word, n)
                if any(f in profile for profile in counts[n].values())
            ]:
                unseen_prob = 0.1 / max(
                    profile.total() for profile in counts[n].values()
                )
                for lang, profile in counts[n].items():
                    log_scores[lang] += sum(
                        math.log(profile[f] / profile.total() or unseen_prob)
                        for f in known_features
                    ) / len(known_features)
                break
    best_lang = max(sorted(log_scores), key=log_scores.get)
    return best_lang, pytest.approx(
        1
        / sum(math.exp(score - log_scores[best_lang]) for score in log_scores.values()),
        abs=1e-5,
    )


def test_prefers_known_words_and_backs_off_to_ngrams(spark):
    texts = [
        "mira",
        "brok lomé",
        "sanumi",
        "xstrx",
        "qöq",
        "ή",
        "www",
        "mira kötbrok ζω 7",
    ]
    profiles = fit_language_profiles(
        make_documents(spark, [*TRAINING_ROWS, (4, "mira " * 9, None), (5, None, "dd")])
    )
    predictions = identify_languages(make_documents(spark, enumerate(texts)), profiles)
    assert [row[1:] for row in sorted(predictions.collect())] == [
        reference_predict(text) for text in texts
    ]
    assert "Exchange" not in get_executed_plan(predictions)


def test_edge_case_rows_are_scored_and_long_texts_are_not_truncated(spark):
    rows = [*make_edge_case_rows(), (50, "sanu " * 20_000 + "brok " * 30_000)]
    predictions = identify_languages(
        make_documents(spark, rows),
        fit_language_profiles(make_documents(spark, TRAINING_ROWS)),
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(0, 0), (1, 0), (2, 0), (4, 0)}
    assert predictions[-1] == (50, "bb", 1.0)


def test_ties_break_alphabetically_and_empty_profiles_predict_undetermined(spark):
    tied_docs = make_documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    empty_docs = make_documents(spark, [])
    assert_rows_equal(
        identify_languages(tied_docs, fit_language_profiles(tied_docs)),
        [(1, "yy", 0.5), (2, "yy", 0.5)],
    )
    empty_profiles = fit_language_profiles(empty_docs)
    assert_rows_equal(
        identify_languages(tied_docs, empty_profiles),
        [(1, "und", 0.0), (2, "und", 0.0)],
    )
    assert identify_languages(empty_docs, empty_profiles).isEmpty()


def test_accuracy_on_held_out_documents(spark, medium_dir):
    true_langs = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    held_out = document_languages(spark, medium_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == true_langs[row.doc_id] for row in held_out)
        > 0.97 * len(held_out)
        > 0
    )
