"""Test the base quality metrics and Kneser-Ney model against reference implementations, and both perplexity bounds."""

import math
import random
import string
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from headline_signals.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    fit_language_model,
    compute_log_perplexities,
)
from headline_signals.llm.quality import drop_low_quality, evaluate_quality
from headline_signals.llm.queries import quality_verdicts
from headline_signals.llm.queries_sql import TEXT_MEASURES
from tests.helpers import assert_matches_sql, assert_rows_equal, append_input_file
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents,
    generate_text,
)


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts, discounts = Counter(counts.values()), [0]
            if all(count_of_counts[k] for k in (1, 2, 3)):
                ratio = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                discounts = [
                    k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[n] = (
                0,
                *(discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS),
            )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        discounts = self.discounts[len(ngram)]
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        discounted_count = counts[ngram[-1]] - discounts[min(counts[ngram[-1]], 3)]
        return (
            (discounted_count + backoff_mass * lower_order_prob) / counts.total()
            if counts
            else lower_order_prob
        )

    def log_perplexity(self, text):
        return -sum(
            math.log(self.probability(ngram)) for ngram in self.grams(text)
        ) / len(self.grams(text))


def test_log_perplexity_matches_reference_with_one_or_many_shards(spark):
    train_rows = [
        *((n, generate_text(n, 25), "en") for n in range(6)),
        *((10 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    eval_rows = [
        *train_rows,
        train_rows[0],
        (30, "theron quiz ἄ", "en"),
        (None, generate_text(9, 9), "en"),
        (31, "any", "unknown"),
    ]
    reference_models = {
        lang: ReferenceKneserNey(
            [text for _, text, doc_lang in train_rows if doc_lang == lang], 4
        )
        for lang in ("en", None, "unknown")
    }
    assert reference_models["en"].discounts[4][1:] != FALLBACK_DISCOUNTS
    assert sum(
        reference_models["en"].probability(b"the" + bytes([next_byte]))
        for next_byte in range(256)
    ) == pytest.approx(1)

    model = fit_language_model(make_documents(spark, train_rows), order=4)
    unsharded_scores = compute_log_perplexities(
        make_documents(spark, eval_rows), model, order=4
    ).collect()
    expected = {
        doc_id: reference_models[lang].log_perplexity(text)
        for doc_id, text, lang in eval_rows
    }
    assert {
        row.doc_id: row.log_perplexity for row in unsharded_scores
    } == pytest.approx(expected, abs=1e-5)
    for shard_entries in (model.count() // 2 - 1, 400):
        assert_rows_equal(
            compute_log_perplexities(
                make_documents(spark, eval_rows),
                model,
                order=4,
                shard_entries=shard_entries,
            ),
            unsharded_scores,
        )


def test_per_language_perplexity_bounds_reject_noise_and_filler(spark):
    rng = random.Random(1)

    def generate_noise():
        return " ".join(
            "".join(rng.choices(string.ascii_letters, k=5)) for _ in range(150)
        )

    clean = [
        *((n, generate_text(n, 150), "en") for n in range(60)),
        *((100 + n, generate_noise(), "xx") for n in range(20)),
    ]
    nav_menus = [
        (201 + n, generate_text(201 + n, 150).replace(" ", " | "), "en")
        for n in range(9)
    ]
    filler = [
        (300 + n, " ".join("a" * (60 + n + i) for i in range(30)), "en")
        for n in range(8)
    ]
    rejected = (
        evaluate_quality(
            make_documents(
                spark, [*clean, (200, generate_noise(), "en"), *nav_menus, *filler]
            )
        )
        .filter("NOT kept")
        .collect()
    )
    assert {row.doc_id for row in rejected if row.perplexity > row.upper_bound} == set(
        range(200, 210)
    )
    assert {row.doc_id for row in rejected if row.perplexity < row.lower_bound} == set(
        range(300, 308)
    )
    assert not any(row.base_failed for row in rejected)


def test_quality_verdicts_matches_reference_sql_and_keeps_clean_documents(
    spark, small_dir, data_dir
):
    repetitive_texts = [
        "a b c d e " * 2 + generate_text(n, length) for n, length in enumerate((39, 40))
    ]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a\n\n \na\n \na\r\na",
        "w " * 6,
        generate_text(1, 9),
        generate_text(1, 10),
        generate_text(2, 20_000),
    ]
    append_input_file(
        data_dir,
        "documents",
        pq.read_table(
            f"{small_dir}/documents.parquet", columns=["doc_id", "text", "lang"]
        ),
    )
    append_input_file(
        data_dir,
        "documents",
        pa.table(
            {
                "doc_id": range(-len(edge_cases), 0),
                "text": edge_cases,
                "lang": ["zz"] * len(edge_cases),
            }
        ),
    )
    verdicts = quality_verdicts(spark, data_dir)
    assert_matches_sql(verdicts.select(verdicts.columns[:7]), data_dir, TEXT_MEASURES)
    assert verdicts.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    clean = verdicts.join(
        spark.read.parquet(f"{small_dir}/labels.parquet").filter("quality = 1"),
        "doc_id",
    )
    assert (
        clean.filter("NOT base_failed").selectExpr("avg(int(kept))").first()[0] > 0.95
    )


def test_drop_low_quality_handles_edge_cases_and_empty_input(spark):
    docs = make_documents(
        spark,
        [
            (*row, f"only {row[0]}")
            for row in make_edge_case_rows() + make_edge_case_rows()
        ],
    )
    filtered = drop_low_quality(docs, order=2)
    assert filtered.columns == docs.columns
    assert_rows_equal(filtered.select("doc_id"), [(len(EDGE_CASE_TEXTS),)])
    assert drop_low_quality(make_documents(spark, []), order=2).isEmpty()
