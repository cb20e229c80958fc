"""Test that the factorization machine detects toxic text and learns feature interactions a linear model cannot."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from headline_signals.llm.factorization import FactorizationMachine
from headline_signals.llm.queries import toxicity_scores
from headline_signals.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from headline_signals.sources.tables import create_dataframe
from tests.helpers import get_executed_plan, append_input_file
from tests.llm.helpers import (
    make_edge_case_rows,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id bigint, toxic int")
    )


def test_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.5, rng.normal(size=9), rng.normal(size=(3, 9)))
    feature_sets = [[0, 3, 4, 8], [], [2]]
    interactions = [
        sum(
            model.factors[:, a] @ model.factors[:, b]
            for a in features
            for b in features
            if a < b
        )
        for features in feature_sets
    ]
    expected = [
        0.5 + model.weights[features].sum() + interaction
        for features, interaction in zip(feature_sets, interactions)
    ]
    assert model.logits(
        np.array([0, 3, 4, 8, 2]), np.array([4, 0, 1])
    ) == pytest.approx(expected)


def test_context_dependent_toxicity_requires_pairwise_factors(spark):
    # Synthetic data: each word is toxic for one group and harmless for the other.
    rng = random.Random(2)
    cases = [(rng.randrange(2), rng.randrange(2)) for _ in range(500)]
    groups = ["gnomes", "elves"]
    words = ["tiny", "lanky"]
    texts = [
        f"{groups[group]} {generate_text(n, 60)} {words[word]}"
        for n, (group, word) in enumerate(cases)
    ]
    docs = make_documents(spark, enumerate(texts))
    true_labels = [int(group == word) for group, word in cases]

    def compute_accuracy(n_factors):
        model = fit_toxicity(
            docs,
            labels(spark, enumerate(true_labels[:400])),
            hash_bits=14,
            n_factors=n_factors,
        )
        return np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in score_toxicity(docs, model).collect()[400:]
            ]
        )

    assert compute_accuracy(n_factors=4) > 0.95 and compute_accuracy(n_factors=0) < 0.7


def test_edge_case_rows_are_scored_and_long_texts_are_not_truncated(spark):
    # "zorblat" is a synthetic toxic term.
    train_rows = [
        (100 + n, generate_text(n, 30) + " Zorblat!" * (n % 5 == 0)) for n in range(200)
    ]
    rows = [
        *make_edge_case_rows(),
        *train_rows,
        (50, generate_text(1, 30_000) + " zorblat"),
    ]
    label_rows = [
        *((100 + n, int(n % 5 == 0)) for n in range(200)),
        (100, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = make_documents(spark, rows)
    model = fit_toxicity(docs, labels(spark, label_rows))
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert (
        scores[0].score
        == scores[1].score
        == pytest.approx(1 / (1 + np.exp(-model.bias)))
    )
    assert {row.doc_id for row in scores if row.predicted} == {50, *range(100, 300, 5)}
    filtered = drop_toxic(docs, model)
    assert (filtered.count(), filtered.columns) == (
        len(rows) - 41,
        docs.columns,
    ) and "Exchange" not in get_executed_plan(filtered)


def test_model_without_labels_predicts_non_toxic_and_handles_empty_input(spark):
    model = fit_toxicity(make_documents(spark, []), labels(spark, []))
    assert score_toxicity(make_documents(spark, [(1, "any text")]), model).first() == (
        1,
        pytest.approx(0.1),
        0,
    )
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, data_dir):
    scores = {row.doc_id: row for row in toxicity_scores(spark, medium_dir).collect()}
    label_rows = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    label_prediction_pairs = [
        (row["toxic"], scores[row["doc_id"]].predicted)
        for row in label_rows
        if scores[row["doc_id"]].held_out
    ]
    assert (
        2 * label_prediction_pairs.count((1, 1)) / np.sum(label_prediction_pairs) > 0.7
    )

    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ scores[row["doc_id"]].held_out}
        for row in label_rows
    ]
    append_input_file(data_dir, "labels", pa.Table.from_pylist(flipped_labels))
    append_input_file(
        data_dir,
        "documents",
        pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"]),
    )
    assert {
        row.doc_id: row for row in toxicity_scores(spark, data_dir).collect()
    } == scores
