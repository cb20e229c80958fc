"""DuckDB SQL queries for the evaluation jobs."""


def _f1_sql(label: int) -> str:
    denominator = f"count(*) FILTER (true_label = {label}) + count(*) FILTER (prediction = {label})"
    return f"2 * count(*) FILTER (true_label = {label} AND prediction = {label}) / nullif({denominator}, 0)"


# Aggregate expression over scores. A label that never occurs has a null F1 and is excluded from the mean.
MACRO_F1 = f"list_avg([{', '.join(map(_f1_sql, range(3)))}])"

SCORES = f"""
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN len(logits) = 3 AND len([x FOR x IN logits IF isfinite(x)]) = 3 THEN logits::DOUBLE[] END AS z
    FROM eval_logits
),
weighed AS (SELECT *, [exp(x - list_max(z)) FOR x IN z] AS odds FROM checked),
logged AS (
    SELECT *, list_position(z, list_max(z)) - 1 AS prediction, [x / list_sum(odds) FOR x IN odds] AS p FROM weighed
),
scores AS (FROM logged WHERE z IS NOT NULL AND true_label BETWEEN 0 AND 2),
validated AS (
    SELECT candidate_id, epoch_no, count(*) AS n_val, {MACRO_F1} AS val_f1
    FROM scores WHERE split_name = 'val' GROUP BY candidate_id, epoch_no
),
best AS (
    FROM validated QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY round(val_f1, 12) DESC, epoch_no) = 1
),
tested AS (FROM scores SEMI JOIN best USING (candidate_id, epoch_no) WHERE split_name = 'test'),
names AS (FROM (VALUES (0, 'DOWN'), (1, 'FLAT'), (2, 'UP')) AS names(label, class_name))
"""

ARGMAX_PREDICTIONS = f"""{SCORES}
SELECT candidate_id, epoch_no, sample_id, split_name, prediction, prediction - 1 AS predicted_class, class_name,
       list_max(p) AS confidence
FROM logged LEFT JOIN names ON label = prediction
"""

TRAINING_HISTORY = f"""{SCORES},
losses AS (
    SELECT candidate_id, epoch_no, count(*) FILTER (isfinite(loss)) AS good, count(*) AS taken,
           avg(loss) FILTER (isfinite(loss)) AS mean_loss
    FROM (SELECT DISTINCT * FROM train_steps) GROUP BY ALL
),
epochs AS (FROM losses FULL JOIN validated USING (candidate_id, epoch_no))
SELECT candidate_id, epoch_no, coalesce(good, 0) AS n_steps, coalesce(taken - good, 0) AS n_bad_steps,
       mean_loss, val_f1,
       coalesce(round(val_f1, 12) > 0, false) AND NOT EXISTS (
           FROM validated earlier
           WHERE earlier.candidate_id = epochs.candidate_id AND earlier.epoch_no < epochs.epoch_no
             AND round(earlier.val_f1, 12) >= round(epochs.val_f1, 12)
       ) AS improved
FROM epochs
"""

BEST_CHECKPOINTS = f"""{SCORES}
SELECT candidate_id, epoch_no AS best_epoch, n_val, val_f1, coalesce(n, 0) AS n_test, test_f1
FROM best LEFT JOIN (SELECT candidate_id, count(*) AS n, {MACRO_F1} AS test_f1 FROM tested GROUP BY candidate_id)
USING (candidate_id)
"""

CONFUSION_MATRICES = f"""{SCORES}
SELECT candidate_id, split_name, truth.class_name AS actual, guess.class_name AS predicted,
       (SELECT count(*) FROM scores
        WHERE scores.candidate_id = best.candidate_id AND scores.epoch_no = best.epoch_no
          AND scores.split_name = splits.split_name AND true_label = truth.label AND prediction = guess.label) AS n
FROM best, (VALUES ('val'), ('test')) AS splits(split_name), names truth, names guess
"""

CLASSIFICATION_REPORT = f"""{SCORES},
tallies AS (
    SELECT candidate_id, class_name, count(*) FILTER (true_label = label AND prediction = label) AS hits,
           count(*) FILTER (prediction = label) AS calls, count(*) FILTER (true_label = label) AS support
    FROM tested, names GROUP BY ALL
),
classes AS (
    SELECT *, hits / greatest(calls, 1) AS "precision", hits / greatest(support, 1) AS recall,
           2 * hits / greatest(calls + support, 1) AS f1
    FROM tallies
)
SELECT candidate_id, class_name AS row_name, "precision", recall, f1, support FROM classes
UNION ALL
SELECT candidate_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT candidate_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes WHERE calls + support > 0 GROUP BY 1
UNION ALL
SELECT candidate_id, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY 1
"""

MODEL_SUMMARY = f"""{SCORES}
SELECT candidate_id, run_id, model_order, model_name, round_even(round(val_f1 * 1e12) / 1e8, 0) / 1e4 AS val_f1,
       if(row_number() OVER (PARTITION BY run_id ORDER BY round(best.val_f1, 12) DESC, model_order, candidate_id) = 1,
          '✓', '') AS best
FROM best JOIN candidates USING (candidate_id)
"""

SCORES_BY_SLICE = f"""{SCORES},
sliced AS (
    SELECT *, unnest(['ticker', 'month']) AS slice_kind, unnest([ticker, strftime(news_date, '%Y-%m')]) AS slice_value
    FROM tested JOIN labelled_days USING (sample_id)
)
SELECT candidate_id, slice_kind, slice_value, count(*) AS n, avg((prediction = true_label)::INTEGER) AS accuracy,
       {MACRO_F1} AS macro_f1
FROM sliced GROUP BY candidate_id, slice_kind, slice_value
"""

CANDIDATE_AGREEMENT = f"""{SCORES},
votes AS (SELECT *, prediction = true_label AS is_right FROM tested JOIN candidates USING (candidate_id)),
pairs AS (
    SELECT a.candidate_id AS candidate_a, b.candidate_id AS candidate_b, run_id, count(*) AS n,
           count(*) FILTER (a.prediction = b.prediction) AS n_same,
           count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
           count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right
    FROM votes a JOIN votes b USING (run_id, sample_id) WHERE a.candidate_id < b.candidate_id GROUP BY ALL
)
SELECT *, pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS mcnemar FROM pairs
"""

ENSEMBLE_PREDICTIONS = f"""{SCORES},
means AS (
    SELECT run_id, sample_id, count(*)::INTEGER AS n_models, avg(p[1]) AS p_down, avg(p[2]) AS p_flat, avg(p[3]) AS p_up
    FROM tested JOIN candidates USING (candidate_id) GROUP BY ALL
)
SELECT * EXCLUDE (compared), list_position(compared, list_max(compared)) - 1 AS ensemble_label
FROM (SELECT *, [round(x, 12) FOR x IN [p_down, p_flat, p_up]] AS compared FROM means)
"""

DIRECTIONAL_PRECISION = f"""{SCORES},
trials AS (
    SELECT *, prediction = label AND round(p[label + 1], 12) >= min_confidence_pct / 100 AS is_called
    FROM tested, names, (SELECT unnest([0, 50, 60, 70, 80, 90]) AS min_confidence_pct) WHERE label <> 1
),
tallies AS (
    SELECT candidate_id, class_name AS direction, min_confidence_pct, count(*) FILTER (is_called) AS n_calls,
           count(*) FILTER (is_called AND true_label = label) AS n_right, count(*) FILTER (true_label = label) AS n_true
    FROM trials GROUP BY ALL
)
SELECT * EXCLUDE (n_true), n_right / greatest(n_calls, 1) AS "precision", n_right / greatest(n_true, 1) AS recall
FROM tallies
"""

# Compute AUC with the Mann-Whitney rank-sum formula, assigning tied probabilities their average rank.
CLASS_AUC = f"""{SCORES},
ranked AS (
    SELECT candidate_id, epoch_no, split_name, label, true_label = label AS is_positive,
           (rank() OVER curve + count(*) OVER curve) / 2 AS mean_rank
    FROM scores, names
    WINDOW curve AS (PARTITION BY candidate_id, epoch_no, split_name, label ORDER BY round(p[label + 1], 9))
)
SELECT candidate_id, epoch_no, split_name, label, count(*) FILTER (is_positive) AS n_positive,
       count(*) FILTER (NOT is_positive) AS n_negative,
       (sum(mean_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY candidate_id, epoch_no, split_name, label
"""
