"""DuckDB reference query for the naive Bayes baseline, the only model that SQL can reproduce exactly."""

from headline_signals.plans.shared_sql import SAMPLES

NAIVE_BAYES_PREDICTIONS = f"""
WITH samples AS (SELECT *, news_date < '2023-10-01' AS trains FROM {SAMPLES}),
occurrences AS (SELECT sample_id, var_class, trains, unnest(words[:128]) AS word FROM samples),
vocabulary AS (SELECT DISTINCT word FROM occurrences WHERE trains),
classes AS (
    SELECT var_class AS class, ln(count(*) / sum(count(*)) OVER ()) AS prior, sum(len(words[:128])) AS n_words
    FROM samples WHERE trains GROUP BY var_class
),
counts AS (SELECT var_class AS class, word, count(*) AS n FROM occurrences WHERE trains GROUP BY ALL),
likelihoods AS (
    SELECT class, word, ln((coalesce(n, 0) + 1) / (n_words + (SELECT count(*) FROM vocabulary))) AS weight
    FROM (FROM classes, vocabulary) LEFT JOIN counts USING (class, word)
),
evidence AS (
    SELECT sample_id, class, sum(weight) AS weight FROM occurrences JOIN likelihoods USING (word)
    WHERE NOT trains GROUP BY ALL
)
SELECT sample_id, var_class, class AS predicted_class, prior + coalesce(weight, 0) AS log_score
FROM (FROM samples, classes WHERE NOT trains) LEFT JOIN evidence USING (sample_id, class)
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY round(log_score, 8) DESC, class) = 1
"""
