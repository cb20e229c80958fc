"""DuckDB queries for the labelled sample jobs."""

from headline_signals.plans.shared_sql import CLASSES, SAMPLES

CLASS_DISTRIBUTION = f"""
WITH shares AS (
    SELECT var_class, label, class_name, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct
    FROM {SAMPLES} JOIN {CLASSES} USING (var_class, label) GROUP BY var_class, label, class_name
)
SELECT *, format('{{}} ({{:+d}}) : {{:,}} ({{:.1f}}%)', class_name, var_class, n, round(pct, 1)) AS display FROM shares
"""

CLASS_KEYWORDS = f"""
WITH samples AS {SAMPLES},
present AS (SELECT var_class AS found_in, unnest(list_distinct(words)) AS word FROM samples),
classes AS (SELECT var_class, count(*) AS a, (SELECT count(*) FROM samples) - count(*) AS b FROM samples GROUP BY 1),
counted AS (
    SELECT var_class, word, a, b, count(*) FILTER (found_in = var_class) AS n_in,
           count(*) FILTER (found_in <> var_class) AS n_out
    FROM classes, present GROUP BY ALL HAVING count(*) >= 5
),
scored AS (SELECT *, ln((n_in + 1) / (a - n_in + 1)) - ln((n_out + 1) / (b - n_out + 1)) AS log_odds FROM counted)
SELECT var_class,
       (row_number() OVER (PARTITION BY var_class ORDER BY round(log_odds, 10) DESC, word))::INTEGER AS place,
       word, n_in, n_out, log_odds
FROM scored QUALIFY place <= 25
"""

# The exact counts that the sketch approximates.
PHRASE_COUNTS = f"""
SELECT var_class, phrase, count(*) AS n, (sum(count(*)) OVER (PARTITION BY var_class))::BIGINT AS total
FROM (
    SELECT var_class, unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase FROM {SAMPLES}
)
GROUP BY var_class, phrase
"""
