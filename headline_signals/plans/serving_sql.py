"""DuckDB query for wording drift, the only serving job that does not require a model."""

from headline_signals.plans.shared_sql import SAMPLES, distinct_news_sql

WORDING_DRIFT = rf"""
WITH titles AS (
    SELECT *, date_trunc('week', news_date)::DATE AS week_start FROM {distinct_news_sql()}
    QUALIFY count(*) OVER (PARTITION BY news_date, ticker) >= 5
),
weeks AS (SELECT week_start, count(DISTINCT (news_date, ticker)) AS n_ticker_days FROM titles GROUP BY ALL),
live AS (
    SELECT week_start, word, count(*) AS n, n / sum(n) OVER (PARTITION BY week_start) AS p
    FROM (SELECT week_start, unnest(regexp_extract_all(lower(title), '[\p{{L}}\p{{N}}]+')) AS word FROM titles)
    GROUP BY week_start, word
),
archive AS (
    SELECT word, count(*) / sum(count(*)) OVER () AS q FROM (SELECT unnest(words) AS word FROM {SAMPLES}) GROUP BY word
),
compared AS (
    SELECT week_start, sum(n) AS n_words, sum(n) FILTER (q IS NULL) AS n_unseen,
           (sum(p * log2(2 * p / (p + coalesce(q, 0)))) + sum(q * log2(2 * q / (coalesce(p, 0) + q)))) / 2
               AS divergence,
           first(word ORDER BY round(p - coalesce(q, 0), 12) DESC NULLS LAST, word) AS riser
    FROM live FULL JOIN (SELECT week_start, word, q FROM weeks, archive) USING (week_start, word)
    GROUP BY week_start
)
SELECT week_start, n_ticker_days, coalesce(n_words, 0)::BIGINT AS n_words, coalesce(n_unseen, 0)::BIGINT AS n_unseen,
       divergence, CASE WHEN divergence IS NOT NULL THEN riser END AS top_word
FROM weeks LEFT JOIN compared USING (week_start)
"""
