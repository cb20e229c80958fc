"""DuckDB reference queries for the expected state of the streaming tables after all input is processed."""

from headline_signals.plans.collection_sql import RESPONSE_ITEMS_SUBQUERY
from headline_signals.plans.evaluation_sql import MACRO_F1, SCORES
from headline_signals.plans.shared_sql import clean_articles_sql, market_ctes

DISTINCT_HEADLINES = (
    f"SELECT DISTINCT news_date, ticker, title FROM {clean_articles_sql()}"
)

RESPONSE_HEADLINES = f"""
SELECT news_date, ticker, title, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM {clean_articles_sql(RESPONSE_ITEMS_SUBQUERY, "fetched_at")} GROUP BY ALL
"""

READY_TICKER_DAYS = f"""
SELECT news_date, ticker, count(*) AS n_articles, list_sort(list(arrived_at))[5] AS ready_at
FROM (SELECT news_date, ticker, title, min(received_at) AS arrived_at FROM {clean_articles_sql()} GROUP BY ALL)
GROUP BY ALL HAVING count(*) >= 5
"""

NEWS_BURSTS = f"""
WITH marked AS (
    SELECT *, datetime - lag(datetime) OVER (PARTITION BY ticker ORDER BY datetime) > 1800 AS opens FROM {clean_articles_sql()}
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY datetime) AS burst_no FROM marked)
SELECT ticker, min(datetime) AS first_time, max(datetime) AS last_time, count(DISTINCT title) AS n_titles
FROM numbered GROUP BY ticker, burst_no HAVING n_titles >= 5
"""

LABELLED_HEADLINES = f"""{market_ctes(padded=False)}
SELECT news_date, ticker, title, prc_var, var_class FROM news LEFT JOIN day_returns USING (news_date, ticker)
"""

TRAINING_DATASET = f"{market_ctes(padded=False)} FROM dataset"

CHECKPOINT_METRICS = f"""{SCORES},
measured AS (
    SELECT candidate_id, epoch_no, split_name, count(*) AS n, avg((prediction = true_label)::INTEGER) AS accuracy,
           {MACRO_F1} AS macro_f1
    FROM scores GROUP BY candidate_id, epoch_no, split_name
)
SELECT candidate_id, epoch_no, split_name, coalesce(n, 0) AS n_scores, n_rows - coalesce(n, 0) AS n_invalid,
       accuracy, macro_f1
FROM (SELECT candidate_id, epoch_no, split_name, count(*) AS n_rows FROM logged GROUP BY ALL)
LEFT JOIN measured USING (candidate_id, epoch_no, split_name)
"""
