"""DuckDB SQL queries for the dataset jobs."""

from headline_signals.plans.collection_sql import TICKER_UNIVERSE
from headline_signals.plans.shared_sql import (
    CLASSES,
    THRESHOLDS,
    clean_articles_sql,
    market_ctes,
)

TICKER_DAYS = f"{market_ctes()} FROM days"

TRAINING_DATASET = f"{market_ctes()} FROM dataset"

DATASET_PREVIEW = f"""{market_ctes()}
SELECT (row_number() OVER (ORDER BY news_date, ticker))::INTEGER AS row_no, * FROM dataset QUALIFY row_no <= 5
"""

CLASS_BALANCE_BY_THRESHOLD = f"""{market_ctes()},
counted AS (
    SELECT min_articles, var_class, class_name,
           (SELECT count(*) FROM days WHERE n_articles >= min_articles AND days.var_class = classes.var_class) AS n,
           (SELECT count(*) FROM days WHERE n_articles >= min_articles) AS total
    FROM {THRESHOLDS}, {CLASSES} classes
)
SELECT *, if(total = 0, 0, 100 * n / total) AS pct FROM counted
"""

STAGE_ROW_COUNTS = f"""{market_ctes()}
SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS n FROM articles
UNION ALL SELECT 2, 'clean', count(*) FROM {clean_articles_sql()}
UNION ALL SELECT 3, 'distinct', count(*) FROM news
UNION ALL SELECT 4, 'labelled', count(*) FROM news JOIN day_returns USING (news_date, ticker)
UNION ALL SELECT 5, 'ticker_days', count(*) FROM days
UNION ALL SELECT 6, 'dataset', count(*) FROM dataset
"""

LABEL_BAND_SWEEP = f"""{market_ctes()},
grid AS (SELECT unnest([50, 100, 200, 300]) AS band_bp, min_articles FROM {THRESHOLDS})
SELECT band_bp, min_articles,
       count(*) FILTER (prc_var < -band_bp / 10000) AS n_down,
       count(*) FILTER (prc_var BETWEEN -band_bp / 10000 AND band_bp / 10000) AS n_flat,
       count(*) FILTER (prc_var > band_bp / 10000) AS n_up
FROM grid LEFT JOIN days ON n_articles >= min_articles GROUP BY ALL
"""

SECTOR_CLASS_BALANCE = f"""{market_ctes()},
placed AS (
    SELECT coalesce(sector, 'unknown') AS sector, ticker, var_class, count(*) OVER (PARTITION BY ticker) AS n
    FROM dataset LEFT JOIN ({TICKER_UNIVERSE}) USING (ticker)
)
SELECT sector, count(DISTINCT ticker) AS n_tickers, count(*) FILTER (var_class = -1) AS n_down,
       count(*) FILTER (var_class = 0) AS n_flat, count(*) FILTER (var_class = 1) AS n_up,
       first(ticker ORDER BY n DESC, ticker) AS top_ticker, max(n) / count(*) AS top_share
FROM placed GROUP BY sector
"""

# The exact return distributions that the quantile sketches approximate.
SORTED_RETURNS_BY_THRESHOLD = f"""{market_ctes()}
SELECT min_articles, list_sort(list(prc_var)) AS returns
FROM {THRESHOLDS} JOIN days ON n_articles >= min_articles GROUP BY ALL
"""
