"""DuckDB SQL queries for the enrichment jobs."""

from headline_signals.plans.news_sql import NEWS_FILE_RECORDS
from headline_signals.plans.shared_sql import (
    market_ctes,
    price_moves_sql,
    distinct_news_sql,
)

_FILE_NEWS = (
    f"(SELECT *, record_no AS seq FROM ({NEWS_FILE_RECORDS}) WHERE status = 'ok')"
)

ENRICHED_NEWS_FILES = f"""{market_ctes(_FILE_NEWS)}
SELECT file_id, record_no, news_date, ticker, title, price_var, prc_var, var_class
FROM news LEFT JOIN day_returns USING (news_date, ticker)
"""

NEWS_WITH_PRICES = f"""{market_ctes()}
SELECT seq, news_date, ticker, title, price_var, prc_var, var_class
FROM news LEFT JOIN day_returns USING (news_date, ticker)
"""

LABELLED_NEWS_IN_ORDER = f"""{market_ctes()}
SELECT news_date, ticker, (row_number() OVER (PARTITION BY news_date, ticker ORDER BY seq))::INTEGER AS item_order,
       title, price_var, prc_var, var_class
FROM news JOIN day_returns USING (news_date, ticker)
"""

PRICE_REQUEST_RANGES = f"""
WITH ranges AS (
    SELECT ticker, count(*) AS n_news,
           min(min(news_date)) OVER () - 5 AS first_day, max(max(news_date)) OVER () + 1 AS end_day
    FROM {distinct_news_sql()} GROUP BY ticker
)
SELECT ticker, n_news, first_day::VARCHAR AS range_start, end_day::VARCHAR AS range_end,
       epoch(first_day)::BIGINT AS start_epoch, epoch(end_day)::BIGINT AS end_epoch,
       (SELECT count(DISTINCT trade_date) FROM daily_bars bars
        WHERE bars.ticker = ranges.ticker AND trade_date >= first_day AND trade_date < end_day) AS n_bar_days
FROM ranges
"""

MISSING_PRICE_REASONS = f"""{market_ctes()},
unpriced AS (
    SELECT n_articles,
           CASE WHEN isodow(news_date) > 5 THEN 'weekend'
                WHEN news_date NOT IN (SELECT trade_date FROM daily_bars) THEN 'holiday'
                WHEN ticker NOT IN (SELECT ticker FROM daily_bars) THEN 'no_ticker'
                WHEN NOT EXISTS (FROM daily_bars bars WHERE bars.ticker = news_days.ticker AND trade_date = news_date)
                THEN 'no_bar'
                ELSE 'no_return' END AS reason
    FROM news_days ANTI JOIN day_returns USING (news_date, ticker)
)
SELECT reason, coalesce(sum(n_articles), 0)::BIGINT AS n_news, count(n_articles) AS n_ticker_days
FROM (SELECT unnest(['weekend', 'holiday', 'no_ticker', 'no_bar', 'no_return']) AS reason)
LEFT JOIN unpriced USING (reason) GROUP BY reason
"""

NEXT_SESSION_LABELS = f"""
WITH sessions AS (
    SELECT *, epoch(timezone('America/New_York', trade_date + INTERVAL 16 HOUR))::BIGINT AS closes_at FROM {price_moves_sql()}
),
timed AS (FROM {distinct_news_sql()} JOIN (SELECT DISTINCT seq, datetime FROM articles) USING (seq))
SELECT seq, news_date, timed.ticker, trade_date AS session_date, prc_var, var_class
FROM timed ASOF LEFT JOIN sessions ON timed.ticker = sessions.ticker AND datetime < closes_at
"""
