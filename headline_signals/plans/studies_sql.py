"""DuckDB queries for the market studies."""

from headline_signals.plans.shared_sql import CLASSES, market_ctes

NEWS_VOLUME_VS_MOVE = f"""{market_ctes(padded=False)}
SELECT list_max([edge FOR edge IN [0, 1, 2, 3, 5, 7, 10] IF edge <= coalesce(n_articles, 0)]) AS bucket_from,
       count(*) AS n_days, avg(abs(prc_var)) AS mean_abs_return, median(abs(prc_var)) AS median_abs_return,
       avg((var_class <> 0)::INTEGER) AS share_moved
FROM day_returns LEFT JOIN news_days USING (news_date, ticker)
WHERE news_date BETWEEN (SELECT min(news_date) FROM news) AND (SELECT max(news_date) FROM news)
  AND ticker IN (SELECT ticker FROM news)
GROUP BY 1
"""

NEWS_VOLUME_SPIKES = f"""{market_ctes(padded=False)},
compared AS (
    SELECT news_date, ticker, n_articles,
           (SELECT count(*) FROM news
            WHERE news.ticker = today.ticker AND today.news_date - news.news_date BETWEEN 1 AND 28) AS n_prior
    FROM news_days today WHERE n_articles >= 5 AND news_date >= (SELECT min(news_date) + 28 FROM news)
)
SELECT compared.*, var_class FROM compared LEFT JOIN day_returns USING (news_date, ticker)
WHERE 28 * n_articles > 3 * n_prior
"""

_NUMBERED_RETURNS = f"""{market_ctes(padded=False)},
numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY news_date) AS place FROM day_returns),
events AS (FROM numbered SEMI JOIN dataset USING (news_date, ticker))
"""

RETURNS_AROUND_BUSY_DAYS = f"""{_NUMBERED_RETURNS}
SELECT events.var_class AS event_class, (paired.place - events.place)::INTEGER AS day_offset, count(*) AS n,
       avg(paired.prc_var) AS mean_return, avg(abs(paired.prc_var)) AS mean_abs_return
FROM events JOIN numbered paired ON paired.ticker = events.ticker AND abs(paired.place - events.place) <= 3
GROUP BY ALL
"""

CLASS_TRANSITIONS = f"""{_NUMBERED_RETURNS},
steps AS (
    SELECT earlier.var_class AS previous_class, events.var_class, count(*) AS n
    FROM events JOIN numbered earlier ON earlier.ticker = events.ticker AND earlier.place = events.place - 1
    GROUP BY ALL
)
SELECT previous_class, var_class, coalesce(steps.n, 0) AS n,
       coalesce(steps.n / sum(steps.n) OVER (PARTITION BY previous_class), 0) AS share
FROM (SELECT unnest([-1, 0, 1]) AS previous_class, var_class FROM {CLASSES})
LEFT JOIN steps USING (previous_class, var_class)
"""

TOP_MOVERS = f"""{market_ctes()}
SELECT news_date, var_class,
       (row_number() OVER (PARTITION BY news_date, var_class ORDER BY abs(prc_var) DESC, ticker))::INTEGER AS place,
       ticker, prc_var, titles
FROM dataset WHERE var_class <> 0 QUALIFY place <= 5
"""
