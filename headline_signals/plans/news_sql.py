"""DuckDB queries for the news jobs."""

from headline_signals.plans.collection_sql import RESPONSE_ITEMS_SUBQUERY
from headline_signals.plans.shared_sql import (
    clean_articles_sql,
    distinct_news_sql,
    trim_sql,
)

FEED_NEWS = f"FROM {distinct_news_sql()}"

ARTICLE_REJECTS = f"""
WITH judged AS (
    SELECT DISTINCT seq, ticker, (received_at::DATE - DATE '1970-01-01') - floor(datetime / 86400) AS age,
           CASE WHEN coalesce(datetime, 0) = 0 THEN 'no_time' WHEN age < 0 THEN 'future' WHEN age > 93 THEN 'too_old'
                WHEN coalesce({trim_sql("headline")}, '') = '' THEN 'no_title' END AS reason
    FROM articles
)
SELECT seq, ticker, reason, NULL::BIGINT AS kept_seq FROM judged WHERE reason IS NOT NULL
UNION
SELECT seq, ticker, 'duplicate', min(seq) OVER (PARTITION BY news_date, ticker, title) AS kept_seq
FROM {clean_articles_sql()} QUALIFY seq > kept_seq
"""

# Splitting on quotes puts quoted text in the even segments. Commas and newlines in the odd segments are replaced
# with private-use characters, which then delimit fields and records. Unquoted fields must not contain quotes.
NEWS_FILE_RECORDS = r"""
WITH pieces AS (SELECT file_id, string_split(regexp_replace(csv_text, '^\x{feff}', ''), '"') AS parts FROM news_files),
marked AS (
    SELECT file_id, len(parts) & 1 = 1 AS closed,
           array_to_string(list_transform(parts, lambda part, i: if(
               i & 1 = 0, part, replace(regexp_replace(part, '\r?\n', chr(57344), 'g'), ',', chr(57345))
           )), '"') AS content
    FROM pieces
),
files AS (
    SELECT file_id,
           [[if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN string_split(line, chr(57345))]
            FOR line IN string_split(content, chr(57344)) IF line <> ''] AS records,
           coalesce(closed AND records[1] = ['Date', 'Ticker', 'Title'], false) AS sound
    FROM marked
),
judged AS (
    SELECT file_id, record_no, fields,
           CASE WHEN len(fields) <> 3 THEN 'bad_shape'
                WHEN NOT regexp_full_match(fields[1], '\d{4}-\d\d-\d\d') OR try_cast(fields[1] AS DATE) IS NULL
                THEN 'bad_date'
                WHEN fields[2] = '' THEN 'no_ticker' WHEN fields[3] = '' THEN 'no_title' ELSE 'ok' END AS status
    FROM files, unnest(records[2:]) WITH ORDINALITY AS r(fields, record_no) WHERE sound
)
SELECT file_id, record_no::INTEGER AS record_no, status,
       if(status = 'ok', try_cast(fields[1] AS DATE), NULL) AS news_date,
       if(status = 'ok', fields[2], NULL) AS ticker, if(status = 'ok', fields[3], NULL) AS title
FROM judged
UNION ALL
SELECT file_id, 0, 'bad_file', NULL, NULL, NULL FROM files WHERE NOT sound
"""

MERGED_NEWS = f"""
WITH deliveries AS (
    SELECT news_date, ticker, title, 1 AS turn FROM {clean_articles_sql()}
    UNION SELECT news_date, ticker, title, 2 FROM {clean_articles_sql(RESPONSE_ITEMS_SUBQUERY, "fetched_at")}
    UNION SELECT news_date, ticker, {trim_sql("title")}, 3 FROM ({NEWS_FILE_RECORDS}) WHERE status = 'ok'
)
SELECT news_date, ticker, title, ['feed', 'response', 'file'][min(turn)] AS origin, count(*)::INTEGER AS n_sources
FROM deliveries WHERE title <> '' GROUP BY ALL
"""

TICKER_CO_MENTIONS = """
WITH stories AS (SELECT DISTINCT ticker, article_id FROM articles WHERE article_id IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM stories)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.article_id = b.article_id AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.n, b.n HAVING count(*) >= 3
"""

RELATED_TICKER_GROUPS = f"""
WITH RECURSIVE pairs AS ({TICKER_CO_MENTIONS}),
links AS (SELECT ticker_a, ticker_b FROM pairs UNION ALL SELECT ticker_b, ticker_a FROM pairs),
reach(ticker, reached) AS (
    SELECT DISTINCT ticker, ticker FROM articles
    UNION
    SELECT ticker, ticker_b FROM reach JOIN links ON reached = ticker_a
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker
"""

# The exact values that the sketches approximate.
EXACT_DISTINCT_HEADLINES = f"""
WITH news AS {distinct_news_sql()}
SELECT last_day AS news_date,
       count(DISTINCT title) FILTER (news.news_date = last_day) AS day_titles,
       count(DISTINCT ticker) FILTER (news.news_date = last_day) AS day_tickers,
       count(DISTINCT title) AS window_titles, count(DISTINCT ticker) AS window_tickers
FROM (SELECT DISTINCT news_date AS last_day FROM news) JOIN news ON news.news_date BETWEEN last_day - 93 AND last_day
GROUP BY last_day
"""

SORTED_FEED_DELAYS = """
SELECT coalesce(publisher, 'unknown') AS publisher,
       list_sort(list(floor(epoch(received_at))::BIGINT - datetime)) AS delays
FROM (SELECT DISTINCT * FROM articles)
WHERE (received_at::DATE - DATE '1970-01-01') - floor(datetime / 86400) BETWEEN 0 AND 93
GROUP BY 1
"""
