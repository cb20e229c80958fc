"""DuckDB reference queries for the collection jobs.

SQL has no HTML parser, so the regexes below support only non-nested tables and the HTML entities listed here.
"""

from headline_signals.plans.shared_sql import (
    WHITE_SPACE,
    clean_articles_sql,
    returns_sql,
    trim_sql,
)

_CELL_WITHOUT_TAGS = "regexp_replace(cell, '<[^>]*>', '', 'g')"
_CELL_TEXT = trim_sql(
    f"replace(replace(replace({_CELL_WITHOUT_TAGS}, '&nbsp;', chr(160)), '&#46;', '.'), '&amp;', '&')",
    WHITE_SPACE,
)

_LISTINGS = rf"""(
    WITH first_tables AS (
        SELECT *,
               regexp_extract(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table.*?(</table>|$)') AS markup
        FROM universe_pages
    ),
    table_rows AS (
        SELECT page_id, url, fetched_at, row_no,
               [{_CELL_TEXT} FOR cell IN regexp_split_to_array(row_markup, '(?i)<t[dh](\s[^>]*)?>')[2:]] AS cells
        FROM first_tables,
             unnest(regexp_split_to_array(markup, '(?i)<tr(\s[^>]*)?>')[2:]) WITH ORDINALITY AS r(row_markup, row_no)
    )
    SELECT body.page_id, body.url, body.fetched_at, body.row_no,
           replace(body.cells[list_position(head.cells, 'Symbol')], '.', '-') AS ticker,
           nullif(body.cells[list_position(head.cells, 'Sector')], '') AS sector
    FROM table_rows body JOIN table_rows head ON head.page_id = body.page_id AND head.row_no = 1
    WHERE body.row_no > 1 AND ticker <> ''
)"""

TICKER_UNIVERSE = f"""
SELECT ticker,
       first(sector ORDER BY fetched_at DESC, page_id DESC, row_no) FILTER (sector IS NOT NULL) AS sector,
       count(DISTINCT page_id) AS n_pages, max(fetched_at) AS last_seen
FROM {_LISTINGS} GROUP BY ticker
"""

UNIVERSE_CHANGES = f"""
WITH visits AS (
    SELECT page_id, url, fetched_at, list(DISTINCT ticker) AS members,
           lag(list(DISTINCT ticker), 1, []) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS earlier
    FROM {_LISTINGS} GROUP BY page_id, url, fetched_at
)
SELECT page_id, ticker, url, fetched_at, if(ticker IN members, 'added', 'removed') AS movement
FROM visits, unnest(members || earlier) AS t(ticker)
WHERE (ticker IN members) <> (ticker IN earlier)
"""

_PARSED_RESPONSES = """(
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'ARRAY'
                   THEN json_extract(try_cast(payload AS JSON), '$[*]') END AS items
    FROM news_responses
)"""

RESPONSE_ITEMS_SUBQUERY = f"""(
    SELECT response_id, (place - 1)::INTEGER AS item_pos, ticker, fetched_at,
           coalesce(CASE WHEN json_type(item, '$.datetime') IN ('BIGINT', 'UBIGINT')
                         THEN try_cast(item ->> '$.datetime' AS BIGINT) END, 0) AS datetime,
           CASE WHEN json_type(item, '$.headline') = 'VARCHAR' THEN item ->> '$.headline' ELSE '' END AS headline
    FROM {_PARSED_RESPONSES}, unnest(items) WITH ORDINALITY AS i(item, place)
)"""

RESPONSE_ITEMS = f"SELECT * EXCLUDE (fetched_at) FROM {RESPONSE_ITEMS_SUBQUERY}"

COLLECTED_NEWS = f"""
SELECT news_date, ticker,
       (row_number() OVER (PARTITION BY news_date, ticker ORDER BY min([response_id, item_pos])))::INTEGER
           AS item_order,
       title
FROM {clean_articles_sql(RESPONSE_ITEMS_SUBQUERY, "fetched_at")}
WHERE ticker IN (SELECT ticker FROM {_LISTINGS})
GROUP BY news_date, ticker, title
"""

SOURCE_COVERAGE = f"""
WITH latest AS (
    FROM {_PARSED_RESPONSES} QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC) = 1
),
kept AS (SELECT response_id, count(*) AS n FROM {clean_articles_sql(RESPONSE_ITEMS_SUBQUERY, "fetched_at")} GROUP BY ALL),
priced AS (SELECT ticker, count(*) AS n FROM {returns_sql()} GROUP BY ALL)
SELECT ticker,
       CASE WHEN response_id IS NULL THEN 'not_requested' WHEN items IS NULL THEN 'error'
            WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS news_status,
       coalesce(kept.n, 0) AS n_articles, coalesce(priced.n, 0) AS n_return_days
FROM ({TICKER_UNIVERSE})
LEFT JOIN latest USING (ticker) LEFT JOIN kept USING (response_id) LEFT JOIN priced USING (ticker)
"""

NEWS_REQUEST_WINDOWS = f"""
WITH today AS (SELECT DATE '1970-01-01' + (epoch_ms(now()) // 86400000)::INTEGER),
answered AS (
    SELECT ticker, max(fetched_at)::DATE AS day FROM {_PARSED_RESPONSES}
    WHERE items IS NOT NULL AND fetched_at::DATE <= (FROM today) GROUP BY ticker
)
SELECT ticker, day AS last_answered, greatest(day, (FROM today) - 93) AS request_from, (FROM today) AS request_to
FROM ({TICKER_UNIVERSE}) LEFT JOIN answered USING (ticker)
"""
