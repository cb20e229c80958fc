"""Shared SQL fragments for the DuckDB queries, written for readability rather than performance."""

WHITE_SPACE = r"\p{Z}\t-\r\x{85}"


def trim_sql(expr: str, characters: str = WHITE_SPACE + r"\x{1c}-\x{1f}") -> str:
    """Return SQL that strips leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^[{characters}]+|[{characters}]+$', '', 'g')"


def clean_articles_sql(
    source: str = "articles", fetched_at_col: str = "received_at"
) -> str:
    """Return a subquery of the valid rows in ``source``, with ``news_date`` and ``title`` added."""
    return f"""(
        SELECT *, DATE '1970-01-01' + day_no::INTEGER AS news_date
        FROM (
            SELECT *, {trim_sql("headline")} AS title,
                   CASE WHEN ({fetched_at_col}::DATE - DATE '1970-01-01') - floor(datetime / 86400) BETWEEN 0 AND 93
                        THEN floor(datetime / 86400) END AS day_no
            FROM {source}
        )
        WHERE datetime <> 0 AND day_no IS NOT NULL AND title <> ''
    )"""


def distinct_news_sql(source: str = "articles") -> str:
    """Return a subquery of the headlines in ``source``, deduplicated per day and ticker."""
    return f"(SELECT news_date, ticker, title, min(seq) AS seq FROM {clean_articles_sql(source)} GROUP BY ALL)"


def price_moves_sql(bars: str = "daily_bars", load: str = "bar_id DESC") -> str:
    """Return a subquery of each ticker-day's price move (null if undefined), using its first bar in ``load`` order."""
    return f"""(
        SELECT ticker, trade_date,
               CASE WHEN isfinite(ratio) THEN change END AS price_var,
               CASE WHEN isfinite(ratio) THEN ratio END AS prc_var,
               CASE WHEN NOT isfinite(ratio) OR ratio IS NULL THEN NULL
                    WHEN ratio < -0.01 THEN -1 WHEN ratio > 0.01 THEN 1 ELSE 0 END AS var_class
        FROM (
            SELECT *, close_px - lag(close_px) OVER days AS change, change / lag(close_px) OVER days AS ratio
            FROM (FROM {bars} QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY {load}) = 1)
            WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
        )
    )"""


def returns_sql(bars: str = "daily_bars") -> str:
    """Return a subquery of the ticker-days in ``bars`` with a non-null return."""
    return f"(FROM {price_moves_sql(bars)} WHERE prc_var IS NOT NULL)"


def market_ctes(
    news_sql: str = distinct_news_sql(), bars: str = "daily_bars", padded: bool = True
) -> str:
    """Return a WITH clause defining ``news``, ``returns``, all ``news_days``, labelled ``days`` and ``dataset``."""
    if padded:
        bars = (
            f"(FROM {bars} WHERE trade_date >= (SELECT min(news_date) - 5 FROM news))"
        )
    return f"""
    WITH news AS {news_sql},
    returns AS {returns_sql(bars)},
    news_days AS (
        SELECT news_date, ticker, count(*) AS n_articles, string_agg(title, ' ' ORDER BY seq) AS titles
        FROM news GROUP BY ALL
    ),
    day_returns AS (SELECT * RENAME (trade_date AS news_date) FROM returns),
    days AS (FROM news_days JOIN day_returns USING (news_date, ticker)),
    dataset AS (SELECT * EXCLUDE (n_articles) FROM days WHERE n_articles >= 5)
    """


THRESHOLDS = "(SELECT unnest([1, 2, 3, 5, 7, 10]) AS min_articles)"
CLASSES = "(FROM (VALUES (-1, 0, 'DOWN'), (0, 1, 'FLAT'), (1, 2, 'UP')) AS classes(var_class, label, class_name))"
SAMPLES = r"""(
    SELECT *, var_class + 1 AS label, regexp_extract_all(lower(titles), '[\p{L}\p{N}]+') AS words
    FROM labelled_days WHERE titles <> '' AND var_class IN (-1, 0, 1)
)"""
