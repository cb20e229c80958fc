"""DuckDB queries for the price jobs."""

from headline_signals.plans.shared_sql import price_moves_sql, returns_sql

DAILY_RETURNS = f"FROM {returns_sql()}"


def _parse_price_sql(column_name: str) -> str:
    price_expr = f"try_cast(cells[list_position(header, '{column_name}')] AS DOUBLE)"
    return f"CASE WHEN isfinite({price_expr}) THEN {price_expr} END"


DOWNLOAD_BARS = rf"""
WITH texts AS (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM price_downloads),
split AS (
    SELECT download_id, ticker, line_no, string_split(lines[1], ',') AS header, string_split(line, ',') AS cells,
           try_cast(regexp_extract(line, '^\d{{4}}-\d\d-\d\d') AS DATE) AS trade_date
    FROM texts, unnest(lines[2:]) WITH ORDINALITY AS l(line, line_no)
)
SELECT download_id, trade_date, ticker, {_parse_price_sql("Open")} AS open_px, {_parse_price_sql("High")} AS high_px,
       {_parse_price_sql("Low")} AS low_px, {_parse_price_sql("Close")} AS close_px,
       try_cast(regexp_extract(cells[list_position(header, 'Volume')], '^\s*[+-]?\d+\s*$') AS BIGINT) AS volume
FROM split WHERE trade_date IS NOT NULL AND len(cells) = len(header)
QUALIFY line_no = max(line_no) OVER (PARTITION BY download_id, trade_date)
"""

UPSERTED_CLOSES = f"""
WITH stored AS (
    SELECT ticker, trade_date, bar_id, CASE WHEN isfinite(close_px) THEN close_px END AS old_close FROM daily_bars
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY ticker, trade_date)
),
incoming AS (
    SELECT ticker, trade_date, close_px AS new_close
    FROM ({DOWNLOAD_BARS}) JOIN price_downloads USING (download_id, ticker) WHERE close_px IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, download_id DESC) = 1
)
SELECT ticker, trade_date, coalesce(new_close, old_close) AS close_px,
       CASE WHEN bar_id IS NULL THEN 'inserted'
            WHEN new_close IS NOT NULL AND new_close IS DISTINCT FROM old_close THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM stored FULL JOIN incoming USING (ticker, trade_date)
"""

BAR_PROBLEMS = """
WITH checked AS (
    SELECT *, [
        CASE WHEN bar_id < max(bar_id) OVER (PARTITION BY ticker, trade_date) THEN 'superseded' END,
        CASE WHEN close_px IS NULL OR NOT isfinite(close_px) THEN 'missing_close' END,
        CASE WHEN isfinite(close_px) AND close_px <= 0 THEN 'nonpositive_close' END,
        CASE WHEN isfinite(high_px) AND isfinite(low_px) AND high_px < low_px THEN 'inverted_range' END,
        CASE WHEN isfinite(high_px) AND isfinite(low_px) AND isfinite(close_px) AND high_px >= low_px
                  AND (close_px < low_px OR close_px > high_px) THEN 'close_outside_range' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END
    ] AS problems
    FROM daily_bars
)
SELECT bar_id, problem, ticker, trade_date FROM checked, unnest(problems) AS p(problem) WHERE problem IS NOT NULL
"""

BAR_GAPS = """
WITH steps AS (
    SELECT ticker, trade_date AS resume_date,
           lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS last_date
    FROM (SELECT DISTINCT ticker, trade_date FROM daily_bars)
)
SELECT ticker, resume_date, last_date, count(*)::INTEGER AS n_missing
FROM steps JOIN (SELECT DISTINCT trade_date FROM daily_bars) ON trade_date > last_date AND trade_date < resume_date
GROUP BY ALL
"""

RESTATED_LABELS = f"""
SELECT ticker, trade_date, original.var_class AS first_class, latest.var_class AS current_class
FROM {price_moves_sql(load="bar_id")} original JOIN {price_moves_sql()} latest USING (ticker, trade_date)
WHERE first_class IS DISTINCT FROM current_class
"""
