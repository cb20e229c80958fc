"""DuckDB queries for the maintenance jobs. Each fully rebuilds its datasets, with no incremental logic."""

from headline_signals.plans.shared_sql import market_ctes, distinct_news_sql


def _dataset_sql(articles_filter: str, bars_filter: str) -> str:
    """Return SQL that builds the training set from the articles and bars matching the given predicates."""
    news_sql = distinct_news_sql(f"(FROM articles WHERE {articles_filter})")
    return f"({market_ctes(news_sql, f'(FROM daily_bars WHERE {bars_filter})')} FROM dataset)"


def _snapshot_sql(day: str) -> str:
    lookback_filter = (
        f"(DATE '{day}' - DATE '1970-01-01') - floor(datetime / 86400) BETWEEN 0 AND 93"
    )
    dataset = _dataset_sql(
        f"received_at::DATE <= '{day}' AND {lookback_filter}",
        f"loaded_at::DATE <= '{day}'",
    )
    return f"SELECT DATE '{day}' AS as_of, * FROM {dataset}"


DATASET_CHANGES = f"""
SELECT news_date, ticker, later.titles, later.price_var, later.prc_var, later.var_class,
       CASE WHEN earlier.titles IS NULL THEN 'inserted' WHEN later.titles IS NULL THEN 'deleted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS outcome
FROM {_dataset_sql("received_at < '2024-05-01'", "loaded_at < '2024-05-01'")} earlier
FULL JOIN {_dataset_sql("true", "true")} later USING (news_date, ticker)
"""

DATASET_SNAPSHOTS = "\nUNION ALL\n".join(
    map(_snapshot_sql, ("2024-03-31", "2024-04-30", "2024-05-31", "2024-06-30"))
)
