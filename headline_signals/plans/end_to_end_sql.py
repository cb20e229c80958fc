"""DuckDB SQL query combining the four data stages."""

from headline_signals.plans.collection_sql import COLLECTED_NEWS
from headline_signals.plans.shared_sql import market_ctes

_NEWS = f"(SELECT * RENAME (item_order AS seq) FROM ({COLLECTED_NEWS}))"

DATASET_FROM_REPLIES = f"{market_ctes(_NEWS)} FROM dataset"
