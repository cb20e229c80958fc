"""Map each job with an exact result to its DuckDB reference query."""

from headline_signals.plans import (
    collection_sql,
    dataset_sql,
    end_to_end_sql,
    enrichment_sql,
    evaluation_sql,
    maintenance_sql,
    news_sql,
    prices_sql,
    samples_sql,
    serving_sql,
    studies_sql,
    training_sql,
)
from headline_signals.streaming import final_state_sql

STATEMENTS = {
    "collect_news": collection_sql.COLLECTED_NEWS,
    "ticker_universe": collection_sql.TICKER_UNIVERSE,
    "universe_changes": collection_sql.UNIVERSE_CHANGES,
    "response_items": collection_sql.RESPONSE_ITEMS,
    "source_coverage": collection_sql.SOURCE_COVERAGE,
    "news_request_windows": collection_sql.NEWS_REQUEST_WINDOWS,
    "feed_news": news_sql.FEED_NEWS,
    "article_rejects": news_sql.ARTICLE_REJECTS,
    "news_csv_import": news_sql.NEWS_FILE_RECORDS,
    "news_store_merge": news_sql.MERGED_NEWS,
    "ticker_co_mentions": news_sql.TICKER_CO_MENTIONS,
    "related_ticker_groups": news_sql.RELATED_TICKER_GROUPS,
    "daily_returns": prices_sql.DAILY_RETURNS,
    "price_download_bars": prices_sql.DOWNLOAD_BARS,
    "bars_upsert": prices_sql.UPSERTED_CLOSES,
    "bar_validation": prices_sql.BAR_PROBLEMS,
    "bar_gaps": prices_sql.BAR_GAPS,
    "restated_labels": prices_sql.RESTATED_LABELS,
    "enrich_news_files": enrichment_sql.ENRICHED_NEWS_FILES,
    "news_with_prices": enrichment_sql.NEWS_WITH_PRICES,
    "enriched_csv_roundtrip": enrichment_sql.LABELLED_NEWS_IN_ORDER,
    "price_request_ranges": enrichment_sql.PRICE_REQUEST_RANGES,
    "missing_price_reasons": enrichment_sql.MISSING_PRICE_REASONS,
    "next_session_labels": enrichment_sql.NEXT_SESSION_LABELS,
    "class_balance_by_threshold": dataset_sql.CLASS_BALANCE_BY_THRESHOLD,
    "build_training_dataset": dataset_sql.TRAINING_DATASET,
    "ticker_days": dataset_sql.TICKER_DAYS,
    "dataset_preview": dataset_sql.DATASET_PREVIEW,
    "stage_row_counts": dataset_sql.STAGE_ROW_COUNTS,
    "label_band_sweep": dataset_sql.LABEL_BAND_SWEEP,
    "sector_class_balance": dataset_sql.SECTOR_CLASS_BALANCE,
    "dataset_refresh": maintenance_sql.DATASET_CHANGES,
    "dataset_backfill": maintenance_sql.DATASET_SNAPSHOTS,
    "news_volume_vs_move": studies_sql.NEWS_VOLUME_VS_MOVE,
    "news_volume_spikes": studies_sql.NEWS_VOLUME_SPIKES,
    "returns_around_busy_days": studies_sql.RETURNS_AROUND_BUSY_DAYS,
    "previous_class_baseline": studies_sql.CLASS_TRANSITIONS,
    "top_movers_with_headlines": studies_sql.TOP_MOVERS,
    "class_distribution": samples_sql.CLASS_DISTRIBUTION,
    "class_keywords": samples_sql.CLASS_KEYWORDS,
    "naive_bayes_baseline": training_sql.NAIVE_BAYES_PREDICTIONS,
    "feed_wording_drift": serving_sql.WORDING_DRIFT,
    "argmax_predictions": evaluation_sql.ARGMAX_PREDICTIONS,
    "training_history": evaluation_sql.TRAINING_HISTORY,
    "best_checkpoints": evaluation_sql.BEST_CHECKPOINTS,
    "confusion_matrices": evaluation_sql.CONFUSION_MATRICES,
    "classification_report": evaluation_sql.CLASSIFICATION_REPORT,
    "model_summary": evaluation_sql.MODEL_SUMMARY,
    "scores_by_slice": evaluation_sql.SCORES_BY_SLICE,
    "candidate_agreement": evaluation_sql.CANDIDATE_AGREEMENT,
    "ensemble_predictions": evaluation_sql.ENSEMBLE_PREDICTIONS,
    "directional_precision_by_confidence": evaluation_sql.DIRECTIONAL_PRECISION,
    "class_auc": evaluation_sql.CLASS_AUC,
    "raw_to_dataset": end_to_end_sql.DATASET_FROM_REPLIES,
    "stream_feed_news": final_state_sql.DISTINCT_HEADLINES,
    "stream_response_ingest": final_state_sql.RESPONSE_HEADLINES,
    "stream_ready_ticker_days": final_state_sql.READY_TICKER_DAYS,
    "stream_news_bursts": final_state_sql.NEWS_BURSTS,
    "stream_daily_returns": prices_sql.DAILY_RETURNS,
    "stream_news_price_join": final_state_sql.LABELLED_HEADLINES,
    "stream_training_dataset": final_state_sql.TRAINING_DATASET,
    "stream_evaluation_monitor": final_state_sql.CHECKPOINT_METRICS,
}
