"""Registry of the library's jobs, keyed by name."""

from headline_signals.plans import (
    collection,
    dataset,
    end_to_end,
    enrichment,
    evaluation,
    maintenance,
    news,
    prices,
    samples,
    serving,
    studies,
    training,
)
from headline_signals.streaming import dataset as stream_dataset
from headline_signals.streaming import monitor as stream_monitor
from headline_signals.streaming import news as stream_news
from headline_signals.streaming import prices as stream_prices

_JOBS = (
    collection.collect_news,
    collection.ticker_universe,
    collection.universe_changes,
    collection.response_items,
    collection.source_coverage,
    collection.news_request_windows,
    news.feed_news,
    news.article_rejects,
    news.news_csv_import,
    news.news_store_merge,
    news.approx_distinct_headlines,
    news.approx_feed_delays,
    news.ticker_co_mentions,
    news.related_ticker_groups,
    prices.daily_returns,
    prices.price_download_bars,
    prices.bars_upsert,
    prices.bar_validation,
    prices.bar_gaps,
    prices.restated_labels,
    enrichment.enrich_news_files,
    enrichment.news_with_prices,
    enrichment.enriched_csv_roundtrip,
    enrichment.price_request_ranges,
    enrichment.missing_price_reasons,
    enrichment.next_session_labels,
    dataset.class_balance_by_threshold,
    dataset.build_training_dataset,
    dataset.ticker_days,
    dataset.dataset_preview,
    dataset.stage_row_counts,
    dataset.label_band_sweep,
    dataset.approx_return_cutoffs,
    dataset.sector_class_balance,
    maintenance.dataset_refresh,
    maintenance.dataset_backfill,
    studies.news_volume_vs_move,
    studies.news_volume_spikes,
    studies.returns_around_busy_days,
    studies.previous_class_baseline,
    studies.top_movers_with_headlines,
    samples.class_distribution,
    samples.stratified_split,
    samples.token_encoding,
    samples.split_and_encode,
    samples.token_truncation_profile,
    samples.class_keywords,
    samples.approx_frequent_phrases,
    training.train_and_select_model,
    training.training_strength_tuning,
    training.classifier_epoch_history,
    training.classifier_predictions,
    training.score_new_ticker_days,
    training.score_with_finetuned_encoder,
    training.naive_bayes_baseline,
    training.word_weight_fit,
    training.walk_forward_evaluation,
    training.token_budget_tuning,
    training.min_articles_tuning,
    serving.headline_influence,
    serving.backtest_calls,
    serving.feed_wording_drift,
    serving.retrain_and_promote,
    evaluation.argmax_predictions,
    evaluation.training_history,
    evaluation.best_checkpoints,
    evaluation.confusion_matrices,
    evaluation.classification_report,
    evaluation.model_summary,
    evaluation.scores_by_slice,
    evaluation.candidate_agreement,
    evaluation.ensemble_predictions,
    evaluation.directional_precision_by_confidence,
    evaluation.class_auc,
    evaluation.bootstrap_macro_f1,
    evaluation.temperature_calibration,
    end_to_end.raw_to_dataset,
    end_to_end.raw_to_encoded_splits,
    end_to_end.raw_to_best_model,
    stream_news.stream_feed_news,
    stream_news.stream_response_ingest,
    stream_news.stream_ready_ticker_days,
    stream_news.stream_news_bursts,
    stream_prices.stream_daily_returns,
    stream_prices.stream_news_price_join,
    stream_dataset.stream_training_dataset,
    stream_dataset.stream_move_predictions,
    stream_monitor.stream_evaluation_monitor,
)

JOBS = {job.__name__: job for job in _JOBS}
