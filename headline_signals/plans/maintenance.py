"""Incremental refresh and point-in-time backfill of the training set."""

import datetime
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_sub,
    greatest,
    least,
    lit,
    max_by,
    timestamp_millis,
    when,
)

from headline_signals.concurrency import MAX_CONCURRENT_JOBS, run_concurrently
from headline_signals.defaults import LOOKBACK_DAYS, MIN_ARTICLES
from headline_signals.functions.dates import is_in_lookback, to_midnight_epoch
from headline_signals.operators import ticker_days as grouping
from headline_signals.operators.changes import (
    diff_datasets,
    with_revised_moves,
    union_unchanged_rows,
)
from headline_signals.operators.news import (
    NEWS_KEY,
    TICKER_DAY_KEY,
    clean_articles,
    deduplicate_news,
)
from headline_signals.operators.prices import (
    BAR_KEY,
    PRICE_MOVE_COLUMNS,
    filter_labelled_rows,
    rekey_by_news_date,
    price_range_start,
)
from headline_signals.plans.dataset import load_articles_and_bars
from headline_signals.sources.files import list_data_files
from headline_signals.sources.keyed_table import KeyedTable
from headline_signals.sources.lookups import broadcast_if_small, semi_join
from headline_signals.sources.outputs import JobFolder, VersionedOutput, count_by
from headline_signals.sources.scratch import materialize
from headline_signals.sources.tables import table_path

INITIAL_BUILD_CUTOFF = "2024-05-01 00:00:00"
BACKFILL_DATES = ("2024-03-31", "2024-04-30", "2024-05-31", "2024-06-30")


@dataclass(frozen=True)
class RefreshWatermark:
    """Tracks which input rows have been applied to the stored training set.

    Covers all rows in the files listed in version ``files_version`` of the ``applied_files`` manifest, or only those
    that arrived before ``cut_off`` if it is set. Progress is tracked by file because a row may land long after its
    own timestamp. The remaining fields summarize the applied rows and are None until a relevant row is applied.
    """

    files_version: int
    cut_off: str | None = None
    received_through: str | None = None
    loaded_through: str | None = None
    first_news_date: str | None = None


def _build_training_set(
    articles: DataFrame | grouping.CountedNews, bars: DataFrame
) -> DataFrame:
    return grouping.select_training_rows(grouping.build_feed_day_texts(articles, bars))


def _is_before(column: str, timestamp: str) -> Column:
    return col(column) < lit(timestamp).cast("timestamp_ntz")


def _filter_unapplied_rows(
    df: DataFrame, arrival_column: str, new_files: DataFrame, cut_off: str | None
) -> DataFrame:
    """Return all rows that may not have been applied yet, pruning files older than the oldest new file."""
    min_modified_time = timestamp_millis(
        lit(new_files.agg(F.min("modified")).first()[0]).cast("bigint")
    )
    is_new = col("_metadata.file_modification_time") >= min_modified_time
    return df.filter(
        is_new | ~_is_before(arrival_column, cut_off) if cut_off else is_new
    ).select(*df.columns)


def _advance_watermark(
    watermark: RefreshWatermark, articles: DataFrame, bars: DataFrame
) -> RefreshWatermark:
    """Return the watermark advanced to include the given articles and bars."""

    def get_max_timestamp(
        df: DataFrame, column: str, current_max: str | None
    ) -> Column:
        return greatest(
            df.agg(F.max(column)).scalar(), lit(current_max).cast("timestamp_ntz")
        )

    min_news_date = least(
        F.min("news_date"), lit(watermark.first_news_date).cast("date")
    )
    bounds = (
        clean_articles(articles)
        .agg(min_news_date.alias("first_news_date"))
        .withColumns(
            {
                "received_through": get_max_timestamp(
                    articles, "received_at", watermark.received_through
                ),
                "loaded_through": get_max_timestamp(
                    bars, "loaded_at", watermark.loaded_through
                ),
            }
        )
    )
    return replace(
        watermark,
        **bounds.select(*(col(name).cast("string") for name in bounds.columns))
        .first()
        .asDict(),
    )


def _find_affected_days(
    new_articles: DataFrame,
    new_bars: DataFrame,
    bars: DataFrame,
    old_watermark: RefreshWatermark,
    new_watermark: RefreshWatermark,
) -> DataFrame:
    """Return the ticker-days that new articles or bars may affect, each with its current price move or nulls."""
    old_start, new_start = (
        price_range_start(lit(watermark.first_news_date).cast("date"))
        for watermark in (old_watermark, new_watermark)
    )
    # Late-arriving news can extend the price range backwards, so treat bars that enter the range as new too.
    is_newly_in_range = coalesce(col("trade_date") < old_start, lit(True))
    closes = (
        bars.withColumn("is_fresh", is_newly_in_range)
        .union(new_bars.withColumn("is_fresh", lit(True)))
        .filter(col("trade_date") >= new_start)
        .groupBy(*BAR_KEY)
        .agg(
            max_by("close_px", "bar_id").alias("close_px"),
            bool_or("is_fresh").alias("is_fresh"),
        )
    )
    news_days = (
        clean_articles(new_articles)
        .select(*TICKER_DAY_KEY)
        .distinct()
        .withColumn("has_fresh_news", lit(True))
    )
    ticker_days = rekey_by_news_date(with_revised_moves(closes)).join(
        news_days, TICKER_DAY_KEY, "left"
    )
    return ticker_days.filter(col("is_revised") | col("has_fresh_news")).select(
        *TICKER_DAY_KEY, *PRICE_MOVE_COLUMNS
    )


def _diff_affected_days(
    affected_days: DataFrame, target_table: KeyedTable, articles: DataFrame
) -> DataFrame:
    recent_articles = articles.filter(
        col("datetime")
        >= affected_days.agg(to_midnight_epoch(F.min("news_date"))).scalar()
    )
    news = deduplicate_news(
        semi_join(
            clean_articles(recent_articles),
            filter_labelled_rows(affected_days).select(*TICKER_DAY_KEY),
            ["seq"],
        )
    )
    rebuilt_df = grouping.select_training_rows(
        grouping.concat_titles(news).join(affected_days, TICKER_DAY_KEY)
    )
    return diff_datasets(
        target_table.read(affected_days.select(*TICKER_DAY_KEY)), rebuilt_df
    )


def refresh_incrementally(
    target_table: KeyedTable,
    manifests: VersionedOutput,
    articles: DataFrame,
    bars: DataFrame,
) -> DataFrame:
    """Merge the latest manifest's unapplied files into the target table, and return the changed ticker-days.

    Rebuilds only the affected ticker-days, falling back to a full rebuild if an applied file was rewritten or removed.
    The changes and the new watermark are committed atomically, so an interrupted refresh has no effect.
    """
    old_watermark = RefreshWatermark(**target_table.progress())
    manifest = manifests.current()
    applied_files = manifests.read(manifests.version(old_watermark.files_version))
    current_files = manifests.read(manifest)
    if applied_files.subtract(current_files).isEmpty():
        new_files = current_files.subtract(applied_files)
        new_articles = _filter_unapplied_rows(
            articles,
            "received_at",
            new_files.filter("input = 'articles'"),
            old_watermark.cut_off,
        )
        new_bars = _filter_unapplied_rows(
            bars,
            "loaded_at",
            new_files.filter("input = 'daily_bars'"),
            old_watermark.cut_off,
        )
        new_watermark = _advance_watermark(
            replace(old_watermark, files_version=manifest.number, cut_off=None),
            new_articles,
            new_bars,
        )
        changes = _diff_affected_days(
            materialize(
                _find_affected_days(
                    new_articles, new_bars, bars, old_watermark, new_watermark
                )
            ),
            target_table,
            articles,
        )
    else:
        new_watermark = _advance_watermark(
            RefreshWatermark(manifest.number), articles, bars
        )
        changes = diff_datasets(
            target_table.read(), _build_training_set(articles, bars)
        )
    changes = materialize(changes)
    is_deleted = col("outcome") == "deleted"
    target_table.merge(
        changes.filter(~is_deleted), changes.filter(is_deleted), **asdict(new_watermark)
    )
    return changes


def dataset_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_build_before: str = INITIAL_BUILD_CUTOFF,
) -> DataFrame:
    """Refresh the stored ``dataset`` with new and late-arriving articles and restated bars, and report the changes.

    If ``out_dir`` has no dataset yet, an initial load builds it from rows that arrived before ``first_build_before``.
    """
    folder = JobFolder(spark, out_dir, "dataset_refresh")
    target_table = KeyedTable(
        folder.output("dataset"), grouping.DATASET_SCHEMA, TICKER_DAY_KEY
    )

    def list_input_files(table_name: str) -> DataFrame:
        return list_data_files(spark, table_path(data_dir, table_name)).withColumn(
            "input", lit(table_name)
        )

    # List files before reading them. A file that lands in between is applied twice, but the refresh is idempotent.
    manifests = folder.output("applied_files")
    manifest = manifests.save(
        list_input_files("articles").union(list_input_files("daily_bars"))
    )
    articles, bars = load_articles_and_bars(spark, data_dir)
    if target_table.progress() is None:
        initial_articles = articles.filter(
            _is_before("received_at", first_build_before)
        )
        initial_bars = bars.filter(_is_before("loaded_at", first_build_before))
        watermark = _advance_watermark(
            RefreshWatermark(manifest.number, first_build_before),
            initial_articles,
            initial_bars,
        )
        target_table.merge(
            _build_training_set(initial_articles, initial_bars), **asdict(watermark)
        )
    previous_df = target_table.read()
    changes = refresh_incrementally(target_table, manifests, articles, bars)
    folder.report("refresh", **count_by(changes, "outcome"), **target_table.progress())
    return union_unchanged_rows(changes, previous_df, TICKER_DAY_KEY)


def _arrived_by(column: str, as_of: datetime.date) -> Column:
    return _is_before(column, str(as_of + datetime.timedelta(days=1)))


def _is_visible_as_of(as_of: datetime.date) -> Column:
    return _arrived_by("received_at", as_of) & is_in_lookback(
        col("datetime"), lit(as_of), LOOKBACK_DAYS
    )


def _look_back_start(as_of: datetime.date) -> Column:
    return date_sub(lit(as_of), LOOKBACK_DAYS)


def _materialize_shared_news(
    articles: DataFrame, dates: Sequence[datetime.date]
) -> DataFrame:
    """Materialize news for all ``dates`` (ascending), with each headline's first visible date in ``known_since``.

    A late-arriving duplicate may have a lower ``seq``, so each date gets its own sort column, ``seq_<date>``.
    """
    columns = {
        f"seq_{as_of}": when(_is_visible_as_of(as_of), col("seq")) for as_of in dates
    }
    columns["known_since"] = coalesce(
        *(when(_is_visible_as_of(as_of), lit(as_of)) for as_of in dates)
    )
    return grouping.materialize_news(
        articles.filter(reduce(or_, map(_is_visible_as_of, dates))).withColumns(
            columns
        ),
        list(columns),
    )


def _count_news_by_date(
    news: DataFrame, dates: Sequence[datetime.date]
) -> tuple[DataFrame, list[grouping.CountedNews]]:
    """Count shared news in one pass, returning the ticker-days that may reach ``MIN_ARTICLES`` and each date's news."""
    is_visible = {
        as_of: (col("known_since") <= as_of)
        & (col("news_date") >= _look_back_start(as_of))
        for as_of in dates
    }
    counts = grouping.count_articles(
        news, **{f"n_{as_of}": is_visible[as_of] for as_of in dates}
    )
    # Each date's price range is based on its earliest headline, even if that ticker-day is below MIN_ARTICLES.
    min_date_observation = Observation()
    min_date_exprs = (
        F.min(when(col(f"n_{as_of}") > 0, col("news_date"))).alias(str(as_of))
        for as_of in dates
    )
    candidate_days = materialize(
        counts.observe(min_date_observation, *min_date_exprs).filter(
            col("n_articles") >= MIN_ARTICLES
        )
    )

    def get_news_as_of(as_of: datetime.date) -> grouping.CountedNews:
        ticker_days = candidate_days.select(
            *TICKER_DAY_KEY, col(f"n_{as_of}").alias("n_articles")
        )
        min_news_date = (
            lit(min_date_observation.get[str(as_of)]).cast("date").alias("news_date")
        )
        return grouping.CountedNews(
            headlines=news.filter(is_visible[as_of]).select(
                *NEWS_KEY, col(f"seq_{as_of}").alias("seq")
            ),
            days=ticker_days.filter(col("n_articles") >= MIN_ARTICLES),
            period=news.sparkSession.range(1, numPartitions=1).select(min_news_date),
        )

    return candidate_days, [get_news_as_of(as_of) for as_of in dates]


def _materialize_shared_bars(
    bars: DataFrame, candidate_days: DataFrame, dates: Sequence[datetime.date]
) -> DataFrame:
    """Materialize the bar versions that can affect a candidate day's return as of any of ``dates`` (ascending)."""
    trade_date = col("trade_date")
    bars_in_range = bars.filter(
        _arrived_by("loaded_at", dates[-1])
        & (trade_date >= price_range_start(_look_back_start(dates[0])))
    )
    last_news_dates = broadcast_if_small(
        candidate_days.groupBy("ticker").agg(F.max("news_date").alias("last_day"))
    )
    required_bars = bars_in_range.join(last_news_dates, "ticker").filter(
        trade_date <= col("last_day")
    )
    return materialize(
        required_bars.select(*BAR_KEY, "close_px", "bar_id", "loaded_at")
    )


def _prepare_backfill_inputs(
    articles: DataFrame, bars: DataFrame, dates: Sequence[datetime.date]
) -> tuple[Sequence[DataFrame | grouping.CountedNews], DataFrame]:
    """Return the feed as of each date (ascending) and the bars for all dates. Overlapping lookbacks share work."""
    if len(dates) == 1 or (dates[-1] - dates[0]).days > LOOKBACK_DAYS:
        return [articles.filter(_is_visible_as_of(as_of)) for as_of in dates], bars
    candidate_days, news_snapshots = _count_news_by_date(
        _materialize_shared_news(articles, dates), dates
    )
    return news_snapshots, _materialize_shared_bars(bars, candidate_days, dates)


def _write_snapshot(
    output: VersionedOutput,
    news: DataFrame | grouping.CountedNews,
    bars: DataFrame,
    as_of: datetime.date,
) -> None:
    output.save(_build_training_set(news, bars.filter(_arrived_by("loaded_at", as_of))))


def dataset_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dates: Sequence[str] = BACKFILL_DATES,
    rebuild: bool = False,
) -> DataFrame:
    """Backfill point-in-time snapshots of the training set, using only the data that had arrived by each date.

    Each snapshot is written to its own ``as_of=<date>`` folder. Completed dates are skipped unless ``rebuild`` is
    set, in which case only the folders for the given dates are overwritten.
    """
    if not dates:
        raise ValueError("name at least one date")
    folder = JobFolder(spark, out_dir, "dataset_backfill")
    articles, bars = load_articles_and_bars(spark, data_dir)
    as_of_dates = sorted({datetime.date.fromisoformat(date_str) for date_str in dates})
    outputs = {as_of: folder.output(f"as_of={as_of}") for as_of in as_of_dates}
    pending_dates = [
        as_of for as_of in as_of_dates if rebuild or outputs[as_of].latest() is None
    ]
    # The shared tables have a column per date, so process dates in batches to limit their width.
    for offset in range(0, len(pending_dates), MAX_CONCURRENT_JOBS):
        batch_dates = pending_dates[offset : offset + MAX_CONCURRENT_JOBS]
        news_snapshots, shared_bars = _prepare_backfill_inputs(
            articles, bars, batch_dates
        )
        tasks = [
            partial(_write_snapshot, outputs[as_of], news, shared_bars, as_of)
            for as_of, news in zip(batch_dates, news_snapshots, strict=True)
        ]
        run_concurrently(spark, tasks)
    snapshots = [
        outputs[as_of]
        .read()
        .select(lit(as_of).alias("as_of"), *grouping.DATASET_COLUMNS)
        for as_of in as_of_dates
    ]
    return reduce(lambda acc, df: acc.unionByName(df), snapshots)
