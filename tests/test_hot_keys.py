"""Tests that skew-handling operators match their naive equivalents and produce scalable query plans."""

import random
import re
import statistics
from datetime import date, datetime
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    row_number,
    shiftright,
    spark_partition_id,
    split,
    struct,
)

from headline_signals.functions.text import tokenize
from headline_signals.operators import large_groups, ticker_links
from headline_signals.operators import ticker_days as grouping
from headline_signals.operators.components import find_connected_components
from headline_signals.operators.news import deduplicate_news
from headline_signals.operators.prices import (
    attach_returns,
    filter_bars_for_news,
    compute_labelled_returns,
)
from headline_signals.operators.ticker_days import concat_titles, build_model_texts
from headline_signals.operators.ticker_links import (
    find_co_mentions,
    cluster_linked_tickers,
)
from headline_signals.plans.dataset import load_articles_and_bars, ticker_days
from headline_signals.sources.lookups import (
    broadcast_if_small,
    join_by_frequency,
    semi_join,
)
from headline_signals.sources.responses import parse_responses, explode_response_items
from headline_signals.sources.tables import read_table, create_dataframe
from tests.helpers import assert_rows_equal, get_executed_plan, append_input_file


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and lower AQE thresholds so Spark plans small inputs like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    configure(settings)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame with half the rows in one group and the rest in small groups of varying size."""
    return spark.range(-500, 500).selectExpr(
        "id", "if(id < 0, -1, int(sqrt(id * 3))) AS g", "hash(id) % 7 AS value"
    )


@pytest.fixture(scope="module")
def hot_news(spark):
    """Return skewed news where one ticker-day has a third of the rows and every fourth title is punctuation only."""
    return spark.range(30_000).selectExpr(
        "make_date(2024, 4, int(2 + id % 3)) AS news_date",
        "if(id % 3 = 0, 'HOT', concat('T', id % 1000)) AS ticker",
        "if(id % 4 = 0, translate(string(id), '0123456789', '!?#$%&()*+'), md5(string(id))) AS title",
        "(15000 - id) * 101 AS seq",
    )


def test_blockwise_windows_match_native_windows(lopsided):
    block = shiftright("id", 4)
    result_df = large_groups.with_row_number(lopsided, "place", ["g"], ["id"], block)
    result_df = large_groups.with_previous_row(
        result_df, "previous", ["g"], ["id"], block
    )
    result_df = large_groups.with_group_aggregate(
        result_df, "total", F.sum, col("value"), ["g"], spread="id"
    )
    window = Window.partitionBy("g").orderBy("id")
    expected_cols = [
        row_number().over(window),
        lag(struct("id")).over(window),
        F.sum("value").over(Window.partitionBy("g")),
    ]
    assert_rows_equal(result_df, lopsided.select("*", *expected_cols).collect())


def test_median_is_exact_across_blocks_and_ties(lopsided):
    groups = lopsided.groupBy("g").agg(collect_list("value")).collect()
    medians_df = large_groups.compute_exact_median(
        lopsided, "median", "value", ["g"], shiftright("value", 1)
    )
    assert_rows_equal(
        medians_df,
        [(group, float(statistics.median(values))) for group, values in groups],
    )


def test_concat_titles_preserves_all_hot_key_titles_in_order(hot_news):
    titles = [
        row.title
        for row in sorted(
            hot_news.filter("ticker = 'HOT'").collect(), key=lambda row: row.seq
        )
    ]
    result_df = concat_titles(hot_news).filter("ticker = 'HOT'")
    assert_rows_equal(
        result_df.select("n_articles", "titles"), [(10_000, " ".join(titles))]
    )


def test_hot_key_model_text_is_truncated_but_preserves_leading_tokens(hot_news):
    compared_cols = [
        "ticker",
        "n_articles",
        tokenize(col("titles"), 8),
        F.slice(split("titles", " "), 1, 8),
    ]
    texts_df = build_model_texts(hot_news, 8, 1)
    assert_rows_equal(
        texts_df.select(*compared_cols),
        concat_titles(hot_news).select(*compared_cols).collect(),
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(texts_df))
    assert max(len(row.titles.split()) for row in texts_df.collect()) == 16


def test_price_join_splits_skewed_ticker_day(hot_news, as_if_large):
    bars_df = (
        hot_news.select("ticker")
        .distinct()
        .selectExpr("ticker", "explode(array(1L, 2L)) AS bar_id")
    )
    bars_df = bars_df.selectExpr(
        "*",
        "make_date(2024, 4, int(bar_id)) AS trade_date",
        "double(bar_id) AS close_px",
    )
    assert "skew=true" in get_executed_plan(
        attach_returns(deduplicate_news(hot_news), compute_labelled_returns(bars_df))
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, as_if_large):
    for n_rows, is_broadcast in ((5, True), (6, False)):
        joined_df = spark.range(9).join(
            broadcast_if_small(spark.range(n_rows), max_rows=5), "id"
        )
        assert (joined_df.count(), "Broadcast" in get_executed_plan(joined_df)) == (
            n_rows,
            is_broadcast,
        )


def test_semi_join_falls_back_to_skew_join_above_broadcast_limit(hot_news, as_if_large):
    expected_df = hot_news.filter("ticker IN ('HOT', 'T1', 'T2')")
    for max_keys, plan_marker in ((3, "Broadcast"), (2, "skew=true")):
        result_df = deduplicate_news(
            semi_join(hot_news, expected_df.select("ticker"), ["title"], max_keys)
        )
        assert plan_marker in get_executed_plan(result_df)
        assert_rows_equal(result_df, expected_df.collect())


def test_join_by_frequency_broadcasts_hot_keys_and_shuffles_the_rest(
    lopsided, as_if_large
):
    counts_df = lopsided.filter("g != 3").groupBy("g").count()
    joined_df = join_by_frequency(lopsided, counts_df, ["g"], "count", max_rows=4)
    assert_rows_equal(joined_df, lopsided.join(counts_df, "g").collect())
    assert all(
        strategy in get_executed_plan(joined_df)
        for strategy in ("BroadcastHashJoin", "SortMergeJoin")
    )


def test_dataset_plan_prunes_columns_pushes_filters_and_avoids_python_udfs(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(grouping, "materialize", lambda df: df)
    plan = get_executed_plan(ticker_days(spark, small_dir))
    assert "partial_min(seq" in plan and "GreaterThanOrEqual(trade_date" in plan
    assert not re.search("publisher|open_px|Python|Cartesian|NestedLoop", plan)


def test_text_is_built_only_for_qualifying_days_in_one_shuffle(spark, small_dir):
    final_plan = get_executed_plan(
        grouping.build_feed_day_texts(*load_articles_and_bars(spark, small_dir))
    ).partition("Initial Plan")[0]
    assert final_plan.count("Exchange hashpartitioning") == 1
    assert re.search(
        r"(?s)partial_collect_list.*BroadcastHashJoin.*n_articles#\d+L >= 5", final_plan
    )


@pytest.mark.parametrize("max_rows", [0, 10_000])
def test_day_titles_match_with_and_without_broadcast(hot_news, monkeypatch, max_rows):
    monkeypatch.setattr(grouping, "_PASSAGE_BITS", 12)
    days_df = grouping.count_articles(hot_news).filter("ticker != 'T1'")
    expected = concat_titles(hot_news).filter("ticker != 'T1'").collect()
    assert_rows_equal(
        grouping.with_day_titles(days_df, hot_news, max_rows=max_rows), expected
    )


def test_bars_are_filtered_to_news_date_range_and_tickers_before_window(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "500"})
    news_df = create_dataframe(
        spark, [(date(2024, 4, 10), "ZQVEX")], "news_date date, ticker string"
    )
    plan = get_executed_plan(
        compute_labelled_returns(
            filter_bars_for_news(read_table(spark, small_dir, "daily_bars"), news_df)
        )
    )
    assert (
        "GreaterThanOrEqual(trade_date,2024-04-05)" in plan
        and "LessThan(trade_date,2024-04-11)" in plan
    )
    assert re.search(
        r"(?s)Window.*partial_max_by.*LeftSemi", plan.partition("Initial Plan")[0]
    )


def test_response_items_are_parsed_in_one_plan_node_without_shuffle(spark, data_dir):
    append_input_file(
        data_dir, "news_responses", [(1, "AAA", datetime(2024, 1, 1), "[{}]")]
    )
    plan = get_executed_plan(
        explode_response_items(
            parse_responses(read_table(spark, data_dir, "news_responses"))
        )
    )
    assert (
        sum("from_json" in line for line in plan.splitlines()) == 1
        and "Exchange" not in plan
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_co_mentions_match_brute_force(spark, min_shared):
    rng = random.Random(6)
    articles_by_ticker = {
        f"T{i:03d}": {0, 1, *rng.sample(range(400), rng.randrange(4))}
        for i in range(520)
    }
    if min_shared == 1:
        articles_by_ticker = dict(list(articles_by_ticker.items())[:40])
    for ticker in list(articles_by_ticker)[:30]:
        articles_by_ticker[ticker].add(-1)
    articles_by_ticker.update({f"U{i}": {-1} for i in range(600)})
    mentions_df = create_dataframe(
        spark,
        [
            (t, article_id)
            for t in articles_by_ticker
            for article_id in articles_by_ticker[t]
        ],
        "ticker string, article_id bigint",
    )
    overlaps = [
        (
            a,
            b,
            articles_by_ticker[a] & articles_by_ticker[b],
            articles_by_ticker[a] | articles_by_ticker[b],
        )
        for a, b in combinations(sorted(articles_by_ticker), 2)
    ]
    expected = [
        (a, b, len(shared), len(shared) / len(union))
        for a, b, shared, union in overlaps
        if len(shared) >= min_shared
    ]
    assert_rows_equal(find_co_mentions(mentions_df, min_shared), expected)


def test_market_wide_articles_avoid_pair_explosion(spark):
    # Generating all ticker pairs would produce over a billion rows per article.
    mentions_df = spark.range(50_000).selectExpr(
        "string(id) AS ticker", "explode(array(1L, 2L, 3L)) AS article_id"
    )
    assert find_co_mentions(mentions_df.filter("article_id < 3")).isEmpty()
    assert_rows_equal(
        cluster_linked_tickers(mentions_df)
        .groupBy("group_ticker", "group_size")
        .count(),
        [("0", 50_000, 50_000)],
    )


def test_overlapping_high_fanout_articles_cluster_without_pair_generation(spark):
    all_mentions_df = spark.range(50_000).selectExpr(
        "string(id) AS ticker", "explode(sequence(1L, 6L)) AS article_id"
    )
    mentions_df = all_mentions_df.filter("pmod(xxhash64(ticker, article_id), 5) > 0")
    index_df = ticker_links._build_mention_index(mentions_df, 3)
    assert ticker_links._generate_cross_cluster_pairs(
        ticker_links._assign_core_clusters(index_df), index_df
    ).isEmpty()
    n_linked = mentions_df.groupBy("ticker").count().filter("count >= 3").count()
    assert_rows_equal(
        cluster_linked_tickers(mentions_df).select("group_size").distinct(),
        [(n_linked,), (1,)],
    )


def test_ticker_clusters_match_brute_force(spark):
    rng = random.Random(8)
    articles_by_ticker = {
        f"T{i:03d}": set(rng.sample(range(420), rng.randrange(1, 18)))
        for i in range(200)
    }
    clusters = {ticker: {ticker} for ticker in articles_by_ticker}
    for a, b in combinations(articles_by_ticker, 2):
        if len(articles_by_ticker[a] & articles_by_ticker[b]) >= 3:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    assert 5 < max(map(len, clusters.values())) < 150
    mentions_df = create_dataframe(
        spark,
        [
            (t, article_id)
            for t in articles_by_ticker
            for article_id in articles_by_ticker[t]
        ],
        "ticker string, article_id bigint",
    )
    assert_rows_equal(
        cluster_linked_tickers(mentions_df),
        [(ticker, min(cluster), len(cluster)) for ticker, cluster in clusters.items()],
    )


def test_high_fanout_article_tiles_are_distributed_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(ticker_links, "_TILE_SIDE", 32)
    mentions_df = spark.range(300).selectExpr(
        "string(id) AS ticker", "explode(array(1L, 2L, 3L)) AS article_id"
    )
    candidate_pairs_df = ticker_links._generate_candidate_pairs(
        ticker_links._build_mention_index(mentions_df, 3)
    )
    partition_sizes = [
        row["count"]
        for row in candidate_pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 * 299 // 2 > 3 * max(partition_sizes)


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(7).sample(range(150), 150)
    edges_df = create_dataframe(
        spark, [*pairwise(chain), (201, 200), (200, 201), (300, 300)], "a int, b int"
    )
    assert_rows_equal(
        find_connected_components(edges_df),
        [*((node, 0) for node in range(1, 150)), (201, 200)],
    )
