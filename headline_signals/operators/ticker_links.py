"""Find and cluster tickers that are mentioned in the same stories.

Generating all ticker pairs for a story is quadratic in its width (number of tickers), and a market wrap may mention
a third of all tickers. This module uses an exact overlap join with prefix filtering instead. Stories are ordered by
width, and each ticker's ``min_shared - 1`` widest form its suffix; the rest form its prefix. If two tickers share
``min_shared`` stories, the narrowest of those must be in both prefixes. Only prefix stories therefore generate
candidate pairs, and suffix stories are looked up only to verify those candidates.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from headline_signals.operators.components import find_connected_components
from headline_signals.operators.large_groups import with_group_aggregate
from headline_signals.sources.scratch import materialize

MIN_SHARED_STORIES = 3

_PAIR_KEY = ["ticker_a", "ticker_b"]
_TILE_SIDE = 512
# Number of widest stories per ticker, beyond ``min_shared``, used to pre-cluster tickers.
_EXTRA_PROFILE_STORIES = 3


@dataclass(frozen=True)
class _MentionIndex:
    """Mentions in multi-ticker stories, and the top stories by width for each ticker with at least ``min_shared``."""

    shared: DataFrame
    profiles: DataFrame
    min_shared: int

    def proposing(self) -> DataFrame:
        """Return each ticker's prefix mentions: all but those in its ``min_shared - 1`` widest stories."""
        in_suffix = array_contains(
            F.slice("widest", 1, self.min_shared - 1), col("article_id")
        )
        return (
            self.shared.join(self.profiles, "ticker").filter(~in_suffix).drop("widest")
        )

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Return the pairs that share at least ``min_shared`` stories, with the count as ``n_shared``.

        ``candidates`` has one row per pair and shared prefix story.
        """
        pairs = candidates.groupBy(*_PAIR_KEY).agg(count("*").alias("n_proposing"))
        for side in _PAIR_KEY:
            suffix = F.slice("widest", 1, self.min_shared - 1).alias(f"held_{side}")
            pairs = pairs.join(
                self.profiles.select(col("ticker").alias(side), suffix), side
            )
        suffix_stories = pairs.withColumn(
            "article_id", explode_outer(array_union("held_ticker_a", "held_ticker_b"))
        )
        in_suffix_a = array_contains("held_ticker_a", col("article_id"))
        other_ticker = when(in_suffix_a, col("ticker_b")).otherwise(col("ticker_a"))
        joined = suffix_stories.withColumn("ticker", other_ticker).join(
            self.shared, ["ticker", "article_id"], "left"
        )
        overlaps = joined.groupBy(*_PAIR_KEY).agg(
            (F.max("n_proposing") + count("width")).alias("n_shared")
        )
        return overlaps.filter(col("n_shared") >= self.min_shared)


def _materialize_mentions(articles: DataFrame) -> DataFrame:
    return materialize(
        articles.filter(col("article_id").isNotNull())
        .select("ticker", "article_id")
        .distinct()
    )


def _build_mention_index(mentions: DataFrame, min_shared: int) -> _MentionIndex:
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    widths = materialize(
        mentions.groupBy("article_id")
        .agg(count("*").alias("width"))
        .filter(col("width") > 1)
    )
    shared = materialize(mentions.join(widths, "article_id"))
    row_number = F.row_number().over(
        Window.partitionBy("ticker").orderBy(desc("width"), "article_id")
    )
    top_stories = shared.withColumn("place", row_number).filter(
        col("place") <= min_shared + _EXTRA_PROFILE_STORIES
    )
    widest = sort_array(collect_list(struct("place", "article_id")))["article_id"]
    profiles = (
        top_stories.groupBy("ticker")
        .agg(widest.alias("widest"))
        .filter(size("widest") >= min_shared)
    )
    return _MentionIndex(shared, materialize(profiles), min_shared)


def _join_on_story(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two sets of mentions on ``article_id``, returning the sides as structs ``one`` and ``other``.

    Both sides need the story's ``width`` and its left-side row count, ``n_left``. Wide stories are split into tiles.
    A tile's input is tiny relative to its output, so the partition count is set explicitly to stop Spark from
    coalescing the tiles into a single task.
    """
    spark = left.sparkSession
    join_key = ["article_id", "row", "column"]
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    n_tiles = {
        "row": ceil(col("n_left") / _TILE_SIDE),
        "column": ceil(col("width") / _TILE_SIDE),
    }

    def partition_by_tile(
        mentions: DataFrame, alias: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return mentions.select(
            "article_id",
            struct("*").alias(alias),
            pmod(xxhash64("ticker"), n_tiles[hash_axis]).alias(hash_axis),
            explode(sequence(lit(0), n_tiles[replicate_axis] - 1)).alias(
                replicate_axis
            ),
        ).repartition(n_partitions, *join_key)

    return partition_by_tile(left, "one", "row", "column").join(
        partition_by_tile(right, "other", "column", "row").hint("merge"), join_key
    )


def _to_ordered_pairs(co_mentions: DataFrame) -> DataFrame:
    return co_mentions.select(
        least("one.ticker", "other.ticker"), greatest("one.ticker", "other.ticker")
    ).toDF(*_PAIR_KEY)


def _generate_candidate_pairs(index: _MentionIndex) -> DataFrame:
    prefix_mentions = index.proposing().withColumn("n_left", col("width"))
    return _to_ordered_pairs(
        _join_on_story(prefix_mentions, prefix_mentions).filter(
            "one.ticker < other.ticker"
        )
    )


def find_co_mentions(
    articles: DataFrame, min_shared: int = MIN_SHARED_STORIES
) -> DataFrame:
    """Return ticker pairs that share at least ``min_shared`` stories, with their Jaccard similarity."""
    mentions = _materialize_mentions(articles)
    index = _build_mention_index(mentions, min_shared)
    pairs = index.confirm(_generate_candidate_pairs(index))
    story_counts = materialize(mentions.groupBy("ticker").count())
    for side in _PAIR_KEY:
        pairs = pairs.join(story_counts.toDF(side, f"n_{side}"), side)
    union_size = col("n_ticker_a") + col("n_ticker_b") - col("n_shared")
    return pairs.select(
        *_PAIR_KEY, "n_shared", (col("n_shared") / union_size).alias("jaccard")
    )


def _assign_core_clusters(index: _MentionIndex) -> DataFrame:
    """Assign each linkable ticker a ``core`` cluster ID: the minimum ticker reachable through its widest stories.

    Each combination of ``min_shared`` of a ticker's widest stories is a signature. Tickers with the same signature
    form a clique, and a star centred on the minimum ticker gives the same connectivity. This connects the tickers in
    market-wide stories using a bounded number of rows per ticker.
    """
    widest = col("widest")
    combos = combinations(
        range(index.min_shared + _EXTRA_PROFILE_STORIES), index.min_shared
    )
    signature_exprs = [
        when(size(widest) > positions[-1], array(*(get(widest, i) for i in positions)))
        for positions in combos
    ]
    signatures = index.profiles.select(
        "ticker", explode(array_compact(array(*signature_exprs))).alias("stories")
    )
    star_edges = with_group_aggregate(
        signatures, "centre", F.min, col("ticker"), ["stories"], spread="ticker"
    )
    roots = find_connected_components(
        star_edges.select("ticker", "centre").distinct()
    ).toDF("ticker", "root")
    cores = index.profiles.join(roots, "ticker", "left")
    return materialize(cores.select("ticker", coalesce("root", "ticker").alias("core")))


def _generate_cross_cluster_pairs(cores: DataFrame, index: _MentionIndex) -> DataFrame:
    """Return candidate pairs that span different core clusters, without self-joining a story's largest cluster."""
    members = materialize(index.proposing().join(cores, "ticker"))
    largest_core = F.max(struct("count", "core"))
    stories = members.groupBy("article_id", "core").count().groupBy("article_id")
    stories = stories.agg(
        largest_core["core"].alias("largest"),
        (F.sum("count") - largest_core["count"]).alias("n_left"),
    )
    cross_cluster_mentions = members.join(
        materialize(stories.filter("n_left > 0")), "article_id"
    )
    co_mentions = _join_on_story(
        cross_cluster_mentions.filter("core != largest"), cross_cluster_mentions
    )
    return _to_ordered_pairs(
        co_mentions.filter("other.core = other.largest OR one.core < other.core")
    )


def _find_spanning_edges(articles: DataFrame, min_shared: int) -> DataFrame:
    """Return a reduced edge set with the same connected components as the full co-mention graph."""
    index = _build_mention_index(_materialize_mentions(articles), min_shared)
    cores = _assign_core_clusters(index)
    return (
        index.confirm(_generate_cross_cluster_pairs(cores, index))
        .select(*_PAIR_KEY)
        .union(cores)
    )


def cluster_linked_tickers(
    articles: DataFrame, min_shared: int = MIN_SHARED_STORIES
) -> DataFrame:
    """Return every ticker with the minimum ticker and size of its connected component in the co-mention graph."""
    roots = find_connected_components(_find_spanning_edges(articles, min_shared)).toDF(
        "ticker", "root"
    )
    members = articles.select("ticker").distinct().join(roots, "ticker", "left")
    grouped = members.select("ticker", coalesce("root", "ticker").alias("group_ticker"))
    return with_group_aggregate(
        grouped, "group_size", F.sum, lit(1), ["group_ticker"], spread="ticker"
    )
