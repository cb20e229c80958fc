"""An exact self-join of documents on the Jaccard similarity of their word shingles, using count-vector R-trees.

A corpus does not fit in one tree, so a blocking stage first assigns the shingle sets to cells such that every similar
pair shares at least one cell:

1. Exact deduplication: identical sets form an equivalence class, represented by its smallest id.
2. Pruning: a set with too many shingles unique to it cannot match any other and is not assigned to a cell.
3. Prefix filtering: with shingles ordered by ascending frequency, similar sets must share a shingle in their prefixes.
   A set is assigned to the cell of each prefix shingle, keyed by the smallest id containing that shingle. This puts
   near-duplicates together in one or a few cells, while widely quoted passages are too frequent to group unrelated
   documents.
4. Positional filtering: a set is dropped from a cell if too few shingles remain from that position onward to match
   even the cell's smallest set.

Each cell is split into tiles of bounded size. Within a tile, an R-tree generates candidate pairs, which are verified
against the full sets (``count_tree``). Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from headline_signals.llm.batches import (
    from_list_array,
    segment_unique,
    segment_sums,
    split_text_batches,
    to_binary_array,
    to_list_array,
)
from headline_signals.llm.corpus import filter_by_ids, deduplicate_by_id
from headline_signals.llm.count_tree import Tile
from headline_signals.llm.hashing import hash_windows, mix64
from headline_signals.llm.texts import TextBuffer
from headline_signals.operators.components import find_connected_components
from headline_signals.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
# Target shingle count per side of a tile. Each set counts as at least ``_SET_WEIGHT``, which also bounds the set count.
TILE_SHINGLES = 2**20

_SET_WEIGHT = 256
# Step 2 samples a fraction of the hash range equal to this margin times the maximum allowed Jaccard distance.
_PROBE_MARGIN = 1.6


def _shingle(
    width: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches):
        texts = TextBuffer(pc.ascii_lower(chunk["text"]))
        words = texts.runs(texts.is_solid())
        windows, n_windows = hash_windows(texts.hashes(words), words.counts, width)
        shingles, sizes = segment_unique(windows.view(np.int64), n_windows)
        digests = segment_sums(
            np.stack((shingles, mix64(shingles.view(np.uint64)).view(np.int64))), sizes
        )
        is_sampled = (shingles & 0xFFFF) < share * 0x10000
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "digest": to_binary_array(digests.T.ravel(), np.full(len(sizes), 2)),
                "shingles": to_list_array(
                    shingles[is_sampled], segment_sums(is_sampled, sizes)
                ),
            }
        )


def _unpack_tiles(
    percent: int, batch: pa.RecordBatch
) -> Iterator[tuple[Tile, np.ndarray, np.ndarray]]:
    for tile in batch["members"]:
        members = tile.values
        side_masks = (
            members.field(side).to_numpy(zero_copy_only=False)
            for side in ("is_left", "is_right")
        )
        tokens, sizes = from_list_array(members.field("shingles"))
        yield Tile(tokens, sizes, *side_masks, percent), members.field(
            "label"
        ).to_numpy(), sizes


def _spanning_edges(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = np.hstack(
            [
                (labels, tile.connect(labels))
                for tile, labels, _ in _unpack_tiles(percent, batch)
            ]
        )
        yield pa.record_batch(list(edges[:, edges[0] != edges[1]]), ["label", "lowest"])


def _all_edges(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile, ids, sizes in _unpack_tiles(percent, batch):
            for probe, matches, overlaps in tile.links(ids):
                endpoints = np.minimum(ids[probe], ids[matches]), np.maximum(
                    ids[probe], ids[matches]
                )
                union_sizes = sizes[probe] + sizes[matches] - overlaps
                yield pa.record_batch(
                    [*endpoints, overlaps, union_sizes],
                    ["id_a", "id_b", "n_shared", "n_union"],
                )


def _range_array(start: Column, stop: Column) -> Column:
    return when(start < stop, sequence(start, stop - 1)).otherwise(
        array().cast("array<bigint>")
    )


class JaccardJoin:
    """Self-join that matches documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's set holds the distinct
    ``width``-word shingles of its full text, and a shorter text is a single shingle. A text that is null or has no
    words gives an empty set and never matches. Rows are deduplicated by id (``deduplicate_by_id``), and a null id
    never matches.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        percent: int = MIN_SIMILARITY_PERCENT,
        tile_shingles: int = TILE_SHINGLES,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")
        self._width = width
        self._percent = percent
        self._tile_shingles = tile_shingles
        self._docs = deduplicate_by_id(
            docs.select(col("doc_id").cast("bigint"), "text")
        )
        self._classes = materialize(self._classify())
        self._sets = materialize(
            self._shingled(
                filter_by_ids(self._docs, self._suspects(), "left_semi"), 1
            ).drop("digest")
        )
        self._members = materialize(self._deal())

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles`` and ``class_id``, the smallest id with an identical set."""
        return self._classes

    def pairs(self) -> DataFrame:
        """Return all matching pairs of classes as ``id_a`` < ``id_b``, with ``n_shared`` and ``n_union``."""
        members = self._members.withColumns(
            {"label": col("doc_id"), "is_settled": lit(False)}
        )
        schema = "id_a bigint, id_b bigint, n_shared bigint, n_union bigint"
        return (
            self._tiles(self._crossed(members))
            .mapInArrow(partial(_all_edges, self._percent), schema)
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        Two passes avoid enumerating all pairs. The first compares sets only within their tile and with the cell's
        anchor, which connects nearly all of a duplicate cluster of any size. The second compares only the sets outside
        the cell's largest component with the rest of the cell.
        """
        hashed_tile = array(pmod(xxhash64("doc_id"), "n_tiles"))
        tile_ids = when(
            col("doc_id") == col("anchor"), _range_array(lit(0), col("n_tiles"))
        ).otherwise(hashed_tile)
        assignments = self._members.withColumn("left", explode(tile_ids)).withColumns(
            {"right": col("left"), "own": col("left"), "label": col("doc_id")}
        )
        roots = self._roots(self._connect(assignments))
        if self._members.filter("n_tiles > 1").count():
            remaining_assignments = materialize(self._crossed(self._large_cells(roots)))
            if remaining_assignments.count():
                roots = self._roots(self._connect(remaining_assignments).union(roots))
        with_roots = self._classes.join(
            roots.withColumnRenamed("doc_id", "class_id"), "class_id", "left"
        )
        return with_roots.select(
            "doc_id", "n_shingles", coalesce("root", "class_id").alias("component_id")
        )

    def _shingled(self, docs: DataFrame, share: float) -> DataFrame:
        """Compute each set's size and 128-bit digest, and its sorted shingles in a ``share`` of the hash range."""
        schema = (
            "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>"
        )
        return docs.mapInArrow(partial(_shingle, self._width, share), schema)

    def _classify(self) -> DataFrame:
        digests = materialize(self._shingled(self._docs, 0).drop("shingles"))
        representatives = (
            digests.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"))
        )
        class_id = when(col("doc_id").isNotNull(), coalesce("first_id", "doc_id"))
        joined = digests.join(materialize(representatives), "digest", "left")
        return joined.select("doc_id", "n_shingles", class_id.alias("class_id"))

    def _is_enough(self, n_shared: Column) -> Column:
        return 100 * n_shared >= self._percent * col("n_shingles")

    def _suspects(self) -> DataFrame:
        """Return the candidate classes that may have a match. Sampling fewer shingles only adds false positives."""
        samples = self._shingled(self._docs, _PROBE_MARGIN * (1 - self._percent / 100))
        samples = filter_by_ids(
            samples, self._classes.filter("doc_id != class_id"), "left_anti"
        )
        by_shingle = samples.select(
            "doc_id", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        singletons = by_shingle.agg(
            count("*").alias("n"), F.min("doc_id").alias("doc_id")
        ).filter("n = 1")
        representatives = self._classes.filter("doc_id = class_id AND n_shingles > 0")
        singleton_counts = representatives.join(
            singletons.groupBy("doc_id").count(), "doc_id", "left"
        )
        return singleton_counts.filter(
            self._is_enough(col("n_shingles") - coalesce("count", lit(0)))
        )

    def _n_tiles(self, condition: Column) -> Column:
        weight = greatest("n_shingles", lit(_SET_WEIGHT))
        n_tiles_by_size = ceil(
            F.sum(when(condition, weight).otherwise(0)) / self._tile_shingles
        )
        return least(n_tiles_by_size, count_if(condition))

    def _deal(self) -> DataFrame:
        """Return the members of each multi-member ``cell``, with its ``n_tiles`` and ``anchor`` (most central member)."""
        shingles = self._sets.select("doc_id", explode("shingles").alias("shingle"))
        doc_frequencies = shingles.groupBy("shingle").agg(
            count("*").alias("n_holders"), F.min("doc_id").alias("cell")
        )
        shared_shingles = materialize(doc_frequencies.filter("n_holders > 1"))
        shingle_counts = (
            shingles.join(shared_shingles, "shingle")
            .groupBy("doc_id", "n_holders", "cell")
            .count()
        )
        shingle_counts = shingle_counts.join(
            self._sets.select("doc_id", "n_shingles"), "doc_id"
        )
        # A pair's overlap is bounded by the length of the suffix that starts at its first shared shingle.
        suffix_length = F.sum("count").over(
            Window.partitionBy("doc_id").orderBy(desc("n_holders"), desc("cell"))
        )
        prefixes = shingle_counts.withColumn("from_here", suffix_length).filter(
            self._is_enough(col("from_here"))
        )
        # With this overlap, a matching set can have at most ``reach`` / ``percent`` shingles.
        size_bound = F.max("from_here") * (100 + self._percent) - self._percent * col(
            "n_shingles"
        )
        members = materialize(
            prefixes.groupBy("cell", "doc_id", "n_shingles").agg(
                size_bound.alias("reach")
            )
        )
        min_sizes = materialize(
            members.groupBy("cell").agg(F.min("n_shingles").alias("smallest"))
        )
        members = members.join(min_sizes, "cell").filter(
            col("reach") >= self._percent * col("smallest")
        )
        cells = members.groupBy("cell").agg(
            count("*").alias("n"),
            F.max(struct("reach", "doc_id"))["doc_id"].alias("anchor"),
            self._n_tiles(lit(True)).alias("n_tiles"),
        )
        return members.join(materialize(cells.filter("n > 1").drop("n")), "cell")

    def _large_cells(self, roots: DataFrame) -> DataFrame:
        """Return members of multi-tile cells. ``is_settled`` flags those in the cell's current largest component."""
        members = self._members.filter("n_tiles > 1").join(roots, "doc_id", "left")
        members = materialize(members.withColumn("label", coalesce("root", "doc_id")))
        sizes = members.groupBy("cell", "label").count()
        largest_components = materialize(
            sizes.groupBy("cell").agg(
                F.max(struct("count", "label"))["label"].alias("largest")
            )
        )
        return members.join(largest_components, "cell").withColumn(
            "is_settled", col("label") == col("largest")
        )

    def _crossed(self, members: DataFrame) -> DataFrame:
        """Assign members to (``left``, ``right``) tiles so that each pair in a cell is compared exactly once.

        Pairs in which both members have ``is_settled`` set are skipped.
        """
        is_settled = col("is_settled")
        bucket = col("own")
        n_unsettled = col("n_open")
        cells = members.groupBy("cell").agg(
            self._n_tiles(~is_settled).alias("n_open"),
            self._n_tiles(is_settled).alias("n_settled"),
        )
        id_hash = xxhash64("doc_id")
        bucket_expr = when(
            is_settled, n_unsettled + pmod(id_hash, "n_settled")
        ).otherwise(pmod(id_hash, n_unsettled))
        target_buckets = _range_array(
            lit(0),
            when(is_settled, n_unsettled).otherwise(n_unsettled + col("n_settled")),
        )
        return (
            members.join(materialize(cells.filter(n_unsettled > 0)), "cell")
            .withColumn("own", bucket_expr)
            .withColumn("partner", explode(target_buckets))
            .withColumns(
                {"left": least(bucket, "partner"), "right": greatest(bucket, "partner")}
            )
        )

    def _tiles(self, assignments: DataFrame) -> DataFrame:
        side_flags = [
            (col("own") == col(side)).alias(f"is_{side}") for side in ("left", "right")
        ]
        with_shingles = assignments.join(
            self._sets.select("doc_id", "shingles"), "doc_id"
        ).repartition("cell", "left", "right")
        members = collect_list(struct("label", *side_flags, "shingles")).alias(
            "members"
        )
        return (
            with_shingles.groupBy("cell", "left", "right")
            .agg(members)
            .select("members")
        )

    def _connect(self, assignments: DataFrame) -> DataFrame:
        return self._tiles(assignments).mapInArrow(
            partial(_spanning_edges, self._percent), "label bigint, lowest bigint"
        )

    @staticmethod
    def _roots(edges: DataFrame) -> DataFrame:
        return find_connected_components(edges.distinct()).withColumnRenamed(
            "node", "doc_id"
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates, with all its columns."""
    docs = deduplicate_by_id(docs)
    return filter_by_ids(
        docs,
        JaccardJoin(docs, width, percent).components().filter("doc_id != component_id"),
        "left_anti",
    )
