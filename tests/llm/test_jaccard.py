"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from headline_signals.llm.count_tree import CountTree, Tile, count_vectors
from headline_signals.llm.jaccard import JaccardJoin, drop_near_duplicates
from headline_signals.llm.queries import near_duplicate_groups
from headline_signals.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.helpers import EDGE_CASE_TEXTS, make_documents, generate_text


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows, width, percent):
    """Return the connected component rows and the edges between distinct shingle sets, each represented by its lowest ID."""
    sets = {
        doc_id: shingles(text, width)
        for doc_id, text in sorted(rows, key=lambda row: row[0])
    }
    pair_sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    edges = [
        pair for pair in pair_sizes if pair[2] and 100 * pair[2] >= percent * pair[3]
    ]
    roots = {doc_id: doc_id for doc_id in sets}
    for a, b, *_ in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {
            doc_id: low if root == high else root for doc_id, root in roots.items()
        }
    duplicate_ids = {b for _, b, intersection, union in edges if intersection == union}
    return [(n, len(sets[n]), roots[n]) for n in sets], [
        edge for edge in edges if duplicate_ids.isdisjoint(edge[:2])
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = [f"new{rng.randrange(5)}"] * rng.randrange(3)
    return " ".join(words)


def make_corpus():
    """Build tight and loose near-duplicate clusters, a chain of edits, documents sharing a passage, and edge cases."""
    rng = random.Random(8)
    chain = [generate_text(1, 80)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    tight_cluster = [
        apply_random_edits(generate_text(2, 150), rng.randrange(2), rng)
        for _ in range(40)
    ]
    loose_cluster = [
        apply_random_edits(generate_text(3, 60), rng.randrange(1, 4), rng)
        for _ in range(60)
    ]
    shared_passage_texts = [
        f"{generate_text(4, 60)} {generate_text(100 + n, n)}" for n in range(25)
    ]
    texts = [
        *chain,
        *tight_cluster,
        *loose_cluster,
        *shared_passage_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "É",
        "é",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"),
    [(4, 85, 2**20), (5, 80, 2500), (1, 100, 2**20)],
)
def test_components_and_pairs_match_brute_force(spark, width, percent, tile_shingles):
    expected_components, expected_pairs = brute_force_components(
        make_corpus(), width, percent
    )
    join = JaccardJoin(
        make_documents(spark, make_corpus()), width, percent, tile_shingles
    )
    assert_rows_equal(join.components(), expected_components)
    assert_rows_equal(join.pairs(), expected_pairs)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    numbered_words = [f"w{n}" for n in range(24)]
    prefix = generate_text(5, 10_000)
    words_by_id = {1: numbered_words, 2: numbered_words[:20], 3: numbered_words[5:]}
    rows = [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
    rows += [
        (4, f"{prefix} {generate_text(6, 3000)}"),
        (5, f"{prefix} {generate_text(7, 3000)}"),
        (6, f"new {prefix} {generate_text(7, 3000)}"),
    ]
    docs = make_documents(
        spark,
        [
            *rows,
            rows[0],
            (3, "a lesser text"),
            (None, rows[0][1]),
            (7, None),
            (8, None),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated.select("doc_id"), zip([1, 3, 4, 5, None, 7, 8]))


def test_documents_dominated_by_shared_passage_skip_pairwise_comparison(
    spark, monkeypatch
):
    # Documents with more unique words have fewer edges; those with 12 or more have none.
    rows = [
        (
            n,
            " ".join(
                [generate_text(4, 60), *(f"own{n}x{i}" for i in range(14 - n % 12))]
            ),
        )
        for n in range(240)
    ]
    original_connect = JaccardJoin._connect
    row_counts = []

    def connect_spy(join, assignments):
        row_counts.append(assignments.count())
        return original_connect(join, assignments)

    monkeypatch.setattr(JaccardJoin, "_connect", connect_spy)
    assert_rows_equal(
        JaccardJoin(make_documents(spark, rows), tile_shingles=5000).components(),
        brute_force_components(rows, 5, 80)[0],
    )
    assert sum(row_counts) < len(rows)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(make_documents(spark, [])).components().isEmpty()


def test_count_tree_prunes_dissimilar_sets_and_keeps_all_similar_sets():
    rng = np.random.default_rng(0)
    sets = [rng.integers(-(2**62), 2**62, size) for size in rng.integers(20, 200, 600)]
    sets += [sets[0][: len(sets[0]) * 9 // 10]]
    sizes = np.array([len(tokens) for tokens in sets])
    points = count_vectors(np.concatenate(sets), sizes)
    candidates = CountTree(points, sizes, np.arange(601)).search(
        points[0], sizes[0], 80, np.ones(601, bool)
    )
    assert sorted(candidates) == [0, 600]


def test_near_duplicate_cluster_is_connected_without_comparing_all_pairs(monkeypatch):
    tokens = np.sort(np.random.default_rng(1).integers(-(2**62), 2**62, 300))
    full_mask = np.ones(300, bool)
    compared = []
    original_overlaps = Tile._overlaps

    def overlaps_spy(tile, probe, candidates):
        compared.extend(candidates)
        return original_overlaps(tile, probe, candidates)

    monkeypatch.setattr(Tile, "_overlaps", overlaps_spy)
    near_duplicates = np.concatenate([np.delete(tokens, n) for n in range(300)])
    tile = Tile(near_duplicates, np.full(300, 299), full_mask, full_mask, 90)
    assert not tile.connect(np.arange(300)).any() and len(compared) == 299


def test_near_duplicate_groups_matches_reference_sql(spark, small_dir):
    assert (
        assert_matches_sql(
            near_duplicate_groups(spark, small_dir), small_dir, NEAR_DUPLICATE_GROUPS
        )
        > 0
    )
