"""Tests that near-duplicate groups match an all-pairs comparison, even when LSH buckets hold many false positives."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quotewatch.llm.near_duplicates import (
    MinHash,
    contested,
    drop_near_duplicates,
    group_near_duplicates,
    groups,
)
from quotewatch.llm.near_duplicates.components import (
    ConnectedComponents,
    local_connected_components,
)
from quotewatch.llm.near_duplicates.sketches import RING_SIZE, Sketcher, shingle_sets
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_ordered,
    generate_text,
    create_indexed_df,
)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for i in Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{i}"
    return " ".join(words)


def build_near_duplicate_corpus() -> list:
    words = [f"w{n}" for n in range(300)]
    texts = [
        apply_random_edits(generate_text(60, "family"), n % 4, n) for n in range(150)
    ]
    texts += [apply_random_edits(generate_text(40, "loose"), 2, n) for n in range(80)]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 200, 4)]
    texts += [
        f"{generate_text(40, 'passage')} {generate_text(n % 12, n)}" for n in range(80)
    ]
    # Nested sets of 17 and 20 three-word shingles have a Jaccard similarity of exactly 0.85.
    texts += [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in (("a", 19), ("a", 22), ("b", 18), ("b", 22))
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a\tA", "É", "é"]
    Random(0).shuffle(texts)
    return texts


def assert_duplicate_groups(spark, texts: list, settings: MinHash) -> None:
    actual = collect_ordered(
        group_near_duplicates(create_indexed_df(spark, texts), settings),
        "n_shingles",
        "component_id",
        "kept",
    )
    expected = brute_force.near_duplicates(
        texts, settings.shingle_words, settings.percent
    )
    assert actual == [
        (n_shingles, root, root == doc_id)
        for doc_id, (n_shingles, root) in enumerate(expected)
    ]


def test_groups_match_brute_force(spark):
    assert_duplicate_groups(
        spark,
        [*build_near_duplicate_corpus(), VERY_LONG_TEXT, f"{VERY_LONG_TEXT} more"],
        MinHash(3, 85),
    )


def test_groups_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, nothing_fits, monkeypatch
):
    monkeypatch.setattr(groups, "PAIRS_PER_TASK", 20)
    monkeypatch.setattr(contested, "BLOCK_SETS", 15)
    monkeypatch.setattr(contested, "SLAB_COLUMNS", 16)
    assert_duplicate_groups(spark, build_near_duplicate_corpus(), MinHash())


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 0)),
        (3, apply_random_edits(text, 1, 0)),
        (7, None),
        (8, ""),
        (None, text),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id int, text string")
    )
    assert collect_ordered(deduplicated_df, "doc_id") == [3, 7, 8, None, None]


def test_signature_uses_one_shifted_permutation_and_estimates_jaccard_similarity():
    sketcher = Sketcher(MinHash(n_coordinates=1024))
    words = [f"w{n}" for n in range(1500)]
    shingles, sizes = shingle_sets(
        pa.array([" ".join(words[:1000]), " ".join(words[500:])]), 1
    )
    signature_a, signature_b = sketcher.signatures(shingles, sizes)
    ranks = sketcher.shifted_ranks[:, 0]
    positions = sketcher.scatter[shingles[:1000] % RING_SIZE]
    assert np.array_equal(np.sort(ranks), np.arange(RING_SIZE))
    assert list(signature_a) == [
        ranks[(positions + shift) % RING_SIZE].min() for shift in range(1024)
    ]
    assert (signature_a == signature_b).mean() == pytest.approx(1 / 3, abs=0.05)


def test_pairs_at_similarity_threshold_share_an_lsh_bucket():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(size))
        for pair in range(3000)
        for size in (17, 20)
    ]
    buckets = (
        Sketcher(MinHash(1, 85))(pa.array(texts))["buckets"]
        .flatten()
        .to_numpy()
        .reshape(3000, 2, -1)
    )
    assert (buckets[:, 0] == buckets[:, 1]).any(axis=1).all()


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = np.random.default_rng(0).permutation(64)
    src = np.r_[path_nodes[:-1], np.full(40, 200)]
    dst = np.r_[path_nodes[1:], np.arange(100, 140)]
    expected = [0] * 64 + [
        node if node < 100 or 140 <= node < 200 else 100 for node in range(64, 201)
    ]
    components = ConnectedComponents(
        spark.createDataFrame(pa.table({"node": src, "other": dst}))
    )
    assert (
        collect_ordered(components.label(spark.range(201), "id", "root"), "root")
        == expected
    )
    assert list(local_connected_components(201, src, dst)) == expected
