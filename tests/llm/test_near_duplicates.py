import itertools
import random

import numpy as np
import pytest

from spokehouse.llm import confirmation
from spokehouse.llm.arrays import RaggedArray, mix64, to_utf8_bytes
from spokehouse.llm.chosen_path import NUM_MINHASHES, Forest, compute_minhash_signatures
from spokehouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from spokehouse.llm.shingles import Similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    apply_random_edits,
    generate_text,
    table,
    words_of,
)


def brute_force_clusters(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + width]) for i in starts}
    component = {doc_id: doc_id for doc_id in shingles}
    for (a, x), (b, y) in itertools.combinations(shingles.items(), 2):
        if (
            x
            and component[a] != component[b]
            and 9 * len(x & y) >= 4 * (len(x) + len(y))
        ):
            root, merged_root = sorted([component[a], component[b]])
            component = {
                key: root if old == merged_root else old
                for key, old in component.items()
            }
    return sorted(
        (key, len(shingles[key]), root, key == root) for key, root in component.items()
    )


def found(spark, rows, width, **options):
    result = find_near_duplicates(table(spark, rows), Similarity(width), **options)
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize(
    "width, options", [(5, {}), (2, {"node_limit": 8, "tile_bytes": 60_000})]
)
def test_clusters_match_brute_force(spark, width, options):
    rng = random.Random(width)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 40)
    long_text = generate_text(rng, 20_000)
    variants = [
        apply_random_edits(rng, original, rng.randrange(26 // width))
        for _ in range(150)
    ]
    edited_variants = [apply_random_edits(rng, text, 3) for text in variants[:40]]
    edit_chain = itertools.accumulate(
        range(40), lambda text, _: apply_random_edits(rng, text, 2), initial=variants[0]
    )
    texts = [
        *variants,
        *edited_variants,
        *edit_chain,
        *[generate_text(rng, 30)] * 100,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
    ]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(3, 40))}" for _ in range(60)
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 100)]
    rng.shuffle(texts)
    rows = [(7 * position - 100, text) for position, text in enumerate(texts)]
    assert found(spark, rows, width, **options) == brute_force_clusters(rows, width)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(pair_id, num_words):
        return " ".join(f"p{pair_id}w{i}" for i in range(num_words))

    lengths = [101, 81] * 100 + [101, 80] * 100
    rows = [(i, make_text(i // 2, num_words)) for i, num_words in enumerate(lengths)]
    assert [row[0] for row in found(spark, rows, 2) if not row[3]] == list(
        range(1, 200, 2)
    )


@pytest.mark.parametrize("kind", ["shared passage", "heavy edits"])
def test_avoids_all_pairs_comparison_of_similar_documents_below_threshold(
    spark, monkeypatch, kind
):
    rng = random.Random(1)
    assignment_counts = []
    original_confirm = confirmation._confirm_tiles
    base_text = generate_text(rng, 100)
    if kind == "shared passage":
        rows = [(i, f"{base_text} {generate_text(rng, 100)}") for i in range(600)]
    else:
        rows = [
            (i, apply_random_edits(rng, base_text, 4 if i % 2 else 1))
            for i in range(1, 600)
        ] + [(0, base_text)]

    def spy_confirm_tiles(assignments, *args):
        assignment_counts.append(assignments.distinct().count())
        return original_confirm(assignments, *args)

    monkeypatch.setattr(confirmation, "_confirm_tiles", spy_confirm_tiles)
    assert found(spark, rows, 5, tile_bytes=60_000) == brute_force_clusters(rows, 5)
    assert sum(assignment_counts) < 4 * len(rows)


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (3, "a b c"),
        (1, "A  b c"),
        (1, "A  b c"),
        (2, ""),
        (4, ""),
        *[(None, "a b c")] * 2,
    ]
    deduplicated = drop_near_duplicates(table(spark, rows)).collect()
    assert sorted(map(tuple, deduplicated), key=repr) == [rows[1], *rows[3:]]


def test_duplicate_id_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "a b c", source) for source in ("web", None, "books")]
    schema = {"doc_id": "int64", "text": "string", "source": "string"}
    input_dfs = (table(spark, ordered, **schema) for ordered in (rows, rows[::-1]))
    forward_result, reversed_result = (
        drop_near_duplicates(df).collect() for df in input_dfs
    )
    assert len(forward_result) == 1 and forward_result == reversed_result


def test_forest_maintains_recall_at_deep_levels():
    num_pairs = 1500
    forest = Forest.for_recall(0.8, 0.9)
    elements = mix64(np.arange(1, 100 * num_pairs + 1)).reshape(num_pairs, 100)
    sets = np.hstack([elements[:, :90], elements[:, 10:]]).ravel()
    signatures = compute_minhash_signatures(
        RaggedArray(sets, np.arange(2 * num_pairs + 1) * 90)
    )
    signatures = (
        to_utf8_bytes(signatures).values.view(np.uint16).reshape(-1, NUM_MINHASHES)
    )
    row = np.repeat(np.arange(2 * num_pairs), forest.trees)
    node = np.tile(mix64(np.arange(1, forest.trees + 1)), 2 * num_pairs)
    for level in range(12):
        row, node = forest.branch(signatures, row, node, level)
    left, right = (
        set(zip(row[row % 2 == side] // 2, node[row % 2 == side])) for side in (0, 1)
    )
    assert len({pair_id for pair_id, _ in left & right}) >= 0.9 * num_pairs
