"""Tests for SimHash grouping and connected components, checked against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from kerbside.llm import queries
from kerbside.llm.components import find_connected_components
from kerbside.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    build_grid_masks,
    find_near_duplicate_groups,
)
from kerbside.sources.tables import create_local_df
from tests.llm import corpus
from tests.support.compare import assert_same_rows


def reference_fingerprint(text):
    words = corpus.split_words(corpus.lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_groups(fingerprints, max_distance=3):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance `max_distance`."""
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and groups[left] is not groups[
            right
        ]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return groups


def reference_components(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints)
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints)
    ]
    min_ids = {
        value: min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in group and doc_id is not None
            ),
            default=None,
        )
        for value, group in groups.items()
    }
    return [(doc_id, value, min_ids[value]) for doc_id, value in doc_fingerprints]


def make_near_duplicates():
    rng = random.Random(3)
    words = corpus.generate_text(rng, 900).split()
    texts = []
    for _ in range(40):
        words[rng.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    texts += [corpus.generate_text(rng, 50)] * 30 + [
        texts[0].upper().replace(" ", "\n"),
        "two words",
        "Two  WORDS",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *corpus.make_edge_case_documents()]


def test_groups_and_drops_near_duplicates_with_edge_cases(spark):
    rows = make_near_duplicates()
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "fingerprint", "component_id", "leader"
    )
    expected = reference_components(rows)
    assert_same_rows(
        find_near_duplicate_groups(docs),
        [(doc_id, signed(value), min_id) for doc_id, value, min_id in expected],
    )

    deduplicated = drop_near_duplicates(docs)
    groups = reference_groups([value for _, value, _ in expected])
    assert deduplicated.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(deduplicated := deduplicated.collect())
    assert_same_rows(
        [
            (row.doc_id, min(groups[reference_fingerprint(row.text)]))
            for row in deduplicated
        ],
        {(min_id, min(groups[value])) for _, value, min_id in expected},
    )


def test_simhash_query_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = reference_components(
        corpus.read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.simhash_groups(spark, sample_dir),
        [(doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected],
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_groups(corpus.create_documents_df(spark, [])).collect()
        == []
    )
    assert drop_near_duplicates(corpus.create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("distance", [1, 3])
def test_dense_grid_cells_preserve_connectivity(spark, distance):
    rng = random.Random(distance)
    values = {0, 2**63, 2**64 - 1}
    for centre in (rng.getrandbits(64) for _ in range(3)):
        values |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(1, 7)))
            for _ in range(250)
        }
    fingerprints_df = create_local_df(
        spark, [(signed(value),) for value in values], "fingerprint long"
    )
    roots = {
        signed(value): min(map(signed, group))
        for value, group in reference_groups(values, distance).items()
    }
    components_df = find_connected_components(
        find_near_duplicate_edges(fingerprints_df, distance, tile_rows=8)
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("n_points", [10, 10**6, 10**10])
def test_every_segment_triple_is_excluded_by_some_grid_mask(n_points):
    masks = build_grid_masks(3, n_points)
    for segments in combinations(range(32), 3):
        assert any(
            not mask & sum(3 << 2 * segment for segment in segments) for mask in masks
        )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
        (7, 7),
    ]
    components_df = find_connected_components(
        create_local_df(spark, edges * 2, "node long, other long")
    )
    star_component = [(node, 1000) for node in [*range(1001, 1200), 2000]]
    assert_same_rows(
        components_df, [(node, 0) for node in range(1, 300)] + star_component
    )
