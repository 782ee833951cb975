from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from orderloom.llm import queries
from orderloom.llm.bit_slices import find_pairs_within_radius
from orderloom.llm.simhash import (
    drop_near_duplicates,
    build_key_masks,
    cluster_by_simhash,
)
from tests.llm.support import (
    MAX_LONG,
    collect_multiset,
    documents,
    null_to_sentinel,
    find_component_min_ids,
    sentinel_to_null,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_input_data_dir, read_table_rows


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = find_component_min_ids(
        [null_to_sentinel(doc_id) for doc_id, _ in rows], edges
    )
    return [
        (doc_id, fingerprint, sentinel_to_null(component_id))
        for (doc_id, _), fingerprint, component_id in zip(
            rows, fingerprints, component_ids
        )
    ]


def make_near_duplicate_chains():
    """Generate long chains of near-duplicates by replacing one word at each step."""
    rng, rows = random.Random(2), []
    for chain_id in range(3):
        words = prose(chain_id, 300).split()
        for step in range(40):
            words[rng.randrange(300)] = f"Edit{step}"
            rows.append((500 - 3 * step - chain_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 9])
def test_pairs_within_hamming_radius_match_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = [2**64 - 1]
    while len(fingerprints) < 300:
        fingerprints.append(
            rng.choice(fingerprints) ^ 2 ** rng.randrange(64) ^ 2 ** rng.randrange(64)
        )
    starts, ends = (
        np.array([rng.randint(0, 300) for _ in fingerprints]) for _ in range(2)
    )
    pair_batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), starts, ends, radius
    )
    assert sorted(
        pair for left, right in pair_batches for pair in zip(left, right)
    ) == [
        (i, j)
        for i in range(300)
        for j in range(starts[i], ends[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_fingerprints_differing_in_four_bits_share_a_bucket_key(count):
    rng = random.Random(count)
    masks = build_key_masks(count, 4, 4_096)
    for _ in range(2_000):
        flipped_bits = sum(2**bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize("tile_rows", [4_096, 6])
def test_clusters_match_brute_force_for_any_tile_size(spark, tile_rows):
    rows = [
        *make_near_duplicate_chains(),
        *make_edge_case_documents(),
        (MAX_LONG, "last"),
        (None, "last"),
        (None, "none"),
    ]
    result_df = cluster_by_simhash(
        with_conflicting_columns(documents(spark, rows)), tile_rows=tile_rows
    )
    actual = Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in result_df.collect()
    )
    assert actual == Counter(brute_force_groups(rows))


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (900, 903, 904, 905, 905, -3, 908, 909)
    )


def test_clusters_match_brute_force_on_sample_data(spark):
    rows = [
        (r["doc_id"], r["text"])
        for r in read_table_rows(get_input_data_dir("sf0.001"), "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_groups(rows)
    ]
    assert collect_multiset(
        queries.simhash_near_duplicates(spark, get_input_data_dir("sf0.001"))
    ) == Counter(expected)
