"""Tests comparing SimHash and the vantage-point join with brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import assert_rows, collect_rows, sql_rows
from tests.llm.conftest import random_text
from tremorcast.llm import queries, vantage
from tremorcast.llm.simhash import drop_near_duplicates, find_near_duplicates


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def reference_near_duplicates(rows):
    fingerprints = dict(enumerate(reference_fingerprint(row[1]) for row in rows))
    edges = [
        (a, b)
        for a in fingerprints
        for b in range(a)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (
            rows[i][0],
            f"{fingerprints[i]:016x}",
            min({rows[j][0] for j in component} - {None}, default=None),
        )
        for i, component in reference_components(fingerprints, edges).items()
    ]


@pytest.fixture(scope="module")
def points():
    """Return scattered fingerprints, a long chain and a dense cluster (a third of the total)."""
    rng = random.Random(4)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(2500)]
    values += [flip_random_bits(value, rng.randint(1, 4)) for value in values[:1200]]
    values += [flip_random_bits(values[0], rng.randint(1, 5)) for _ in range(2000)]
    for _ in range(300):
        values.append(flip_random_bits(values[-1], 2))
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize("reach", [0, 2, 3])
def test_vantage_point_join_matches_brute_force(table, points, reach):
    unsigned = points.view(np.uint64)
    a, b = np.nonzero(
        np.triu([np.bitwise_count(unsigned ^ point) <= reach for point in unsigned], 1)
    )
    expected_pairs = list(zip(points[a].tolist(), points[b].tolist()))
    df = table([(point,) for point in points.tolist()], "fingerprint long")
    assert sorted(collect_rows(vantage.find_close_pairs(df, reach))) == expected_pairs

    edges = collect_rows(vantage.find_spanning_edges(df, reach))
    assert {*reference_components(points.tolist(), edges).values()} == {
        *reference_components(points.tolist(), expected_pairs).values()
    }


def test_dense_cluster_does_not_skew_shards(points):
    unsigned = points.view(np.uint64)
    tree = vantage._fit_tree(
        unsigned[::5], reach=2, least_shards=64, most_per_shard=1000
    )
    shard_sizes = np.bincount(
        np.concatenate(
            [nodes for nodes, _ in vantage._route_to_leaves(tree, unsigned, 2)]
        )
    )
    assert shard_sizes.max() < len(points) / 8


def test_near_dedup_query_matches_brute_force(spark, medium_data):
    expected = reference_near_duplicates(
        sql_rows(medium_data, "SELECT doc_id, text FROM documents")
    )
    assert_rows(queries.simhash_near_dedup(spark, medium_data), expected)


def test_chain_of_small_edits_connects_different_fingerprints(corpus):
    rng = random.Random(6)
    words = random_text(rng, 1500).split()
    texts = [" ".join(words[start:]) for start in range(60)] + [
        random_text(rng, 50) for _ in range(20)
    ]
    expected = reference_near_duplicates(list(enumerate(texts)))
    assert_rows(find_near_duplicates(corpus(texts)), expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_near_duplicates_match_reference_on_edge_case_rows(
    odd_documents, odd_rows, as_on_a_cluster
):
    assert_rows(
        find_near_duplicates(odd_documents), reference_near_duplicates(odd_rows)
    )


def test_deduplication_keeps_one_row_per_component(odd_documents, odd_rows):
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    rows_with_reference = zip(odd_rows, reference_near_duplicates(odd_rows))
    assert_rows(
        deduped_df.select(deduped_df.columns[:3]),
        {row for row, reference in rows_with_reference if row[0] == reference[2]},
    )
