"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import queries
from tallyhouse.llm.pigeonhole import (
    allocate_thresholds,
    link_similar_fingerprints,
    group_correlated_bits,
)
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.sources.tables import read_table
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    tokenize,
)
from tests.support import (
    assert_rows,
    get_data_folder,
    get_physical_plan,
    table,
    write_tables,
)


def reference_simhash(text):
    tokens = tokenize(text)
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                components[src] | components[dst], components[src] | components[dst]
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return (
        (a, b)
        for a, b in product(fingerprints, fingerprints)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    increments = np.random.default_rng(0).integers(0, 50, (3, 40, 6)) ** 2
    costs = np.cumsum(increments, axis=2) - increments[:, :, :1]
    feasible = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for query, thresholds in enumerate(allocate_thresholds(list(costs)).tolist()):
        total_costs = {
            allocation: costs[range(3), query, np.add(allocation, 1)].sum()
            for allocation in feasible
        }
        assert total_costs[tuple(thresholds)] == min(total_costs.values())


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (500, 64))
    bits[:, ::4] = bits[:, :1]
    groups = [set(group) for group in group_correlated_bits(bits.T @ bits, 500, 4)]
    assert set(range(0, 64, 4)) in groups and set.union(*groups) == set(range(64))


@pytest.mark.parametrize(
    "distance, partitions, tile_rows",
    [(4, None, 16_384), (4, 2, 16_384), (4, 3, 20), (0, None, 99)],
)
def test_connected_components_match_brute_force(spark, distance, partitions, tile_rows):
    rng, fingerprints = random.Random(distance), {0, -1, -(2**63)}
    for _ in range(60):
        fingerprint = rng.getrandbits(rng.choice([24, 64]))
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(3, 5))
            )
            fingerprints.add(fingerprint - 2**63)
    fingerprints |= {rng.getrandbits(9) << 20 for _ in range(250)}
    fingerprints_df = table(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    ).coalesce(2)
    edges = link_similar_fingerprints(
        fingerprints_df, len(fingerprints), distance, partitions, tile_rows
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_query_matches_brute_force(spark, tmp_path, tables):
    edge_case_docs = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows())
    )
    folder = (
        write_tables(tmp_path, documents=edge_case_docs)
        if tables == "odd"
        else get_data_folder(tables)
    )
    rows = [
        (row.doc_id, reference_simhash(row.text))
        for row in read_table(spark, folder, "documents").collect()
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    expected = []
    for doc_id, fingerprint in rows:
        member_ids = [
            member_id
            for member_id, member_hash in rows
            if member_hash in components[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                f"{fingerprint:016x}",
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    assert_rows(queries.simhash_groups(spark, folder), expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = prose("long", 3000)
    other_text = prose("other")
    expected = [
        (3, long_text + " more", "en", "a", 1),
        (5, other_text, "de", "a", 1),
        (6, None, None, None, None),
        (None, "x", "", "", 1),
    ]
    duplicates = [
        (4, long_text, "en", "a", 1),
        (None, long_text.upper(), "en", "a", 1),
        (5, other_text, "en", "a", 1),
        (7, " ", "", "", 1),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*duplicates, *expected, *expected])
    )
    assert_rows(
        drop_near_duplicates(docs),
        with_conflicting_columns(make_documents(spark, expected)),
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark, as_if_large):
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, [prose(1), prose(2), prose(1)])
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert_rows(deduplicated_df.select("doc_id"), [(0,), (1,)])
