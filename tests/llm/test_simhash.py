import random
import re

import pytest
from xxhash import xxh64_intdigest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_unchanged_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    write_table,
)
from tripdock.frames import create_local_df
from tripdock.llm.components import component_roots
from tripdock.llm.queries import near_duplicate_groups
from tripdock.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def find_pairs_within_distance(nodes, max_distance):
    return [
        (a, b)
        for a in nodes
        for b in nodes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force_reference(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (n, f"{generate_text(n % 3, 700)} {generate_text(n, n % 9)}") for n in range(60)
    ]
    rows += [(70, "Two Words"), (71, "two\n\nWORDS "), (72, "É"), (73, "é")]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    nodes = {fingerprint for _, fingerprint in fingerprints}
    components = reference_components(nodes, find_pairs_within_distance(nodes, 2))
    assert max(map(len, components.values())) > 3

    def get_group_id(fingerprint):
        member_ids = (
            n
            for n, other in fingerprints
            if other in components[fingerprint] and n is not None
        )
        return min(member_ids, default=None)

    data_dir = write_table(tmp_path, "documents", rows, doc_id="int64", text="string")
    expected = [
        (doc_id, f"{fingerprint:016x}", get_group_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    ]
    assert_same_rows(near_duplicate_groups(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_linked_components_match_pairwise_hamming_reference(spark, distance):
    rng = random.Random(distance)
    bits = [1 << bit for bit in range(0, 63, 5)] + [-(2**63)]
    nodes = {sum(rng.sample(bits, rng.randint(0, 9))) for _ in range(80)}
    fingerprints_df = create_local_df(
        spark, [(node,) for node in nodes], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, distance).collect()
    assert reference_components(nodes, edges) == reference_components(
        nodes, find_pairs_within_distance(nodes, distance)
    )


def test_long_chain_forms_one_connected_component(spark, tmp_path):
    chain = random.Random(1).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (51, 50),
        (51, 50),
    ]
    roots_df = component_roots(
        create_local_df(spark, edges, "high bigint, low bigint"), str(tmp_path)
    )
    assert_same_rows(
        roots_df.collect(), [(node, 0) for node in range(1, 24)] + [(51, 50)]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    expected = [
        (0, text_a),
        (5, text_b),
        (5, generate_text(9, 50)),
        (None, text_c),
        (7, None),
    ]
    duplicates = [
        (None, text_a),
        (3, text_a.upper()),
        (5, text_b),
        (None, text_c),
        (8, ""),
        (None, " "),
    ]
    assert_unchanged_rows(
        drop_near_duplicates(documents(spark, expected + duplicates)), expected
    )


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
