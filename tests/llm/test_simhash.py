"""Tests for SimHash grouping against an all-pairs reference, and for connected components."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from xxhash import xxh64

from panelcast.llm import components
from panelcast.llm.components import LINKS, UnionFind, connected_components
from panelcast.llm.simhash import SimHash
from panelcast.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.llm.corpus import count_value_combinations, documents, prose


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def perturb_text(text, seed):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@given(st.text("aAbÄä \t\n\x0b\x0c\r\x1c\x85\xa0,", max_size=40))
def test_fingerprints_match_reference(text):
    assert SimHash().fingerprint_text(text.encode()) % 2**64 == reference_simhash(text)


def test_fingerprints_long_text_without_truncation():
    text = "same " * 70_000 + prose(1, 70_000)
    assert SimHash().fingerprint_text(text.encode()) % 2**64 == reference_simhash(text)


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_union_find_matches_reference_components(pairs):
    expected_roots = reference_connected_components(
        {node for pair in pairs for node in pair}, pairs
    )
    union_find = UnionFind(np.arange(-20, 21))
    for edge_batch in np.array_split(np.array(pairs) + 20, 3):
        union_find.connect(edge_batch.T)
    nodes, actual_roots = union_find.links().to_pydict().values()
    assert dict(zip(nodes, actual_roots)) == {
        node: root for node, root in expected_roots.items() if node != root
    }


def test_chunking_keeps_edges_of_same_node_together(monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 2)
    batches = [
        pa.record_batch([nodes, [0, 0]], ["node", "parent"])
        for nodes in ([1, 2], [2, 3])
    ]
    assert [chunk[0].tolist() for chunk in components._chunk_edges(batches)] == [
        [1],
        [2, 2],
        [3],
    ]


def test_connects_chain_and_star_graphs_across_partitions(
    spark, without_broadcasts, many_tasks
):
    chain = random.Random(0).sample(range(1000, 1150), 150)
    edges = [*zip(chain, chain[1:]), *((leaf, 7) for leaf in range(8, 900))]
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], LINKS
    ).repartition(8)
    expected = dict.fromkeys(range(1001, 1150), 1000) | dict.fromkeys(range(8, 900), 7)
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    "simhash",
    [
        SimHash(),
        SimHash(blocks=5, small_bucket=3, chunk_size=25),
        SimHash(small_bucket=3, chunk_size=25, huge_bucket=64),
    ],
)
def test_connects_all_near_duplicates_for_any_bucket_size(spark, simhash):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(30)]
    centres += centres[:1] * 30
    flipped = (
        c ^ sum(1 << b for b in rng.sample(range(64), n))
        for c in centres
        for n in range(7)
    )
    fingerprints = {value - 2**63 for value in flipped}
    edges_df = simhash.links(
        create_small_dataframe(
            spark, [(fp,) for fp in fingerprints], "fingerprint long"
        )
    )
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_dense_near_duplicate_cluster_produces_few_edges(spark):
    fingerprints = [((1 << a) | (1 << b),) for a in range(63) for b in range(a)]
    edges_df = SimHash().links(
        create_small_dataframe(spark, fingerprints, "fingerprint long")
    )
    assert edges_df.count() < len(fingerprints) ** 2 / 30


def test_groups_match_all_pairs_reference(spark):
    originals = [prose(seed, 400) for seed in range(10)]
    texts = [
        *originals,
        *(perturb_text(originals[s % 3], s) for s in range(60)),
        originals[5].upper(),
    ]
    rows = [
        *enumerate([*texts, None, "", " \n", "two words"]),
        (3, texts[3]),
        (None, texts[4]),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    member_ids = [
        [i for (i, _), q in zip(rows, fingerprints) if roots[q] == roots[p]]
        for p in fingerprints
    ]
    expected = [
        (i, p, min(set(group) - {None}))
        for (i, _), p, group in zip(rows, fingerprints, member_ids)
    ]
    actual = (
        SimHash().group(corpus.with_clashing_columns(documents(spark, rows))).collect()
    )
    assert sorted(((i, p % 2**64, c) for i, p, c in actual), key=str) == sorted(
        expected, key=str
    )
    assert len({row.component_id for row in actual}) < 30


def test_deduplicate_keeps_one_row_per_group(spark, without_broadcasts):
    text_a, text_b, text_c, text_d = (prose(seed) for seed in range(4))
    rows = [
        (5, text_a),
        (2, text_a.upper()),
        (None, text_a),
        *[(7, text_b)] * 50,
        (7, text_c),
    ]
    rows += [(None, text_d), (None, text_d), (9, None), (8, "")]
    deduplicated_df = SimHash().deduplicate(
        corpus.with_clashing_columns(documents(spark, rows))
    )
    corpus.assert_columns_passed_through(deduplicated_df)
    expected = [(2, text_a.upper()), (7, text_b), (7, text_c), (None, text_d), (8, "")]
    assert count_value_combinations(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        expected, 1
    )


def test_handles_empty_input_and_string_ids(spark):
    assert SimHash().group(documents(spark, [])).collect() == []
    assert SimHash().deduplicate(documents(spark, [])).collect() == []
    string_id_df = documents(spark, [(9, "a"), (10, "A")]).select(
        col("doc_id").cast("string"), "text"
    )
    groups_df = SimHash().group(string_id_df.toDF("url", "body"), "url", "body")
    assert count_value_combinations(groups_df, "component_id") == {("10",): 2}
