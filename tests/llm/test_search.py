"""Tests for exact nearest-neighbour search against a brute-force reference."""

import math
import random
from operator import mul

import pytest

from panelcast.llm.search import ExactSearch
from panelcast.sources.tables import create_small_dataframe
from tests.llm import corpus

SMALL_BLOCK_SEARCH = ExactSearch(k=5, block_rows=4, shard_rows=12, fan_in=3)


def vectors(spark, rows, element_type="long"):
    return create_small_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


def reference_search(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), i)
            for i, vector in candidates
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def collect_neighbours(search, queries, candidates):
    return sorted(map(tuple, search.nearest(queries, candidates).collect()))


@pytest.mark.parametrize("search", [ExactSearch(k=5), SMALL_BLOCK_SEARCH])
def test_handles_ties_skew_and_duplicate_rows(spark, search):
    rng = random.Random(0)
    rows = [
        (i, [2, 1, 2] if i % 3 else [rng.randint(-2, 2) for _ in range(3)])
        for i in range(150)
    ]
    queries = rows[::10]
    candidates = rows + [rows[1]] * 2 + [rows[30]] * 40
    candidates_df = corpus.with_clashing_columns(vectors(spark, candidates))
    assert collect_neighbours(
        search, vectors(spark, queries * 2), candidates_df
    ) == reference_search(queries, candidates, 5)


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [-0.5]), (3, []), (4, [0.25, 1.0, 9.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0, 9.0]),
    ]
    df = vectors(spark, valid_rows + invalid_rows, "double")
    assert collect_neighbours(ExactSearch(), df, df) == reference_search(
        valid_rows, valid_rows, 20
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 0]), (2, [2**30, 1]), (3, [-(2**40), 0])]
    assert collect_neighbours(
        ExactSearch(), vectors(spark, rows[:1]), vectors(spark, rows)
    ) == [
        (0, 1, 2, 2**60 + 1),
        (0, 2, 1, 2**60),
        (0, 3, 3, 1 - 2**63),
    ]


@pytest.mark.parametrize(("queries", "candidates"), [(0, 0), (1, 0), (0, 1), (1, 1)])
def test_returns_no_neighbours_for_empty_input_or_self_match(
    spark, queries, candidates
):
    input_dfs = (
        vectors(spark, [(1, [1, 2])] * count) for count in (queries, candidates)
    )
    assert collect_neighbours(ExactSearch(), *input_dfs) == []
