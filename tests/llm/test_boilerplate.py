"""Tests for boilerplate line removal based on distinct site counts."""

import pytest
from pyspark.sql.functions import array_join, col, lit, sequence, xxhash64

from panelcast.llm.boilerplate import BoilerplateLineFilter, hash_lines
from tests.llm import corpus
from tests.llm.corpus import count_value_combinations, documents

SHARED_BOILERPLATE_DOCS = [
    (i, f"own {i}\nAccept cookies", f"site {i}") for i in range(3)
]


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        *((i, "Our motto\nShared by two", "a") for i in range(10, 40)),
        (3, "Shared by two\n\n  Accept cookies\r\nend\n", "b"),
        (4, "Shared by two\nAccept cookies\nAccept cookies", None),
    ]
    cleaned = BoilerplateLineFilter(3).remove(
        documents(spark, SHARED_BOILERPLATE_DOCS + rows)
    )
    assert count_value_combinations(cleaned, "text", "n_removed") == {
        **{(f"own {i}", 1): 1 for i in range(3)},
        ("Our motto\nShared by two", 0): 30,
        ("Shared by two\n\nend\n", 1): 1,
        ("Shared by two", 2): 1,
    }


def test_lines_near_the_threshold_are_counted_exactly(spark):
    """Line n appears on n sites. Low-precision sketches alone misclassify many lines near 300."""
    lines = array_join(sequence(col("id"), lit(700)).cast("array<string>"), "\n")
    docs = spark.range(1, 701).select("id", lines.alias("text"))
    boilerplate = BoilerplateLineFilter(300, sketch_bits=7).widespread(
        hash_lines(docs, "id", "id", "text")
    )
    line_hashes = docs.select("id", xxhash64(col("id").cast("string")).alias("line"))
    rows = sorted(
        boilerplate.join(line_hashes, "line").collect(), key=lambda row: row.id
    )
    assert [row.id for row in rows] == list(range(300, 701))
    assert all(row.sites == row.id for row in rows if row.is_exact)
    assert rows[0].is_exact and not rows[-1].is_exact


def test_keep_one_copy_preserves_one_cross_site_duplicate(spark):
    duplicates = [
        (i, "A news report\nin two lines", f"site {i}") for i in (None, 12, 11, 13)
    ]
    cleaned = BoilerplateLineFilter(3, keep_one_copy=True).remove(
        documents(spark, SHARED_BOILERPLATE_DOCS + duplicates)
    )
    assert dict(cleaned.select("doc_id", "text").collect()) == {
        **{i: f"own {i}" for i in range(3)},
        **{None: "", 11: "A news report\nin two lines", 12: "", 13: ""},
    }


def test_handles_edge_case_rows(spark, without_broadcasts):
    unique_lines = [f"line {number}" for number in range(60_000)]
    rows = [
        (7, None),
        (8, ""),
        (9, "Accept cookies"),
        (10, "\nAccept cookies\n".join(unique_lines)),
    ]
    rows += [
        (None, "a\nAccept cookies"),
        (None, "Accept cookies\nb"),
        *SHARED_BOILERPLATE_DOCS * 2,
    ]
    cleaned = BoilerplateLineFilter(3).remove(
        corpus.with_clashing_columns(documents(spark, rows))
    )
    corpus.assert_columns_passed_through(cleaned, replaced=["n_removed"])
    assert count_value_combinations(cleaned, "doc_id", "text", "n_removed") == {
        **dict.fromkeys(
            [(7, None, 0), (8, "", 0), (9, "", 1), (None, "a", 1), (None, "b", 1)], 1
        ),
        (10, "\n".join(unique_lines), 59_999): 1,
        **{(i, f"own {i}", 1): 2 for i in range(3)},
    }


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert BoilerplateLineFilter().remove(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_sites"):
        BoilerplateLineFilter(1)
