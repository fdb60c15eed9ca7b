"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.decontamination import Benchmark, PassageMatcher
from panelcast.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.llm.corpus import documents, prose

# Synthetic benchmark items.
QUESTION = "Which river flows through the old town of Ëlm before it reaches the sea?"
BENCHMARK_ITEMS = [
    (10, QUESTION, "The Ëlm Brook"),
    (9, prose(1, 30), None),
    (None, "no id", "?!"),
]


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_find_hits(text, passages, window):
    """Return (item id, word index) for each word covered by a matching n-gram from that item."""
    words, hits = reference_tokenize(text), set()
    for item_id, passage in passages:
        item_words = reference_tokenize(passage)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hits |= {(item_id, index) for index in range(start, start + size)}
    return hits


def benchmark(spark, **options):
    items = create_small_dataframe(
        spark,
        BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1],
        "item_id long, question string, answer string",
    )
    return Benchmark(items, fields=("question", "answer"), **options)


TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "A, ", "b-", "ab\n", "é ", "É_"]), max_size=25
).map("".join)


@given(
    TEXT_STRATEGY,
    st.lists(st.tuples(st.sampled_from("xy"), TEXT_STRATEGY), max_size=4),
    st.integers(1, 6),
)
def test_matcher_agrees_with_brute_force_reference(text, passages, window):
    (scan,) = PassageMatcher(passages, window).scan_batch(pa.array([text])).to_pylist()
    matches = scan["matches"]
    words = reference_tokenize(text)
    covered = [
        (m["item_id"], n)
        for m in matches
        for n in range(m["first_word"], m["end_word"])
    ]
    assert sorted(covered) == sorted(reference_find_hits(text, passages, window))
    assert scan["n_words"] == len(words)
    for m in matches:
        assert (
            reference_tokenize(text[m["start"] : m["end"]])
            == words[m["first_word"] : m["end_word"]]
        )


@pytest.mark.parametrize("options", [{}, {"max_automaton_bytes": 100}])
def test_flags_contamination_with_single_and_multiple_automata(spark, options):
    quoted = "RIVER flows\nthrough -- the old town of Ëlm, before it"
    rows = [
        (1, f"😀 ß: {quoted} ends."),
        (2, "river flows through the old town of Ëlm before"),
        (3, f"{prose(2, 200_000)} {prose(1, 30)}; the Ëlm brook"),
        (4, None),
        (5, ""),
        *[(None, "It has no ID.")] * 2,
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    detector = benchmark(spark, **options)
    marked = detector.mark(docs)
    corpus.assert_columns_passed_through(marked, replaced=["matches"])
    actual = sorted(marked.collect(), key=lambda row: row.doc_id or 6)
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in actual
    ] == [
        (13, 10, ["10"], True),
        (9, 0, [], False),
        (200_033, 33, ["10", "9"], True),
        *[(0, 0, [], False)] * 2,
        *[(4, 2, [], True)] * 2,
    ]
    (match,) = actual[0].matches
    assert actual[0].text[match.start : match.end] == quoted
    decontaminated = detector.remove_from(docs)
    assert decontaminated.columns == docs.columns
    assert sorted(row.doc_id for row in decontaminated.collect()) == [2, 4, 5]


def test_overlapping_items_count_each_word_once(spark):
    items = create_small_dataframe(
        spark, enumerate(["a b c d", "b c", "d e"]), "item_id long, text string"
    )
    assert (
        Benchmark(items).mark(documents(spark, [(1, "a b c d e f")])).first().n_hit == 5
    )


def test_handles_empty_inputs(spark):
    assert benchmark(spark).mark(documents(spark, [])).collect() == []
    empty_benchmark = Benchmark(
        create_small_dataframe(spark, [], "item_id long, text string")
    )
    assert (
        not empty_benchmark.mark(documents(spark, [(1, QUESTION)])).first().contaminated
    )
