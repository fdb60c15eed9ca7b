"""Tests for language identification: gradients, accuracy on unseen texts and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm.language_id import LanguageIdentifier, LanguageModel
from panelcast.llm.network import PADDING, BiGRU
from tests.llm import corpus
from tests.llm.corpus import SYLLABLES, documents, prose
from tests.llm.gradients import assert_gradients_match

FAST_IDENTIFIER = LanguageIdentifier(steps=40, batch_size=48)


def make_labelled_rows(seeds):
    return [
        (seed, prose(seed, 30, lang), "site", lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, None, "ka"),
        (7, "12 34", None, "digits"),
        (8, "kari", None, None),
    ]
    return FAST_IDENTIFIER.fit(
        documents(spark, make_labelled_rows(range(20)) + invalid_rows)
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = LanguageModel(["a", "b", "c"], FAST_IDENTIFIER, rng)
    codes = rng.integers(0, 20, (9, 5))
    targets = rng.integers(0, 3, 5)
    codes[6:, 1] = PADDING
    assert_gradients_match(
        network.weights, lambda: network.loss_and_gradients(codes, targets)
    )


def test_bigru_uses_both_directions_and_ignores_padding():
    rng = np.random.default_rng(2)
    gru = BiGRU(rng, 4, 3)
    vectors = rng.normal(size=(9, 4)).astype(np.float32)
    baseline, padded, changed_start, changed_end = (
        gru.forward(vectors, np.array(codes)[:, None])[0][1, 0]
        for codes in ([1, 2, 3], [1, 2, 3, PADDING, PADDING], [5, 2, 3], [1, 2, 5])
    )
    np.testing.assert_allclose(padded, baseline)
    assert (changed_start != baseline).tolist() == [True] * 3 + [False] * 3
    assert (changed_end != baseline).tolist() == [False] * 3 + [True] * 3


def test_predicts_language_of_unseen_texts(spark, model):
    rows = model.predict(
        documents(spark, make_labelled_rows(range(100, 130)))
    ).collect()
    assert model.languages == sorted(SYLLABLES)
    assert all(row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in rows)


def test_learns_rare_language_and_ignores_label_noise():
    counts = {("ka", "ka"): 300, ("ka", "KA"): 6, ("öz", "öz"): 6}
    rows = [pair for pair, count in counts.items() for _ in range(count)]
    texts = pa.array([prose(seed, 30, lang) for seed, (lang, _) in enumerate(rows)])
    fitted = FAST_IDENTIFIER.train(texts, [label for _, label in rows])
    for lang in ("ka", "öz"):
        unseen = pa.array([prose(seed, 30, lang) for seed in range(1000, 1200)])
        assert set(fitted.predict_batch(unseen).field("lang_pred").to_pylist()) == {
            lang
        }


def test_pooling_covers_every_byte_of_long_text(model):
    prefix = prose(1, 20_000, "ka")
    suffix = prose(2, 30_000, "жи")
    (pooled,) = model.pool(pa.array([f"{prefix} {suffix}"]))
    suffix_fraction = len(suffix.encode()) / len((prefix + suffix).encode())
    assert pooled[model.languages.index("жи")] == pytest.approx(
        suffix_fraction, abs=0.03
    )
    assert pooled.sum() == pytest.approx(1)


def test_locates_language_spans_in_mixed_text(spark, model):
    parts = [
        prose(seed, 200, lang) + " " for seed, lang in enumerate(["жи", "ka", "öz"])
    ]
    rows = [(1, None), (2, "".join(parts)), (3, "12 !?"), (4, parts[2]), (5, "жира")]
    span_rows = model.locate(documents(spark, rows).coalesce(1)).collect()
    null, mixed, digits, monolingual, short = (
        [*map(tuple, row.lang_spans)] for row in span_rows
    )
    languages, starts, ends = zip(*mixed, strict=True)
    assert languages == ("жи", "ka", "öz") and (*starts, len("".join(parts))) == (
        0,
        *ends,
    )
    assert ends == pytest.approx(
        np.cumsum([len(part) for part in parts]), abs=FAST_IDENTIFIER.segment_bytes
    )
    assert (null, digits, monolingual, short) == (
        [],
        [],
        [("öz", 0, len(parts[2]))],
        [("жи", 0, 4)],
    )
    assert model.locate_batch(pa.array(["", "1"])).to_pylist() == [[], []]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (2, ""), (3, "12 ² !? €"), (None, "жира"), (None, "жира")]
    predictions_df = model.predict(corpus.with_clashing_columns(documents(spark, rows)))
    corpus.assert_columns_passed_through(predictions_df, replaced=["score"])
    assert [row.lang_pred for row in predictions_df.collect()] == ["und"] * 3 + [
        "жи"
    ] * 2
    assert [row.score for row in predictions_df.collect()][:3] == [0, 0, 0]


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    rows = make_labelled_rows(range(30))
    identifier = LanguageIdentifier(max_documents=30, steps=2)
    first, second = (
        identifier.fit(documents(spark, input_rows).repartition(num_partitions))
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 5))
    )
    np.testing.assert_array_equal(first.weights["bytes"], second.weights["bytes"])


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", 0)), ([(1, "kari")], ("ka", 1))]
)
def test_fit_handles_zero_or_one_language(spark, known, expected):
    fitted = FAST_IDENTIFIER.fit(documents(spark, known))
    row = fitted.predict(documents(spark, [(1, "some words")])).first()
    assert (row.lang_pred, row.score) == expected
    assert fitted.predict(documents(spark, [])).collect() == []
