"""Tests for the toxicity classifier: gradients, accuracy on unseen texts and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm.sampling import sample_labelled
from panelcast.llm.saving import load_model, save_model
from panelcast.llm.toxicity import AttentionNetwork, ToxicityClassifier, WordInputs
from panelcast.llm.word_evidence import (
    CHANNELS,
    FAMILIARITY,
    Evidence,
    SubwordHashes,
    tokenize_texts,
)
from panelcast.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.llm.corpus import INSULTS, documents, insulting, prose
from tests.llm.gradients import assert_gradients_match

LABEL_SCHEMA = "doc_id long, toxic int"


def make_text_rows(seeds):
    return [(seed, insulting(seed) if seed % 5 == 0 else prose(seed)) for seed in seeds]


def labels(spark, seeds):
    return create_small_dataframe(
        spark, [(seed, int(seed % 5 == 0)) for seed in seeds], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [*make_text_rows(range(300)), (300, None), (301, ""), (None, "no id")]
    )
    noisy_labels_df = create_small_dataframe(
        spark, [(None, 1), (1, None), (2, 7), (5, 1), (9999, 0)], LABEL_SCHEMA
    )
    return ToxicityClassifier(steps=80).fit(
        docs, labels(spark, range(302)).union(noisy_labels_df)
    )


def test_attention_and_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    network = AttentionNetwork(ToxicityClassifier(window_words=6), rng)
    for table in network.embeddings.values():
        table[...] = rng.normal(size=table.shape)
    tokens = tokenize_texts(pa.array([prose(1, 11), prose(2, 2), prose(3, 17)]))
    evidence = rng.random((len(tokens.vocabulary), CHANNELS), np.float32)
    batch = (
        WordInputs.of(SubwordHashes(tokens.vocabulary), [evidence]),
        tokens.codes,
        tokens.counts,
    )
    assert_gradients_match(
        network.layers | network.embeddings,
        lambda: network.loss_and_gradients(*batch, np.array([1, 0, 1])),
    )


def test_reloaded_model_classifies_unseen_texts(spark, model, tmp_path):
    save_model(spark, model, f"{tmp_path}/model")
    loaded = load_model(spark, f"{tmp_path}/model")
    rows = loaded.score(documents(spark, make_text_rows(range(1000, 1200)))).collect()
    assert [row.predicted for row in rows] == [int(row.doc_id % 5 == 0) for row in rows]


@pytest.mark.parametrize("place", [0, 15, 16, 31, 49_984, 100_000])
def test_detects_insult_at_any_position_in_long_text(model, place):
    words = prose(7, 100_000).split()
    words_with_insult = [
        *words[:place],
        f"«{INSULTS[0].upper()}»,{INSULTS[1]}!",
        *words[place:],
    ]
    clean_score, toxic_score = model.score_batch(
        pa.array([" ".join(words), " ".join(words_with_insult)])
    ).to_pylist()
    assert clean_score < 0.3 <= toxic_score


def test_toxic_near_duplicates_add_no_evidence_to_harmless_words():
    near_duplicates = [
        f"{prose(0)} heliotrope {prose(1)} {INSULTS[0]} {seed}" for seed in range(50)
    ]
    rows = make_text_rows(range(200))
    tokens = tokenize_texts(pa.array(near_duplicates + [text for _, text in rows]))
    targets = np.array([1] * 50 + [seed % 5 == 0 for seed, _ in rows])
    evidence = Evidence.count(tokens, SubwordHashes(tokens.vocabulary), targets)
    harmless, insult = evidence.of(SubwordHashes(pa.array(["heliotrope", INSULTS[0]])))[
        :, :FAMILIARITY
    ]
    assert harmless.max() == 0 and insult.min() > 1


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (None, insulting(5)),
        (None, insulting(5)),
        (4, "«"),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    scored_df = model.score(docs)
    corpus.assert_columns_passed_through(scored_df, replaced=["score", "predicted"])
    assert [row.predicted for row in scored_df.collect()] == [0, 0, 0, 1, 1, 0]
    assert [row.score for row in scored_df.collect()][:3] == [0, 0, 0]
    assert model.drop_toxic(docs).collect() == docs.dropna(subset="doc_id").collect()
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("seeds", "score"), [([], 0), ([1, 2], 0), ([0, 5], 1)])
def test_falls_back_to_positive_rate_when_a_class_is_missing(spark, seeds, score):
    docs = documents(spark, make_text_rows(range(6)))
    fitted = ToxicityClassifier().fit(docs, labels(spark, seeds))
    assert {row.score for row in fitted.score(docs).collect()} == {score}


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(spark):
    docs = documents(spark, make_text_rows(range(400)))
    labels_df = labels(spark, range(400))
    first, second = (
        sample_labelled(
            df,
            labels_df.repartition(num_partitions),
            "toxic",
            "doc_id",
            "text",
            40,
            seed=0,
        )
        for df, num_partitions in ((docs, 1), (docs.union(docs).repartition(7), 3))
    )
    assert corpus.count_value_combinations(first.rows, "label") == {(0,): 20, (1,): 20}
    assert corpus.count_value_combinations(
        first.rows, "label", "text"
    ) == corpus.count_value_combinations(second.rows, "label", "text")
    assert first.share == 0.2


def test_explain_returns_most_toxic_window(spark, model):
    insults = " ".join(corpus.INSULTS)
    text = f"{prose(1, 3000)} {insults.upper()}! {prose(2, 3000)}"
    docs = documents(
        spark, [(1, None), (2, text), (3, "?!"), (4, "Kari, tomu.")]
    ).coalesce(1)
    null, toxic, punctuation_only, short = (
        row.worst_window for row in model.explain(docs).collect()
    )
    assert set(corpus.INSULTS) & set(toxic.split()) and len(toxic.split()) <= 32
    assert (null, punctuation_only, short) == (None, None, "kari tomu")
