"""Tests that the result for a text is independent of its position in a batch."""

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import secret_scan
from panelcast.llm.columns import SLICE_BYTES, text_slices
from panelcast.llm.language_id import LanguageIdentifier
from panelcast.llm.quality import QualityClassifier, QualityModel
from panelcast.llm.random_indexing import RandomIndexing, WordVectors
from panelcast.llm.toxicity import ToxicityClassifier
from tests.llm.corpus import documents, prose

# The tokens are synthetic test data.
TEXTS = pa.array(
    [f"{prose(n, 9 * n, 'жи')} token={'x' * n}" if n % 4 else "" for n in range(24)]
)
LABELS = np.arange(len(TEXTS)) % 2


def language_scores():
    model = LanguageIdentifier(steps=1).train(TEXTS, list(map(str, LABELS)))
    return lambda texts: model.predict_batch(texts).field("score").to_pylist()


def toxicity_scores():
    model = ToxicityClassifier(steps=1).train(TEXTS, LABELS, 0.5)
    return lambda texts: model.score_batch(texts).to_pylist()


def quality_scores():
    vectors = WordVectors(RandomIndexing(), np.eye(32, dtype=np.float32))
    network = QualityClassifier(steps=1).train(vectors.pool(TEXTS), LABELS)
    return (
        lambda texts: QualityModel(vectors, 0.5, network).score_batch(texts).to_pylist()
    )


def secret_ends():
    def sum_end_offsets(texts):
        findings_per_text = secret_scan._scan_batch(texts).to_pylist()
        return [
            sum(finding["end"] for finding in findings)
            for findings in findings_per_text
        ]

    return sum_end_offsets


@pytest.mark.parametrize(
    "prepare", [language_scores, toxicity_scores, quality_scores, secret_ends]
)
def test_slice_results_match_full_batch_results(prepare):
    batch_fn = prepare()
    for row_slice in (slice(7, 19), slice(20, 21)):
        assert batch_fn(TEXTS[row_slice]) == pytest.approx(
            batch_fn(TEXTS)[row_slice], abs=1e-5
        )


def test_multi_slice_batch_preserves_row_order(spark):
    texts = [f"{'é ' * (SLICE_BYTES // 10 + n)}token=12345678" for n in range(9)]
    assert len(text_slices(pa.array(texts))) == 3
    rows = secret_scan.find_secrets(
        documents(spark, enumerate(texts)).coalesce(1)
    ).collect()
    assert [row.secrets[0].end for row in rows] == list(map(len, texts))
