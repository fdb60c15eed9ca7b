"""Tests for the pipeline on a corpus with one case per stage, edge-case rows and empty input."""

from unittest.mock import patch

import pytest

import corpus_pipeline
from panelcast.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.llm.corpus import count_value_combinations, documents, insulting, prose

NOTICE = "This site uses made-up cookies."
QUESTION = prose(-1, 15, "öz")
CLEAN_SEEDS = [seed for seed in range(200) if seed % 5]
DUPLICATE_AND_CONTAMINATED_DOCS = [
    (200, prose(1).upper()),
    (201, f"{prose(201)} {QUESTION}"),
]
SYNDICATED_DOCS = [(202 + site, prose(202), f"site {site}") for site in range(12)]
EDGE_CASE_DOCS = [
    (None, prose(900), None, None),
    *[(901, prose(901))] * 2,
    (902, None),
    (903, ""),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (
            seed,
            f"{(prose if seed in CLEAN_SEEDS else insulting)(seed)}\n{NOTICE}",
            f"site {seed % 12}",
        )
        for seed in range(200)
    ]
    label_rows = [(seed, int(seed not in CLEAN_SEEDS)) for seed in range(200)]
    tables = {
        "documents": documents(
            spark, rows + DUPLICATE_AND_CONTAMINATED_DOCS + SYNDICATED_DOCS
        ),
        "labels": create_small_dataframe(spark, label_rows, "doc_id long, toxic int"),
        "benchmark": create_small_dataframe(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_filters_its_case_and_rerun_resumes(spark, data_dir, tmp_path):
    def run_pipeline():
        return count_value_combinations(
            corpus_pipeline.run(spark, data_dir, str(tmp_path)),
            "doc_id",
            "epoch",
            "text",
        )

    mix_counts = run_pipeline()
    stage_outputs = [
        spark.read.parquet(str(path)).collect() for path in sorted(tmp_path.iterdir())
    ]
    assert [sorted(row.doc_id for row in rows) for rows in stage_outputs[:4]] == [
        [*CLEAN_SEEDS, *extra_ids]
        for extra_ids in (range(200, 214), [200, 201, 202], [201, 202], [202])
    ]
    assert all(
        row.text == prose(row.doc_id) and row.n_chars == len(row.text)
        for row in stage_outputs[3]
    )
    word_count = sum(
        len(text.split()) * count for (_, _, text), count in mix_counts.items()
    )
    assert word_count == pytest.approx(1.5 * 60 * len(stage_outputs[3]), abs=6)

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    with patch.object(corpus_pipeline, "STAGES", uncallable_stages):
        assert run_pipeline() == mix_counts


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("toxicity", [None, 901, 901, 902, 903, 904]),
        ("line_dedup", [None, 901, 901, 902, 903, 904]),
        ("near_dedup", [None, 901, 902, 904]),
        ("decontamination", [None, 901, 901, 902, 903, 904]),
    ],
)
def test_cleaning_stages_preserve_edge_case_rows_and_extra_columns(
    spark, data_dir, name, ids
):
    docs = corpus.with_clashing_columns(
        documents(spark, [*EDGE_CASE_DOCS, (904, prose(904, 100_000))])
    )
    cleaned_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    rows = cleaned_df.collect()
    assert cleaned_df.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert sorted((row.doc_id for row in rows), key=lambda doc_id: doc_id or 0) == ids


def test_mixing_includes_edge_case_rows_with_nonempty_text(spark, data_dir):
    docs = corpus.with_clashing_columns(documents(spark, EDGE_CASE_DOCS))
    mixed_df = corpus_pipeline.mix_sources(spark, docs, data_dir)
    assert {row.doc_id for row in mixed_df.collect()} == {None, 901}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, data_dir, stage):
    assert stage(spark, documents(spark, []), data_dir).collect() == []
