"""End-to-end tests for the corpus jobs on the smallest prepared dataset."""

import hashlib
import html
import re

import pandas as pd
import pytest

from panelcast import cli
from panelcast.llm import jobs, jobs_sql
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import documents
from tests.llm.test_decontamination import reference_find_hits
from tests.llm.test_secret_scan import make_random_bytes, reference_scan, token
from tests.llm.test_simhash import reference_simhash


@pytest.fixture
def result_of(spark, sample_dir):
    """Return a function that runs a job and joins its result with the named tables in pandas."""

    def run_job(job, *table_names):
        result = job(spark, sample_dir).toArrow().to_pandas()
        for name in table_names:
            result = result.merge(pd.read_parquet(f"{sample_dir}/{name}.parquet"))
        return result

    return run_job


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.search_embeddings, jobs_sql.TOP_INNER_PRODUCTS_SQL),
        (jobs.remove_boilerplate_lines, jobs_sql.REMOVE_BOILERPLATE_SQL),
    ],
    ids=["search", "boilerplate"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, statement):
    assert_same_rows(job(spark, sample_dir), run_sql(statement, sample_dir))


def test_cli_discovers_jobs_and_accepts_job_options(spark, sample_dir, tmp_path):
    discovered_jobs = cli.discover_jobs([jobs])
    arguments = [
        "search_embeddings",
        sample_dir,
        "--k",
        "2",
        "--save",
        f"{tmp_path}/best",
    ]
    assert len(discovered_jobs) == 10 and cli.main(arguments, discovered_jobs) == 0
    assert set(pd.read_parquet(f"{tmp_path}/best")["rank"]) == {1, 2}


def test_language_id_accuracy_on_held_out_data(result_of):
    result = result_of(jobs.identify_languages, "documents").query("held_out")
    assert (result.lang == result.lang_pred).mean() >= 0.95


@pytest.mark.parametrize(
    ("job", "label"), [(jobs.score_toxicity, "toxic"), (jobs.score_quality, "quality")]
)
def test_classifier_accuracy_on_held_out_data(result_of, job, label):
    result = result_of(job, "labels").query("held_out")
    assert (result[label] == result.predicted).mean() >= 0.9
    assert (
        result.score[result[label] == 1].mean()
        > result.score[result[label] == 0].mean() + 0.3
    )


def test_fingerprints_are_hex_encoded(result_of):
    result = result_of(jobs.group_near_duplicates, "documents")
    assert list(result.fingerprint) == [
        f"{reference_simhash(text):016x}" for text in result.text
    ]


def test_extracted_text_matches_article_content(result_of):
    for row in result_of(jobs.extract_main_text, "pages").itertuples():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )


def test_benchmark_hits_and_digests_match_reference(result_of, sample_dir):
    items = (
        pd.read_parquet(f"{sample_dir}/benchmark.parquet").astype(str).values.tolist()
    )
    result = result_of(jobs.find_benchmark_passages, "documents")
    for row in result.itertuples():
        hits = reference_find_hits(row.text, items, window=10)
        assert row.n_hit == len({word_index for _, word_index in hits})
        assert row.items_sha256 == sha256(sorted({item_id for item_id, _ in hits}))
    assert result.contaminated.any()


def test_training_mix_upsamples_to_150_percent_of_word_count(result_of):
    result = result_of(jobs.mix_sources, "documents")
    sources = result.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources.target.sum() == pytest.approx(1.5 * result["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= 0.5


def test_secret_scan_hashes_pattern_matches_and_reports_all_spans(spark, tmp_path):
    # Fake secrets for testing.
    text = f"é {token({'alg': 'HS256'}, make_random_bytes(32))} Secret={'0f' * 16}"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans = [":".join(map(str, finding)) for finding in reference_scan(text)]
    assert sorted(map(tuple, jobs.scan_secrets(spark, str(tmp_path)).collect())) == [
        (
            1,
            1,
            0,
            1,
            sha256(spans),
            ",".join([f"signed_token:2:{text.rindex(' ')}", *spans]),
        ),
        (2, 0, 0, 0, sha256([]), ""),
    ]
