"""Query plan tests for shuffles of the text column, which dominate the cost on a large corpus."""

import re

import pytest

from panelcast.llm import jobs
from panelcast.llm.boilerplate import BoilerplateLineFilter
from panelcast.llm.decontamination import Benchmark
from panelcast.llm.language_id import LanguageIdentifier
from panelcast.llm.secret_scan import redact_secrets
from panelcast.llm.simhash import SimHash
from panelcast.llm.toxicity import ToxicityModel

# Each entry is (operator, shuffles of the text column, Python UDF calls on the text column).
EXPECTED_PLAN_COSTS = {
    "language": (
        lambda docs: LanguageIdentifier(steps=1).fit(docs).predict(docs),
        0,
        1,
    ),
    "toxicity": (ToxicityModel(0.5).drop_toxic, 0, 1),
    "secrets": (redact_secrets, 0, 1),
    "benchmark": (
        lambda docs: Benchmark(docs.where("doc_id = 1"), "doc_id").mark(docs),
        0,
        1,
    ),
    "lines": (BoilerplateLineFilter().remove, 1, 0),
    "near duplicates": (SimHash().deduplicate, 1, 0),
    "mixing": (lambda docs: jobs.build_training_mixer().plan(docs).render(), 2, 0),
}


@pytest.mark.parametrize("name", EXPECTED_PLAN_COSTS)
def test_plan_has_expected_text_shuffles_and_udf_calls(
    spark, sample_dir, without_broadcasts, name
):
    operator, expected_shuffles, expected_udf_calls = EXPECTED_PLAN_COSTS[name]
    result_df = operator(jobs.read_table(spark, sample_dir, "documents"))
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    # During deduplication, every column appears in the plan as ``first``.
    assert (
        len(re.findall(r"\) Exchange\nInput.*\b(?:text|first)#", plan))
        == expected_shuffles
    )
    assert plan.count("map_batch(") == expected_udf_calls
