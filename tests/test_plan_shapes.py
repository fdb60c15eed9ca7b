"""Tests for query plan properties that determine whether a job scales to a large history."""

from __future__ import annotations

import re
from datetime import date
from unittest.mock import patch

import pytest

from panelcast import DEFAULTS
from panelcast.operators.enrichment import (
    build_enrichment_pipeline,
    load_or_fit_vocabulary,
)
from panelcast.plans import enrichment, features, patterns, validation
from panelcast.plans.exploration import exploration_report
from panelcast.sources.tables import Inputs
from tests import chain

DAYS = chain.days(DEFAULTS.first_day, DEFAULTS.last_history_day)


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_keys(df) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle, ordered from the scan upwards."""
    shuffles = re.findall(
        r"Arguments: hashpartitioning\((.*?), \d+\)", explain_plan(df)
    )
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def count_shuffled_records(df) -> int:
    """Run the query and return the total shuffle records written, from executed plan metrics."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    record_count = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            record_count += node.metrics().apply("shuffleRecordsWritten").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return record_count


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory) -> str:
    """Write four series (two complete, one discontinued, one with a multi-year gap) and two updates."""
    days_by_family = {
        "A": DAYS,
        "B": DAYS,
        "ENDED": DAYS[:-200],
        "PAUSED": DAYS[:30] + DAYS[-1:],
    }
    records = [
        (day, 1, family, 1.0, 0)
        for family, days in days_by_family.items()
        for day in days
    ]
    sent_at = chain.generate_messy_tables()["sales_updates"][0][-1]
    return chain.write_tables(
        tmp_path_factory.mktemp("long"),
        sales_history=[(row_id, *record) for row_id, record in enumerate(records)],
        sales_updates=[
            (n, date(2013, 1, n), 1, "PAUSED", 5.0, 0, sent_at) for n in (1, 2)
        ],
        stores=chain.STORES,
    )


@pytest.mark.parametrize(
    "job",
    [
        features.time_features,
        features.leak_free_time_features,
        features.calendar_day_time_features,
        features.rolling_median_stddev,
        features.per_series_apply,
        patterns.sales_spikes,
        patterns.series_autocorrelation,
        validation.best_baseline_per_series,
    ],
)
def test_records_are_deduplicated_per_day_before_shuffle_by_series(
    spark, messy_dir, job
):
    result_df = job(spark, messy_dir)
    assert get_shuffle_keys(result_df) == [
        ["store_nbr", "family", "date"],
        ["store_nbr", "family"],
    ]
    assert "SinglePartition" not in explain_plan(result_df)
    assert bool(re.search("Python|Pandas", explain_plan(result_df))) == (
        job is features.per_series_apply
    )


def test_sales_rows_are_not_shuffled_for_small_lookups(spark, messy_dir):
    assert get_shuffle_keys(enrichment.store_enrich(spark, messy_dir)) == []
    assert get_shuffle_keys(enrichment.oil_change_enrich(spark, messy_dir)) == []


def test_encoding_with_small_vocabulary_skips_salting(spark, messy_dir, tmp_path):
    inputs = Inputs(spark, messy_dir)
    pipeline = build_enrichment_pipeline(
        inputs, DEFAULTS, load_or_fit_vocabulary(inputs, str(tmp_path))
    )
    assert "_salt#" not in explain_plan(pipeline.transform(inputs.history))


def test_large_store_lookup_is_salted_and_not_broadcast(
    spark, messy_dir, without_broadcasts
):
    result_df = enrichment.store_enrich(spark, messy_dir)
    assert get_shuffle_keys(result_df) == [["store_nbr", "_salt"]] * 2
    assert "Broadcast" not in explain_plan(result_df)


def test_exploration_report_scans_history_three_times(spark, long_dir):
    history_df = Inputs(spark, long_dir).history
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with patch.object(
        Inputs, "history", history_df.mapInArrow(count_rows, history_df.schema)
    ):
        exploration_report(spark, long_dir).collect()
    assert rows_read.value == 3 * history_df.count()


def test_join_with_updates_shuffles_only_updated_rows(
    spark, long_dir, without_broadcasts
):
    baseline_count = count_shuffled_records(features.time_features(spark, long_dir))
    joined_df = features.attach_time_features(spark, long_dir)
    assert (
        count_shuffled_records(joined_df) < baseline_count + 10
        and joined_df.count() == 2
    )
