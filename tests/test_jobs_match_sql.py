"""Tests that every job with an exact result matches its reference SQL query."""

from __future__ import annotations

from datetime import date
from importlib import import_module
from importlib.util import find_spec
from itertools import product

import pytest

from panelcast.cli import get_sales_jobs
from panelcast.streaming import final_tables_sql
from tests import chain
from tests.comparison import assert_same_rows, run_sql

JOBS = get_sales_jobs()


def get_reference_sql(job_name: str) -> str | None:
    sql_module_name = f"{JOBS[job_name].__module__}_sql"
    module = (
        import_module(sql_module_name)
        if find_spec(sql_module_name)
        else final_tables_sql
    )
    return getattr(module, job_name.upper(), None)


REFERENCE_SQL = {
    name: statement for name in JOBS if (statement := get_reference_sql(name))
}


def assert_job_matches_sql(spark, job_name: str, data_dir: str) -> None:
    result_df = JOBS[job_name](spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert_same_rows(result_df, run_sql(REFERENCE_SQL[job_name], data_dir))


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_sql_on_messy_data(spark, messy_dir, name):
    assert_job_matches_sql(spark, name, messy_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name",
    ["one_hot_vocabulary", "enrich_history", "category_value_counts", "folds_by_row"],
)
def test_job_sorts_strings_by_code_point_and_handles_extreme_dates(
    spark, tmp_path, name
):
    families = ["", "\U0001f600", "\uffff", "two\nlines", "null", "'quoted'"]
    keys = product([date.min, date(2017, 8, 15), date.max], families)
    history = [
        (row_id, day, 1, family, 1.0, 0) for row_id, (day, family) in enumerate(keys)
    ]
    assert_job_matches_sql(
        spark,
        name,
        chain.write_tables(tmp_path, sales_history=history, stores=chain.STORES),
    )
