"""Tests for atomic writes, keyed and batch tables, CSV files and input validation."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from panelcast import InputError
from panelcast.session import run_concurrently
from panelcast.sources import files, schemas
from panelcast.sources.tables import Inputs, create_small_dataframe

HEADER = "id,date,store_nbr,family,sales,promo_lines"


def pairs(spark, **values):
    return create_small_dataframe(spark, values.items(), "key string, value int")


def test_write_table_is_atomic_and_never_overwrites(spark, tmp_path):
    path = f"{tmp_path}/table"
    failing_df = spark.range(100).withColumn(
        "x", when(col("id") == 99, raise_error("stop"))
    )
    with pytest.raises(SparkRuntimeException):
        files.write_table(failing_df.withColumn("x", col("x").cast("int")), path)
    assert not (tmp_path / "table").exists()
    assert files.write_table(spark.range(3), path).count() == 3
    with pytest.raises(FileExistsError):
        files.write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_tables_are_written_to_shared_folder(spark):
    materialized_df = files.materialize(spark.range(3))
    assert all(
        files.get_shared_folder(spark).split(":")[-1] in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_context_deletes_intermediate_tables_but_keeps_result(spark):
    def input_files_exist(df) -> bool:
        return all(files.exists(spark, path) for path in df.inputFiles())

    with files.Scratch():
        with files.Scratch() as inner_scratch:
            (intermediate_df,) = run_concurrently(
                spark, [lambda: files.materialize(spark.range(3))]
            )
            result_df = inner_scratch.keep(intermediate_df)
        assert not input_files_exist(intermediate_df) and result_df.count() == 3
    assert not input_files_exist(result_df)


def test_default_output_folder_is_under_output_root(spark, tmp_path):
    spark.conf.set(files.OUTPUT_ROOT, str(tmp_path))
    try:
        assert Path(files.resolve_output_folder(spark, None)).parent == tmp_path
    finally:
        spark.conf.unset(files.OUTPUT_ROOT)


def test_input_errors_identify_missing_tables_and_type_mismatches(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path))
    with pytest.raises(InputError, match="stores: .* does not exist"):
        inputs.read(schemas.STORES)
    wrong_type_df = create_small_dataframe(spark, [], "day string, price double")
    wrong_type_df.write.parquet(inputs.path(schemas.OIL_QUOTES))
    with pytest.raises(InputError, match="quote_day is string, expected date"):
        inputs.read(schemas.OIL_QUOTES)
