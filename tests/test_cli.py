"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from panelcast import cli


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_sales_jobs())


def test_passes_settings_to_job_and_saves_result(spark, messy_dir, tmp_path):
    options = ["--lags", "7", "--windows", "3", "5", "--save", f"{tmp_path}/result"]
    assert cli.main(["time_features", messy_dir, *options]) == 0
    columns = spark.read.parquet(f"{tmp_path}/result").columns
    assert columns[-3:] == [
        "lagged_sales_7",
        "rolling_mean_3_days",
        "rolling_mean_5_days",
    ]


def test_missing_input_prints_error_and_returns_nonzero(spark, tmp_path, capsys):
    assert cli.main(["series_means", str(tmp_path)]) == 1
    assert "panelcast: sales_history:" in capsys.readouterr().err


def test_invalid_settings_exit_with_usage_error(messy_dir):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["time_features", messy_dir, "--lags", "0"])
