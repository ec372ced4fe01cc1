"""Tests for the command-line interface."""

import pytest

from gatehold import cli
from gatehold.catalog import JOBS
from tests.building import flight
from tests.comparing import assert_same_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_output_option_writes_full_result(spark, landing, tmp_path):
    tables = landing.add(
        departures=[flight(4), flight(5)], departures_to_test=[flight(6)]
    )
    output = str(tmp_path / "slice")
    cli.main(
        ["relative_day_slice", tables, "--as-of", "2025-01-05", "--output", output]
    )
    actual = spark.read.parquet(output).select("relative_day")
    assert_same_rows(actual, [("yesterday",), ("tomorrow",)])
