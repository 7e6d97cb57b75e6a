"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from beaconlake import cli
from tests.comparison import assert_same_rows
from tests.inputs import make_traffic_row


def test_passes_options_to_plan_and_writes_output(spark, tables, tmp_path):
    tables.add(
        "ad_traffic",
        *(make_traffic_row("a", f"2019-06-0{day}", 1, 1) for day in (1, 2, 3)),
    )
    output_path = str(tmp_path / "pages")
    cli.main(
        ["ad_traffic_pages", tables.path, "--page-size", "2", "--output", output_path]
    )
    assert_same_rows(
        spark.read.parquet(output_path).select("page_no", "day_count"), [(1, 2), (2, 1)]
    )


def test_prints_result_of_parameterized_query(spark, tables, capsys):
    options = [
        "--statement",
        "SELECT :n + count(*) FROM clicks",
        "--parameters",
        '{"n": 4711}',
    ]
    cli.main(["adhoc_lake_sql", tables.path, *options])
    assert "4711" in capsys.readouterr().out


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_all_plans())


def test_every_plan_is_documented():
    lines = (
        (Path(__file__).parent.parent / "docs" / "plans.md").read_text().splitlines()
    )
    assert [line[4:] for line in lines if line.startswith("### ")] == list(
        cli.get_all_plans()
    )
