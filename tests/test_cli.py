"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.awkward_tables import generate_edge_case_tables, write_table
from tillscope import cli
from tillscope.sources.catalog import RETAIL_LINES


def parse_args(*args: str) -> dict:
    return vars(cli.build_parser().parse_args(args))


def test_options_match_job_parameters():
    options = parse_args(
        *"retail_cohort_job --input-dir in --output-dir out --last-day 2024-06-28 --k 3".split(),
        *("--countries", "Eldmark", "Côte Vermeil"),
    )
    assert (options["first_day"], options["last_day"]) == (None, date(2024, 6, 28))
    assert (options["products"], options["countries"]) == (
        (),
        ["Eldmark", "Côte Vermeil"],
    )
    assert options["k"] == 3


@pytest.mark.parametrize(
    "arguments",
    [
        "profitability_job --input-dir in",
        "cohort_retention --input-dir in --period decade",
    ],
)
def test_rejects_missing_or_invalid_options(arguments):
    with pytest.raises(SystemExit):
        parse_args(*arguments.split())


def test_options_are_passed_to_job(spark, sample_dir, outputs):
    dir_args = ["--input-dir", sample_dir, "--output-dir", outputs.folder]
    assert (
        cli.main(["customer_churn_summary_job", *dir_args, "--threshold-days", "30"])
        == 0
    )
    summary = outputs.read("customer_summary")
    assert summary.filter("churn = 1 AND recency <= 450").count() > 0
    assert summary.filter("churn != int(recency > 30)").count() == 0


def test_stream_processes_available_data_and_terminates(spark, tmp_path, outputs):
    lines = generate_edge_case_tables()["retail_lines"]
    write_table(tmp_path, RETAIL_LINES, lines, "first")
    dir_args = ["--input-dir", str(tmp_path), "--output-dir", outputs.folder]
    assert cli.main(["stream_retail_intake", *dir_args]) == 0
    assert outputs.read("clean_lines").count() + outputs.read(
        "quarantine"
    ).count() == len(lines)
