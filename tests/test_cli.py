"""Test the command-line interface."""

from datetime import date

import pytest

from lakesteward.cli import build_parser, main
from lakesteward.registry import JOBS
from tests.support import sample_dir


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    ("command", "option", "value"),
    [
        ("table_access_counts . --as-of 2025-03-02", "as_of", date(2025, 3, 2)),
        ("table_access_counts . --exact-schema", "exact_schema", True),
        ("table_access_counts .", "days", 7),
        ("list_tables . --names a b", "names", ["a", "b"]),
        ('membership_flags . --flags {"in_x":"x"}', "flags", {"in_x": "x"}),
    ],
)
def test_options_are_parsed_as_job_parameter_types(command, option, value):
    assert getattr(build_parser().parse_args(command.split()), option) == value


def test_result_is_printed(spark, capsys):
    main(["segment_order_count", sample_dir(), "--segment", "BUILDING"])
    assert "BUILDING" in capsys.readouterr().out


def test_result_and_workspace_persist_after_command(spark, tmp_path):
    output_path = str(tmp_path / "result")
    workspace_args = ["--workspace", "reports", "--location", str(tmp_path / "reports")]
    main(
        [
            "machine_health_summary",
            sample_dir(),
            "--output",
            output_path,
            *workspace_args,
        ]
    )
    stored_df = spark.table("reports.machine_health_summary")
    assert spark.read.parquet(output_path).count() == stored_df.count() > 0
