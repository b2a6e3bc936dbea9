"""End-to-end tests for the command-line interface."""

import csv

import pytest

from tests.extracts import Extract, at
from tierline.cli import build_parser, main


def test_pipeline_runs_from_extract_to_audit_report(spark, tmp_path, capsys):
    def run_cli(command):
        return main(command.split(), spark)

    extract = Extract()
    sponsor = extract.sponsor()
    orders = [extract.customer_order(sponsor, at(day)) for day in (1, 2, 3)]
    extract_dir = extract.write(tmp_path / "extract")
    landed_dir = tmp_path / "landed"
    state_args = f"--landed {landed_dir} --state {tmp_path}/state"
    campaign_args = (
        "--code SPRING --name Spring --start 2026-03-01 --end 2026-05-31 --exclude 4 22"
    )

    assert run_cli(f"ingest --extract {extract_dir} --to {landed_dir}") == 0
    assert (
        run_cli(
            f"register-campaign --extract {extract_dir} --to {landed_dir} --at 2026-02-01 {campaign_args}"
        )
        == 0
    )
    assert (
        run_cli(
            f"load {state_args} --campaign SPRING --at 2026-03-04T12:00 --rewind --sponsors {sponsor}"
        )
        == 0
    )
    assert (
        run_cli(
            f"audit-report {state_args} --at 2026-04-01 --output {tmp_path}/audit --format csv"
        )
        == 0
    )
    csv_parts = [
        part.read_text().splitlines() for part in sorted(tmp_path.glob("audit/*.csv"))
    ]
    report_rows = [row for part in csv_parts for row in csv.DictReader(part)]
    assert [int(row["order_id"]) for row in report_rows] == orders[:2]

    assert (
        run_cli(f"validate {state_args} --campaign SPRING --to {tmp_path}/validation")
        == 1
    )
    assert "validation failed with 2 finding(s)" in capsys.readouterr().err
    assert run_cli(f"table --location {tmp_path}/validation --name findings") == 0
    assert "MISSING_TRACKING" in capsys.readouterr().out


def test_runs_predefined_queries_by_name(spark, sample_extracts, capsys):
    extract_args = ["--extract", str(sample_extracts / "sf0.001")]
    assert main(["query", "--name", "cycle_campaigns", *extract_args], spark) == 0
    assert "campaigns_in_force" in capsys.readouterr().out
    assert main(["query", "--name", "nonsense", *extract_args], spark) == 1
    assert "pending_second_halves" in capsys.readouterr().err


def test_requires_exactly_one_source_option():
    for source_args in ([], ["--extract", "one", "--landed", "other"]):
        with pytest.raises(SystemExit):
            build_parser().parse_args(["attribute", "--to", "somewhere", *source_args])
