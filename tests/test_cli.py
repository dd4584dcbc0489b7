"""Tests for the command-line interface."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from basketline.catalog import discover_jobs
from basketline.cli import build_parser, main
from tests.support import to_epoch_seconds, rows


def test_runs_job_with_options_and_writes_output(spark, inputs, target):
    inputs.add("app_users", {"id": 1})
    inputs.add(
        "carts",
        dict(
            id=1,
            user_id=1,
            status="paid",
            date_delivered=to_epoch_seconds("2025-05-01"),
        ),
    )
    main(
        [
            "customer_totals",
            inputs.dir,
            "--as-of",
            "2025-05-04T01:00+02:00",
            "--output",
            target,
        ]
    )
    assert rows(spark.read.parquet(target), "user_id", "days_without_ors") == [(1, 2)]


def test_filters_conversations_by_cli_options(spark, inputs, target):
    def make_conversation(
        conversation_id: int, mailbox_id: int, modified_date: str
    ) -> dict:
        return {
            "id": conversation_id,
            "mailboxId": mailbox_id,
            "modifiedAt": f"{modified_date}T00:00:00Z",
        }

    records = [(1, 7, "2023-12-31"), (2, 7, "2024-01-01"), (3, 8, "2023-12-01")]
    inputs.add_run(
        "conversations",
        "2024-01-02",
        [make_conversation(*record) for record in records],
    )
    options = "--month 12 --year 2023 --mailbox 7 --date-field modifiedAt".split()
    main(["conversations_by_filter", inputs.dir, *options, "--output", target])
    assert rows(spark.read.parquet(target), "request", "id") == [("ad_hoc", 1)]


def test_sql_extract_resolves_target_tables_and_excludes_superseded_rows(
    spark, inputs, tmp_path
):
    calls_dir, people_dir, output_dir = (
        str(tmp_path / name) for name in ("phone", "people", "output")
    )
    for run_at, status in [("2024-01-01", "ringing"), ("2024-01-02", "done")]:
        call = {"id": 1, "started_at": to_epoch_seconds("2024-01-01"), "status": status}
        inputs.add_run("calls", run_at, {"calls": [call]}, "<html>")
        main(["sync_calls", inputs.dir, "--target", calls_dir])
    inputs.add_run("survey_people", "2024-01-01", "<html>")
    main(["sync_survey_people", inputs.dir, "--target", people_dir])

    query = "SELECT status, (SELECT count(*) FROM unreadable_pages) AS pages FROM calls"
    extract_args = ["warehouse_sql_extract", inputs.dir, "--query", query]
    main([*extract_args, "--targets", calls_dir, people_dir, "--output", output_dir])
    assert rows(spark.read.parquet(output_dir)) == [("done", 3)]
    with pytest.raises(AnalysisException, match="cannot be found"):
        main(extract_args)
    with pytest.raises(FileNotFoundError):
        main([*extract_args, "--targets", str(tmp_path / "mistyped")])


@pytest.mark.parametrize("job", ["customer_totals", "sync_calls"])
def test_as_of_and_target_options_are_required(job, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "inputs"])
    assert "required" in capsys.readouterr().err


def test_all_jobs_are_listed_in_help_and_readme():
    usage = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in discover_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []
