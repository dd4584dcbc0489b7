"""Tests for late-arriving and partial input. All records, pages and files are synthetic."""

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from basketline.plans.extracts import load_tables
from basketline.plans.sync import calls, emails, reports, surveys
from basketline.plans.sync.loading import BAD_LINES, UNREADABLE_PAGES, run_syncs
from basketline.plans.sync.progress import MissingHistoryError
from basketline.plans.sync.warehouse import PARTS, refresh_warehouse
from basketline.sources.store import Store
from basketline.sources.tables import Tables
from basketline.streaming.emails import stream_dedup_email_events
from basketline.streaming.pages import stream_support_backlog
from tests.support import InputTables, to_epoch_seconds, make_email_event, rows


def make_ad_report(*lines: str) -> str:
    return "\n".join(["title", "head", *lines])


def test_late_file_is_loaded_with_earlier_file_of_same_run(spark, inputs, target):
    for file_index, channel in enumerate(["search", "mail"]):
        report = "\n" * 7 + f"2024-01-01,{channel},1"
        inputs.add_files("2024-01-02", {f"GoogleAnalytics/{file_index}.csv": report})
        loaded_df = reports.load_web_analytics(spark, inputs.dir, target)
    assert rows(loaded_df, "channel") == [("mail",), ("search",)]


def test_older_report_backfills_days_without_overwriting_newer_data(
    spark, inputs, target
):
    inputs.add_files(
        "2024-01-05", {"facebook/2.csv": make_ad_report("2024-01-02,a,1,1,200", "bad")}
    )
    inputs.add_files(
        "2024-01-05", {"facebook/2.csv": make_ad_report("2024-01-02,a,1,1,7")}, 2
    )
    reports.load_ad_costs(spark, inputs.dir, target)
    older_report = make_ad_report("2024-01-01,a,1,1,50", "2024-01-02,a,1,1,100")
    inputs.add_files("2024-01-03", {"facebook/1.csv": older_report})

    loaded_df = reports.load_ad_costs(spark, inputs.dir, target)
    assert rows(loaded_df, "account_id", "cost") == [(1, 50), (1, 200), (2, 7)]
    assert rows(Store(spark, target).read(BAD_LINES), "line_text") == [("bad",)]


def test_late_report_removes_rows_and_bad_lines_of_superseded_report(
    spark, inputs, target
):
    inputs.add_files(
        "2024-01-05", {"facebook/1.csv": make_ad_report("2024-01-01,a,1,1,1", "bad")}
    )
    reports.load_ad_costs(spark, inputs.dir, target)
    inputs.add_files(
        "2024-01-05", {"facebook/2.csv": make_ad_report("2024-01-02,a,1,1,2")}
    )
    assert rows(reports.load_ad_costs(spark, inputs.dir, target), "cost") == [(2,)]
    assert Store(spark, target).read(BAD_LINES).isEmpty()


def test_late_reports_rewrite_table_once_even_if_empty_or_duplicated(
    spark, inputs, target
):
    for account_id in (1, 2, 3):
        report = make_ad_report(f"2024-01-0{account_id},a,1,1,{account_id}")
        inputs.add_files("2024-01-05", {"facebook/1.csv": report}, account_id)
    reports.load_ad_costs(spark, inputs.dir, target)
    inputs.add_files("2024-01-05", {"facebook/2.csv": None}, 1)
    for account_id in (2, 2, None):
        inputs.add_files(
            "2024-01-05",
            {"facebook/2.csv": make_ad_report("2024-01-04,,1,1,9")},
            account_id,
        )

    written_tables = []
    table = reports.SOCIAL_ADS.table
    store = Store(spark, target, written_tables.append)
    reports.load_reports(
        store, Tables(spark, inputs.dir)["landed_files"], reports.AD_DATASETS
    )
    assert rows(store.read(table), "account_id", "cost") == [(2, 9), (2, 9), (3, 3)]
    assert written_tables.count(table) == 1


def test_late_pages_rebuild_table_in_one_write(spark, inputs, target):
    inputs.add_run("survey_people", "2024-01-02", [{"id": "1", "name": "second"}])
    surveys.sync_survey_people(spark, inputs.dir, target)
    inputs.add_run("survey_people", "2024-01-01", [{"id": "1", "name": "first"}])

    written_tables = []
    store = run_syncs(
        Store(spark, target, written_tables.append), inputs.dir, surveys.PEOPLE_SYNC
    )
    assert rows(store.read(surveys.PEOPLE), "name") == [("first",)]
    assert written_tables.count(surveys.PEOPLE) == 1


def test_out_of_order_runs_are_applied_in_run_order(spark, inputs, target):
    for day, call_ids in [(1, [1]), (3, [1]), (2, [1, 2])]:
        call_fields = {"started_at": to_epoch_seconds("2024-01-02"), "duration": day}
        page = {"calls": [{"id": call_id, **call_fields} for call_id in call_ids]}
        inputs.add_run("calls", f"2024-01-0{day}", page, "<html>")
        synced_df = calls.sync_calls(spark, inputs.dir, target)
    assert rows(synced_df, "id", "duration") == [(1, 3), (2, 2)]
    assert Store(spark, target).read(UNREADABLE_PAGES).count() == 3


def test_late_events_and_campaigns_are_evaluated_as_of_their_run(spark, inputs, target):
    def sync_event_ids() -> list[str]:
        return [
            event_id
            for (event_id,) in rows(
                emails.sync_email_events(spark, inputs.dir, target), "id"
            )
        ]

    inputs.add_run(
        "marketing_emails", "2024-01-01", {"objects": [{"allEmailCampaignIds": [1]}]}
    )
    inputs.add(
        "email_events",
        make_email_event("2024-01-02", "2024-01-01 12:00", id="a"),
        make_email_event("2024-01-02", "2024-01-01 23:00", id="b", email_campaign_id=2),
        make_email_event("2024-01-03", "2024-01-01 13:00", id="c"),
    )
    assert sync_event_ids() == ["a", "c"]
    inputs.add(
        "email_events", make_email_event("2024-01-02", "2024-01-01 01:00", id="d")
    )
    assert sync_event_ids() == ["a", "c", "d"]
    # Once its campaign is known as of its run, event b advances the next poll's cursor past c.
    inputs.add_run(
        "marketing_emails", "2024-01-02", {"objects": [{"allEmailCampaignIds": [2]}]}
    )
    assert sync_event_ids() == ["a", "b", "d"]


@pytest.mark.parametrize("stopped", [False, True])
def test_streamed_event_is_not_dropped_as_late_within_same_poll(
    spark, inputs, target, monkeypatch, stopped
):
    def stream_event_hours() -> list[int]:
        events_df = stream_dedup_email_events(spark, inputs.dir, target)
        return [created.hour for (created,) in rows(events_df, "created")]

    inputs.add("email_events", make_email_event("2024-01-02", "2024-01-01 12:00"))
    if stopped:
        with monkeypatch.context() as patch, pytest.raises(Exception, match="append"):
            patch.delattr(Store, "append")
            stream_event_hours()
    else:
        assert stream_event_hours() == [12]
    inputs.add("email_events", make_email_event("2024-01-02", "2024-01-01 01:00"))
    assert stream_event_hours() == [1, 12]
    inputs.add(
        "email_events",
        *(make_email_event("2024-01-03", f"2024-01-01 {h:02}:00") for h in (2, 12, 13)),
    )
    assert stream_event_hours() == [1, 12, 13]


def test_streamed_page_arriving_after_its_run_is_merged(spark, inputs, target):
    for conversation_id in (1, 2):
        inputs.add_run(
            "conversations", "2024-01-02", [{"id": conversation_id, "status": "active"}]
        )
        backlog_df = stream_support_backlog(spark, inputs.dir, target)
    assert rows(backlog_df) == [(date(2024, 1, 1), 2, 2, 0)]


def test_archived_input_is_required_only_after_late_input(
    spark, inputs, target, tmp_path
):
    def add_daily_input(
        input_tables: InputTables, day: int, empty_pages: int = 1
    ) -> None:
        input_tables.add_run(
            "survey_people", f"2024-01-0{day}", [{"id": str(day)}], *[[]] * empty_pages
        )
        report = make_ad_report(f"2024-01-0{day},a,1,1,1")
        input_tables.add_files(
            f"2024-01-0{day}", {f"facebook/{day}-{empty_pages}.csv": report}
        )

    jobs = surveys.sync_survey_people, reports.load_ad_costs
    inputs_without_history = InputTables(tmp_path / "emptied")
    for input_tables, day in [(inputs, 2), (inputs_without_history, 3)]:
        add_daily_input(input_tables, day)
        assert [job(spark, input_tables.dir, target).count() for job in jobs] == [
            day - 1
        ] * 2

    add_daily_input(inputs_without_history, 2, empty_pages=0)
    commits = set(Path(target, "_commits").iterdir())
    for job in jobs:
        with pytest.raises(MissingHistoryError, match="restore"):
            job(spark, inputs_without_history.dir, target)
    assert set(Path(target, "_commits").iterdir()) == commits


def test_warehouse_refresh_is_idempotent_and_independent_of_arrival_order(
    spark, sample_dir, inputs, tmp_path
):
    incremental_dir = str(tmp_path / "pieces")
    full_load_dir = str(tmp_path / "whole")
    for late in (False, True):
        for table in ("api_pages", "email_events", "landed_files"):
            arrow_table = pq.read_table(f"{sample_dir('sf0.01')}/{table}.parquet")
            is_late = np.random.default_rng(0).random(arrow_table.num_rows) < 0.3
            pq.write_table(
                arrow_table.filter(is_late == late),
                f"{inputs.dir}/{table}.parquet/{late}",
            )
        refresh_warehouse(spark, inputs.dir, incremental_dir)
    commits = set(Path(incremental_dir, "_commits").iterdir())
    refresh_warehouse(spark, inputs.dir, incremental_dir)
    assert set(Path(incremental_dir, "_commits").iterdir()) == commits

    refresh_warehouse(spark, inputs.dir, full_load_dir)
    actual = load_tables(spark, [incremental_dir])
    expected = load_tables(spark, [full_load_dir])
    table_names = {
        table.name for part_tables, _ in PARTS.values() for table in part_tables
    }
    assert len(table_names) == 16 and table_names < actual.keys() == expected.keys()
    for name, table in actual.items():
        assert rows(table) == rows(expected[name]), name
