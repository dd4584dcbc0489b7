"""Edge-case tests for batch and streaming loads. All records, pages and files are synthetic."""

import json
from datetime import date

import pytest

from basketline.plans.sync import applicants, calls, emails, reports, support, surveys
from basketline.plans.sync.campaign_details import load_campaign_details
from basketline.plans.sync.loading import BAD_LINES, PROCESSED_FILES, UNREADABLE_PAGES
from basketline.sources.store import Store
from basketline.streaming import pages as page_streams
from basketline.streaming.carts import SPEND_LOG, stream_customer_spend
from basketline.streaming.emails import stream_dedup_email_events
from tests.support import to_epoch_seconds, make_email_event, parse_timestamp, rows


def test_poll_replaces_recent_calls_and_quarantines_malformed_pages(
    spark, inputs, target
):
    def make_page(status: str, *records: tuple) -> dict:
        return {
            "calls": [
                {"id": n, "started_at": ts, "status": status} for n, ts in records
            ]
        }

    midnight = to_epoch_seconds("2024-02-01")
    inputs.add_run(
        "calls", "2024-01-20", make_page("first", (1, 0), (2, None), (None, 0))
    )
    calls.sync_calls(spark, inputs.dir, target)
    later = make_page(
        "later", (1, midnight), (1, midnight), (2, midnight - 1), (None, midnight)
    )
    inputs.add_run("calls", "2024-02-02 23:00", later, '{"calls": [{"id": 2')

    assert rows(calls.sync_calls(spark, inputs.dir, target), "id", "status") == [
        (None, "first"),
        (None, "later"),
        (1, "later"),
        (1, "later"),
        (2, "first"),
    ]
    quarantine = Store(spark, target).read(UNREADABLE_PAGES)
    assert rows(quarantine, "body") == [('{"calls": [{"id": 2',)]


def test_backfill_slices_are_half_open_and_overwritten_on_rerun(spark, inputs, target):
    start = to_epoch_seconds("2021-02-01")
    week = 7 * 86_400
    offsets = [-1, 0, week - 1, week, 2 * week - 1, 2 * week]
    records = [{"id": offset, "started_at": start + offset} for offset in offsets]
    inputs.add_run("calls", "2024-01-20", {"calls": records})

    def run_backfill(as_of: str) -> list[tuple]:
        slices_df = calls.backfill_calls(
            spark, inputs.dir, target, as_of=parse_timestamp(as_of)
        )
        return rows(slices_df, "slice", "calls")

    assert run_backfill("2021-02-09") == [("20210201", 2), ("20210208", 2)]
    assert run_backfill("2021-02-08") == [("20210201", 2)]


def test_survey_response_is_updated_and_logged_only_when_version_differs(
    spark, inputs, target
):
    def make_page(score: int, versions: list) -> list[dict]:
        answers = [{"question": f"q{score}", "text": "null"}, {"question": "ignored"}]
        fields = {
            "survey_type": "nps",
            "comment": "😀" * 500,
            "additional_answers": answers,
        }
        return [
            {"id": str(n), "score": score, "updated_at": version, **fields}
            for n, version in enumerate(versions)
        ]

    inputs.add_run("survey_responses", "2024-01-01", make_page(1, [10, 20, 10, None]))
    inputs.add_run("survey_responses", "2024-01-02", make_page(2, [20, 10, 10, 10]))

    responses = surveys.sync_survey_responses(spark, inputs.dir, target)
    assert rows(responses, "id", "score") == [("0", 2), ("1", 2), ("2", 1), ("3", 1)]
    change = (1, 2, "😀" * 499, "😀" * 499, "q1", "q2", "null", "null")
    change_log = rows(surveys.survey_change_log(spark, inputs.dir, target))
    assert [row[:9] for row in change_log] == [("0", *change), ("1", *change)]


def test_empty_poll_closes_no_conversations_and_takes_no_snapshot(
    spark, inputs, target
):
    def make_conversation(
        conversation_id: int, status: str, waiting_since: str
    ) -> dict:
        time = f"{waiting_since}:00Z"
        time_fields = {"customerWaitingSince": {"time": time}, "modifiedAt": time}
        return {"id": conversation_id, "status": status, **time_fields}

    history = [
        make_conversation(1, "active", "2024-01-27T00:00"),
        make_conversation(2, "active", "2024-01-26T23:59"),
        make_conversation(3, "pending", "2024-01-28T00:00"),
    ]
    inputs.add_run("conversations", "2024-01-28 19:59", history)
    inputs.add_run("conversations", "2024-01-30 12:00", [], "<html>")
    statuses = rows(
        support.sync_support_conversations(spark, inputs.dir, target), "id", "status"
    )
    assert statuses == [(1, "active"), (2, "active"), (3, "pending")]

    spam = make_conversation(4, "spam", "2024-01-31T00:00")
    inputs.add_run("conversations", "2024-01-31 20:00", [spam])
    statuses = rows(
        support.sync_support_conversations(spark, inputs.dir, target), "id", "status"
    )
    assert statuses == [(1, "closed"), (2, "active"), (3, "pending"), (4, "spam")]
    assert rows(support.support_backlog_snapshots(spark, inputs.dir, target)) == [
        *((date(2024, 1, 27), conversation_id) for conversation_id in (1, 2, 3)),
        *((date(2024, 1, 31), conversation_id) for conversation_id in (2, 3)),
    ]


def test_mailboxes_are_kept_on_unreadable_extract_and_cleared_on_empty_one(
    spark, inputs, target
):
    def refresh(run_at: str, body) -> list[tuple]:
        inputs.add_run("mailboxes", run_at, body)
        return rows(support.refresh_mailboxes(spark, inputs.dir, target), "id")

    assert refresh("2024-01-01", {"mailboxes": [{"id": 1}]}) == [(1,)]
    assert refresh("2024-01-02", {"error": "busy"}) == [(1,)]
    assert refresh("2024-01-03", {"mailboxes": []}) == []


def test_campaigns_keep_their_original_name(spark, inputs, target):
    original = [
        {"name": "✈️ Go ✈", "allEmailCampaignIds": [1, 2]},
        {"allEmailCampaignIds": []},
    ]
    renamed = [{"name": "Stay", "allEmailCampaignIds": [2]}]
    inputs.add_run("marketing_emails", "2024-01-01", {"objects": original})
    inputs.add_run("marketing_emails", "2024-01-02", {"objects": renamed})

    columns = ("email_campaign_id", "name")
    cleaned_name = "\N{VARIATION SELECTOR-16} Go "
    campaigns = emails.sync_email_campaigns(spark, inputs.dir, target)
    assert rows(campaigns, *columns) == [(1, cleaned_name), (2, cleaned_name)]


def test_campaign_combines_latest_list_entry_and_latest_details(spark, inputs, target):
    entries = [
        {"id": 1, "appName": "old"},
        {"id": 2, "appName": "left"},
        {"appName": "no id"},
    ]
    inputs.add_run("campaign_list", "2024-01-01", {"campaigns": entries})
    inputs.add_run("campaign_details", "2024-01-01", {"id": 1, "counters": {"sent": 5}})
    load_campaign_details(spark, inputs.dir, target)
    inputs.add_run(
        "campaign_list", "2024-01-02", {"campaigns": [{"id": 1, "appName": "new"}]}
    )
    unreadable = ['{"error": "busy"}', '{"id": 1} x', '[{"id": 1}]']
    detail_pages = [
        {"id": 1},
        {"id": 3, "counters": {"open": 1}},
        {"id": 3, "counters": {}},
    ]
    inputs.add_run("campaign_details", "2024-01-02", *detail_pages, *unreadable)

    details = load_campaign_details(spark, inputs.dir, target)
    first_run_at = parse_timestamp("2024-01-01")
    second_run_at = parse_timestamp("2024-01-02")
    columns = "email_campaign_id", "app_name", "listed_at", "counters", "details_at"
    assert rows(details, *columns) == [
        (1, "new", second_run_at, None, second_run_at),
        (2, "left", first_run_at, None, None),
        (3, None, None, "{}", second_run_at),
    ]
    quarantine = Store(spark, target).read(UNREADABLE_PAGES)
    assert [body for (body,) in rows(quarantine, "body")] == sorted(unreadable)


def test_poll_applies_four_hour_lookback_across_month_boundary(spark, inputs, target):
    inputs.add_run(
        "marketing_emails", "2024-02-02", {"objects": [{"allEmailCampaignIds": [1]}]}
    )
    inputs.add_run(
        "marketing_emails", "2024-02-04", {"objects": [{"allEmailCampaignIds": [2]}]}
    )
    inputs.add(
        "email_events",
        make_email_event("2024-02-02", "2024-02-01 02:00", id="newest"),
        make_email_event("2024-02-02", "2024-01-31 23:00", id="first copy"),
        make_email_event("2024-02-02", None, id="undated"),
    )
    emails.sync_email_events(spark, inputs.dir, target)
    inputs.add(
        "email_events",
        make_email_event("2024-02-03", "2024-01-31 23:00", id="second copy"),
        make_email_event("2024-02-03", "2024-01-31 22:00", id="at the cursor"),
        make_email_event("2024-02-03", "2024-01-31 21:59", id="too late"),
        make_email_event("2024-02-03", None, id="undated behind a cursor"),
        make_email_event(
            "2024-02-03",
            "2024-02-02 12:00",
            id="campaign not known yet",
            email_campaign_id=2,
        ),
    )
    stored = rows(emails.sync_email_events(spark, inputs.dir, target), "id")
    assert stored == [("at the cursor",), ("first copy",), ("newest",), ("undated",)]


def test_leftover_file_recovery_loads_once_and_skips_existing_events(
    spark, inputs, target
):
    inputs.add("email_events", make_email_event("2024-01-01", "1970-01-01 00:00:01"))
    lines = [
        "head",
        "1000|known|a@test.example|OPEN|1",
        "2000|new|a@test.example|OPEN|1",
    ]
    files = {"email/1.csv": "\n".join([*lines, "|no key|||", "x||||"]), "email/": None}
    inputs.add_files(
        "2024-01-01", files | {"email/campaigns.csv": "head\n1|campaign|||"}
    )
    emails.recover_leftover_event_files(spark, inputs.dir, target)
    inputs.add_files("2024-01-02", {"email/2.csv": "\n".join(lines)})

    recovered = emails.recover_leftover_event_files(spark, inputs.dir, target)
    assert rows(recovered, "id") == [("new",), ("no key",)]
    assert rows(Store(spark, target).read(BAD_LINES), "line_no", "reason") == [
        (5, "bad_number")
    ]
    assert rows(Store(spark, target).read(emails.EVENTS), "id") == [
        (None,),
        ("new",),
        ("no key",),
    ]


def test_recovered_events_are_added_to_synced_table_and_kept_on_rebuild(
    spark, inputs, target
):
    def run_sync() -> list[str]:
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
        "email_events", make_email_event("2024-01-02", "2024-01-01 12:00", id="polled")
    )
    inputs.add_files(
        "2024-01-02", {"email/1.csv": "head\n1000|left|a@test.example|OPEN|1"}
    )
    assert run_sync() == ["polled"]
    assert rows(
        emails.recover_leftover_event_files(spark, inputs.dir, target), "id"
    ) == [("left",)]
    assert run_sync() == ["left", "polled"]
    inputs.add(
        "email_events", make_email_event("2024-01-02", "2024-01-01 01:00", id="late")
    )
    assert run_sync() == ["late", "left", "polled"]


def test_recovered_events_bypass_poll_filters_but_advance_cursor(spark, inputs, target):
    def make_line(created: str, event_id: str, campaign_id: int) -> str:
        return f"{to_epoch_seconds(created)}000|{event_id}|a@test.example|OPEN|{campaign_id}\n"

    inputs.add_run(
        "marketing_emails", "2024-01-01", {"objects": [{"allEmailCampaignIds": [1]}]}
    )
    inputs.add(
        "email_events", make_email_event("2024-01-02", "2024-01-01 06:00", id="polled")
    )
    first_batch = make_line("2024-01-01 06:00", "same run", 1) + make_line(
        "2024-01-01 20:00", "unknown", 9
    )
    inputs.add_files("2024-01-02", {"email/1.csv": f"head\n{first_batch}bad"})
    emails.sync_email_marketing(spark, inputs.dir, target)
    inputs.add(
        "email_events",
        make_email_event("2024-01-03", "2024-01-01 15:59", id="behind the cursor"),
        make_email_event("2024-01-03", "2024-01-01 16:00", id="at the cursor"),
    )
    second_batch = make_line("2024-01-01 06:00", "stored before", 1) + make_line(
        "2020-01-01", "old", 1
    )
    inputs.add_files("2024-01-04", {"email/2.csv": f"head\n{second_batch}"})

    for _ in range(2):
        stored = rows(emails.sync_email_marketing(spark, inputs.dir, target), "id")
        assert stored == [
            ("at the cursor",),
            ("old",),
            ("polled",),
            ("same run",),
            ("unknown",),
        ]
        assert rows(Store(spark, target).read(BAD_LINES), "line_text") == [("bad",)]


def test_report_overwrites_only_matching_account_and_dates(spark, inputs, target):
    def make_report(campaign: str, *days: str) -> str:
        return "title\nhead\n" + "".join(
            f"2024-{day},{campaign},1,1,1\n" for day in days
        )

    inputs.add_files("2024-02-03", {"facebook/1.csv": make_report("old", "01-31")})
    inputs.add_files(
        "2024-02-04", {"facebook/2.csv": make_report("old", "02-01", "02-02")}
    )
    inputs.add_files(
        "2024-02-04", {"facebook/2.csv": make_report("other", "02-02")}, account_id=2
    )
    reports.load_ad_costs(spark, inputs.dir, target)
    newer_files = {
        "facebook/3.csv": make_report("superseded", "02-01"),
        "facebook/4.csv": make_report("new", "01-31", "02-02", "02-03", "02-30"),
        "facebook/9/": None,
        "processed_files/facebook/5.csv": make_report("archived", "02-01"),
    }
    inputs.add_files("2024-02-05", newer_files)

    assert rows(
        reports.load_ad_costs(spark, inputs.dir, target), "campaign_date", "campaign"
    ) == [
        (date(2024, 1, 31), "old"),
        (date(2024, 2, 1), "old"),
        (date(2024, 2, 2), "new"),
        (date(2024, 2, 2), "other"),
        (date(2024, 2, 3), "new"),
    ]
    store = Store(spark, target)
    assert rows(store.read(BAD_LINES), "file_path", "reason") == [
        ("facebook/4.csv", "bad_date")
    ]
    assert rows(store.read(PROCESSED_FILES), "archive_path")[-2:] == [
        ("processed_files/facebook/3_20240205.csv",),
        ("processed_files/facebook/4_20240205.csv",),
    ]


def test_applicant_sync_loads_selected_export_and_records_rejected_accounts(
    spark, inputs, target
):
    def make_manifest(*entries: tuple[str, str]) -> dict[str, str]:
        exports = [{"state": state, "file_url": url} for state, url in entries]
        return {applicants.MANIFEST_PATH: json.dumps({"timestamped_exports": exports})}

    export = (
        'notes,"Como conocido",Utm source,city,name,id\r\n'
        '"two\r\nlines, ""quoted""",Instagram,N/A,BCN,MAD,1\r\n'
        "\r\n"
        '5" tall,Radio,adwords,bcn,"A\nB",2'
    )
    accounts = [
        make_manifest(("running", "new"), ("failed", "old"))
        | {"new": "id", "old": export},
        {applicants.MANIFEST_PATH: '{"timestamped_exports": ['},
        make_manifest(("running", "new")) | {"new": export},
        make_manifest(("finished", "gone"), ("finished", "old")) | {"old": export},
        make_manifest(("finished", "new")) | {"new": "id,name,city\n1,A,B"},
    ]
    for account_id, files in enumerate(accounts):
        inputs.add_files("2024-01-01", files, account_id)

    assert rows(applicants.sync_applicants(spark, inputs.dir, target)) == [
        (0, "1", "Madrid", "Barcelona", None, "Facebook", "Facebook"),
        (0, "2", "A\nB", "bcn", "Google", "Radio", "Google"),
    ]
    rejected = Store(spark, target).read(applicants.REJECTED_ACCOUNTS)
    assert rows(rejected, "account_id", "reason") == [
        (1, "no_readable_manifest"),
        (2, "no_manifest_entry"),
        (3, "missing_file"),
        (4, "incomplete_header"),
    ]


@pytest.mark.parametrize("piled_up", [False, True])
def test_event_stream_drops_duplicates_and_events_four_hours_late(
    spark, inputs, target, piled_up
):
    inputs.add("email_events", make_email_event("2024-01-02", "2024-01-01 12:00"))
    inputs.add("email_events", make_email_event("2024-01-02", "1970-01-01"))
    if not piled_up:
        stream_dedup_email_events(spark, inputs.dir, target)
    hours = ("12", "09", "09", "08", "07")
    inputs.add(
        "email_events",
        *(make_email_event("2024-01-03", f"2024-01-01 {hour}:00") for hour in hours),
    )
    assert rows(stream_dedup_email_events(spark, inputs.dir, target), "created") == [
        (parse_timestamp("1970-01-01"),),
        (parse_timestamp("2024-01-01 09:00"),),
        (parse_timestamp("2024-01-01 12:00"),),
    ]


def test_call_upsert_ignores_late_arriving_older_record(spark, inputs, target):
    inputs.add_run(
        "calls", "2024-01-02", {"calls": [{"id": 1}, {"status": "without id"}]}, ""
    )
    page_streams.stream_upsert_calls(spark, inputs.dir, target)
    inputs.add_run("calls", "2024-01-01", {"calls": [{"id": 1, "status": "ringing"}]})

    current = page_streams.stream_upsert_calls(spark, inputs.dir, target)
    assert rows(current, "id", "status", "run_at") == [
        (1, None, parse_timestamp("2024-01-02"))
    ]
    store = Store(spark, target)
    assert rows(store.read(page_streams.CALLS_WITHOUT_ID), "status") == [
        ("without id",)
    ]
    assert rows(store.read(UNREADABLE_PAGES), "body") == [("",)]
    with pytest.raises(ValueError, match="another job"):
        stream_customer_spend(spark, inputs.dir, target)


def test_spend_log_appends_changed_totals_and_compacts_when_size_doubles(
    spark, inputs, target
):
    def ingest_orders(*user_ids: int) -> int:
        inputs.add(
            "carts", *({"user_id": user, "status": "delivered"} for user in user_ids)
        )
        stream_customer_spend(spark, inputs.dir, target)
        return Store(spark, target).read(SPEND_LOG).count()

    assert [ingest_orders(1, 2, 3), ingest_orders(1), ingest_orders(1, 2, 4)] == [
        3,
        4,
        4,
    ]
    totals = stream_customer_spend(spark, inputs.dir, target)
    assert rows(totals, "user_id", "ors") == [(1, 3), (2, 2), (3, 1), (4, 1)]


def test_stream_fails_to_resume_when_checkpoint_is_missing(spark, inputs, target):
    store = Store(spark, target)
    store.progress["customer_spend"] = 4
    store.commit()
    with pytest.raises(ValueError, match="lost its checkpoint"):
        stream_customer_spend(spark, inputs.dir, target)
