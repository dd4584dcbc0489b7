"""Edge-case tests for report logic. All customers, calls and events are synthetic."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from basketline.clock import DAY
from basketline.plans.extracts import (
    ConversationFilter,
    conversations_by_filter,
    warehouse_sql_extract,
)
from basketline.plans.marketing.ads import ad_criteria_report
from basketline.plans.marketing.campaigns import (
    email_order_attribution,
    win_back_audience,
)
from basketline.plans.quality.landing import validate_api_pages
from basketline.plans.sales.retention import abandoned_cart_recovery
from basketline.plans.service.phone import call_service_levels, missed_call_followups
from basketline.plans.sync.loading import UNREADABLE_PAGES
from basketline.sources.store import Store
from basketline.streaming.carts import stream_cart_sessions
from basketline.streaming.emails import stream_send_to_open
from tests.support import to_epoch_seconds, parse_timestamp, rows

NOW = to_epoch_seconds("2024-01-31 12:30")
POLL = {"run_at": parse_timestamp("2024-01-31 12:30")}


def test_click_attribution_window_is_72_hours_with_millisecond_precision(spark, inputs):
    checkout = NOW * 1_000
    start = checkout - 3 * DAY * 1_000
    clicks = {
        1: [start],
        2: [start - 1],
        3: [checkout - 1, checkout, checkout],
        4: [checkout + 1],
    }
    for user, times in clicks.items():
        click = POLL | {"recipient": f" U{user}@test.example", "event_type": "CLICK"}
        inputs.add("app_users", {"id": user, "email": f"u{user}@test.example"})
        inputs.add(
            "carts",
            dict(id=user, user_id=user, status="delivered", finish_datetime=NOW),
        )
        inputs.add(
            "email_events",
            *(
                click | {"created": time, "email_campaign_id": n}
                for n, time in enumerate(times)
            ),
        )
    attributed = rows(
        email_order_attribution(spark, inputs.dir), "cart_id", "email_campaign_id"
    )
    assert attributed == [(1, 0), (2, None), (3, 2), (4, None)]


def test_win_back_audience_spans_30_to_100_days_and_excludes_suppressed_emails(
    spark, inputs
):
    for user, days in enumerate([29, 30, 100, 101, 50, 50]):
        order = {"status": "delivered", "date_delivered": NOW - days * DAY}
        inputs.add(
            "app_users",
            dict(id=user, email=f"U{user}@test.example", email_subscribed=True),
        )
        inputs.add("carts", {"id": user, "user_id": user, **order})
    bounce = POLL | {"event_type": "BOUNCE"}
    inputs.add("email_events", bounce, bounce | {"recipient": "u4@test.example "})
    pending = {
        "id": 1,
        "status": "pending",
        "primaryCustomer": {"email": "u5@TEST.example"},
    }
    inputs.add_run("conversations", "2024-01-31", [pending])
    assert rows(win_back_audience(spark, inputs.dir)) == [
        (1, "u1@test.example", 30),
        (2, "u2@test.example", 100),
    ]


def test_p90_wait_time_is_not_interpolated(spark, inputs):
    inbound = {"direction": "inbound", "started_at": NOW}
    calls = [inbound | {"id": wait, "answered_at": NOW + wait} for wait in range(1, 11)]
    missed = [inbound | {"id": 20}, inbound | {"id": 21, "number": {"id": 7}}]
    inputs.add_run("calls", "2024-01-31", {"calls": calls + missed})
    assert rows(call_service_levels(spark, inputs.dir)) == [
        (date(2024, 1, 31), None, 11, 10, 10 / 11, 5.5, 9),
        (date(2024, 1, 31), 7, 1, 0, 0.0, None, None),
    ]


def test_followup_starts_strictly_after_missed_call_and_within_one_day(spark, inputs):
    answered = [(11, "+1", 0), (13, "(1)", DAY), (12, "1", DAY), (21, "2", DAY + 1)]
    calls = [
        {
            "id": call,
            "raw_digits": phone,
            "started_at": NOW + delay,
            "answered_at": NOW + delay,
        }
        for call, phone, delay in answered
    ] + [
        {"id": call, "raw_digits": phone, "started_at": NOW, "direction": "inbound"}
        for call, phone in [(1, "1"), (2, "2"), (3, "anonymous")]
    ]
    inputs.add_run("calls", "2024-01-31", {"calls": calls})
    followups = missed_call_followups(spark, inputs.dir)
    assert rows(followups, "call_id", "followup_id") == [(1, 12), (2, None)]


def test_cart_recovery_counts_distinct_shared_listings(spark, inputs):
    inputs.add(
        "carts",
        {"id": 1, "user_id": 1, "status": "started", "last_update": NOW - 7 * DAY},
        {"id": 2, "user_id": 1, "status": "started", "last_update": NOW - 1},
        {"id": 3, "user_id": 1, "status": "started", "last_update": NOW},
        {"id": 4, "user_id": 1, "status": "delivered", "finish_datetime": NOW},
    )
    lines = [
        (cart, listing) for cart in (1, 3, 4) for listing in (None, 7, 7, 10 + cart)
    ]
    inputs.add(
        "cart_products",
        *(
            {"id": n, "cart_id": c, "product_shop_id": p}
            for n, (c, p) in enumerate(lines)
        ),
    )
    assert rows(abandoned_cart_recovery(spark, inputs.dir)) == [
        (1, 1, 4, 7 * DAY, 1),
        (2, 1, 4, 1, 0),
        (3, 1, None, None, None),
    ]


def test_criteria_report_covers_seven_full_days_or_all_time(spark, inputs):
    lines = [f"2024-01-{day},,,,,,,,1,0.50" for day in (23, 24, 30, 31)]
    inputs.add_files("2024-01-31", {"criteria/a.csv": "\n".join(["head", *lines])})
    columns = ("is_summary", "impressions", "clicks", "cost")
    week_df, all_time_df = (
        ad_criteria_report(spark, inputs.dir, days=days) for days in (7, None)
    )
    assert rows(week_df, *columns) == [(False, 0, 2, 1), (True, 0, 2, 1)]
    assert rows(all_time_df, *columns) == [(False, 0, 4, 2), (True, 0, 4, 2)]


def test_month_filter_applies_only_with_year_and_excludes_next_month(spark, inputs):
    times = {
        "userUpdatedAt": "2023-12-31T23:59:59Z",
        "modifiedAt": "2024-01-01T00:00:00Z",
    }
    inputs.add_run(
        "conversations", "2024-01-31", [{"id": 1, **times}, {"id": 2, "mailboxId": 5}]
    )
    requests = {
        "updated": ConversationFilter(month=12, year=2023),
        "modified": ConversationFilter(month=12, year=2023, date_field="modifiedAt"),
        "mailbox": ConversationFilter(month=12, mailbox=5),
    }
    result_df = conversations_by_filter(spark, inputs.dir, requests)
    assert rows(result_df, "request", "id") == [("mailbox", 2), ("updated", 1)]


def test_sql_extract_queries_tables_and_propagates_errors(spark, inputs):
    inputs.add("shops", {"id": 3})
    assert rows(
        warehouse_sql_extract(spark, inputs.dir, "SELECT id + 1 AS n FROM shops")
    ) == [(4,)]
    with pytest.raises(AnalysisException):
        warehouse_sql_extract(spark, inputs.dir, "SELECT nothing FROM shops")


def test_page_validation_counts_errors_and_quarantines_raw_pages(spark, inputs, target):
    partial = '[{"id": "1"}, {"id'
    inputs.add_run(
        "survey_people", "2024-01-31", [{"id": "1"}, {"id": "1"}, {}], [], partial, None
    )
    inputs.add_run("unknown_endpoint", "2024-01-31", partial)
    counts = validate_api_pages(spark, inputs.dir, target).drop("run_at")
    assert rows(counts) == [("survey_people", 4, 2, 1, 3, 1, 1)]
    assert rows(Store(spark, target).read(UNREADABLE_PAGES), "body") == [
        (None,),
        (partial,),
    ]


def test_late_cart_line_merges_two_stored_sessions(spark, inputs, target):
    def ingest_lines(*offsets: int) -> list[tuple]:
        start = to_epoch_seconds("2024-01-31 23:30")
        lines = [
            {"id": offset, "cart_id": 1, "date_changed": start + offset}
            for offset in offsets
        ]
        inputs.add("cart_products", *lines)
        return rows(stream_cart_sessions(spark, inputs.dir, target), "lines")

    assert ingest_lines(0, 3_600, 5_401) == [(1,), (1,), (1,)]
    assert ingest_lines(1_800) == [(1,), (3,)]


def test_opens_match_sends_out_of_order_and_across_partitions(spark, inputs, target):
    def ingest_events(*events: tuple[str, int]) -> list[tuple]:
        sunday_night = to_epoch_seconds("2024-01-28 23:00") * 1_000
        email = POLL | {"recipient": "a@test.example", "email_campaign_id": 1}
        inputs.add(
            "email_events",
            *(
                email | {"event_type": kind, "created": sunday_night + ms}
                for kind, ms in events
            ),
        )
        return rows(stream_send_to_open(spark, inputs.dir, target), "millis_to_open")

    day_ms = DAY * 1_000
    assert ingest_events(("OPEN", day_ms)) == []
    assert ingest_events(("SENT", 0), ("SENT", -1)) == [(None,), (day_ms,)]
    assert ingest_events(("OPEN", day_ms // 2), ("SENT", 0)) == [
        (day_ms // 2,),
        (day_ms // 2 + 1,),
    ]
