"""Test that polled events are joined to their campaigns only once. All addresses are synthetic."""

from basketline.plans.sync import emails
from tests.support import make_email_event, rows


def test_cursors_and_new_events_reuse_cached_polled_events(
    spark, inputs, target, monkeypatch
):
    cache_states = []
    original_poll_cursors = emails.poll_cursors

    def spy_poll_cursors(polled_df, latest_stored):
        cache_states.append(polled_df.is_cached)
        return original_poll_cursors(polled_df, latest_stored)

    monkeypatch.setattr(emails, "poll_cursors", spy_poll_cursors)
    inputs.add_run(
        "marketing_emails", "2024-01-01", {"objects": [{"allEmailCampaignIds": [1]}]}
    )
    for run_at in ("2024-01-20", "2024-01-21"):
        inputs.add(
            "email_events",
            *[make_email_event(run_at, "2024-01-19", id="twice")] * 2,
            make_email_event(run_at, None, id="undated"),
            make_email_event(run_at, "2024-01-19", id="unaddressed", recipient=None),
            make_email_event(
                run_at, "2024-01-19", id="no campaign", email_campaign_id=None
            ),
        )
        stored_df = emails.sync_email_events(spark, inputs.dir, target)
    assert rows(stored_df, "id") == [("twice",)] * 2 + [("unaddressed",)] * 2 + [
        ("undated",)
    ]
    assert cache_states == [True, True]
