"""API endpoint definitions and the record schemas of their JSON pages."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

# Type marker for a nested value that is stored as a compact JSON string.
JSON = "json"


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint and the schema of its records.

    ``array_field`` names the field holding a page's records; if ``None``, the body is the array.
    If ``lone_record`` is set, the body is instead a single record, which must have an id.
    ``fields`` maps names to Spark types. A ``timestamp`` may be epoch seconds or an ISO string.
    """

    name: str
    array_field: str | None
    fields: Mapping[str, str]
    key: tuple[str, ...] = ("id",)
    lone_record: bool = False

    def only(self, *field_names: str) -> "Endpoint":
        """Return a copy with only the key and ``field_names``, so the parser skips the rest."""
        return replace(
            self, fields={name: self.fields[name] for name in (*self.key, *field_names)}
        )


CALLS = Endpoint(
    "calls",
    "calls",
    {
        "id": "bigint",
        "direct_link": "string",
        "direction": "string",
        "status": "string",
        "missed_call_reason": "string",
        "started_at": "timestamp",
        "answered_at": "timestamp",
        "ended_at": "timestamp",
        "duration": "int",
        "voicemail": "string",
        "recording": "string",
        "asset": "string",
        "raw_digits": "string",
        "user": JSON,
        "contact": JSON,
        "archived": "boolean",
        "assigned_to": JSON,
        "tags": JSON,
        "transferred_to": JSON,
        "teams": JSON,
        "cost": "string",
        "comments": JSON,
        "number": JSON,
    },
)

SURVEY_RESPONSES = Endpoint(
    "survey_responses",
    None,
    {
        "id": "string",
        "person": "string",
        "survey_type": "string",
        "score": "int",
        "comment": "string",
        "permalink": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "person_properties": "map<string, string>",
        "notes": JSON,
        "tags": JSON,
        "additional_answers": JSON,
    },
    key=("id", "survey_type"),
)

SURVEY_PEOPLE = Endpoint(
    "survey_people",
    None,
    {
        "id": "string",
        "name": "string",
        "email": "string",
        "created_at": "timestamp",
        "last_sent_at": "timestamp",
        "last_responded_at": "timestamp",
        "next_survey_scheduled_at": "timestamp",
    },
)

_PARTICIPANT_SCHEMA = (
    "struct<id: bigint, type: string, first: string, last: string, email: string>"
)

CONVERSATIONS = Endpoint(
    "conversations",
    None,
    {
        "id": "bigint",
        "mailboxId": "bigint",
        "createdBy": _PARTICIPANT_SCHEMA,
        "closedByUser": _PARTICIPANT_SCHEMA,
        "customerWaitingSince": "struct<time: timestamp>",
        "number": "bigint",
        "preview": "string",
        "primaryCustomer": _PARTICIPANT_SCHEMA,
        "source": "struct<type: string, via: string>",
        "state": "string",
        "status": "string",
        "subject": "string",
        "tags": JSON,
        "type": "string",
        "userUpdatedAt": "timestamp",
        "modifiedAt": "timestamp",
    },
)

MAILBOXES = Endpoint(
    "mailboxes", "mailboxes", {"id": "bigint", "name": "string", "email": "string"}
)

MARKETING_EMAILS = Endpoint(
    "marketing_emails",
    "objects",
    {
        "ab": "boolean",
        "analyticsPageType": "string",
        "created": "bigint",
        "fromName": "string",
        "name": "string",
        "id": "bigint",
        "campaign": "string",
        "campaignName": "string",
        "allEmailCampaignIds": "array<bigint>",
    },
)

# Pages from the next two endpoints are stored in the campaign_pages table.
CAMPAIGN_LIST = Endpoint(
    "campaign_list",
    "campaigns",
    {"id": "bigint", "appName": "string", "lastUpdatedTime": "bigint"},
)

CAMPAIGN_LOOKUPS = Endpoint(
    "campaign_details",
    None,
    {
        "id": "bigint",
        "contentId": "bigint",
        "name": "string",
        "subject": "string",
        "type": "string",
        "numIncluded": "bigint",
        "counters": JSON,
    },
    lone_record=True,
)

# Event pages are flattened into the email_events table at ingestion.
EMAIL_EVENTS = Endpoint(
    "email_events",
    "events",
    {
        "id": "string",
        "created": "bigint",
        "recipient": "string",
        "type": "string",
        "emailCampaignId": "bigint",
    },
)

# Endpoints whose pages are stored in the api_pages table.
ENDPOINTS = (
    CALLS,
    CONVERSATIONS,
    MAILBOXES,
    MARKETING_EMAILS,
    SURVEY_PEOPLE,
    SURVEY_RESPONSES,
)
