"""Synthetic input tables with a high rate of nulls, ties, duplicates and boundary values."""

import json
from datetime import UTC, datetime
from random import Random

from basketline.clock import DAY, HOUR
from tests.support import InputTables, to_epoch_seconds, parse_timestamp

RUNS = ("2024-01-26 12:30", "2024-01-29 00:00", "2024-01-30 20:00", "2024-01-31 12:30")
CUTOFFS = """
    2021-02-26T00 2023-10-23T00 2023-11-01T00 2023-12-01T00 2024-01-01T00 2024-01-01T12:30
    2024-01-21T00 2024-01-24T00 2024-01-26T00 2024-01-27T00 2024-01-29T12 2024-01-30T00
    2024-01-30T12 2024-01-30T12:30 2024-01-31T00 2024-01-31T06 2024-01-31T11
""".split()
TIMES = [
    to_epoch_seconds(cutoff) + offset for cutoff in CUTOFFS for offset in (-1, 0, 1)
]
TEXTS = ["", " ", "a", "A", "ñ 😀", 'a, "b"|c\\', "two\r\nlines", "null"]
AMOUNTS = [0, 0.01, -3, 12.5, 99.99]
PHONES = ["", "000 000", "anonymous", "+1 11", "111", *(f"22-{n}" for n in range(200))]
EMAILS = ["", " ", "A@test.example ", *(f"{name}@test.example" for name in "abcdefg")]
POSTAL_CODES = [
    "",
    "8001",
    " 08001",
    "08001",
    "999",
    "10011",
    "010011",
    "28A01",
    "1234567",
]


def share_choices(choices, field_names: str) -> dict:
    """Map each whitespace-separated field name to the same choices."""
    return dict.fromkeys(field_names.split(), choices)


class EdgeCaseGenerator:
    """Populates all input tables, with about 10% null values and some orphaned foreign keys."""

    def __init__(self, seed: int):
        self._random = Random(seed)

    def fill(self, inputs: InputTables) -> None:
        self._add_commerce(inputs)
        for run_index, run_at in enumerate(RUNS):
            self._add_pages(inputs, run_at)
            self._add_events(inputs, run_at)
            for account_id in range(3):
                inputs.add_files(run_at, self._reports(run_index), account_id)
        for account_id in range(12):
            inputs.add_files(RUNS[-1], self._applicant_exports(), account_id)
        for run_at in RUNS:
            self._add_campaign_pages(inputs, run_at)

    def _pick(self, choices):
        return None if self._random.random() < 0.1 else self._random.choice(choices)

    def _records(self, count: int, **fields) -> list[dict]:
        return [
            {name: self._pick(choices) for name, choices in fields.items()}
            for _ in range(count)
        ]

    def _add_commerce(self, inputs: InputTables) -> None:
        def add_rows(table: str, count: int, **fields) -> None:
            records = self._records(count, **fields)
            inputs.add(
                table, *({"id": n, **record} for n, record in enumerate(records))
            )

        user_ids = [*[1] * 80, *range(205)]
        cart_ids = [*[1] * 100, *range(620)]
        flags = [True, False]
        postalcode_ids = range(32)
        shopper_ids = range(3)
        reassignments = [
            self._records(n % 3, previous_start=[1], new_start=[1, 2]) for n in range(9)
        ]
        add_rows(
            "postalcodes",
            30,
            postal_code=POSTAL_CODES,
            city=["Vigo", "Bucharest", ""],
            country=[None, "Spain", "España", "Romania", "Singapur", "Hungary", ""],
            area_name=[None, "ES", "RO", "HU", "Cluj", "Vigo"],
        )
        add_rows(
            "shops",
            6,
            company_id=range(3),
            company_name=["Lidl", "lidl", "Makro", ""],
            is_active=[0, 1, 1],
            postal_codes=[[], [None, "08001", "08001"], ["8001", "010011", ""]],
        )
        add_rows(
            "app_users",
            200,
            postalcode_id=postalcode_ids,
            email=EMAILS * 3 + [f"{n}@test.example" for n in range(200)],
            phone=PHONES[:5] * 5 + PHONES,
            **share_choices(TEXTS, "first_name surname locale"),
            **share_choices(flags, "email_subscribed email_verified"),
            **share_choices([-1, *TIMES], "date_joined date_registered last_access"),
        )
        add_rows(
            "carts",
            600,
            cash_order_id=range(200),
            user_id=user_ids,
            shop_id=range(7),
            shopper_id=shopper_ids,
            postalcode_id=postalcode_ids,
            status=[
                *["delivered"] * 5,
                "started",
                "started",
                "deleted",
                "canceled",
                "Delivered",
            ],
            reassignments=reassignments,
            problem_types=[[], [], [None], [""], [" "], ["late", "x"], ["Late", None]],
            **share_choices(TEXTS[:3], "currency device_method"),
            **share_choices(range(3), "num_products num_products_taken"),
            **share_choices(
                AMOUNTS, "total_price total_price_discount shopper_total_price"
            ),
            **share_choices(AMOUNTS, "delivery_price delivery_price_discount"),
            **share_choices(TIMES, "date_started last_update expected_delivering_time"),
            **share_choices(
                TIMES, "date_delivered finish_datetime slot_start slot_finish"
            ),
        )
        text_fields = share_choices(TEXTS, "product_name picture")
        add_rows(
            "shop_products", 30, product_id=range(20), picture_id=[1], **text_fields
        )
        add_rows(
            "cart_products",
            2_500,
            cart_id=cart_ids,
            product_shop_id=range(32),
            total_price=AMOUNTS,
            quantity=range(-1, 3),
            date_changed=TIMES[30:],
            incidents=[*[0] * 9, 1, -1],
        )
        add_rows(
            "shopper_bills",
            900,
            cart_id=cart_ids,
            shopper_id=shopper_ids,
            rating=[1, 5],
            bill_date=TIMES,
        )
        add_rows(
            "coupons",
            150,
            user_id=user_ids,
            coupon_type=["person", "person", "Person", "promo"],
            pending=AMOUNTS,
            **share_choices(TEXTS, "code currency"),
        )
        inputs.add(
            "cart_coupons",
            *self._records(600, cart_id=cart_ids, coupon_id=range(155)) * 2,
        )

    def _add_events(self, inputs: InputTables, run_at: str) -> None:
        ages = [0, 4 * HOUR, DAY, DAY + 4 * HOUR, 2 * DAY, 3 * DAY]
        events = self._records(
            700,
            id=TEXTS,
            created=[
                (to_epoch_seconds(run_at[:10]) - age) * 1_000 + ms
                for age in ages
                for ms in (-1, 0, 1)
            ],
            recipient=EMAILS[:6],
            event_type=[
                "SENT",
                "SENT",
                "OPEN",
                "OPEN",
                "CLICK",
                "DELIVERED",
                "BOUNCE",
                "open",
            ],
            email_campaign_id=[1, 1, 1, *range(12)],
        )
        inputs.add(
            "email_events",
            *(event | {"run_at": parse_timestamp(run_at)} for event in events),
        )

    def _add_pages(self, inputs: InputTables, run_at: str) -> None:
        def add_endpoint_pages(
            endpoint: str, records_key: str | None, count: int, **fields
        ) -> None:
            pages = [self._records(size, **fields) for size in (count, count, 0)]
            bodies = [
                json.dumps({records_key: page} if records_key else page)
                for page in pages
            ]
            inputs.add_run(
                endpoint, run_at, *bodies, bodies[0][:-1], '{"error": "busy"}', None
            )

        nested_values = [
            [],
            {},
            {"id": 1, "name": "ñ 😀"},
            {"id": 2},
            [{"question": "q", "text": 'a"\n'}],
        ]
        iso_timestamps = [
            datetime.fromtimestamp(time, UTC).strftime("%FT%TZ") for time in TIMES
        ]
        string_ids = [str(n) for n in range(40)]
        add_endpoint_pages(
            "calls",
            "calls",
            60,
            id=range(200),
            direction=["inbound", "inbound", "outbound"],
            started_at=TIMES,
            answered_at=[None, TIMES[-9], TIMES[-1]],
            duration=range(3),
            raw_digits=PHONES[:6],
            status=TEXTS,
            **share_choices(nested_values, "tags number user"),
        )
        add_endpoint_pages(
            "survey_responses",
            None,
            50,
            id=string_ids,
            survey_type=["csat", "nps", "nps", "other"],
            score=range(11),
            comment=[*TEXTS, "😀" * 500],
            created_at=TIMES,
            updated_at=TIMES[:2],
            person_properties=self._records(
                30, company=TEXTS[:3], order_id=["01", *string_ids]
            ),
            additional_answers=[
                [],
                nested_values[-1],
                [{"text": "null"}, {"question": "later"}],
            ],
        )
        add_endpoint_pages(
            "survey_people", None, 10, id=string_ids, name=TEXTS, created_at=TIMES
        )
        add_endpoint_pages(
            "conversations",
            None,
            50,
            id=range(150),
            mailboxId=[101, 102, 103],
            status=["active", "active", "pending", "closed", "Active"],
            subject=TEXTS,
            tags=nested_values,
            primaryCustomer=self._records(9, id=[1], email=EMAILS),
            customerWaitingSince=self._records(60, time=iso_timestamps),
            **share_choices(iso_timestamps, "userUpdatedAt modifiedAt"),
        )
        add_endpoint_pages("mailboxes", "mailboxes", 2, id=[101, 102], name=TEXTS)
        add_endpoint_pages(
            "marketing_emails",
            "objects",
            2,
            id=range(5),
            created=[0, 1_001],
            name=["✈ a", "b"],
            allEmailCampaignIds=[[], [1, 1, None], *([1, n] for n in range(11))],
        )

    def _add_campaign_pages(self, inputs: InputTables, run_at: str) -> None:
        campaigns = self._records(
            6, id=range(14), appName=TEXTS, lastUpdatedTime=[0, 1_001]
        )
        inputs.add_run(
            "campaign_list", run_at, {"campaigns": campaigns}, {"campaigns": {}}, None
        )
        counters = [
            {},
            {"sent": 3, "Open": 1},
            {"open": None, "click": 0, "bounce": 2, "x": 1},
        ]
        details = self._records(6, id=range(14), name=TEXTS, counters=counters)
        inputs.add_run("campaign_details", run_at, *details, details, '{"id": 1}]', "")

    def _lines(self, *columns: list[str], separator: str = ",") -> str:
        """Generate delimited rows from per-column choices, some with an extra or missing field."""
        lines = [[self._pick(choices) or "" for choices in columns] for _ in range(14)]
        lines += [lines[0], lines[0][1:], [*lines[0], "1"], [""]]
        self._random.shuffle(lines)
        return self._random.choice(["\n", "\r\n"]).join(map(separator.join, lines))

    def _reports(self, run_index: int) -> dict[str, str | None]:
        dates = ["2023-12-30", "2023-12-31", "2023-02-29", "2024-01-24", "2024-01-31"][
            : 2 + run_index
        ]
        names = ['"a, ""b"""', " a", '""', "\\"]
        numbers = [*["1", '"20"', "007"] * 3, "-1"]
        costs = [*["1.5", "2", "0.01"] * 3, "1.005"]
        files = {"facebook/z/": None} if run_index == 0 else {}
        for file_name in (f"{run_index}a.csv", f"{run_index}B.csv"):
            section_header = f"# Fecha de inicio: {self._random.choice(dates).replace('-', '')}\n\nhead\n"
            sections = [
                section_header + self._lines(numbers, numbers) + "\n" for _ in range(2)
            ]
            ads_csv = self._lines(dates, names, numbers, numbers, costs)
            criteria_csv = self._lines(
                dates, *[["1"]] * 3, *[names] * 3, numbers, numbers, costs
            )
            event_columns = [
                [f"{to_epoch_seconds('2024-01-29')}000", "x"],
                names,
                EMAILS[:5],
                ["OPEN"],
                numbers,
            ]
            files |= {
                f"adwords/{file_name}": "\n\nhead\n" + ads_csv,
                f"facebook/{file_name}": self._pick(["\nhead\n" + ads_csv]),
                f"GoogleAnalytics/{file_name}": "\n" * 7
                + self._lines(dates, names, numbers),
                f"firebase/{file_name}": "".join(sections),
                f"firebase/session_start{file_name}": "head\n"
                + self._lines(numbers, numbers, dates),
                f"criteria/{file_name}": "head\n" + criteria_csv,
                f"email/{file_name}": "head\n"
                + self._lines(*event_columns, separator="|"),
                f"processed_files/adwords/{file_name}": "\n\nhead\n" + ads_csv,
            }
        return files

    def _applicant_exports(self) -> dict[str, str | None]:
        values = [
            "",
            "NA",
            "BCN",
            "Madrid ",
            "madrid ",
            "adwords",
            '"a,\n""b"""',
            '"N/A"',
        ]
        lines = [",".join(self._random.choices(values, k=6)) for _ in range(20)]
        header = (
            self._pick(["notes,id,name,city,Utm source,Como conocido"])
            or "a,b,c,d,e,id"
        )
        paths = ["exports/a", "exports/b"]
        manifest_entries = self._records(
            2, state=["finished", "failed"], file_url=paths
        )
        return {
            "exports/manifest.json": self._pick(
                [json.dumps({"timestamped_exports": manifest_entries})]
            ),
            "exports/a": "\n".join([header, *lines, lines[0]]),
            "exports/b": self._pick(["\r\n".join([header, *lines[:5], ""])]),
        }
