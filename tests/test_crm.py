"""Edge-case tests for the CRM feeds' business rules, with hand-computed expected values.

All customers and addresses are synthetic.
"""

from decimal import Decimal
from pathlib import Path

import pytest

from basketline.clock import DAY, HOUR
from basketline.plans.crm import (
    abandoned,
    contacts,
    customers,
    geography,
    history,
    referrals,
)
from basketline.plans.crm.export import export_crm_feeds, export_feeds
from basketline.plans.crm.modes import Mode
from basketline.plans.crm.orders import (
    delivered_orders_feed,
    delivered_orders_incremental,
)
from basketline.plans.crm.profiles import (
    PROFILE_COLUMNS,
    customer_profile_feed,
    customer_profile_incremental,
)
from tests.support import to_epoch_seconds, parse_timestamp, rows

NOW = to_epoch_seconds("2024-01-31 12:30")


def user(user_id: int, **fields) -> dict:
    return {"id": user_id, "email": f"user{user_id}@test.example", **fields}


def cart(
    cart_id: int, user_id: int = 1, status: str | None = "delivered", **fields
) -> dict:
    return {"id": cart_id, "user_id": user_id, "status": status, **fields}


def test_postal_codes_are_zero_padded_or_null_if_invalid(spark, inputs):
    cases = [
        ("Spain", " 8001 ", "08001"),
        ("España", "28001", "28001"),
        *(
            ("Spain", code, None)
            for code in ("", "0999", "28A01", "100000", "2800-1", "8001\n")
        ),
        ("Romania", "10011", "010011"),
        ("Romania", "123456789", "456789"),
        ("Romania", "1234567890", None),
        ("Hungary", " 1011", " 1011"),
        ("spain", "8001", "8001"),
    ]
    inputs.add(
        "postalcodes",
        *(
            {"id": n, "country": case[0], "postal_code": case[1]}
            for n, case in enumerate(cases)
        ),
    )
    cleaned_rows = rows(
        geography.clean_postal_codes(spark, inputs.dir), "id", "postal_code"
    )
    assert [code for _, code in cleaned_rows] == [case[2] for case in cases]


def test_missing_country_is_inferred_from_city(spark, inputs):
    known_locations = [
        ("Vigo", "España"),
        ("Vigo", "Singapur"),
        ("Bucharest", "Peru"),
        (None, "Peru"),
    ]
    locations = [
        *known_locations,
        ("Vigo", None),
        ("Bucharest", None),
        (None, None),
        ("Lugo", None),
    ]
    inputs.add(
        "postalcodes",
        *(
            {"id": n, "city": loc[0], "country": loc[1]}
            for n, loc in enumerate(locations)
        ),
    )
    countries = rows(geography.clean_postal_codes(spark, inputs.dir), "id", "country")
    assert [country for _, country in countries[len(known_locations) :]] == [
        "Spain",
        "Romania",
        "",
        "",
    ]


def test_cart_geography_falls_back_to_user_address(spark, inputs):
    inputs.add(
        "postalcodes",
        {"id": 1, "postal_code": "8001", "area_name": "ES"},
        {"id": 2, "postal_code": "10011", "country": "Romania", "area_name": "RO"},
        {"id": 3, "postal_code": "10011", "country": "Romania", "area_name": "Cluj"},
    )
    inputs.add(
        "shops", {"id": 1, "is_active": 1, "postal_codes": ["08001", "08001", None]}
    )
    inputs.add("shops", {"id": 2, "is_active": 0, "postal_codes": ["10011"]})
    inputs.add("app_users", user(1, postalcode_id=1))
    inputs.add("carts", cart(1), cart(2, postalcode_id=2), cart(3, postalcode_id=3))
    inputs.add(
        "carts", cart(4, status="deleted"), cart(5, status=None), cart(6, user_id=9)
    )
    assert rows(geography.cart_geography(spark, inputs.dir)) == [
        (1, 1, "ES", "Spain", "08001", True),
        (2, 1, "RO", "Romani", "10011", False),
        (3, 1, "Bucharest", "Romania", "010011", False),
    ]


def test_service_flags_at_boundary_values(spark, inputs):
    def make_slot_fields(checkout_time: str, start_time: str) -> dict:
        timestamps = (
            to_epoch_seconds(f"2024-01-01 {time}")
            for time in (checkout_time, start_time)
        )
        return dict(zip(("finish_datetime", "slot_start"), timestamps, strict=True))

    unchanged, rescheduled = (
        {"previous_start": 1, "new_start": start} for start in (1, 2)
    )
    inputs.add("app_users", user(1))
    inputs.add(
        "carts",
        cart(
            1,
            **make_slot_fields("10:59", "13:00"),
            problem_types=["late", "x"],
            reassignments=[unchanged],
        ),
        cart(
            2,
            **make_slot_fields("10:00", "12:59"),
            problem_types=[None, " "],
            reassignments=[unchanged, rescheduled],
        ),
        cart(3, date_delivered=5, slot_finish=5, problem_types=["", None]),
        cart(4, status="paid", date_delivered=4, slot_finish=5),
    )
    inputs.add(
        "cart_products", *({"id": n, "cart_id": 4, "incidents": n} for n in range(3))
    )
    assert rows(history.cart_service_flags(spark, inputs.dir).drop("user_id")) == [
        (1, False, None, True, False, False, False),
        (2, True, None, False, True, False, True),
        (3, None, False, False, False, False, False),
        (4, False, True, False, False, True, False),
    ]


def test_totals_and_orders_feed_handle_null_amounts_differently(spark, inputs):
    inputs.add("app_users", user(1), user(2))
    inputs.add(
        "carts",
        cart(1, 1, total_price=50, delivery_price=5, delivery_price_discount=0),
        cart(2, 2, shopper_total_price=40, delivery_price_discount=0),
    )
    columns = ("user_id", "price", "discount", "gmv")
    assert rows(customers.customer_totals(spark, inputs.dir), *columns) == [
        (1, 5, 0, 5),
        (2, 40, 0, 40),
    ]
    assert rows(delivered_orders_feed(spark, inputs.dir), *columns) == [
        (1, 55, 0, 55),
        (2, None, 0, None),
    ]


def test_multiple_shopper_bills_duplicate_cart_row(spark, inputs):
    inputs.add("app_users", user(1))
    inputs.add(
        "carts", cart(1, shopper_total_price=0.08), cart(2), cart(3, status="started")
    )
    inputs.add("carts", cart(4, shopper_id=7, shopper_total_price=0.01))
    bills = [(1, 7, 2), (2, 7, 4), (3, 8, 5)]
    inputs.add(
        "shopper_bills",
        *(
            {"id": n, "cart_id": 4, "shopper_id": shopper_id, "rating": rating}
            for n, shopper_id, rating in bills
        ),
    )
    inputs.add("coupons", {"id": 1, "code": "A9"}, {"id": 2, "code": "A10"})
    inputs.add("cart_coupons", *({"cart_id": 4, "coupon_id": n} for n in (1, 2, 2)))

    ranked_df = history.ranked_customer_carts(spark, inputs.dir)
    assert rows(ranked_df, "cart_id", "rank_delivered", "rank_expected") == [
        (1, 4, 5),
        (2, 3, 4),
        (3, 5, 3),
        (4, 1, 1),
        (4, 1, 1),
    ]
    totals_df = customers.customer_totals(spark, inputs.dir)
    assert rows(totals_df, "ors", "gmv", "avg_cart") == [
        (4, Decimal("0.10"), Decimal("0.03"))
    ]
    last_order_df = customers.customer_last_order(spark, inputs.dir)
    assert rows(last_order_df, "cart_id", "coupon_code", "last_rating") == [
        (4, "A9", 4)
    ]


def test_days_without_orders_uses_sentinel_after_100_days(spark, inputs):
    inputs.add("app_users", user(1), user(2), user(3))
    inputs.add(
        "carts",
        cart(1, 1, date_delivered=to_epoch_seconds("2023-10-23 00:00")),
        cart(2, 2, date_delivered=to_epoch_seconds("2023-10-22 23:59")),
        cart(3, 3, "started"),
    )
    totals_df = customers.customer_totals(spark, inputs.dir)
    assert rows(totals_df, "user_id", "ors", "last_order_date", "days_without_ors") == [
        (1, 1, to_epoch_seconds("2023-10-23") * 1_000, 100),
        (2, 1, to_epoch_seconds("2023-10-22") * 1_000, 999),
        (3, 0, None, 999),
    ]


def test_null_expected_delivery_time_ranks_as_latest(spark, inputs):
    inputs.add("app_users", user(1), user(2))
    inputs.add("shops", {"id": 1, "company_name": "Lidl"})
    inputs.add(
        "carts",
        cart(1, 1, "canceled"),
        cart(
            2,
            1,
            shop_id=1,
            expected_delivering_time=NOW,
            date_delivered=2,
            slot_finish=1,
        ),
        cart(3, 2, "started", shop_id=1, problem_types=["late"]),
    )
    flag_columns = (
        "last_canceled",
        "last_not_otd",
        "last_order_incidence",
        "last_with_markup",
    )
    assert rows(
        customers.customer_order_flags(spark, inputs.dir), "user_id", *flag_columns
    ) == [
        (1, True, True, False, False),
        (2, False, False, False, None),
    ]


def test_top_raters_uses_latest_ratings(spark, inputs):
    ratings_by_user = {1: [1, 1, 5], 2: [5, 5, 4], 3: [1, 5, 5, None], 4: [5]}
    inputs.add("carts", *(cart(n, n, "deleted") for n in ratings_by_user))
    inputs.add(
        "shopper_bills",
        *(
            {"id": 10 * n - day, "cart_id": n, "rating": rating, "bill_date": day * DAY}
            for n, ratings in ratings_by_user.items()
            for day, rating in enumerate(ratings)
        ),
    )
    third_day_ms = 2 * DAY * 1_000
    assert rows(customers.top_raters(spark, inputs.dir)) == [
        (1, third_day_ms),
        (3, third_day_ms),
        (4, 0),
    ]
    assert rows(customers.top_raters(spark, inputs.dir, last_n=2)) == [
        (3, third_day_ms)
    ]


def test_referrals_exclude_self_referrals_and_handle_cycles(spark, inputs):
    week_ago = to_epoch_seconds("2024-01-24")
    redemptions = [
        (1, 1, NOW),
        (2, 1, week_ago - 1),
        (3, 2, week_ago),
        (4, 5, 1),
        (5, 4, 1),
        (5, 1, 2),
    ]
    inputs.add("app_users", *map(user, range(1, 6)))
    inputs.add(
        "coupons",
        *({"id": n, "user_id": n, "coupon_type": "person"} for n in range(1, 6)),
    )
    inputs.add(
        "carts",
        *(
            cart(n, redemption[0], date_delivered=redemption[2])
            for n, redemption in enumerate(redemptions)
        ),
    )
    inputs.add(
        "cart_coupons",
        *(
            {"cart_id": n, "coupon_id": redemption[1]}
            for n, redemption in enumerate(redemptions)
        ),
    )

    assert rows(referrals.recent_referrals(spark, inputs.dir)) == [
        (2, week_ago * 1_000)
    ]
    assert rows(referrals.referral_chains(spark, inputs.dir)) == [
        (1, None, 1, 0),
        (2, 1, 1, 1),
        (3, 2, 1, 2),
        (4, 5, None, None),
        (5, 4, None, None),
    ]


def test_duplicate_contacts_match_transitively_and_ignore_placeholders(spark, inputs):
    inputs.add(
        "app_users",
        user(1, phone="+34 600-1"),
        user(2, phone="346001", email="Shared@test.example "),
        user(3, phone="000", email="shared@test.example"),
        user(4, phone="000", email=" "),
        user(5, email=" "),
        user(6, email="346001"),
    )
    assert rows(contacts.duplicate_contacts(spark, inputs.dir)) == [
        *((user_id, 1, 3) for user_id in (1, 2, 3)),
        *((user_id, user_id, 1) for user_id in (4, 5, 6)),
    ]


def test_multiple_wallets_duplicate_profile_only_for_customers_with_carts(
    spark, inputs
):
    inputs.add(
        "app_users",
        user(1),
        user(2, email=""),
        user(3, email=None),
        user(4, surname=" Z "),
    )
    inputs.add("carts", cart(1, 1), cart(3, 3), cart(4, 4))
    coupons = [
        (1, "person"),
        (1, "person"),
        (2, "person"),
        (2, "person"),
        (4, "Person"),
    ]
    inputs.add(
        "coupons",
        *(
            {"id": n, "user_id": user_id, "coupon_type": coupon_type, "pending": 10 + n}
            for n, (user_id, coupon_type) in enumerate(coupons)
        ),
    )
    columns = ("user_id", "wallet", "ors", "express", "days_without_ors", "full_name")
    assert rows(customer_profile_feed(spark, inputs.dir), *columns) == [
        (1, 10, 1, False, 999, ""),
        (1, 11, 1, False, 999, ""),
        (2, 0, None, None, 999, ""),
        (4, 0, 1, False, 999, "Z"),
    ]


@pytest.mark.parametrize(
    ("mode", "shopped", "visited", "ordered"),
    [
        (None, "2024-03-10 03:00", "2024-03-10 03:00", "2024-03-10 08:00"),
        ("day", "2024-03-09 00:00", "2024-03-09 09:00", "2024-03-09 09:45"),
        ("month", "2024-02-09 00:00", "2024-02-09 09:00", "2024-02-09 09:45"),
    ],
)
def test_modes_apply_exact_cutoffs_and_keep_lifetime_totals(
    spark, inputs, mode, shopped, visited, ordered
):
    shopped = to_epoch_seconds(shopped)
    visited = to_epoch_seconds(visited)
    ordered = to_epoch_seconds(ordered)
    inputs.add("app_users", user(1), user(2), user(3, last_access=visited), user(5))
    inputs.add(
        "app_users", user(4, last_access=visited - 1, date_registered=shopped - 1)
    )
    inputs.add(
        "carts",
        cart(1, 1, date_delivered=0),
        cart(2, 1, "started", last_update=shopped),
        cart(3, 2, "started", last_update=shopped - 1),
        cart(4, 2, "deleted", last_update=shopped),
        cart(5, 5, date_delivered=ordered),
        cart(6, 5, last_update=ordered - 1, date_delivered=ordered - 1),
    )
    as_of = parse_timestamp("2024-03-10 09:45")
    profiles_df = customer_profile_incremental(spark, inputs.dir, as_of, mode)
    assert rows(profiles_df, "user_id", "ors") == [(1, 1), (3, None), (5, 2)]
    assert rows(
        delivered_orders_incremental(spark, inputs.dir, as_of, mode), "cart_id"
    ) == [(5,)]


def test_abandoned_carts_feed_lists_eight_items_of_latest_cart_if_open(spark, inputs):
    inputs.add("app_users", user(1), user(2))
    inputs.add(
        "carts",
        cart(1, 1, "started", last_update=NOW - 3 * HOUR),
        cart(2, 1, "deleted", last_update=NOW - HOUR),
        cart(3, 2, "started", last_update=NOW - 3 * HOUR),
        cart(4, 2, "delivered", last_update=NOW),
    )
    inputs.add(
        "shop_products", {"id": 1, "picture_id": 1, "picture": "abc.png"}, {"id": 2}
    )
    line_items = [(1, 1), (2, 1), (4, 2), (3, 2), *[(3, 1)] * 9]
    inputs.add(
        "cart_products",
        *(
            dict(
                id=n,
                cart_id=cart_id,
                product_shop_id=listing_id,
                quantity=n,
                date_changed=n % 5 or None,
            )
            for n, (cart_id, listing_id) in enumerate(line_items)
        ),
    )
    feed_df = abandoned.abandoned_carts_feed(spark, inputs.dir, picture_base="base/")
    quantity_columns = [f"quantity_{position}" for position in range(1, 9)]
    assert rows(
        feed_df, "user_id", "total_products", "picture_8", *quantity_columns
    ) == [(2, 9, "base/ab/abc.png", 10, 5, 9, 4, 8, 12, 7, 11)]


def test_missing_or_unknown_mode_defaults_to_incremental():
    assert [Mode(None), Mode("weekly"), Mode("day")] == [Mode.INCREMENTAL] * 2 + [
        Mode.DAY
    ]


def test_export_overwrites_existing_files(spark, inputs, target):
    inputs.add("app_users", user(1, first_name='A, "B"\nC'))
    inputs.add("carts", cart(1), cart(2))
    summary_columns = ("feed", "row_count", "user_count")
    assert rows(export_feeds(spark, inputs.dir, target, "all"), *summary_columns) == [
        ("abandoned_carts_data", 0, 0),
        ("carts_data", 2, 1),
        ("users_data", 1, 1),
    ]
    export_feeds(spark, inputs.dir, target)
    file_contents = [
        file.read_text() for file in Path(target, "users_data").glob("*.csv")
    ]
    assert file_contents == [",".join(PROFILE_COLUMNS) + "\n"]


def test_multi_mode_export_matches_single_mode_exports(spark, inputs, tmp_path):
    cutoffs = (
        "01-01 00:00",
        "01-01 12:30",
        "01-30 00:00",
        "01-30 12:00",
        "01-30 12:30",
    )
    timestamps = [
        None,
        NOW,
        *(
            to_epoch_seconds(f"2024-{cutoff}") - offset
            for cutoff in cutoffs
            for offset in (0, 1)
        ),
    ]
    users, carts = [user(1), user(1), user(2)], [cart(1, None, last_update=NOW)]
    for n, timestamp in zip(range(10, 1_000, 10), timestamps, strict=False):
        users += [user(n), user(n + 1), user(n + 2)]
        users += [
            user(n + 3, last_access=timestamp),
            user(n + 4, date_registered=timestamp),
        ]
        carts += [
            cart(n, n, last_update=timestamp),
            cart(n + 1, n + 1, date_delivered=timestamp),
        ] * 2
        carts += [cart(n + 2, n + 2, "started", last_update=timestamp)]
    inputs.add("app_users", *users)
    inputs.add("carts", *carts)
    inputs.add("shop_products", {"id": 1, "picture_id": 1})
    line_items = (
        {"id": n, "cart_id": c["id"], "product_shop_id": 1} for n, c in enumerate(carts)
    )
    inputs.add("cart_products", *line_items)
    # Customer 1 referred an order today; customer 2's referral predates the daily feed's cutoff.
    inputs.add(
        "coupons", *({"id": n, "user_id": n, "coupon_type": "person"} for n in (1, 2))
    )
    inputs.add(
        "cart_coupons", {"cart_id": 21, "coupon_id": 1}, {"cart_id": 71, "coupon_id": 2}
    )

    def read_exported_rows(export_dir: Path) -> list[tuple[str, str]]:
        files = export_dir.glob("*/*.csv")
        return sorted(
            (f.parent.name, row)
            for f in files
            for row in f.read_text().splitlines()[1:]
        )

    summary_df = export_crm_feeds(spark, inputs.dir, str(tmp_path / "together"))
    assert min(rows(summary_df, "row_count")) > (0,)
    for mode in Mode:
        export_feeds(spark, inputs.dir, str(tmp_path / mode), mode)
        assert read_exported_rows(tmp_path / "together" / mode) == read_exported_rows(
            tmp_path / mode
        )
