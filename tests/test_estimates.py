"""Tests that compare the approximate aggregation jobs with exact results."""

import math

import pytest

from basketline.plans.marketing.campaigns import approx_weekly_email_reach
from basketline.plans.sales.products import approx_frequent_products
from basketline.plans.sales.retailers import PERCENTILES, approx_basket_percentiles
from basketline.sql_specs import build_sql_spec
from tests.support import to_epoch_seconds, rows, run_sql


@pytest.fixture(params=["sample", "crowded"])
def data_dir(request, spark, sample_dir, inputs) -> str:
    """Provide the sample data, or synthetic tables whose cardinality far exceeds sketch capacity."""
    if request.param == "sample":
        return sample_dir("sf0.1")
    expressions_by_table = {
        "cart_products": [
            "id",
            "nullif(bigint(exp(rand(1) * 14)), 2) AS product_shop_id",
        ],
        "carts": [
            "id",
            "'delivered' AS status",
            "exp(randn(2) + 3)::decimal(18,2) AS total_price",
        ],
        "email_events": [
            f"{to_epoch_seconds('2024-01-01')} * 1000L + id * 3000 AS created",
            "concat(' Person', bigint(rand(3) * 200000), '@test.example') AS recipient",
            "'OPEN' AS event_type",
        ],
    }
    for table, expressions in expressions_by_table.items():
        synthetic_df = spark.range(300_000).selectExpr(*expressions)
        synthetic_df.write.mode("append").parquet(f"{inputs.dir}/{table}.parquet")
    return inputs.dir


def test_weekly_reach_is_within_five_percent(spark, data_dir):
    exact_rows = rows(run_sql(build_sql_spec("exact_weekly_email_reach"), data_dir))
    approx_rows = rows(approx_weekly_email_reach(spark, data_dir))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows] != []
    for (*_, approx_reach), (*_, exact_reach) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert abs(approx_reach - exact_reach) <= max(2, 0.05 * exact_reach)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_rows = rows(run_sql(build_sql_spec("sorted_basket_values"), data_dir))
    approx_rows = rows(approx_basket_percentiles(spark, data_dir))
    assert (
        [row[:3] for row in approx_rows]
        == [(*row[:2], len(row[2])) for row in exact_rows]
        != []
    )
    for row, (*_, values) in zip(approx_rows, exact_rows, strict=True):
        assert list(row[3:]) == sorted(row[3:])
        for percentile, estimate in zip(PERCENTILES, row[3:], strict=True):
            min_rank = max(1, math.floor((percentile - 0.5) / 100 * len(values)))
            max_rank = math.ceil((percentile + 0.5) / 100 * len(values))
            assert estimate in values[min_rank - 1 : max_rank]


def test_finds_all_frequent_products_with_bounded_count_error(spark, data_dir):
    sql = "SELECT product_shop_id AS id, count(*) FROM cart_products GROUP BY 1"
    exact_counts = {
        listing_id: count
        for listing_id, count in rows(run_sql(sql, data_dir))
        if listing_id
    }
    exact_total = sum(exact_counts.values())
    approx_rows = rows(approx_frequent_products(spark, data_dir))

    reported_ids = {listing_id for listing_id, _, _ in approx_rows}
    assert reported_ids >= {
        listing_id
        for listing_id, count in exact_counts.items()
        if count >= 0.001 * exact_total
    }
    assert len(reported_ids) == len(approx_rows) > 0
    for listing_id, approx_count, total_lines in approx_rows:
        assert total_lines == exact_total
        assert (
            exact_counts[listing_id]
            >= 0.0005 * exact_total
            >= abs(approx_count - exact_counts[listing_id])
        )
