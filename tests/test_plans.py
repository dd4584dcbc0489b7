"""Tests for physical plan properties that determine whether a job scales."""

import re
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from basketline.catalog import discover_jobs
from basketline.operators.joins import (
    anti_join,
    tiled_join,
    skew_safe_left_join,
    join_aggregate,
)
from basketline.operators.merge import get_rows_to_insert, upsert
from basketline.operators.nearest import asof_join_forward
from basketline.operators.pairs import find_frequent_pairs
from basketline.operators.ranking import rank_per_group
from basketline.operators.repeats import repeat_rows
from basketline.operators.runs import high_water_marks
from basketline.operators.versions import build_version_history, version_changes
from basketline.plans.crm.export import export_crm_feeds, export_feeds
from basketline.plans.crm.orders import (
    delivered_orders_feed,
    delivered_orders_incremental,
)
from basketline.plans.crm.profiles import customer_profile_feed
from basketline.plans.crm.referrals import recent_referrals
from basketline.plans.models.recommendations import product_recommendations
from basketline.plans.sync import (
    applicants,
    emails,
    reports,
    support,
    surveys,
    warehouse,
)
from basketline.plans.sync.reports import WEB_ANALYTICS
from basketline.sources.endpoints import CALLS
from basketline.sources.landed import filter_valid_lines
from basketline.sources.pages import get_latest_records
from basketline.sources.store import Store
from basketline.sources.tables import Tables
from tests.support import to_epoch_seconds, make_email_event, rows

NUM_ROWS = 120_000


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toArrow()[
        "task"
    ]
    return max(entry["counts"].as_py() for entry in partition_ids.value_counts()) / len(
        partition_ids
    )


def iter_plan_nodes(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield every node of a physical plan, including those inside AQE query stages."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(plan.plan())
    for index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(index))


def groups_per_task(collected_df: DataFrame) -> float:
    """Return the highest mean group count per task across a collected DataFrame's hash aggregates."""
    return max(
        node.metrics().apply("numOutputRows").value()
        / max(node.execute().getNumPartitions(), 1)
        for node in iter_plan_nodes(collected_df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "HashAggregate"
    )


@pytest.fixture
def broadcast_sources(monkeypatch) -> set[str]:
    """Capture the names of tables broadcast by any write; intermediate results appear as ``step``."""
    sources = set()

    def wrap_write(write: Callable) -> Callable:
        def capture_and_write(writer: DataFrameWriter, path: str) -> None:
            for node in iter_plan_nodes(
                writer._df._jdf.queryExecution().executedPlan()
            ):
                if node.nodeName() == "BroadcastExchange":
                    sources.update(
                        re.findall(r"/(\w+)(?:\.parquet|-\w{32})\]", node.toString())
                    )
            write(writer, path)

        return capture_and_write

    for file_format in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            wrap_write(getattr(DataFrameWriter, file_format)),
        )
    return sources


@pytest.fixture
def task_rows(monkeypatch) -> int:
    """Lower ``ROWS_PER_TASK`` so that a small input requires many tasks."""
    for module in ("joins", "pairs"):
        monkeypatch.setattr(f"basketline.operators.{module}.ROWS_PER_TASK", 4_000)
    return 4_000


@pytest.fixture(autouse=True)
def unabridged_plans(with_settings):
    with_settings(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        }
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate result and table written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


@pytest.fixture
def collected_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every collected DataFrame."""
    plans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect

    def capture_and_collect(df: DataFrame) -> list:
        plans.append(get_executed_plan(df))
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", capture_and_collect)
    return plans


def find_plan_lines(plans: list[str], pattern: str) -> list[str]:
    """Return the lines of ``plans`` that match a regex, such as the path of a scanned table."""
    return [
        line for plan in plans for line in plan.splitlines() if re.search(pattern, line)
    ]


@pytest.fixture
def skewed(spark, with_settings) -> DataFrame:
    """Return a DataFrame with a third of its rows on one key, and have Spark plan it as a large table."""
    with_settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(NUM_ROWS, numPartitions=16).select(
        key.alias("key"), F.col("id").alias("second")
    )


def test_join_aggregate_avoids_skew_of_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(counts_df, "key", "left")) > 1 / 3
    assert largest_task_share(join_aggregate(skewed, counts_df, ["key"])) < 0.1


def test_left_join_handles_right_side_skew(spark, skewed):
    joined_df = skew_safe_left_join(spark.range(NUM_ROWS).toDF("key"), skewed, ["key"])
    assert largest_task_share(joined_df) < 0.1


def test_anti_join_handles_skewed_key(skewed):
    assert (
        largest_task_share(anti_join(skewed, skewed.where("key % 2 = 1"), ["key"]))
        < 0.1
    )


def test_backlog_merge_handles_skewed_key(skewed):
    batch_df = skewed.withColumn("run_at", F.timestamp_seconds(F.col("second") % 2))
    target_df = skewed.where("key % 2 = 1")
    assert largest_task_share(get_rows_to_insert(target_df, batch_df, ["key"])) < 0.1
    assert largest_task_share(upsert(target_df, batch_df, ["key"])) < 0.1
    assert (
        largest_task_share(build_version_history(skewed, batch_df, ["key"], "second"))
        < 0.1
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ranking_distributes_large_group_across_partitions(skewed, keys):
    assert (
        largest_task_share(rank_per_group(skewed, keys, F.col("second"), "rank")) < 0.15
    )


def test_many_to_many_join_distributes_output_across_partitions(
    spark, skewed, with_settings
):
    with_settings({"spark.sql.adaptive.enabled": "false"})
    left_df = spark.range(20).select(F.lit(0).alias("key"), F.col("id").alias("first"))
    joined_df = tiled_join(left_df, skewed, ["key"])
    assert joined_df.distinct().count() == joined_df.count() == 20 * NUM_ROWS // 3
    assert largest_task_share(joined_df) < 0.1


def test_change_log_handles_skewed_key(spark, skewed, with_settings):
    with_settings({"spark.sql.adaptive.enabled": "false"})
    target_df = spark.range(20).selectExpr("0L AS key", "id AS second", "1 AS version")
    batch_df = skewed.withColumns(
        {"version": F.lit(2), "run_at": F.timestamp_seconds(F.lit(0))}
    )
    history_df = build_version_history(target_df, batch_df, ["key"], "version")
    changes_df = version_changes(
        history_df, ["key"], "version", {"second": F.col("second")}
    )
    assert largest_task_share(changes_df) < 0.1


def test_repeat_rows_distributes_copies_across_partitions(spark, skewed):
    counts_df = spark.range(3).withColumn(
        "times", F.when(F.col("id") == 0, NUM_ROWS).otherwise(1)
    )
    repeated_df = repeat_rows(counts_df, F.col("times"), NUM_ROWS)
    assert repeated_df.count() == NUM_ROWS + 2
    assert largest_task_share(repeated_df) < 0.1


def test_pair_counting_parallelism_scales_with_pair_count(spark, task_rows):
    items_df = spark.range(3_000).selectExpr(
        "id DIV 100 AS basket", "id % 1000 AS item"
    )
    pairs_df = find_frequent_pairs(items_df, 3)
    assert rows(pairs_df, "together") == [(3,)] * (10 * 100 * 99 // 2)
    assert groups_per_task(pairs_df) <= task_rows


def test_hot_item_pairs_are_counted_exactly_once(spark, task_rows):
    items_expr = "explode(if(id < 3, array(1, 2, 3), array(1, 3))) AS item"
    num_baskets = task_rows + 1
    assert rows(
        find_frequent_pairs(
            spark.range(num_baskets).selectExpr("id AS basket", items_expr), 3
        )
    ) == [
        (1, 2, 3, num_baskets, 3),
        (1, 3, num_baskets, num_baskets, num_baskets),
        (2, 3, 3, 3, num_baskets),
    ]


def test_recommendation_scoring_parallelism_scales_with_candidate_count(
    spark, inputs, task_rows
):
    # Customer 0 buys each group of 30 products three times. Everyone else buys one product.
    product_groups = [range(start, start + 30) for start in range(0, 300, 30)]
    baskets = [(0, group) for group in product_groups * 3] + [
        (n, [n % 300]) for n in range(1, 3_001)
    ]
    cart_lines = [
        (cart, product)
        for cart, (_, products) in enumerate(baskets)
        for product in products
    ]
    delivered_fields = {
        "status": "delivered",
        "date_delivered": to_epoch_seconds("2023-11-01"),
    }
    inputs.add(
        "carts",
        *(
            {"id": n, "user_id": b[0], **delivered_fields}
            for n, b in enumerate(baskets)
        ),
    )
    inputs.add("shop_products", *({"id": n, "product_id": n} for n in range(300)))
    inputs.add(
        "cart_products",
        *(
            {"id": n, "cart_id": c, "product_shop_id": p}
            for n, (c, p) in enumerate(cart_lines)
        ),
    )

    def get_related_products(product: int) -> list[int]:
        return [other for other in product_groups[product // 30] if other != product]

    result_df = product_recommendations(spark, inputs.dir)
    assert rows(result_df) == [
        (user, position, product)
        for user in range(1, 3_001)
        for position, product in enumerate(get_related_products(user % 300)[:8], 1)
    ]
    assert groups_per_task(result_df) <= task_rows


def test_asof_join_handles_skewed_key(skewed):
    matched_df = asof_join_forward(
        skewed, skewed.withColumn("match", F.col("second")), ["key"], 600
    )
    assert largest_task_share(matched_df) < 0.1


@pytest.mark.parametrize(
    "name",
    [
        "customer_profile_feed",
        "delivered_orders_feed",
        "abandoned_carts_feed",
        "audit_references",
        "campaigns_newest_first",
        "email_order_attribution",
        "products_bought_together",
        "applicant_sources_by_city",
        "customer_contact_timeline",
        "refresh_warehouse",
    ],
)
def test_jobs_use_equi_joins_and_no_python_udfs(spark, sample_dir, written_plans, name):
    plan = get_executed_plan(
        discover_jobs()[name](spark, sample_dir("sf0.01"))
    ) + "".join(written_plans)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan
    )


def test_referral_cutoff_is_pushed_down_to_carts_scan(spark, sample_dir):
    plan = get_executed_plan(recent_referrals(spark, sample_dir("sf0.001")))
    assert (
        f"GreaterThanOrEqual(date_delivered,{to_epoch_seconds('2024-01-24')})" in plan
    )


def test_incremental_cutoff_is_pushed_down_to_carts_scan(
    spark, sample_dir, written_plans
):
    delivered_orders_incremental(spark, sample_dir("sf0.001"))
    (plan,) = find_plan_lines(written_plans, "/carts.parquet")
    assert (
        f"GreaterThanOrEqual(last_update,{to_epoch_seconds('2024-01-31 11:00')})"
        in plan
    )
    assert "EqualTo(status,delivered)" in plan


def test_profile_feed_scans_cart_products_once_with_column_pruning(spark, sample_dir):
    plan = get_executed_plan(customer_profile_feed(spark, sample_dir("sf0.001")))
    (scan,) = (line for line in plan.splitlines() if "cart_products.parquet" in line)
    assert (
        "GreaterThan(incidents,0)" in scan
        and "struct<cart_id:bigint,incidents:int>" in scan
    )


def test_totals_and_last_order_share_one_carts_scan(spark, sample_dir):
    plan = get_executed_plan(customer_profile_feed(spark, sample_dir("sf0.001")))
    (scan,) = find_plan_lines(
        [plan], "/carts.parquet.*(shopper_total_price|device_method)"
    )
    assert "shopper_total_price" in scan and "device_method" in scan


def test_order_feed_scans_carts_and_bills_once_and_shuffles_orders_at_most_twice(
    spark, sample_dir, written_plans, with_settings
):
    # Only the two static lookup tables, shops and postal codes, are below this threshold.
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    plan = get_executed_plan(delivered_orders_feed(spark, sample_dir("sf0.1")))
    for table in ("carts", "shopper_bills"):
        assert len(find_plan_lines([plan, *written_plans], f"/{table}.parquet")) == 1
    assert plan.partition("/carts.parquet")[0].count("Exchange") <= 2


@pytest.fixture
def recent_orders(inputs) -> str:
    """Return an input directory with two synthetic customers, each with a recent delivery."""
    delivered_fields = {
        "status": "delivered",
        "last_update": to_epoch_seconds("2024-01-31 12:00"),
    }
    inputs.add("app_users", *({"id": n, "email": f"{n}@test.example"} for n in (1, 2)))
    inputs.add("carts", *({"id": n, "user_id": n, **delivered_fields} for n in (1, 2)))
    return inputs.dir


def test_full_export_broadcasts_only_lookup_tables_and_recent_carts(
    spark, recent_orders, broadcast_sources
):
    export_feeds(spark, recent_orders, mode="all")
    assert broadcast_sources == {"postalcodes", "shops", "step"}


def test_large_incremental_export_broadcasts_only_lookup_tables(
    spark, recent_orders, broadcast_sources, monkeypatch
):
    monkeypatch.setattr("basketline.operators.joins.MAX_BROADCAST_ROWS", 1)
    row_counts = rows(
        export_feeds(spark, recent_orders, mode="month"), "feed", "row_count"
    )
    assert row_counts == [
        ("abandoned_carts_data", 0),
        ("carts_data", 2),
        ("users_data", 2),
    ]
    assert broadcast_sources == {"postalcodes", "shops"}


def test_export_in_all_modes_builds_each_full_feed_once(
    spark, recent_orders, written_plans, monkeypatch
):
    original_write = DataFrameWriter.csv

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        written_plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "csv", capture_and_write)
    export_crm_feeds(spark, recent_orders)
    assert len(find_plan_lines(written_plans, "/shop_products.parquet")) == 1
    # One scan for the full feed, and one filtered to changed records for the incremental feed.
    assert len(find_plan_lines(written_plans, "/cart_products.parquet.*incidents")) == 2
    assert (
        len(find_plan_lines(written_plans, "/shopper_bills.parquet.*shopper_id"))
        == 2 * 2
    )


def test_applicant_file_text_scans_push_down_path_filter(
    spark, sample_dir, written_plans
):
    applicants.sync_applicants(spark, sample_dir("sf0.01"))
    text_scans = find_plan_lines(
        written_plans, "landed_files.parquet.*ReadSchema.*file_text"
    )
    assert (
        text_scans
        == find_plan_lines(text_scans, r"(EqualTo|LessThanOrEqual)\(file_path,exports/")
        != []
    )


def test_warehouse_counts_pages_of_all_endpoints_in_one_scan(
    spark, inputs, collected_plans
):
    warehouse.load_warehouse(Store(spark), Tables(spark, inputs.dir))
    assert len(find_plan_lines(collected_plans, "/api_pages.parquet")) == 1


def test_app_tables_share_one_read_of_source_files(spark, inputs):
    # The reports are synthetic, and each ends with a deliberately malformed line.
    report_names = ("session_start", "ecomerce_purchase", "other")
    files = {
        f"firebase/{name}.csv": f"\n0,{n},2024-01-01\nbad"
        for n, name in enumerate(report_names)
    }
    inputs.add_files("2024-01-02", files)
    written_tables = []
    store = Store(spark, on_written=lambda table: written_tables.append(table.name))
    reports.load_reports(
        store, Tables(spark, inputs.dir)["landed_files"], reports.APP_DATASETS
    )

    counts = [
        rows(store.read(dataset.table), "event_count")
        for dataset in reports.APP_DATASETS
    ]
    assert counts == [[(0,)], [(1,)], [(2,)]]
    assert (
        written_tables.count("bad_lines"),
        store.read(reports.BAD_LINES).count(),
    ) == (1, 3)


def test_change_log_compares_only_edited_responses(spark, inputs, monkeypatch):
    compared_ids = []

    def capture_and_compare(history_df: DataFrame, *args) -> DataFrame:
        compared_ids.extend(rows(history_df, "id"))
        return version_changes(history_df, *args)

    monkeypatch.setattr(surveys, "version_changes", capture_and_compare)
    for day in (1, 2):
        versions = [
            ("edited", day),
            ("edited", day),
            ("same", 1),
            ("undated", None),
            (None, day),
        ]
        page = [
            {"id": i, "survey_type": "nps", "updated_at": v, "score": day}
            for i, v in versions
        ]
        inputs.add_run("survey_responses", f"2024-01-0{day}", page)
    change_log_df = surveys.survey_change_log(spark, inputs.dir)
    assert rows(change_log_df, "id", "score_old", "score_new") == [("edited", 1, 2)] * 4
    assert compared_ids == [("edited",)] * 4


def test_email_sync_prunes_stored_events_older_than_polled_events(
    spark, inputs, target, written_plans
):
    inputs.add_run(
        "marketing_emails", "2024-01-01", {"objects": [{"allEmailCampaignIds": [1]}]}
    )
    inputs.add(
        "email_events",
        *(make_email_event("2024-01-20", f"2024-01-{day:02}") for day in (2, 10, 19)),
    )
    emails.sync_email_events(spark, inputs.dir, target)
    inputs.add(
        "email_events",
        *(make_email_event("2024-01-21", f"2024-01-18 {hour}:00") for hour in (19, 20)),
    )
    emails.sync_email_events(spark, inputs.dir, target)

    event_scans = find_plan_lines(written_plans, "/events/")
    assert event_scans and all(
        "GreaterThanOrEqual(created,2024-01-18 20:00" in scan for scan in event_scans
    )
    assert {
        week for scan in event_scans for week in re.findall(r"period=(\d+)", scan)
    } == {"20240115"}


def test_find_closable_conversations_scans_only_recent_partitions(
    spark, inputs, target
):
    days = [
        "2020-05-01",
        "2022-01-01",
        "2023-12-31",
        "2024-01-28",
        "2024-01-29",
        "2024-02-01",
    ]
    waiting_since = ({"time": f"{day}T00:00:00Z"} for day in days)
    conversations = [
        {"status": "active", "customerWaitingSince": since} for since in waiting_since
    ]
    inputs.add_run("conversations", "2024-02-01", conversations)
    support.sync_support_conversations(spark, inputs.dir, target)

    closable_df = support.find_closable_conversations(
        Store(spark, target), datetime(2024, 2, 2, 12, tzinfo=UTC)
    )
    months = {re.search(r"period=(\d+)", file)[1] for file in closable_df.inputFiles()}
    assert (closable_df.count(), months) == (2, {"20240101", "20240201"})
    assert "EqualTo(status,active)" in get_executed_plan(closable_df)


def test_pages_are_parsed_once_and_partially_deduplicated_before_single_shuffle(
    spark, inputs
):
    plan = get_executed_plan(
        get_latest_records(Tables(spark, inputs.dir)["api_pages"], CALLS)
    )
    assert plan.count("from_json(") == plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_report_lines_are_split_once_without_shuffle(spark, inputs):
    plan = get_executed_plan(
        filter_valid_lines(
            WEB_ANALYTICS.read(Tables(spark, inputs.dir)["landed_files"])
        )
    )
    assert plan.count("regexp_extract_all(") == plan.count("split(") == 1
    assert "Exchange" not in plan


def test_high_water_marks_scale_to_many_runs_without_shuffle_or_per_run_branches(spark):
    hour = F.col("id")
    polled_df = spark.range(20_000).select(
        F.timestamp_micros(hour * 3_600_000_001).alias("run_at"),
        F.when(hour % 2 == 0, hour).alias("created"),
        F.greatest(hour - 1 - (hour - 1) % 2, F.lit(5)).alias("expected"),
    )
    joined_df = polled_df.join(
        high_water_marks(polled_df, "created", stored=5), "run_at"
    )
    assert joined_df.where("mark = expected").count() == 20_000
    assert (
        "hashpartitioning" not in get_executed_plan(joined_df)
        and get_executed_plan(joined_df).count("WHEN") < 5
    )
