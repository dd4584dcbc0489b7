"""Paid advertising cost and performance reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import DEFAULT_AS_OF, to_epoch_seconds
from basketline.functions.amounts import MONEY_TYPE, money_total, coalesce_zero, total
from basketline.functions.times import epoch_to_date
from basketline.operators.columns import union_all
from basketline.operators.merge import get_latest_month_rows
from basketline.operators.runs import RUN_COLUMN
from basketline.plans.carts import get_delivered_carts
from basketline.plans.sync import reports
from basketline.scratch import materialize, new_scratch_path
from basketline.sources.delimited import read_delimited, write_delimited
from basketline.sources.landed import (
    Layout,
    filter_files_by_prefix,
    filter_valid_lines,
    read_report,
)
from basketline.sources.tables import Tables

CRITERIA_FOLDER = "criteria/"
CRITERION_COLUMN_TYPES = {
    "campaign_id": "bigint",
    "ad_group_id": "bigint",
    "criterion_id": "bigint",
    "criteria_type": "string",
    "criteria": "string",
    "final_urls": "string",
}
CRITERIA_LAYOUT = Layout(
    leading_lines=1,
    cells={
        "day": "date",
        **CRITERION_COLUMN_TYPES,
        "impressions": "bigint",
        "clicks": "bigint",
        "cost": MONEY_TYPE,
    },
)


def ad_criteria_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int | None = 7,
) -> DataFrame:
    """Aggregate impressions, clicks and cost per ad criterion, with a summary row per account.

    Covers the last ``days`` full days before ``as_of``, or all days if ``days`` is ``None``. The
    report is written as CSV under ``target``, then read back and returned.
    """
    files = filter_files_by_prefix(
        Tables(spark, data_dir)["landed_files"], CRITERIA_FOLDER
    )
    lines = filter_valid_lines(read_report(files, CRITERIA_LAYOUT))
    if days is not None:
        lines = lines.filter(
            F.datediff(epoch_to_date(F.lit(to_epoch_seconds(as_of))), "day").between(
                1, days
            )
        )

    group_cols = ["account_id", *CRITERION_COLUMN_TYPES]
    report = (
        lines.groupingSets([group_cols, ["account_id"]], *group_cols)
        .agg(
            (F.grouping_id() != 0).alias("is_summary"),
            total("impressions").alias("impressions"),
            total("clicks").alias("clicks"),
            money_total("cost").alias("cost"),
        )
        .select(
            "account_id",
            "is_summary",
            *CRITERION_COLUMN_TYPES,
            "impressions",
            "clicks",
            "cost",
        )
    )
    path = f"{target or new_scratch_path(spark, 'reports')}/ad_criteria"
    write_delimited(report, path, ",")
    return read_delimited(spark, path, report.schema, ",")


def daily_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ad spend, web sessions, new customers and cost per new customer.

    Only days with ad spend are included. Report metrics match what the loads write to the daily
    tables.
    """
    tables = Tables(spark, data_dir)
    files = filter_files_by_prefix(tables["landed_files"])
    routed_files = materialize(reports.route_files(files))

    def aggregate_daily(
        dataset: reports.Dataset, input_col: str, output_col: str
    ) -> DataFrame:
        return (
            filter_valid_lines(
                reports.read_selected_lines(files, routed_files, dataset)
            )
            .groupBy("account_id", RUN_COLUMN, F.col(dataset.date).alias("report_date"))
            .agg(
                F.lit(dataset.name).alias("dataset"), total(input_col).alias(output_col)
            )
        )

    daily_metrics = union_all(
        [
            aggregate_daily(reports.SEARCH_ADS, "cost", "search_cost"),
            aggregate_daily(reports.SOCIAL_ADS, "cost", "social_cost"),
            aggregate_daily(reports.WEB_ANALYTICS, "sessions", "web_sessions"),
        ],
    )
    daily_spend = (
        get_latest_month_rows(
            materialize(daily_metrics), ["account_id", "dataset"], "report_date"
        )
        .groupBy("report_date")
        .agg(
            F.count(F.coalesce("search_cost", "social_cost")).alias("ad_reports"),
            money_total("search_cost").alias("search_cost"),
            money_total("social_cost").alias("social_cost"),
            total("web_sessions").alias("web_sessions"),
        )
        .filter(F.col("ad_reports") > 0)
        .drop("ad_reports")
    )
    new_customers = (
        get_delivered_carts(tables, "user_id")
        .groupBy("user_id")
        .agg(epoch_to_date(F.min("date_delivered")).alias("report_date"))
        .groupBy("report_date")
        .agg(F.count("*").alias("new_customers"))
    )
    total_cost = (F.col("search_cost") + F.col("social_cost")).cast("double")
    return daily_spend.join(new_customers, "report_date", "left").withColumns(
        {
            "new_customers": coalesce_zero("new_customers"),
            "cost_per_customer": total_cost / F.col("new_customers"),
        }
    )
