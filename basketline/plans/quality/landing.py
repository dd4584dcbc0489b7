"""Pre-load validation of landed API pages and report files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.operators.columns import union_all
from basketline.plans.sync.loading import BAD_LINES, UNREADABLE_PAGES
from basketline.plans.sync.reports import AD_DATASETS, WEB_ANALYTICS
from basketline.scratch import materialize
from basketline.sources.endpoints import ENDPOINTS
from basketline.sources.landed import bad_lines, filter_files_by_prefix
from basketline.sources.pages import parse_record_array
from basketline.sources.store import Store
from basketline.sources.tables import Tables


def validate_api_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count unreadable pages, empty pages and missing or duplicate IDs per endpoint and run.

    Unreadable pages are written unchanged to the quarantine table under ``target``.
    """
    record_ids = [
        F.when(
            F.col("endpoint") == endpoint.name,
            parse_record_array(endpoint.only())["id"].cast("array<string>"),
        )
        for endpoint in ENDPOINTS
    ]
    is_unreadable = F.col("ids").isNull()
    pages = materialize(
        Tables(spark, data_dir)["api_pages"]
        .filter(F.col("endpoint").isin([endpoint.name for endpoint in ENDPOINTS]))
        .withColumn("ids", F.coalesce(*record_ids))
        .withColumn("body", F.when(is_unreadable, F.col("body")))
    )
    store = Store(spark, target)
    store.replace(UNREADABLE_PAGES, pages.filter(is_unreadable))
    store.commit()

    is_record = F.col("index").isNotNull()
    return (
        pages.select(
            "endpoint",
            "run_at",
            is_unreadable.alias("unreadable"),
            F.posexplode_outer("ids").alias("index", "id"),
        )
        .groupBy("endpoint", "run_at")
        .agg(
            F.count_if(~is_record | (F.col("index") == 0)).alias("pages"),
            F.count_if("unreadable").alias("unreadable_pages"),
            F.count_if(~is_record & ~F.col("unreadable")).alias("empty_pages"),
            F.count_if(is_record).alias("records"),
            F.count_if(is_record & F.isnull("id")).alias("missing_ids"),
            (F.count("id") - F.count_distinct("id")).alias("repeated_ids"),
        )
    )


def quarantine_report_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine all invalid lines in the ad and web reports, including those a load would skip."""
    landed_files = Tables(spark, data_dir)["landed_files"]
    bad_line_dfs = [
        bad_lines(dataset.read(filter_files_by_prefix(landed_files, dataset.prefix)))
        for dataset in (*AD_DATASETS, WEB_ANALYTICS)
    ]
    store = Store(spark, target)
    store.replace(BAD_LINES, union_all(bad_line_dfs))
    store.commit()
    return store.read(BAD_LINES)
