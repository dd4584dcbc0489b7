"""Export the feeds as delimited files for the CRM to import."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import DEFAULT_AS_OF, to_epoch_seconds
from basketline.operators.columns import union_all
from basketline.plans.crm.abandoned import (
    PICTURE_BASE_URL,
    abandoned_carts,
    abandoned_carts_per_mode,
)
from basketline.plans.crm.modes import Mode
from basketline.plans.crm.orders import (
    delivered_orders,
    build_order_feed,
    orders_per_mode,
)
from basketline.plans.crm.profiles import customer_profiles, profiles_per_mode
from basketline.scratch import materialize, new_scratch_path
from basketline.session import run_in_parallel
from basketline.sources.delimited import read_delimited, write_delimited
from basketline.sources.tables import Tables

# The first day of order history stored in the CRM.
ORDER_HISTORY_START = datetime(2021, 2, 26, tzinfo=UTC)


def export_feeds(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    mode: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    picture_base: str = PICTURE_BASE_URL,
) -> DataFrame:
    """Write the three CRM feeds for one mode as CSV directories under ``target``.

    A missing or unknown mode defaults to incremental, and a rerun overwrites the previous files.
    Returns the row and distinct user counts per feed, read back from the written files.
    """
    tables, mode = Tables(spark, data_dir), Mode(mode)
    target = target or new_scratch_path(spark, "feeds")
    feed_builders = {
        "carts_data": delivered_orders,
        "abandoned_carts_data": partial(abandoned_carts, picture_base=picture_base),
        "users_data": customer_profiles,
    }

    def build_and_export(feed_name: str) -> DataFrame:
        return _export_feed(
            feed_builders[feed_name](tables, as_of, mode), target, mode, feed_name
        )

    return union_all(run_in_parallel(spark, build_and_export, feed_builders))


def _export_feed(df: DataFrame, target: str, mode: Mode, feed_name: str) -> DataFrame:
    """Write one feed, then read it back to count its rows and distinct users."""
    path = f"{target}/{feed_name}"
    write_delimited(df, path, ",")
    return read_delimited(df.sparkSession, path, df.schema, ",").agg(
        F.lit(mode.value).alias("mode"),
        F.lit(feed_name).alias("feed"),
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
    )


def export_crm_feeds(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the three CRM feeds in every mode, with one directory per mode under ``target``."""
    tables, target = Tables(spark, data_dir), target or new_scratch_path(spark, "feeds")
    feed_builders = {
        "carts_data": orders_per_mode,
        "abandoned_carts_data": abandoned_carts_per_mode,
        "users_data": profiles_per_mode,
    }

    def build_and_export(feed_name: str) -> DataFrame:
        feeds_by_mode = feed_builders[feed_name](tables, as_of)
        return union_all(
            _export_feed(feeds_by_mode[mode], f"{target}/{mode}", mode, feed_name)
            for mode in Mode
        )

    return union_all(run_in_parallel(spark, build_and_export, feed_builders))


def append_order_feed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: datetime = ORDER_HISTORY_START,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the tab-separated order feed from ``start`` and append the incremental export.

    Returns the row count and maximum GMV per cart in the written feed.
    """
    tables = Tables(spark, data_dir)
    path = f"{target or new_scratch_path(spark, 'feeds')}/carts_data"
    history_df = build_order_feed(tables, to_epoch_seconds(start))
    write_delimited(history_df, path)
    write_delimited(
        delivered_orders(tables, as_of, Mode.INCREMENTAL), path, append=True
    )
    return (
        read_delimited(spark, path, history_df.schema)
        .groupBy("cart_id")
        .agg(F.count("*").alias("copies"), F.max("gmv").alias("gmv"))
    )
