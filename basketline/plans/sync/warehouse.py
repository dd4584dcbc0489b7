"""Run all warehouse loads as a single job."""

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.amounts import total
from basketline.operators.columns import union_all
from basketline.operators.runs import count_rows_per_run
from basketline.plans.sync import applicants, calls, emails, reports, support, surveys
from basketline.plans.sync.loading import count_pages_per_run
from basketline.plans.sync.progress import Progress
from basketline.session import run_in_parallel
from basketline.sources.store import Store
from basketline.sources.tables import Tables

# Maps each standalone load job to its tables and primary metric column.
PARTS = {
    "sync_calls": ([calls.CALLS], "duration"),
    "sync_survey_responses": ([surveys.RESPONSES], "score"),
    "survey_change_log": ([surveys.CHANGES], "score_new"),
    "sync_survey_people": ([surveys.PEOPLE], None),
    "refresh_mailboxes": ([support.MAILBOXES], None),
    "sync_support_conversations": ([support.CONVERSATIONS], None),
    "support_backlog_snapshots": ([support.BACKLOG], None),
    "sync_email_campaigns": ([emails.CAMPAIGNS], None),
    "sync_email_marketing": ([emails.EVENTS], None),
    "sync_applicants": ([applicants.APPLICANTS], None),
    "load_ad_costs": ([dataset.table for dataset in reports.AD_DATASETS], "clicks"),
    "load_app_reports": (
        [dataset.table for dataset in reports.APP_DATASETS],
        "event_count",
    ),
    "load_web_analytics": ([reports.WEB_ANALYTICS.table], "sessions"),
}
_PAGE_SYNCS = (
    calls.CALL_SYNC,
    *surveys.SURVEY_SYNCS,
    support.MAILBOX_SYNC,
    support.CONVERSATION_SYNC,
)


def load_warehouse(store: Store, tables: Tables) -> None:
    """Load new data from all sources in parallel and commit all tables at once."""
    pages = tables["api_pages"]
    landed_files = tables["landed_files"]
    page_counts = count_pages_per_run(pages, emails.CAMPAIGN_SYNC, *_PAGE_SYNCS)

    # These run sequentially because they share the quarantine table, which a late report rewrites.
    def load_reports_and_emails() -> None:
        reports.load_reports(store, landed_files, reports.DATASETS)
        listing_counts = page_counts[emails.CAMPAIGN_SYNC.name]
        emails.load_emails(store, tables, with_leftovers=True, listings=listing_counts)

    def load_applicants() -> None:
        progress = Progress(
            store, applicants.APPLICANTS.name, files=count_rows_per_run(landed_files)
        )
        if progress.pending:
            applicants.replace_applicants(store, landed_files)
            progress.record()

    page_loads = [
        partial(sync.apply, store, pages, page_counts[sync.name])
        for sync in _PAGE_SYNCS
    ]
    run_in_parallel(
        store.spark, call, [load_reports_and_emails, load_applicants, *page_loads]
    )
    store.commit()


def refresh_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh all sixteen warehouse tables, regardless of the order in which input arrived.

    Returns one row per load with its row count and the ``total`` of its primary metric, if any.
    """
    store = Store(spark, target)
    load_warehouse(store, Tables(spark, data_dir))
    return union_all(
        union_all(map(store.read, tables)).agg(
            F.lit(name).alias("load_name"),
            F.count("*").alias("row_count"),
            (total(metric) if metric else F.lit(None)).cast("bigint").alias("total"),
        )
        for name, (tables, metric) in PARTS.items()
    )
