"""Ad hoc extracts: SQL over the input and loaded tables, and filtered support conversations."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.catalog import discover_tables
from basketline.operators.columns import flatten, union_all
from basketline.sources.endpoints import CONVERSATIONS
from basketline.sources.folders import list_names
from basketline.sources.pages import get_latest_records
from basketline.sources.store import Store, Table
from basketline.sources.tables import Tables

# Temp views are session-scoped, so a query must resolve its views before another replaces them.
_TEMP_VIEW_LOCK = Lock()

CARTS_BY_RETAILER_AND_STATUS_SQL = """
    SELECT
        shops.company_name,
        carts.status,
        count(*) AS carts,
        count(DISTINCT carts.user_id) AS users,
        timestamp_seconds(max(carts.last_update)) AS last_update
    FROM carts LEFT JOIN shops ON shops.id = carts.shop_id
    GROUP BY shops.company_name, carts.status
"""
DAILY_ACTIVITY_SQL = """
    SELECT
        activity_date,
        count_if(kind = 'call') AS calls,
        count_if(kind = 'conversation') AS conversations,
        count_if(status IN ('active', 'pending')) AS open_conversations,
        count_if(kind = 'email') AS email_events,
        coalesce(sum(sessions), 0) AS web_sessions
    FROM (
        SELECT 'call', date(started_at), NULL, NULL FROM calls
        UNION ALL SELECT 'conversation', date(user_updated_at), status, NULL FROM conversations
        UNION ALL SELECT 'email', date(created), NULL, NULL FROM events
        UNION ALL SELECT 'web', event_date, NULL, sessions FROM web_analytics
    ) AS activity(kind, activity_date, status, sessions)
    GROUP BY activity_date
"""


@dataclass(frozen=True)
class ConversationFilter:
    """Filter criteria for conversations. Unset fields are ignored.

    Month and year apply only if both are set. They filter on ``date_field``, which is either
    ``userUpdatedAt`` or ``modifiedAt``.
    """

    month: int | None = None
    year: int | None = None
    mailbox: int | None = None
    status: str | None = None
    date_field: str = "userUpdatedAt"

    def matches(self) -> Column:
        """Return the predicate that selects matching conversation records."""
        condition = F.lit(True)
        if self.month is not None and self.year is not None:
            condition &= F.trunc(self.date_field, "month") == date(
                self.year, self.month, 1
            )
        if self.mailbox is not None:
            condition &= F.col("mailboxId") == self.mailbox
        if self.status is not None:
            condition &= F.col("status") == self.status
        return condition


PRESET_FILTERS = {
    "december": ConversationFilter(month=12, year=2023),
    "closed_january": ConversationFilter(
        month=1, year=2024, mailbox=101, status="closed"
    ),
    "pending": ConversationFilter(month=6, status="pending"),
}


def load_tables(spark: SparkSession, targets: Sequence[str]) -> dict[str, DataFrame]:
    """Load the latest committed version of each table in ``targets``, keyed by name.

    Tables with the same name in several targets, such as the quarantine tables, are unioned.
    """
    declared_tables = discover_tables()
    dfs_by_name = defaultdict(list)
    for target in dict.fromkeys(targets):
        if not list_names(spark, target):
            raise FileNotFoundError(target)
        store = Store(spark, target)
        for name in store.table_names():
            # Tables copied from another database have no declared schema; it comes from the files.
            dfs_by_name[name].append(
                store.read(declared_tables.get(name, Table(name, schema="")))
            )
    return {name: union_all(dfs) for name, dfs in dfs_by_name.items()}


def run_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a Spark SQL query with ``tables`` registered as temp views for this query only."""
    with _TEMP_VIEW_LOCK:
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(name)
            return spark.sql(query)
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)


def warehouse_sql_extract(
    spark: SparkSession,
    data_dir: str,
    query: str = CARTS_BY_RETAILER_AND_STATUS_SQL,
    targets: Sequence[str] = (),
) -> DataFrame:
    """Run a Spark SQL query over the input tables and the tables loaded into ``targets``.

    Errors from an invalid query propagate to the caller.
    """
    return run_query(
        spark, query, Tables(spark, data_dir).present() | load_tables(spark, targets)
    )


def conversations_by_filter(
    spark: SparkSession,
    data_dir: str,
    requests: Mapping[str, ConversationFilter] = PRESET_FILTERS,
    *,
    month: int | None = None,
    year: int | None = None,
    mailbox: int | None = None,
    status: str | None = None,
    date_field: str = ConversationFilter.date_field,
) -> DataFrame:
    """Apply the named filters to the latest version of each support conversation in one pass.

    Setting any of ``month``, ``year``, ``mailbox`` or ``status`` replaces ``requests`` with a
    single filter named ``ad_hoc``.
    """
    if any(option is not None for option in (month, year, mailbox, status)):
        requests = {
            "ad_hoc": ConversationFilter(month, year, mailbox, status, date_field)
        }
    endpoint = CONVERSATIONS.only(
        "mailboxId", "status", "subject", "userUpdatedAt", "modifiedAt"
    )
    matched_filter_names = F.array(
        *(F.when(request.matches(), name) for name, request in requests.items())
    )
    matches_df = get_latest_records(
        Tables(spark, data_dir)["api_pages"], endpoint
    ).select(
        F.explode(F.array_compact(matched_filter_names)).alias("request"),
        *endpoint.fields,
    )
    return flatten(matches_df.drop("modifiedAt"))
