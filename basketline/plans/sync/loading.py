"""Shared sync helpers for finding pending input, checkpointing and quarantining bad records."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.operators.columns import union_all
from basketline.operators.joins import anti_join
from basketline.operators.runs import (
    filter_after_run,
    aggregate_per_run,
    count_rows_per_run,
)
from basketline.plans.sync.progress import Progress
from basketline.scratch import cached
from basketline.sources.endpoints import Endpoint
from basketline.sources.landed import FILE_KEY, bad_lines, filter_valid_lines
from basketline.sources.pages import Extract, parse_pages
from basketline.sources.store import Store, Table
from basketline.sources.tables import SCHEMAS, Tables

UNREADABLE_PAGES = Table("unreadable_pages", SCHEMAS["api_pages"])
BAD_LINES = Table(
    "bad_lines",
    "account_id bigint, file_path string, line_no int, line_text string, reason string",
)
PROCESSED_FILES = Table(
    "handled_files",
    "account_id bigint, file_path string, run_at timestamp, archive_path string",
)


@dataclass(frozen=True)
class Sync:
    """An incremental load of an endpoint into ``tables``, checkpointed by the first table's name."""

    endpoint: Endpoint
    merge: Callable[[Store, Extract], None]
    tables: tuple[Table, ...]

    @property
    def name(self) -> str:
        return self.tables[0].name

    def apply(
        self,
        store: Store,
        pages: DataFrame,
        page_counts: Mapping[datetime, int] | None = None,
    ) -> None:
        """Merge the pending runs and quarantine their unreadable pages. The caller must commit.

        Late-arriving pages trigger a full rebuild of the tables from all runs. Pass ``page_counts``
        to reuse precomputed counts of the endpoint's pages per run.
        """
        pages = pages.filter(F.col("endpoint") == self.endpoint.name)
        if page_counts is None:
            page_counts = count_rows_per_run(pages)
        progress = Progress(store, self.name, pages=page_counts)
        if progress.pending:
            self._merge_pending(store, pages, progress, first_run=min(page_counts))
            progress.record()
        create(store, *self.tables)

    def _merge_pending(
        self, store: Store, pages: DataFrame, progress: Progress, first_run: datetime
    ) -> None:
        last_applied = progress.after()
        if last_applied is None:
            clear(store, *self.tables)
        with cached(
            parse_pages(filter_after_run(pages, last_applied), self.endpoint)
        ) as parsed:
            unreadable = parsed.filter(F.isnull("records"))
            if progress.late:
                quarantined = store.read(UNREADABLE_PAGES)
                unreadable = anti_join(unreadable, quarantined, ["endpoint", "page_id"])
            store.append(UNREADABLE_PAGES, unreadable)
            self.merge(
                store,
                Extract(self.endpoint, parsed, None if last_applied else first_run),
            )


def count_pages_per_run(
    pages: DataFrame, *syncs: Sync
) -> dict[str, dict[datetime, int]]:
    """Return page counts per run, keyed by sync name and computed in a single scan."""
    endpoint = F.col("endpoint")
    counts = aggregate_per_run(
        pages.filter(endpoint.isin([sync.endpoint.name for sync in syncs])),
        F.struct(
            *(
                F.count_if(endpoint == sync.endpoint.name).alias(sync.name)
                for sync in syncs
            )
        ),
    )
    return {
        sync.name: {
            run: count[sync.name] for run, count in counts.items() if count[sync.name]
        }
        for sync in syncs
    }


def create(store: Store, *tables: Table) -> None:
    """Create any missing ``tables`` as empty tables so that SQL queries can reference them."""
    for table in tables:
        if table.name not in store.table_names():
            store.append(table, table.empty(store.spark))


def clear(store: Store, *tables: Table) -> None:
    """Truncate ``tables``. Readers see the old rows until the next commit."""
    for table in tables:
        if store.periods(table):
            store.clear(table)


def read_since(store: Store, table: Table, column: str, start: datetime) -> DataFrame:
    """Read rows with ``column >= start``, pruning earlier partitions.

    The table must be partitioned on ``column``.
    """
    partitions = store.periods(table)
    start_day = int(f"{start:%Y%m%d}")
    first_partition = max(
        (partition for partition in partitions if partition <= start_day),
        default=start_day,
    )
    recent_rows = store.read(
        table, [partition for partition in partitions if partition >= first_partition]
    )
    return recent_rows.filter(F.col(column) >= start)


def run_syncs(store: Store, data_dir: str, *syncs: Sync) -> Store:
    """Apply ``syncs`` in order to the landed pages and commit them together."""
    pages = Tables(store.spark, data_dir)["api_pages"]
    for sync in syncs:
        sync.apply(store, pages)
    store.commit()
    return store


def summarize_table_sizes(store: Store, *tables: Table) -> DataFrame:
    """Return the row count, distinct id count and null id count of each table."""
    summaries = [
        store.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("id_count"),
            F.count_if(F.isnull("id")).alias("null_ids"),
        )
        for table in tables
    ]
    return union_all(summaries)


def find_unprocessed_files(store: Store, files: DataFrame) -> DataFrame:
    """Return the metadata, without ``file_text``, of files that have not been processed yet."""
    return anti_join(files.drop("file_text"), store.read(PROCESSED_FILES), FILE_KEY)


def load_lines(
    store: Store, lines: DataFrame, merge_fn: Callable[[DataFrame], None]
) -> None:
    """Parse report lines once, quarantine the bad ones and pass the valid ones to ``merge_fn``."""
    with cached(lines):
        store.append(BAD_LINES, bad_lines(lines))
        merge_fn(filter_valid_lines(lines))
