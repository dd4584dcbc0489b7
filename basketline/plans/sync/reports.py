"""Load ad, app and web reports into six daily metrics tables."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.amounts import (
    MONEY_TYPE,
    coalesce_false,
    coalesce_zero,
    total,
)
from basketline.operators.columns import union_all
from basketline.operators.joins import anti_join, join_aggregate, semi_join
from basketline.operators.merge import get_latest_month_rows, upsert
from basketline.operators.runs import RUN_COLUMN, aggregate_per_run
from basketline.plans.sync.loading import (
    BAD_LINES,
    PROCESSED_FILES,
    create,
    load_lines,
    find_unprocessed_files,
)
from basketline.plans.sync.progress import MissingHistoryError
from basketline.scratch import cached, materialize
from basketline.session import run_in_parallel
from basketline.sources.landed import (
    FILE_KEY,
    Layout,
    filter_files_by_prefix,
    read_report,
    read_sectioned_report,
)
from basketline.sources.store import Store, Table
from basketline.sources.tables import Tables

ARCHIVE_FOLDER = "processed_files/"
# Marks the start of each section in an app report.
APP_SECTION_MARKER = "# Fecha de inicio"

_AD_CELLS = {
    "campaign_date": "date",
    "campaign": "string",
    "impressions": "bigint",
    "clicks": "bigint",
    "cost": MONEY_TYPE,
}
_WEB_CELLS = {"event_date": "date", "channel": "string", "sessions": "bigint"}
_APP_CELLS = {"day_index": "int", "event_count": "bigint", "start_date": "date"}


def _read_app_report(files: DataFrame) -> DataFrame:
    layout = Layout(leading_lines=1, cells=_APP_CELLS, required=("day_index",))
    lines = read_sectioned_report(files, layout, APP_SECTION_MARKER)
    return lines.withColumn("event_date", F.date_add("start_date", "day_index"))


@dataclass(frozen=True)
class Dataset:
    """Configuration of a report type: its landing path, reader and target daily table.

    ``volume`` names the primary count column. Unless ``reads_all_files`` is set, only a run's last
    file by path is read, because each file is a newer export of the same metrics.
    """

    table: Table
    prefix: str
    read: Callable[[DataFrame], DataFrame]
    volume: str
    path_contains: str = ""
    reads_all_files: bool = False

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def date(self) -> str:
        return self.table.partition


def _make_ad_dataset(name: str, prefix: str, leading_lines: int) -> Dataset:
    schema = f"""account_id bigint, campaign_date date, campaign string, impressions bigint,
        clicks bigint, cost {MONEY_TYPE}"""
    reader = partial(read_report, layout=Layout(leading_lines, _AD_CELLS))
    return Dataset(Table(name, schema, "campaign_date"), prefix, reader, "clicks")


def _make_app_dataset(name: str, path_contains: str = "") -> Dataset:
    schema = """account_id bigint, event_date date, start_date date, day_index int,
        event_count bigint"""
    table = Table(name, schema, "event_date")
    return Dataset(table, "firebase", _read_app_report, "event_count", path_contains)


SEARCH_ADS = _make_ad_dataset("search_ads", prefix="adwords", leading_lines=3)
SOCIAL_ADS = _make_ad_dataset("social_ads", prefix="facebook", leading_lines=2)
WEB_ANALYTICS = Dataset(
    Table(
        "web_analytics",
        "account_id bigint, event_date date, channel string, sessions bigint",
        partition="event_date",
    ),
    prefix="GoogleAnalytics",
    read=partial(read_report, layout=Layout(leading_lines=7, cells=_WEB_CELLS)),
    volume="sessions",
    reads_all_files=True,
)
AD_DATASETS = (SEARCH_ADS, SOCIAL_ADS)
# The app's export spells "ecomerce" with one m. Files are routed to the first matching dataset.
APP_DATASETS = (
    _make_app_dataset("app_sessions", "session_start"),
    _make_app_dataset("app_purchases", "ecomerce_purchase"),
    _make_app_dataset("app_events"),
)
DATASETS = (*AD_DATASETS, *APP_DATASETS, WEB_ANALYTICS)


def _dataset_name() -> Column:
    path = F.col("file_path")
    matches = [
        F.when(
            path.startswith(dataset.prefix) & path.contains(dataset.path_contains),
            dataset.name,
        )
        for dataset in DATASETS
    ]
    return F.coalesce(*matches)


def _with_dataset(files: DataFrame) -> DataFrame:
    return files.select(*FILE_KEY, RUN_COLUMN, _dataset_name().alias("dataset"))


def _group_by_prefix(datasets: Iterable[Dataset]) -> list[list[Dataset]]:
    """Group datasets that share a path prefix and a reader."""
    groups = defaultdict(list)
    for dataset in datasets:
        groups[dataset.prefix, dataset.read].append(dataset)
    return list(groups.values())


def route_files(files: DataFrame) -> DataFrame:
    """Return each file's key and run with ``dataset``, ``selected`` and ``archive_path``."""
    path = F.col("file_path")
    routed_files = _with_dataset(files)
    group_keys = ["account_id", RUN_COLUMN, "dataset"]
    last_files = routed_files.groupBy(*group_keys).agg(F.max(path).alias("last_path"))
    reads_all = F.col("dataset").isin([d.name for d in DATASETS if d.reads_all_files])
    archive_path = F.format_string(
        f"{ARCHIVE_FOLDER}%s_%s.%s",
        F.left(path, F.length(path) - 4),
        F.date_format(RUN_COLUMN, "yyyyMMdd"),
        F.right(path, F.lit(3)),
    )
    return join_aggregate(routed_files, last_files, group_keys).select(
        *routed_files.columns,
        coalesce_false(reads_all | (path == F.col("last_path"))).alias("selected"),
        F.when(F.col("dataset").isNotNull(), archive_path).alias("archive_path"),
    )


def read_selected_lines(
    files: DataFrame, routed_files: DataFrame, *datasets: Dataset
) -> DataFrame:
    """Read the valid and malformed lines of the selected files, tagged with their ``dataset``.

    All ``datasets`` must share a prefix and reader, so that a single scan covers them.
    """
    selected_routes = routed_files.filter(
        F.col("selected") & F.col("dataset").isin([d.name for d in datasets])
    )
    selected_files = semi_join(
        filter_files_by_prefix(files, datasets[0].prefix), selected_routes, FILE_KEY
    )
    return datasets[0].read(selected_files.withColumn("dataset", _dataset_name()))


def load_reports(
    store: Store, landed_files: DataFrame, datasets: Sequence[Dataset]
) -> None:
    """Load the datasets' unprocessed files. The caller commits; landed files are never modified.

    For each account, a run replaces the days it reports within the month of its latest date. Only
    those partitions are rewritten, and datasets without new files are left untouched. If a file
    arrives late, that account's rows in the dataset are rebuilt from all of its files.
    """
    routed_files = route_files(
        find_unprocessed_files(store, filter_files_by_prefix(landed_files))
    )
    new_files = materialize(
        routed_files.filter(F.col("dataset").isin([d.name for d in datasets]))
    )
    pending_files, late_accounts = new_files, _find_late_accounts(store, new_files)
    if late_accounts:
        files_to_reload = _prepare_late_reload(store, landed_files, late_accounts)
        pending_files = materialize(
            route_files(union_all([new_files, files_to_reload]))
        )
    names_by_run = aggregate_per_run(pending_files, F.collect_set("dataset"))
    pending_names = set().union(*names_by_run.values())
    create(
        store,
        *(dataset.table for dataset in datasets if dataset.name not in pending_names),
    )
    if not pending_names:
        return
    recent_files = landed_files.filter(F.col(RUN_COLUMN) >= min(names_by_run))

    def load_group(group: Sequence[Dataset]) -> None:
        def upsert_lines(lines: DataFrame) -> None:
            run_in_parallel(
                store.spark,
                partial(_upsert_daily_rows, store, lines, late_accounts),
                group,
            )

        load_lines(
            store,
            read_selected_lines(recent_files, pending_files, *group),
            upsert_lines,
        )

    run_in_parallel(
        store.spark,
        load_group,
        _group_by_prefix(d for d in datasets if d.name in pending_names),
    )
    store.append(PROCESSED_FILES, new_files)


def _find_late_accounts(store: Store, new_files: DataFrame) -> DataFrame | None:
    """Return the account and dataset pairs with late files, or ``None`` if there are none.

    A file is late if its run is at or before the pair's last processed run.
    """
    if not store.periods(PROCESSED_FILES):
        return None
    keys = ["account_id", "dataset"]
    processed_files = _with_dataset(store.read(PROCESSED_FILES))
    last_runs = processed_files.groupBy(*keys).agg(F.max(RUN_COLUMN).alias("last_run"))
    late_files = join_aggregate(new_files, last_runs, keys, "inner").filter(
        F.col(RUN_COLUMN) <= F.col("last_run")
    )
    late_accounts = materialize(late_files.select(*keys).distinct())
    return None if late_accounts.isEmpty() else late_accounts


def _prepare_late_reload(
    store: Store, landed_files: DataFrame, late: DataFrame
) -> DataFrame:
    """Return the files to reprocess for ``late`` accounts and clear their quarantined lines."""
    files_to_reload = materialize(
        semi_join(_with_dataset(store.read(PROCESSED_FILES)), late, late.columns)
    )
    if missing_file := anti_join(files_to_reload, landed_files, FILE_KEY).first():
        raise MissingHistoryError(
            f"Account {missing_file.account_id} has a late report; restore its file {missing_file.file_path}."
        )
    store.replace(
        BAD_LINES, anti_join(store.read(BAD_LINES), files_to_reload, FILE_KEY)
    )
    return files_to_reload


def _drop_accounts(existing: DataFrame, accounts: DataFrame | None) -> DataFrame:
    return anti_join(existing, accounts, ["account_id"]) if accounts else existing


def _upsert_daily_rows(
    store: Store, lines: DataFrame, late: DataFrame | None, dataset: Dataset
) -> None:
    """Delete the dataset's rows for ``late`` accounts and upsert its ``lines`` in one rewrite."""
    table = dataset.table
    merge_keys = ["account_id", dataset.date]
    dataset_lines = lines.filter(F.col("dataset") == dataset.name)
    batch = table.conform(
        get_latest_month_rows(dataset_lines, ["account_id"], dataset.date)
    )
    late_accounts, affected_rows = None, batch
    if late:
        late_accounts = late.filter(F.col("dataset") == dataset.name)
        affected_rows = batch.unionByName(
            store.read_matching(table, late_accounts, "account_id")
        )
    # Skip caching when the table is empty, since the batch is then read only once.
    with cached(batch) if store.periods(table) else nullcontext():
        store.rewrite(
            table,
            affected_rows,
            lambda existing: upsert(
                _drop_accounts(existing, late_accounts), batch, merge_keys
            ),
        )


def _run_report_load(
    spark: SparkSession, data_dir: str, target: str | None, datasets: Sequence[Dataset]
) -> Store:
    store = Store(spark, target)
    load_reports(store, Tables(spark, data_dir)["landed_files"], datasets)
    store.commit()
    return store


def _union_datasets(store: Store, datasets: Sequence[Dataset]) -> DataFrame:
    """Union tables that share a schema, adding a ``dataset`` column to identify the source."""

    def read_with_label(dataset: Dataset) -> DataFrame:
        df = store.read(dataset.table)
        return df.select(
            "account_id", F.lit(dataset.name).alias("dataset"), *df.columns[1:]
        )

    return union_all(map(read_with_label, datasets))


def route_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's dataset, whether it is selected to load, and its archive path."""
    return route_files(
        filter_files_by_prefix(Tables(spark, data_dir)["landed_files"])
    ).drop(RUN_COLUMN)


def load_ad_costs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the search-ad and social-ad cost reports and return both daily tables."""
    return _union_datasets(
        _run_report_load(spark, data_dir, target, AD_DATASETS), AD_DATASETS
    )


def load_app_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the app's sectioned reports and return the daily events, sessions and purchases."""
    return _union_datasets(
        _run_report_load(spark, data_dir, target, APP_DATASETS), APP_DATASETS
    )


def load_web_analytics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all pending web analytics reports in one batch and return the daily table."""
    return _run_report_load(spark, data_dir, target, [WEB_ANALYTICS]).read(
        WEB_ANALYTICS.table
    )


def sync_marketing_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all landed ad, app and web reports and return daily totals for the six tables."""
    store = _run_report_load(spark, data_dir, target, DATASETS)
    metric_dfs = [
        store.read(dataset.table).select(
            F.lit(dataset.name).alias("dataset"),
            F.col(dataset.date).alias("report_date"),
            "account_id",
            F.col(dataset.volume).alias("volume"),
            (coalesce_zero("cost") if dataset in AD_DATASETS else F.lit(None)).alias(
                "cost"
            ),
        )
        for dataset in DATASETS
    ]
    return (
        union_all(metric_dfs)
        .groupBy("dataset", "report_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("account_id").alias("accounts"),
            total("volume").alias("volume"),
            F.sum("cost").cast(MONEY_TYPE).alias("cost"),
        )
    )
