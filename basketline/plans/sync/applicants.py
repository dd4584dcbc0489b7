"""Full refresh of job applicants from the recruiting service's exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.cells import (
    cell_text,
    extract_first_record,
    split_fields,
    split_records,
)
from basketline.functions.json_text import parse_json_strict
from basketline.functions.text import map_value
from basketline.operators.columns import snake_case
from basketline.operators.joins import semi_join
from basketline.scratch import cached, materialize
from basketline.sources.landed import FILE_KEY, filter_files_by_prefix
from basketline.sources.store import Store, Table
from basketline.sources.tables import Tables

APPLICANTS = Table(
    "applicants",
    """account_id bigint, id string, name string, city string, utm_source string,
    como_conocido string, source string""",
)
REJECTED_ACCOUNTS = Table(
    "rejected_accounts", "account_id bigint, file_path string, reason string"
)

MANIFEST_PATH = "exports/manifest.json"
# Required export columns. The last two are the tracked source and the self-reported source.
HEADER_NAMES = ("id", "name", "city", "Utm source", "Como conocido")
# Cell values that are treated as null.
NULL_MARKERS = ("NA", "N/A", "null")
# Canonical city and channel names mapped to their variants. Trailing spaces are intentional.
SPELLING_VARIANTS = {
    "Barcelona": ("Barcelona ", "BCN", "barcelona"),
    "Madrid": ("madrid", "MAD", "MADRID", "MADRID ", "Madrid "),
    "Málaga": ("Malaga", "Malaga "),
    "Valencia": ("VALENCIA",),
    "Bilbao": ("Bilbao ",),
    "Sevilla": ("sevilla",),
    "Google": ("adwords", "GoogleAdword"),
    "Facebook": ("Instagram",),
}

_MANIFEST_SCHEMA = (
    "struct<timestamped_exports: array<struct<state: string, file_url: string>>>"
)


def select_exports(landed_files: DataFrame) -> DataFrame:
    """Return the export to load for each account, or a rejection ``reason`` if none is usable.

    The manifest lists exports newest first. If the newest is unfinished, the previous one is used.
    """
    manifests = landed_files.filter(F.col("file_path") == MANIFEST_PATH).select(
        "account_id",
        parse_json_strict("file_text", _MANIFEST_SCHEMA)["timestamped_exports"].alias(
            "exports"
        ),
    )
    latest = F.get("exports", 0)
    previous = F.get("exports", 1)
    export_path = F.when(latest["state"] == "finished", latest).otherwise(previous)[
        "file_url"
    ]
    selected_paths = materialize(
        manifests.unionByName(
            landed_files.select("account_id"), allowMissingColumns=True
        )
        .groupBy("account_id")
        .agg(
            F.count("exports").alias("manifests"), F.max(export_path).alias("file_path")
        )
    )

    # A manifest can reference any file, so push the range of selected paths down to the file scan.
    min_path, max_path = selected_paths.agg(
        F.min("file_path"), F.max("file_path")
    ).first()
    candidates = filter_files_by_prefix(landed_files).filter(
        F.col("file_path").between(min_path, max_path)
    )
    exports = _with_header_positions(semi_join(candidates, selected_paths, FILE_KEY))
    reason = (
        F.when(F.col("manifests") == 0, "no_readable_manifest")
        .when(F.isnull("file_path"), "no_manifest_entry")
        .when(F.isnull("positions"), "missing_file")
        .when(F.isnull("file_text"), "incomplete_header")
    )
    selected_exports = selected_paths.join(exports, list(FILE_KEY), "left")
    return selected_exports.select(
        *FILE_KEY, "file_text", "positions", reason.alias("reason")
    )


def _with_header_positions(files: DataFrame) -> DataFrame:
    """Add the ``positions`` of ``HEADER_NAMES`` and null out ``file_text`` if any is missing."""
    positions = F.array(*(F.array_position("header", name) for name in HEADER_NAMES))
    return (
        files.withColumn(
            "header",
            F.transform(split_fields(extract_first_record("file_text")), cell_text),
        )
        .withColumn("positions", positions.cast("array<int>"))
        .withColumn(
            "file_text", F.when(F.array_min("positions") > 0, F.col("file_text"))
        )
    )


def _normalize_cell(text: Column) -> Column:
    """Map a whole cell value to its canonical spelling, or to null if it is a null marker."""
    canonical_names = {
        variant: name
        for name, variants in SPELLING_VARIANTS.items()
        for variant in variants
    }
    return F.when(
        ~text.isin(*NULL_MARKERS), F.coalesce(map_value(text, canonical_names), text)
    )


def clean_applicants(exports: DataFrame) -> DataFrame:
    """Parse accepted exports into one row per record, normalize values and derive ``source``."""
    records = F.posexplode(split_records("file_text")).alias("index", "record")
    field_columns = {
        snake_case(name): cell_text(
            F.try_element_at("cells", F.col("positions")[index])
        )
        for index, name in enumerate(HEADER_NAMES)
    }
    return (
        exports.select("account_id", "positions", records)
        .filter((F.col("index") > 0) & (F.col("record") != ""))
        .withColumn("cells", split_fields("record"))
        .withColumns(field_columns)
        .select(
            "account_id",
            *(_normalize_cell(F.col(name)).alias(name) for name in field_columns)
        )
        .withColumn("source", F.coalesce("utm_source", "como_conocido"))
    )


def replace_applicants(store: Store, landed_files: DataFrame) -> None:
    """Overwrite the applicants and rejected accounts tables. The caller must commit."""
    with cached(select_exports(landed_files)) as exports:
        store.replace(REJECTED_ACCOUNTS, exports.filter(F.col("reason").isNotNull()))
        store.replace(APPLICANTS, clean_applicants(exports))


def sync_applicants(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the applicants table with the cleaned records of each account's latest export.

    Accounts without a usable export are listed, with the reason, in ``rejected_accounts``.
    """
    store = Store(spark, target)
    replace_applicants(store, Tables(spark, data_dir)["landed_files"])
    store.commit()
    return store.read(APPLICANTS)
