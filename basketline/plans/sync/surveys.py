"""Sync satisfaction survey responses, their change log and survey recipients."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.operators.merge import get_rows_to_insert
from basketline.operators.runs import RUN_COLUMN, get_run_times
from basketline.operators.versions import (
    get_current_versions,
    build_version_history,
    version_changes,
)
from basketline.plans.sync.loading import Sync, run_syncs, summarize_table_sizes
from basketline.scratch import cached, materialize, new_scratch_path
from basketline.sources.delimited import (
    STAGING_SEPARATOR,
    read_delimited,
    write_delimited,
)
from basketline.sources.endpoints import SURVEY_PEOPLE, SURVEY_RESPONSES
from basketline.sources.pages import Extract, get_all_records
from basketline.sources.store import Store, Table
from basketline.sources.tables import Tables

RESPONSES = Table(
    "responses",
    """id string, person string, survey_type string, score int, comment string, permalink string,
    created_at timestamp, updated_at timestamp, source string, agent string, company string,
    is_multicart string, order_id string, service string, notes string, tags string,
    additional_answers string""",
)
CHANGES = Table(
    "changes",
    """id string, survey_type string, score_old int, score_new int,
    comment_old string, comment_new string,
    additional_answers_question_old string, additional_answers_question_new string,
    additional_answers_text_old string, additional_answers_text_new string,
    updated_at_old timestamp, updated_at_new timestamp""",
)
PEOPLE = Table(
    "people",
    """id string, name string, email string, created_at timestamp, last_sent_at timestamp,
    last_responded_at timestamp, next_survey_scheduled_at timestamp""",
)

# The width of the warehouse's comment column.
MAX_COMMENT_LENGTH = 499
# Maps columns of the responses table to their source keys in person_properties.
PROPERTY_COLUMNS = {
    "source": "Delighted Source",
    "agent": "agent",
    "company": "company",
    "is_multicart": "is_multicart",
    "order_id": "order_id",
    "service": "service",
}


def flatten_responses(records: DataFrame) -> DataFrame:
    """Extract person properties into columns and truncate the comment to the column width."""
    properties = F.col("person_properties")
    return records.withColumns(
        {
            "comment": F.substring("comment", 1, MAX_COMMENT_LENGTH),
            **{column: properties[name] for column, name in PROPERTY_COLUMNS.items()},
        }
    )


def merge_responses(store: Store, extract: Extract) -> None:
    """Append edits to the change log and merge the responses, both from the same prior state.

    Every run is a full extract of a survey, so rewriting the table costs no more than reading
    one run.
    """
    key = SURVEY_RESPONSES.key
    version_column = "updated_at"
    batch = flatten_responses(extract.records())
    history = materialize(
        build_version_history(store.read(RESPONSES), batch, key, version_column)
    )
    tracked_columns = {
        "score": F.col("score"),
        "comment": F.col("comment"),
        "additional_answers_question": F.get_json_object(
            "additional_answers", "$[0].question"
        ),
        "additional_answers_text": F.get_json_object("additional_answers", "$[0].text"),
    }
    edits = history.filter("edited").select(
        *key,
        RUN_COLUMN,
        version_column,
        "replaced_at",
        "accepted",
        "score",
        "comment",
        "additional_answers",
    )
    with cached(edits):
        store.append(
            CHANGES, version_changes(edits, key, version_column, tracked_columns)
        )
    store.replace(RESPONSES, get_current_versions(history))


def add_people(store: Store, extract: Extract) -> None:
    """Insert people who are not yet in the table. Later versions of a person are ignored."""
    store.append(
        PEOPLE, get_rows_to_insert(store.read(PEOPLE), extract.records(), ["id"])
    )


RESPONSE_SYNC = Sync(SURVEY_RESPONSES, merge_responses, (RESPONSES, CHANGES))
PEOPLE_SYNC = Sync(SURVEY_PEOPLE, add_people, (PEOPLE,))
SURVEY_SYNCS = (RESPONSE_SYNC, PEOPLE_SYNC)


def sync_surveys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync the change log, responses and people, and return the table sizes."""
    store = run_syncs(Store(spark, target), data_dir, *SURVEY_SYNCS)
    return summarize_table_sizes(store, RESPONSES, CHANGES, PEOPLE)


def sync_survey_responses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync the responses table, replacing a response only when ``updated_at`` differs."""
    return run_syncs(Store(spark, target), data_dir, RESPONSE_SYNC).read(RESPONSES)


def survey_change_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync the responses and return the append-only log of old and new values of every edit."""
    store = run_syncs(Store(spark, target), data_dir, RESPONSE_SYNC)
    return store.read(CHANGES).drop("survey_type")


def sync_survey_people(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new survey recipients into the people table, keeping the first version of each."""
    return run_syncs(Store(spark, target), data_dir, PEOPLE_SYNC).read(PEOPLE)


class _InjectedFailure(Exception):
    """Raised deliberately to simulate a crash in the recovery check."""


def resume_survey_sync(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check crash recovery by failing the survey job between two writes and restarting it.

    The last run fails after writing the change log and before merging the responses. A restart
    completes it using only persisted state, and a second restart is a no-op. The returned table
    sizes must match those of ``sync_surveys``.
    """

    def fail_after_change_log(table: Table) -> None:
        if table is CHANGES:
            raise _InjectedFailure

    store = Store(spark, target)
    pages = Tables(spark, data_dir)["api_pages"]
    if runs := get_run_times(pages.filter(F.col("endpoint") == SURVEY_RESPONSES.name)):
        for sync in SURVEY_SYNCS:
            sync.apply(store, pages.filter(F.col(RUN_COLUMN) < runs[-1]))
        store.commit()
    with suppress(_InjectedFailure):
        run_syncs(
            Store(spark, store.root, fail_after_change_log), data_dir, *SURVEY_SYNCS
        )
    sync_surveys(spark, data_dir, store.root)
    return sync_surveys(spark, data_dir, store.root)


def staging_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    separator: str = STAGING_SEPARATOR,
) -> DataFrame:
    """Write all survey responses to delimited staging files and read them back by column position.

    Free-text comments are the hardest case for a staging format; they round-trip unchanged, except
    that empty strings become null.
    """
    endpoint = SURVEY_RESPONSES.only(
        "score", "comment", "created_at", "additional_answers"
    )
    records = get_all_records(Tables(spark, data_dir)["api_pages"], endpoint).drop(
        RUN_COLUMN, "survey_type"
    )
    path = f"{target or new_scratch_path(spark, 'staging')}/survey_responses"
    write_delimited(records, path, separator)
    return read_delimited(spark, path, records.schema, separator)
