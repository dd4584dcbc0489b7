"""Tests for reading API pages, reports and delimited files. All malformed input is synthetic."""

import csv
import io
import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketline.functions.amounts import MONEY_TYPE
from basketline.functions.cells import cell_text, split_fields, split_records
from basketline.sources import arrivals, endpoints
from basketline.sources.delimited import read_delimited, write_delimited
from basketline.sources.landed import (
    Layout,
    bad_lines,
    filter_valid_lines,
    read_report,
    read_sectioned_report,
)
from basketline.sources.pages import get_all_records, get_latest_records, parse_pages
from basketline.sources.tables import Tables
from tests.support import make_df, parse_timestamp, rows

edge_case_text = st.lists(
    st.sampled_from(
        ['"', ",", "|", "\t", "\\", "\n", "\r", "\r\n", " ", "#", "a", "ñ", "😀"]
    ),
    max_size=6,
).map("".join)
edge_case_tables = st.lists(
    st.tuples(edge_case_text, edge_case_text), min_size=60, max_size=120
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@few_examples
@given(table=edge_case_tables, separator=st.sampled_from(",|\t"))
def test_delimited_files_round_trip_arbitrary_text(
    spark, tmp_path_factory, table, separator
):
    path = str(tmp_path_factory.mktemp("files"))
    schema = "a string, n int, b string"
    indexed_rows = [(a, n, b) for n, (a, b) in enumerate(table)]
    write_delimited(make_df(spark, schema, indexed_rows), path, separator)
    assert rows(read_delimited(spark, path, schema, separator), "n", "a", "b") == [
        (n, a or None, b or None) for a, n, b in indexed_rows
    ]


@few_examples
@given(table=edge_case_tables, ending=st.sampled_from(["\n", "\r\n"]))
def test_parses_cells_written_by_csv_module(spark, table, ending):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows(table)
    file_df = make_df(spark, "text string", [(buffer.getvalue().removesuffix(ending),)])
    cells = F.transform(
        split_records("text"), lambda r: F.transform(split_fields(r), cell_text)
    )
    assert file_df.select(cells).first()[0] == [
        [a or None, b or None] for a, b in table
    ]


def test_writes_standard_csv_with_nested_values_as_json(spark, target):
    row = (' a "b" ', parse_timestamp("2024-01-02 03:04:05"), None, [1, 2])
    write_delimited(
        make_df(spark, "t string, at timestamp, n int, l array<int>", [row]),
        target,
        ",",
    )
    (file,) = Path(target).glob("*.csv")
    assert file.read_text() == 't,at,n,l\n" a ""b"" ",2024-01-02 03:04:05,,"[1,2]"\n'


def test_append_keeps_existing_files_and_overwrite_replaces_them(spark, target):
    def write(value: int, append: bool) -> list[tuple]:
        write_delimited(make_df(spark, "n int", [(value,)]), target, append=append)
        return rows(read_delimited(spark, target, "n int"))

    assert [write(1, False), write(2, True), write(3, False)] == [
        [(1,)],
        [(1,), (2,)],
        [(3,)],
    ]


@pytest.mark.parametrize("line", ["x|1", "1", "1|2|3"])
def test_staged_row_with_schema_mismatch_fails_load(spark, tmp_path, line):
    (tmp_path / "staged.csv").write_text(f"any|names\n1|2\n{line}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, str(tmp_path), "a int, b int", "|").collect()


@pytest.mark.parametrize("endpoint", [endpoints.CALLS, endpoints.CONVERSATIONS])
def test_page_is_readable_only_if_entire_body_is_valid(spark, inputs, endpoint):
    records = [
        {"id": 1, "source": {"via": "x"}, "tags": [{"a": None}], "other": [2]},
        {"id": 2},
    ]
    body = json.dumps(
        {"calls": records, "meta": {}} if endpoint.array_field else records
    )
    bodies = [
        body[:n] + body[n + gap :]
        for n in range(len(body))
        for gap in (1, 4, len(body))
    ]
    bodies += [
        body,
        f" {body}\n",
        body + "x",
        body + "}",
        body * 2,
        body.replace('"', "'"),
    ]
    bodies += [
        '{"error": "busy"}',
        '{"calls": {"id": 1}}',
        "[]",
        '{"calls": []}',
        "<p>",
        "null",
    ]
    suffixes = [
        ',"meta":{"n":1}',
        ',"complete":true} <html>',
        f',"value":{body}',
        '},"x":{"y":1',
    ]
    bodies += [
        body + suffix
        for suffix in (*suffixes, ',"0":null}}', '},"entries":{"value":' + body)
    ]

    def is_readable(text: str) -> bool:
        try:
            value = json.loads(text)
            return isinstance(
                value[endpoint.array_field] if endpoint.array_field else value, list
            )
        except (ValueError, LookupError, TypeError):
            return False

    inputs.add_run(endpoint.name, "2024-01-01", *bodies, None)
    parsed = parse_pages(Tables(spark, inputs.dir)["api_pages"], endpoint)
    unreadable = {text for (text,) in rows(parsed.filter(F.isnull("records")), "body")}
    assert unreadable == {text for text in bodies if not is_readable(text)} | {None}


def test_nested_values_serialize_to_compact_json_with_minimal_escaping(spark, inputs):
    nested = {
        "z": ["é😀/", 'a"\n', "\\uD83D\\uDE00", "\\😀"],
        "a": {"n": 1.5, "none": None},
    }
    body = json.dumps(
        {"calls": [{"id": 1, "tags": nested, "started_at": 60}]}, indent=2
    )
    inputs.add_run("calls", "2024-01-01", body)
    records = get_all_records(Tables(spark, inputs.dir)["api_pages"], endpoints.CALLS)
    compact = json.dumps(nested, ensure_ascii=False, separators=(",", ":"))
    assert rows(records, "tags", "user", "started_at") == [
        (compact, None, parse_timestamp("1970-01-01 00:01"))
    ]


def test_nested_integers_stay_exact_and_decimals_use_double_precision(spark, inputs):
    numbers = "[12345678901234567890123, 1.10, 12345678.90, 0.12345678901234567890123]"
    inputs.add_run("calls", "2024-01-01", f'{{"calls": [{{"tags": {numbers}}}]}}')
    records = get_all_records(Tables(spark, inputs.dir)["api_pages"], endpoints.CALLS)
    assert rows(records, "tags") == [
        ("[12345678901234567890123,1.1,1.23456789E7,0.12345678901234568]",)
    ]


def test_latest_record_is_selected_by_run_page_and_position(spark, inputs):
    def make_page(*names: str) -> list[dict]:
        return [{"id": "1", "name": name} for name in names]

    inputs.add_run(
        "survey_people", "2024-01-02", make_page("a", "b", "c"), make_page("d", "last")
    )
    inputs.add_run(
        "survey_people", "2024-01-01", make_page("older run"), [{"name": "no id"}]
    )
    latest = get_latest_records(
        Tables(spark, inputs.dir)["api_pages"], endpoints.SURVEY_PEOPLE
    )
    assert rows(latest, "id", "name") == [("1", "last")]


def test_report_lines_are_cast_or_rejected_with_first_matching_reason(spark, inputs):
    invalid = {
        "2024-01-01,a,1": "cell_count",
        "Total,a,1,2,3": "cell_count",
        " ": "cell_count",
        "2023-02-29,a,x,1": "bad_date",
        "2024-1-1,a,1,1": "bad_date",
        ",a,1,1": "bad_date",
        "2024-01-01,a,-1,1": "bad_number",
        "2024-01-01,a, 1,1": "bad_number",
        "2024-01-01,a,1,1.005": "bad_number",
        '2024-01-01,a,1,"1,5"': "bad_number",
        f"2024-01-01,a,{'1' * 19},1": "bad_number",
    }
    valid = ['2024-02-29," a, ""b""\\","007",1.5', "", '2024-03-01,"",,']
    inputs.add_files(
        "2024-01-01", {"a": "\r\n".join(["", "head", *valid, *invalid]), "b": None}
    )
    layout = Layout(
        2, {"day": "date", "name": "string", "n": "bigint", "cost": MONEY_TYPE}
    )
    lines = read_report(Tables(spark, inputs.dir)["landed_files"], layout)

    assert rows(filter_valid_lines(lines), "line_no", *layout.cells) == [
        (3, date(2024, 2, 29), ' a, "b"\\', 7, Decimal("1.50")),
        (5, date(2024, 3, 1), None, None, None),
    ]
    assert dict(rows(bad_lines(lines), "line_text", "reason")) == invalid


def test_sectioned_report_reads_last_section_with_first_section_date(spark, inputs):
    files = {
        "sections": "title\n# From: 20240101\n# to\nhead\n0\n\n# From: 20231201\n\nhead\n7\n9\n",
        "plain": "head\n3,2024-02-02\n4\n,2024-02-02",
        "undated": "# From: 20240230\n# to\nhead\n1\n# From: 20240101\n# to\nhead\n2",
    }
    inputs.add_files("2024-01-01", files)
    layout = Layout(1, {"n": "int", "start": "date"}, required=("n",))
    lines = read_sectioned_report(
        Tables(spark, inputs.dir)["landed_files"], layout, "# From"
    )
    assert rows(lines, "file_path", "n", "start", "reason") == [
        ("plain", None, date(2024, 2, 2), "bad_number"),
        ("plain", 3, date(2024, 2, 2), None),
        ("plain", 4, None, "cell_count"),
        ("sections", 7, date(2024, 1, 1), None),
        ("sections", 9, date(2024, 1, 1), None),
        ("undated", 2, None, "bad_date"),
    ]


def test_downloaded_reports_are_read_as_landed_files(spark, tmp_path):
    root = tmp_path / "año nuevo"
    (root / "42" / "ads").mkdir(parents=True)
    (root / "42" / "ads" / "coste 1%.csv").write_text(
        "día\r\n1", encoding="utf-8-sig", newline=""
    )
    run_at = parse_timestamp("2024-01-03 12:00")
    assert rows(arrivals.scan_report_folder(spark, f"{root}/", run_at)) == [
        (42, "ads/coste 1%.csv", run_at, "día\r\n1")
    ]


def test_downloaded_event_pages_are_flattened_to_email_events(spark, tmp_path):
    event = {
        "id": "e",
        "created": 5,
        "recipient": "a@test.example",
        "emailCampaignId": 9,
    }
    (tmp_path / "email_events").mkdir()
    (tmp_path / "email_events" / "17.json").write_text(
        json.dumps({"hasMore": False, "events": [event, {"type": "OPEN"}]})
    )
    run_at = parse_timestamp("2024-01-03 12:00")
    pages = arrivals.scan_page_folder(spark, str(tmp_path), run_at)
    assert rows(pages, "page_id", "endpoint") == [(17, "email_events")]
    assert rows(arrivals.flatten_event_pages(pages)) == [
        (None, None, None, "OPEN", None, run_at),
        ("e", 5, "a@test.example", None, 9, run_at),
    ]
