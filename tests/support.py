"""Helpers to build small input tables and to compare results."""

import json
import math
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketline.sources.tables import SCHEMAS


def parse_timestamp(text: str) -> datetime:
    """Parse a UTC timestamp into a naive datetime, matching what ``rows`` returns."""
    return datetime.fromisoformat(text)


def to_epoch_seconds(text: str) -> int:
    """Convert a UTC timestamp string to epoch seconds."""
    return int(parse_timestamp(text).replace(tzinfo=UTC).timestamp())


def make_df(spark: SparkSession, schema: str, data: list[tuple]) -> DataFrame:
    """Create a small DataFrame with UTC timestamps, regardless of the system time zone."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def _strip_time_zones(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def sort_rows(records) -> list[tuple]:
    """Sort row tuples in ascending order, nulls first."""
    return sorted(records, key=_sort_key)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples sorted by ``sort_rows``."""
    table = _strip_time_zones(result)
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_rows(zip(*column_values, strict=True))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            scan = f"read_parquet('{file_pattern}', union_by_name = true)"
            connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan}")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL result, with a small tolerance for doubles only."""
    actual = _strip_time_zones(result)
    expected = _strip_time_zones(run_sql(sql, data_dir))
    assert actual.column_names == expected.column_names
    assert actual.schema == expected.schema, set(actual.schema) ^ set(expected.schema)

    def rows_match(actual_row: tuple, expected_row: tuple) -> bool:
        return all(
            a == b
            or (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=1e-12)
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )

    actual_rows = rows(actual)
    expected_rows = rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(rows_match, actual_rows, expected_rows)
    ):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows instead of {len(expected_rows)}; "
            f"unexpected {list(extra)[:2]}; missing {list(missing)[:2]}"
        )


def make_email_event(run_at: str, created: str | None, **fields) -> dict:
    """Build a polled email event, by default an OPEN of campaign 1 by a dummy recipient."""
    return {
        "run_at": parse_timestamp(run_at),
        "created": created and to_epoch_seconds(created) * 1_000,
        "recipient": "a@test.example",
        "event_type": "OPEN",
        "email_campaign_id": 1,
        **fields,
    }


class InputTables:
    """A directory of initially empty input tables. Each call appends a Parquet file to a table."""

    def __init__(self, base_dir: Path):
        self.dir = str(base_dir)
        self._file_numbers = count()
        self._page_ids = count(1)
        for name in SCHEMAS:
            Path(base_dir, f"{name}.parquet").mkdir(parents=True)
            self.add(name)

    def add(self, table: str, *records: dict) -> None:
        """Append rows. Omitted columns are null, and decimal columns accept plain numbers."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))

        def coerce_value(name: str, value):
            is_decimal = (
                pa.types.is_decimal(schema.field(name).type) and value is not None
            )
            return Decimal(str(value)) if is_decimal else value

        typed_records = [
            {name: coerce_value(name, value) for name, value in row.items()}
            for row in records
        ]
        path = Path(
            self.dir, f"{table}.parquet", f"part-{next(self._file_numbers):05}.parquet"
        )
        pq.write_table(pa.Table.from_pylist(typed_records, schema), path)

    def add_run(
        self, endpoint: str, run_at: str, *bodies: dict | list | str | None
    ) -> None:
        """Append an endpoint's response pages for one run, serializing dicts and lists as JSON."""
        pages = [
            {
                "page_id": next(self._page_ids),
                "endpoint": endpoint,
                "run_at": parse_timestamp(run_at),
                "body": json.dumps(body) if isinstance(body, dict | list) else body,
            }
            for body in bodies
        ]
        self.add(
            "campaign_pages" if endpoint.startswith("campaign_") else "api_pages",
            *pages,
        )

    def add_files(
        self, run_at: str, files: dict[str, str | None], account_id: int = 1
    ) -> None:
        """Append the files discovered in an account's landing directory during one run."""
        run_metadata = {"account_id": account_id, "run_at": parse_timestamp(run_at)}
        self.add(
            "landed_files",
            *(
                run_metadata | {"file_path": path, "file_text": text}
                for path, text in files.items()
            ),
        )
