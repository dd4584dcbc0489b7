"""Transactional storage for a job's Parquet tables and progress state.

Plain Parquet cannot be updated in place, and overwriting a directory is not atomic. Every write
therefore goes to a new directory, and a job ends by committing a small manifest that records its
tables' active directories and its progress. Writes are invisible until then, and an interrupted
job restarts from the previous manifest. Nothing is ever overwritten or deleted.

    <root>/<table>/<write id>/period=20240101/part-*.parquet
    <root>/_commits/0000000007.json

Concurrent writers to the same root are not supported.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketline.operators.joins import prune_below_min_key, semi_join
from basketline.scratch import new_scratch_path
from basketline.sources.folders import list_names, write_text_atomically, read_text

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "period"
_UNDATED_PARTITION = 0


@dataclass(frozen=True)
class Table:
    """A table definition. ``partition`` is a SQL expression for the partition date."""

    name: str
    schema: str
    partition: str | None = None

    def conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the schema by name. Extra columns are dropped, missing ones are null."""
        return df.to(StructType.fromDDL(self.schema))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so the optimizer can prune joins."""
        return self.conform(spark.range(1).select().filter(F.lit(False)))

    def period(self) -> Column:
        """Return a row's partition value as a ``yyyyMMdd`` integer."""
        day = F.expr(self.partition or "cast(null as date)")
        return F.coalesce(
            F.year(day) * 10_000 + F.month(day) * 100 + F.day(day),
            F.lit(_UNDATED_PARTITION),
        )


def _log_write(table: Table) -> None:
    log.info("Wrote to table %s", table.name)


class Store:
    """The latest committed snapshot of the tables under ``root``, plus this instance's writes.

    ``root`` defaults to a new path in the cluster's shared scratch directory. ``on_written`` is
    called with the table after each completed write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        on_written: Callable[[Table], None] = _log_write,
    ):
        self.spark = spark
        self._on_written = on_written
        self.root = root or new_scratch_path(spark, "tables")
        commits = [
            n for n in list_names(spark, f"{self.root}/_commits") if n.endswith(".json")
        ]
        self._version = int(commits[-1].removesuffix(".json")) if commits else 0
        state = json.loads(read_text(spark, self._commit_path())) if commits else {}
        self.progress: dict[str, Any] = state.get("progress", {})
        self._folders: dict[str, dict[str, int]] = state.get("folders", {})
        self._committed = self._state()

    def table_names(self) -> list[str]:
        """Return the names of all tables ever written to this store."""
        return sorted(self._folders)

    def periods(self, table: Table) -> list[int]:
        """Return the table's partition values, oldest first."""
        return sorted(set(self._folders.get(table.name, {}).values()))

    def periods_of(self, table: Table, df: DataFrame) -> list[int]:
        """Return the table's existing partitions that the rows of ``df`` map to."""
        existing = self.periods(table)
        if not existing or table.partition is None:
            return existing
        periods_df = df.select(table.period().alias(_PARTITION_COLUMN)).filter(
            F.col(_PARTITION_COLUMN).isin(existing)
        )
        return [row[_PARTITION_COLUMN] for row in periods_df.distinct().collect()]

    def read(self, table: Table, periods: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given partitions."""
        paths = [
            f"{self.root}/{table.name}/{name}"
            for name in self._folders_of(table, periods)
        ]
        if not paths:
            return table.empty(self.spark)
        return self.spark.read.load(paths, "parquet", table.schema or None)

    def read_matching(self, table: Table, batch: DataFrame, key: str) -> DataFrame:
        """Read the stored rows whose ``key`` appears in ``batch``."""
        stored_df = self.read(table)
        if not self.periods(table):
            return stored_df
        return semi_join(prune_below_min_key(stored_df, batch, key), batch, [key])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        table_path = f"{self.root}/{table.name}"
        write_id = uuid.uuid4().hex
        path = f"{table_path}/{write_id}"
        if table.partition is None:
            table.conform(df).write.parquet(path)
            new_folders = {write_id: _UNDATED_PARTITION}
        else:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            output_df = table.conform(df).withColumn(_PARTITION_COLUMN, table.period())
            output_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(path)
            new_folders = self._partitions(table_path, write_id)
        self._folders.setdefault(table.name, {}).update(new_folders)
        self._on_written(table)

    def replace(
        self, table: Table, df: DataFrame, periods: Collection[int] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        stale_folders = self._folders_of(table, periods)
        self.append(table, df)
        for folder in stale_folders:
            del self._folders[table.name][folder]

    def clear(self, table: Table) -> None:
        """Truncate the table by dropping its directories from the manifest. No data is deleted."""
        self._folders[table.name] = {}

    def rewrite(
        self,
        table: Table,
        affected_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the partitions that ``affected_df`` maps to by applying ``merge`` to them.

        ``affected_df`` must cover all updated or deleted rows. Inserts may go to any partition.
        """
        periods = self.periods_of(table, affected_df)
        self.replace(table, merge(self.read(table, periods)), periods)

    def commit(self) -> None:
        """Atomically commit all writes and ``progress``. This is a no-op if nothing changed."""
        state = self._state()
        if state != self._committed:
            self._version += 1
            write_text_atomically(self.spark, self._commit_path(), state)
            self._committed = state
            log.info("Committed version %d of %s", self._version, self.root)

    def unused_folders(self) -> list[str]:
        """List superseded, empty or uncommitted directories for a retention job to delete.

        Deletion must wait until there is no active writer and earlier readers have finished.
        """
        unused = []
        for table, active_folders in self._folders.items():
            table_path, active_write_ids = f"{self.root}/{table}", {
                name.split("/")[0] for name in active_folders
            }
            for write_id in list_names(self.spark, table_path):
                folders = (
                    self._partitions(table_path, write_id)
                    if write_id in active_write_ids
                    else [write_id]
                )
                unused += [
                    f"{table_path}/{folder}"
                    for folder in folders
                    if folder not in active_folders
                ]
        return unused

    def _partitions(self, table_path: str, write_id: str) -> dict[str, int]:
        """Map each partition directory of a write to its partition value."""
        return {
            f"{write_id}/{name}": int(name.removeprefix(f"{_PARTITION_COLUMN}="))
            for name in list_names(self.spark, f"{table_path}/{write_id}")
            if name.startswith(_PARTITION_COLUMN)
        }

    def _folders_of(self, table: Table, periods: Collection[int] | None) -> list[str]:
        folders = self._folders.get(table.name, {}).copy()
        return [
            name
            for name, period in folders.items()
            if periods is None or period in periods
        ]

    def _state(self) -> str:
        return json.dumps(
            {"progress": self.progress, "folders": self._folders}, indent=1
        )

    def _commit_path(self) -> str:
        return f"{self.root}/_commits/{self._version:010}.json"
