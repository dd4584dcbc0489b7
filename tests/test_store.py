"""Tests for the table store and the shared scratch folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from basketline.scratch import materialize, get_shared_folder
from basketline.sources.store import Store, Table
from tests.support import make_df, rows

SALES = Table("sales", "day date, amount bigint", partition="day")
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def test_writes_and_progress_are_committed_atomically(spark, target):
    store = Store(spark, target)
    store.append(SALES, make_df(spark, SALES.schema, [(FIRST, 1), (None, 2)]))
    store.progress["sales"] = "done"
    before = Store(spark, target)
    store.commit()
    after = Store(spark, target)

    assert (rows(before.read(SALES)), before.progress) == ([], {})
    assert (rows(after.read(SALES)), after.progress) == (
        [(None, 2), (FIRST, 1)],
        {"sales": "done"},
    )


def test_rewrite_can_empty_a_partition_and_preserves_other_partitions(spark, target):
    store = Store(spark, target)
    store.append(SALES, make_df(spark, SALES.schema, [(FIRST, 1), (SECOND, 2)]))
    first_partition_files = store.read(SALES, [20240101]).inputFiles()
    (first_write,) = Path(target, SALES.name).iterdir()
    store.rewrite(
        SALES, make_df(spark, "day date", [(SECOND,)]), lambda df: df.limit(0)
    )

    assert rows(store.read(SALES)) == [(FIRST, 1)]
    assert store.read(SALES).inputFiles() == first_partition_files
    (empty_write,) = set(Path(target, SALES.name).iterdir()) - {first_write}
    assert set(map(Path, store.unused_folders())) == {
        first_write / "period=20240102",
        empty_write,
    }


def test_superseded_writes_are_listed_as_unused_but_not_deleted(spark, target):
    store = Store(spark, target)
    store.append(SALES, make_df(spark, SALES.schema, [(FIRST, 1)]))
    (first_write,) = Path(target, SALES.name).iterdir()
    assert store.unused_folders() == []
    store.replace(SALES, make_df(spark, SALES.schema, [(SECOND, 2)]))
    assert store.unused_folders() == [str(first_write)]


def test_conform_aligns_to_table_schema_by_column_name(spark):
    mismatched_df = make_df(spark, "extra string, amount int", [("x", 3)])
    assert SALES.conform(mismatched_df).dtypes == [
        ("day", "date"),
        ("amount", "bigint"),
    ]
    assert rows(SALES.conform(mismatched_df)) == [(None, 3)]


def test_second_concurrent_writer_fails_to_commit(spark, target):
    writer_a = Store(spark, target)
    writer_b = Store(spark, target)
    writer_a.progress["by"], writer_b.progress["by"] = "one", "other"
    writer_a.commit()
    with pytest.raises(FileExistsError):
        writer_b.commit()
    assert Store(spark, target).progress == {"by": "one"}


def test_materialize_writes_to_shared_folder(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert Path(get_shared_folder(spark).removeprefix("file:")).as_posix() in file


def test_cluster_session_never_falls_back_to_local_folder():
    def mock_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(mock_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session({}))
