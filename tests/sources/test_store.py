"""Tests for TableStore write isolation and durability."""

from pathlib import Path

import pytest

from bouncebook.sources.layout import distinct_months
from bouncebook.sources.maintenance import compact_tables
from bouncebook.sources.store import TableStore
from tests.comparison import values
from tests.made_up import make_df


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, "key string, value int", records)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path))


def test_writes_are_invisible_until_committed(rows, reopen):
    store = reopen()
    store.replace("t", rows(("a", 1)))
    assert "t" not in reopen()
    store.commit()
    store.replace("t", rows(("b", 2)))
    store.append("u", rows(("c", 3)))
    assert values(reopen().read("t")) == [("a", 1)]
    assert "u" not in reopen()


def test_replace_preserves_snapshot_for_existing_readers(rows, reopen):
    store = reopen()
    snapshot_df = store.replace("t", rows(("a", 1)))
    store.commit()
    store.replace("t", rows(("b", 2)))
    store.commit()
    assert values(reopen().read("t")) == [("b", 2)]
    assert values(snapshot_df) == [("a", 1)]
    (unused_dir,) = store.unused_folders()
    assert all(Path(unused_dir).name in file for file in snapshot_df.inputFiles())


def test_upsert_replaces_or_deletes_all_rows_for_a_key(rows, reopen):
    store = reopen()
    store.replace("t", rows(("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)))
    updates_df = rows(("a", 5), (None, 6), (None, 6), ("d", 7))
    store.upsert("t", updates_df, ["key"], replaced=updates_df)
    store.upsert("t", rows(("a", 8)), ["key"], replaced=rows(("a", 0), ("b", 0)))
    store.upsert("t", rows(("b", 9)), ["key"], replaced=rows())
    store.commit()
    expected = [("a", 8), ("b", 9), ("c", 3), ("d", 7), (None, 6), (None, 6)]
    assert values(reopen().read("t")) == expected


def test_compaction_merges_upserts_into_one_directory(spark, rows, reopen):
    store = reopen()
    store.replace("t", rows())
    for i in range(3):
        store.upsert("t", rows(("a", i), (f"k{i}", i)), ["key"], rows(("a", 0)))
    store.commit()
    assert compact_tables(spark, store.path).count() == 1 + 3 * 2
    assert values(reopen().read("t")) == [("a", 2), ("k0", 0), ("k1", 1), ("k2", 2)]
    assert len({Path(file).parent for file in reopen().read("t").inputFiles()}) == 1


def test_read_filters_by_month_partition(spark, reopen):
    df = make_df(
        spark, "day date, n int", [("2024-03-31", 1), ("2025-03-01", 2), (None, 3)]
    )
    store = reopen()
    assert store.replace("t", df, monthly_by="day").columns == ["day", "n"]
    assert values(store.read("t", distinct_months(df.filter("n > 1"), "day")), "n") == [
        (2,),
        (3,),
    ]
    assert store.read("t", []).isEmpty()


def test_partition_columns_preserve_order_and_type(rows, reopen):
    store = reopen()
    store.replace("t", rows(), partition_by=["key"])
    assert store.read("t").isEmpty()
    store.append("t", rows(("2024", 1), (None, 2)))
    assert values(store.read("t")) == [("2024", 1), (None, 2)]


def test_conflicting_commit_is_rejected(rows, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.replace("t", rows(("a", 1)))
    first_writer.commit()
    second_writer.replace("t", rows(("b", 2)))
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert values(reopen().read("t")) == [("a", 1)]


def test_append_rejects_schema_mismatch(rows, reopen):
    store = reopen()
    store.replace("t", rows(("a", 1)))
    with pytest.raises(ValueError, match="holds"):
        store.append("t", rows(("a", 1)).drop("value"))


def test_persistent_view_reflects_each_commit_in_another_session(
    spark, rows, reopen, database
):
    other_session = spark.newSession()

    def read_from_other_session():
        return values(other_session.table(f"{database}.t"))

    store = reopen()
    store.replace("t", rows(("a", 1), (None, 2)), partition_by=["value"])
    store.views[f"{database}.t"] = "SELECT * FROM {t}"
    store.commit()
    store = reopen()
    store.upsert("t", rows((None, 3), ("b", 4)), ["key"], rows((None, 2)))
    assert read_from_other_session() == [("a", 1), (None, 2)]
    store.commit()
    assert read_from_other_session() == [("a", 1), ("b", 4), (None, 3)]
    store.replace("t", rows())
    store.commit()
    assert read_from_other_session() == []
