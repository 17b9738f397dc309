import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keelwatch.functions.clock import DAY
from keelwatch.jobs.serving import (
    InvalidKeyError,
    publish_snapshot,
    reconcile,
    get_serving_store,
    sync,
)
from keelwatch.operators.changes import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    non_null_values_differ,
)
from keelwatch.schemas import (
    BOOLEAN,
    LONG,
    STRING,
    TELEMETRY,
    Table,
    optional,
    required,
)
from keelwatch.sources import store as store_module
from keelwatch.sources.store import Store
from tests.building import NOW, make_dataframe, write_landing_file, make_reading, values

NOTES = Table(
    "notes",
    ["id"],
    [required("id", LONG, "Key"), optional("text", STRING, "What it says")],
)
OTHER_TABLE = NOTES.named("other")


def make_notes_df(store, *rows):
    return make_dataframe(
        store.spark, NOTES, [{"id": id, "text": text} for id, text in rows]
    )


def write(store, method, *rows, **options):
    with store.transaction() as transaction:
        getattr(transaction, method)(NOTES, make_notes_df(store, *rows), **options)
    return transaction.row_counts[NOTES.name]


def delete(store, id):
    with store.transaction() as transaction:
        transaction.delete(NOTES, F.col("id") == id)


def test_create_persists_empty_table_with_key_and_column_comments(store):
    store.create(NOTES)
    reopened = Store(store.spark, store.root)
    assert values(reopened.read(NOTES)) == []
    assert (reopened.layout(NOTES).key, reopened.layout(NOTES).fields) == (
        NOTES.key,
        NOTES.fields,
    )
    with pytest.raises(LookupError):
        reopened.read(OTHER_TABLE)


def test_merge_writes_only_changed_rows_to_table_and_change_feed(store):
    write(store, "merge", (1, "a"), (2, None), (3, "c"))
    write(store, "merge", (1, "a"), (2, "b"), (4, None))
    assert values(store.read(NOTES, with_version=True)) == [
        (1, "a", 1),
        (2, "b", 2),
        (3, "c", 1),
        (4, None, 2),
    ]
    assert values(store.changes(NOTES, after=1), CHANGE_TYPE, "id", "text") == [
        ("insert", 4, None),
        ("update_postimage", 2, "b"),
        ("update_preimage", 2, None),
    ]
    assert write(store, "merge", (1, "a"), (2, "b"), (4, None)) == 0


def test_merge_can_ignore_null_differences_and_delete_conditionally(store):
    write(store, "merge", (1, None), (2, "b"), (3, "c"), (4, "d"))
    source_rows = [(1, "a"), (2, None), (3, "x"), (4, "gone"), (5, "gone")]
    write(
        store,
        "merge",
        *source_rows,
        replace_if=non_null_values_differ(["text"]),
        keep=~F.col("text").eqNullSafe("gone")
    )
    assert values(store.read(NOTES)) == [(1, None), (2, "b"), (3, "x")]


def test_deleted_key_can_be_reinserted(store):
    write(store, "append", (1, "a"), (2, "b"))
    delete(store, 1)
    assert write(store, "append_new", (1, "again"), (2, "ignored")) == 1
    assert values(store.read(NOTES)) == [(1, "again"), (2, "b")]


def test_failed_write_rolls_back_transaction(store):
    write(store, "append", (1, "a"))
    with pytest.raises(
        PySparkException, match="id must not be null"
    ), store.transaction() as transaction:
        transaction.append(NOTES, make_notes_df(store, (2, "b")))
        transaction.append(OTHER_TABLE, make_notes_df(store, (None, "no key")))
    store.refresh()
    assert values(store.read(NOTES)) == [(1, "a")]
    assert not store.exists(OTHER_TABLE)


def test_modifying_clone_leaves_source_files_unchanged(store, tmp_path):
    source_dir = Path(
        write_landing_file(
            tmp_path / "original",
            NOTES,
            [{"id": 1, "text": "a"}, {"id": 2, "text": "b"}],
        )
    )
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    with store.transaction() as transaction:
        transaction.clone(NOTES, str(source_dir))
    delete(store, 1)
    store.compact(NOTES)
    assert values(store.read(NOTES)) == [(2, "b")]
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_added_column_uses_default_for_existing_rows(store):
    write(store, "append", (1, "a"))
    for default in (False, True):
        with store.transaction() as transaction:
            transaction.add_column(
                NOTES, optional("done", BOOLEAN, "Whether it is done"), default
            )
    with store.transaction() as transaction:
        transaction.append(
            NOTES, make_notes_df(store, (2, "b")).withColumn("done", F.lit(True))
        )
    assert values(store.read(NOTES)) == [(1, "a", False), (2, "b", True)]
    assert not store.read(NOTES).schema["done"].nullable


@pytest.mark.parametrize(
    ("how", "rewrite_share"), [("append", 0.25), ("merge", 0.25), ("merge", 1000)]
)
def test_compaction_limits_folder_count_and_preserves_rows_and_change_feed(
    store, monkeypatch, how, rewrite_share
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    monkeypatch.setattr(store_module, "REWRITE_SHARE", rewrite_share)
    for id in range(1, 7):
        write(store, how, (id, "note"))
        if how == "merge" and id == 2:
            delete(store, 1)
    expected_ids = range(2 if how == "merge" else 1, 7)
    assert values(store.read(NOTES), "id") == list(expected_ids)
    assert len(store.read(NOTES).inputFiles()) <= 4
    assert values(store.changes(NOTES, after=0), COMMIT_VERSION) == list(
        range(1, store.version(NOTES) + 1)
    )


def test_date_partitioned_read_prunes_to_requested_days(store, tmp_path, capsys):
    with store.transaction() as transaction:
        transaction.clone(
            TELEMETRY,
            write_landing_file(
                tmp_path / "original",
                TELEMETRY,
                [make_reading("cloned"), make_reading(at=NOW - DAY)],
            ),
        )
    for rows in (
        [make_reading("appended"), make_reading(at=NOW + DAY), make_reading(at=None)],
        [],
        [make_reading("later")],
    ):
        with store.transaction() as transaction:
            transaction.append(TELEMETRY, make_dataframe(store.spark, TELEMETRY, rows))
    for _ in range(2):
        today_df = store.read(TELEMETRY, days=[NOW.date()])
        assert values(today_df, "tag") == ["appended", "cloned", "later"]
        assert values(store.read(TELEMETRY, days=[])) == []
        assert store.read(TELEMETRY).count() == 6
        today_df.explain("formatted")
        assert re.search(
            r"PartitionFilters: .*utc_day.*2025-06-30", capsys.readouterr().out
        )
        store.compact(TELEMETRY)


def test_sync_runs_full_load_then_applies_change_feed(store):
    serving_store = get_serving_store(store)
    write(store, "merge", (1, "a"), (2, "b"), (3, "c"))
    assert sync(store, serving_store, [NOTES]) == {"notes": 3}
    write(store, "merge", (1, "first"))
    write(store, "merge", (1, "second"))
    delete(store, 2)
    assert sync(store, serving_store, [NOTES]) == {"notes": 2}
    assert sync(store, get_serving_store(store), [NOTES]) == {}
    assert values(serving_store.read(NOTES)) == [(1, "second", 3), (3, "c", 1)]


def test_reconcile_counts_missing_extra_and_stale_rows(store):
    serving_store = get_serving_store(store)
    write(store, "merge", (1, "a"), (2, "b"), (3, None))
    sync(store, serving_store, [NOTES])
    write(store, "replace", (2, "changed"), (3, None), (4, "d"))
    assert values(reconcile(serving_store, NOTES, store.read(NOTES))) == [
        ("notes", 3, 3)
    ]


@pytest.mark.parametrize("bad", [(None, "no key"), (2, "twice")])
def test_publish_with_invalid_key_preserves_previous_snapshot(store, bad):
    publish_snapshot(store, NOTES, make_notes_df(store, (1, "a")))
    with pytest.raises(InvalidKeyError):
        publish_snapshot(store, NOTES, make_notes_df(store, (2, "b"), bad))
    store.refresh()
    assert values(store.read(NOTES)) == [(1, "a")]
