"""File-backed tables: appends, upserts, retries and compaction."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_rows
from tests.support import frame
from tidemark.scratch import materialize, materialize_as_table, scratch_folder
from tidemark.sinks import tables
from tidemark.sinks.folder import Folder
from tidemark.sinks.tables import IMPORTED, KeyedTable, Table, write_concurrently
from tidemark.sources.tables import read_path

SCHEMA = "key INT, value STRING"


def test_table_without_commits_is_empty(spark, tmp_path):
    table = Table(spark, tmp_path / "missing", SCHEMA)
    assert not table.exists()
    assert table.read().columns == ["key", "value"] and table.read().count() == 0


def test_append_is_idempotent_per_token(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    for token in ["batch11", "batch1", "batch11", "batch1"]:
        table.append(frame(spark, [(1, token)], SCHEMA), token)
    assert to_sorted_rows(table.read()) == [(1, "batch1"), (1, "batch11")]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_replace_supersedes_earlier_commits_without_deleting_files(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    table.append(frame(spark, [(1, "old")], SCHEMA))
    earlier_files = set(tmp_path.rglob("*"))
    table.replace(frame(spark, [(2, "new")], SCHEMA))
    table.append(frame(spark, [(3, "newer")], SCHEMA))
    assert to_sorted_rows(read_path(spark, str(tmp_path), SCHEMA)) == [
        (2, "new"),
        (3, "newer"),
    ]
    assert earlier_files <= set(tmp_path.rglob("*"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    table.append(frame(spark, [(1, "kept")], SCHEMA))
    failing_df = spark.range(9).selectExpr(
        "int(id) AS key", "IF(id < 8, '', raise_error('x')) value"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df, "rebuild")
    assert to_sorted_rows(table.read()) == [(1, "kept")]
    table.replace(frame(spark, [(2, "retried")], SCHEMA), "rebuild")
    assert to_sorted_rows(table.read()) == [(2, "retried")]


def test_upsert_keeps_latest_value_including_null_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.append(frame(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    table.append(frame(spark, [(1, None), (2, "B")], SCHEMA))
    table.compact()
    assert len(table.live_folders()) == 1
    assert to_sorted_rows(table.read()) == [(1, None), (2, "B"), (3, "c")]
    table.append(frame(spark, [(2, "later")], SCHEMA))
    assert to_sorted_rows(table.read()) == [(1, None), (2, "later"), (3, "c")]


def test_compaction_preserves_explicit_versions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    for version in (50, 90, 70):
        table.append(
            frame(spark, [(1, str(version), version)], f"{SCHEMA}, version BIGINT")
        )
        table.compact()
    assert to_sorted_rows(table.read()) == [(1, "90")]


def test_versioned_and_unversioned_writes_can_interleave(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])

    def upsert_and_read(value, *version):
        schema = f"{SCHEMA}, version BIGINT" if version else SCHEMA
        table.append(frame(spark, [(1, value, *version)], schema))
        return table.read().first().value

    assert upsert_and_read("streamed", 2**63 - 1) == "streamed"
    assert upsert_and_read("merged") == "merged"
    assert upsert_and_read("imported", IMPORTED) == "merged"
    table.compact()
    assert upsert_and_read("streamed again", -5) == "streamed again"
    assert upsert_and_read("stale", -6) == "streamed again"


def test_empty_write_adds_no_commit(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    table.append(frame(spark, [(1, "a")], SCHEMA).filter("key < 0"))
    assert table.exists() and table.read().isEmpty()
    assert not any(entry.is_dir() for entry in tmp_path.iterdir())


def test_auto_compaction_is_transparent_to_parquet_readers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_COMMITS", 3)
    writer = Table(spark, tmp_path, SCHEMA)
    reader = Table(spark, tmp_path, SCHEMA)
    writer.claim()
    live_folder_counts = []
    for key in range(13):
        writer.append(frame(spark, [(key, "row")], SCHEMA), f"batch{key}")
        live_folder_counts.append(len(reader.live_folders()))
        if key == 9:
            reader.compact()
    assert live_folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 2, 3, 4]
    expected = [(key, "row") for key in range(13)]
    assert to_sorted_rows(reader.read()) == expected
    assert to_sorted_rows(spark.read.parquet(str(tmp_path)).drop("commit")) == expected


def test_primary_writer_detects_commits_from_other_writers(spark, tmp_path):
    primary, other = (KeyedTable(spark, tmp_path, SCHEMA, ["key"]) for _ in range(2))
    primary.claim()
    for commit_id, writer in enumerate([other, primary, other, other, primary]):
        writer.append(frame(spark, [(1, str(commit_id))], SCHEMA))
        assert (other.last_commit(), to_sorted_rows(other.read())) == (
            commit_id,
            [(1, str(commit_id))],
        )


def test_paths_can_contain_glob_characters(spark, tmp_path):
    table = Table(spark, tmp_path / "run [1] {a,b}", SCHEMA)
    for _ in range(2):
        table.append(frame(spark, [(1, "once")], SCHEMA), "same")
    assert to_sorted_rows(table.read()) == [(1, "once")]


def test_folder_only_removes_entries_it_published(spark, tmp_path):
    (tmp_path / "foreign").write_text("not ours")
    folder = Folder(spark, tmp_path)
    folder.write_text("_staged", "ours")
    with pytest.raises(OSError, match="cannot publish"):
        folder.publish("_staged", "foreign")
    folder.publish("_staged", "own")
    for name in ("own", "foreign"):
        folder.withdraw(name)
    assert folder.names("*") == ["foreign"]


def test_concurrent_writes_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        write_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(9).count())]
        )
    assert results == [9]


def test_scratch_folder_uses_session_checkpoint_dir(spark):
    first = scratch_folder(spark, "run")
    second = scratch_folder(spark, "run")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir.rstrip("/"))


def test_materialized_rows_are_not_recomputed(spark):
    df = materialize(
        spark.range(3).select(F.expr("java_method('java.lang.System', 'nanoTime')"))
    )
    assert to_sorted_rows(df) == to_sorted_rows(df)


def test_size_estimates_do_not_compound_in_a_loop(spark, capsys):
    df = spark.range(10, numPartitions=1)
    for _ in range(4):
        df = materialize_as_table(df.join(df, "id"))
    df.explain("cost")
    assert re.search(r"sizeInBytes=[0-9.]+ (B|KiB)", capsys.readouterr().out)
    assert df.count() == 10
