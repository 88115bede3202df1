"""Test input readers and table storage."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from ledgercast.errors import (
    CommitConflictError,
    MissingInputError,
    SchemaMismatchError,
    SettingsError,
)
from ledgercast.plans.bronze.audit import profile_columns
from ledgercast.plans.bronze.jobs import ingest_exports
from ledgercast.sources import tables
from ledgercast.sources.inputs import read_bronze
from ledgercast.sources.scratch import get_shared_folder, staged
from ledgercast.sources.tables import Batch
from tests.builders import make_df
from tests.compare import assert_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key string, value bigint", rows)


@pytest.fixture
def table(warehouse):
    return warehouse.table("layer", "name", key=["key"])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_exports_are_loaded_unchanged(warehouse, tmp_path, line_end):
    lines = [
        '"id";"text"',
        '"0001";""',
        "0002;",
        "NA; ? ",
        '\\N;"a;""b""\\"',
        '#3;"two\nlines"',
    ]
    lines += ["ř;null", "ř;null", ";", '"x\r\ny";"\rz\r\n"']
    (tmp_path / "notes.csv").write_bytes((line_end.join(lines) + line_end).encode())
    expected = [
        ("0001", ""),
        ("0002", ""),
        ("NA", " ? "),
        ("\\N", 'a;"b"\\'),
        ("#3", "two\nlines"),
        ("", ""),
    ]
    expected += [("ř", "null"), ("ř", "null"), ("x\r\ny", "\rz\r\n")]
    for _ in range(2):
        assert_rows(ingest_exports(str(tmp_path), warehouse)["notes"], expected)


def test_empty_export_preserves_columns(warehouse, tmp_path):
    (tmp_path / "empty.csv").write_text("id;text\n")
    profile_df = profile_columns(ingest_exports(str(tmp_path), warehouse))
    assert_rows(profile_df, [("empty", name, 0, 0, 0, 0, 0) for name in ("id", "text")])


def test_ingestion_fails_without_exports(warehouse, tmp_path):
    with pytest.raises(MissingInputError):
        ingest_exports(str(tmp_path), warehouse)


def test_missing_tables_are_reported_together(spark, warehouse, tmp_path):
    with pytest.raises(MissingInputError, match="bronze_card, bronze_loan"):
        read_bronze(spark, str(tmp_path), "loan", "card")
    with pytest.raises(MissingInputError, match="account, labels, monthly"):
        warehouse.read("gold")


def test_layer_read_enforces_declared_schema(warehouse, pairs):
    warehouse.publish("gold", {"labels": pairs(("a", 1))})
    with pytest.raises(SchemaMismatchError, match="next_month_outflow is absent"):
        warehouse.read("gold", "labels")


def test_replace_preserves_snapshot_for_existing_readers(table, pairs):
    table.replace(pairs(("a", 1)))
    snapshot_df = table.read()
    table.replace(pairs(("b", 2)))
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(table.read(), [("b", 2)])
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True]


def test_failed_write_leaves_table_unchanged(spark, table, pairs):
    table.replace(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr("'b' AS key", "10 DIV (3 - id) AS value")
        )
    assert_rows(table.read(), [("a", 1)])


def test_upserts_replace_and_delete_all_rows_for_a_key(warehouse, table, pairs):
    table.upsert(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.upsert(pairs(("a", 5), ("d", 6)), removed=pairs(("a", 0), ("b", 0), ("c", 0)))
    table.upsert(pairs(("b", 7), ("d", None)))
    assert_rows(
        warehouse.table("layer", "name").read(), [("a", 5), ("b", 7), ("d", None)]
    )


def test_upserts_are_compacted_and_replayed_batches_skipped(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    for batch_id in (0, 1, 2, 1):
        table.upsert(pairs(("a", batch_id)), batch=Batch("stream", batch_id))
    assert_rows(table.read(), [("a", 2)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_compaction_limits_folder_count_without_rewriting_base_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 6)
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 4)
    table.replace(
        spark.range(50_000, numPartitions=1).selectExpr(
            "string(id) AS key", "xxhash64(id) AS value"
        )
    )
    base_files = table.read().inputFiles()
    for batch_id in range(40):
        deleted_keys_df = (
            spark.sql(f"SELECT '{batch_id}' AS key") if batch_id % 4 == 0 else None
        )
        table.change(
            appended=spark.sql(f"SELECT 'new {batch_id}' AS key, 0L AS value"),
            removed=deleted_keys_df,
        )
    files = table.read().inputFiles()
    assert len({Path(file).parent for file in files}) < 6 + 4 and set(
        base_files
    ) <= set(files)
    assert table.read().count() == 50_000 + 40 - 10


def test_partitioned_table_supports_pruning_and_empty_reads(spark, tmp_path, pairs):
    table = tables.Table(
        spark, str(tmp_path / "table"), ["key"], partition_by="value % 3"
    )
    table.replace(pairs())
    assert table.read().isEmpty()
    table.append(pairs(("a", 1), ("b", 2), ("c", 4)))
    table.upsert(pairs(("c", 5)))
    assert table.partitions() == {"1", "2"}
    assert_rows(table.read(table.partitions_of(pairs(("x", 8)))), [("b", 2), ("c", 5)])
    assert table.read([]).isEmpty()


def test_compaction_does_not_overwrite_concurrent_commit(
    warehouse, table, pairs, monkeypatch
):
    table.replace(pairs(("a", 1)))
    read_rows = table._rows

    def read_with_concurrent_append(manifest):
        warehouse.table("layer", "name").append(pairs(("b", 2)))
        return read_rows(manifest)

    with monkeypatch.context() as patch, pytest.raises(CommitConflictError):
        patch.setattr(table, "_rows", read_with_concurrent_append)
        table.compact()
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_batch_append_is_idempotent(table, pairs):
    for batch_id in (0, 1, 1):
        table.append(pairs(("a", batch_id)), Batch("stream", batch_id))
    assert_rows(table.read(), [("a", 0), ("a", 1)])


def test_append_rejects_schema_mismatch(table, pairs):
    table.replace(pairs(("a", 1)))
    with pytest.raises(SchemaMismatchError):
        table.append(pairs(("a", 1)).drop("value"))


def test_write_from_stale_version_raises_commit_conflict(warehouse):
    document = warehouse.document("layer", "state")
    for version in range(1, 12):
        document.write({"number": version})
        assert document.snapshot() == (version, {"number": version})
    with pytest.raises(CommitConflictError):
        document.write({"number": 0}, based_on=10)


def test_staged_files_are_deleted_on_context_exit(pairs):
    with staged(pairs(("a", 1))) as staged_df:
        assert_rows(staged_df, [("a", 1)])
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
    assert files and not any(file.exists() for file in files)


def make_session(master, checkpoint_dir):
    session = Mock(
        **{
            "conf.get.return_value": checkpoint_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


def test_uses_configured_checkpoint_folder():
    assert (
        get_shared_folder(make_session("yarn", "hdfs:///checkpoints/"))
        == "hdfs:///checkpoints"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(SettingsError):
        get_shared_folder(make_session(master, None))
