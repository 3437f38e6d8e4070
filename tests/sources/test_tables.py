import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from lenslake.sources import append_table
from lenslake.sources.append_table import AppendTable
from lenslake.sources.catalog import (
    create_namespace,
    save_table,
    scan_table,
    set_table_properties,
)
from lenslake.sources.keyed_table import KeyedTable
from tests.support.assertions import assert_same_rows


def test_save_table_creates_namespace_and_does_not_overwrite(spark, table_name):
    save_table(spark.range(3), table_name)
    create_namespace(spark, table_name.partition(".")[0])
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        save_table(spark.range(1), table_name)
    assert scan_table(spark, table_name).count() == 3


def test_table_properties_support_quotes(spark, table_name):
    save_table(spark.range(1), table_name)
    set_table_properties(spark, table_name, {"it's": "a \\ ') b"})
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())["it's"]
        == "a \\ ') b"
    )


def test_read_ignores_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    spark.range(5).write.parquet(f"{tmp_path}/batches/abandoned")
    assert table.read().isEmpty()
    table.append(spark.range(1))
    table.append(spark.range(2))
    assert_same_rows(table.read(), [(0,), (0,), (1,)])


def test_merge_handles_late_duplicate_and_out_of_order_changes(
    spark, any_limits, tmp_path
):
    rng = np.random.default_rng(0)
    expected = {key: (key, None) for key in range(0, 12, 2)}
    snapshot_df = spark.createDataFrame(expected.values(), "key int, version int")
    KeyedTable.create(snapshot_df, str(tmp_path), ["key"], ["version"])
    changes = [
        (int(rng.integers(10)), version, bool(rng.random() < 0.4))
        for version in range(40)
    ]
    for key, version, deleted in changes:
        expected[key] = None if deleted else (key, version)
    for batch in (changes[::3], changes[20:], changes[:25]):
        changes_df = spark.createDataFrame(
            batch * 2, "key int, version int, _deleted boolean"
        )
        KeyedTable.open(spark, str(tmp_path)).merge(changes_df)
    assert_same_rows(
        KeyedTable.open(spark, str(tmp_path)).read(), filter(None, expected.values())
    )


def test_merge_requires_order_columns(spark, tmp_path):
    table = KeyedTable.create(spark.range(1), str(tmp_path), ["id"], [])
    with pytest.raises(ValueError, match="without order columns"):
        table.merge(spark.range(2).withColumn("_deleted", lit(False)))


def test_replayed_merge_writes_no_new_batch(spark, tmp_path):
    df = spark.range(4).withColumn("version", lit(1))
    table = KeyedTable.create(df.limit(0), str(tmp_path), ["id"], ["version"])
    for _ in range(2):
        table.merge(df.withColumn("_deleted", lit(False)))
    assert (table.changes.read().count(), len(table.changes.batches())) == (4, 1)


def test_compaction_preserves_rows_and_limits_batch_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(append_table, "APPENDS_PER_SNAPSHOT", 2)
    table = AppendTable(spark, str(tmp_path), "id bigint", keys=["id"])
    batch_counts = []
    for row_id in range(8):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
        table.compact_if_due()
        batch_counts.append(len(table.batches()))
    assert batch_counts == [1, 1, 2, 1, 2, 1, 2, 1]
    assert_same_rows(table.read(), spark.range(8))
    assert_same_rows(table.look_up(spark.range(6, 20)), [(6,), (7,)])


def test_append_during_compaction_is_not_lost(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(append_table, "APPENDS_PER_SNAPSHOT", 1)
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1))
    table.compact_if_due(lambda df: table.append(spark.range(1, 2)) or df)
    for _ in range(2):
        assert_same_rows(table.read(), [(0,), (1,)])
        table.compact_if_due()


def test_append_committed_after_two_concurrent_compactions_is_not_lost(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(append_table, "APPENDS_PER_SNAPSHOT", 1)
    table = AppendTable(spark, str(tmp_path), "id bigint")
    original_publish = append_table.publish_bytes

    def publish_after_compactions(*args):
        monkeypatch.setattr(append_table, "publish_bytes", original_publish)
        for row_id in (1, 2):
            table.append(spark.range(row_id, row_id + 1))
            table.compact_if_due()
        original_publish(*args)

    monkeypatch.setattr(append_table, "publish_bytes", publish_after_compactions)
    table.append(spark.range(1))
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_named_table_exposes_current_rows_through_catalog(spark, tmp_path, table_name):
    snapshot_df = spark.range(3).withColumn("version", lit(1))
    KeyedTable.create(
        snapshot_df, f"{tmp_path}/a table", ["id"], ["version"], name=table_name
    )
    for change in [(0, 2, True), (1, 3, False), (1, 2, False), (5, 2, False)]:
        changes_df = spark.createDataFrame(
            [change], "id bigint, version int, _deleted boolean"
        )
        KeyedTable.open(spark, f"{tmp_path}/a table").merge(changes_df)
    assert_same_rows(spark.newSession().table(table_name), [(1, 3), (2, 1), (5, 2)])
