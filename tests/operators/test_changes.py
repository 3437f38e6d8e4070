import math

from lenslake.operators.changes import apply_changes, table_changes
from lenslake.operators.rows import latest_per_key
from tests.support.assertions import assert_same_rows
from tests.support.fixtures import NO_BROADCASTS, settings
from tests.support.meters import shuffled
from tests.support.samples import generate_clustered_vectors, create_entry_df

COLUMNS = "id bigint, file_path string, vector array<float>"
UNCHANGED_ROWS = [(1, "nan", [math.nan]), (2, "null", None), (3, "hole", [None, 1.0])]
OLD_ROWS = [
    *UNCHANGED_ROWS,
    (4, "gone", [1.0]),
    (5, "moved hole", [None, 1.0]),
    (6, "failed", []),
    (7, "new id", [1.0]),
]
NEW_ROWS = [
    *UNCHANGED_ROWS,
    (8, "Gone", None),
    (5, "moved hole", [1.0, None]),
    (6, "failed", None),
    (9, "new id", [1.0]),
]


def test_change_feed_contains_only_changed_rows(spark):
    changes_df = table_changes(
        spark.createDataFrame(OLD_ROWS, COLUMNS),
        spark.createDataFrame(NEW_ROWS, COLUMNS),
        "file_path",
        7,
    )
    updates = [
        (path, f"update_{prefix}image", 7)
        for path in ("moved hole", "failed", "new id")
        for prefix in ("pre", "post")
    ]
    expected = [("gone", "delete", 7), ("Gone", "insert", 7), *updates]
    assert_same_rows(
        changes_df.select("file_path", "_change_type", "_commit_version"), expected
    )


def test_applying_change_feed_reproduces_new_snapshot(spark, any_limits):
    old_df = spark.createDataFrame(OLD_ROWS, COLUMNS)
    new_df = spark.createDataFrame(NEW_ROWS, COLUMNS)
    rebuilt_df = apply_changes(
        old_df, table_changes(old_df, new_df, "file_path", 2)
    ).select(new_df.columns)
    assert sorted(map(repr, rebuilt_df.collect())) == sorted(
        map(repr, new_df.collect())
    )


def test_apply_changes_output_is_joinable_when_inputs_are_copartitioned(
    spark, tmp_path
):
    spark.createDataFrame(OLD_ROWS, COLUMNS).write.parquet(f"{tmp_path}/old")
    stored_df = spark.read.parquet(f"{tmp_path}/old")
    table_changes(
        stored_df, spark.createDataFrame(NEW_ROWS, COLUMNS), "file_path", 2
    ).write.parquet(f"{tmp_path}/feed")
    old_df = latest_per_key(
        stored_df.filter("file_path IS NOT NULL"), ["file_path"], ["id"]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        new_df = apply_changes(old_df, spark.read.parquet(f"{tmp_path}/feed")).select(
            old_df.columns
        )
        assert len(table_changes(old_df, new_df, "file_path", 3).collect()) == 8


def test_unchanged_vectors_are_not_shuffled(spark):
    vectors = generate_clustered_vectors(1000, dimension=512)
    old_df, new_df = (
        create_entry_df(spark, vectors | {"k0001": changed_vector})
        for changed_vector in ([1.0, None], [None, 1.0])
    )
    with settings(spark, NO_BROADCASTS), shuffled(spark) as shuffle_metrics:
        assert [
            row.key for row in table_changes(old_df, new_df, "key", 2).collect()
        ] == ["k0001", "k0001"]
    assert shuffle_metrics.bytes < 200_000
