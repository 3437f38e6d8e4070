"""Change data capture (CDC): derive a change feed from two snapshots, apply it to a snapshot and audit it.

A change feed has the table's columns plus `_change_type`, `_commit_version` and `_commit_timestamp`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    floor,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from lenslake.functions.vectors import DIMENSION, is_valid
from lenslake.operators.rows import latest_per_key
from lenslake.runtime.combining import anti_join, semi_join, union_by_name
from lenslake.runtime.workspace import checkpoint_dataframe
from lenslake.sources.keyed_table import DELETED_COLUMN

# Ordering columns that determine the latest change per key. Within a commit, the change types happen to
# sort alphabetically in the order they can occur for a key: delete, insert, update_postimage.
CHANGE_ORDER = ("commit_version", "change_type", "id")

# Ordering columns that determine the latest notification per file.
EVENT_ORDER = ("event_time", "event_id")

# Maps the CDC metadata columns stored in tables to their names in the change feed.
CHANGE_FEED_COLUMN_MAP = {
    "commit_version": "_commit_version",
    "change_type": "_change_type",
}

_COMMITS_PER_WINDOW = 1 << 16
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def table_changes(
    old_df: DataFrame, new_df: DataFrame, key: str, version: int
) -> DataFrame:
    """Return the change feed from snapshot `old_df` to `new_df` as commit `version`. Keys must be unique.

    Null equals null and NaN equals NaN, including inside vectors, so invalid rows aren't updated on every run.
    Keys and row hashes are compared first, so only changed rows are shuffled in full.
    """
    payload = struct(*(name for name in old_df.columns if name != key))
    # Spark's native hash functions skip nulls, so they can't distinguish [1, null] from [null, 1].
    row_hash = md5(to_json(payload, _TIMESTAMP_FORMAT_OPTIONS))
    hashes = old_df.select(key, row_hash.alias("old")).join(
        new_df.select(key, row_hash.alias("new")), key, "full"
    )
    changed_keys = checkpoint_dataframe(
        hashes.filter(~col("old").eqNullSafe(col("new"))).select(key)
    )
    before, after = (semi_join(snapshot, changed_keys) for snapshot in (old_df, new_df))
    joined = before.select(key, payload.alias("old")).join(
        after.select(key, payload.alias("new")), key, "full"
    )
    change_types = (
        when(isnull("old"), lit(["insert"]))
        .when(isnull("new"), lit(["delete"]))
        .when(col("old") != col("new"), lit(["update_preimage", "update_postimage"]))
    )
    row = when(
        col("_change_type").isin("delete", "update_preimage"), col("old")
    ).otherwise(col("new"))
    return joined.withColumn("_change_type", explode(change_types)).select(
        *(
            col(key) if name == key else row[name].alias(name)
            for name in old_df.columns
        ),
        "_change_type",
        lit(version).cast("bigint").alias("_commit_version"),
        current_timestamp().alias("_commit_timestamp"),
    )


def as_upserts(change_feed: DataFrame, key: str = "file_path") -> DataFrame:
    """Convert a change feed to upserts and deletes, with the `CHANGE_ORDER` columns and a `_deleted` flag."""
    is_applicable = col(key).isNotNull() & col("_change_type").isin(
        "insert", "update_postimage", "delete"
    )
    return (
        change_feed.filter(is_applicable)
        .withColumn(DELETED_COLUMN, col("_change_type") == "delete")
        .withColumnsRenamed(
            {
                feed_col: table_col
                for table_col, feed_col in CHANGE_FEED_COLUMN_MAP.items()
            }
        )
        .drop("_commit_timestamp")
    )


def mark_unchanged(snapshot: DataFrame) -> DataFrame:
    """Add null `commit_version` and `change_type` columns to mark snapshot rows as unchanged."""
    null_col = lit(None)
    return snapshot.withColumns(
        {
            "commit_version": null_col.cast("bigint"),
            "change_type": null_col.cast("string"),
        }
    )


def file_upserts(events: DataFrame) -> DataFrame:
    """Convert put and delete notifications to upserts with file_path, content, `EVENT_ORDER` and a `_deleted` flag."""
    is_delete = col("operation") == "delete"
    return events.filter(col("operation").isin("put", "delete")).select(
        "file_path",
        *EVENT_ORDER,
        when(~is_delete, col("content")).alias("content"),
        is_delete.alias(DELETED_COLUMN),
    )


def apply_changes(
    snapshot: DataFrame,
    change_feed: DataFrame,
    key: str = "file_path",
    as_of: datetime | None = None,
) -> DataFrame:
    """Apply a change feed to a snapshot, optionally up to `as_of`, adding `commit_version` and `change_type`."""
    if as_of is not None:
        change_feed = change_feed.filter(col("_commit_timestamp") <= lit(as_of))
    upserts = as_upserts(change_feed, key)
    unchanged_df = anti_join(snapshot, upserts.select(key).distinct())
    changed_df = (
        latest_per_key(upserts, [key], CHANGE_ORDER)
        .filter(~col(DELETED_COLUMN))
        .drop(DELETED_COLUMN)
    )
    return union_by_name(mark_unchanged(unchanged_df), changed_df)


def summarise_commits(
    change_feed: DataFrame,
    vector_col: str = "clip_embeddings",
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return each commit's time, duplicate deliveries, changes by type, invalid vectors and cumulative net rows."""
    distinct_changes = change_feed.groupBy(
        col("_commit_version").alias("commit_version"), "_change_type", "id"
    ).agg(
        F.min("_commit_timestamp").alias("committed_at"),
        count("*").alias("deliveries"),
        bool_and(is_valid(vector_col, dimension)).alias("valid"),
    )
    change_type = col("_change_type")
    commits = distinct_changes.groupBy("commit_version").agg(
        F.min("committed_at").alias("committed_at"),
        F.sum(col("deliveries") - 1).alias("repeated_rows"),
        count_if(change_type == "insert").alias("inserts"),
        count_if(change_type == "update_postimage").alias("updates"),
        count_if(change_type == "delete").alias("deletes"),
        count_if(change_type.isin("insert", "update_postimage") & ~col("valid")).alias(
            "invalid_vectors"
        ),
    )
    return _with_running_total(
        commits, "net_rows_so_far", col("inserts") - col("deletes")
    )


def _with_running_total(
    commits: DataFrame, output_col: str, amount: Column
) -> DataFrame:
    """Add a running total, computed per version range and offset by earlier ranges so no task holds every commit."""
    bucketed = commits.withColumn(
        "range", floor(col("commit_version") / _COMMITS_PER_WINDOW)
    )
    preceding = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucketed.groupBy("range").agg(
        coalesce(F.sum(F.sum(amount)).over(preceding), lit(0)).alias("carried")
    )
    range_cumsum = F.sum(amount).over(
        Window.partitionBy("range").orderBy("commit_version")
    )
    return bucketed.join(offsets, "range").select(
        *commits.columns, (col("carried") + range_cumsum).alias(output_col)
    )
