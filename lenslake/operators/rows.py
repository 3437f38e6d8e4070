"""Row-level helpers for projection, filtering, sampling, deduplication and ID assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    concat_ws,
    count,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nvl,
    rank,
)

from lenslake.functions.paths import IMAGE_SUFFIXES, has_suffix, scan_status, stable_id
from lenslake.runtime.combining import anti_join, semi_join, union_by_name
from lenslake.runtime.sizing import broadcast_if_small, broadcast_or_none, fits_one_task
from lenslake.runtime.workspace import checkpoint_dataframe


def project_columns(df: DataFrame, *cols: str, **derived_cols: Column) -> DataFrame:
    """Select `cols` and the aliased `derived_cols`. All other columns, such as image bytes, are dropped."""
    return df.select(
        *cols, *(column.alias(name) for name, column in derived_cols.items())
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, evaluating the struct once."""
    return df.withColumn("_struct", struct).select(*df.columns, "_struct.*")


def filter_by_extension(
    files: DataFrame, suffixes: Sequence[str] = IMAGE_SUFFIXES
) -> DataFrame:
    """Return the rows whose `file_path` ends with one of `suffixes` (case-sensitive)."""
    return files.filter(has_suffix("file_path", suffixes))


def scanned_files(
    files: DataFrame, suffixes: Sequence[str] = IMAGE_SUFFIXES
) -> DataFrame:
    """Return the rows of a file table that a directory scan would include."""
    return files.filter(scan_status("file_path", col("length"), suffixes) == "scanned")


def with_row_id(
    df: DataFrame, key: str = "file_path", method: str = "hash"
) -> DataFrame:
    """Add a numeric `id`: "hash" IDs are stable but may collide, "monotonic" IDs are unique but vary by run."""
    if method not in ("hash", "monotonic"):
        raise ValueError(f"unknown method {method!r}; choose 'hash' or 'monotonic'")
    return df.withColumn(
        "id", stable_id(key) if method == "hash" else monotonically_increasing_id()
    )


def with_unique_id(
    df: DataFrame, key: str = "file_path", taken: DataFrame | None = None
) -> DataFrame:
    """Add a collision-free `id` by hashing the unique `key`, also avoiding the existing IDs in `taken`.

    On a collision, the smallest key keeps the ID unless it is in `taken`, and the others are rehashed. Collision
    detection reads only the keys, so call this before running any model.
    """
    df = with_row_id(df, key).withColumn("_attempt", lit(0))
    while True:
        candidate_ids = union_by_name(
            df.select(key, "id", "_attempt"),
            *([] if taken is None else [taken.select("id")]),
        )
        precedence = rank().over(
            Window.partitionBy("id").orderBy(asc_nulls_first("_attempt"), key)
        )
        collisions = candidate_ids.withColumn("_precedence", precedence).filter(
            col("_precedence") > 1
        )
        if collisions.isEmpty():
            return df.drop("_attempt")
        rehashed_ids = checkpoint_dataframe(
            collisions.select(
                key, stable_id(concat_ws(":", "_attempt", key)).alias("_moved")
            )
        )
        updated_cols = {
            "id": nvl("_moved", "id"),
            "_attempt": col("_attempt") + isnotnull("_moved").cast("int"),
        }
        df = (
            df.join(broadcast_if_small(rehashed_ids), key, "left")
            .withColumns(updated_cols)
            .drop("_moved")
        )


def get_row_location(df: DataFrame) -> Column | None:
    """Return the metadata column with `file_path` and `row_index` if `df` scans one Parquet table, otherwise None."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    return (
        metadata
        if "row_index" in df.select(metadata).schema[0].dataType.names
        else None
    )


def fetch_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` with a small set of `keys`, scanning the key columns first to prune files with no match."""
    keys = checkpoint_dataframe(keys)
    location = get_row_location(df)
    if location is not None:
        matched_files = semi_join(
            df.select(*keys.columns, location["file_path"].alias("_file")), keys
        )
        df = df.filter(
            location["file_path"].isin(
                [file for (file,) in matched_files.select("_file").distinct().collect()]
            )
        )
    return semi_join(df, keys)


def deduplicate_wide_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a wide table with few duplicates by `key`. Only rows with duplicate keys are shuffled."""
    duplicate_keys = checkpoint_dataframe(
        df.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    return union_by_name(
        anti_join(df, duplicate_keys),
        semi_join(df, duplicate_keys).dropDuplicates([key]),
    )


def sample_rows(df: DataFrame, n: int = 1, order_by: str | None = None) -> DataFrame:
    """Return `n` arbitrary rows or, for a deterministic sample, those with the smallest non-null `order_by`."""
    if order_by is None:
        return df.limit(n)
    # Filtering on a literal upper bound lets the scan skip files and row groups beyond it.
    upper_bound = (
        df.select(order_by)
        .dropna()
        .orderBy(order_by)
        .limit(n)
        .agg(F.max(order_by))
        .first()[0]
    )
    return df.filter(col(order_by) <= lit(upper_bound)).orderBy(order_by).limit(n)


def sample_per_group(df: DataFrame, group_col: str, key: str) -> DataFrame:
    """Return the row with the smallest unique `key` in each group. Null is treated as its own group.

    Rows are selected using only those two columns, and only the files that contain them are read in full.
    """
    return fetch_rows(df, df.groupBy(group_col).agg(F.min(key).alias(key)).select(key))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_cols` values for each key."""
    return _first_row_per_key(df, keys, [desc(name) for name in order_cols])


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the smallest `order_by` value for each key."""
    return _first_row_per_key(df, [key], [asc_nulls_last(order_by)])


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    # Spark applies the window group limit before the shuffle, so a hot key shuffles only one row per task.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def get_latest_wide_rows(
    df: DataFrame, key: str = "file_path", row_id: str = "id"
) -> DataFrame:
    """Return the row with the greatest unique `row_id` per non-null key, for a wide table with few duplicates.

    Duplicate keys are found using only those two columns. As long as they are few enough to broadcast,
    the rest of a large table is never shuffled.
    """
    keyed_df = df.filter(col(key).isNotNull())
    duplicate_keys = (
        None
        if fits_one_task(keyed_df)
        else broadcast_or_none(find_duplicate_keys(keyed_df, key, row_id))
    )
    if duplicate_keys is None:
        return latest_per_key(keyed_df, [key], [row_id])
    is_superseded = (col(key) == col("repeated_key")) & (col(row_id) < col("latest_id"))
    return keyed_df.join(duplicate_keys, is_superseded, "left_anti")


def find_duplicate_keys(df: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return each key that has more than one row as `repeated_key`, with its greatest `row_id` as `latest_id`."""
    return (
        df.groupBy(col(key).alias("repeated_key"))
        .agg(F.max(row_id).alias("latest_id"), count("*").alias("row_count"))
        .filter(col("row_count") > 1)
        .drop("row_count")
    )
