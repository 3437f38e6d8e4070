"""Compare queries with entries in bounded-size blocks, without materializing the cross join.

A kernel compares one block of queries with blocks of entries using matrix multiplication, and returns
only the qualifying rows. `on` restricts which entries a query is compared with: that column holds a
single group key in `entries` and an array of distinct group keys in `queries`.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lenslake.functions.matrices import (
    rebatch,
    slice_batches,
    rank_within_groups,
    row_indices_by_value,
    to_matrix,
)
from lenslake.functions.scoring import VectorBlock, ComparisonGroup
from lenslake.runtime.combining import union_by_name
from lenslake.runtime.filesystem import absolute_uri
from lenslake.runtime.settings import get_limit
from lenslake.runtime.shipping import map_batches, prepare_workers, release_memory
from lenslake.runtime.sizing import collect_if_small, get_target_partition_count
from lenslake.runtime.workspace import checkpoint_dataframe
from lenslake.sources.parquet import read_partitions

# Below this many pairs, scoring takes less time than launching another task.
_MIN_PAIRS_TO_SPLIT = 2048 * 2048

# Number of queries compared with a tile's entries at a time.
_QUERIES_PER_BLOCK = 8192


class QueryBlock:
    """A block of queries within a task: their `rows`, their `vectors` and the groups they probe."""

    def __init__(self, rows: pa.RecordBatch, on: str | None):
        self.rows = rows.drop_columns(["vector", on] if on else ["vector"])
        self.vectors = VectorBlock(to_matrix(rows["vector"]))
        self._on = on
        self._visitors = {}
        self._unrestricted = np.arange(len(rows))
        if on is not None:
            query_indices = pc.list_parent_indices(rows[on]).to_numpy()
            self._visitors = {
                group: query_indices[positions]
                for group, positions in row_indices_by_value(rows[on].flatten()).items()
            }
            self._unrestricted = np.flatnonzero(rows[on].is_null())

    def meetings(self, entries: pa.RecordBatch) -> Iterator[ComparisonGroup]:
        """Yield the groups of query and entry indices to compare."""
        if len(self._unrestricted):
            yield ComparisonGroup(self._unrestricted, np.arange(len(entries)))
        if self._visitors:
            for group, entry_indices in row_indices_by_value(entries[self._on]).items():
                if group in self._visitors:
                    yield ComparisonGroup(self._visitors[group], entry_indices)


Kernel = Callable[[QueryBlock, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]
BucketingFn = Callable[[Column], Column]
ComparisonFn = Callable[
    [DataFrame, DataFrame, Kernel, StructType, str | None], DataFrame
]


def compare_vectors(
    queries: DataFrame,
    entries: DataFrame,
    kernel: Kernel,
    schema: StructType,
    on: str | None = None,
    fallback_fn: ComparisonFn | None = None,
) -> DataFrame:
    """Broadcast the queries and scan the entries without shuffling them.

    If there are too many queries to broadcast, use `fallback_fn`, which defaults to `compare_in_tiles`.
    A query whose `on` is null is compared with all entries.
    """
    collected_queries = collect_if_small(queries, "broadcastQueries")
    if collected_queries is None:
        return (fallback_fn or compare_in_tiles)(queries, entries, kernel, schema, on)
    if collected_queries.num_rows == 0:
        return entries.sparkSession.createDataFrame([], schema)
    query_batch = pa.concat_batches(collected_queries.to_batches())
    if on is not None and query_batch[on].null_count == 0:
        entries = entries.where(
            _in_filter(on, query_batch[on].flatten().unique().drop_null())
        )
    broadcast_queries = entries.sparkSession.sparkContext.broadcast(query_batch)

    def scan_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernel(QueryBlock(broadcast_queries.value, on), slice_batches(batches))

    return map_batches(entries, scan_entries, schema)


def _in_filter(column: str, values: pa.Array) -> Column:
    """Build an IN predicate for pushdown. `isin` makes a JVM call per value, which is slow for thousands of cells."""
    if len(values) and pa.types.is_integer(values.type):
        return expr(f"`{column}` IN ({', '.join(map(str, values.to_pylist()))})")
    return col(column).isin(values.to_pylist())


def compare_with_partitioned_table(
    queries: DataFrame,
    table_path: str,
    entry_schema: StructType,
    kernel: Kernel,
    schema: StructType,
    on: str,
) -> DataFrame:
    """Shuffle each query once, to a task that streams its probed groups from a Parquet table partitioned by `on`.

    Neither side is written to disk again, regardless of how many groups a query probes. Group keys are numeric,
    and queries are range-partitioned by their first group so they can share reads. The queries are read three times.
    """
    spark = queries.sparkSession
    block_rows = get_limit(queries, "blockRows")
    uri = absolute_uri(spark, table_path)
    arrow_schema = to_arrow_schema(entry_schema)

    def probe_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_batch in rebatch(batches, block_rows):
            yield from kernel(
                QueryBlock(query_batch, on),
                read_partitions(
                    uri, on, _order_groups_by_priority(query_batch[on]), arrow_schema
                ),
            )

    # Range partitions are uneven, so target half a block per task. The hash spreads a hot group across tasks.
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores * max(
        1, math.ceil(2 * queries.count() / (num_cores * block_rows))
    )
    return map_batches(
        queries.repartitionByRange(num_partitions, get(on, 0), xxhash64("query_id")),
        probe_partitions,
        schema,
    )


def _order_groups_by_priority(probe_lists: pa.ListArray) -> list[int]:
    """Order distinct groups by their earliest position in any list, since good early matches prune later pairs."""
    positions = rank_within_groups(pc.list_parent_indices(probe_lists).to_numpy())
    return (
        probe_lists.flatten()
        .take(np.argsort(positions, kind="stable"))
        .unique()
        .to_pylist()
    )


def compare_in_tiles(
    queries: DataFrame,
    entries: DataFrame,
    kernel: Kernel,
    schema: StructType,
    on: str | None = None,
    bundle: BucketingFn | None = None,
    weight: int | Column = 1,
) -> DataFrame:
    """Shuffle both sides into tiles of up to roughly `blockRows` queries and `blockRows` entries.

    Groups that `bundle` maps to the same bucket are co-located, so a query that probes several of them
    is shuffled once. Rows in different buckets are never compared. To handle skew, a bucket that is too
    large on either side is hash-partitioned into a grid of tiles, splitting a hot group into normal-sized work units.
    Both sides are read twice. The first pass only computes bucket sizes, counting each row as `weight` rows.
    """
    query_buckets, entry_buckets = _bucket_columns(on, bundle or (lambda group: group))
    bucketed_queries = queries.select(
        explode(query_buckets).alias("bundle"),
        lit(True).alias("is_query"),
        lit(weight).alias("weight"),
        xxhash64("query_id").alias("hash"),
        struct(*queries.columns).alias("query"),
    )
    bucketed_entries = entries.select(
        explode(entry_buckets).alias("bundle"),
        lit(False).alias("is_query"),
        lit(weight).alias("weight"),
        xxhash64("key").alias("hash"),
        struct(*entries.columns).alias("entry"),
    )

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compare_tile(batches, kernel, on)
        release_memory()

    prepare_workers()
    tiled_df = _replicate_to_tiles(
        union_by_name(bucketed_queries, bucketed_entries)
    ).repartition(get_target_partition_count(entries), "bundle", "tile")
    sorted_df = tiled_df.sortWithinPartitions("bundle", "tile", isnull("entry"))
    return sorted_df.groupBy("bundle", "tile").applyInArrow(compare_tile, schema)


def _compare_tile(
    batches: Iterator[pa.RecordBatch], kernel: Kernel, on: str | None
) -> Iterator[pa.RecordBatch]:
    """Buffer a tile's entries, which must arrive first, then compare its queries with them in small blocks."""
    chunks = (
        (side, batch[side].drop_null())
        for batch in batches
        for side in ("entry", "query")
    )
    runs = itertools.groupby(
        ((side, rows) for side, rows in chunks if len(rows)), key=lambda chunk: chunk[0]
    )
    entries = None
    for run_index, (side, run) in enumerate(runs):
        side_batches = (pa.RecordBatch.from_struct_array(structs) for _, structs in run)
        if side == "entry":
            if run_index > 0:
                raise RuntimeError("a tile's entries must come before its queries")
            entries = pa.concat_batches(list(side_batches))
            release_memory()
        elif entries is not None:
            for query_batch in rebatch(side_batches, _QUERIES_PER_BLOCK):
                yield from kernel(QueryBlock(query_batch, on), [entries])


def _bucket_columns(on: str | None, bundle: BucketingFn) -> tuple[Column, Column]:
    """Return the bucket arrays for queries and entries. The null bucket serves queries that scan all entries."""
    null_bucket = array(lit(None).cast("int"))
    if on is None:
        return null_bucket, null_bucket
    probed_buckets = array_distinct(transform(on, bundle))
    return coalesce(probed_buckets, array(lit(None))), array_distinct(
        array(bundle(col(on)), lit(None))
    )


def _replicate_to_tiles(rows: DataFrame) -> DataFrame:
    """Replicate each query across one row of its bucket's tile grid, and each entry across one column."""
    with_grid = rows.join(
        _compute_tile_grids(rows), col("bundle").eqNullSafe(col("grid")), "left"
    ).fillna(1, ["height", "width"])
    is_query = col("is_query")
    height = col("height")
    width = col("width")
    replica_index = col("other")
    tile_id = when(is_query, pmod("hash", height) * width + replica_index).otherwise(
        replica_index * width + pmod("hash", width)
    )
    return (
        with_grid.where(height * width > 0)
        .withColumn(
            "other",
            explode(sequence(lit(0), when(is_query, width).otherwise(height) - 1)),
        )
        .select("bundle", tile_id.alias("tile"), "query", "entry")
    )


def _compute_tile_grids(rows: DataFrame) -> DataFrame:
    """Compute the grid `height` and `width`, in tiles, for the null bucket and each bucket that needs splitting.

    A bucket is split if it doesn't fit in memory, or if it exceeds half of one core's share of all pairs.
    """
    is_query = col("is_query")
    weight = col("weight").cast("double")
    block_rows = get_limit(rows, "blockRows")
    bucket_sizes = checkpoint_dataframe(
        rows.groupBy(col("bundle").alias("grid")).agg(
            F.sum(when(is_query, weight).otherwise(0)).alias("queries"),
            F.sum(when(is_query, 0).otherwise(weight)).alias("entries"),
        )
    )
    num_pairs = col("queries") * col("entries")
    is_oversized = greatest("queries", "entries") > block_rows
    total_pairs, num_oversized = bucket_sizes.agg(
        F.sum(num_pairs), count_if(is_oversized)
    ).first()
    target_tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    max_tile_pairs = max((total_pairs or 0) / target_tasks, _MIN_PAIRS_TO_SPLIT)
    tile_size = when(
        num_pairs > max_tile_pairs, min(math.sqrt(max_tile_pairs), block_rows)
    ).otherwise(block_rows)
    grids = bucket_sizes.where(
        is_oversized | (num_pairs > max_tile_pairs) | isnull("grid")
    ).select(
        "grid",
        ceil(col("queries") / tile_size).alias("height"),
        ceil(col("entries") / tile_size).alias("width"),
    )
    return (
        broadcast(grids)
        if num_oversized + target_tasks < get_limit(rows, "broadcastKeys")
        else grids
    )
