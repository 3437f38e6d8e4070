"""Size-balanced sharding via histogram sort (Kale and Krishnan, 1993), using only built-in Spark functions.

Splitters are computed from a table of keys and sizes, so the documents themselves are shuffled only once.
Each shard consists of several key ranges, so many tasks can sort and number its rows in parallel.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    floor,
    from_json,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

from lenslake.llm.documents import pack_documents, unpack_documents
from lenslake.runtime.workspace import ScratchSpace

_RANGE_BYTES = 256 << 20
_RANGE_TOLERANCE = 0.25
_PROBES_PER_ROUND = 4096
_MAX_KEY = 2**63 - 1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sort documents by an integer `key` and split them into shards of roughly equal size.

    Returns every row with its `size` (UTF-8 bytes plus one), its zero-based `shard`, and its `slot`, the
    zero-based row index within the shard in key order. Either a shard's size is within the relative
    `tolerance` of the mean, or each of its boundaries falls on the key boundary closest to the ideal split.

    The default key is a deterministic pseudo-random order that keeps identical texts adjacent, sorted by id
    hash, so duplicates span shards only when balancing requires it. Null keys sort last. Rows with equal
    keys, such as duplicate rows, go to the same shard and are ordered by id. Null and empty texts have size
    1. Documents are never split, so some shards may be empty if documents are very long or very few. Empty
    input produces empty output. `docs` is read twice and must return the same rows both times.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key = (
        _content_sort_key(id_col, text_col)
        if key is None
        else coalesce(key.cast("bigint"), lit(_MAX_KEY))
    )
    size = coalesce(octet_length(text_col), lit(0)).cast("bigint") + 1
    packed_df = pack_documents(docs, id_col, text_col, key=key, size=size)

    with ScratchSpace() as scratch:
        keys_df = scratch.store(packed_df.select("key", "size"))
        total_bytes = keys_df.agg(F.sum("size")).first()[0] or 0
        n_tasks = max(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            total_bytes // _RANGE_BYTES,
        )
        ranges_per_shard = math.ceil(n_tasks / n_shards)
        n_ranges = n_shards * ranges_per_shard
        boundaries = np.arange(1, n_ranges)
        max_error = (
            np.where(
                boundaries % ranges_per_shard,
                _RANGE_TOLERANCE / n_ranges,
                tolerance / n_shards,
            )
            * total_bytes
            / 2
        )
        splitters, rows_below = (
            _find_splitters(keys_df, boundaries * (total_bytes / n_ranges), max_error)
            if total_bytes
            else ([], [])
        )

    range_starts = [0, *rows_below]
    slot_offsets = [
        start - range_starts[i - i % ranges_per_shard]
        for i, start in enumerate(range_starts)
    ]
    shuffled_df = packed_df.withColumn(
        "range", _search_sorted(splitters, col("key"))
    ).repartitionById(n_ranges, "range")
    position = (
        row_number().over(Window.partitionBy("range").orderBy("key", "id", "digest"))
        - 1
    )
    shard = floor(col("range") / ranges_per_shard).cast("int")
    slot = _array_literal(slot_offsets)[col("range")] + position
    return unpack_documents(
        shuffled_df, docs, text_col, size=col("size"), shard=shard, slot=slot
    )


def write_shards(
    sharded_df: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write the output of `assign_shards` to a new `path`, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.format(
        file_format
    ).partitionBy("shard").save(path)


def _content_sort_key(id_col: str, text_col: str) -> Column:
    return shiftleft(xxhash64(text_col), 28).bitwiseOR(
        shiftrightunsigned(xxhash64(id_col), 36)
    )


def _find_splitters(
    keys_df: DataFrame, targets: np.ndarray, max_error: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return splitter keys with approximately `targets` bytes below them, and the exact row count below each.

    Targets whose best split lies after the last key are omitted.
    """
    probes: set[int] = set()
    while True:
        low, high, counts, sizes = _histogram(keys_df, sorted(probes))
        bytes_below = np.append(0, np.cumsum(sizes))
        bins = np.searchsorted(bytes_below, targets, side="right") - 1
        nearest = bins + (bytes_below[bins + 1] - targets < targets - bytes_below[bins])
        unresolved_bins = bins[
            (np.abs(bytes_below[nearest] - targets) > max_error)
            & (low[bins] < high[bins])
        ]
        if not len(unresolved_bins):
            nearest = nearest[nearest < len(low)]
            return (
                low[nearest].tolist(),
                np.append(0, np.cumsum(counts))[nearest].tolist(),
            )

        probes = set(low.take(np.append(bins, bins + 1), mode="clip").tolist())
        for bin_index, n_targets in Counter(unresolved_bins.tolist()).items():
            min_key, max_key = int(low[bin_index]), int(high[bin_index])
            n_steps = n_targets * max(4, _PROBES_PER_ROUND // len(unresolved_bins))
            probes.update(
                max_key - (max_key - min_key) * step // n_steps
                for step in range(n_steps)
            )


def _histogram(keys_df: DataFrame, probes: Sequence[int]) -> list[np.ndarray]:
    """Return the min key, max key, row count and byte size of each non-empty bin between probes, in key order."""
    agg_exprs = (
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        count("*"),
        F.sum("size"),
    )
    bins_df = (
        keys_df.withColumn("bin", _search_sorted(probes, col("key")))
        .groupBy("bin")
        .agg(*agg_exprs)
        .drop("bin")
    )
    return [column.to_numpy() for column in bins_df.toArrow().sort_by("low").columns]


def _search_sorted(sorted_values: Sequence[int], key: Column) -> Column:
    """Count the values less than or equal to `key` using binary search."""
    values = _array_literal(sorted_values)
    steps = array(
        *(lit(1 << power) for power in range(len(sorted_values).bit_length(), -1, -1))
    )

    def advance(rank: Column, step: Column) -> Column:
        return when(try_element_at(values, rank + step) <= key, rank + step).otherwise(
            rank
        )

    return aggregate(steps, lit(0), advance)


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array column that adds a single literal to the query plan instead of one per element."""
    return from_json(lit(json.dumps(values)), "array<bigint>")
