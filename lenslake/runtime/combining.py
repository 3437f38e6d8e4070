"""Joins that handle key skew or minimize shuffling of wide rows, and a partitioning-safe union."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from lenslake.runtime.sizing import broadcast_or_none

_NUM_SALTS = 1024
_MAX_PARTITIONS = 1 << 30
_BLOOM_FILTER_WORDS = 1 << 21


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` with `lookup_df`, which has few rows per `join_key`, salting hot keys into up to 1024 buckets.

    Lookup rows are replicated only for the salts that occur, so a rare key adds no extra rows. `salt_by` is a
    column of `df` that varies within a key, and `how` is "inner" or "left".
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(_NUM_SALTS)))
    replicated_df = lookup_df.join(
        salted_df.select(join_key, "_salt").distinct(), join_key
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join `lookup_df` to avoid shuffling `df`, falling back to `salted_join` if it is too large."""
    broadcast_df = broadcast_or_none(lookup_df)
    return (
        salted_join(df, lookup_df, join_key, salt_by, how)
        if broadcast_df is None
        else df.join(broadcast_df, join_key, how)
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of the wide `df` that match the narrow `keys_df` on all columns of `keys_df`.

    The comparison is null-safe, and `keys_df` is evaluated more than once. It is broadcast if small.
    Otherwise a Bloom filter of the keys is broadcast, and only the rows that pass it are shuffled.
    """
    broadcast_df = broadcast_or_none(keys_df)
    if broadcast_df is None:
        return _null_safe_join(
            _apply_bloom_filter(df, keys_df, hit=True), keys_df, "left_semi"
        )
    return _null_safe_join(df, broadcast_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that `semi_join` excludes. As in `semi_join`, only Bloom filter hits are shuffled."""
    broadcast_df = broadcast_or_none(keys_df)
    if broadcast_df is None:
        false_positives_df = _null_safe_join(
            _apply_bloom_filter(df, keys_df, hit=True), keys_df, "left_anti"
        )
        return union_by_name(
            _apply_bloom_filter(df, keys_df, hit=False), false_positives_df
        )
    return _null_safe_join(df, broadcast_df, "left_anti")


def left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join the wide `df` with the narrow `lookup_df` on `join_key`. Both may be evaluated more than once.

    `lookup_df` is broadcast if small. Otherwise only the rows that pass a Bloom filter of its keys are shuffled.
    These use a shuffle hash join, since a sort-merge join would spill them to disk again.
    """
    broadcast_df = broadcast_or_none(lookup_df)
    if broadcast_df is None:
        keys_df = lookup_df.select(join_key)
        joined_df = _apply_bloom_filter(df, keys_df, hit=True).join(
            lookup_df.hint("shuffle_hash"), join_key, "left"
        )
        return union_by_name(joined_df, _apply_bloom_filter(df, keys_df, hit=False))
    return df.join(broadcast_df, join_key, "left")


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame, hit: bool) -> DataFrame:
    """Return the rows that pass a Bloom filter of `keys_df` if `hit` is true, otherwise the rows that do not.

    The filter is a table of at most `_BLOOM_FILTER_WORDS` words, and each key sets four bits in a single word.
    The false positive rate is 1% at ten million keys. More keys raise it, which affects runtime but not correctness.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(shiftright(key_hash, 24), lit(_BLOOM_FILTER_WORDS))
    bit_1, bit_2, bit_3, bit_4 = (
        _bit_mask(shiftright(key_hash, shift)) for shift in (0, 6, 12, 18)
    )
    key_mask = bit_1.bitwiseOR(bit_2).bitwiseOR(bit_3).bitwiseOR(bit_4)
    cast_keys_df = keys_df.select(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns)
    )
    bloom_filter_df = cast_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    probed_df = df.join(broadcast(bloom_filter_df), word_index == col("_word"), "left")
    return probed_df.filter(
        col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask) == hit
    ).drop("_word", "_bits")


def _bit_mask(hash_value: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), hash_value.bitwiseAND(63).cast("int")
    )


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_conditions = [
        col(name).eqNullSafe(col(f"_key_{name}")) for name in keys_df.columns
    ]
    return df.join(
        keys_df.toDF(*(f"_key_{name}" for name in keys_df.columns)),
        join_conditions,
        how,
    )


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Spark 4.1 skips the next shuffle if a union's inputs are co-partitioned, but may then not preserve that
    partitioning, which fails joins and splits groups across partitions. A no-op `coalesce` prevents this.
    """
    for other_df in other_dfs:
        df = df.unionByName(
            other_df.coalesce(_MAX_PARTITIONS), allowMissingColumns=True
        )
    return df
