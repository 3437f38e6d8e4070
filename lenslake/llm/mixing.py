"""Mixes sources to target weights and shards the result using a hypergeometric splitting tree.

Each source's documents are concatenated in random order, once per epoch, and that stream is split into
blocks of words. A source's target determines its quota of blocks. A binary tree divides the quotas among
the shards with the same distribution as a global shuffle of all blocks, without performing one. Each shard
then draws its own range of every source's permuted blocks, and shuffles their documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lenslake.llm.documents import (
    WORD_WITH_SPACE_PATTERN,
    pack_documents,
    unpack_documents,
    join_on_document_key,
    split_words,
)
from lenslake.runtime.shipping import map_batches
from lenslake.runtime.workspace import ScratchSpace, stored

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

MAX_SOURCES = 250_000
_MAX_BLOCKS = 500_000_000  # NumPy's exact hypergeometric sampling requires a population under one billion.
_ROWS_PER_RANGE = 1_000_000
_PLAN_SCHEMA = (
    "name string, number int, source_size bigint, target double, words bigint, stretches bigint, "
    "quota bigint, stride bigint, shift bigint"
)


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. `placements` has one row per sampled document occurrence, with its `shard` and words `taken`."""

    docs: DataFrame
    text_col: str
    rows: DataFrame
    layout: DataFrame
    placements: DataFrame
    n_shards: int

    def usage(self, id_col: str = "doc_id") -> DataFrame:
        """Return each input row's id, `size`, `source_size`, source `target`, number of words `taken` and `source`."""
        taken_df = self.placements.groupBy("number", "offset", "size").agg(
            F.sum("taken").alias("taken")
        )
        return self.layout.join(taken_df, ["number", "offset", "size"], "left").select(
            col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each sampled document occurrence with its `shard`, `epoch` and `position`, one partition per shard."""
        samples_df = self.placements.select(
            "id", "digest", "number", "start", "size", "taken", "epoch", "shard"
        )
        df = join_on_document_key(
            self.rows.drop("source", "size").dropDuplicates(["id", "digest"]),
            samples_df,
            "inner",
        )
        prefix = array_join(
            F.slice(
                split_words("text", WORD_WITH_SPACE_PATTERN),
                1,
                col("taken").cast("int"),
            ),
            "",
        )
        truncated_df = df.withColumn(
            "text", when(col("taken") < col("size"), prefix).otherwise(col("text"))
        )
        shuffle_window = Window.partitionBy("shard").orderBy(
            xxhash64("digest", "start"), "number", "start"
        )
        return unpack_documents(
            truncated_df.repartitionById(self.n_shards, "shard"),
            self.docs,
            self.text_col,
            shard=col("shard"),
            epoch=col("epoch"),
            position=row_number().over(shuffle_window) - 1,
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    whole_documents: bool = True,
    block_words: int = 4096,
    shard_words: int = 1 << 23,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of `volume` times the corpus word count, using each document at most `max_epochs` times.

    `weights` is either a mapping from source to weight, where missing sources default to 0, or a function
    from the sorted sources to their weights. Null is a valid source and sorts last. At most `MAX_SOURCES`
    are supported, because one row per source is broadcast. With `whole_documents`, each source is within half
    a document of its target. Otherwise its last document is truncated, and it is within half a word.

    The result is deterministic for the same rows and `seed`, regardless of partitioning. Null and empty texts
    have size 0 and are never sampled. A document spanning several blocks is assigned entirely to the block
    where it starts. Duplicate rows and rows with null ids are all counted. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = F.size(split_words(text_col)).cast("bigint")
    packed_df = pack_documents(
        docs, id_col, text_col, source=col(source_col).cast("string"), size=word_count
    )
    packed_df = packed_df.withColumn("digest", xxhash64("digest", "source"))
    with ScratchSpace() as scratch:
        doc_sizes_df = scratch.store(packed_df.select("id", "digest", "source", "size"))
        sources = _collect_source_stats(doc_sizes_df)
        names = [source.source for source in sources]
        sizes = [source.size for source in sources]
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = compute_capped_targets(
            sizes, source_weights, Fraction(volume) * sum(sizes), max_epochs
        )
        block_words = max(block_words, math.ceil(sum(targets) / _MAX_BLOCKS))
        quotas = [math.ceil(round(target) / block_words) for target in targets]
        plan_df = _build_plan_table(spark, sources, targets, quotas, seed)
        layout_df = stored(_assign_word_offsets(doc_sizes_df, plan_df, seed))

    n_shards = max(1, math.ceil(sum(targets) / shard_words))
    blocks_df = _assign_blocks_to_shards(plan_df, quotas, n_shards, seed)
    return MixPlan(
        docs,
        text_col,
        packed_df,
        layout_df,
        _build_placements(layout_df, blocks_df, block_words, whole_documents),
        n_shards,
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    if len(weights) != len(sizes) or min(weights, default=0) < 0:
        raise ValueError("every source needs a weight, and none may be negative")
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(
            Fraction(max_epochs * sizes[i]), total * weights[i] / remaining_weight
        )
        total = total - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def compute_shard_draws(
    quotas: Sequence[int], n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the shard's first draw and its number of draws for each source.

    Each tree node seeds its own RNG, so shards that traverse the tree independently agree on every split.
    """
    counts = np.array(quotas, np.int64)
    total = sum(quotas)
    starts = np.zeros_like(counts)
    low = 0
    high = n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // n_shards - total * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def _collect_source_stats(doc_sizes_df: DataFrame) -> list[Row]:
    totals_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    sources = (
        totals_df.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before weighing them"
        )
    return sources


def _build_plan_table(
    spark: SparkSession,
    sources: list[Row],
    targets: list[Fraction],
    quotas: list[int],
    seed: int,
) -> DataFrame:
    """Build one plan row per source. Its permutation maps draw d to block (`stride` * d + `shift`) mod `quota`."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_range = min(
        _ROWS_PER_RANGE,
        math.ceil(sum(source.rows for source in sources) / (8 * n_partitions)),
    )
    rng, plan_rows = np.random.default_rng(seed), []
    for i, (source, target, quota) in enumerate(zip(sources, targets, quotas)):
        stride, shift = rng.integers(quota + 1, size=2).tolist()
        while math.gcd(stride, quota) != 1:
            stride += 1
        n_ranges = math.ceil(source.rows / rows_per_range)
        plan_rows.append(
            (
                source.source,
                i,
                source.size,
                float(target),
                round(target),
                n_ranges,
                quota,
                stride,
                shift,
            )
        )
    return broadcast(spark.createDataFrame(plan_rows, _PLAN_SCHEMA))


def _assign_word_offsets(
    doc_sizes_df: DataFrame, plan_df: DataFrame, seed: int
) -> DataFrame:
    """Assign each row its word `offset` within its shuffled source.

    The running sum is computed in two stages, within small ranges of the sort order (`stretch`) and then
    over the range totals. This avoids skew when one source makes up most of the corpus.
    """
    ordered_df = (
        doc_sizes_df.join(plan_df, col("source").eqNullSafe(col("name")))
        .withColumn(
            "order", shiftrightunsigned(xxhash64(lit(seed), "id", "digest"), 11)
        )
        .withColumn("stretch", floor(col("order") / 2**53 * col("stretches")))
    )
    totals_df = ordered_df.groupBy("number", "stretch").agg(F.sum("size").alias("size"))
    range_offset = F.sum("size").over(
        Window.partitionBy("number").orderBy("stretch")
    ) - col("size")
    window = Window.partitionBy("number", "stretch").orderBy("order", "id", "digest")
    offset = (
        col("before")
        + F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0))
        - col("size")
    )
    return ordered_df.join(
        totals_df.select("number", "stretch", range_offset.alias("before")),
        ["number", "stretch"],
    ).select(
        "id",
        "digest",
        "source",
        "number",
        "size",
        "source_size",
        "target",
        "words",
        offset.alias("offset"),
    )


def _assign_blocks_to_shards(
    plan_df: DataFrame, quotas: list[int], n_shards: int, seed: int
) -> DataFrame:
    """Assign a `shard` to each `block` in each source's quota. Sources are identified by `number`."""

    def compute_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            starts, counts = compute_shard_draws(quotas, n_shards, shard, seed)
            source_indices = np.flatnonzero(counts).astype(np.int32)
            bounds = {
                "first": starts[source_indices],
                "last": (starts + counts - 1)[source_indices],
            }
            yield pa.record_batch(
                {
                    "shard": np.full_like(source_indices, shard),
                    "number": source_indices,
                    **bounds,
                }
            )

    ranges_df = map_batches(
        plan_df.sparkSession.range(n_shards),
        compute_ranges,
        "shard int, number int, first bigint, last bigint",
    )
    draws_df = ranges_df.join(plan_df, "number").withColumn(
        "draw", explode(sequence("first", "last"))
    )
    block = (col("stride") * col("draw") + col("shift")) % col("quota")
    return draws_df.select("number", block.alias("block"), "shard")


def _build_placements(
    layout_df: DataFrame, blocks_df: DataFrame, block_words: int, whole_documents: bool
) -> DataFrame:
    """Return the document occurrences that start in an assigned block, cut off at each source's target."""
    size = col("size")
    remaining_words = col("words") - col("start")
    words_taken = (
        when(2 * remaining_words >= size, size)
        if whole_documents
        else least(remaining_words, size)
    )
    return (
        layout_df.filter(size > 0)
        .withColumn(
            "epoch", explode_outer(sequence(lit(0), expr("int(words div source_size)")))
        )
        .withColumn("start", col("epoch") * col("source_size") + col("offset"))
        .withColumn("block", expr(f"start div {block_words}"))
        .join(blocks_df, ["number", "block"])
        .withColumn("taken", words_taken)
        .filter(col("taken") > 0)
    )
