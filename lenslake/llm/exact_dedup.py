"""Incremental exact deduplication of a corpus that is ingested in batches.

Each batch is written as an immutable snapshot containing the texts first seen in that batch, bucketed
by digest, and one binary fuse filter per bucket. A new batch is first deduplicated internally. The digests
of its distinct texts are then probed against the filters, and only the candidate matches are joined with
the buckets and compared byte for byte. A snapshot's other texts are never shuffled, and filters are never
broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    xxhash64,
)

from lenslake.llm.fuse_filter import FuseFilter
from lenslake.runtime.combining import lookup_join, union_by_name
from lenslake.runtime.filesystem import publish_json, read_json
from lenslake.runtime.shipping import make_arrow_udf, prepare_workers
from lenslake.runtime.sizing import broadcast_if_small
from lenslake.runtime.workspace import ScratchSpace, new_temp_path, stored

_BUCKET_BYTES = 256 << 20
_BUCKET_TEXTS = 1 << 20
_GROUP_FIELD = "group struct<snapshot:int, entry:bigint>"
_SCHEMAS = {
    "members": "id bigint, text_sha256 string",
    "groups": f"text_sha256 string, {_GROUP_FIELD}",
    "texts": f"digest bigint, text string, {_GROUP_FIELD}, bucket int",
    "filters": "bucket int, filter binary",
}


@dataclass(frozen=True)
class Snapshot:
    """A single batch, persisted in an immutable directory."""

    spark: SparkSession
    path: str
    n_buckets: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Snapshot:
        """Open the snapshot at `path`. A partially written snapshot is treated as missing."""
        return cls(spark, path, read_json(spark, f"{path}/snapshot.json")["n_buckets"])

    def table(self, name: str) -> DataFrame:
        """Read the batch's `members`, their duplicate `groups`, its new `texts` or the per-bucket `filters`."""
        return self.spark.read.schema(_SCHEMAS[name]).parquet(f"{self.path}/{name}")

    def bucket_of(self, digest: str) -> Column:
        return pmod(digest, lit(self.n_buckets)).cast("int")

    def screen(self, digests_df: DataFrame, count: int) -> DataFrame:
        """Return the digests that pass the filters, with their buckets.

        `count` is the approximate number of input digests. Buckets are salted and their filters
        replicated to limit the number of digests per task.
        """

        def probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
            if not (len(probes) and len(filters)):
                return pa.schema(
                    {"bucket": pa.int32(), "digest": pa.int64()}
                ).empty_table()
            hit_mask = FuseFilter.from_bytes(filters["filter"][0].as_py()).may_contain(
                probes["digest"].to_numpy()
            )
            return probes.filter(hit_mask).select(["bucket", "digest"])

        prepare_workers()
        n_salts = 1 + count // (self.n_buckets * _BUCKET_TEXTS)
        salt = pmod(F.hash("digest"), lit(n_salts))
        probes_df = digests_df.select(
            self.bucket_of("digest").alias("bucket"), salt.alias("copy"), "digest"
        )
        filters_df = self.table("filters").withColumn(
            "copy", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        cogrouped = probes_df.groupBy("bucket", "copy").cogroup(
            filters_df.groupBy("bucket", "copy")
        )
        return cogrouped.applyInArrow(probe_filter, "bucket int, digest bigint")


def find_exact_duplicates(
    batches: Iterable[DataFrame], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the `duplicate_groups` of one or more batches, writing their snapshots to the shared directory."""
    snapshots: list[Snapshot] = []
    for batch in batches:
        snapshots.append(
            add_batch(
                batch,
                snapshots,
                new_temp_path(batch.sparkSession, "snapshot"),
                id_col,
                text_col,
            )
        )
    return duplicate_groups(snapshots, id_col)


def add_batch(
    batch: DataFrame,
    history: Sequence[Snapshot],
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Snapshot:
    """Deduplicate a batch against itself and all snapshots in `history`, and write it as the next snapshot.

    `path` must be unused. Texts are compared in full after ASCII lowercasing, and a null text is
    treated as an empty string. The batch may be empty.
    """
    spark = batch.sparkSession
    normalised_text = make_arrow_udf(_lower_ascii, "string")(text_col)
    docs_df = batch.select(
        col(id_col).cast("bigint").alias("id"), normalised_text.alias("text")
    )
    text_sha256 = sha2("text", 256).alias("text_sha256")
    stored(docs_df.select("id", text_sha256), f"{path}/members")

    with ScratchSpace() as scratch:
        group_id = struct(
            lit(len(history)).alias("snapshot"),
            monotonically_increasing_id().alias("entry"),
        )
        metadata_cols = (
            _digest("text").alias("digest"),
            octet_length("text").alias("size"),
            group_id.alias("group"),
        )
        distinct_df = scratch.store(
            docs_df.select("text")
            .distinct()
            .select("text", text_sha256, *metadata_cols)
        )
        n_texts, n_bytes = distinct_df.agg(
            F.count("*"), coalesce(F.sum("size"), lit(0))
        ).first()

        matches = (
            _verify_candidates(
                distinct_df, scratch.store(s.screen(distinct_df, n_texts)), s
            )
            for s in history
        )
        existing_df = scratch.store(
            union_by_name(distinct_df.select("text_sha256", "group").limit(0), *matches)
        )
        new_df = distinct_df.join(
            broadcast_if_small(existing_df.select("text_sha256")),
            "text_sha256",
            "left_anti",
        )
        stored(
            union_by_name(existing_df, new_df.select("text_sha256", "group")),
            f"{path}/groups",
        )

        n_buckets = max(
            spark.sparkContext.defaultParallelism,
            n_bytes / _BUCKET_BYTES,
            n_texts / _BUCKET_TEXTS,
        )
        snapshot = Snapshot(spark, path, math.ceil(n_buckets))
        _write_buckets(new_df, snapshot)
    publish_json(spark, f"{path}/snapshot.json", {"n_buckets": snapshot.n_buckets})
    return snapshot


def duplicate_groups(
    snapshots: Sequence[Snapshot], id_col: str = "doc_id"
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` of every row in the snapshots' batches.

    The row with the largest id in each group is kept. Duplicate rows are all counted and get the same
    result. A null id is kept only if its group has no non-null id. Empty batches produce an empty DataFrame.
    """
    members_df = union_by_name(*(snapshot.table("members") for snapshot in snapshots))
    grouped = union_by_name(*map(_partial_group_stats, snapshots)).groupBy(
        "group", "text_sha256"
    )
    group_stats_df = grouped.agg(
        F.max("keep_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    duplicates_df = stored(group_stats_df.filter(col("group_size") > 1).drop("group"))
    keep_id = coalesce("keep_id", "id")
    return lookup_join(
        members_df, duplicates_df, "text_sha256", salt_by="id", how="left"
    ).select(
        col("id").alias(id_col),
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        col("id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def _lower_ascii(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts.fill_null(""))


def _digest(text: str) -> Column:
    return xxhash64(text)


def _verify_candidates(
    distinct_df: DataFrame, candidates_df: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Drop false positives by comparing full texts, and return each match with its group in the snapshot."""
    candidates_df = broadcast_if_small(candidates_df)
    incoming_df = distinct_df.drop("group").join(candidates_df, "digest", "left_semi")
    existing_df = snapshot.table("texts").join(
        candidates_df, ["bucket", "digest"], "left_semi"
    )
    return incoming_df.join(existing_df, ["digest", "text"]).select(
        "text_sha256", "group"
    )


def _write_buckets(texts: DataFrame, snapshot: Snapshot) -> None:
    def build_filter(bucket: pa.Table) -> pa.Table:
        fuse_filter = FuseFilter.build(bucket["digest"].to_numpy())
        return pa.table(
            {"bucket": bucket["bucket"][:1], "filter": [fuse_filter.to_bytes()]}
        )

    bucketed_df = texts.select(
        "digest", "text", "group", snapshot.bucket_of("digest").alias("bucket")
    )
    stored_df = stored(
        bucketed_df.repartitionById(snapshot.n_buckets, "bucket"),
        f"{snapshot.path}/texts",
        "bucket",
    )
    filters_df = (
        stored_df.select("bucket", "digest")
        .groupBy("bucket")
        .applyInArrow(build_filter, _SCHEMAS["filters"])
    )
    stored(filters_df, f"{snapshot.path}/filters")


def _partial_group_stats(snapshot: Snapshot) -> DataFrame:
    """Return the row count (`rows`) and largest id (`keep_id`) of each group within one batch."""
    grouped = snapshot.table("members").groupBy("text_sha256")
    stats_df = grouped.agg(F.max("id").alias("keep_id"), F.count("*").alias("rows"))
    return stats_df.join(snapshot.table("groups"), "text_sha256")
