"""Near-duplicate clustering with MinHash (Broder, 1997) and LSH banding.

SimHash matches texts that differ by a word or two. MinHash also matches texts with an edit every few lines.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    size,
    xxhash64,
    zip_with,
)

from lenslake.llm.hashing import mix64
from lenslake.operators.components import connected_components
from lenslake.runtime.combining import lookup_join, salted_join
from lenslake.runtime.shipping import make_arrow_udf
from lenslake.runtime.workspace import ScratchSpace

_SHINGLE_BYTES = 16
_SHINGLES_PER_BATCH = 2048
_BANDS, _BAND_HASHES = 32, 4
_MIN_JACCARD_SIMILARITY = 0.5

_BYTE_MULTIPLIERS = mix64(np.arange(_SHINGLE_BYTES))
_PERMUTATIONS = (
    mix64(np.arange(_BANDS * _BAND_HASHES), seed=1).astype(np.uint32)[:, None] | 1
)


def count_near_duplicates(
    texts_df: DataFrame, group_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the cluster size, as `copies`, for each unique `node` whose `text` has near duplicates.

    Only texts with the same value in `group_col` are clustered. Each text is compared with the smallest node in
    each of its LSH buckets, and linked to it if their estimated Jaccard similarity is at least 0.5. The cost is
    therefore linear in the cluster size, and pairs close to the threshold may or may not be linked.
    """

    def minhash(batch: pa.Array) -> pa.Array:
        encoded = batch.fill_null("").cast(pa.binary())
        return pa.array(
            [_minhash_signature(text.as_py()) for text in encoded], pa.list_(pa.int32())
        )

    df = scratch.store(
        texts_df.select(
            "node",
            group_col,
            make_arrow_udf(minhash, "array<int>")("text").alias("own"),
        )
    )
    bands = (
        xxhash64(group_col, F.slice("own", 1 + band * _BAND_HASHES, _BAND_HASHES))
        for band in range(_BANDS)
    )
    band_keys_df = df.select("node", explode(array(*bands)).alias("key"))
    buckets_df = band_keys_df.groupBy("key").agg(
        F.min("node").alias("root"), count("*").alias("size")
    )
    bucket_roots_df = scratch.store(buckets_df.filter(col("size") > 1).drop("size"))
    candidates_df = lookup_join(
        band_keys_df, bucket_roots_df, "key", salt_by="node"
    ).select("node", "root")
    candidates_df = scratch.store(
        candidates_df.filter(col("node") != col("root")).distinct()
    )

    hashes_df = df.select("node", "own")
    pairs_df = salted_join(
        candidates_df, hashes_df.toDF("root", "other"), "root", salt_by="node"
    ).join(hashes_df, "node")
    n_matches = size(
        array_remove(zip_with("own", "other", lambda left, right: left == right), False)
    )
    edges_df = pairs_df.filter(
        n_matches >= _MIN_JACCARD_SIMILARITY * len(_PERMUTATIONS)
    ).select("node", "root")

    components_df = connected_components(edges_df)
    cluster_sizes_df = scratch.store(
        components_df.groupBy("root").agg((count("*") + 1).alias("copies"))
    )
    non_roots_df = lookup_join(
        components_df, cluster_sizes_df, "root", salt_by="node"
    ).select("node", "copies")
    return scratch.store(non_roots_df.union(cluster_sizes_df))


def _minhash_signature(text: bytes) -> np.ndarray:
    """Compute the MinHash signature over all shingles of a UTF-8 text, ignoring case and punctuation."""
    normalised = re.sub(r"[\W_]+", " ", text.decode(errors="replace").lower()).strip()
    text_bytes = np.frombuffer(normalised.encode().ljust(_SHINGLE_BYTES), np.uint8)
    signature = np.full(len(_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(text_bytes) - _SHINGLE_BYTES + 1, _SHINGLES_PER_BATCH):
        chunk = text_bytes[start : start + _SHINGLES_PER_BATCH + _SHINGLE_BYTES - 1]
        shingle_hashes = mix64(np.convolve(chunk, _BYTE_MULTIPLIERS, "valid")).astype(
            np.uint32
        )
        np.minimum(
            signature, (_PERMUTATIONS * shingle_hashes).min(axis=1), out=signature
        )
    return signature.view(np.int32)
