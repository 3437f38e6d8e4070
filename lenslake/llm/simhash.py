"""Near-duplicate text detection with SimHash (Charikar, 2002), using Golay-code fuzzy keys as join keys."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lenslake.functions.matrices import chunk_slices, group_into_lists
from lenslake.llm import golay
from lenslake.llm.documents import (
    pack_documents,
    unpack_documents,
    join_on_document_key,
)
from lenslake.llm.grouping import component_ids
from lenslake.operators.components import LocalUnionFind
from lenslake.runtime.combining import lookup_join
from lenslake.runtime.settings import small_batches
from lenslake.runtime.shipping import make_arrow_udf, map_batches
from lenslake.runtime.workspace import ScratchSpace, stored

_HASH_SEED = 42

# Each fingerprint expands to about 100 keys, so input size in bytes underestimates the work.
_FINGERPRINTS_PER_TASK = 20_000
_FINGERPRINTS_PER_BATCH = 4096


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    part_rows: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, 64-bit `fingerprint` and `component_id`, the smallest id in its connected component.

    Shingles are sequences of `shingle_words` words, ASCII-lowercased and including repeats; a shorter text
    is a single shingle. A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes.
    Fingerprints are linked if their Hamming distance is at most `max_distance` (up to 4), with no false negatives.
    Fingerprints that share a key are compared in parts of about `part_rows` rows, which does not affect results.

    Texts are never truncated. Null texts and texts without words get fingerprint zero and are linked like any
    other. Duplicate rows get identical results, and sharing an id does not link rows. `component_id` is null
    only if every id in the component is null. Empty input produces empty output.
    """
    components_df = _assign_components(
        pack_documents(docs, id_col, text_col), shingle_words, max_distance, part_rows
    )
    return components_df.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    part_rows: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each `find_near_duplicates` component, preserving all columns.

    Ties between different texts with that id are broken by the smaller hash, and between duplicate rows arbitrarily.
    """
    packed_df = pack_documents(docs, id_col, text_col)
    components_df = _assign_components(
        packed_df, shingle_words, max_distance, part_rows
    )
    min_id_df = components_df.filter(col("id").eqNullSafe(col("component_id")))
    canonical_df = (
        min_id_df.groupBy("root", "id")
        .agg(F.min("digest").alias("digest"))
        .drop("root")
    )
    return unpack_documents(
        join_on_document_key(
            packed_df.dropDuplicates(["id", "digest"]), canonical_df, "left_semi"
        ),
        docs,
        text_col,
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed integer. Lowercasing and whitespace splitting are ASCII-only."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _assign_components(
    packed_df: DataFrame, shingle_words: int, max_distance: int, part_rows: int
) -> DataFrame:
    """Return each row's `id`, `digest` and `fingerprint`, plus its component's min id and min fingerprint (`root`)."""
    if shingle_words < 1 or not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"a shingle needs a word, and the distance must be from 0 to {golay.MAX_DISTANCE}"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.binary())
        return pa.array(
            (compute_simhash(text.as_py(), shingle_words) for text in encoded),
            pa.int64(),
        )

    with small_batches(packed_df.sparkSession):
        fingerprints_df = stored(
            packed_df.select(
                "id",
                "digest",
                make_arrow_udf(compute_fingerprints, "bigint")("text").alias("node"),
            )
        )

    with ScratchSpace() as scratch:
        nodes_df = scratch.store(
            fingerprints_df.groupBy("node").agg(
                F.min("id").alias("id"), count("*").alias("copies")
            )
        )
        links_df = _find_verified_links(
            _assign_tiles(nodes_df, part_rows, scratch), max_distance
        )
        components_df = stored(component_ids(nodes_df, links_df))
    return lookup_join(
        fingerprints_df, components_df, "node", salt_by="id", how="left"
    ).select(
        "id",
        "digest",
        col("node").alias("fingerprint"),
        coalesce("component_id", "id").alias("component_id"),
        coalesce("root", "node").alias("root"),
    )


def _assign_tiles(
    nodes_df: DataFrame, part_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each distinct fingerprint (`node`) to every `tile` in which it must be compared.

    Each key normally maps to one tile. The fingerprints of a skewed key are hash-partitioned into parts,
    and each pair of parts forms a tile.
    """

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(len(batch), _FINGERPRINTS_PER_BATCH):
                fingerprints = batch["node"][chunk]
                keys = group_into_lists(
                    *golay.fuzzy_keys(fingerprints.to_numpy()), len(fingerprints)
                )
                yield pa.record_batch({"node": fingerprints, "keys": keys})

    n_tasks = max(
        nodes_df.count() // _FINGERPRINTS_PER_TASK,
        nodes_df.sparkSession.sparkContext.defaultParallelism,
    )
    key_lists_df = map_batches(
        nodes_df.select("node").repartition(n_tasks),
        add_keys,
        "node bigint, keys array<bigint>",
    )
    keyed_df = key_lists_df.select("node", explode("keys").alias("key"))
    part_counts_df = keyed_df.groupBy("key").agg(
        ceil(count("*") / part_rows).alias("parts")
    )
    skewed_keys_df = scratch.store(part_counts_df.filter(col("parts") > 2))

    part = pmod(xxhash64("node", "key"), "parts")
    other_parts = array_remove(sequence(lit(0), col("parts") - 1), part)
    paired_df = lookup_join(keyed_df, skewed_keys_df, "key", salt_by="node", how="left")
    paired_df = paired_df.select(
        "node", "key", part.alias("part"), explode_outer(other_parts).alias("other")
    )
    return paired_df.select(
        xxhash64("key", least("part", "other"), greatest("part", "other")).alias(
            "tile"
        ),
        "node",
    )


def _find_verified_links(tiled_df: DataFrame, max_distance: int) -> DataFrame:
    """Self-join each tile's fingerprints by sorting. Tasks emit spanning trees of the matches instead of all pairs."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = nodes = np.empty(0, np.int64)
        for batch in batches:
            tiles = np.append(tiles, batch["tile"].to_numpy())
            nodes = np.append(nodes, batch["node"].to_numpy())
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            yield _link_within_tiles(
                tiles[:last_tile_start], nodes[:last_tile_start], max_distance
            )
            tiles = tiles[last_tile_start:]
            nodes = nodes[last_tile_start:]
        yield _link_within_tiles(tiles, nodes, max_distance)

    return map_batches(
        tiled_df.repartition("tile").sortWithinPartitions("tile"),
        verify_candidates,
        "node bigint, root bigint",
    )


def _link_within_tiles(
    tiles: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link fingerprints within `max_distance` by comparing all pairs in each tile, one row offset at a time."""
    same_as_next = np.append(tiles[1:] == tiles[:-1], False)[: len(tiles)]
    shares_tile = same_as_next | np.roll(same_as_next, 1)
    tiles = tiles[shares_tile]
    nodes = nodes[shares_tile]

    union_find = LocalUnionFind(pa.array(nodes), pa.array(nodes))
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    rows = np.arange(len(nodes))
    offset = 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        matches = rows[
            np.bitwise_count((nodes[rows] ^ nodes[rows + offset]).view(np.uint64))
            <= max_distance
        ]
        union_find.link(matches, matches + offset)
        offset += 1
    return union_find.stars()
