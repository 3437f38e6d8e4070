"""Substring deduplication by doubling the length of repeated windows (Karp, Miller and Rosenberg, 1972).

A window can only repeat if its sub-windows do. The first level therefore checks all short windows, and each
later level doubles the length within the *runs* of words whose windows all repeated. This continues until no
runs remain or the requested window length is reached. Longer repeats are made up of windows of that length.

Runs are partitioned into blocks of bounded size. At each level, a block sends the hash of each distinct window
once to the bucket that owns it, and the bucket reports which of them it also received from other blocks.
This limits skew: even a passage shared by a third of the corpus costs its bucket only one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    lit,
    nvl,
    size,
    when,
)

from lenslake.functions.matrices import group_into_lists
from lenslake.llm.documents import (
    WORD_WITH_SPACE_PATTERN,
    pack_documents,
    unpack_documents,
    join_on_document_key,
    split_words,
)
from lenslake.llm.hashing import GOLDEN_RATIO, scale_to_range, mix64
from lenslake.llm.ragged import (
    to_byte_buffer,
    is_white_space,
    expand_ranges,
    to_list_array,
    slice_by_size,
    from_byte_buffer,
)
from lenslake.llm.spans import remove_spans, span
from lenslake.runtime.shipping import map_batches
from lenslake.runtime.workspace import ScratchSpace, stored

_MIN_WINDOW_LENGTH = 5
_MAX_ID = 2**63 - 1
_RUN_SCHEMA = (
    "id bigint, digest bigint, start int, n_words int, text string, block bigint"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    block_words: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position. Windows are evaluated against the original
    input. Words are compared without normalization, and windows by hash, with a false match rate below one in
    10^12 regardless of corpus size. `block_words` bounds task memory and does not affect results.

    Returns every row with its remaining text (words keep their trailing whitespace), `n_words`, `n_removed`
    and the merged `removed_spans` of word positions. Null, empty and short texts are unchanged. Very long
    texts are searched in overlapping chunks. Null ids sort last. Duplicate rows are treated as one document
    and all get the same result. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    packed_df = pack_documents(docs, id_col, text_col)
    joined_df = join_on_document_key(
        packed_df, _find_duplicate_spans(packed_df, window, block_words)
    )
    deduped_df = remove_spans(
        joined_df.withColumn("words", split_words("text", WORD_WITH_SPACE_PATTERN)),
        "words",
        nvl("spans", array()),
    )
    remaining_text = when(col("n_removed") > 0, array_join("kept", "")).otherwise(
        col("text")
    )
    return unpack_documents(
        deduped_df.withColumn("text", remaining_text),
        docs,
        text_col,
        n_words=size("words").cast("bigint"),
        n_removed=col("n_removed"),
        removed_spans=col("removed_spans"),
    )


def window_lengths(window: int) -> list[int]:
    """Return the window length for each level, e.g. 5, 10, 20. Each is double the previous, or double minus one."""
    half = math.ceil(window / 2)
    return [window] if half < _MIN_WINDOW_LENGTH else [*window_lengths(half), window]


def _find_duplicate_spans(
    packed_df: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Return the `spans` of words whose windows all have an earlier occurrence, for each document that has any."""
    lengths = window_lengths(window)
    with ScratchSpace() as scratch:
        runs_df = scratch.store(_build_initial_runs(packed_df, window, block_words))
        for length, next_length in zip(lengths, [*lengths[1:], window]):
            n_candidate_words = runs_df.agg(F.sum("n_words")).first()[0]
            if not n_candidate_words:
                break
            level = _DedupLevel(
                length,
                next_length,
                n_buckets=math.ceil(n_candidate_words / block_words),
            )
            runs_df = scratch.replace(runs_df, level.surviving_runs(runs_df))
        run_span = span(col("start"), col("start") + col("n_words") - 1)
        return stored(
            runs_df.groupBy("id", "digest").agg(collect_set(run_span).alias("spans"))
        )


def _build_initial_runs(
    packed_df: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Convert texts to runs in blocks of about `block_words` words, splitting longer texts into overlapping runs."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        words_assigned = 0
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), block_words
            ):
                normalized = _normalize_whitespace(batch["text"][chunk])
                runs = _TokenizedRuns(
                    batch[chunk].drop_columns("text").append_column("text", normalized)
                )
                starts = runs.window_starts(window)
                starts = starts[runs.positions(starts) % block_words == 0]
                ends = np.minimum(
                    starts + block_words + window - 1, runs.ends[runs.owners[starts]]
                )
                cumulative_words = words_assigned + np.cumsum(ends - starts)
                words_assigned += int((ends - starts).sum())
                yield pa.record_batch(
                    {
                        **runs.cut(starts, ends),
                        "block": first_block + cumulative_words // block_words,
                    }
                )

    texts_df = packed_df.select(
        col("id").cast("bigint"), "digest", lit(0).alias("start"), "text"
    ).dropna(subset="text")
    return map_batches(texts_df, assign_blocks, _RUN_SCHEMA)


class _TokenizedRuns:
    """The words of several runs as one flat array, each with a trailing space. Word indices refer to this array."""

    def __init__(self, runs: pa.Table | pa.RecordBatch):
        self._runs = pa.table(runs)
        content, text_offsets = to_byte_buffer(self._runs["text"].combine_chunks())
        word_offsets = np.append(0, np.flatnonzero(content == ord(" ")) + 1)
        self._words = from_byte_buffer(content, word_offsets)
        counts = np.diff(word_offsets.searchsorted(text_offsets))
        self.ends = np.cumsum(counts)
        self.owners = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        self._shifts = self._runs["start"].to_numpy() - (self.ends - counts)

    def window_starts(self, length: int) -> np.ndarray:
        return np.flatnonzero(
            np.arange(len(self._words)) + length <= self.ends[self.owners]
        )

    def positions(self, word_indices: np.ndarray) -> np.ndarray:
        """Map word indices to positions within their source documents."""
        return (word_indices + self._shifts[self.owners[word_indices]]).astype(np.int32)

    def ids(self, word_indices: np.ndarray) -> np.ndarray:
        return self._runs["id"].fill_null(_MAX_ID).to_numpy()[self.owners[word_indices]]

    def word_hashes(self) -> np.ndarray:
        encoded = self._words.view(pa.binary()).dictionary_encode()
        distinct_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return distinct_hashes[encoded.indices.to_numpy()]

    def cut(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        """Return the columns of new runs covering the word index ranges `[starts, ends)`."""
        counts = (ends - starts).astype(np.int32)
        key_columns = {
            name: self._runs[name].take(self.owners[starts]).combine_chunks()
            for name in ("id", "digest")
        }
        texts = pc.binary_join(
            to_list_array(self._words.take(expand_ranges(starts, counts)[1]), counts),
            "",
        )
        return {
            **key_columns,
            "start": self.positions(starts),
            "n_words": counts,
            "text": texts,
        }


@dataclass(frozen=True)
class _DedupLevel:
    """One doubling round. Keeps all repeated windows or, at the last level, only those with an earlier occurrence."""

    length: int
    next_length: int
    n_buckets: int

    @property
    def is_last(self) -> bool:
        return self.length == self.next_length

    def surviving_runs(self, runs_df: DataFrame) -> DataFrame:
        # Before the last level, a hash collision only keeps an extra candidate, so 32-bit hashes are enough.
        payload_schema = (
            "checks array<bigint>, ids array<bigint>, starts array<int>"
            if self.is_last
            else "checks array<int>"
        )
        requests_df = runs_df.groupBy("block").applyInArrow(
            lambda block: self._ask(block),
            f"bucket bigint, asker bigint, first bigint, {payload_schema}",
        )
        responses_df = requests_df.groupBy("bucket").applyInArrow(
            lambda bucket: self._answer(bucket), "asker bigint, hits array<int>"
        )
        cogrouped = runs_df.groupBy("block").cogroup(responses_df.groupBy("asker"))
        return cogrouped.applyInArrow(
            lambda block, responses: self._narrow(block, responses), _RUN_SCHEMA
        )

    def _ask(self, block: pa.Table) -> pa.Table:
        """Build one request row per bucket, with a second, independent hash of each distinct window it owns."""
        runs = _TokenizedRuns(block)
        word_hashes = runs.word_hashes()
        windows = runs.window_starts(self.length)
        hashes = self._hashes(word_hashes)[windows]
        sort_keys = self._order(runs, windows)
        _, earliest, _ = _find_duplicate_hashes(hashes, sort_keys)

        check_hashes = self._hashes(mix64(word_hashes))[windows[earliest]].view(
            np.int64
        )
        payload = {
            "checks": (
                check_hashes if self.is_last else (check_hashes >> 32).astype(np.int32)
            )
        }
        payload |= {
            name: values[earliest] for name, values in zip(("ids", "starts"), sort_keys)
        }
        window_buckets = scale_to_range(hashes[earliest], self.n_buckets)
        bucket_starts = np.flatnonzero(np.diff(window_buckets, prepend=-1))
        buckets = window_buckets[bucket_starts]
        counts = np.diff(bucket_starts, append=len(window_buckets))
        list_columns = {
            name: to_list_array(values, counts) for name, values in payload.items()
        }
        block_ids = pa.repeat(block["block"][0], len(buckets))
        return pa.table(
            {"bucket": buckets, "asker": block_ids, "first": bucket_starts}
            | list_columns
        )

    def _answer(self, bucket: pa.Table) -> pa.Table:
        """Return each block's distinct-window indices that also occur in another block (earlier, at the last level)."""
        sort_keys = [
            pc.list_flatten(bucket[name]).to_numpy()
            for name in ("ids", "starts")
            if self.is_last
        ]
        _, _, is_duplicate = _find_duplicate_hashes(
            pc.list_flatten(bucket["checks"]).to_numpy(), sort_keys
        )
        rows, distinct_indices = expand_ranges(
            bucket["first"].to_numpy(),
            pc.list_value_length(bucket["checks"]).to_numpy(),
        )
        hits = group_into_lists(
            rows[is_duplicate],
            distinct_indices[is_duplicate].astype(np.int32),
            len(bucket),
        )
        return pa.table({"asker": bucket["asker"], "hits": hits}).filter(
            pc.greater(hits.value_lengths(), 0)
        )

    def _narrow(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Merge consecutive duplicate windows into runs, keeping those long enough for the next level's window."""
        runs = _TokenizedRuns(block)
        windows = runs.window_starts(self.length)
        distinct_indices, _, is_duplicate = _find_duplicate_hashes(
            self._hashes(runs.word_hashes())[windows], self._order(runs, windows)
        )
        if len(responses):
            is_duplicate |= np.isin(
                distinct_indices,
                pc.list_flatten(responses["hits"]).to_numpy(),
                kind="table",
            )

        duplicates = windows[is_duplicate]
        is_run_start = (np.diff(duplicates, prepend=-2) > 1) | (
            np.diff(runs.owners[duplicates], prepend=-1) > 0
        )
        starts = duplicates[is_run_start]
        ends = duplicates[np.roll(is_run_start, -1)] + self.length
        long_enough = ends - starts >= self.next_length
        next_runs = runs.cut(starts[long_enough], ends[long_enough])
        return pa.table(
            {**next_runs, "block": pa.repeat(block["block"][0], int(long_enough.sum()))}
        )

    def _hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the hash of the window starting at each word."""
        hashes = np.zeros(len(word_hashes) - self.length + 1, np.uint64)
        for offset in range(self.length):
            hashes *= GOLDEN_RATIO
            hashes ^= word_hashes[offset : offset + len(hashes)]
        return hashes

    def _order(self, runs: _TokenizedRuns, windows: np.ndarray) -> list[np.ndarray]:
        return [runs.ids(windows), runs.positions(windows)] if self.is_last else []


def _normalize_whitespace(texts: pa.Array) -> pa.Array:
    """Normalize texts so that each word is followed by exactly one space and no other whitespace remains."""
    content, offsets = to_byte_buffer(pc.binary_join_element_wise(texts, "", " "))
    is_space = is_white_space(content)
    extra_spaces = np.flatnonzero(is_space & np.roll(is_space, 1))
    normalized = np.delete(
        np.where(is_space, np.uint8(ord(" ")), content), extra_spaces
    )
    return from_byte_buffer(normalized, offsets - extra_spaces.searchsorted(offsets))


def _find_duplicate_hashes(
    hashes: np.ndarray, sort_keys: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each entry's index among the distinct hashes, the earliest entry per hash, and a duplicate mask.

    With `sort_keys`, an entry is a duplicate if it sorts strictly after another entry with the same hash.
    Without them, every entry whose hash occurs more than once is a duplicate.
    """
    sort_order = (
        np.lexsort([*reversed(sort_keys), hashes]) if sort_keys else np.argsort(hashes)
    )
    is_group_start = np.append(True, np.diff(hashes[sort_order]) != 0)
    distinct_indices = np.empty(len(hashes), np.int32)
    distinct_indices[sort_order] = np.cumsum(is_group_start) - 1
    earliest = sort_order[is_group_start]
    if not sort_keys:
        return (
            distinct_indices,
            earliest,
            np.bincount(distinct_indices)[distinct_indices] > 1,
        )
    return (
        distinct_indices,
        earliest,
        np.any(
            [column != column[earliest][distinct_indices] for column in sort_keys],
            axis=0,
        ),
    )
