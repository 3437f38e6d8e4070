"""BPE encoding with a lookup table of distinct words, and decoding with a lookup table of subword pieces.

Texts are split into words in Spark tasks and deduplicated, so each distinct word is tokenized once. Token ids
are then joined back by position. The most frequent words would skew a shuffle, so they use a size-limited
broadcast. Only occurrences of the remaining words are shuffled to the word table and back to their documents.

Both broadcast joins operate on whole arrays. Exploding to one row per word or token would cost several times more.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    log2,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lenslake.llm.documents import (
    WHITE_SPACE,
    pack_documents,
    unpack_documents,
    join_on_document_key,
)
from lenslake.llm.ragged import (
    to_byte_buffer,
    count_per_row,
    is_white_space,
    expand_ranges,
    to_list_array,
    slice_by_size,
    from_byte_buffer,
)
from lenslake.runtime.shipping import map_batches
from lenslake.runtime.workspace import ScratchSpace, stored

DEFAULT_VOCABULARY = "word_bpe_49k.json"
_MAX_COMMON_WORD_LENGTH = 32
_TEXT_BYTES_PER_BATCH = 1 << 19
_TOKENS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a `tokenizers` file, serialized with each task so executors don't need the file."""

    definition: str
    size: int

    @classmethod
    def from_file(cls, path: str | None = None) -> Vocabulary:
        """Load a BPE tokenizer that marks word ends and drops whitespace, by default from `TOKENIZER_DIR`.

        Other tokenizers are rejected because their token ids depend on more than the individual words.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pretokenized_ids = tokenizer.encode(
            ["one", ",", "two", "."], is_pretokenized=True
        ).ids
        if (
            tokenizer.decoder
            or tokenizer.encode(f"one,{WHITE_SPACE}two.").ids != pretokenized_ids
        ):
            raise ValueError(
                f"{path} must drop white space, part words from punctuation and have no decoder"
            )
        return cls(tokenizer.to_str(), max(tokenizer.get_vocab().values()) + 1)

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that holds all token ids and `size`, the placeholder id for words not yet encoded."""
        return np.min_scalar_type(self.size)

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.id_type).tobytes()

    def pieces(self) -> pa.Array:
        """Return the subword pieces indexed by token id, with null for unused ids."""
        return pa.array(
            map(Tokenizer.from_str(self.definition).id_to_token, range(self.size)),
            pa.string(),
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    common_words: int = 1 << 19,
    decode: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, replacing its text with `token_ids`. No special tokens are added.

    `decode` also adds the output of `decode_ids`, without sending the ids through a second Python worker.
    At most `common_words` words of up to 32 bytes are broadcast; this limit does not affect results. Texts are
    never truncated, and null or empty texts produce no tokens. Document ids may be null or duplicated, and
    duplicate rows are preserved. Empty input produces empty output. `docs` is scanned three times
    and must be deterministic.
    """
    packed_df = pack_documents(docs, id_col, text_col).fillna("", ["text"])
    with ScratchSpace() as scratch:
        word_table = scratch.store(_build_word_table(packed_df, vocabulary))
        is_common = _is_common(word_table, common_words)
        common_bc = docs.sparkSession.sparkContext.broadcast(
            word_table.filter(is_common).drop("count").toArrow()
        )
        rare_words = _extract_rare_words(packed_df, common_bc).join(
            word_table.filter(~is_common), "word"
        )
        ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
        rare_ids = stored(
            rare_words.groupBy("id", "digest").agg(ordered_ids.alias("rare"))
        )
    partial_df = join_on_document_key(
        _encode_common_words(packed_df, common_bc, vocabulary), rare_ids
    ).select("rest", "draft", "rare")
    output_fields = StructType.fromDDL("token_ids array<int>, decoded string")[
        : 2 if decode else 1
    ]
    pieces_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.pieces())

    def finalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _merge_rare_word_ids(batches, vocabulary)
        return _decode_batches(encoded, pieces_bc.value) if decode else encoded

    encoded_df = map_batches(
        partial_df,
        finalize_batches,
        StructType([partial_df.schema["rest"], *output_fields]),
    )
    return unpack_documents(
        encoded_df,
        docs.drop(text_col),
        **{name: col(name) for name in output_fields.names},
    )


def decode_ids(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with each row's subword pieces joined by spaces, including special tokens.

    Out-of-vocabulary ids are skipped, matching the tokenizer. Null ids are also skipped, and a null or empty
    array decodes to an empty string. Rows are decoded independently, without a shuffle.
    """
    pieces_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.pieces())
    packed_df = encoded_df.select(
        struct("*").alias("rest"), col(ids_col).alias("token_ids")
    )
    schema = StructType([*packed_df.schema]).add("decoded", "string")
    decoded_df = map_batches(
        packed_df, lambda batches: _decode_batches(batches, pieces_bc.value), schema
    )
    return unpack_documents(decoded_df, encoded_df, decoded=col("decoded"))


def _split_into_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.ChunkedArray, np.ndarray]]:
    """For each batch, yield the batch without `text`, its flattened words, and the word count per row."""
    for batch in batches:
        slices = slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
        )
        words, counts = zip(*(_words(batch["text"][chunk]) for chunk in slices))
        yield batch.drop_columns("text"), pa.chunked_array(words), np.concatenate(
            counts
        )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before whitespace, and between an ASCII letter and a period or comma. No token spans these boundaries.

    Words keep their leading whitespace, so they are zero-copy views of the input texts.
    """
    text_bytes, text_offsets = to_byte_buffer(texts)
    punctuation_indices = (
        np.flatnonzero((text_bytes[1:] == ord(".")) | (text_bytes[1:] == ord(","))) + 1
    )
    is_boundary = np.append(is_white_space(text_bytes), True)
    is_boundary[1:] &= ~is_boundary[:-1]
    is_boundary[punctuation_indices] = (
        text_bytes[punctuation_indices - 1] | 0x20
    ) - ord("a") < 26
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(text_bytes, word_offsets), np.diff(
        word_offsets.searchsorted(text_offsets)
    )


def _build_word_table(packed_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `word` with its `count` and its packed token `ids`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _ in _split_into_words(batches):
            yield from pa.table(
                words.value_counts().flatten(), ["word", "count"]
            ).to_batches(_TOKENS_PER_BATCH)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        for batch in batches:
            words = (
                word.decode(errors="replace")
                for word in batch["word"].cast(pa.binary()).to_numpy(False)
            )
            ids = (
                vocabulary.pack(tokenizer.encode(word, add_special_tokens=False).ids)
                for word in words
            )
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    partial_counts = map_batches(
        packed_df.select("text"), count_words, "word string, count bigint"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return map_batches(
        word_counts, encode_words, "word string, count bigint, ids binary"
    )


def _is_common(word_table: DataFrame, limit: int) -> Column:
    """Return a predicate that matches the most frequent short words, at most `limit` of them."""
    is_short = octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    bucket = floor(8 * log2("count"))
    histogram = sorted(
        word_table.filter(is_short).groupBy(bucket).agg(count("*")).collect(),
        reverse=True,
    )
    running_totals = itertools.accumulate(n_words for _, n_words in histogram)
    return is_short & (
        bucket
        > next(
            (
                bucket_id
                for (bucket_id, _), total in zip(histogram, running_totals)
                if total > limit
            ),
            -1,
        )
    )


def _extract_rare_words(
    packed_df: DataFrame, common_bc: Broadcast[pa.Table]
) -> DataFrame:
    """Return each rare `word` occurrence with its document key and `position` among that document's rare words."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, words, counts in _split_into_words(batches):
            is_rare = pc.invert(pc.is_in(words, common_bc.value["word"]))
            doc_indices, positions = expand_ranges(
                0, count_per_row(np.flatnonzero(is_rare), counts)
            )
            occurrences = documents.take(doc_indices).append_column(
                "position", pa.array(positions, pa.int32())
            )
            yield from pa.table(occurrences).append_column(
                "word", words.filter(is_rare)
            ).to_batches()

    texts = packed_df.select("id", "digest", "text")
    return map_batches(
        texts,
        extract_batches,
        texts.schema[:2].add("position", "integer").add("word", "string"),
    )


def _encode_common_words(
    packed_df: DataFrame, common_bc: Broadcast[pa.Table], vocabulary: Vocabulary
) -> DataFrame:
    """Replace `text` with `draft`, a partial encoding with ids for common words and a placeholder per rare word.

    The column is compressed here because it is shuffled, and the shuffle codec compresses token ids poorly.
    """
    placeholder = vocabulary.pack([vocabulary.size])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_lookup = pa.concat_arrays(
            [*common_bc.value["ids"].chunks, pa.array([placeholder])]
        )
        for documents, words, counts in _split_into_words(batches):
            word_indices = to_list_array(
                pc.index_in(words, common_bc.value["word"]).combine_chunks(), counts
            )
            for chunk in slice_by_size(counts, _TOKENS_PER_BATCH):
                ids = id_lookup.take(
                    word_indices[chunk].flatten().fill_null(len(common_bc.value))
                )
                buffers = pc.binary_join(
                    to_list_array(ids, counts[chunk]), b""
                ).to_numpy(False)
                yield documents[chunk].append_column(
                    "draft", pa.array([zlib.compress(buf, 1) for buf in buffers])
                )

    return map_batches(
        packed_df,
        encode_batches,
        StructType([*packed_df.drop("text").schema]).add("draft", "binary"),
    )


def _merge_rare_word_ids(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Build `token_ids` by replacing the placeholders in `draft` with the document's `rare` word ids, in order."""
    id_type = vocabulary.id_type
    placeholder_id = vocabulary.size

    def fill_placeholders(
        compressed: bytes, rare_word_ids: list[bytes] | None
    ) -> bytes:
        partial_ids = zlib.decompress(compressed)
        segments = []
        start = 0
        offsets = (
            np.flatnonzero(np.frombuffer(partial_ids, id_type) == placeholder_id)
            * id_type.itemsize
        )
        for offset, word_ids in zip(offsets.tolist(), rare_word_ids or (), strict=True):
            segments += partial_ids[start:offset], word_ids
            start = offset + id_type.itemsize
        return b"".join([*segments, partial_ids[start:]])

    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["draft"]).to_numpy(), _TOKENS_PER_BATCH
        ):
            buffers = list(
                map(
                    fill_placeholders,
                    batch["draft"][chunk].to_pylist(),
                    batch["rare"][chunk].to_pylist(),
                )
            )
            ids = np.frombuffer(b"".join(buffers), id_type).astype(np.int32)
            counts = np.array([len(buf) // id_type.itemsize for buf in buffers])
            yield pa.record_batch(
                {"rest": batch["rest"][chunk], "token_ids": to_list_array(ids, counts)}
            )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], pieces: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Look up the subword pieces for `token_ids` and join each row's pieces with spaces as `decoded`."""
    for batch in batches:
        counts = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
        for chunk in slice_by_size(counts, _TOKENS_PER_BATCH):
            ids = batch["token_ids"][chunk].flatten().fill_null(-1).to_numpy()
            tokens = pieces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(pieces))))
            unknown_counts = count_per_row(
                np.flatnonzero(tokens.is_null()), counts[chunk]
            )
            texts = pc.binary_join(
                to_list_array(tokens.drop_null(), counts[chunk] - unknown_counts), " "
            )
            yield batch[chunk].append_column("decoded", texts)
