"""Predefined queries that take `(spark, data_dir)` and read corpus tables from `<data_dir>/<name>.parquet`.

Each applies one operator to a full table and returns one row per document, with digests in place of texts.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from lenslake.llm.bpe import Vocabulary, encode_texts
from lenslake.llm.documents import split_words
from lenslake.llm.embedding_dedup import find_similar_vectors
from lenslake.llm.exact_dedup import find_exact_duplicates
from lenslake.llm.line_dedup import remove_repeated_lines
from lenslake.llm.mixing import mix_sources
from lenslake.llm.sharding import assign_shards
from lenslake.llm.simhash import find_near_duplicates
from lenslake.llm.substring_dedup import remove_repeated_passages
from lenslake.llm.toxicity import ToxicityModel


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `conversations` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% evaluation split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the corpus labels, excluding the held-out split."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), train_labels_df)


def rotating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(itertools.islice(itertools.cycle((5, 2, 1)), len(sources)))


def token_stats() -> dict[str, Column]:
    """Return columns for the token count and the SHA-256 of the space-separated decimal `token_ids`."""
    return {
        "n_tokens": size("token_ids").cast("bigint"),
        "ids_sha256": sha2(
            array_join(col("token_ids").cast("array<string>"), " "), 256
        ),
    }


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing the three-line windows that occur earlier in the corpus."""
    cleaned_df = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), window=3
    )
    return cleaned_df.select("doc_id", "n_lines", "n_removed", "text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded_df = encode_texts(docs, Vocabulary.from_file(), decode=True).withColumns(
        token_stats()
    )
    return decoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its cluster, linking within Hamming distance 4."""
    clusters_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among eight size-balanced shards, with a checksum of the sharded text.

    Shards are balanced by bytes rather than assigned by key, so a row's shard after adding another shard
    can't be predicted, and `grown_shard` is null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), n_shards=8).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.95, its cluster and a representative flag."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in previously seen 20-word windows, and a digest of the remaining words."""
    cleaned_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    kept_sha256 = sha2(array_join(split_words("text"), " "), 256)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the latest document in each group as kept.

    The corpus is processed incrementally in ingestion order: the lower half of the id range is written as a
    snapshot, and the upper half is deduplicated against it.
    """
    docs = read_table(spark, data_dir, "documents")
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    in_first_batch = (
        col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2
    ) & isnotnull("doc_id")
    return find_exact_duplicates(
        [docs.filter(in_first_batch), docs.filter(~in_first_batch)]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    score = train_corpus_toxicity_model(spark, data_dir).score("text").alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix of 1.5 times the corpus size, in at most two epochs."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(
        docs, rotating_weights, volume=1.5, max_epochs=2, whole_documents=False
    ).usage()
