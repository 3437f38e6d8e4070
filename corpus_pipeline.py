"""Pipeline that turns raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and `sf_dir` is the
directory containing the corpus tables. Stages read the columns in `COLUMNS`, all of which are nullable, and drop
the rest. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from lenslake.llm.bpe import Vocabulary, encode_texts
from lenslake.llm.documents import WORD_PATTERN
from lenslake.llm.line_dedup import remove_repeated_lines
from lenslake.llm.mixing import mix_sources
from lenslake.llm.queries import (
    train_corpus_toxicity_model,
    read_table,
    rotating_weights,
    token_stats,
)
from lenslake.llm.simhash import drop_near_duplicates
from lenslake.runtime.workspace import ScratchSpace, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more, using a classifier trained on the labelled documents in `sf_dir`.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null text is scored as empty.
    """
    return docs.select(COLUMNS).filter(
        train_corpus_toxicity_model(spark, sf_dir).score("text") < 0.5
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line spans that occurred earlier, and recompute `n_chars` for the modified texts.

    A document is dropped if this removes all its words. Texts that were already null or empty are kept. Null ids
    sort last, and duplicate rows have the same lines removed.
    """
    cleaned_df = remove_repeated_lines(docs.select(COLUMNS), window=3)
    is_shortened = col("n_removed") > 0
    n_chars = when(is_shortened, length("text")).otherwise(col("n_chars"))
    return (
        cleaned_df.filter(~is_shortened | col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping exactly one row per cluster: the one with the smallest id (nulls last).

    Clusters are the connected components of SimHashes within a Hamming distance of 4. Duplicate rows share a
    cluster, as do all null and empty texts.
    """
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=4, max_distance=4)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 1.5x the input word count, cycling the weights 5, 2 and 1 over the sources (null source last).

    Documents are never split. Each input row, including duplicates, is emitted zero, one or two times. Rows without
    words are dropped.
    """
    return (
        mix_sources(docs.select(COLUMNS), rotating_weights, volume=1.5, max_epochs=2)
        .documents()
        .select(COLUMNS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `token_ids`, the token count, and hashes of the ids and the decoded text.

    Null and empty texts produce no token ids. Duplicate rows are preserved.
    """
    encoded_df = encode_texts(docs.select(COLUMNS), Vocabulary.from_file(), decode=True)
    return encoded_df.withColumns(
        token_stats() | {"decoded_sha256": sha2("decoded", 256)}
    ).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_by_source),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with ScratchSpace() as scratch:
        docs = scratch.store(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in middle_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir))
