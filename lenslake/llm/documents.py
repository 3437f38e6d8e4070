"""Shared helpers for text operators: word splitting, and an internal schema that avoids column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_WITH_SPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"


def split_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def pack_documents(
    docs: DataFrame, id_col: str, text_col: str, **extra_columns: Column
) -> DataFrame:
    """Project to the internal schema: `id`, `text`, `digest`, `rest` and any `extra_columns`.

    `digest` is a hash of the text, and `rest` is a struct of every input column except the text.
    (`id`, `digest`) is the document key, which works even when ids are duplicated or null.
    """
    return docs.select(
        _quoted_column(id_col).alias("id"),
        _quoted_column(text_col).alias("text"),
        xxhash64(_quoted_column(text_col)).alias("digest"),
        struct(
            *(_quoted_column(name) for name in docs.columns if name != text_col)
        ).alias("rest"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_documents(
    rows: DataFrame, docs: DataFrame, text_col: str | None = None, **results: Column
) -> DataFrame:
    """Restore the columns of `docs` from `rows` in the internal schema, and append the `results` columns."""
    passthrough_names = [name for name in docs.columns if name.lower() not in results]
    columns = {
        name: col("text") if name == text_col else col("rest")[name]
        for name in passthrough_names
    }
    return rows.select(
        *(column.alias(name) for name, column in (columns | results).items())
    )


def join_on_document_key(
    rows: DataFrame, other: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two DataFrames on the document key (`id`, `digest`), using null-safe equality for `id`."""
    other = other.withColumnsRenamed({"id": "fact_id", "digest": "fact_digest"})
    join_condition = (col("digest") == col("fact_digest")) & col("id").eqNullSafe(
        col("fact_id")
    )
    return rows.join(other, join_condition, how).drop("fact_id", "fact_digest")


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
