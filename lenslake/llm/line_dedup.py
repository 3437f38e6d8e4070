"""Removes boilerplate that repeats line by line, by overlapping windows of lines. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lenslake.llm.documents import (
    WHITE_SPACE,
    pack_documents,
    unpack_documents,
    join_on_document_key,
)
from lenslake.llm.spans import remove_spans, span


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every line covered by a window of consecutive lines that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or higher up in the same one. Windows are judged on
    the input. Lines end at a line feed, and are compared by 64-bit hashes without the white space around
    them. Blank lines don't count towards a window, and go only if they lie inside one that goes.

    Returns every row with its remaining text, `n_lines`, `n_removed` and the merged `removed_spans` of
    line numbers. Null, empty and short texts have no windows and stay as they are; texts of any length
    are read whole. A null id comes last. Different texts with one id are ordered by their hash. Repeated
    rows are one document, and all get its result. An empty table gives an empty one.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    rows = pack_documents(docs, id_col, text_col)
    judged = _with_windows(
        join_on_document_key(rows, _find_first_occurrences(rows, window)), window
    )
    later = array_except(col("windows.span"), coalesce("first_spans", array()))
    remaining = when(isnotnull("text"), array_join("kept", "\n"))
    return unpack_documents(
        remove_spans(judged, "lines", later).withColumn("text", remaining),
        docs,
        text_col,
        n_lines=size("lines").cast("bigint"),
        n_removed=col("n_removed"),
        removed_spans=col("removed_spans"),
    )


def _find_first_occurrences(rows: DataFrame, window: int) -> DataFrame:
    """Per document, the `first_spans` of the windows that occur there before anywhere else.

    All its other windows are repeats. Asking it this way round takes an aggregate but no join on the
    window, so each task sends one row for a window that half of the corpus shares.
    """
    windows = (
        _with_windows(rows, window)
        .select("id", "digest", inline_outer("windows"))
        .filter(isnotnull("span"))
    )
    place = struct(isnull("id").alias("unnamed"), "id", "digest", "span")
    firsts = windows.groupBy(*(f"hash_{line}" for line in range(window))).agg(
        F.min(place).alias("place")
    )
    return (
        firsts.select("place.*")
        .groupBy("id", "digest")
        .agg(collect_list("span").alias("first_spans"))
    )


def _with_windows(rows: DataFrame, window: int) -> DataFrame:
    """Add the text's `lines`, and its `windows`, each with its span and the hashes of its lines."""

    def describe(line: Column, number: Column) -> Column:
        content = btrim(line, lit(WHITE_SPACE))
        return struct(
            number.alias("number"), when(content != "", xxhash64(content)).alias("hash")
        )

    def shifted(field: str, by: int) -> Column:
        return F.slice(
            col("filled")[field], by + 1, greatest(size("filled") - window + 1, lit(0))
        )

    spans = zip_with(shifted("number", 0), shifted("number", window - 1), span)
    hashes = (shifted("hash", line).alias(f"hash_{line}") for line in range(window))
    return (
        rows.withColumn(
            "lines", when(col("text") != "", split("text", "\n")).otherwise(array())
        )
        .withColumn(
            "filled",
            F.filter(
                transform("lines", describe), lambda line: line["hash"].isNotNull()
            ),
        )
        .withColumn("windows", arrays_zip(spans.alias("span"), *hashes))
    )
