"""Synthetic test corpora and naive reference implementations of the operators."""

from __future__ import annotations

import itertools
import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "digest",
    "rest",
    "key",
    "value",
    "row",
    "lines",
    "words",
    "kept",
    "range",
    "node",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed: int, num_words: int, per_line: int = 8) -> str:
    """Generate a sequence of random words that is unique to the seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abdeghiklmnorstué", k=rng.randint(2, 7)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows covering duplicate texts, rows and ids, shared passages, nulls, blanks and special characters."""
    passage = generate_text(1, 64)
    return [
        *(
            (doc_id, generate_text(doc_id + 100, 5 + 13 * doc_id))
            for doc_id in range(20, 40)
        ),
        (7, f"{generate_text(2, 30)}\n{passage}\n{generate_text(3, 30)}"),
        (3, f"{passage}\n{generate_text(4, 16)}\n{passage}"),
        (-5, generate_text(5, 400)),
        (41, generate_text(5, 400)),
        (42, generate_text(5, 400).upper()),
        (43, generate_text(5, 400).replace("a", "A")),
        (44, generate_text(5, 400) + " appendix"),
        (45, passage.replace("\n", " \r\n\n\t")),
        (46, None),
        (47, ""),
        (48, " \t\n\n\n\x0b\x0c\r\n"),
        (49, "one"),
        (
            50,
            "İstanbul ΣΑΣ J̌ é ́x a b c\x1cd\x85e \x00 漢字かな 😀 it's <|endoftext|>x 3.14",
        ),
        (51, "same\n" * 60),
        (52, generate_text(6, 50)),
        (52, generate_text(6, 50)),
        (53, generate_text(7, 50)),
        (53, generate_text(8, 50)),
        (None, f"{generate_text(9, 40)}\n{passage}"),
        (None, None),
        (2**62, passage),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], clashing: bool = False
) -> DataFrame:
    """Create a multi-partition DataFrame from rows of id, text and optional source."""
    schema = [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())][
        : len(rows[0]) if rows else 3
    ]
    table = pa.table(
        {
            name: pa.array([row[i] for row in rows], data_type)
            for i, (name, data_type) in enumerate(schema)
        }
    )
    docs = spark.createDataFrame(table).repartition(3)
    return (
        docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))
        if clashing
        else docs
    )


def preserves_conflicting_columns(result_df: DataFrame) -> bool:
    """Return whether all columns with conflicting names still have their original values."""
    return all(
        row[name] == name
        for row in result_df.collect()
        for name in CONFLICTING_COLUMN_NAMES
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def connected_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component, given edges between row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = split_words(lower_ascii(text))
    starts = range(max(len(tokens) - shingle_size, 0) + 1) if tokens else ()
    hashes = [
        xxhash.xxh64(
            " ".join(tokens[start : start + shingle_size]).encode(), seed=42
        ).intdigest()
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_duplicates(
    rows: Sequence[tuple], max_distance: int = 4
) -> list[tuple]:
    """Return each row's id, unsigned SimHash fingerprint and component id by comparing all pairs."""
    ids = [row[0] for row in rows]
    fingerprints = [simhash(row[1]) for row in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = (
        pair
        for pair in pairs
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return list(zip(ids, fingerprints, connected_component_ids(ids, edges)))
