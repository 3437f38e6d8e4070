import collections

import pytest

import corpus_pipeline
from lenslake.runtime.workspace import stored
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    brute_force_near_duplicates,
    generate_text,
    split_words,
)

TOXIC_WORD = "zwyxjq"  # Synthetic placeholder for a toxic word.
FOOTER = generate_text(1000, 24)


def write_corpus(spark, path, rows, labels):
    docs_df = documents(
        spark,
        [
            (doc_id, text, ["a", "b", None][len(text or "") % 3])
            for doc_id, text in rows
        ],
        True,
    )
    docs_df = docs_df.selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars", "0 AS n_removed"
    )
    stored(
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        f"{path}/labels.parquet",
    )
    return stored(docs_df, f"{path}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, f"{generate_text(doc_id + 500, 80)}\n{FOOTER}")
        for doc_id in range(100, 160)
    ]
    toxic = [
        (doc_id, f"{generate_text(doc_id + 500, 80)} {TOXIC_WORD}")
        for doc_id in range(200, 220)
    ]
    near_duplicates = [
        (300, generate_text(300, 2000, per_line=2000)),
        (301, generate_text(300, 2000, per_line=2000) + " more"),
    ]
    labels = [(doc_id, 0) for doc_id, _ in clean] + [
        (doc_id, 1) for doc_id, _ in toxic[:15]
    ]
    docs_df = write_corpus(
        spark, tmp_path, clean + toxic + near_duplicates + make_edge_case_rows(), labels
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df.collect())
    non_toxic, trimmed, deduplicated, mixed, encoded = stage_outputs

    assert all(
        list(rows[0].asDict()) == corpus_pipeline.COLUMNS for rows in stage_outputs[:-1]
    )
    assert collections.Counter(row[:2] for row in non_toxic) == collections.Counter(
        clean + near_duplicates + make_edge_case_rows()
    )
    assert [row.doc_id for row in trimmed if FOOTER in (row.text or "")] == [100]
    assert {row.doc_id for row in non_toxic} - {row.doc_id for row in trimmed} == {
        41,
        45,
        2**62,
    }
    assert all(row.n_chars == len(row.text) for row in trimmed if row.text is not None)
    canonical_rows = {
        row
        for row, (_, _, component) in zip(trimmed, brute_force_near_duplicates(trimmed))
        if row.doc_id == component
    }
    assert collections.Counter(deduplicated) == collections.Counter(canonical_rows)
    assert {row.doc_id for row in deduplicated} & {300, 301} == {300}
    assert (
        set(mixed) <= set(deduplicated)
        and max(collections.Counter(mixed).values()) == 2
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.06)
    assert collections.Counter(row.doc_id for row in encoded) == collections.Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
