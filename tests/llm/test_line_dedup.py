import re

import pytest

from lenslake.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support.assertions import assert_same_rows, get_physical_plan


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = text.split("\n") if text else []
        non_blank_lines = [
            (i, content)
            for i, line in enumerate(lines)
            if (content := line.strip(" \t\x0b\x0c\r"))
        ]
        removed = set()
        for start in range(len(non_blank_lines) - window + 1):
            indices, contents = zip(*non_blank_lines[start : start + window])
            if contents in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(contents)
        remaining_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = doc_id, remaining_text, len(lines), len(removed)
    return [results[row] for row in rows]


def deduplicate_lines(docs_df, window=3):
    return remove_repeated_lines(docs_df, window).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


@pytest.mark.parametrize("window", [1, 3])
def test_edge_cases_match_brute_force(spark, cramped, window):
    assert_same_rows(
        deduplicate_lines(documents(spark, make_edge_case_rows()), window),
        brute_force(make_edge_case_rows(), window),
    )


def test_overlapping_windows_merge_into_spans(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny\na\nb\nz\nb\nc\nd")]
    second_doc = (
        remove_repeated_lines(documents(spark, rows)).where("doc_id = 2").first()
    )
    assert (second_doc.text, second_doc.removed_spans) == (
        "x\ny\na\nb\nz",
        [(1, 5), (10, 12)],
    )


def test_shared_lines_are_kept_once_for_duplicate_doc_ids(spark):
    result = deduplicate_lines(documents(spark, [(1, "a\nb\nc\nd"), (1, "a\nb\nc\ne")]))
    assert sorted(row.n_removed for row in result.collect()) == [0, 3]


def test_long_text_is_fully_processed_and_result_is_filterable(spark):
    rows = [
        (
            1,
            f"{generate_text(1, 200_000, per_line=2)}\n{generate_text(1, 100_000, per_line=2)}",
        )
    ]
    assert_same_rows(
        deduplicate_lines(documents(spark, rows)).where("text != ''"),
        brute_force(rows, 3),
    )


def test_preserves_extra_columns_and_uses_no_python_udfs(spark):
    result = remove_repeated_lines(
        documents(spark, make_edge_case_rows(), clashing=True).selectExpr(
            "*", "'old' AS N_LINES"
        )
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert preserves_conflicting_columns(result)
    assert result.select("n_lines").dtypes == [("n_lines", "bigint")]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
