import math
import random

import pytest

from lenslake.llm.substring_dedup import remove_repeated_passages, window_lengths
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    preserves_conflicting_columns,
    generate_text,
    split_words,
)
from tests.support.assertions import assert_same_rows


def brute_force(rows, window):
    def extract_ngrams(doc_id, tokens):
        rank = math.inf if doc_id is None else doc_id
        return [
            (tuple(tokens[start : start + window]), (rank, start))
            for start in range(len(tokens) - window + 1)
        ]

    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_positions = {}
    for ngram, position in (
        occurrence for row in tokenized for occurrence in extract_ngrams(*row)
    ):
        first_positions[ngram] = min(position, first_positions.get(ngram, position))
    for doc_id, tokens in tokenized:
        duplicate_starts = [
            position[1]
            for ngram, position in extract_ngrams(doc_id, tokens)
            if first_positions[ngram] < position
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(tokens), len(removed), " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )


def assert_matches_brute_force(spark, rows, window=20, **options):
    result = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result
    ]
    assert_same_rows(actual, brute_force(rows, window))


@pytest.mark.parametrize(
    ("window", "lengths"), [(20, [5, 10, 20]), (50, [7, 13, 25, 50]), (3, [3])]
)
def test_window_lengths_double_up_to_window_size(window, lengths):
    assert window_lengths(window) == lengths


@pytest.mark.parametrize(
    ("window", "block_words"), [(20, 100), (50, 1 << 20), (1, 1000)]
)
def test_edge_cases_match_brute_force(spark, cramped, window, block_words):
    assert_matches_brute_force(
        spark, make_edge_case_rows(), window, block_words=block_words
    )


def test_repeated_half_windows_do_not_cause_false_positives(spark):
    rng = random.Random(0)
    rows = [(i // 2, " ".join(rng.choices("ab", k=150))) for i in range(40)]
    assert_matches_brute_force(spark, rows, block_words=500)


def test_long_text_is_deduplicated_across_chunks(spark):
    rows = [
        (
            2,
            f"{generate_text(1, 150_000)} {generate_text(1, 60_000)} {generate_text(2, 30)}",
        ),
        (1, generate_text(2, 25)),
    ]
    assert_matches_brute_force(spark, rows, block_words=50_000)


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, generate_text(1, 25)),
        (2, f"Title\n\n{generate_text(1, 25)}\nThe\tend.\n"),
    ]
    result = remove_repeated_passages(documents(spark, rows, clashing=True))
    second_doc = result.filter("doc_id = 2").first()
    assert (second_doc.text, second_doc.removed_spans) == (
        "Title\n\nThe\tend.\n",
        [(1, 25)],
    )
    assert preserves_conflicting_columns(result)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, " ")], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]],
)
def test_input_without_duplicate_candidates_is_unchanged(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "text"), rows
    )
