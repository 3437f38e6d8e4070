import os
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from lenslake.llm import queries
from lenslake.llm.bpe import DEFAULT_VOCABULARY, Vocabulary, decode_ids, encode_texts
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    preserves_conflicting_columns,
    generate_text,
    read_table_rows,
)
from tests.support.assertions import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file()


def round_trip_rows(tokenizer, rows):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_corpus_round_trip_matches_reference_tokenizer(spark, data_dir, tokenizer):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, ids, decoded in round_trip_rows(
            tokenizer, read_table_rows(data_dir, "documents", "doc_id", "text")
        )
    ]
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)


@pytest.mark.parametrize("common_words", [0, 600, 1 << 19])
def test_edge_cases_match_tokenizer_for_any_broadcast_size(
    spark, cramped, tokenizer, vocabulary, common_words
):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    encoded_df = encode_texts(
        documents(spark, make_edge_case_rows(), clashing=True), vocabulary, common_words
    )
    result = decode_ids(encoded_df, vocabulary)
    assert_same_rows(
        result.select("doc_id", "token_ids", "decoded"),
        round_trip_rows(tokenizer, make_edge_case_rows()),
    )
    assert preserves_conflicting_columns(result)


def test_long_texts_and_words_are_not_truncated(spark, tokenizer, vocabulary):
    rows = [(1, generate_text(1, 100_000)), (2, "漢字" * 10_000)]
    result = decode_ids(
        encode_texts(documents(spark, rows), vocabulary, common_words=1000), vocabulary
    )
    assert_same_rows(result, round_trip_rows(tokenizer, rows))


def test_decode_skips_invalid_token_ids_without_shuffle(spark, tokenizer, vocabulary):
    rows = [(1, None), (2, []), (3, [None, 320, 999_999, -1, 49_407])]
    result = decode_ids(
        spark.createDataFrame(rows, "number int, token_ids array<int>"), vocabulary
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, tokenizer.decode([320, 999_999, 49_407], skip_special_tokens=False)),
    ]
    assert "hashpartitioning" not in get_physical_plan(result)
    assert_same_rows(result.select("number", "decoded"), expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_vocabulary_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
