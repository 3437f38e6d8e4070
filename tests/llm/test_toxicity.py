import dataclasses
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lenslake.llm import queries
from lenslake.llm.toxicity import ToxicityModel
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support.assertions import assert_same_rows

TOXIC_WORD = "zwyxjq"  # Synthetic placeholder for a toxic word.
LABEL_SCHEMA = "doc_id bigint, toxic int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def scores(spark, model, texts):
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def corpus_scores(spark, data_dir):
    return queries.toxicity_scores(spark, data_dir).collect()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60) + f" {TOXIC_WORD}" * (doc_id % 4 == 0))
        for doc_id in range(100, 300)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 300)]
    edge_case_labels = [
        (None, 1),
        (101, None),
        (100, 1),
        (100, 0),
        (999, 1),
        *((doc_id, 0) for doc_id in range(40, 54)),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows(), clashing=True).selectExpr(
        "*", "1 AS toxic", "1 AS label"
    )
    return ToxicityModel.fit(
        docs_df, spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA)
    )


def test_held_out_metrics_meet_thresholds(data_dir, corpus_scores):
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in corpus_scores
    )
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    clean_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row in corpus_scores
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.8
    assert (toxic_scores >= 0.5).mean() >= 0.5
    assert (clean_scores >= 0.5).mean() <= 0.03


def test_held_out_labels_do_not_leak_into_training(
    spark, data_dir, corpus_scores, tmp_path
):
    ids, labels = zip(*read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    flipped_labels = [label ^ is_held_out(doc_id) for doc_id, label in zip(ids, labels)]
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": flipped_labels}), tmp_path / "labels.parquet"
    )
    texts = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)), corpus_scores, tolerance=1e-6
    )


def test_score_is_independent_of_toxic_word_position(spark, model):
    chunk_boundary_texts = [
        " " * offset + TOXIC_WORD for offset in range(65_528, 65_538)
    ]
    actual = scores(
        spark,
        model,
        [
            TOXIC_WORD,
            f"«{TOXIC_WORD.upper()}»",
            *chunk_boundary_texts,
            ". " * 1_000_000 + TOXIC_WORD,
        ],
    )
    assert actual == pytest.approx([actual[0]] * len(actual))
    assert actual[0] > 0.9


def test_term_frequency_saturates_regardless_of_distance(spark, model):
    texts = [f"{TOXIC_WORD} " * count for count in (0, 1, 2, 20_000)] + [
        TOXIC_WORD + " " * 2_000_000 + TOXIC_WORD
    ]
    scaled_model = dataclasses.replace(
        model, coefficients=model.coefficients / 4
    )  # Keep scores from rounding to 1.
    probabilities = np.array(scores(spark, scaled_model, texts))
    logit_absent, logit_once, logit_twice, logit_many, logit_far_apart = np.log(
        probabilities / (1 - probabilities)
    )
    assert (
        logit_once
        < logit_twice
        < logit_many
        < logit_absent + 3 * (logit_once - logit_absent)
    )
    assert logit_far_apart == pytest.approx(logit_twice)


def test_distinguishes_repeated_toxic_word_from_single_mention(spark):
    counts = {doc_id: (4, 1, 0, 0, 0)[doc_id % 5] for doc_id in range(300)}
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 60) + f" {TOXIC_WORD}" * count)
            for doc_id, count in counts.items()
        ],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(count > 1)) for doc_id, count in counts.items()], LABEL_SCHEMA
    )
    single_score, repeated_score = scores(
        spark, ToxicityModel.fit(docs_df, labels_df), [TOXIC_WORD, f"{TOXIC_WORD} " * 4]
    )
    assert single_score < 0.2
    assert repeated_score > 0.8


def test_near_duplicates_count_as_one_training_example(spark, any_limits):
    rows = [
        (doc_id, generate_text(doc_id, 60) + f" {TOXIC_WORD}" * (doc_id % 4 == 0))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    original = generate_text(1000, 1500).split()
    for doc_id in range(
        2000, 2300
    ):  # Synthetic near-duplicates of one long toxic text, with every 50th word replaced.
        edited = list(original)
        edited[doc_id % 50 :: 50] = generate_text(doc_id, 30).split()
        rows.append((doc_id, " ".join([*edited, "qxvwpf"])))
        labels.append((doc_id, 1))
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    baseline_model, full_model = (
        ToxicityModel.fit(documents(spark, train_rows), labels)
        for train_rows in (rows[:401], rows)
    )
    texts = [
        f"{generate_text(500, 60)} {TOXIC_WORD}",
        generate_text(500, 60),
        " ".join(original[:700]),
    ]
    actual = scores(spark, full_model, texts)
    assert set(full_model.ngrams) == set(baseline_model.ngrams)
    assert actual == pytest.approx(scores(spark, baseline_model, texts), abs=0.01)
    assert actual[0] > 0.9
    assert actual[1] < 0.1


def test_feature_selection_keeps_all_informative_ngrams(spark):
    rng = np.random.default_rng(0)
    toxic_words = [
        "".join(rng.choice(list("cfjpqvwxyz"), 12)) for _ in range(600)
    ]  # Synthetic placeholders.
    rows = [
        (doc_id, " ".join(rng.choice(toxic_words, 100, replace=False)))
        for doc_id in range(150)
    ]
    rows += [(doc_id, generate_text(doc_id, 300)) for doc_id in range(150, 600)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 150)) for doc_id, _ in rows], LABEL_SCHEMA
    )
    ngrams = {
        f" {word} "[start : start + size]
        for word in toxic_words
        for size in range(3, 7)
        for start in range(15 - size)
    }
    assert len(
        ToxicityModel.fit(documents(spark, rows), labels_df).ngrams
    ) == pytest.approx(len(ngrams), rel=0.01)


def test_learns_from_near_duplicates_differing_only_in_toxic_word(spark):
    rows = [
        (doc_id, generate_text(doc_id // 2, 60) + f" {TOXIC_WORD}" * (doc_id % 2))
        for doc_id in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id, _ in rows], LABEL_SCHEMA
    )
    toxic_score, clean_score = scores(
        spark,
        ToxicityModel.fit(documents(spark, rows), labels_df),
        [TOXIC_WORD, generate_text(1, 60)],
    )
    assert toxic_score > 0.9
    assert clean_score < 0.1


def test_clean_null_and_empty_texts_score_low(spark, cramped, model):
    texts = [text for _, text in make_edge_case_rows()] + [
        TOXIC_WORD[:1],
        TOXIC_WORD,
        TOXIC_WORD[-1:],
    ]
    assert [score >= 0.5 for score in scores(spark, model, texts)] == [
        text == TOXIC_WORD for text in texts
    ]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    texts = [TOXIC_WORD, generate_text(1, 50)]
    assert scores(
        spark, ToxicityModel.load(spark, f"{tmp_path}/model.json"), texts
    ) == scores(spark, model, texts)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 0)]])
def test_model_trained_on_empty_texts_predicts_non_toxic(spark, labels):
    model = ToxicityModel.fit(
        documents(spark, [(1, None), (2, "")]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert all(0 < score < 0.5 for score in scores(spark, model, [None, TOXIC_WORD]))
    assert scores(spark, model, []) == []
