import collections

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lenslake.llm import queries
from lenslake.llm.mixing import compute_capped_targets, mix_sources, compute_shard_draws
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    preserves_conflicting_columns,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support.assertions import assert_same_rows
from tests.support.fixtures import settings


def allocate_capped_budgets(sizes, weights, total):
    """Allocate the total by weight, capping each source at twice its size and redistributing the excess."""
    capped = set()
    while True:
        remaining_budget = total - sum(2 * sizes[i] for i in capped)
        remaining_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            (
                2 * sizes[i]
                if i in capped
                else remaining_budget * weight / remaining_weight
            )
            for i, weight in enumerate(weights)
        ]
        over_cap = {i for i, target in enumerate(targets) if target > 2 * sizes[i]}
        if not over_cap:
            return targets
        capped |= over_cap


def sum_by_source(pairs):
    totals = collections.Counter()
    for source, amount in pairs:
        totals[source] += amount
    return totals


def with_sources(rows):
    return [
        (doc_id, text, ["b", "B", "é", None][len(text or "") % 4])
        for doc_id, text in rows
    ]


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5)), min_size=1),
    st.fractions(0, 3),
)
def test_capped_targets_match_iterative_redistribution(sources, volume):
    sizes, weights = zip(*sources)
    assert compute_capped_targets(
        sizes, weights, volume * sum(sizes), 2
    ) == allocate_capped_budgets(sizes, weights, volume * sum(sizes))


@pytest.mark.parametrize(
    ("quotas", "n_shards"), [([700, 0, 200, 101], 13), ([3], 8), ([5, 5], 1)]
)
def test_each_draw_is_assigned_to_exactly_one_shard(quotas, n_shards):
    offsets, counts = map(
        np.array,
        zip(
            *(
                compute_shard_draws(quotas, n_shards, shard, 0)
                for shard in range(n_shards)
            )
        ),
    )
    assert counts.sum(axis=0).tolist() == quotas
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts)
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_draw_counts_are_hypergeometric():
    draw_counts = [
        compute_shard_draws([300, 700], 4, 2, seed)[1][0] for seed in range(2000)
    ]
    assert np.mean(draw_counts) == pytest.approx(75, abs=0.5)
    assert np.var(draw_counts) == pytest.approx(250 * 0.3 * 0.7 * 750 / 999, rel=0.1)


def test_corpus_mix_meets_target_word_counts(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text", "source")
    sizes = dict(
        sorted(
            sum_by_source(
                (source, len(split_words(text))) for _, text, source in docs
            ).items()
        )
    )
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    targets = dict(
        zip(
            sizes,
            allocate_capped_budgets(
                list(sizes.values()), weights, 1.5 * sum(sizes.values())
            ),
        )
    )
    rows = queries.source_mix(spark, data_dir).collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    assert sum_by_source((row.source, row.taken) for row in rows) == pytest.approx(
        targets, abs=0.5
    )


@pytest.mark.parametrize("whole_documents", [True, False])
def test_mixed_documents_match_reported_usage(spark, cramped, whole_documents):
    rows = [
        *with_sources(make_edge_case_rows()),
        (60, generate_text(1, 100_000), "long"),
        (61, "", "nothing"),
    ]
    docs_df = documents(spark, rows, clashing=True)
    mix = mix_sources(
        docs_df,
        queries.rotating_weights,
        1.5,
        2,
        whole_documents,
        block_words=64,
        shard_words=20_000,
    )
    usage_rows = mix.usage().collect()
    mixed_rows = mix.documents().collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in usage_rows],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    sampled_words = sum_by_source((row.source, row.taken) for row in usage_rows)
    assert (
        sum_by_source((row.source, len(split_words(row.text))) for row in mixed_rows)
        == sampled_words
    )
    for row in usage_rows:
        max_doc_size = max(
            other.size for other in usage_rows if other.source == row.source
        )
        assert (
            abs(sampled_words[row.source] - row.target)
            <= 0.5 + whole_documents * max_doc_size / 2
        )
    assert {row[:3] for row in mixed_rows}.issubset(rows) == whole_documents
    assert preserves_conflicting_columns(mix.documents())


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, "a b c d e", "web" if doc_id % 3 else "books")
            for doc_id in range(3000)
        ],
    )

    def collect_mixed_rows(df):
        mix = mix_sources(df, {"web": 1, "books": 1}, block_words=10, shard_words=3000)
        return sorted(
            mix.documents()
            .select("shard", "position", "source", "doc_id", "epoch")
            .collect()
        )

    rows = collect_mixed_rows(docs_df)
    assert [row[:2] for row in rows] == [
        (shard, position) for shard in range(5) for position in range(600)
    ]
    assert len({row[3:] for row in rows}) == len(rows)
    assert (
        np.abs(
            np.reshape([row.source == "web" for row in rows], (10, 300)).mean(axis=1)
            - 0.5
        ).max()
        < 0.12
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert collect_mixed_rows(docs_df.repartition(7, "doc_id")) == rows


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "not weighed", "other")]])
def test_empty_or_unweighted_input_produces_empty_mix(spark, rows):
    mix = mix_sources(documents(spark, rows), {None: 1})
    assert [row.taken for row in mix.usage().collect()] == [0] * len(rows)
    assert mix.documents().collect() == []
