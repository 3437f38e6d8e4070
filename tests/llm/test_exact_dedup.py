from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from lenslake.llm import exact_dedup
from lenslake.llm.exact_dedup import (
    Snapshot,
    add_batch,
    duplicate_groups,
    find_exact_duplicates,
)
from lenslake.llm.fuse_filter import FuseFilter
from tests.llm.support import make_edge_case_rows, documents, lower_ascii, generate_text
from tests.support.assertions import assert_same_rows


def brute_force(rows):
    normalized = [(doc_id, lower_ascii(text)) for doc_id, text in rows]
    for doc_id, text in normalized:
        group = [other_id for other_id, other_text in normalized if other_text == text]
        keep_id = max(set(group) - {None}, default=None)
        yield doc_id, keep_id, len(group), doc_id == keep_id, sha256(
            text.encode()
        ).hexdigest()


@pytest.mark.parametrize("count", [0, 1, 2, 3, 17, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys, absent_keys = np.split(
        np.random.default_rng(count).integers(-(2**63), 2**63, count + 500_000), [count]
    )
    restored = FuseFilter.from_bytes(FuseFilter.build(np.tile(keys, 2)).to_bytes())
    assert restored.may_contain(keys).all()
    assert restored.may_contain(absent_keys).sum() < 25
    assert len(restored.to_bytes()) < 2.5 * count + 1000


def test_edge_case_batches_match_brute_force(spark, cramped):
    rows = make_edge_case_rows()
    batches = [
        documents(spark, batch_rows, clashing=True)
        for batch_rows in (rows[::3], rows[1::3], rows[2::3])
    ]
    assert_same_rows(find_exact_duplicates(batches), brute_force(rows))


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: xxhash64(text) % 2)
    long_text = generate_text(1, 300_000)
    rows = [
        *make_edge_case_rows(),
        (60, f"{long_text} a"),
        (61, f"{long_text} A"),
        (62, f"{long_text} b"),
    ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows[offset::2]) for offset in (0, 1)),
        brute_force(rows),
    )


def test_snapshots_are_immutable_and_store_only_new_texts(spark, tmp_path):
    def read_old_snapshot_files():
        return {
            path: path.read_bytes()
            for path in (tmp_path / "old").rglob("*")
            if path.is_file()
        }

    old_rows = [(5, "a"), (6, "b")]
    new_rows = [(1, "A"), (8, "c"), (9, "C")]
    add_batch(documents(spark, old_rows), [], f"{tmp_path}/old")
    files_before = read_old_snapshot_files()
    old_snapshot = Snapshot.open(spark, f"{tmp_path}/old")
    new_snapshot = add_batch(
        documents(spark, new_rows), [old_snapshot], f"{tmp_path}/new"
    )
    assert read_old_snapshot_files() == files_before
    assert [row.text for row in new_snapshot.table("texts").collect()] == ["c"]
    assert (
        old_snapshot.screen(
            new_snapshot.table("texts").union(old_snapshot.table("texts")),
            count=100_000_000,
        ).count()
        == 2
    )
    assert_same_rows(
        duplicate_groups([old_snapshot, new_snapshot]), brute_force(old_rows + new_rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "a")]])
def test_handles_empty_snapshot(spark, rows):
    assert_same_rows(
        find_exact_duplicates([documents(spark, []), documents(spark, rows)]),
        brute_force(rows),
    )
