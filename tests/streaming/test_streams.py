"""Streaming tests that restart each query between inputs and replay a micro-batch to simulate crash recovery."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from lenslake.index.vector_index import IndexSpec, build_index
from lenslake.jobs.indexing import create_index
from lenslake.operators.centres import Centroids
from lenslake.sources import append_table
from lenslake.sources.catalog import save_table
from lenslake.sources.collection import SCHEMAS, stream_table
from lenslake.streaming import new_files
from lenslake.streaming.index_sync import index_file_events, stream_feed, sync_index
from lenslake.streaming.monitoring import monitor_calls
from lenslake.streaming.new_files import embed_new_files
from lenslake.streaming.searches import answer_requests, match_saved_searches
from tests.support.assertions import assert_same_rows
from tests.support.brute_force import embed
from tests.support.meters import list_checkpoints
from tests.support.models import CountingEmbedder
from tests.support.samples import (
    TRUNCATED_JPEG,
    create_entry_df,
    make_jpeg,
    write_files,
)

EAST, NORTH = [1.0, 0.0], [0.0, 1.0]
NOON = datetime.fromisoformat("2025-01-20T12:00Z")


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/checkpoint"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a table's source directory and returns its streaming DataFrame."""

    def append_rows(table, *rows):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        return stream_table(spark, f"{tmp_path}/inbox", table, files_per_batch=1)

    return append_rows


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest commit log entry to simulate a crash between processing a micro-batch and committing it."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def make_change_row(version, change_type, path, vector):
    return version, path, None, vector, change_type, version, NOON


def test_sync_index(spark, deliver, checkpoint, table_name, tmp_path):
    save_table(
        spark.createDataFrame(
            [(0, "a", None, EAST), (1, "b", None, EAST)], SCHEMAS["image_embeddings"]
        ),
        table_name,
    )
    index = create_index(spark, table_name, f"{tmp_path}/index", dimension=2)
    deliver(
        "embedding_changes",
        make_change_row(5, "delete", "a", EAST),
        make_change_row(5, "update_preimage", "b", NORTH),
    )
    sync_index(index, stream_feed(index, f"{tmp_path}/inbox"), checkpoint)
    deliver(
        "embedding_changes",
        make_change_row(3, "update_postimage", "a", NORTH),
        make_change_row(2, "insert", "c", NORTH),
    )
    sync_index(index, stream_feed(index, f"{tmp_path}/inbox"), checkpoint)
    delete_last_commit(checkpoint)
    for _ in range(2):
        sync_index(index, stream_feed(index, f"{tmp_path}/inbox"), checkpoint)
    assert_same_rows(
        index.entries().select("key", "vector", "commit_version"),
        [("b", EAST, None), ("c", NORTH, 2)],
    )
    assert index.table.changes.read().count() == 2


def test_index_file_events(spark, deliver, checkpoint, tmp_path):
    def make_event(event_id, operation, path, content=None):
        return event_id, path, operation, NOON, NOON, content

    model = CountingEmbedder(folder=tmp_path)
    path = f"{tmp_path}/index"
    events_df = deliver(
        "file_events",
        make_event(5, "delete", "a"),
        make_event(1, "put", "b", make_jpeg(1)),
        make_event(2, "put", "b", make_jpeg(2)),
    )
    index_file_events(events_df, model, path, checkpoint, Centroids.scattered(8, 512))
    delete_last_commit(checkpoint)
    deliver(
        "file_events",
        make_event(3, "put", "a", make_jpeg(3)),
        make_event(4, "put", "c", TRUNCATED_JPEG),
    )
    index = index_file_events(
        events_df, model, path, checkpoint, Centroids.scattered(8, 512)
    )
    assert_same_rows(
        index.entries().select("key", "event_id", "vector"),
        [("b", 2, embed(make_jpeg(2)))],
    )
    assert (model.pictures_seen, len(index.centres)) == (1, 8)


def test_embed_new_files(spark, checkpoint, tmp_path):
    initial_files = {"a.jpg": make_jpeg(1), "cut.jpg": TRUNCATED_JPEG}
    added_files = {"old one/50%.jpg": make_jpeg(2)}
    image_dir = write_files(tmp_path / "pictures [new]", initial_files)
    model = CountingEmbedder(folder=tmp_path)
    embed_new_files(spark, image_dir, model, f"{tmp_path}/table", checkpoint)
    delete_last_commit(checkpoint)
    write_files(Path(image_dir), added_files)
    os.utime(f"{image_dir}/old one/50%.jpg", (1, 1))
    embeddings_df = embed_new_files(
        spark, image_dir, model, f"{tmp_path}/table", checkpoint
    )
    expected = [
        (path, embed(content))
        for path, content in (initial_files | added_files).items()
    ]
    assert_same_rows(embeddings_df.select("file_path", "clip_embeddings"), expected)
    assert model.pictures_seen == 2


def test_embed_new_files_does_not_store_image_paths_in_source_log(
    spark, any_limits, checkpoint, tmp_path
):
    model = CountingEmbedder(folder=tmp_path)
    file_names = [f"{i}.jpg" for i in range(8)]
    for current_names in ([], file_names[:5], file_names, file_names):
        (tmp_path / "pictures").mkdir(exist_ok=True)
        image_dir = write_files(
            tmp_path / "pictures", dict.fromkeys(current_names, make_jpeg(1))
        )
        embeddings_df = embed_new_files(
            spark, image_dir, model, f"{tmp_path}/table", checkpoint
        )
        assert sorted(row.file_path for row in embeddings_df.collect()) == current_names
    source_log = "".join(
        log.read_text() for log in Path(checkpoint, "sources", "0").glob("[0-9]*")
    )
    assert source_log and ".jpg" not in source_log
    assert model.pictures_seen == len(file_names)


def test_files_queued_before_crash_are_embedded_once_even_if_deleted_and_restored(
    spark, checkpoint, tmp_path, monkeypatch
):
    files = {"a.jpg": make_jpeg(1), "b.jpg": make_jpeg(2)}
    model = CountingEmbedder(folder=tmp_path)
    args = (
        spark,
        write_files(tmp_path / "pictures", files),
        model,
        f"{tmp_path}/table",
        checkpoint,
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(new_files, "write_available", lambda *_: 1 / 0)
        embed_new_files(*args)
    (tmp_path / "pictures" / "b.jpg").unlink()
    assert_same_rows(embed_new_files(*args).select("file_path"), [("a.jpg",)])
    write_files(tmp_path / "pictures", files)
    assert_same_rows(
        embed_new_files(*args).select("file_path"), [("a.jpg",), ("b.jpg",)]
    )
    assert model.pictures_seen == 2


def test_answer_requests(spark, deliver, checkpoint, tmp_path):
    index = build_index(
        create_entry_df(spark, {"a": EAST, "b": NORTH}),
        f"{tmp_path}/index",
        IndexSpec(dimension=2),
    )
    by_vector = (1, NOON, NORTH, "b", 1)
    by_example = (2, NOON, [], "b", None)
    invalid_request = (3, NOON, None, "?", 5)
    requests_df = deliver("search_requests", by_vector, by_vector, invalid_request)
    answer_requests(requests_df, index, f"{tmp_path}/answers", checkpoint)
    delete_last_commit(checkpoint)
    deliver("search_requests", by_vector, by_example)
    results_df = answer_requests(
        requests_df, index, f"{tmp_path}/answers", checkpoint, n_probe=1
    )
    assert_same_rows(results_df, [(1, 1, "b", 1.0), (2, 1, "a", 0.0)])


def test_match_saved_searches(spark, any_limits, deliver, checkpoint, tmp_path):
    queries_df = spark.createDataFrame(
        [(7, EAST), (8, [-1.0, 0.0]), (9, [0.0, -1.0])],
        "query_id bigint, vector array<float>",
    )
    changes_df = deliver(
        "embedding_changes",
        make_change_row(5, "insert", "a", EAST),
        make_change_row(5, "insert", "b", NORTH),
    )
    match_saved_searches(
        changes_df, queries_df, 0.5, f"{tmp_path}/matches", checkpoint, dimension=2
    )
    delete_last_commit(checkpoint)
    deliver(
        "embedding_changes",
        make_change_row(3, "insert", "a", [4.0, 3.0]),
        make_change_row(6, "delete", "a", EAST),
    )
    matches_df = match_saved_searches(
        changes_df, queries_df, 0.5, f"{tmp_path}/matches", checkpoint, dimension=2
    )
    assert_same_rows(matches_df, [(7, "a", 3, 1.0)])


@pytest.mark.parametrize("max_lateness", [None, "1 day"])
def test_monitor_calls(spark, deliver, checkpoint, tmp_path, max_lateness):
    def make_call(call_id, started_at, seconds, output_length):
        return (
            call_id,
            None,
            "a.jpg",
            started_at,
            started_at + timedelta(seconds=seconds),
            output_length,
            None,
            NOON,
        )

    late_event_time = NOON - timedelta(days=9)
    deliver("inference_calls", make_call(1, NOON, 1, 512))
    calls_df = deliver(
        "inference_calls",
        make_call(1, NOON, 1, 512),
        make_call(2, NOON + timedelta(minutes=59), -1, None),
    )
    monitor_calls(calls_df, f"{tmp_path}/figures", checkpoint, 2, max_lateness)
    delete_last_commit(checkpoint)
    deliver(
        "inference_calls",
        make_call(1, NOON, 1, 512),
        make_call(3, NOON, 2, 512),
        make_call(4, late_event_time, 4, 3),
    )
    metrics_df = monitor_calls(
        calls_df, f"{tmp_path}/figures", checkpoint, 2, max_lateness
    )
    late_rows = [] if max_lateness else [(None, late_event_time, 1, 0, 4.0)]
    assert_same_rows(metrics_df, [(None, NOON, 3, 1, 1.5), *late_rows])
    assert {
        file.parent.name for file in Path(checkpoint, "state").rglob("*.changelog")
    } == {"0", "1"}


def test_appends_are_compacted_and_late_duplicates_are_still_dropped(
    spark, deliver, checkpoint, tmp_path, monkeypatch
):
    monkeypatch.setattr(append_table, "APPENDS_PER_SNAPSHOT", 2)
    index = build_index(
        create_entry_df(spark, {"a": EAST}), f"{tmp_path}/index", IndexSpec(dimension=2)
    )
    checkpoints_before = list_checkpoints(spark)
    for request_id in (0, 1, 2, 3, 0):
        requests_df = deliver("search_requests", (request_id, NOON, EAST, None, 1))
    results_df = answer_requests(requests_df, index, f"{tmp_path}/answers", checkpoint)
    assert_same_rows(results_df, [(request_id, 1, "a", 1.0) for request_id in range(4)])
    assert len({file.rpartition("/")[0] for file in results_df.inputFiles()}) == 1
    assert list_checkpoints(spark) == checkpoints_before
