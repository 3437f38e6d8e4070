import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import coalesce, col, concat_ws

from lenslake.index.vector_index import VectorIndex
from lenslake.jobs import folder_refresh, folders
from lenslake.jobs.export import export_images
from lenslake.jobs.folder_refresh import refresh_folder
from lenslake.jobs.folders import AuditError, embed_folder, segment_folder
from lenslake.jobs.model_runs import log_model_run, get_run_table
from lenslake.models import BrightnessSegmenter, ColourGridEmbedder
from lenslake.operators.changes import table_changes
from lenslake.sources.catalog import CHANGE_FEED_PROPERTY, save_table
from tests.support.assertions import assert_same_rows
from tests.support.brute_force import embed, segment
from tests.support.models import CountingEmbedder, CrashingEmbedder, UnloadableEmbedder
from tests.support.samples import TRUNCATED_JPEG, make_jpeg, write_files

SCANNED_FILES = {
    "a.jpg": make_jpeg(1),
    "trip/b.jpg": make_jpeg(2),
    "trip/copy.jpg": make_jpeg(2),
    "trip/cut.jpg": TRUNCATED_JPEG,
}
EXPECTED_VECTORS = [(path, embed(content)) for path, content in SCANNED_FILES.items()]


@pytest.fixture
def folder(tmp_path):
    return write_files(
        tmp_path / "pictures",
        SCANNED_FILES | {"notes.txt": b"notes", "_draft.jpg": make_jpeg(3)},
    )


def get_table_properties(spark, table_name) -> dict:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())


def test_embed_folder(spark, folder, table_name, tmp_path):
    model = CountingEmbedder(folder=tmp_path)
    run = embed_folder(spark, folder, model, table_name)
    assert run.table.columns == ["file_path", "clip_embeddings", "error_message", "id"]
    assert_same_rows(run.table.select("file_path", "clip_embeddings"), EXPECTED_VECTORS)
    assert run.audit == (4, 4, 4, 4, 1)
    assert [path for path, message in run.failures().collect() if message] == [
        "trip/cut.jpg"
    ]
    assert get_table_properties(spark, table_name)[CHANGE_FEED_PROPERTY] == "true"
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        embed_folder(spark, folder, model, table_name)
    assert model.pictures_seen == 3


def test_worker_crashes_do_not_drop_or_duplicate_rows(spark, folder, table_name):
    table = embed_folder(spark, folder, CrashingEmbedder(), table_name).table
    assert_same_rows(table.select("file_path", "clip_embeddings"), EXPECTED_VECTORS)
    assert table.select("id").distinct().count() == len(EXPECTED_VECTORS)


def test_model_load_failure_creates_no_table(spark, folder, table_name):
    with pytest.raises(PythonException, match="the weights are missing"):
        embed_folder(spark, folder, UnloadableEmbedder(), table_name)
    assert not spark.catalog.tableExists(table_name)


def test_missing_rows_fail_audit_and_leave_change_feed_disabled(
    spark, folder, table_name, monkeypatch
):
    monkeypatch.setattr(
        folders, "save_table", lambda df, *args: save_table(df.limit(3), *args)
    )
    with pytest.raises(AuditError):
        embed_folder(spark, folder, ColourGridEmbedder(), table_name)
    assert CHANGE_FEED_PROPERTY not in get_table_properties(spark, table_name)


def test_segment_folder(spark, folder, table_name):
    run = segment_folder(spark, folder, BrightnessSegmenter(), table_name)
    assert run.table.columns == ["file_path", "masks", "error_message"]
    expected = [
        (path, (masks := segment(content)) and [int(mask.sum()) for mask in masks])
        for path, content in SCANNED_FILES.items()
    ]
    assert_same_rows(run.table.select("file_path", "masks.area"), expected)


def test_logs_multiple_model_runs_to_same_table(spark, folder, tmp_path):
    path = f"{tmp_path}/runs"
    log_model_run(
        spark,
        folder,
        ColourGridEmbedder(),
        path,
        "trial",
        "first",
        {"source": "mine", "owner": "team"},
    )
    assert not log_model_run(
        spark, folder, BrightnessSegmenter(), path, "trial", "second"
    ).isEmpty()
    value = coalesce("text_value", col("number_value").cast("string"))
    logged_values = dict(
        get_run_table(spark, path)
        .read()
        .select(concat_ws(" ", "run_name", "kind", "name"), value)
        .collect()
    )
    assert logged_values.items() >= {
        ("first tag source", "mine"),
        ("first tag owner", "team"),
        ("first tag type", "image-embedding"),
        ("first signature output", "array<float>"),
        ("first param num_inputs", "4.0"),
        ("first metric embedding_length", "512.0"),
        ("second signature input", "binary"),
        ("second metric num_successful_masks", "3.0"),
        ("second metric num_failed_masks", "1.0"),
    }
    assert float(logged_values["first metric embedding_generation_time"]) > 0
    assert float(logged_values["second metric segmentation_runtime"]) > 0


def test_reembedding_folder_changes_only_rows_for_new_files(spark, folder, table_name):
    old_df = embed_folder(spark, folder, ColourGridEmbedder(), table_name).table
    write_files(Path(folder), {"0.jpg": make_jpeg(5)})
    new_df = embed_folder(
        spark, folder, ColourGridEmbedder(), f"{table_name}_again"
    ).table
    changes = table_changes(old_df, new_df, "file_path", 2)
    assert changes.select("file_path", "_change_type").collect() == [
        ("0.jpg", "insert")
    ]


def test_refresh_embeds_and_indexes_only_changed_files(
    spark, folder, table_name, tmp_path
):
    model = CountingEmbedder(folder=tmp_path)

    def refresh():
        initial_count = model.pictures_seen
        changes = sorted(
            refresh_folder(spark, folder, model, table_name, table_name).collect()
        )
        return (
            changes,
            model.pictures_seen - initial_count,
            VectorIndex.open(spark, table_name).table.changes.read().count(),
        )

    assert refresh() == (
        [
            (path, "insert", "none" if vector is None else "insert")
            for path, vector in EXPECTED_VECTORS
        ],
        3,
        0,
    )
    ids_by_path = dict(spark.table(table_name).select("file_path", "id").collect())
    write_files(Path(folder), {"new.jpg": make_jpeg(5)})
    assert refresh() == ([("new.jpg", "insert", "insert")], 1, 1)
    assert refresh() == ([], 0, 1)

    rewritten_files = {
        "a.jpg": make_jpeg(6),
        "trip/b.jpg": TRUNCATED_JPEG,
        "trip/copy.jpg": make_jpeg(2),
    }
    write_files(Path(folder), rewritten_files)
    for name in rewritten_files:
        os.utime(Path(folder, name), (1, 1))
    Path(folder, "new.jpg").unlink()
    expected_changes = [
        ("a.jpg", "update", "update"),
        ("new.jpg", "delete", "delete"),
        ("trip/b.jpg", "update", "delete"),
    ]
    assert refresh() == (expected_changes, 2, 4)
    expected_rows = [
        (path, ids_by_path[path], embed(content))
        for path, content in (SCANNED_FILES | rewritten_files).items()
    ]
    assert_same_rows(
        spark.table(table_name).select("file_path", "id", "clip_embeddings"),
        expected_rows,
    )


def test_refresh_recovers_from_failure_before_index_update(
    spark, folder, table_name, monkeypatch
):
    args = spark, folder, ColourGridEmbedder(), table_name, table_name
    refresh_folder(*args)
    write_files(Path(folder), {"new.jpg": make_jpeg(5)})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folder_refresh, "_refresh_index", lambda *_: 1 / 0)
        refresh_folder(*args)
    assert refresh_folder(*args).collect() == [("new.jpg", "none", "insert")]


def test_export_deduplicates_hits_and_prevents_path_traversal(spark, folder, tmp_path):
    write_files(tmp_path, {"outside.jpg": make_jpeg(4), "pictures/empty": b""})
    missing_paths = [
        "gone.jpg",
        "A.jpg",
        "trip",
        "a.jpg/b.jpg",
        "../outside.jpg",
        f"{tmp_path}/outside.jpg",
        "",
        "x" * 300,
    ]
    hits = spark.createDataFrame(
        [(path,) for path in ["a.jpg", "a.jpg", "empty", None, *missing_paths]],
        "file_path string",
    )
    export = export_images(hits, folder, f"{tmp_path}/export")
    assert_same_rows(
        export.pictures, [("a.jpg", len(make_jpeg(1)), make_jpeg(1)), ("empty", 0, b"")]
    )
    assert_same_rows(export.missing, [(path,) for path in missing_paths])
