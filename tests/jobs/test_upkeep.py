"""Check that incremental jobs resume from persisted state without reprocessing completed work."""

from datetime import datetime

import numpy as np
import pytest

from lenslake.index.vector_index import VectorIndex
from lenslake.jobs.embedding import embed_in_slices, embed_with_quarantine
from lenslake.jobs.indexing import create_index, index_images, sync_with_table
from lenslake.jobs.refresh import (
    backfill_embeddings,
    create_embedding_table,
    merge_file_events,
)
from lenslake.models import ColourGridEmbedder
from lenslake.sources.append_table import AppendTable
from lenslake.sources.catalog import save_table
from lenslake.sources.keyed_table import KeyedTable
from tests.support.assertions import assert_same_rows
from tests.support.brute_force import embed
from tests.support.fixtures import NO_BROADCASTS, settings
from tests.support.meters import shuffled
from tests.support.models import CountingEmbedder
from tests.support.samples import TRUNCATED_JPEG, create_image_df, make_jpeg

VALID_FILES = {f"{n}.jpg": make_jpeg(n) for n in range(24)}
FILES = VALID_FILES | {"cut.jpg": TRUNCATED_JPEG}


def expected_vectors(files: dict, version: int = 1) -> list[tuple]:
    return [(path, embed(content, version)) for path, content in files.items()]


@pytest.fixture
def model(tmp_path):
    return CountingEmbedder(folder=tmp_path)


def test_failed_images_are_quarantined(spark, model, tmp_path):
    vectors_df, quarantine_df = embed_with_quarantine(
        create_image_df(spark, FILES), model, f"{tmp_path}/results"
    )
    assert_same_rows(vectors_df, expected_vectors(VALID_FILES))
    assert quarantine_df.drop("error_message").collect() == [
        ("cut.jpg", len(TRUNCATED_JPEG), "damaged")
    ]
    assert model.pictures_seen == len(VALID_FILES)


@pytest.mark.parametrize("source_files", [1, 12])
def test_interrupted_job_resumes_without_reprocessing(
    spark, model, tmp_path, source_files
):
    create_image_df(spark, FILES).repartition(source_files).write.parquet(
        f"{tmp_path}/images"
    )
    images_df = spark.read.parquet(f"{tmp_path}/images")
    path = f"{tmp_path}/table"
    assert (
        0
        < embed_in_slices(
            images_df, model, path, slices=3, stop_after=1, piece_rows=5
        ).count()
        < len(FILES)
    )
    for _ in range(2):
        table = embed_in_slices(images_df, model, path, slices=2)
    assert_same_rows(
        table.select("file_path", "clip_embeddings"), expected_vectors(FILES)
    )
    assert_same_rows(table.select("attempt").distinct(), [(1,), (2,)])
    assert model.pictures_seen == len(VALID_FILES)


def test_merge_embeds_only_latest_unprocessed_put_per_path(spark, model, tmp_path):
    table = create_embedding_table(
        create_image_df(spark, FILES), ColourGridEmbedder(), f"{tmp_path}/table"
    )
    event_time = datetime(2025, 1, 1, 12)
    events_df = spark.createDataFrame(
        [
            (1, event_time, "put", "0.jpg", make_jpeg(50)),
            (2, event_time, "put", "0.jpg", make_jpeg(51)),
            (3, event_time, "delete", "cut.jpg", None),
        ],
        "event_id bigint, event_time timestamp, operation string, file_path string, content binary",
    )
    for batch_df in (events_df, events_df, events_df.filter("event_id = 1")):
        merge_file_events(table, batch_df, model)
    assert_same_rows(
        table.read().select("file_path", "clip_embeddings"),
        expected_vectors(VALID_FILES | {"0.jpg": make_jpeg(51)}),
    )
    assert model.pictures_seen == 1


def test_backfill_preserves_valid_and_unrelated_rows(spark, model, tmp_path):
    unchanged_rows = [(1, "0.jpg", [1.0] * 512), (2, "gone.jpg", None), (3, None, [])]
    rows = [
        *unchanged_rows,
        (4, "1.jpg", [1.0] * 512),
        (5, "1.jpg", None),
        (6, "2.jpg", [1.0]),
    ]
    existing_df = spark.createDataFrame(
        rows, "id bigint, file_path string, clip_embeddings array<float>"
    )
    table = KeyedTable.create(existing_df, f"{tmp_path}/table", ["file_path"], ["id"])
    files_to_backfill = {
        name: VALID_FILES[name] for name in ("1.jpg", "2.jpg", "3.jpg")
    }
    backfilled_df = backfill_embeddings(
        table,
        create_image_df(spark, files_to_backfill | {"0.jpg": VALID_FILES["0.jpg"]}),
        model,
    )
    assert_same_rows(
        backfilled_df, [("1.jpg", "failed"), ("2.jpg", "invalid"), ("3.jpg", "missing")]
    )
    assert_same_rows(table.read().filter("id <= 6"), unchanged_rows)
    assert_same_rows(
        table.read().filter("id > 6").drop("id"), expected_vectors(files_to_backfill)
    )
    assert model.pictures_seen == 3


def test_reindexing_with_new_model_does_not_affect_existing_readers(spark, tmp_path):
    old_index = index_images(
        create_image_df(spark, FILES), ColourGridEmbedder(1), 1, str(tmp_path)
    )
    index_images(create_image_df(spark, FILES), ColourGridEmbedder(2), 2, str(tmp_path))
    for version, index in ((1, old_index), (2, VectorIndex.open(spark, str(tmp_path)))):
        assert index.spec.model_version == version
        assert_same_rows(
            index.entries().select("key", "vector"),
            expected_vectors(VALID_FILES, version),
        )


def test_index_syncs_with_table_without_change_feed(spark, table_name, tmp_path):
    def create_df(*rows):
        return spark.createDataFrame(rows, "id bigint, v array<float>")

    save_table(create_df((1, [1.0]), (2, [2.0]), (3, [3.0])), table_name)
    index = create_index(
        spark, table_name, str(tmp_path), key="id", vector_column="v", dimension=1
    )
    for rows in (
        [(1, [1.0]), (2, [-2.0]), (4, None)],
        [(1, [1.0]), (2, [-2.0]), (3, [5.0])],
    ):
        create_df(*rows).write.saveAsTable(table_name, mode="overwrite")
        index = sync_with_table(index)
        assert_same_rows(
            index.entries().select("key", "vector"), [row for row in rows if row[1]]
        )
    assert sync_with_table(index).table.changes.read().count() == 3


def test_named_index_syncs_with_table_of_only_key_and_vector_columns(spark, table_name):
    def create_df(*rows):
        return spark.createDataFrame(rows, "name string, v array<float>")

    save_table(
        create_df(("a", [1.0]), ("b", [2.0]), ("b", None), (None, [1.0]), ("c", [0.0])),
        table_name,
    )
    create_index(
        spark, table_name, table_name, key="name", vector_column="v", dimension=1
    )
    index = VectorIndex.open(spark, table_name)
    expected_rejections = [
        ("b", "repeated_key"),
        ("b", "repeated_key"),
        (None, "null_key"),
        ("c", "invalid_vector"),
    ]
    assert_same_rows(index.rejected().select("key", "reason"), expected_rejections)
    create_df(("a", [1.0]), ("b", [2.0])).write.saveAsTable(
        table_name, mode="overwrite"
    )
    assert_same_rows(
        sync_with_table(index).entries().select("key", "commit_version"),
        [("a", None), ("b", 2)],
    )
    for unknown_name in (f"{table_name}_other", "no_such_schema.pictures"):
        with pytest.raises(FileNotFoundError, match=unknown_name):
            VectorIndex.open(spark, unknown_name)


def test_index_syncs_with_table_updated_by_file_events(spark, table_name, tmp_path):
    model = ColourGridEmbedder()
    table = create_embedding_table(
        create_image_df(spark, FILES), model, f"{tmp_path}/table", table_name
    )
    index = create_index(spark, table_name, f"{tmp_path}/index")
    new_image_df = create_image_df(spark, {"new.jpg": make_jpeg(50)})
    merge_file_events(
        table,
        new_image_df.selectExpr(
            "*", "1 AS event_id", "now() AS event_time", "'put' AS operation"
        ),
        model,
    )
    changes = sync_with_table(index).table.changes.read()
    assert changes.select("key", "change_type").collect() == [("new.jpg", "insert")]


def test_embed_in_slices_supports_union_input(spark, model, tmp_path):
    create_image_df(spark, FILES).repartition(10).write.parquet(f"{tmp_path}/images")
    images_df = spark.read.parquet(f"{tmp_path}/images")
    union_df = images_df.filter("file_path < '2'").union(
        images_df.filter("file_path >= '2'")
    )
    table = embed_in_slices(union_df, model, f"{tmp_path}/table", slices=2)
    assert_same_rows(
        table.select("file_path", "clip_embeddings"), expected_vectors(FILES)
    )


def test_each_slice_scans_only_its_own_files(spark, model, tmp_path, monkeypatch):
    create_image_df(spark, FILES).repartition(12).write.parquet(f"{tmp_path}/images")
    file_counts = []

    def record_file_count(_, df):
        scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        file_counts.append(scan.selectedPartitions().totalNumberOfFiles())

    monkeypatch.setattr(AppendTable, "append", record_file_count)
    embed_in_slices(
        spark.read.parquet(f"{tmp_path}/images"), model, f"{tmp_path}/table"
    )
    assert len(file_counts) > 1 and sum(file_counts) == len(
        list((tmp_path / "images").glob("*.parquet"))
    )


def test_backfill_shuffles_only_images_to_embed(spark, model, tmp_path):
    # Pad the files to simulate the size of real photos.
    files = {
        f"{n}.jpg": make_jpeg(n) + np.random.default_rng(n).bytes(20_000)
        for n in range(100)
    }
    rows = [(n, f"{n}.jpg", [1.0] * 512) for n in range(1, 100)]
    existing_df = spark.createDataFrame(
        rows, "id bigint, file_path string, clip_embeddings array<float>"
    )
    table = KeyedTable.create(existing_df, f"{tmp_path}/table", ["file_path"], ["id"])
    with settings(spark, NO_BROADCASTS), shuffled(spark) as shuffle_metrics:
        backfill_embeddings(table, create_image_df(spark, files), model)
    assert model.pictures_seen == 1 and shuffle_metrics.bytes < 150_000
