"""Test the built-in image processing queries against an independent decoder and brute-force implementations."""

from collections import defaultdict
from hashlib import sha256

import numpy as np

from lenslake.plans import indexes, pictures, searches, upkeep
from tests.support.assertions import assert_same_rows, to_tuples
from tests.support.brute_force import (
    Corpus,
    embed,
    embed_pixels,
    is_valid,
    model_input,
    segment,
    weighted_sum,
)
from tests.support.codecs import decode, decode_rgb


def test_decode_images(spark, collection):
    def describe_image(content):
        if decode(content) is None:
            return (None,) * 5
        image_format, pixels = decode(content)
        bgr_pixels = pixels[
            :, :, {1: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}[pixels.shape[2]]
        ]
        return image_format, *pixels.shape, sha256(bgr_pixels.tobytes()).hexdigest()

    expected = [
        (path, *describe_image(content)) for path, content in collection.files.items()
    ]
    assert_same_rows(pictures.decode_images(spark, collection.path), expected)


def test_convert_images_to_rgb(spark, collection):
    expected = [
        (path, *rgb.shape[:2], *rgb.sum(axis=(0, 1)), sha256(rgb.tobytes()).hexdigest())
        for path, content in collection.files.items()
        if (rgb := decode_rgb(content)) is not None
    ]
    assert_same_rows(pictures.convert_images_to_rgb(spark, collection.path), expected)


def test_preprocess_images(spark, collection):
    mean = (0.48145466, 0.4578275, 0.40821073)
    std = (0.26862954, 0.26130258, 0.27577711)
    expected = []
    for path, content in collection.files.items():
        if (rgb := decode_rgb(content)) is not None:
            height, width, tensor = model_input(rgb, 224, mean, std)
            for channel, squares in enumerate(tensor.reshape(3, -1) ** 2):
                expected.append(
                    (
                        path,
                        channel,
                        height,
                        width,
                        squares.mean(),
                        weighted_sum(squares) / len(squares),
                    )
                )
    assert_same_rows(pictures.preprocess_images(spark, collection.path), expected)


def test_embed_images_in_sql(spark, collection):
    put_events = {
        row["event_id"]: row
        for row in collection.rows("file_events")
        if row["operation"] == "put"
    }
    expected = [
        (event_id, row["file_path"], embed(row["content"]))
        for event_id, row in put_events.items()
    ]
    assert_same_rows(
        pictures.embed_images_in_sql(spark, collection.path), expected, tolerance=0
    )


def test_embed_images_normalized(spark, collection):
    expected = []
    for path, content in collection.files.items():
        vector = embed(content)
        norm = None if vector is None else np.linalg.norm(vector)
        expected.append((path, norm, vector / norm if norm else None))
    assert_same_rows(
        pictures.embed_images_normalized(spark, collection.path),
        expected,
        tolerance=1e-7,
    )


def test_apply_batch_models(spark, collection):
    expected = []
    for row in collection.rows("image_files"):
        masks = segment(row["content"])
        results = (
            (weighted_sum(embed(row["content"])), 3, np.sum(masks))
            if masks
            else (None, None, None)
        )
        expected.append(
            (row["file_path"], row["folder"], row["modification_time"], *results)
        )
    assert_same_rows(pictures.apply_batch_models(spark, collection.path), expected)


def test_segment_images(spark, collection):
    expected = []
    for path, content in collection.files.items():
        for mask_index, mask in enumerate(segment(content) or []):
            rows, columns = np.nonzero(mask)
            bounding_box = (
                (rows.min(), rows.max(), columns.min(), columns.max())
                if mask.any()
                else (None,) * 4
            )
            expected.append((path, mask_index, mask.sum(), mask.mean(), *bounding_box))
    assert_same_rows(pictures.segment_images(spark, collection.path), expected)


def test_mask_outcome_counts(spark, collection):
    counts_by_folder = defaultdict(lambda: np.zeros(4, int))
    for row in collection.rows("image_files"):
        masks = segment(row["content"])
        counts_by_folder[row["folder"]] += (
            (1, 1, 0, sum(not mask.any() for mask in masks)) if masks else (1, 0, 1, 0)
        )
    expected = [(folder, *counts) for folder, counts in counts_by_folder.items()]
    assert_same_rows(pictures.mask_outcome_counts(spark, collection.path), expected)


def test_inference_errors(spark, collection):
    def get_failure_reason(content):
        if content.startswith((b"\xff\xd8", b"\x89PNG", b"BM")):
            return "damaged"
        return "not_an_image" if content else "empty"

    error_rows = to_tuples(pictures.inference_errors(spark, collection.path))
    expected = [
        (path, len(content), get_failure_reason(content))
        for path, content in collection.files.items()
        if not decode(content)
    ]
    assert_same_rows([row[:3] for row in error_rows], expected)
    assert all(message for *_, message in error_rows)


def test_infer_model_signatures(spark, collection):
    sample_paths = sorted(collection.files)[:32]
    decodable_count = sum(
        decode(collection.files[path]) is not None for path in sample_paths
    )
    masks_type = (
        "array<struct<mask_index:int,height:int,width:int,area:bigint,data:binary>>"
    )
    expected = [
        ("embedder", "input", "content", "binary", len(sample_paths), None),
        (
            "embedder",
            "output",
            "clip_embeddings",
            "array<float>",
            decodable_count,
            512 if decodable_count else None,
        ),
        ("segmenter", "input", "content", "binary", len(sample_paths), None),
        (
            "segmenter",
            "output",
            "masks",
            masks_type,
            decodable_count,
            3 if decodable_count else None,
        ),
    ]
    assert_same_rows(pictures.infer_model_signatures(spark, collection.path), expected)


def test_embed_masked_regions(spark, collection):
    expected = []
    for path, content in collection.files.items():
        for mask_index, mask in enumerate(segment(content) or []):
            if mask.any():
                vector = embed_pixels(
                    np.where(mask[:, :, None], decode_rgb(content), 0)
                )
                expected.append(
                    (
                        path,
                        mask_index,
                        mask.sum(),
                        np.linalg.norm(vector),
                        weighted_sum(vector),
                    )
                )
    assert_same_rows(pictures.embed_masked_regions(spark, collection.path), expected)


def test_resume_embedding_after_stop(spark, collection):
    stored_rows = to_tuples(
        pictures.resume_embedding_after_stop(spark, collection.path)
    )
    expected = [
        (path, weighted_sum(embed(content)))
        for path, content in collection.files.items()
    ]
    assert_same_rows([row[:2] for row in stored_rows], expected)
    assert {attempt for *_, attempt in stored_rows} == ({1, 2} if expected else set())


def test_merge_file_events(spark, collection):
    rows_by_path = {
        path: (None, "kept", content) for path, content in collection.files.items()
    }
    for path, event in collection.last_events.items():
        outcome = "replaced" if rows_by_path.pop(path, None) else "inserted"
        if event["operation"] == "put":
            rows_by_path[path] = event["event_id"], outcome, event["content"]
    expected = [
        (path, event_id, outcome, weighted_sum(embed(content)))
        for path, (event_id, outcome, content) in rows_by_path.items()
    ]
    assert_same_rows(upkeep.merge_file_events(spark, collection.path), expected)


def test_backfill_missing_embeddings(spark, collection):
    stored_vectors = collection.stored_vectors
    expected = []
    for path, content in collection.scanned_files.items():
        if not is_valid(stored_vectors.get(path)):
            reason = (
                "missing"
                if path not in stored_vectors
                else "failed" if stored_vectors[path] is None else "invalid"
            )
            expected.append((path, reason, weighted_sum(embed(content))))
    assert_same_rows(
        upkeep.backfill_missing_embeddings(spark, collection.path), expected
    )


def test_reembed_and_swap_index(spark, collection):
    vectors = {
        path: embed(content, version=2) for path, content in collection.files.items()
    }
    expected = [
        (path, 2, weighted_sum(vector))
        for path, vector in vectors.items()
        if is_valid(vector)
    ]
    assert_same_rows(indexes.reembed_and_swap_index(spark, collection.path), expected)


def test_search_similar_regions(spark, collection):
    region_vectors, areas = {}, {}
    for path, content in collection.files.items():
        for mask_index, mask in enumerate(segment(content) or []):
            if is_valid(
                vector := embed_pixels(
                    np.where(mask[:, :, None], decode_rgb(content), 0)
                )
            ):
                region_vectors[path, mask_index], areas[path, mask_index] = (
                    vector,
                    mask.sum(),
                )
    corpus = Corpus(region_vectors)
    expected = [
        (row["query_image_id"], rank, *region, areas[region], score)
        for row in collection.rows("query_images")
        if is_valid(query := embed(row["content"]))
        for rank, region, score in corpus.best(query, 5)
    ]
    assert_same_rows(searches.search_similar_regions(spark, collection.path), expected)


def test_compare_model_versions(spark, collection):
    top_k_by_query = defaultdict(lambda: {1: [], 2: []})
    for version in (1, 2):
        corpus = Corpus(
            {
                path: v
                for path, content in collection.files.items()
                if is_valid(v := embed(content, version))
            }
        )
        for row in collection.rows("query_images"):
            if is_valid(query := embed(row["content"], version)):
                top_k_by_query[row["query_image_id"]][version] = [
                    path for _, path, _ in corpus.best(query, 10)
                ]
    expected = [
        (
            query_id,
            len(top_k[1]),
            len(top_k[2]),
            len(set(top_k[1]) & set(top_k[2])),
            top_k[1][:1] == top_k[2][:1],
        )
        for query_id, top_k in top_k_by_query.items()
    ]
    assert_same_rows(searches.compare_model_versions(spark, collection.path), expected)


def test_search_by_image(spark, collection):
    corpus = Corpus(
        {
            path: vector
            for path, content in collection.files.items()
            if is_valid(vector := embed(content))
        }
    )
    expected = [
        (row["query_image_id"], *hit)
        for row in collection.rows("query_images")
        if is_valid(query := embed(row["content"]))
        for hit in corpus.best(query, 5)
    ]
    assert_same_rows(searches.search_by_image(spark, collection.path), expected)
