import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, isnotnull

from lenslake.functions.prediction import register_model
from lenslake.models import BrightnessSegmenter, ColourGridEmbedder
from lenslake.models.composed import RegionEmbedder
from lenslake.operators.inference import (
    SignatureMismatchError,
    apply_model,
    apply_models,
    describe_masks,
    embed_images,
    embedding_udf,
    infer_signature,
    inference_errors,
)
from tests.support.assertions import assert_same_rows
from tests.support.brute_force import embed
from tests.support.fixtures import settings
from tests.support.models import (
    DeviceErrorEmbedder,
    BytesSegmenter,
    CountingEmbedder,
    MissingOutputModel,
    ServiceErrorEmbedder,
    PoisonPillModel,
    UnloadableEmbedder,
)
from tests.support.samples import TRUNCATED_JPEG, create_image_df, make_jpeg

FILES = {f"{n}.jpg": make_jpeg(n) for n in range(20)} | {
    "cut.jpg": TRUNCATED_JPEG,
    "empty.jpg": b"",
    "null.jpg": None,
}
EXPECTED_VECTORS = [(path, embed(content)) for path, content in FILES.items()]


@pytest.mark.parametrize("batch_size", [1, 3, 64])
def test_batch_size_does_not_change_results(spark, batch_size):
    embedded_df = apply_model(
        create_image_df(spark, FILES).coalesce(1),
        ColourGridEmbedder(),
        batch_size=batch_size,
    )
    assert_same_rows(
        embedded_df.select("file_path", "clip_embeddings"),
        EXPECTED_VECTORS,
        tolerance=0,
    )
    assert {path for path, _ in inference_errors(embedded_df).collect()} == {
        "cut.jpg",
        "empty.jpg",
        "null.jpg",
    }


def test_udf_and_sql_function_match_dataframe_api(spark):
    images_df = create_image_df(spark, FILES)
    model = ColourGridEmbedder()
    register_model(spark, "vector_of", model)
    assert_same_rows(
        images_df.select("file_path", embedding_udf(spark, model)("content")),
        EXPECTED_VECTORS,
        tolerance=0,
    )
    assert_same_rows(
        spark.sql("SELECT file_path, vector_of(content) FROM {files}", files=images_df),
        EXPECTED_VECTORS,
        tolerance=0,
    )


def test_bytes_model_is_callable_from_sql(spark):
    register_model(spark, "size_of", PoisonPillModel())
    assert spark.sql(
        "SELECT size_of(binary(string(id))) FROM range(9, 11)"
    ).collect() == [(1,), (2,)]


def test_apply_models_supports_mixed_pixel_and_bytes_models(spark):
    result = apply_models(
        create_image_df(spark, FILES),
        {"colours": ColourGridEmbedder(), "size": PoisonPillModel()},
    )
    expected = [
        (path, vector, len(FILES[path] or b"") or None)
        for path, vector in EXPECTED_VECTORS
    ]
    assert_same_rows(
        result.select("file_path", "colours.output", col("size.output").alias("size")),
        expected,
    )


def test_single_row_arrow_batches_are_rebatched_to_batch_size(spark, tmp_path):
    model = CountingEmbedder(folder=tmp_path)
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        apply_model(
            create_image_df(spark, FILES).coalesce(1), model, batch_size=8
        ).collect()
    assert model.noted("pictures") == [8, 8, 4]


def test_failing_row_does_not_affect_rest_of_batch(spark):
    images_df = create_image_df(
        spark, {"a": b"x", "b": b"poison", "c": None, "d": b"", "e": b"xyz"}
    ).coalesce(1)
    assert apply_model(images_df, PoisonPillModel()).select(
        "prediction", "error_message"
    ).collect() == [
        (1, None),
        (None, "ValueError: poisoned"),
        (None, "there are no bytes"),
        (None, "the model gave no output"),
        (3, None),
    ]


def test_model_loads_once_per_worker_and_filter_does_not_rerun_inference(
    spark, cramped, tmp_path
):
    model = CountingEmbedder(folder=tmp_path)
    embedded_df = apply_model(
        create_image_df(spark, FILES).coalesce(1), model, batch_size=7
    )
    assert len(embedded_df.filter(isnotnull("clip_embeddings")).collect()) == 20
    assert (len(model.noted("loads")), model.pictures_seen) == (1, 20)
    assert len(model.noted("pictures")) > 1


@pytest.mark.parametrize(
    ("model", "message"),
    [
        (UnloadableEmbedder(), "the weights are missing"),
        (MissingOutputModel(), "0 outputs for 1 inputs"),
    ],
)
def test_faulty_model_fails_job(spark, model, message):
    with pytest.raises(PythonException, match=message):
        apply_model(create_image_df(spark, {"a": TRUNCATED_JPEG}), model).collect()


@pytest.mark.parametrize(
    "columns", ["file_path string, content string", "file_path string, bytes binary"]
)
def test_rejects_schema_that_does_not_match_model_signature(spark, columns):
    df = spark.createDataFrame([], columns)
    with pytest.raises(SignatureMismatchError):
        apply_model(df, ColourGridEmbedder())
    with pytest.raises(SignatureMismatchError):
        infer_signature(df, {"segmenter": BrightnessSegmenter()})


@pytest.mark.parametrize(
    ("model", "message"),
    [(DeviceErrorEmbedder(), "CUDA"), (ServiceErrorEmbedder(), "is gone")],
)
def test_infrastructure_error_fails_job_instead_of_row(spark, model, message):
    with pytest.raises(PythonException, match=message):
        embed_images(
            create_image_df(spark, {"a": make_jpeg(1)}), model, normalize=True
        ).collect()


def test_bytes_segmenter_supports_describe_masks_but_not_region_embedding(spark):
    masks_df = describe_masks(
        create_image_df(spark, {"a": make_jpeg(1)}), BytesSegmenter()
    )
    assert masks_df.select("file_path", "area").collect() == [("a", len(make_jpeg(1)))]
    with pytest.raises(ValueError, match="bytes"):
        RegionEmbedder(BytesSegmenter(), ColourGridEmbedder())
