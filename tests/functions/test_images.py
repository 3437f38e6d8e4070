"""All test images are synthetic, and many are deliberately truncated or corrupted."""

import numpy as np
import pytest
from pyspark.sql.functions import isnotnull, length

from lenslake.functions.images import decode_image, failure_reason
from lenslake.functions.rasters import Preprocessing
from lenslake.operators.images import decode_images, preprocess_images, to_rgb
from tests.support.brute_force import model_input
from tests.support.codecs import encode_bmp, encode_png
from tests.support.samples import create_image_df, make_jpeg

PIXELS = np.random.default_rng(3).integers(0, 256, (5, 7, 3), np.uint8)


@pytest.mark.parametrize(
    "whole",
    [make_jpeg(1), encode_png(PIXELS), encode_bmp(PIXELS)],
    ids=["jpeg", "png", "bmp"],
)
def test_file_truncated_at_any_offset_does_not_decode(spark, whole):
    files_df = create_image_df(
        spark, {str(size): whole[:size] for size in range(len(whole) + 1)}
    )
    assert decode_images(files_df).filter(isnotnull("image")).select(
        "file_path"
    ).collect() == [(str(len(whole)),)]


def test_corrupted_bytes_never_fail_the_job(spark):
    rng, files = np.random.default_rng(4), {}
    for i in range(600):
        content = bytearray(
            (make_jpeg(1), encode_png(PIXELS), encode_bmp(PIXELS))[i % 3]
        )
        content[rng.integers(2, len(content))] = rng.integers(256)
        files[str(i)] = bytes(content)
    images_df = create_image_df(spark, files).select(
        decode_image(spark, "content", max_pixels=10_000).alias("image")
    )
    for image in images_df.select("image.*").collect():
        assert (
            image.error
            if image.data is None
            else len(image.data) == image.height * image.width * image.channels
        )


def test_decodes_very_large_valid_image(spark):
    files_df = create_image_df(
        spark, {"a": encode_png(np.zeros((14_200, 14_200, 1), np.uint8))}
    )
    assert decode_images(files_df).select(length("image.data")).first()[0] == 14_200**2


def test_rejects_jpeg_too_short_for_declared_dimensions(spark):
    # Deliberately corrupt the dimensions in the header.
    content = bytearray(make_jpeg(1))
    size_offset = content.index(b"\xff\xc0") + 5
    content[size_offset : size_offset + 4] = b"\xf0\x00\xf0\x00"
    image = (
        create_image_df(spark, {"a": bytes(content)})
        .select(decode_image(spark, "content"))
        .first()[0]
    )
    assert "too short" in image.error


def test_rejects_image_above_max_pixels(spark):
    files_df = create_image_df(spark, {"a": encode_png(PIXELS)})
    errors = files_df.select(
        *(decode_image(spark, "content", limit)["error"] for limit in (35, 34))
    ).first()
    assert errors[0] is None and "more than 34 pixels" in errors[1]


def test_decoding_matches_spark_image_data_source(spark, tmp_path):
    contents = {
        "a.jpg": make_jpeg(2),
        "b.png": encode_png(np.dstack([PIXELS, PIXELS[:, :, 0]])),
        "c.bmp": encode_bmp(PIXELS),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    actual_df = decode_images(create_image_df(spark, contents)).select(
        "image.height", "image.channels", "image.data"
    )
    expected_df = (
        spark.read.format("image")
        .load(str(tmp_path))
        .select("image.height", "image.nChannels", "image.data")
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("progressive", [False, True])
def test_decodes_large_chroma_subsampled_jpeg_unless_truncated(spark, progressive):
    rows, columns = np.mgrid[:1200, :1600]
    pixels = np.dstack([rows // 5, columns // 7, (rows + columns) // 11]).astype(
        np.uint8
    )
    io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio
    output = io.ByteArrayOutputStream()
    write_param = image_io.plugins.jpeg.JPEGImageWriteParam(None)
    write_param.setProgressiveMode(int(progressive))
    writer = spark._jvm.scala.jdk.javaapi.CollectionConverters.asScala(
        image_io.ImageIO.getImageWritersBySuffix("jpg")
    )
    writer = writer.next()
    stream = image_io.stream.MemoryCacheImageOutputStream(output)
    writer.setOutput(stream)
    writer.write(
        None,
        image_io.IIOImage(
            image_io.ImageIO.read(io.ByteArrayInputStream(encode_bmp(pixels))),
            None,
            None,
        ),
        write_param,
    )
    stream.close()
    content = bytes(output.toByteArray())
    intact, truncated = to_rgb(
        create_image_df(
            spark, {"whole": content, "cut": content[: len(content) * 3 // 4]}
        )
    ).collect()
    assert (
        np.abs(
            np.frombuffer(intact.rgb.data, np.uint8) - pixels.ravel().astype(int)
        ).mean()
        < 2
    )
    assert truncated.rgb is None


def test_greyscale_with_alpha_converts_to_three_equal_channels(spark):
    rgb = (
        to_rgb(create_image_df(spark, {"a": encode_png(PIXELS[:, :, :2])})).first().rgb
    )
    assert rgb.data == PIXELS[:, :, :1].repeat(3, axis=2).tobytes()


def test_failure_reasons(spark):
    files_df = create_image_df(
        spark,
        {
            "a": None,
            "b": b"",
            "c": b"\xff\xd8\0",
            "d": b"BM",
            "e": b"\x89PN",
            "f": b"text",
        },
    )
    reasons = [
        reason for (reason,) in files_df.select(failure_reason("content")).collect()
    ]
    assert reasons == [
        "empty",
        "empty",
        "damaged",
        "damaged",
        "not_an_image",
        "not_an_image",
    ]


@pytest.mark.parametrize("shape", [(1, 1), (3, 200), (40, 40), (150, 97)])
def test_tensors_are_flat_and_channel_first(spark, shape):
    pixels = np.random.default_rng(5).integers(0, 256, (*shape, 3), np.uint8)
    config = Preprocessing(size=40, mean=(0.1, 0.5, 0.9), std=(1.0, 0.5, 0.25))
    valid_row, invalid_row = preprocess_images(
        create_image_df(spark, {"good": encode_png(pixels), "bad": b"?"}), config
    ).collect()
    height, width, tensor = model_input(pixels, config.size, config.mean, config.std)
    assert valid_row.model_input == (
        height,
        width,
        pytest.approx(tensor.ravel().tolist(), abs=1e-6),
    )
    assert invalid_row.model_input is None
