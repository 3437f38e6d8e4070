import math

import pytest
from pyspark.sql.functions import isnull

from lenslake.functions.vectors import (
    fingerprint,
    is_finite,
    is_valid,
    norm,
    vector_error_type,
    weighted_checksum,
)

VALIDATION_CASES = [
    ([3.0, -4.0], None),
    ([0.0, 1e-45], None),
    ([-3e38, 0.0], None),
    (None, "null_vectors"),
    ([], "wrong_length"),
    ([1.0, 2.0, math.nan], "wrong_length"),
    ([1.0, math.nan], "non_finite"),
    ([math.inf, 1.0], "non_finite"),
    ([1.0, -math.inf], "non_finite"),
    ([0.0, None], "non_finite"),
    ([None, None], "non_finite"),
    ([0.0, -0.0], "zero_vectors"),
]


@pytest.fixture
def vectors(spark):
    return spark.createDataFrame(
        [(vector,) for vector, _ in VALIDATION_CASES], "v array<float>"
    ).coalesce(1)


def test_reports_first_validation_error_per_vector(vectors):
    result_df = vectors.select(
        vector_error_type("v", 2), is_valid("v", 2), is_finite("v", 2)
    )
    assert result_df.collect() == [
        (error, error is None, error in (None, "zero_vectors"))
        for _, error in VALIDATION_CASES
    ]


def test_norm_and_checksum_are_null_unless_vector_is_finite(vectors):
    rows = vectors.select(norm("v", 2), weighted_checksum("v", 2)).collect()
    assert rows[0] == (5.0, -5.0)
    assert rows[2] == pytest.approx((3e38, -3e38))
    assert rows[3:] == [(None, None)] * 8 + [(0.0, 0.0)]


def test_norm_handles_all_null_batch(vectors):
    assert vectors.filter(isnull("v")).select(norm("v", 2)).collect() == [(None,)]


def test_only_equal_vectors_share_a_fingerprint(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0],), ([1.0, 2.0],), ([2.0, 1.0],), ([1.0, 2.0, 0.0],)],
        "v array<float>",
    )
    assert df.select(fingerprint("v")).distinct().count() == 3
