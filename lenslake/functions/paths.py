"""Column functions for file paths, the primary key of every table in a collection."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    endswith,
    lit,
    md5,
    replace,
    rlike,
    substring,
    url_decode,
    when,
)

IMAGE_SUFFIXES = (".jpg",)


def is_hidden(path: Column | str) -> Column:
    """Check whether the name of the file or any parent directory starts with `_` or `.`."""
    return rlike(path, lit(r"(^|/)[_.]"))


def has_suffix(path: Column | str, suffixes: Sequence[str] = IMAGE_SUFFIXES) -> Column:
    """Check whether the path ends with one of `suffixes` (case-sensitive)."""
    return functools.reduce(
        operator.or_, (endswith(path, lit(suffix)) for suffix in suffixes), lit(False)
    )


def scan_status(
    path: Column | str, file_size: Column, suffixes: Sequence[str] = IMAGE_SUFFIXES
) -> Column:
    """Return 'scanned', or the first reason a folder scan skips the file: 'hidden', 'other_name' or 'empty'."""
    return (
        when(is_hidden(path), "hidden")
        .when(~has_suffix(path, suffixes), "other_name")
        .when(file_size == 0, "empty")
        .otherwise("scanned")
    )


def percent_decode(encoded_path: Column) -> Column:
    """Percent-decode a URI path, treating `+` as a literal character rather than a space."""
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def stable_id(key: Column | str) -> Column:
    """Derive a deterministic, non-negative id from the first 60 bits of the key's MD5 hash."""
    return conv(substring(md5(key), 1, 15), 16, 10).cast("bigint")
