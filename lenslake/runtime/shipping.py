"""Distributes this package to the executors, so that it does not need to be installed on them."""

from __future__ import annotations

import ctypes
import io
import platform
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType, StructType

from lenslake.runtime.filesystem import publish_bytes
from lenslake.runtime.workspace import new_temp_path

_PACKAGE = "lenslake"
_shipped_artifacts: weakref.WeakKeyDictionary[SparkContext, set[str]] = (
    weakref.WeakKeyDictionary()
)
_shipping_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package first and releasing unused memory after each task."""

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    prepare_workers()
    return df.mapInArrow(run_task, schema)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: DataType | str, movable: bool = False
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that depends on this package.

    Unless `movable` is true, the UDF is marked non-deterministic. This stops Spark from inlining it into a
    filter and evaluating it twice, but also prevents later filters from being pushed down past it.
    """
    prepare_workers()
    udf = arrow_udf(func, return_type)
    return udf if movable else udf.asNondeterministic()


def prepare_workers() -> None:
    """Make the package importable in Python workers."""
    spark = SparkSession.active()

    def ship_package() -> None:
        source_files = dict(_iter_source_files(resources.files(_PACKAGE), _PACKAGE))
        spark.sparkContext.addPyFile(_publish_archive(spark, source_files, "zip"))

    _ship_once(spark, _PACKAGE, ship_package)


def register_java_function(
    spark: SparkSession,
    name: str,
    class_name: str,
    source_file: Traversable,
    return_type: DataType,
) -> None:
    """Compile a single-file Java UDF with Spark's bundled Janino compiler and register it as SQL function `name`."""

    def compile_and_add_jar() -> None:
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(source_file.read_text(encoding="utf-8"))
        class_files = {
            f"{path.replace('.', '/')}.class": bytes(bytecode)
            for path, bytecode in compiler.getBytecodes().items()
        }
        spark.sql(f'ADD JAR "{_publish_archive(spark, class_files, "jar")}"')

    _ship_once(spark, class_name, compile_and_add_jar)
    if not spark.catalog.functionExists(name):
        # registerJavaFunction requires generic type arguments, which Janino does not emit.
        jvm_session = spark._jsparkSession
        java_udf = (
            jvm_session.sharedState()
            .jarClassLoader()
            .loadClass(class_name)
            .newInstance()
        )
        jvm_session.udf().register(
            name, java_udf, jvm_session.parseDataType(return_type.json())
        )


def _ship_once(
    spark: SparkSession, artifact_name: str, ship_func: Callable[[], None]
) -> None:
    with _shipping_lock:
        shipped_names = _shipped_artifacts.setdefault(spark.sparkContext, set())
        if artifact_name not in shipped_names:
            ship_func()
            shipped_names.add(artifact_name)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for child in directory.iterdir():
        if child.is_dir():
            yield from _iter_source_files(child, f"{prefix}/{child.name}")
        elif child.name.endswith((".py", ".java")) and not child.name.endswith(
            "_sql.py"
        ):
            yield f"{prefix}/{child.name}", child.read_bytes()


def _publish_archive(
    spark: SparkSession, members: dict[str, bytes], extension: str
) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    path = f"{new_temp_path(spark, 'code')}/{_PACKAGE}-{uuid.uuid4().hex}.{extension}"
    publish_bytes(spark, path, buffer.getvalue())
    return path
