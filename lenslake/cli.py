"""Command-line interface for the jobs: `python -m lenslake --help` or `spark-submit lenslake/__main__.py --help`."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lenslake.functions.vectors import DIMENSION
from lenslake.index.vector_index import VectorIndex, search_index
from lenslake.jobs.folder_refresh import refresh_folder
from lenslake.jobs.folders import embed_folder, segment_folder
from lenslake.jobs.indexing import create_index, sync_with_table
from lenslake.jobs.model_runs import log_model_run
from lenslake.models import BatchModel
from lenslake.operators.search import build_image_queries
from lenslake.runtime.settings import small_batches
from lenslake.sources.folders import IMAGE_PATTERN, scan_binary_files
from lenslake.streaming.index_sync import stream_feed, sync_index
from lenslake.streaming.new_files import embed_new_files

Command = Callable[[SparkSession, argparse.Namespace], None]

_ARGUMENTS = {
    "folder": {"help": "root of a tree of pictures"},
    "table": {"help": "name of a catalog table, such as gallery.embeddings"},
    "index": {"help": "name of a vector index, such as gallery.pictures, or its path"},
    "feed": {"help": "folder in which the change feed arrives as Parquet files"},
    "output": {"help": "path of the table to write"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "--pattern": {
        "default": IMAGE_PATTERN,
        "help": "names of the files to read (default: %(default)s)",
    },
    "--format": {"default": "parquet", "help": "table format (default: %(default)s)"},
    "--model": {
        "required": True,
        "help": "a class in lenslake.models, or one of your own as module:Class",
    },
    "--model-options": {
        "type": json.loads,
        "default": {},
        "help": "the class's arguments, as a JSON object",
    },
    "--key": {"default": "file_path", "help": "primary key (default: %(default)s)"},
    "--vector-column": {
        "default": "clip_embeddings",
        "help": "column of vectors (default: %(default)s)",
    },
    "--dimension": {
        "type": int,
        "default": DIMENSION,
        "help": "length of the vectors (default: %(default)s)",
    },
    "--metric": {
        "choices": ("cosine", "dot", "l2"),
        "default": "cosine",
        "help": "how results are ranked",
    },
    "--probes": {"type": int, "help": "cells that a search reads per query"},
    "--refit": {"action": "store_true", "help": "fit new centres"},
    "--results": {
        "type": int,
        "default": 5,
        "help": "results per picture (default: %(default)s)",
    },
    "--experiment": {"required": True, "help": "name under which runs are compared"},
    "--run-name": {"required": True, "help": "name of this run"},
    "--tags": {
        "type": json.loads,
        "default": {},
        "help": "further tags, as a JSON object",
    },
}
_INDEX_LAYOUT = ("--key", "--vector-column", "--dimension", "--metric", "--probes")
_MODEL_ON_FOLDER = ("--pattern", "--model", "--model-options")


def _load_model(options: argparse.Namespace) -> BatchModel:
    class_path = (
        options.model if ":" in options.model else f"lenslake.models:{options.model}"
    )
    return pkgutil.resolve_name(class_path)(**options.model_options)


def _embed_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    """Embed every picture in a folder into a new table."""
    model = _load_model(options)
    run = embed_folder(
        spark, options.folder, model, options.table, options.pattern, options.format
    )
    run.failures().show(truncate=False)


def _segment_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    """Segment every picture in a folder into a new table."""
    model = _load_model(options)
    run = segment_folder(
        spark, options.folder, model, options.table, options.pattern, options.format
    )
    run.failures().show(truncate=False)


def _embed_new_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Embed the files that have appeared in a folder since the last call."""
    embed_new_files(
        spark,
        options.folder,
        _load_model(options),
        options.output,
        options.checkpoint,
        options.pattern,
    )


def _refresh_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a folder's embedding table and its index up to date, creating both on the first call."""
    refresh_args = options.folder, _load_model(options), options.table, options.index
    changes_df = refresh_folder(
        spark, *refresh_args, options.pattern, options.dimension
    )
    changes_df.groupBy("table_change", "index_change").count().show()


def _create_index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a vector index from an embedding table."""
    index_kwargs = {
        name: getattr(options, name)
        for name in ("key", "vector_column", "dimension", "metric")
    }
    index = create_index(
        spark, options.table, options.index, **index_kwargs, n_probe=options.probes
    )
    index.rejected().groupBy("reason").count().show()


def _sync_index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the part of a change feed that an index hasn't seen yet."""
    index = VectorIndex.open(spark, options.index)
    sync_index(index, stream_feed(index, options.feed), options.checkpoint)


def _sync_with_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring an index up to date with its source table, without a change feed."""
    sync_with_table(VectorIndex.open(spark, options.index))


def _compact_index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite an index without its deleted and replaced vectors."""
    VectorIndex.open(spark, options.index).compact(options.refit, options.probes)


def _search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find the indexed pictures that are most like each picture in a folder."""
    index = VectorIndex.open(spark, options.index)
    images_df = scan_binary_files(spark, options.folder, options.pattern)
    queries_df = build_image_queries(
        images_df, _load_model(options), "file_path", index.spec.dimension
    )
    search_index(index, queries_df, options.results).drop("cell_id").write.parquet(
        options.output
    )


def _log_run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a model over a folder and append its tags, signature and metrics to a run table."""
    run_kwargs = {
        name: getattr(options, name)
        for name in ("experiment", "run_name", "tags", "pattern")
    }
    log_model_run(
        spark, options.folder, _load_model(options), options.output, **run_kwargs
    ).show(truncate=False)


_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {
    "embed-folder": (_embed_folder, ("folder", "table", "--format", *_MODEL_ON_FOLDER)),
    "segment-folder": (
        _segment_folder,
        ("folder", "table", "--format", *_MODEL_ON_FOLDER),
    ),
    "embed-new-files": (
        _embed_new_files,
        ("folder", "output", "checkpoint", *_MODEL_ON_FOLDER),
    ),
    "refresh-folder": (
        _refresh_folder,
        ("folder", "table", "index", "--dimension", *_MODEL_ON_FOLDER),
    ),
    "create-index": (_create_index, ("table", "index", *_INDEX_LAYOUT)),
    "sync-index": (_sync_index, ("index", "feed", "checkpoint")),
    "sync-with-table": (_sync_with_table, ("index",)),
    "compact-index": (_compact_index, ("index", "--refit", "--probes")),
    "search": (_search, ("index", "folder", "output", "--results", *_MODEL_ON_FOLDER)),
    "log-run": (
        _log_run,
        ("folder", "output", "--experiment", "--run-name", "--tags", *_MODEL_ON_FOLDER),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command in the environment's Spark session."""
    parser = argparse.ArgumentParser(
        "lenslake", description="Image embedding and similarity search on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in argument_names:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    options = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("lenslake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("lenslake").getOrCreate()
    with small_batches(spark):
        options.command(spark, options)
