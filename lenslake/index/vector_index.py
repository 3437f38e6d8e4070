"""A persistent vector index that supports incremental updates without a rebuild.

    <path>/manifests/00000001.json         the highest number identifies the current generation
    <path>/generations/<id>/centres/
    <path>/generations/<id>/entries/       a `KeyedTable` partitioned by cell
    <path>/generations/<id>/rejected/      rejected source rows and their reasons

A generation's manifest is written last, so readers switch between complete indexes atomically and
never see a failed build. Old generations remain readable. Only one writer at a time is supported.

An index is identified by a path, which must contain a slash, or by a catalog name such as `gallery.pictures`.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from lenslake.functions.vectors import DIMENSION
from lenslake.index.cells import IvfCells, default_n_probe
from lenslake.operators.centres import Centroids
from lenslake.operators.changes import as_upserts
from lenslake.operators.clustering import fit_cells
from lenslake.operators.entries import is_searchable
from lenslake.runtime.filesystem import list_file_names, publish_json, read_json
from lenslake.runtime.settings import small_batches
from lenslake.runtime.workspace import checkpoint_dataframe, releasing_checkpoints
from lenslake.sources.catalog import create_parent_namespace, get_storage_path
from lenslake.sources.keyed_table import DELETED_COLUMN, KeyedTable

# The columns that the index adds to every entry.
CELL_ASSIGNMENT_COLUMNS = ("cell_id", "centre_score")

# Compaction is due once pending changes exceed both this count and this fraction of the entries.
_MAX_PENDING_CHANGES = 250_000
_MAX_PENDING_FRACTION = 0.1


@dataclass(frozen=True)
class IndexSpec:
    """The source and sync configuration of an index, stored in its manifest."""

    source: str | None = None
    key: str = "file_path"
    vector_column: str = "clip_embeddings"
    dimension: int = DIMENSION
    metric: str = "cosine"
    model_version: int | None = None
    sync_mode: str = "triggered"


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """One generation of a stored index. `n_probe` is the default number of cells probed per query."""

    path: str
    generation: int
    folder: str
    spec: IndexSpec
    centres: Centroids
    table: KeyedTable
    n_probe: int
    cell_sizes: Sequence[int]

    @classmethod
    def open(cls, spark: SparkSession, index: str) -> VectorIndex:
        """Open the current generation of the index."""
        path = _resolve_index_path(spark, index)
        generation = current_generation(spark, path)
        if generation == 0:
            raise FileNotFoundError(f"there is no index {index}")
        manifest = read_json(spark, _manifest_path(path, generation))
        folder = f"{path}/{manifest['folder']}"
        spec = IndexSpec(**manifest["spec"])
        centres = Centroids.load(spark, f"{folder}/centres", manifest["cell_metric"])
        table = KeyedTable.open(spark, f"{folder}/entries")
        return cls(
            path,
            generation,
            folder,
            spec,
            centres,
            table,
            manifest["n_probe"],
            manifest["cell_sizes"],
        )

    def entries(self) -> DataFrame:
        """Return the live entries with cell_id and centre_score. Filtering on cell_id prunes partitions."""
        return self.table.read()

    def rejected(self) -> DataFrame:
        """Return the rejected source rows. Only available if this generation was built from a table."""
        return self.table.spark.read.parquet(f"{self.folder}/rejected")

    def cells(self, *columns: str) -> IvfCells:
        """Return the live entries as searchable cells, with any extra `columns` to include in the results."""
        entries = self.entries()
        sizes, folder = (
            (None, None)
            if self.table.changes.batches()
            else (self.cell_sizes, self.table.snapshot_path)
        )
        return IvfCells(
            entries, self.centres, self.spec.metric, sizes, folder
        ).carrying(*columns)

    def merge(
        self,
        changes_df: DataFrame,
        add_vectors: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert and delete entries via `KeyedTable.merge`. A change with an unsearchable vector deletes its key.

        If the changes have no `vector` column, `add_vectors` computes it for only the changes that take effect.
        """

        def prepare_changes(batch_df: DataFrame) -> DataFrame:
            batch_df = add_vectors(batch_df) if add_vectors else batch_df
            is_live = ~col(DELETED_COLUMN) & is_searchable(
                "vector", self.spec.dimension, self.spec.metric
            )
            batch_df = batch_df.withColumn("vector", when(is_live, col("vector")))
            return self.centres.assign(
                batch_df.withColumn(DELETED_COLUMN, isnull("vector")),
                *CELL_ASSIGNMENT_COLUMNS,
            )

        if current_generation(self.table.spark, self.path) != self.generation:
            raise RuntimeError(
                f"generation {self.generation} of {self.path} has been replaced; open the index again"
            )
        self.table.merge(changes_df, prepare_changes)

    def apply_feed(self, feed_df: DataFrame) -> None:
        """Merge rows from the source table's change feed into the index."""
        feed_df = (
            feed_df
            if "id" in feed_df.columns
            else feed_df.withColumn("id", lit(None).cast("bigint"))
        )
        upserts_df = as_upserts(feed_df, self.spec.key).withColumn(
            "key", col(self.spec.key)
        )
        self.merge(upserts_df.withColumnRenamed(self.spec.vector_column, "vector"))

    @releasing_checkpoints()
    def compact(self, refit: bool = False, n_probe: int | None = None) -> VectorIndex:
        """Rewrite the live entries as the next generation. Search results change only with `refit` or a new `n_probe`.

        `refit` fits new centroids and resets `n_probe` to its default unless one is given.
        """
        entries, centres = self.entries(), self.centres
        if refit:
            entries, centres = _assign_cells(entries.drop("cell_id"), self.spec, None)
        n_probe = n_probe or (None if refit else self.n_probe)
        compacted = _write(
            entries,
            self.path,
            self.generation + 1,
            self.spec,
            centres,
            self.table.order,
            n_probe,
        )
        compacted.table.inherit_history(self.table)
        return _publish(compacted)

    def compact_if_due(self, max_pending: int = _MAX_PENDING_CHANGES) -> VectorIndex:
        """Compact with the existing centroids if there are enough pending changes to slow down reads."""
        is_due = self.table.changes.read().count() > max(
            max_pending, _MAX_PENDING_FRACTION * sum(self.cell_sizes)
        )
        return self.compact() if is_due else self


def current_generation(spark: SparkSession, index: str) -> int:
    """Return the current generation number, or 0 if the index does not exist."""
    try:
        manifest_names = list_file_names(
            spark, f"{_resolve_index_path(spark, index)}/manifests"
        )
    except FileNotFoundError:
        return 0
    return max((int(name.removesuffix(".json")) for name in manifest_names), default=0)


@releasing_checkpoints()
def build_index(
    entries: DataFrame,
    index: str,
    spec: IndexSpec = IndexSpec(),
    *,
    order: Sequence[str] = (),
    centres: Centroids | None = None,
    rejected: DataFrame | None = None,
    replace: bool = False,
    n_probe: int | None = None,
) -> VectorIndex:
    """Build and publish an IVF index, fitting centroids to the entries unless `centres` is given.

    Incremental updates require the `order` columns of a `KeyedTable`. With `replace`, the new index
    replaces the existing one once it is complete; otherwise `index` must not already exist. `n_probe` is
    stored for later searches and defaults to `default_n_probe`.
    """
    spark = entries.sparkSession
    generation = current_generation(spark, index)
    if generation and not replace:
        raise FileExistsError(f"there is already an index {index}")
    if "binary" in dict(entries.dtypes).values():
        raise ValueError(
            "an index keeps paths, not image bytes; drop the binary columns"
        )
    if "/" not in index:
        create_parent_namespace(spark, index)
    with small_batches(spark):
        assigned_df, centres = _assign_cells(entries, spec, centres)
        new_index = _write(
            assigned_df,
            _resolve_index_path(spark, index),
            generation + 1,
            spec,
            centres,
            order,
            n_probe,
        )
    if rejected is not None:
        rejected.write.parquet(f"{new_index.folder}/rejected")
    return _publish(new_index)


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int | Column = 10,
    n_probe: int | None = None,
) -> DataFrame:
    """Run `IvfCells.search` on the live entries of an index, using its stored `n_probe` by default."""
    return index.cells().search(queries, k, n_probe or index.n_probe)


def _assign_cells(
    entries: DataFrame, spec: IndexSpec, centres: Centroids | None
) -> tuple[DataFrame, Centroids]:
    if centres is None:
        entries = checkpoint_dataframe(entries)
        centres = fit_cells(entries, metric=spec.metric, dimension=spec.dimension)
    return centres.assign(entries, *CELL_ASSIGNMENT_COLUMNS), centres


def _write(
    entries: DataFrame,
    path: str,
    generation: int,
    spec: IndexSpec,
    centres: Centroids,
    order: Sequence[str],
    n_probe: int | None,
) -> VectorIndex:
    folder = f"{path}/generations/{uuid.uuid4().hex}"
    centres.save(entries.sparkSession, f"{folder}/centres")
    table = KeyedTable.create(
        entries, f"{folder}/entries", ["key"], order, partition_by="cell_id"
    )
    sizes = IvfCells(table.snapshot(), centres).sizes.tolist()
    return VectorIndex(
        path,
        generation,
        folder,
        spec,
        centres,
        table,
        n_probe or default_n_probe(len(centres)),
        sizes,
    )


def _publish(index: VectorIndex) -> VectorIndex:
    manifest = {
        "folder": index.folder.removeprefix(f"{index.path}/"),
        "cell_metric": index.centres.metric,
        "n_probe": index.n_probe,
        "cell_sizes": index.cell_sizes,
        "spec": dataclasses.asdict(index.spec),
    }
    publish_json(
        index.table.spark, _manifest_path(index.path, index.generation), manifest
    )
    return index


def _resolve_index_path(spark: SparkSession, index: str) -> str:
    return index if "/" in index else get_storage_path(spark, index, "index")


def _manifest_path(path: str, generation: int) -> str:
    return f"{path}/manifests/{generation:08d}.json"
