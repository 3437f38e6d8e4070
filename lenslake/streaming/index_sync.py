"""Sync a vector index from a table's change feed or directly from file events.

The index stores the ordering values of each key's latest change, including deletes. These streams
therefore need no state or watermark, and can handle arbitrarily late changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from lenslake.index.vector_index import (
    CELL_ASSIGNMENT_COLUMNS,
    IndexSpec,
    VectorIndex,
    build_index,
    current_generation,
)
from lenslake.models.base import Embedder
from lenslake.operators.centres import Centroids
from lenslake.operators.changes import EVENT_ORDER, CHANGE_FEED_COLUMN_MAP, file_upserts
from lenslake.operators.inference import apply_model
from lenslake.runtime.sizing import repartition_if_small
from lenslake.streaming.trigger import run_available_now


def stream_feed(index: VectorIndex, feed_path: str) -> DataFrame:
    """Stream the change feed files in `feed_path`, reading only the columns that the index needs."""
    source_names = {
        "key": index.spec.key,
        "vector": index.spec.vector_column,
    } | CHANGE_FEED_COLUMN_MAP
    required_fields = (
        field
        for field in index.table.schema
        if field.name not in CELL_ASSIGNMENT_COLUMNS
    )
    column_types = {
        source_names.get(field.name, field.name): field.dataType
        for field in required_fields
    }
    schema = StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )
    return index.table.spark.readStream.schema(schema).parquet(feed_path)


def sync_index(index: VectorIndex, feed: DataFrame, checkpoint: str) -> VectorIndex:
    """Apply the unprocessed rows of a streaming change feed to the index, and return the updated index."""
    run_available_now(feed, checkpoint, index.apply_feed)
    return index.compact_if_due()


def index_file_events(
    events: DataFrame,
    model: Embedder,
    index_path: str,
    checkpoint: str,
    centroids: Centroids,
) -> VectorIndex:
    """Embed and upsert the files from streaming put events, and remove deleted paths from the index.

    A missing index is created empty with `centroids`, taken from a similar collection or `Centroids.scattered`.
    Only the latest put per path in each micro-batch is embedded, and only if it is newer than the indexed change.
    """
    spark = events.sparkSession
    if current_generation(spark, index_path):
        index = VectorIndex.open(spark, index_path)
    else:
        empty_df = spark.createDataFrame(
            [], "key string, vector array<float>, event_time timestamp, event_id bigint"
        )
        spec = IndexSpec(
            vector_column=model.output_column, dimension=centroids.matrix.shape[1]
        )
        index = build_index(
            empty_df.limit(0), index_path, spec, order=EVENT_ORDER, centres=centroids
        )

    def add_vectors(new_changes: DataFrame) -> DataFrame:
        return apply_model(
            repartition_if_small(new_changes, "key"), model, output_col="vector"
        )

    upserts = file_upserts(events).withColumnRenamed("file_path", "key")
    run_available_now(
        upserts, checkpoint, lambda batch: index.merge(batch, add_vectors)
    )
    return index.compact_if_due()
