"""A Parquet table that supports upserts and deletes on storage without MERGE."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from lenslake.operators.rows import latest_per_key
from lenslake.runtime.combining import anti_join, union_by_name
from lenslake.runtime.filesystem import list_file_names, publish_json, read_json
from lenslake.runtime.settings import limit_listing_parallelism
from lenslake.runtime.workspace import checkpoint_dataframe, releasing_checkpoints
from lenslake.sources.append_table import AppendTable
from lenslake.sources.catalog import create_parent_namespace, create_or_replace_view

DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table made of an immutable snapshot and a change log.

    Merge cost scales with the number of changes, not the snapshot size. The `order` columns determine the
    latest change per key, so late, duplicate and out-of-order changes are safe. If `name` is set, the
    current rows are exposed as a catalog view that can be queried with SQL or used as an index source.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order: Sequence[str]
    schema: StructType
    snapshot_folder: str
    name: str | None = None

    @classmethod
    def create(
        cls,
        df: DataFrame,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        partition_by: str | None = None,
        name: str | None = None,
    ) -> KeyedTable:
        """Create a table with `df` as its snapshot, which any change supersedes. `path` and `name` must be unused."""
        spark = df.sparkSession
        if cls.exists(spark, path) or name and spark.catalog.tableExists(name):
            raise FileExistsError(f"there is already a table {name or path}")
        # Use a unique snapshot directory so that a failed attempt doesn't block a retry.
        table = cls(
            spark,
            path,
            list(keys),
            list(order),
            df.schema,
            f"snapshot-{uuid.uuid4().hex}",
            name,
        )
        writer = (
            df.hint("rebalance", partition_by).write.partitionBy(partition_by)
            if partition_by
            else df.write
        )
        writer.options(**_element_statistics_options(df.schema)).parquet(
            table.snapshot_path
        )
        metadata = {
            field: getattr(table, field)
            for field in ("keys", "order", "snapshot_folder", "name")
        }
        publish_json(
            spark, f"{path}/table.json", metadata | {"schema": df.schema.jsonValue()}
        )
        table.publish()
        return table

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a fully created table exists at `path`."""
        return "table.json" in list_file_names(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open a fully created table from its metadata file."""
        metadata = read_json(spark, f"{path}/table.json")
        return cls(
            spark,
            path,
            **metadata | {"schema": StructType.fromJson(metadata["schema"])},
        )

    @property
    def snapshot_path(self) -> str:
        """The Parquet directory of the snapshot."""
        return f"{self.path}/{self.snapshot_folder}"

    def snapshot(self) -> DataFrame:
        """Read the base snapshot without applying any changes."""
        with limit_listing_parallelism(self.spark):
            reader = self.spark.read.schema(self.schema)
            return reader.parquet(self.snapshot_path).select(self.schema.names)

    def read(self) -> DataFrame:
        """Read the current rows by applying the change log to the snapshot."""
        if not self.changes.batches():
            return self.snapshot()
        changes = self.changes.read()
        unchanged = anti_join(self.snapshot(), changes.select(*self.keys).distinct())
        upserted = latest_per_key(changes, self.keys, self.order).filter(
            ~col(DELETED_COLUMN)
        )
        return union_by_name(unchanged, upserted.drop(DELETED_COLUMN))

    @releasing_checkpoints()
    def merge(
        self, changes: DataFrame, enrich: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Store the latest change per key, unless the table already has the same or a newer change.

        `changes` has the table's columns and the `_deleted` flag. Expensive columns can be deferred
        to `enrich`, which receives only the changes that will be stored.
        """
        if not self.order:
            raise ValueError(
                f"{self.path} was created without order columns, so it can't take changes"
            )
        if logs := [log for log in (self._folded, self.changes) if log.batches()]:
            existing = union_by_name(
                *(log.look_up(changes).select(*self.keys, *self.order) for log in logs)
            )
            incoming = changes.select(
                *self.keys, *self.order, lit(False).alias("_known")
            )
            combined = union_by_name(incoming, existing.withColumn("_known", lit(True)))
            up_to_date_keys = (
                latest_per_key(combined, self.keys, [*self.order, "_known"])
                .filter("_known")
                .select(*self.keys)
            )
            changes = anti_join(changes, checkpoint_dataframe(up_to_date_keys))
        new_changes = latest_per_key(changes, self.keys, self.order)
        if enrich is not None:
            new_changes = enrich(new_changes)
        cast_columns = (
            col(field.name).cast(field.dataType.simpleString()) for field in self.schema
        )
        self.changes.append(new_changes.select(*cast_columns, DELETED_COLUMN))
        self.changes.compact_if_due()
        self.publish()

    def publish(self) -> None:
        """Create or refresh the catalog view over the snapshot and current change batches, if the table is named."""
        if self.name is None:
            return
        columns = ", ".join(f"`{name}`" for name in self.schema.names)
        query = f"SELECT {columns} FROM parquet.`{self.path}/{self.snapshot_folder}` AS given"
        if batches := self.changes.batches():
            changes_query = " UNION ALL ".join(
                f"SELECT * FROM parquet.`{batch_path}`" for batch_path in batches
            )
            join_condition = " AND ".join(
                f"given.`{key}` <=> changes.`{key}`" for key in self.keys
            )
            keys = ", ".join(f"`{key}`" for key in self.keys)
            order_by = ", ".join(f"`{name}` DESC" for name in self.order)
            query = f"""
                WITH changes AS ({changes_query}),
                aged AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS _age FROM changes)
                {query} ANTI JOIN changes ON {join_condition}
                UNION ALL SELECT {columns} FROM aged WHERE _age = 1 AND NOT {DELETED_COLUMN}"""
        create_parent_namespace(self.spark, self.name)
        create_or_replace_view(self.spark, self.name, query)

    def history(self) -> DataFrame:
        """Return the key and `order` columns of the applied changes, including deletes."""
        return self._folded.read().unionByName(
            self.changes.read().select(*self.keys, *self.order)
        )

    def inherit_history(self, predecessor: KeyedTable) -> None:
        """Record the changes already reflected in the snapshot, so that stale changes can't overwrite them later."""
        if predecessor.changes.batches() or predecessor._folded.batches():
            self._folded.append(
                latest_per_key(predecessor.history(), self.keys, self.order),
                by_bucket=True,
            )

    @property
    def changes(self) -> AppendTable:
        """The log of changes since the snapshot, with one batch per merge."""
        schema = StructType([*self.schema, StructField(DELETED_COLUMN, BooleanType())])
        return AppendTable(self.spark, f"{self.path}/changes", schema, self.keys)

    @property
    def _folded(self) -> AppendTable:
        schema = StructType([self.schema[name] for name in (*self.keys, *self.order)])
        return AppendTable(self.spark, f"{self.path}/folded", schema, self.keys)


def _element_statistics_options(schema: StructType) -> dict[str, bool]:
    """Return Parquet options that disable vector element statistics, which add overhead but enable no data skipping."""
    array_columns = (
        field.name for field in schema if isinstance(field.dataType, ArrayType)
    )
    column_options = {
        f"parquet.column.statistics.enabled#{name}.list.element": False
        for name in array_columns
    }
    return column_options | {"parquet.size.statistics.enabled": False}
