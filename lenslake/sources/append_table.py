"""An append-only Parquet table with atomic batch commits.

<path>/batches/<name>/               data files for one append, or a compacted snapshot of many
<path>/finished/<name>               commit marker for an append
<path>/snapshots/<count>-<name>      commit marker for a snapshot, listing the `count` appends it contains
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from lenslake.runtime.combining import semi_join
from lenslake.runtime.filesystem import (
    discard,
    list_file_names,
    publish_bytes,
    publish_json,
    read_json,
)

APPENDS_PER_SNAPSHOT = 16
_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class AppendTable:
    """A table that writes each append to its own directory and commits it with a marker file.

    Readers never see a partial batch, even if a writer fails, and appends do not conflict with each other
    or with compaction. Each row is stored with a hash bucket of its `keys` to support key lookups.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str] = ()

    def batches(self) -> list[str]:
        """Return the directories that contain the committed appends."""
        snapshot, _, uncompacted = self._state()
        return [self._folder(name) for name in (*snapshot, *uncompacted)]

    def read(self) -> DataFrame:
        """Read the rows of all appends committed so far."""
        return self._scan(self.batches()).drop("_bucket")

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`. Scans of compacted batches are pruned to the relevant buckets."""
        keys = keys.select(*self.keys).distinct()
        buckets = ", ".join(
            str(bucket)
            for (bucket,) in keys.select(self._bucket()).distinct().collect()
        )
        return semi_join(
            self._scan(self.batches())
            .filter(f"_bucket IN ({buckets or -1})")
            .drop("_bucket"),
            keys,
        )

    def append(self, rows: DataFrame, by_bucket: bool = False) -> None:
        """Append `rows` atomically, discarding empty batches. Set `by_bucket` to sort a large batch by bucket."""
        name = self._write(rows, by_bucket)
        if self._scan([self._folder(name)]).isEmpty():
            discard(self.spark, self._folder(name))
        else:
            publish_bytes(self.spark, f"{self.path}/finished/{name}", b"")

    def compact_if_due(
        self, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact all rows into a snapshot every `APPENDS_PER_SNAPSHOT` appends, optionally reduced by `combine`.

        Superseded directories are retained for in-flight readers.
        """
        snapshot, compacted, uncompacted = self._state()
        if len(uncompacted) < APPENDS_PER_SNAPSHOT:
            return
        rows = combine(
            self._scan([self._folder(name) for name in (*snapshot, *uncompacted)]).drop(
                "_bucket"
            )
        )
        name = self._write(rows, by_bucket=bool(self.keys))
        compacted = [*compacted, *uncompacted]
        publish_json(
            self.spark,
            f"{self.path}/snapshots/{len(compacted):012}-{name}",
            {"name": name, "taken": compacted},
        )

    def _state(self) -> tuple[list[str], list[str], list[str]]:
        """Return the snapshot with the most appends (if any), the appends it contains, and the uncompacted appends."""
        snapshots = list_file_names(self.spark, f"{self.path}/snapshots")
        committed = list_file_names(self.spark, f"{self.path}/finished")
        if not snapshots:
            return [], [], committed
        latest = read_json(self.spark, f"{self.path}/snapshots/{snapshots[-1]}")
        return (
            [latest["name"]],
            latest["taken"],
            sorted(set(committed) - set(latest["taken"])),
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        columns_ddl = (
            self.schema
            if isinstance(self.schema, str)
            else self.schema.toNullable().toDDL()
        )
        schema = f"{columns_ddl}, _bucket int"
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame, by_bucket: bool) -> str:
        name = uuid.uuid4().hex
        rows = rows.withColumn("_bucket", self._bucket())
        if by_bucket:
            rows = rows.hint("rebalance", "_bucket").sortWithinPartitions("_bucket")
        rows.write.parquet(self._folder(name))
        return name

    def _bucket(self) -> Column:
        return pmod(
            F.hash(lit(0), *(col(key).cast("string") for key in self.keys)),
            lit(_NUM_BUCKETS),
        )

    def _folder(self, name: str) -> str:
        return f"{self.path}/batches/{name}"
